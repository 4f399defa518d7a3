"""Level-wise tree growth, vectorized across multiple boosting fits."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np

from matchcast.models.binning import Bins
from matchcast.models.examples import Examples, ExampleTable
from matchcast.models.histograms import Frontier, HistogramRequest, Tree
from matchcast.models.progress import State, nested, get_substate
from matchcast.models.splits import PassResult, LevelSplits, optimal_leaf_value

# L2 penalty on classifier leaf values, needed because the Hessian vanishes for confident predictions.
CLASSIFIER_PENALTY = 1.0
# Gradient precision in bits, relative to the label range. This leaves 25 bits for exact sums.
GRADIENT_BITS = 28
# Prior probability for a class with no training examples.
ABSENT_CLASS_SHARE = 1e-6


class FitSpec(NamedTuple):
    """The target, learning rate and held-out fold of one boosting fit."""

    target: str
    learning_rate: float
    held_out: int


class ErrorSums(NamedTuple):
    """Weighted sums over the held-out examples of a fit."""

    weight: float
    absolute: float
    squared: float
    hits: float


class _PartialTrees:
    """One partially grown tree per lane (one output of one fit).

    ``sums`` holds the gradient statistics of the frontier nodes below ``splits``.
    """

    def __init__(self, num_lanes: int):
        self.splits = np.zeros((num_lanes, 0), np.int32)
        self.gains = np.zeros((num_lanes, 0))
        self.sums = np.zeros((num_lanes, 1), complex)

    def deepen(self, level: LevelSplits) -> None:
        self.splits = np.hstack([self.splits, level.splits]).astype(level.splits.dtype)
        self.gains, self.sums = np.hstack([self.gains, level.gains]), level.sums


class Cohort:
    """A group of fits that share a table and tree depth, and are therefore trained in lockstep.

    Each pass adds one level to every partial tree. A tree's last level and leaf values are computed
    from the gradients after all earlier trees are applied. With ``overlap``, growth is pipelined:
    the splits ``k`` levels above the last are chosen ``k`` trees earlier.
    """

    def __init__(
        self,
        table: ExampleTable,
        bins: Bins,
        fits: Sequence[FitSpec],
        depth: int,
        overlap: bool,
        eval_points: Collection[int],
    ):
        """``eval_points`` are the tree counts at which the held-out rows are evaluated."""
        self.bins = bins
        self.fits = list(fits)
        self.outputs = table.classes or 1
        self.lanes = len(fits) * self.outputs
        self._depth = depth
        self._overlap = overlap
        self._sizes = set(eval_points)
        self._penalty = CLASSIFIER_PENALTY if table.classes else 0.0

        examples = [table.by_target[fit.target] for fit in fits]
        self._targets = np.array([table.targets.index(fit.target) for fit in fits])
        self._held_out = np.array([fit.held_out for fit in fits])
        self._rates = np.repeat([fit.learning_rate for fit in fits], self.outputs)[
            :, None
        ]

        means = np.array(
            [view.label_mean(fit.held_out) for view, fit in zip(examples, fits)]
        )
        base_margins = (
            np.log(np.maximum(means, ABSENT_CLASS_SHARE)) if table.classes else means
        )
        quant_steps = np.array(list(map(gradient_grain, examples)))
        self.starts = (np.rint(base_margins.T / quant_steps) * quant_steps).T.reshape(
            -1, 1
        )

        self.trees: list[Tree] = []
        self.gains: list[np.ndarray] = []
        self.errors: dict[int, list[ErrorSums]] = {}
        self._recent = [Tree(_PartialTrees(self.lanes).splits, self.starts)]
        self._growing: list[_PartialTrees] = []

    @property
    def is_done(self) -> bool:
        return max(self._sizes) in self.errors

    @property
    def backlog(self) -> int:
        """The number of trees not yet applied to the stored margins."""
        return len(self._recent)

    def margins_were_stored(self) -> None:
        self._recent = []

    def state(self) -> State:
        """Return the training state for checkpointing, including partial trees."""
        state = {
            "splits": np.array([tree.splits for tree in self.trees]),
            "leaves": np.array([tree.leaves for tree in self.trees]),
            "gains": np.array(self.gains),
            **nested(
                "errors",
                {str(n): np.array(errors) for n, errors in self.errors.items()},
            ),
        }
        for i, partial_tree in enumerate(self._growing):
            state |= nested(f"sapling{i}", vars(partial_tree))
        return state

    def resume(self, state: State) -> None:
        """Restore an identically configured cohort's ``state``, adding all its trees to the backlog."""
        self.trees = list(map(Tree, state["splits"], state["leaves"]))
        self.gains = list(state["gains"])
        self._recent += self.trees
        for num_trees, errors in get_substate(state, "errors").items():
            self.errors[int(num_trees)] = [ErrorSums(*row) for row in errors.tolist()]
        while tree_state := get_substate(state, f"sapling{len(self._growing)}"):
            self._growing.append(_PartialTrees(self.lanes))
            vars(self._growing[-1]).update(tree_state)

    def request(self, table: int, first_lane: int) -> HistogramRequest:
        """Build the next pass's histogram request, given the margins' table index and lane offset."""
        return HistogramRequest(
            table,
            slice(first_lane, first_lane + self.lanes),
            self._targets,
            self._held_out,
            self._penalty,
            self._recent,
            [Frontier(partial_tree.splits) for partial_tree in self._next_saplings()],
            is_scored=len(self.trees) in self._sizes - self.errors.keys(),
        )

    def advance(self, request: HistogramRequest, result: PassResult) -> None:
        """Update the validation errors and partial trees from the result of a pass."""
        if request.is_scored:
            self.errors[len(self.trees)] = [
                ErrorSums(*row) for row in result.errors.tolist()
            ]
        self._growing = self._next_saplings()
        for partial_tree, level in zip(self._growing, result.levels, strict=True):
            partial_tree.deepen(level)
        if self._growing and self._growing[0].sums.shape[1] == 2**self._depth:
            self._finish(self._growing.pop(0))

    def _next_saplings(self) -> list[_PartialTrees]:
        """Return the partial trees to grow in the next pass, including a new one if it is due."""
        num_started = len(self.trees) + len(self._growing)
        needs_new_tree = num_started < max(self._sizes) and (
            self._overlap or not self._growing
        )
        return (
            [*self._growing, _PartialTrees(self.lanes)]
            if needs_new_tree
            else self._growing
        )

    def _finish(self, partial_tree: _PartialTrees) -> None:
        tree = Tree(
            partial_tree.splits,
            self._rates * optimal_leaf_value(partial_tree.sums, self._penalty),
        )
        self.trees.append(tree)
        self.gains.append(partial_tree.gains)
        self._recent = [*self._recent, tree]


def gradient_grain(examples: Examples) -> float:
    """Return the quantization step for gradients, which is always a power of two."""
    label_range = examples.highest_label - examples.lowest_label
    scale = (
        1.0
        if examples.classes
        else label_range or abs(examples.lowest_label) / 2**GRADIENT_BITS
    )
    return 2.0 ** (np.frexp(scale)[1] - GRADIENT_BITS)
