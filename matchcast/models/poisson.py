"""L2-regularised Poisson regression, fitted with Newton's method.

Spark aggregates the derivatives over the examples. The amount of data collected to the driver per
iteration depends on the number of features and folds, not on the number of rows or tasks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

from matchcast.models import poisson_sums
from matchcast.models.examples import NO_FOLD, Examples
from matchcast.models.poisson_sums import CoefficientEstimate
from matchcast.sources.workspace import materialize_blocks, scratch_scope

log = logging.getLogger(__name__)

L2_PENALTY = 1.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-7
# A relative increase in the loss up to this size may be floating-point rounding error.
LOSS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class PoissonRegression:
    """Predicts ``rate * exp(weights . features)``, so the intercept is the log of the rate.

    A target without a positive mean has no finite intercept; its rate is 0.
    """

    rate: float
    weights: tuple[float, ...]
    converged: bool = True

    outputs = 1

    def predict(
        self, df: DataFrame, features: Sequence[Column], output_cols: Sequence[str]
    ) -> DataFrame:
        """Add the expected count as the single column named in ``output_cols``."""
        return df.withColumn(output_cols[0], self.expected(features))

    def expected(self, features: Sequence[Column]) -> Column:
        weighted_terms = (
            weight * value for weight, value in zip(self.weights, features) if weight
        )
        return self.rate * exp(sum(weighted_terms, lit(0.0)))

    def importances(self) -> np.ndarray:
        """Return the absolute weights, which are comparable because features are standardised."""
        return np.abs(self.weights)

    def save(self, folder: str) -> dict:
        """Return the parameters that ``load`` needs. This model writes no files."""
        return asdict(self)

    @classmethod
    def load(
        cls, folder: str, parameters: dict, num_features: int
    ) -> PoissonRegression:
        weights = tuple(map(float, parameters["weights"]))
        if len(weights) != num_features:
            raise ValueError(f"{len(weights)} weights for {num_features} features")
        return cls(float(parameters["rate"]), weights, parameters["converged"])


def fit_poisson(
    examples: Examples,
    held_out: int = NO_FOLD,
    penalty: float = L2_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> PoissonRegression:
    """Minimise the mean of ``m - label * ln(m)`` plus ``penalty / 2`` times the squared weights.

    The intercept is not penalised, so it absorbs any constant feature, which gets a weight of 0.
    Labels may be negative, since the minimum exists as long as their mean is positive.
    """
    return fit_poisson_folds(examples, [held_out], penalty, max_iterations)[held_out]


@scratch_scope()
def fit_poisson_folds(
    examples: Examples,
    held_out: Iterable[int],
    penalty: float = L2_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, PoissonRegression]:
    """Fit one model per held-out fold, as in ``fit_poisson``. All fits share each pass over the data."""
    solvers = {fold: _NewtonSolver(examples, fold, penalty) for fold in held_out}
    blocks_df = None
    for _ in range(max_iterations):
        estimates = {
            fold: solver.guess
            for fold, solver in solvers.items()
            if not solver.converged
        }
        if not estimates:
            break
        blocks_df = _pack_blocks(examples) if blocks_df is None else blocks_df
        sum_partition = partial(poisson_sums.sum_derivatives, estimates)
        partial_sums_df = blocks_df.mapInArrow(sum_partition, poisson_sums.SUMS_SCHEMA)
        totals = sorted(
            partial_sums_df.groupBy("held_out", "place").sum("total").collect()
        )
        for fold, fold_rows in groupby(totals, lambda row: row.held_out):
            solvers[fold].advance(np.array([total for *_, total in fold_rows]))
    if not all(solver.converged for solver in solvers.values()):
        log.warning(
            "a Poisson fit has not converged after %d iterations", max_iterations
        )
    return {
        fold: solver.fitted(len(examples.columns)) for fold, solver in solvers.items()
    }


def _pack_blocks(examples: Examples) -> DataFrame:
    array_col = array("fold", "weight", "label", *examples.columns).cast(
        "array<double>"
    )
    arrays_df = examples.rows.dropna(subset="fold").select(array_col.alias("cells"))
    blocks_df = arrays_df.mapInArrow(
        poisson_sums.pack_examples, poisson_sums.BLOCK_SCHEMA
    )
    return materialize_blocks(blocks_df)


class _NewtonSolver:
    """Newton solver for one fit. Starts from the mean label and halves steps that increase the loss."""

    def __init__(self, examples: Examples, held_out: int, penalty: float):
        self._rows = examples.weight(held_out)
        self._mean = float(examples.label_mean(held_out)[0]) if self._rows else 0.0
        self._varying = examples.varying_features(held_out) if self._mean > 0 else []
        self.converged = not self._varying
        if self._varying:
            # Shift features towards zero; one far from zero is nearly collinear with the intercept.
            self._centres = np.clip(0.0, *examples.feature_ranges(held_out))[
                self._varying
            ]
            self._ridge = np.append(np.full(len(self._varying), penalty), 0.0)
            self._best = np.append(np.zeros(len(self._varying)), math.log(self._mean))
            self._step = np.zeros_like(self._best)
            self._loss = math.inf

    @property
    def guess(self) -> CoefficientEstimate:
        return CoefficientEstimate(
            self._varying, self._centres, self._best + self._step
        )

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration using the summed loss, gradient and Hessian at the current estimate."""
        coefficients = self.guess.coefficients
        (loss,), gradient, hessian = np.split(
            sums / self._rows, [1, 1 + len(coefficients)]
        )
        loss += self._ridge @ coefficients**2 / 2
        max_loss = self._loss + LOSS_TOLERANCE * (abs(self._loss) + self._mean)
        if not np.isfinite(sums).all() or loss > max_loss:
            self._step /= 2
            return
        hessian = hessian.reshape(len(coefficients), -1) + np.diag(self._ridge)
        self._best, self._loss = coefficients, loss
        self._step = -_solved(hessian, gradient + self._ridge * coefficients)
        # Scale the convergence check: a small weight update matters if its feature has a wide range.
        feature_scales = np.sqrt(np.maximum(hessian.diagonal() / hessian[-1, -1], 1))
        if np.abs(self._step * feature_scales).max() < TOLERANCE:
            self._best, self.converged = coefficients + self._step, True

    def fitted(self, num_features: int) -> PoissonRegression:
        rate = max(self._mean, 0.0)
        weights = np.zeros(num_features)
        if self._varying:
            weights[self._varying] = self._best[:-1]
            rate = math.exp(self._best[-1] - self._best[:-1] @ self._centres)
        return PoissonRegression(rate, tuple(weights.tolist()), self.converged)


def _solved(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the Newton system by scaled least squares to handle mixed units and collinear features."""
    scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    return (
        np.linalg.lstsq(hessian / np.outer(scales, scales), gradient / scales)[0]
        / scales
    )
