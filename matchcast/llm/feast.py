"""Compute the leading eigenpairs of a covariance matrix with FEAST contour integration.

Integrating the resolvent around a circle gives a projector onto the eigenvectors whose eigenvalues
lie inside it (Polizzi, 2009). A quadrature rule reduces the integral to a few complex shifted
linear solves. Rayleigh-Ritz extracts the eigenpairs from the projected subspace, and Sylvester's
law of inertia gives the expected eigenvalue count per interval, so none can be missed.

The linear solves dominate the cost and are independent of each other. All intervals therefore
iterate in lockstep, with one Spark job per iteration covering every interval and quadrature node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from matchcast.llm.vectors import tree_aggregate_batches

# Nodes on the upper half circle. The rule damps an eigenvalue two radii from the centre by 2^-32.
QUADRATURE_NODES = 16
# Bisect intervals with more than INTERVAL_SIZE eigenvalues, unless their relative width is within
# _CLUSTER_WIDTH.
INTERVAL_SIZE, _CLUSTER_WIDTH = 8, 1e-3
MAX_ITERATIONS = 12
# Tolerances relative to the matrix norm: the largest eigenvalue treated as 0, and rounding error.
NEGLIGIBLE, _ROUNDING = 1e-12, 2e-14
# Target directions have a filter response of at least 0.5. Responses below this value are noise.
_MIN_FILTER_RESPONSE = 1e-3
# Number of Householder reflections to accumulate before applying them as one matrix product.
_PANEL_SIZE = 32


class Interval(NamedTuple):
    """A spectral interval containing ``count`` eigenvalues."""

    low: float
    high: float
    count: int


class Contour(NamedTuple):
    """A circle in the complex plane and a block of vectors to project onto its eigenspace."""

    centre: float
    radius: float
    block: np.ndarray


Projector = Callable[[np.ndarray, Sequence[Contour]], list[np.ndarray]]


def project(
    matrix: np.ndarray, contours: Sequence[Contour], solves: Iterable[int] | None = None
) -> list[np.ndarray]:
    """Project each block using the trapezoid rule, or return partial sums for the given ``solves``.

    Solves are indexed by contour, then by node. Solves on the lower half circle are skipped because
    they are the complex conjugates of those on the upper half.
    """
    projections = [np.zeros_like(contour.block) for contour in contours]
    for solve_id in (
        range(len(contours) * QUADRATURE_NODES) if solves is None else solves
    ):
        contour_idx, node = divmod(solve_id, QUADRATURE_NODES)
        centre, radius, block = contours[contour_idx]
        offset = radius * np.exp(1j * np.pi * (node + 0.5) / QUADRATURE_NODES)
        shifted = np.negative(matrix, dtype=complex)
        shifted[np.diag_indices_from(shifted)] += centre + offset
        projections[contour_idx] += (
            offset * np.linalg.solve(shifted, block)
        ).real / QUADRATURE_NODES
    return projections


def project_in_tasks(
    spark: SparkSession, matrix: np.ndarray, contours: Sequence[Contour]
) -> list[np.ndarray]:
    """Run ``project`` on Spark, broadcasting the matrix and distributing the solves over tasks."""
    sc = spark.sparkContext
    num_solves = len(contours) * QUADRATURE_NODES
    broadcast_inputs = sc.broadcast((matrix, [tuple(contour) for contour in contours]))

    def project_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        shared_matrix, contour_tuples = broadcast_inputs.value
        return project(
            shared_matrix,
            [Contour(*fields) for fields in contour_tuples],
            batch["id"].to_pylist(),
        )

    try:
        solve_ids_df = spark.range(
            0, num_solves, 1, min(num_solves, sc.defaultParallelism)
        )
        return tree_aggregate_batches(
            solve_ids_df,
            project_batch,
            lambda left, right: list(map(np.add, left, right)),
        )
    finally:
        broadcast_inputs.destroy()


def make_spark_projector(spark: SparkSession) -> Projector:
    return partial(project_in_tasks, spark)


class InertiaCounter:
    """Counts eigenvalues from the signs of the pivots of ``matrix - shift = L D L^T``.

    The matrix is first tridiagonalised with Householder reflections, which preserves its spectrum
    and makes each factorisation run in linear time.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = np.array(matrix, float)
        self._diagonal = []
        self._couplings = [0.0]
        while len(submatrix):
            submatrix = self._reduce_panel(submatrix)

    def _reduce_panel(self, matrix: np.ndarray) -> np.ndarray:
        """Tridiagonalise the leading panel of columns and return the trailing submatrix.

        Within the panel, the updated matrix ``matrix - left @ right`` is never materialised.
        """
        width = min(_PANEL_SIZE, len(matrix))
        left = np.zeros((len(matrix), 2 * width))
        right = np.zeros((2 * width, len(matrix)))
        for col in range(width):
            entries = matrix[col:, col] - left[col:] @ right[:, col]
            below = slice(col + 1, None)
            reflector = entries[1:]
            self._diagonal.append(float(entries[0]))
            self._couplings.append(float(reflector @ reflector))
            if self._couplings[-1] > np.finfo(float).tiny:
                reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = 2 * (
                    matrix[below, below] @ reflector
                    - left[below] @ (right[:, below] @ reflector)
                )
                update -= (reflector @ update) * reflector
                left[below, col] = right[width + col, below] = reflector
                left[below, width + col] = right[col, below] = update
        return matrix[width:, width:] - left[width:] @ right[:, width:]

    def above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        pivot, num_positive = 1.0, 0
        for entry, coupling in zip(self._diagonal, self._couplings):
            pivot = entry - shift - coupling / pivot or -(_ROUNDING**2)
            num_positive += pivot > 0
        return num_positive

    def between(self, low: float, high: float) -> int:
        return self.above(low) - self.above(high)

    def clear_cut(self, low: float, high: float) -> float | None:
        """Return a split point near the midpoint with no eigenvalue close to it, or ``None``."""
        margin = max((high - low) * 1e-6, _ROUNDING)
        candidates = (
            low + fraction * (high - low)
            for fraction in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65)
        )
        return next(
            (
                point
                for point in candidates
                if not self.between(point - margin, point + margin)
            ),
            None,
        )


def leading_eigenpairs(
    matrix: np.ndarray, count: int, projector: Projector = project
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues in descending order, with unit eigenvectors as columns.

    The matrix must be symmetric. Eigenvalues up to about ``NEGLIGIBLE`` times its norm are omitted.
    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Signs are
    normalised so that each vector's largest-magnitude entry is positive.
    """
    values = np.zeros(0)
    vectors = np.zeros((len(matrix), 0))
    norm = np.linalg.norm(matrix)
    if not norm:
        return values, vectors
    scaled = matrix / norm
    inertia = InertiaCounter(scaled)
    lower_bound = inertia.clear_cut(0, 2 * NEGLIGIBLE) or NEGLIGIBLE
    intervals = _partition_spectrum(inertia, lower_bound, 1.125)
    top_intervals = list(
        takewhile(lambda interval: inertia.above(interval.high) < count, intervals)
    )
    for interval_values, interval_vectors in eigenpairs_in_intervals(
        scaled, top_intervals, inertia, projector
    ):
        values = np.append(values, interval_values)
        vectors = np.hstack([vectors, interval_vectors])
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
    )
    return values[:count] * norm, (vectors * np.sign(largest_entries))[:, :count]


def _partition_spectrum(
    inertia: InertiaCounter, low: float, high: float
) -> Iterator[Interval]:
    """Recursively bisect a range into intervals with few eigenvalues each, in descending order."""
    count = inertia.between(low, high)
    should_split = count > INTERVAL_SIZE and high - low > max(
        _CLUSTER_WIDTH * high, NEGLIGIBLE
    )
    if should_split and (split_point := inertia.clear_cut(low, high)) is not None:
        yield from _partition_spectrum(inertia, split_point, high)
        yield from _partition_spectrum(inertia, low, split_point)
    elif count:
        yield Interval(low, high, count)


def eigenpairs_in_intervals(
    matrix: np.ndarray,
    intervals: Sequence[Interval],
    inertia: InertiaCounter,
    projector: Projector = project,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return all eigenpairs in each interval, in descending order, for a matrix of norm 1.

    Raises ``ArithmeticError`` if the number of converged eigenpairs does not match an interval's
    count after ``MAX_ITERATIONS``.
    """
    solvers = [_SubspaceIteration(matrix, interval, inertia) for interval in intervals]
    for iteration in range(MAX_ITERATIONS + 1):
        if not (pending := [solver for solver in solvers if not solver.is_done]):
            return [(solver.values, solver.vectors) for solver in solvers]
        if iteration < MAX_ITERATIONS:
            projections = projector(matrix, [solver.contour() for solver in pending])
            for solver, projected in zip(pending, projections, strict=True):
                solver.extract(projected)
    raise ArithmeticError(
        f"found {len(pending[0].values)} eigenvalues in {pending[0].interval}"
    )


class _SubspaceIteration:
    """Subspace iteration state for one interval, including its converged eigenpairs."""

    def __init__(self, matrix: np.ndarray, interval: Interval, inertia: InertiaCounter):
        self.interval = interval
        self.values = np.zeros(0)
        self.vectors = matrix[:, :0]
        self._matrix, self._basis, self._generator = (
            matrix,
            self.vectors,
            np.random.default_rng(0),
        )
        self._centre = (interval.low + interval.high) / 2
        width = interval.high - interval.low
        self._radius = width / 2
        self._fresh = inertia.between(self._centre - width, self._centre + width) + 2

    @property
    def is_done(self) -> bool:
        return len(self.values) == self.interval.count

    def contour(self) -> Contour:
        """Build the next contour from the current basis, augmented with random vectors.

        The first iteration uses enough random vectors to cover all nearby eigenvalues.
        """
        random_vectors = self._generator.normal(size=(len(self._matrix), self._fresh))
        return Contour(
            self._centre,
            self._radius,
            np.linalg.qr(np.hstack([self._basis, random_vectors])).Q,
        )

    def extract(self, projected: np.ndarray) -> None:
        (low, high, _), self._fresh = self.interval, 1
        self._basis, responses, _ = np.linalg.svd(projected, full_matrices=False)
        values, vectors = _rayleigh_ritz(
            self._matrix, self._basis[:, responses > _MIN_FILTER_RESPONSE]
        )
        residuals = np.linalg.norm(self._matrix @ vectors - vectors * values, axis=0)
        converged = np.flatnonzero(
            (low < values) & (values <= high) & (residuals <= _ROUNDING)
        )[::-1]
        self.values, self.vectors = values[converged], vectors[:, converged]


def _rayleigh_ritz(
    matrix: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values, coordinates = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ coordinates
