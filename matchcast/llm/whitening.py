"""PCA whitening: project embeddings to uncorrelated, unit-variance principal components.

Spark aggregates the vectors into a covariance matrix, whose size depends only on the dimension. Its
leading eigenvectors are found by contour integration, with the linear solves also run as Spark tasks
(see ``feast``). Applying the model is a projection that needs no shuffle. A fitted model can be saved
and updated incrementally with new vectors without rereading the earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from matchcast.llm.feast import leading_eigenpairs, make_spark_projector
from matchcast.llm.vectors import (
    vectors_to_matrix,
    matrix_to_vectors,
    tree_aggregate_batches,
    valid_vector_or_null,
    infer_dimension,
)
from matchcast.operators.frames import column, create_local_dataframe
from matchcast.sources.workspace import write_and_read

# A covariance matrix of this dimension takes 128 MiB.
MAX_DIMENSION = 4_096
# A standard deviation below this fraction of the mean is treated as rounding error in the mean.
_ROUNDING_TOLERANCE = 1e-12

_MODEL_SCHEMA = (
    "place int, total double, scatter array<double>, axes array<double>, "
    "count long, variances array<double>"
)


class Moments(NamedTuple):
    """The count, sum and scatter matrix of a set of vectors."""

    count: int
    total: np.ndarray
    scatter: np.ndarray

    def merge(self, other: Moments) -> Moments:
        count = self.count + other.count
        mean_diff = self.mean - other.mean
        between_scatter = np.outer(mean_diff, mean_diff) * (
            self.count * other.count / count
        )
        return Moments(
            count,
            self.total + other.total,
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def mean(self) -> np.ndarray:
        return self.total / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (normalized by ``count``)."""
        return self.scatter / max(self.count, 1)


def compute_moments(df: DataFrame, vector: Column, dimension: int) -> Moments:
    """Compute the moments of the valid vectors in one pass, centering them before taking products."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Moments:
        matrix = vectors_to_matrix(batch["vector"], dimension, np.float64)
        centered = matrix - matrix.mean(axis=0)
        return Moments(len(matrix), matrix.sum(axis=0), centered.T @ centered)

    vectors_df = df.select(
        valid_vector_or_null(vector, dimension).alias("vector")
    ).dropna()
    empty_moments = Moments(0, np.zeros(dimension), np.zeros((dimension, dimension)))
    return (
        tree_aggregate_batches(
            vectors_df,
            compute_batch_moments,
            Moments.merge,
            empty_moments.scatter.nbytes,
        )
        or empty_moments
    )


@dataclass(frozen=True)
class Whitening:
    """A whitening model: principal component ``variances`` in descending order and their unit ``axes``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, components: int, of: str = "embedding") -> Whitening:
        """Fit up to ``components`` principal components on all valid vectors, including duplicates.

        A vector is valid if it is finite and has the most common length. Zero-variance directions
        cannot be whitened and are dropped, so empty input or identical vectors give no components.
        Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
        """
        dimension = infer_dimension(df, column(of))
        if dimension > MAX_DIMENSION:
            raise ValueError(
                f"cannot whiten {dimension:,} dimensions, at most {MAX_DIMENSION:,}"
            )
        return cls._solved(
            df.sparkSession, compute_moments(df, column(of), dimension), components
        )

    def extended(
        self, df: DataFrame, components: int, of: str = "embedding"
    ) -> Whitening:
        """Return the model updated incrementally with the new vectors that match its dimension."""
        if not self.moments.count:
            return self.fit(df, components, of)
        new_moments = compute_moments(df, column(of), len(self.moments.total))
        return self._solved(
            df.sparkSession, self.moments.merge(new_moments), components
        )

    @classmethod
    def _solved(
        cls, spark: SparkSession, moments: Moments, components: int
    ) -> Whitening:
        variances, axes = leading_eigenpairs(
            moments.covariance, components, make_spark_projector(spark)
        )
        above_tolerance = np.sqrt(variances) > _ROUNDING_TOLERANCE * (
            np.abs(moments.mean) @ np.abs(axes)
        )
        return cls(moments, variances[above_tolerance], axes[:, above_tolerance])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a Parquet table with one row per dimension."""
        count, total, scatter = self.moments
        per_dimension = enumerate(zip(total, scatter, self.axes))
        rows = [
            (index, *values, count, self.variances) for index, values in per_dimension
        ]
        write_and_read(create_local_dataframe(spark, rows, _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load the exact model written by ``save``."""
        table = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("place")
        )
        if not len(table):
            return cls(
                Moments(0, np.zeros(0), np.zeros((0, 0))), np.zeros(0), np.zeros((0, 0))
            )
        _, total, scatter, axes, counts, variances = (
            np.stack(c.to_numpy()) for c in table.columns
        )
        return cls(Moments(int(counts[0]), total, scatter), variances[0], axes)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def whitened(self, vector: Column) -> Column:
        """Center a vector, project it onto the components and scale to unit variance."""
        mean = self.moments.mean
        weights = self.axes / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return matrix_to_vectors(
                (vectors_to_matrix(vectors, len(mean), np.float64) - mean) @ weights,
                vectors,
            )

        # Mark the UDF as nondeterministic so a filter on the result does not evaluate it twice.
        return project.asNondeterministic()(valid_vector_or_null(vector, len(mean)))

    def transform(self, df: DataFrame, of: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` column, which is null for invalid vectors."""
        return df.withColumn("whitened", self.whitened(column(of)))

    def identity_error(self, df: DataFrame, of: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        The result is close to 0 on the training data and measures drift on new data.
        """
        num_components = len(self.variances)
        whitened_df = df.select(self.whitened(column(of)).alias("whitened"))
        covariance = compute_moments(
            whitened_df, col("whitened"), num_components
        ).covariance
        return float(np.abs(covariance - np.eye(num_components)).max(initial=0))
