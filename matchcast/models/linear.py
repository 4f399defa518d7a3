"""Deployed linear models, given as a table of terms and scored as native expressions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, lit, when

from matchcast.models.base import INTERCEPT, feature_value, output_name
from matchcast.models.specs import COUNT_MODELS, MATCH_OUTCOME
from matchcast.operators.frames import collect_bounded

MAX_TERMS = 10_000


class Term(NamedTuple):
    """One weighted, standardised feature of one class of a model."""

    class_index: int
    feature_no: int
    feature: str
    feature_mean: float
    feature_scale: float
    weight: float

    def scaled(self, available: Collection[str]) -> Column:
        """The standardised feature; 0, its training mean, where it is absent or null."""
        value = feature_value(self.feature, available)
        if (self.feature_mean, self.feature_scale) != (0.0, 1.0):
            value = (value - self.feature_mean) / self.feature_scale
        return coalesce(value, lit(0.0))


@dataclass(frozen=True)
class LinearModel:
    """A model with its scaler built in, so it takes raw features.

    The outcome model applies a softmax to its classes' sums, the count models the exponential,
    and the others nothing.
    """

    name: str
    terms: tuple[Term, ...]

    @property
    def classes(self) -> list[int]:
        return sorted({term.class_index for term in self.terms})

    def input_vector(self, df: DataFrame) -> Column:
        """The standardised features in training order, without the intercept."""
        available = set(df.columns)
        inputs = [
            t for t in self.terms if t.class_index == 0 and t.feature != INTERCEPT
        ]
        return array(*(term.scaled(available) for term in inputs)).cast("array<double>")

    def transform(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        available = set(df.columns)
        sums = defaultdict(float)
        for term in self.terms:
            sums[output_name(self.name, term.class_index)] += term.weight * term.scaled(
                available
            )
        if where is not None:
            sums = {name: when(where, total) for name, total in sums.items()}
        summed = df.withColumns(dict(sums))

        if self.name == MATCH_OUTCOME.name:
            # Written with differences, the softmax holds however large the sums are.
            return summed.withColumns(
                {
                    own: 1 / sum(exp(col(other) - col(own)) for other in sums)
                    for own in sums
                }
            )
        if self.name in {spec.name for spec in COUNT_MODELS}:
            return summed.withColumns({name: exp(name) for name in sums})
        return summed


def load_linear_models(terms: DataFrame) -> dict[str, LinearModel]:
    """The models of a terms table, by name."""
    by_model = defaultdict(list)
    for model, *fields in collect_bounded(
        terms.select("model", *Term._fields), MAX_TERMS, "terms"
    ):
        by_model[model].append(Term(*fields))
    return {
        name: LinearModel(name, tuple(sorted(found)))
        for name, found in by_model.items()
    }


def coefficient_importances(terms: DataFrame) -> DataFrame:
    """Each feature's absolute weight in each model, averaged over the classes."""
    return (
        terms.filter(col("feature") != INTERCEPT)
        .groupBy("model", "feature")
        .agg(
            F.min("feature_no").alias("feature_no"),
            avg(F.abs("weight")).alias("importance"),
        )
    )
