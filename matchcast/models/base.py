"""The shared model interface and naming conventions for feature and output columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from matchcast.models.specs import ModelSpec
from matchcast.operators.frames import collect_bounded, column
from matchcast.schemas import OUTCOME_CLASSES

INTERCEPT = "intercept"
TYPE_PREFIX = "competition_type_"
MAX_COMPETITION_TYPES = 1_000


class Model(Protocol):
    """Interface for models that the scoring operators apply to batch or streaming DataFrames."""

    name: str

    @property
    def classes(self) -> Sequence[int]:
        """The class indices that the model outputs; only 0 for a regression model."""

    def transform(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Add one ``output_name`` column per class, null for rows that do not match ``where``."""


def output_name(model_name: str, class_index: int = 0) -> str:
    return f"output_{model_name}_{class_index}"


def output_names(spec: ModelSpec) -> list[str]:
    num_classes = len(OUTCOME_CLASSES) if spec.is_classifier else 1
    return [output_name(spec.name, class_index) for class_index in range(num_classes)]


def output_column(spec: ModelSpec) -> Column:
    """Return the output column of a regression model."""
    return col(output_name(spec.name))


def output_columns(spec: ModelSpec) -> list[Column]:
    """Return all output columns: one for a regression model; home, draw and away for the classifier."""
    return [col(name) for name in output_names(spec)]


def get_type_indicators(train_df: DataFrame) -> list[str]:
    """Return the one-hot feature names of the training set's competition types, in code point order."""
    types_df = train_df.select("competition_type").dropna().distinct()
    type_rows = collect_bounded(types_df, MAX_COMPETITION_TYPES, "competition types")
    return sorted(TYPE_PREFIX + row.competition_type for row in type_rows)


def feature_value(feature: str, available_columns: Collection[str]) -> Column:
    """Return a feature's column expression, or null if its source is not in ``available_columns``.

    A one-hot indicator is 1 only on an exact competition type match, so unseen types are all zeros.
    """
    if feature == INTERCEPT:
        return lit(1.0)
    if feature.startswith(TYPE_PREFIX) and "competition_type" in available_columns:
        competition_type = feature.removeprefix(TYPE_PREFIX)
        return col("competition_type").eqNullSafe(competition_type).cast("double")
    return (column(feature) if feature in available_columns else lit(None)).cast(
        "double"
    )
