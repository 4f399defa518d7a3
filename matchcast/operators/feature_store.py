"""Feature store for scoring by match ID: first-half features only, one row per match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchcast.models.specs import get_specs_for_granularity
from matchcast.operators.frames import first_per_key, union_sources
from matchcast.schemas import TEAM_OUTCOME, TEAM_SOG, TRAIN

STORE_KEY = ["granularity", "match_id"]
STORE_GRANULARITIES = (TEAM_OUTCOME, TEAM_SOG)


def get_stored_features(granularity: str) -> list[str]:
    """Return the distinct features used by the models of a granularity."""
    return list(
        dict.fromkeys(
            name
            for spec in get_specs_for_granularity(granularity)
            for name in spec.features
        )
    )


def build_feature_store(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per granularity and match from tables with ``row_id`` and optional ``split``.

    Deduplication prefers train rows over holdout rows, then the lowest ``row_id``. Features
    missing from a granularity are null.
    """

    def deduplicate_matches(granularity: str, df: DataFrame) -> DataFrame:
        is_holdout = col("split") != TRAIN if "split" in df.columns else lit(False)
        projected = df.dropna(subset="match_id").select(
            "match_id",
            "row_id",
            is_holdout.alias("held_out"),
            "competition_type",
            *(name for name in get_stored_features(granularity) if name in df.columns),
        )
        deduplicated = first_per_key(
            projected, ["match_id"], ["held_out", "row_id"]
        ).drop("held_out")
        return deduplicated.select(lit(granularity).alias("granularity"), "*")

    return union_sources(
        deduplicate_matches(granularity, df) for granularity, df in tables.items()
    )
