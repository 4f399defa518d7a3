"""Streaming jobs that score the live feed and prediction requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from matchcast.models.base import Model
from matchcast.models.specs import RELEASE_VERSION
from matchcast.operators.feed import OK, is_ok, extract_snapshot_features
from matchcast.operators.frames import last_per_key, union_sources
from matchcast.operators.requests import answer_requests, answer_feed_snapshots
from matchcast.operators.scoring import (
    FEED_PREDICTION_COLUMNS,
    MARKET_MODELS,
    score_snapshots,
    with_prediction_metadata,
)
from matchcast.schemas import LIVE_STATISTICS
from matchcast.sources.workspace import materialize
from matchcast.streaming.sinks import (
    TransactionalTables,
    append_to_log,
    read_log,
    build_replace_changeset,
)

# Fixtures are polled every few minutes, so one with no polls for this long has finished.
IDLE_TIMEOUT = timedelta(minutes=30)
# Number of fixtures that must reach a timestamp before the feed's event-time clock advances to it.
CLOCK_QUORUM = 2


def _versioned_prediction_columns(version: str) -> list[str | Column]:
    return [*FEED_PREDICTION_COLUMNS, lit(version).alias("model_version")]


class FeedPredictions:
    """Appends one row per snapshot, with either its predictions or its rejection status."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def start(
        self,
        snapshots: DataFrame,
        models: Mapping[str, Model],
        version: str = RELEASE_VERSION,
        interval: str | None = None,
    ) -> StreamingQuery:
        predictions = with_prediction_metadata(
            score_snapshots(snapshots, models), version
        )
        return append_to_log(predictions, self._folder, interval)

    def read(self) -> DataFrame:
        return read_log(self._spark, self._folder)


class FeedMarkets:
    """Appends one response per snapshot and market, so a missing model affects only its market."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def start(
        self,
        snapshots: DataFrame,
        models: Mapping[str, Model],
        version: str = RELEASE_VERSION,
        interval: str | None = None,
        markets: Sequence[str] = tuple(MARKET_MODELS),
    ) -> StreamingQuery:
        responses = with_prediction_metadata(
            answer_feed_snapshots(snapshots, models, version, markets)
        )
        return append_to_log(responses, self._folder, interval)

    def read(self) -> DataFrame:
        return read_log(self._spark, self._folder)


class LatestPredictions:
    """Upserts the latest valid prediction for each fixture, as served to polling clients.

    A late-arriving snapshot never overwrites a newer one. Fixtures never expire, so the table
    grows by one row per fixture; use ``ActiveFixtures`` for bounded state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = TransactionalTables(spark, folder, keys={"latest": "fi"})

    def start(
        self,
        snapshots: DataFrame,
        models: Mapping[str, Model],
        version: str = RELEASE_VERSION,
        interval: str | None = None,
    ) -> StreamingQuery:
        id_columns = ("fi", "snapshot_id", "ts")
        valid_snapshots = extract_snapshot_features(snapshots).filter(is_ok())
        statistics = valid_snapshots.select(
            *id_columns, "competition_type", *LIVE_STATISTICS
        )

        def get_latest_per_fixture(df: DataFrame) -> DataFrame:
            return last_per_key(df, ["fi"], ["ts", "snapshot_id"])

        def process_batch(batch: DataFrame) -> dict[str, DataFrame]:
            # Score after the shuffle, since statistics compress better than predictions.
            scored = score_snapshots(
                get_latest_per_fixture(batch).withColumn("status", lit(OK)), models
            )
            updates = scored.filter(is_ok()).select(
                *id_columns, *_versioned_prediction_columns(version)
            )
            if self._tables.has("latest"):
                updates = get_latest_per_fixture(
                    self._tables.with_stored("latest", materialize(updates))
                )
            return {"latest": updates}

        return self._tables.start(statistics, process_batch, interval=interval)

    def read(self) -> DataFrame:
        return self._tables.read("latest")


class ActiveFixtures:
    """Maintains the latest prediction for each fixture still being polled, with bounded state.

    Any poll, even a rejected one, keeps a fixture active, so its half-time prediction remains
    available through the second half. A fixture is retired once the feed's event-time clock is more
    than ``idle_timeout`` past its last poll. It then moves to a keyed archive table, from which a
    later poll restores it with its prediction. The result is therefore independent of arrival
    order and batch boundaries.

    The clock is the latest timestamp reached by ``quorum`` distinct fixtures, so a single bad
    timestamp cannot advance it. Polls dated more than ``idle_timeout`` ahead of wall-clock time
    are quarantined and never affect the state, however many there are.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        idle_timeout: timedelta = IDLE_TIMEOUT,
        quorum: int = CLOCK_QUORUM,
    ):
        self._tables = TransactionalTables(
            spark, folder, keys={"retired": "fi"}, snapshots=["active"]
        )
        self._idle_after = idle_timeout
        self._quorum = quorum

    def start(
        self,
        snapshots: DataFrame,
        models: Mapping[str, Model],
        version: str = RELEASE_VERSION,
        interval: str | None = None,
    ) -> StreamingQuery:
        prediction = struct(
            "ts", "snapshot_id", *_versioned_prediction_columns(version)
        )
        polls = score_snapshots(snapshots, models).select(
            "fi",
            col("ts").alias("last_polled_at"),
            when(is_ok(), prediction).alias("prediction"),
        )
        return self._tables.start(polls, self._retire_idle, interval=interval)

    def read(self) -> DataFrame:
        """Return the active fixtures. Predictions are null until a fixture has a valid snapshot."""
        return self._tables.read("active").select(
            "fi", "last_polled_at", "prediction.*"
        )

    def retired(self) -> DataFrame:
        """Return the last state of each retired fixture."""
        return self._tables.read("retired").select(
            "fi", "last_polled_at", "prediction.*"
        )

    def misdated(self) -> DataFrame:
        """Return fixtures with quarantined polls, with the latest such timestamp per batch."""
        return self._tables.read("misdated")

    def _retire_idle(self, polls: DataFrame) -> dict[str, DataFrame]:
        polled_at = col("last_polled_at")
        has_valid_ts = coalesce(
            polled_at <= datetime.now(UTC) + self._idle_after, lit(False)
        )
        incoming = materialize(
            _get_latest_state(polls, "fi", has_valid_ts.alias("is_dated"))
        )
        states = incoming.filter("is_dated").drop("is_dated")
        new_keys = states.select("fi")
        if self._tables.has("active"):
            active = self._tables.read("active")
            new_keys = new_keys.join(active, "fi", "left_anti")
            states = union_sources(
                [states, active, self._tables.read("retired", new_keys)]
            )
            states = materialize(_get_latest_state(states, "fi"))

        latest_polls = (
            states.select(polled_at).orderBy(polled_at.desc()).limit(self._quorum)
        )
        is_active = polled_at >= latest_polls.agg(F.min(polled_at)).scalar() - lit(
            self._idle_after
        )
        return {
            "active": states.filter(is_active),
            "retired": build_replace_changeset(new_keys, states.filter(~is_active)),
            "misdated": incoming.filter("NOT is_dated").select("fi", "last_polled_at"),
        }


def _get_latest_state(states: DataFrame, *group_by: str | Column) -> DataFrame:
    """Return the latest poll time and prediction for each group.

    The prediction struct starts with its timestamp and snapshot ID, so ``max`` picks the latest.
    """
    aggregations = (
        F.max(name).alias(name) for name in ("last_polled_at", "prediction")
    )
    return states.groupBy(*group_by).agg(*aggregations)


class RequestResponses:
    """Appends one response per stored or live request."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = TransactionalTables(spark, folder)

    def start(
        self,
        requests: DataFrame,
        store: DataFrame,
        models: Mapping[str, Model],
        version: str = RELEASE_VERSION,
        interval: str | None = None,
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame) -> dict[str, DataFrame]:
            return {
                "responses": with_prediction_metadata(
                    answer_requests(batch, store, models, version)
                )
            }

        return self._tables.start(requests, process_batch, interval=interval)

    def read(self) -> DataFrame:
        return self._tables.read("responses")
