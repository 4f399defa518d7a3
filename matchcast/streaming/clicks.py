"""Streaming click log and running click counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchcast.operators.usage import click_report
from matchcast.streaming.sinks import TransactionalTables, append_to_log, read_log


class ClickTracker:
    """Appends every click to a log and maintains a running count per prediction type.

    The state is one counter per type, so no watermark is needed and late clicks are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log_folder = f"{folder}/log"
        self._tables = TransactionalTables(
            spark, f"{folder}/report", snapshots=["counts"]
        )

    def start(
        self, clicks: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            append_to_log(clicks, self._log_folder, interval),
            self._tables.start(
                click_report(clicks),
                lambda counts: {"counts": counts},
                "complete",
                interval,
            ),
        ]

    def log(self) -> DataFrame:
        return read_log(self._spark, self._log_folder)

    def counts(self) -> DataFrame:
        return self._tables.read("counts")
