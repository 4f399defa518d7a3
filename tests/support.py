"""Test helpers for comparing results and inspecting query plans."""

import math
import uuid
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from matchcast.models.specs import BOOSTED, Candidate, build_boosting_grid
from matchcast.models.tuning import tune

# Minimal hyperparameter grid for pipeline tests that do not depend on model quality.
TINY_GRID = build_boosting_grid([0.3], [2], [2])


@contextmanager
def boosting_settings(grid: tuple[Candidate, ...]):
    """Temporarily override every model's boosting hyperparameter grid with the given one."""

    def override_grid(spec):
        non_boosted = [
            candidate for candidate in spec.candidates if candidate.family != BOOSTED
        ]
        return replace(spec, candidates=(*grid, *non_boosted))

    def patched_tune(tables, *args):
        return tune(
            {override_grid(spec): table for spec, table in tables.items()}, *args
        )

    with pytest.MonkeyPatch.context() as patch:
        for module in ("plans.training", "queries.training", "models.comparison"):
            patch.setattr(f"matchcast.{module}.tune", patched_tune)
        yield


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by the given columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert list(map(_describe_field, left.schema)) == list(
        map(_describe_field, right.schema)
    )
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    return len(_get_job_ids(spark, action))


def count_shuffled_rows(spark, action) -> int:
    """Run an action and return the total number of shuffle records it writes."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, _get_job_ids(spark, action))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def _get_job_ids(spark, action) -> list[int]:
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(group_id)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _describe_field(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, 0 if value is None else value)
        for value in map(_mask_inexact_value, row)
    ]
    return exact_key, repr(row)


def _mask_inexact_value(value):
    return 0.0 if isinstance(value, float | list | dict) else value


def _close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
