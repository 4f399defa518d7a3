"""Test streaming fixture retirement and reactivation against a batch reference over all polls."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from matchcast.operators.frames import create_local_dataframe
from matchcast.queries.scoring import read_deployed_models
from matchcast.schemas import SNAPSHOT_SCHEMA
from matchcast.sources.tables import stream_table
from matchcast.streaming.predictions import ActiveFixtures

START = datetime(2024, 5, 1, tzinfo=UTC)
A_MONTH = 30 * 24 * 60
A_CENTURY = 100 * 365 * 24 * 60


@pytest.fixture
def job(spark, tmp_path):
    return ActiveFixtures(spark, f"{tmp_path}/out")


def predictions(fixtures_df):
    """Map each fixture to its snapshot ID, which these tests set to the poll minute."""
    rows = fixtures_df.select("fi", "snapshot_id").collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.fixture
def poll(spark, tiny_tables, tmp_path, job):
    """Return a function that writes (fixture, minute, period) polls as one batch and restarts the stream."""
    models = read_deployed_models(spark, tiny_tables)
    payload_template = '{"success":1,"results":{"period":"%s"}}'

    def ingest_batch(*polls):
        rows = [
            (n, fi, None, START + timedelta(minutes=n), payload_template % period)
            for fi, n, period in polls
        ]
        writer = (
            create_local_dataframe(spark, rows, SNAPSHOT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
        )
        writer.parquet(f"{tmp_path}/feed_snapshots.parquet")
        query = job.start(stream_table(spark, str(tmp_path), "feed_snapshots"), models)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        return predictions(job.read())

    return ingest_batch


def test_retires_idle_fixtures_and_applies_late_polls_to_active_ones(job, poll):
    assert poll(("a", 10, "HT"), ("b", 11, "HT"), ("c", 12, "FT")) == {
        "a": 10,
        "b": 11,
        "c": None,
    }
    assert poll(("a", 5, "1"), ("a", 95, "FT"), ("d", 70, "2H")) == {"a": 10, "d": None}
    assert poll(("a", 46, "HT")) == {"a": 46, "d": None}
    assert poll(("d", 500, "1"), ("e", 501, "1")) == {"d": 500, "e": 501}
    assert predictions(job.retired()) == {"a": 46, "b": 11, "c": None}


def test_reactivated_fixture_retains_its_prediction(job, poll):
    assert poll(("a", 46, "HT"), ("b", 80, "1"), ("c", 81, "1")) == {"b": 80, "c": 81}
    assert poll(("a", 70, "2H")) == {"a": 46, "b": 80, "c": 81}
    assert job.retired().isEmpty()


def test_outlier_timestamps_do_not_retire_fixtures(job, poll):
    assert poll(("a", 10, "HT"), ("b", 12, "HT"), ("x", A_MONTH, "FT")).keys() >= {
        "a",
        "b",
    }
    active = poll(("a", A_CENTURY, "1"), ("y", A_CENTURY, "1"), ("c", 20, "1"))
    assert active == {"a": 10, "b": 12, "c": 20, "x": None}
    assert sorted(row.fi for row in job.misdated().collect()) == ["a", "y"]


@pytest.mark.parametrize("seed", [1, 2])
def test_results_are_independent_of_batch_boundaries(job, poll, seed):
    rng = random.Random(seed)
    minutes = rng.sample(range(200), 40)
    polls = [
        (rng.choice("abcdefghij"), n, rng.choice(["HT", "FT", "FT"])) for n in minutes
    ]
    boundaries = sorted(rng.sample(range(1, 40), 3))
    for start, end in zip([0, *boundaries], [*boundaries, 40]):
        sorted_polls = sorted(polls[:end], key=lambda record: record[1])
        last_seen = {fi: minute for fi, minute, _ in sorted_polls}
        latest_snapshot = dict.fromkeys(last_seen) | {
            fi: n for fi, n, period in sorted_polls if period == "HT"
        }
        active = {
            fi
            for fi in last_seen
            if last_seen[fi] >= sorted(last_seen.values())[-2:][0] - 30
        }
        assert poll(*polls[start:end]) == {fi: latest_snapshot[fi] for fi in active}
        assert predictions(job.retired()) == {
            fi: latest_snapshot[fi] for fi in last_seen.keys() - active
        }
