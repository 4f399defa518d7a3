"""Tests that streaming output matches batch output across micro-batches, restarts and replays."""

import os
import time
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error

from matchcast.cli import main
from matchcast.operators.extraction import enrich_matches
from matchcast.operators.frames import create_local_dataframe
from matchcast.queries import (
    extraction_sql,
    landing_sql,
    scoring_sql,
    streams_sql,
    usage_sql,
)
from matchcast.queries.scoring import read_deployed_models, build_raw_feature_store
from matchcast.schemas import GRANULARITIES, SNAPSHOT_SCHEMA
from matchcast.sources import landing
from matchcast.sources.tables import read_match_data, read_table, stream_table
from matchcast.streaming import predictions
from matchcast.streaming.clicks import ClickTracker
from matchcast.streaming.features import LateEventUpsert, SourceIngest
from matchcast.streaming.sinks import TransactionalTables, build_replace_changeset
from tests.samples import (
    make_catalogue_document,
    make_goal_document,
    create_landing_data,
    make_match_listing,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def delete_last_commit(root_dir):
    """Delete each checkpoint's last commit to simulate a crash between batch output and commit."""
    for commits_dir in root_dir.rglob("checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def replay(spark, tiny_tables, tmp_path):
    """Stream a table in two hash-split halves, with a simulated crash and restart between them.

    The second half is a backfill: its files are dated a month before those of the first.
    """

    def write_and_stream(table_name, start_stream):
        df = read_table(spark, tiny_tables, table_name)
        for half in (0, 1):
            half_df = df.filter(pmod(F.hash(*df.columns), 2) == half)
            half_df.write.mode("append").parquet(
                f"{tmp_path}/inbox/{table_name}.parquet"
            )
            for file in tmp_path.glob("inbox/*/part-*"):
                os.utime(file, 2 * (time.time() - half * 30 * 86_400,))
            queries = start_stream(stream_table(spark, f"{tmp_path}/inbox", table_name))
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()
            if half == 0:
                delete_last_commit(tmp_path)

    return write_and_stream


def test_click_stream_matches_batch(spark, tiny_tables, tmp_path, replay):
    tracker = ClickTracker(spark, f"{tmp_path}/out")
    replay("prediction_clicks", tracker.start)
    assert_same_rows(tracker.counts(), run_sql(usage_sql.CLICK_REPORT, tiny_tables))
    assert_same_rows(tracker.log(), read_table(spark, tiny_tables, "prediction_clicks"))


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (predictions.FeedPredictions, scoring_sql.FEED_PREDICTIONS),
        (predictions.LatestPredictions, streams_sql.LATEST_PREDICTIONS),
    ],
    ids=["all", "latest"],
)
def test_feed_stream_matches_batch(spark, tiny_tables, tmp_path, replay, kind, sql):
    job = kind(spark, f"{tmp_path}/out")
    models = read_deployed_models(spark, tiny_tables)
    replay("feed_snapshots", lambda snapshots: job.start(snapshots, models))
    expected = run_sql(sql, tiny_tables)
    assert_same_rows(job.read().select(expected.column_names), expected)


@pytest.fixture
def latest_after(spark, tmp_path):
    """Stream (id, fixture, minute, period) snapshots as a batch; return each fixture's latest ID."""
    job = predictions.LatestPredictions(spark, f"{tmp_path}/out")
    start = datetime(2024, 5, 1, tzinfo=UTC)
    payload = '{"success":1,"results":{"period":"%s"}}'

    def run_batch(models, *snapshots):
        rows = [
            (
                snapshot_id,
                fi,
                None,
                minute and start + timedelta(minutes=minute),
                period and payload % period,
            )
            for snapshot_id, fi, minute, period in snapshots
        ]
        writer = create_local_dataframe(spark, rows, SNAPSHOT_SCHEMA).write.mode(
            "append"
        )
        writer.parquet(f"{tmp_path}/feed_snapshots.parquet")
        job.start(
            stream_table(spark, str(tmp_path), "feed_snapshots"), models
        ).awaitTermination()
        return collect_sorted_rows(job.read().select("fi", "snapshot_id"))

    return run_batch


def test_only_latest_snapshot_per_fixture_is_scored(spark, tiny_tables, latest_after):
    models = read_deployed_models(spark, tiny_tables)
    scored_ids = []

    def spy_transform(rows, where):
        scored_ids.extend(collect_sorted_rows(rows.select("snapshot_id")))
        return models["corners"].transform(rows, where)

    models_with_spy = models | {"corners": SimpleNamespace(transform=spy_transform)}
    snapshots = [(n, "ab"[n % 2], n, "1") for n in range(1, 21)]
    assert latest_after(models_with_spy, *snapshots) == [("a", 20), ("b", 19)]
    assert scored_ids == [(19,), (20,)]


def test_latest_handles_null_duplicate_rejected_and_late_snapshots(
    spark, tiny_tables, latest_after
):
    models = read_deployed_models(spark, tiny_tables)
    tied = [(1, "a", 5, "1"), (2, "a", 5, "HT"), (2, "a", 5, "HT")]
    rejected = [(3, "a", 6, "2"), (4, "a", 7, None), (5, "b", 1, "FT")]
    nulls = [
        (6, None, 1, "1"),
        (7, None, 2, "1"),
        (8, "c", 1, "1"),
        (9, "c", None, "1"),
    ]
    assert latest_after(models, *tied, *rejected, *nulls) == [
        ("a", 2),
        ("c", 8),
        (None, 7),
    ]

    expected = [("a", 2), ("c", 11), (None, 7)]
    assert latest_after(models, (10, "a", 4, "1"), (11, "c", 2, "1")) == expected
    assert latest_after(models, (12, "a", 9, "2")) == expected
    assert latest_after({}, (13, "a", 9, "1")) == expected


def test_latest_is_empty_without_models(latest_after):
    assert latest_after({}, (1, "a", 1, "1")) == []


def test_request_stream_matches_batch(spark, tiny_tables, tmp_path, replay):
    job = predictions.RequestResponses(spark, f"{tmp_path}/out")
    store = build_raw_feature_store(spark, tiny_tables)
    models = read_deployed_models(spark, tiny_tables)
    replay("prediction_requests", lambda requests: job.start(requests, store, models))
    expected = run_sql(streams_sql.ALL_RESPONSES, tiny_tables)
    assert_same_rows(job.read().drop("generated_at"), expected)


def test_late_event_upsert_matches_batch(spark, tiny_tables, tmp_path, replay):
    job = LateEventUpsert(spark, f"{tmp_path}/out")
    enriched_matches = enrich_matches(*read_match_data(spark, tiny_tables)[1:])
    replay("match_events", lambda events: job.start(events, enriched_matches))
    assert_same_rows(
        job.read(), run_sql(extraction_sql.TEAM_OUTCOME_FEATURES, tiny_tables)
    )

    rejected_with_events_sql = (
        f"FROM ({extraction_sql.REJECTED_MATCHES}) WHERE event_rows > 0"
    )
    assert_same_rows(job.rejections(), run_sql(rejected_with_events_sql, tiny_tables))


def test_ingest_handles_out_of_order_source_files(spark, tiny_tables, tmp_path, replay):
    job = SourceIngest(spark, f"{tmp_path}/out")
    replay("landed_files", job.start)
    expected = run_sql(landing_sql.MATCH_INGEST_STATES, tiny_tables)
    assert_same_rows(job.matches(), expected.select(job.matches().columns))
    features = run_sql(landing_sql.INGESTED_FEATURES, tiny_tables)
    assert_same_rows(
        job.read("team_sog"), features.select(job.read("team_sog").columns)
    )


def test_ingest_defers_incomplete_matches_and_applies_document_updates(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    job = SourceIngest(spark, output_dir)

    def ingest_and_check(files, expected_ids, competition_type):
        delete_last_commit(tmp_path)
        landing.unpack(create_landing_data(spark, files), data_dir)
        assert (
            main(
                ["stream-documents", "--data", data_dir, "--output", output_dir], spark
            )
            == 0
        )
        for granularity in GRANULARITIES:
            df = job.read(granularity).select("match_id", "competition_type")
            assert collect_sorted_rows(df) == [
                (match_id, competition_type) for match_id in expected_ids
            ]
        return collect_sorted_rows(job.matches().filter("status != 'ingested'"))

    initial_files = {
        "source/competitions/_all.json": make_catalogue_document(),
        "source/matches/1/1.json": [
            make_match_listing(1),
            make_match_listing(1, 2),
            make_match_listing(2),
            make_match_listing(3),
            make_match_listing(4, 7),
        ],
        "source/events/3.json": "[{",
        **{
            f"source/events/{match_id}.json": make_goal_document()
            for match_id in (1, 2, 9)
        },
    }
    pending = [(3, "no_events", 0), (4, "unknown_season", 0), (9, "unlisted_match", 1)]
    assert ingest_and_check(initial_files, [1, 2], "World Cup") == pending
    updated_listing = {
        "source/matches/1/1.json": [make_match_listing(1), make_match_listing(9)]
    }
    assert ingest_and_check(updated_listing, [1, 9], "World Cup") == [
        (2, "unlisted_match", 1)
    ]
    updated_catalogue = [
        {**make_catalogue_document()[0], "competition_name": "Island Trophy"}
    ]
    assert ingest_and_check(
        {"source/competitions/_all.json": updated_catalogue}, [1, 9], "Continental"
    )
    assert collect_sorted_rows(job.unreadable_files()) == [("source/events/3.json",)]


def test_commits_are_atomic_and_compaction_keeps_latest_rows(spark, tmp_path):
    tables = TransactionalTables(
        spark, str(tmp_path), keys={"keyed": "key"}, compact_after=2
    )

    def make_df(*pairs):
        return create_local_dataframe(spark, pairs, "key string, value int")

    tables.commit(0, {"keyed": make_df(("a", 0), (None, 0)), "log": make_df(("a", 0))})
    failing_df = spark.range(1).select(raise_error("lost").cast("string").alias("key"))
    with pytest.raises(Exception, match="lost"):
        tables.commit(1, {"keyed": make_df(("a", 99)), "log": failing_df})
    assert collect_sorted_rows(tables.read("keyed")) == [("a", 0), (None, 0)]

    for batch_id, key in [(1, "b"), (2, None), (3, "b")]:
        tables.commit(
            batch_id,
            {"keyed": make_df((key, batch_id)), "log": make_df((key, batch_id))},
        )
    assert collect_sorted_rows(tables.read("keyed")) == [("a", 0), ("b", 3), (None, 2)]
    assert tables.read("log").count() == 4


def test_batch_touches_only_affected_buckets_and_deletes_survive_compaction(
    spark, tmp_path
):
    tables = TransactionalTables(
        spark, str(tmp_path), keys={"keyed": "id"}, compact_after=2
    )

    def get_bucket_ids(files):
        return {str(file).split("bucket=")[1].split("/")[0] for file in files}

    tables.commit(0, {"keyed": spark.range(200)})
    tables.commit(
        1, {"keyed": build_replace_changeset(spark.range(7, 8), spark.range(0))}
    )
    for batch_id in (2, 3):
        tables.commit(batch_id, {"keyed": spark.range(0)})
    lookup_df = tables.read("keyed", matching=spark.range(7, 8))
    assert lookup_df.isEmpty() and tables.read("keyed").count() == 199
    assert len(get_bucket_ids(tmp_path.glob("keyed/batch=0/bucket=*"))) == 8
    assert (
        len(
            get_bucket_ids(
                [*lookup_df.inputFiles(), *tmp_path.glob("keyed/batch=[1-3]/bucket=*")]
            )
        )
        == 1
    )


def test_cleanup_deletes_only_superseded_batches_from_current_run(spark, tmp_path):
    def commit_batches(batch_ids, retention):
        tables = TransactionalTables(
            spark, str(tmp_path), {"keyed": "id"}, ["whole"], 2, retention
        )
        for batch_id in batch_ids:
            df = spark.range(1).withColumn("value", lit(batch_id))
            tables.commit(batch_id, dict.fromkeys(("keyed", "whole", "log"), df))
        assert (
            collect_sorted_rows(tables.read("keyed"))
            == collect_sorted_rows(tables.read("whole"))
            == [(0, batch_id)]
        )
        assert tables.read("log").count() == batch_id + 1
        return [
            sorted(
                int(folder.name.removeprefix("batch="))
                for folder in tmp_path.glob(f"{name}/*")
            )
            for name in ("keyed", "whole")
        ]

    assert commit_batches([0, 1], timedelta(hours=1)) == [[0, 1], [0, 1]]
    assert commit_batches([2, 3, 4, 5], timedelta(0)) == [[0, 1, 2, 5], [0, 1, 5]]
