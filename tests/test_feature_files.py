"""Tests for reading and writing feature CSV files and resuming extraction."""

import csv
import io
import uuid
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from matchcast.functions.text import csv_cells, parse_date, parse_id, parse_number
from matchcast.operators import extraction
from matchcast.operators.frames import create_local_dataframe
from matchcast.operators.profiling import summarize_ingest
from matchcast.plans.extraction import (
    filter_events_by_matches,
    extract_feature_files,
    extract_from_documents,
)
from matchcast.schemas import FEATURE_COLUMNS, GRANULARITIES
from matchcast.sources import feature_files, landing, lines
from matchcast.sources.feature_files import load_feature_tables, parse_landed_features
from matchcast.sources.manifest import list_files
from tests.samples import (
    CUP,
    LEAGUE,
    SINGLE_MATCH_EVENTS,
    make_catalogue_document,
    make_event,
    make_goal_document,
    create_landing_data,
    make_match_listing,
    match,
    create_match_data,
)
from tests.support import get_file_mtimes, get_physical_plan, collect_sorted_rows

MIXED_LAYOUTS = {
    "new_team_sog.csv": "match_id,total_goals,source_context\n1,2,given\n\n2,n/a,\n",
    "wc2022_team_sog.csv": "\ufefftotal_goals,match_id\r\n3.0,7.0\r\n4\r\n",
    "bare_team_sog.csv": "match_id,total_goals\n",
    "left_team_sog.csv.tmp": "match_id\n9\n",
}
MIXED_RECORDS = [
    (1, 1, 2.0, "given"),
    (1, 7, 3.0, "wc2022"),
    (2, 2, None, None),
    (2, None, 4.0, "wc2022"),
]
MIXED_COLUMNS = ("line_no", "match_id", "total_goals", "source_context")


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def apply_to_texts(spark, function, texts):
    df = create_local_dataframe(spark, enumerate(texts), "place int, text string")
    return [
        row[1] for row in sorted(df.select("place", function(col("text"))).collect())
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=6), min_size=2, max_size=5), min_size=1
    )
)
def test_csv_cells_parses_standard_quoting(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply_to_texts(spark, csv_cells, buffer.getvalue().splitlines()) == records


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            parse_number,
            {"2.0": 2.0, "-1e2": -100.0, ".5": 0.5, "5d": None, "NaN": None},
        ),
        (parse_number, {"1e999": None, "0x1p3": None, "": None, None: None}),
        (
            parse_id,
            {"7": 7, "7.0": 7, "7e1": 70, "7.5": None, "n/a": None, "9" * 30: None},
        ),
        (
            parse_id,
            {"9007199254740993.0": 9007199254740993, "9223372036854775808.0": None},
        ),
        (
            parse_date,
            {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2020-2-9": None},
        ),
    ],
)
def test_parses_typed_values(spark, parse, cases):
    assert apply_to_texts(spark, parse, cases) == list(cases.values())


def test_unions_folder_files_by_column_name(spark, tmp_path):
    tables = load_feature_tables(
        spark, write_files(tmp_path, MIXED_LAYOUTS), require_all=False
    )
    assert (
        collect_sorted_rows(tables["team_sog"].select(*MIXED_COLUMNS)) == MIXED_RECORDS
    )


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    contexts = [".dotted", "10:00 a+b%", "_old", "_x=1"]
    files = {
        f"{context}_team_sog.csv": "match_id\r\n\r\n1\r\n2\n" for context in contexts
    }
    df = load_feature_tables(spark, write_files(tmp_path, files), require_all=False)[
        "team_sog"
    ]
    assert collect_sorted_rows(
        df.select("path", "source_context", "line_no", "match_id")
    ) == [
        (f"{context}_team_sog.csv", context, number, number)
        for context in contexts
        for number in (1, 2)
    ]


def test_unions_landed_files_by_column_name(spark):
    files_df = create_landing_data(
        spark, {f"features/{name}": text for name, text in MIXED_LAYOUTS.items()}
    )
    records_df = parse_landed_features(files_df, MIXED_COLUMNS[1:])
    assert collect_sorted_rows(records_df.select(*MIXED_COLUMNS)) == MIXED_RECORDS


def test_raises_when_granularity_has_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="team_outcome, player_sog"):
        load_feature_tables(spark, write_files(tmp_path, MIXED_LAYOUTS))


def test_keeps_unknown_columns_and_infers_their_types(spark, tmp_path):
    files = {
        "x_team_sog.csv": "\ufeffmatch_id,xg.home,venue\n1,1.5,12 Dock Road\n2,n/a,7\n"
    }
    df = load_feature_tables(spark, write_files(tmp_path, files), require_all=False)[
        "team_sog"
    ]
    assert collect_sorted_rows(df.select("match_id", "`xg.home`", "venue")) == [
        (1, 1.5, "12 Dock Road"),
        (2, None, "7"),
    ]


def test_preserves_line_numbers_when_file_is_split_across_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    text = "total_goals,match_id\r\n" + "".join(
        f"0,{n}\r\n\r\n" for n in range(1, 4001)
    )
    folder = write_files(tmp_path, {"big_team_sog.csv": text})
    df = load_feature_tables(spark, folder, require_all=False)["team_sog"]
    assert collect_sorted_rows(df.select("line_no", "match_id")) == [
        (n, n) for n in range(1, 4001)
    ]


@pytest.mark.parametrize("range_bytes", [1, 7])
def test_handles_byte_ranges_ending_mid_line(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(lines, "BYTES_PER_BATCH", range_bytes)
    text = "\ufeff\r\n\nid,name\r\n1,Łódź Кубок\n\n\r\n2,\r\n3,x\r"
    folder = write_files(tmp_path, {"a": text, "b": "\n\n", "c": "id", "d": ""})
    lines_df = lines.read_lines(
        lines.build_line_index(list_files(spark, folder), folder), folder
    )
    assert collect_sorted_rows(
        lines_df.select("path", "header", "line_no", "line")
    ) == [
        *(
            ("a", "id,name", *line)
            for line in enumerate(["id,name", "1,Łódź Кубок", "2,", "3,x"])
        ),
        ("c", "id", 0, "id"),
    ]


def test_reads_large_file_in_one_mib_chunks(spark, tmp_path):
    folder = write_files(tmp_path, {"a": "".join(f"{n:099}\n" for n in range(40_000))})
    index_df = lines.build_line_index(list_files(spark, folder), folder)
    assert index_df.agg(F.max("size")).first()[0] <= 2**20
    matching_line_count = count_if(col("line").cast("bigint") == col("line_no"))
    counts_df = lines.read_lines(index_df, folder).agg(count("*"), matching_line_count)
    assert collect_sorted_rows(counts_df) == [(40_000, 40_000)]


def test_loading_checkpoints_only_the_line_index(spark, tmp_path):
    text = "match_id,note\n" + "".join(f"{n},{uuid.uuid4()}\n" for n in range(20_000))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(get_file_mtimes(checkpoint_dir))
    tables = load_feature_tables(
        spark, write_files(tmp_path, {"x_team_sog.csv": text}), False
    )
    assert tables["team_sog"].select("note").distinct().count() == 20_000
    assert (
        sum(
            path.stat().st_size
            for path in get_file_mtimes(checkpoint_dir).keys() - files_before
        )
        < len(text) / 20
    )


@pytest.fixture
def two_seasons(spark):
    name = ' Łódź, "the" \\ Кубок '
    events = [*SINGLE_MATCH_EVENTS, make_event(1, 1, "Shot", name, 5, name, match_id=2)]
    return create_match_data(
        spark, events, [match(1), match(2, 2, home=name), match(3)]
    )


def test_feature_tables_round_trip(spark, tmp_path, two_seasons):
    extract_feature_files(*two_seasons, f"{tmp_path}/features", f"{tmp_path}/reports")
    tables = load_feature_tables(spark, f"{tmp_path}/features")
    for granularity, columns in FEATURE_COLUMNS.items():
        # A missing player name is written as an empty CSV field, which is read back as null.
        expected_df = getattr(extraction, granularity)(*two_seasons).replace("", None)
        assert set(tables[granularity].select(*columns).collect()) == set(
            expected_df.collect()
        )
    rejected_df = spark.read.parquet(f"{tmp_path}/reports/rejected_matches")
    assert collect_sorted_rows(rejected_df) == [(3, "no_events", 0)]


def test_restart_skips_completed_contexts_and_force_adds_no_duplicates(
    spark, tmp_path, two_seasons
):
    stale_csv = "match_id,total_goals,total_sog\n99,9,9\n"
    completed_files = {
        f"{CUP}_{granularity}.csv": stale_csv for granularity in GRANULARITIES
    }
    features_dir = write_files(
        tmp_path / "features", {**completed_files, f"{LEAGUE}_team_sog.csv": stale_csv}
    )

    def run_extraction(force=False):
        extract_feature_files(*two_seasons, features_dir, f"{tmp_path}/reports", force)
        return collect_sorted_rows(
            load_feature_tables(spark, features_dir)["team_sog"].select("match_id")
        )

    assert run_extraction() == [(2,), (99,)]
    mtimes_before = get_file_mtimes(tmp_path / "features")
    assert run_extraction() == [(2,), (99,)]
    assert get_file_mtimes(tmp_path / "features") == mtimes_before
    rejected_df = spark.read.parquet(f"{tmp_path}/reports/rejected_matches")
    assert collect_sorted_rows(rejected_df) == [(3, "no_events", 0)]
    assert run_extraction(force=True) == [(1,), (2,)]


def test_filters_events_of_processed_matches_before_aggregation(spark, two_seasons):
    events_df, matches_df, _ = two_seasons
    plan = get_physical_plan(
        extraction.count_team_actions(
            filter_events_by_matches(matches_df.limit(1), events_df)
        )
    )
    assert plan.rindex("HashAggregate") < plan.index("BroadcastHashJoin")


def test_extraction_reports_counts_and_sanitized_names(spark, tmp_path):
    inputs = create_match_data(
        spark, SINGLE_MATCH_EVENTS, [match(1, away="B\r\nB"), match(2)]
    )
    extract_feature_files(*inputs, f"{tmp_path}/features", str(tmp_path))
    expected = {
        "extracted_contexts": [(CUP, "written", 1, 1, 4)],
        "extracted_totals": [(1, 1, 1, 4)],
        "names_with_line_breaks": [(1, "away_team", "B\r\nB", "team_outcome")],
    }
    for name, rows in expected.items():
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}")) == rows


def test_splits_large_context_into_part_files_with_stable_row_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_files, "ROWS_PER_FILE", 50)
    context_col = (
        when(col("id") < 390, "hot").otherwise("long" * 100).alias("source_context")
    )
    skewed_df = spark.range(400).select(col("id").alias("match_id"), context_col)

    def write_and_load_ids(name, df):
        feature_files.write_feature_files({"team_outcome": df}, f"{tmp_path}/{name}")
        tables = load_feature_tables(spark, f"{tmp_path}/{name}", require_all=False)
        return dict(tables["team_outcome"].select("row_id", "match_id").collect())

    ids = write_and_load_ids("first", skewed_df)
    assert sorted(ids.values()) == list(range(400))
    assert len(list(tmp_path.glob("first/team_outcome/context=hot/*.csv"))) > 2
    assert write_and_load_ids("second", skewed_df.repartition(3)) == ids


def test_replaces_line_breaks_with_spaces_without_translate(
    spark, tmp_path, monkeypatch
):
    original_writer = feature_files._csv_writer
    plans = []

    def spy_writer(df):
        plans.append(get_physical_plan(df))
        return original_writer(df)

    monkeypatch.setattr(feature_files, "_csv_writer", spy_writer)
    names = {"a\r\nb": "a  b", "\nÖ\r⚽\n": " Ö ⚽ ", "plain": "plain", None: None}
    records = [(match_id, name, "cup") for match_id, name in enumerate(names)]
    input_df = create_local_dataframe(
        spark, records, "match_id bigint, home_team string, source_context string"
    )
    feature_files.write_feature_files({"team_outcome": input_df}, str(tmp_path))
    loaded_df = load_feature_tables(spark, str(tmp_path), require_all=False)[
        "team_outcome"
    ]
    assert dict(loaded_df["match_id", "home_team"].collect()) == dict(
        enumerate(names.values())
    )
    assert plans and not any("translate(" in plan for plan in plans)


def test_empty_extraction_reports_zero_totals(spark, tmp_path):
    inputs = create_match_data(spark, [], [match(1)])
    extract_feature_files(*inputs, f"{tmp_path}/features", f"{tmp_path}/reports")
    tables = load_feature_tables(spark, f"{tmp_path}/features", require_all=False)
    assert collect_sorted_rows(summarize_ingest(tables)) == [("ALL", 0, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_extraction_from_documents_completes_and_is_idempotent(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    extra_seasons = [
        {**make_catalogue_document()[0], "season_id": season_id}
        for season_id in (2, 3, None)
    ]
    files_df = create_landing_data(
        spark,
        {
            "source/competitions/all.json": make_catalogue_document() * 2
            + extra_seasons,
            "source/matches/1/1.json": [
                make_match_listing(1),
                make_match_listing(1),
                make_match_listing(2, home_score=None),
                {},
            ],
            "source/matches/2/1.json": [make_match_listing(3), make_match_listing(4)],
            "source/matches/1/2.json": [],
            "source/matches/1/3.json": "[{",
            "source/events/1.json": make_goal_document(10) + make_goal_document(11),
            "source/events/2.json": make_goal_document(),
            "source/events/3.json": make_goal_document(player_id=None),
            "source/events/4.json": "[{",
            "source/events/99.json": "[{",
        },
    )

    def run_extraction():
        return collect_sorted_rows(
            extract_from_documents(
                files_df, f"{tmp_path}/features", f"{tmp_path}/reports"
            )
        )

    def read_report(name):
        return spark.read.parquet(f"{tmp_path}/reports/{name}")

    assert [row[1:] for row in run_extraction()] == [
        ("written", 2, 2, 4),
        ("empty", 0, 0, 0),
        ("no_match_list", 0, 0, 0),
        ("written", 1, 1, 0),
    ]
    assert collect_sorted_rows(
        read_report("rejected_matches").select("match_id", "reason")
    ) == [
        (2, "missing_score"),
        (4, "no_events"),
        (None, "missing_id"),
    ]
    assert (
        read_report("unreadable_files").count(),
        read_report("seasons_without_matches").count(),
    ) == (2, 1)
    tables = load_feature_tables(spark, f"{tmp_path}/features")
    assert collect_sorted_rows(summarize_ingest(tables))[0] == ("ALL", 3, 3, 4, 5, 3, 4)

    mtimes_before = get_file_mtimes(tmp_path / "features")
    assert [row[1] for row in run_extraction()] == [
        "skipped",
        "empty",
        "no_match_list",
        "skipped",
    ]
    assert get_file_mtimes(tmp_path / "features") == mtimes_before


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_restart_does_not_read_event_files_of_processed_matches(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    documents = {
        "source/competitions/all.json": make_catalogue_document(),
        "source/matches/1/1.json": [
            make_match_listing(match_id) for match_id in range(1, 30)
        ],
        "source/matches/2/1.json": [make_match_listing(30), make_match_listing(31)],
        **{
            f"source/events/{match_id}.json": make_goal_document()
            for match_id in range(1, 32)
        },
        **{
            f"features/{CUP}_{granularity}.csv": "match_id\n"
            for granularity in GRANULARITIES
        },
    }
    landing.unpack(create_landing_data(spark, documents), str(tmp_path))
    files_df = landing.read_folder(spark, str(tmp_path))
    for match_id in range(1, 30):
        (tmp_path / f"source/events/{match_id}.json").unlink()
    actions_df = extract_from_documents(
        files_df, f"{tmp_path}/features", f"{tmp_path}/reports"
    )
    assert collect_sorted_rows(actions_df) == [
        (CUP, "skipped", 0, 0, 0),
        (LEAGUE, "written", 2, 0, 2),
    ]
