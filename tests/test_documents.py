"""Test reading landed JSON documents from individual files and from a packed table."""

import json
from datetime import date

import pytest

from matchcast.plans.extraction import audit_landed_files
from matchcast.sources import documents, landing
from tests.samples import make_goal_document, create_landing_data, make_match_listing
from tests.support import collect_by_key, get_physical_plan, collect_sorted_rows

# Synthetic file bodies that are deliberately malformed.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    '{"index": 1}',
    '[{"index": 1}, {"ind',
    '[{"index": 1}',
    '[{"index": 1}] and more',
    '[{"index": 1}][{"index": 2}]',
    '[{"index": 1}], [{"index": 2}]',
    '[{"index": 1},]',
    '[{"index": 1}, 2]',
    '[{"index": 1}, null]',
    '[[{"index": 1}]]',
    "[{'index': 1}]",
    '[{"index": NaN}]',
    '[{"index": tru}, {"index": 2}]',
]


def collect_file_statuses(spark, bodies):
    files_df = create_landing_data(
        spark, {f"source/events/{n}.json": body for n, body in enumerate(bodies)}
    )
    parsed_df = documents.parse_documents(files_df, documents.EVENTS)
    return [
        status
        for _, status in collect_sorted_rows(
            parsed_df.select("match_id", "file_status").distinct()
        )
    ]


def test_only_valid_json_array_of_objects_is_readable(spark):
    assert set(collect_file_statuses(spark, MALFORMED_BODIES)) == {"unreadable"}
    assert collect_file_statuses(spark, ["[]", " [ {} ]\n"]) == ["empty", "ok"]


def test_file_status_matches_strict_parser_for_every_truncation_and_deleted_character(
    spark,
):
    valid_json = json.dumps(
        [*make_goal_document(), {"index": "x", "type": [1], "extra": {"a": None}}]
    )
    bodies = [valid_json[:offset] for offset in range(len(valid_json))]
    bodies += [
        valid_json[:offset] + valid_json[offset + 1 :]
        for offset in range(len(valid_json))
    ]

    def get_expected_status(body):
        try:
            items = json.loads(body)
        except ValueError:
            return "unreadable"
        return "ok" if all(isinstance(item, dict) for item in items) else "unreadable"

    assert collect_file_statuses(spark, bodies) == list(
        map(get_expected_status, bodies)
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_listing = {
        **make_match_listing("7"),
        "home_score": 1.0,
        "match_date": "2021-02-30",
        "home_team": "A",
    }
    files_df = create_landing_data(
        spark,
        {"source/matches/1/1.json": [invalid_listing, make_match_listing(2**40), {}]},
    )
    rows = collect_by_key(
        documents.parse_documents(files_df, documents.MATCHES), "item_no"
    )
    assert (rows[1].match_id, rows[1].home_score, rows[1].match_date) == (
        None,
        None,
        None,
    )
    assert (rows[1].home_team, rows[1].away_team, rows[1].away_score) == (None, "B", 0)
    assert (rows[2].match_id, rows[2].match_date) == (2**40, date(2022, 11, 20))
    assert rows[3].match_id is None


def test_reports_unreadable_files_and_loads_valid_files(spark, tmp_path, caplog):
    files_df = create_landing_data(
        spark,
        {
            "source/events/1.json": make_goal_document() * 2,
            "source/events/2.json": "[{",
            "source/events/notes.json": make_goal_document(),
        },
    )
    loaded_df = documents.load_documents(
        files_df, documents.EVENTS, str(tmp_path / "events")
    )
    assert collect_sorted_rows(
        documents.records(loaded_df).select("match_id", "item_no", "shot_outcome")
    ) == [
        (1, 1, "Goal"),
        (1, 2, "Goal"),
    ]
    assert collect_sorted_rows(documents.unreadable_files(loaded_df)) == [
        ("source/events/2.json",)
    ]
    assert "skipped the unreadable events files" in caplog.text


def test_document_type_without_files_loads_as_empty(spark, tmp_path):
    loaded_df = documents.load_documents(
        create_landing_data(spark, {}), documents.EVENTS, str(tmp_path / "none")
    )
    assert loaded_df.isEmpty()


def test_each_document_is_parsed_once(spark, sample_tables):
    files_df = landing.read_landing(spark, f"{sample_tables}/landed_files.parquet")
    events_df = documents.records(documents.parse_documents(files_df, documents.EVENTS))
    plan = get_physical_plan(events_df.filter("period = 1"))
    assert (
        plan.count("from_json") == 1 and "StringStartsWith(path,source/events/)" in plan
    )


def test_files_of_other_types_are_not_opened(spark, tmp_path):
    files = {
        "source/events/1.json": make_goal_document(),
        "features/x_team_sog.csv": "match_id\n1\n",
    }
    landing.unpack(create_landing_data(spark, files), str(tmp_path))
    files_df = landing.read_folder(spark, str(tmp_path))
    (tmp_path / "features" / "x_team_sog.csv").unlink()
    assert documents.parse_documents(files_df, documents.EVENTS).count() == 1


def test_unpack_round_trips_files_and_skips_path_traversal(spark, tmp_path):
    files = {
        "source/a b+c%20é.json": "[]\n",
        "features/x.csv": "a\r\n1",
        "source/none.json": None,
    }
    files |= {
        f"source/{name}.json": name
        for name in ("_x", ".x", "2024-05-01T10:00", "_a/b=c")
    }
    unsafe_files = {
        "../outside.txt": "x",
        "/outside.txt": "x",
        "source/../../outside.txt": "x",
    }
    data_dir = tmp_path / "data folder"
    landing.unpack(create_landing_data(spark, files | unsafe_files), str(data_dir))
    assert dict(landing.read_landing(spark, str(data_dir)).collect()) == files
    assert [path.name for path in tmp_path.iterdir()] == ["data folder"]


@pytest.mark.parametrize("loose", [False, True])
def test_audit_reports_file_type_status_and_record_count(spark, tmp_path, loose):
    expected = {
        "source/competitions/a.json": ("[{}, {}]", "competitions", "ok", 2),
        "source/matches/1/2.json": ("[]", "matches", "empty", 0),
        "source/events/3.json": (None, "events", "unreadable", None),
        "source/events/3.JSON": ("[]", "other", "ignored", None),
        "features/x_team_sog.csv": ("a\r\n1\r\n\r\n1\n", "team_sog", "ok", 2),
        "features/x_player_sog.csv": ("a\n", "player_sog", "empty", 0),
        "features/x_team_outcome.csv": ("", "team_outcome", "unreadable", None),
        "features/x_team_sog.csv.tmp": ("a", "other", "ignored", None),
    }
    files_df = create_landing_data(
        spark, {path: body for path, (body, *_) in expected.items()}
    )
    if loose:
        landing.unpack(files_df, str(tmp_path / "data"))
        files_df = landing.read_folder(spark, str(tmp_path / "data"))

    audit_df = audit_landed_files(files_df, str(tmp_path / "reports"))
    assert collect_sorted_rows(audit_df) == sorted(
        (path, *rest) for path, (_, *rest) in expected.items()
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "reports" / "unreadable_files"))
    ) == [
        ("features/x_team_outcome.csv",),
        ("source/events/3.json",),
    ]
