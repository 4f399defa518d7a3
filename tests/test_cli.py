"""Test the CLI commands not covered by ``test_release``."""

import pytest

from matchcast.cli import main
from matchcast.models.registry import ModelRegistry
from matchcast.queries import extraction_sql, landing_sql, scoring_sql, usage_sql
from matchcast.streaming.clicks import ClickTracker
from matchcast.streaming.features import LateEventUpsert
from tests.support import (
    TINY_GRID,
    assert_same_rows,
    boosting_settings,
    get_file_mtimes,
    run_sql,
)


def run(spark, command):
    return main(command.split(), spark)


def test_command_reports_missing_path_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["prepare", "--features", "somewhere"])
    assert "--sets, --scalers" in capsys.readouterr().err


def test_audits_unpacked_directory_and_resumes_extraction_in_place(
    spark, tiny_tables, tmp_path
):
    data_dir = tmp_path / "data"
    reports_dir = tmp_path / "reports"
    assert (
        run(
            spark,
            f"unpack --data {tiny_tables}/landed_files.parquet --output {data_dir}",
        )
        == 0
    )
    assert run(spark, f"audit --data {data_dir} --reports {reports_dir}") == 0
    audit_df = spark.read.parquet(f"{reports_dir}/file_audit")
    assert_same_rows(audit_df, run_sql(landing_sql.FILE_AUDIT, tiny_tables))

    resume_command = f"extract-documents --data {data_dir} --features {data_dir}/features --reports {reports_dir}"
    assert run(spark, resume_command) == 0
    actions = run_sql(landing_sql.RESUMED_EXTRACTION, tiny_tables).to_pylist()
    expected = {
        f"context={row['source_context']}"
        for row in actions
        if row["action"] == "written"
    }
    assert (
        {path.name for path in data_dir.glob("features/team_sog/context=*")}
        == expected
        != set()
    )


def test_rerun_from_data_directory_skips_extraction_and_keeps_model_versions(
    spark, tiny_tables, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "work"
    assert (
        run(
            spark,
            f"unpack --data {tiny_tables}/landed_files.parquet --output {data_dir}",
        )
        == 0
    )

    def run_and_count_extracted_matches():
        with boosting_settings(TINY_GRID):
            assert (
                run(
                    spark,
                    f"run --data {data_dir} --output {output_dir} --models total_goals",
                )
                == 0
            )
        return (
            spark.read.parquet(f"{output_dir}/reports/extracted_totals")
            .first()
            .match_rows
        )

    assert run_and_count_extracted_matches() > 0
    mtimes_before = get_file_mtimes(data_dir)
    assert (
        run_and_count_extracted_matches() == 0
        and get_file_mtimes(data_dir) == mtimes_before
    )
    runs = [
        ModelRegistry(spark, f"{output_dir}/models").load("total_goals", version).run
        for version in (1, 2)
    ]
    assert runs[0]["train_rows"] == runs[1]["train_rows"] > 0


def test_score_feed_accepts_model_terms_table(spark, tiny_tables, tmp_path):
    input_args = f"--tables {tiny_tables} --deployed {tiny_tables}/model_terms.parquet"
    assert run(spark, f"score-feed {input_args} --output {tmp_path}") == 0
    expected = run_sql(scoring_sql.FEED_PREDICTIONS, tiny_tables)
    predictions_df = spark.read.parquet(f"{tmp_path}/feed_predictions")
    assert_same_rows(
        predictions_df.drop("ts", "model_version", "generated_at"), expected
    )


def test_event_and_click_streams_match_reference_sql(spark, tiny_tables, tmp_path):
    assert (
        run(spark, f"stream-events --tables {tiny_tables} --output {tmp_path}/events")
        == 0
    )
    assert (
        run(spark, f"stream-clicks --tables {tiny_tables} --output {tmp_path}/clicks")
        == 0
    )
    features_df = LateEventUpsert(spark, f"{tmp_path}/events").read()
    assert_same_rows(
        features_df, run_sql(extraction_sql.TEAM_OUTCOME_FEATURES, tiny_tables)
    )
    counts_df = ClickTracker(spark, f"{tmp_path}/clicks").counts()
    assert_same_rows(counts_df, run_sql(usage_sql.CLICK_REPORT, tiny_tables))


def test_training_only_skips_extraction_and_requires_saved_datasets(
    spark, tiny_tables, tmp_path, caplog
):
    assert (
        run(spark, f"run --training-only --tables {tiny_tables} --output {tmp_path}")
        == 1
    )
    assert "no train set" in caplog.text and not list(tmp_path.iterdir())
