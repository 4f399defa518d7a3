"""Test cleaning, enrichment, scaling, profiling and storage of feature tables."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from matchcast.operators import cleaning, profiling
from matchcast.operators.feature_store import build_feature_store
from matchcast.operators.frames import create_local_dataframe
from matchcast.operators.history import compute_player_history_averages
from matchcast.operators.scaling import Scaler
from matchcast.plans import preparation as jobs
from matchcast.queries import preparation, preparation_sql
from matchcast.sources.prepared import FeatureStore, PreparedSets
from matchcast.sources.tables import ARCHIVE_TABLES
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
)

PLAYER_SCHEMA = (
    "row_id bigint, player_id bigint, match_id bigint, match_date date, "
    "total_sog bigint, source_context string"
)


@pytest.fixture
def team_rows(spark):
    return create_local_dataframe(
        spark,
        [
            (1, 1, 0, 2.0, 1, None, "wc2022"),
            (2, 2, 0, 1.0, 2, None, "wc2022"),
            (3, 3, 0, math.nan, 3, None, "ligue1_2021_2022"),
            (4, 4, 0, 3.0, 4, None, "WC2022"),
            (5, None, 0, math.inf, None, None, None),
        ],
        "row_id bigint, match_id bigint, ht_corners_diff bigint, total_goals double, "
        "ht_shots_home bigint, ft_shots_home bigint, source_context string",
    )


def test_cleaning_imputes_medians_except_for_id_columns(team_rows):
    cleaned_df = cleaning.clean_and_enrich(team_rows, "team_outcome")
    rows = collect_by_key(cleaned_df, "row_id")
    assert "ht_corners_diff" not in cleaned_df.columns
    assert (rows[3].total_goals, rows[5].total_goals, rows[5].ht_shots_home) == (
        2.0,
        2.0,
        2.5,
    )
    assert (rows[5].match_id, rows[5].ft_shots_home) == (None, None)
    assert collect_sorted_rows(
        cleaning.clean_and_enrich(cleaned_df, "team_outcome")
    ) == collect_sorted_rows(cleaned_df)


def test_constant_column_is_kept_for_other_granularities(team_rows):
    assert (
        "ht_corners_diff"
        in cleaning.drop_constant_columns(team_rows, "team_sog").columns
    )


def test_competition_type_backfill(team_rows):
    def get_backfilled_types(df):
        backfilled_df = cleaning.backfill_competition_type(df).sort("row_id")
        return [row.competition_type for row in backfilled_df.collect()]

    partial_df = team_rows.withColumn(
        "competition_type", when(col("row_id") == 1, "Given")
    )
    assert get_backfilled_types(team_rows) == [
        "World Cup",
        "World Cup",
        "Domestic League",
        "Other",
        "Other",
    ]
    assert get_backfilled_types(partial_df)[:2] == ["Given", "World Cup"]
    assert get_backfilled_types(partial_df.drop("source_context"))[:2] == [
        "Given",
        None,
    ]
    assert set(get_backfilled_types(team_rows.drop("source_context"))) == {"Other"}


def test_world_cup_interaction_uses_raw_player_id(spark):
    contexts = ["ligue1", "showcase", "comp431_s1", "Womens_World_Cup", None]
    players_df = create_local_dataframe(
        spark, enumerate(contexts, 10), "player_id bigint, source_context string"
    )
    enriched_df = cleaning.enrich(players_df, "player_sog").sort("player_id")
    assert [row.player_id_x_world_cup for row in enriched_df.collect()] == [
        0,
        11,
        12,
        13,
        0,
    ]


def test_scaler_uses_population_stddev_and_skips_labels(team_rows):
    assert Scaler.fit(team_rows).statistics == {
        "ht_corners_diff": (0.0, 1.0),
        "ht_shots_home": (2.5, pytest.approx(1.118034)),
        "ft_shots_home": (None, None),
    }


def test_medians_can_be_computed_from_train_split_only(spark):
    total_goals = when(col("id") > 0, col("id") ** 2).alias("total_goals")
    df = spark.range(12).select(col("id").alias("row_id"), total_goals)
    rows = collect_by_key(
        jobs.prepare_table(df, "team_sog", medians_from_train=True)[0], "row_id"
    )
    train_values = [
        row.total_goals
        for row_id, row in rows.items()
        if row_id and row.split == "train"
    ]
    assert rows[0].total_goals == np.median(train_values)


def test_standardises_features_with_train_statistics_and_skips_targets(
    spark, sample_tables
):
    scaled_pdf = (
        preparation.scaled_training_rows(spark, sample_tables)
        .toPandas()
        .set_index("row_id")
    )
    imputed_pdf = run_sql(
        preparation_sql.imputed_archive_sql("team_sog"), sample_tables
    ).to_pandas()
    imputed_pdf = imputed_pdf.set_index("row_id").loc[scaled_pdf.index]
    features = [name for name in scaled_pdf if name.startswith(("ht_", "ft_"))]
    train_pdf = imputed_pdf.loc[scaled_pdf.split == "train", features]
    assert len(features) == 10
    assert (scaled_pdf.split == "holdout").sum() == math.ceil(len(scaled_pdf) / 10)
    assert np.allclose(
        scaled_pdf[features],
        (imputed_pdf[features] - train_pdf.mean()) / train_pdf.std(ddof=0),
    )
    assert scaled_pdf.total_goals.equals(imputed_pdf.total_goals)


def test_prepared_sets_and_scalers_are_overwritten_and_raise_when_missing(
    spark, tmp_path, team_rows
):
    prepared_sets = PreparedSets.inside(spark, str(tmp_path))
    for df in (team_rows, team_rows.where("row_id = 1")):
        jobs.prepare_tables({"team_sog": df}, prepared_sets)
    assert collect_sorted_rows(
        prepared_sets.read("team_sog").select("row_id", "split")
    ) == [(1, "holdout")]
    assert prepared_sets.read_scaler("team_sog").statistics["ht_shots_home"] == (
        None,
        None,
    )
    with pytest.raises(FileNotFoundError, match="no train set of team_sog"):
        prepared_sets.read("team_sog", "train")
    with pytest.raises(FileNotFoundError, match="no scaler of player_sog"):
        prepared_sets.read_scaler("player_sog")


def test_refuses_to_overwrite_directory_with_unrelated_content(
    spark, tmp_path, team_rows
):
    (tmp_path / "team_sog" / "context=cup").mkdir(parents=True)
    misconfigured_sets = PreparedSets(spark, str(tmp_path), f"{tmp_path}/scalers")
    with pytest.raises(FileExistsError, match="holds context=cup"):
        misconfigured_sets.write(
            "team_sog", team_rows.withColumn("split", lit("train"))
        )


def test_feature_store_prefers_train_rows_then_lowest_row_id(spark):
    df = create_local_dataframe(
        spark,
        [
            (1, 7, "holdout", 1.0),
            (3, 7, "train", 3.0),
            (2, 7, "train", None),
            (4, 8, "holdout", 4.0),
        ],
        "row_id bigint, match_id bigint, split string, ht_shots_home double",
    ).withColumns({"competition_type": lit("Other"), "total_goals": lit(9)})
    assert collect_sorted_rows(build_feature_store({"team_sog": df})) == [
        ("team_sog", 7, 2, "Other", None),
        ("team_sog", 8, 4, "Other", 4.0),
    ]


def test_feature_store_returns_unscaled_features(spark, tmp_path, team_rows):
    prepared_sets = PreparedSets.inside(spark, str(tmp_path))
    store = FeatureStore(spark, f"{tmp_path}/store")
    doubled_df = team_rows.withColumn("ht_shots_home", col("ht_shots_home") * 2)
    jobs.prepare_tables(
        {"team_outcome": team_rows, "team_sog": doubled_df}, prepared_sets
    )
    jobs.build_store_from_prepared_sets(prepared_sets, store)
    rows = collect_by_key(store.read_raw(), "granularity", "match_id")
    assert len(rows) == 8
    assert rows["team_outcome", 3].ht_shots_home == pytest.approx(3)
    assert rows["team_sog", 3].ht_shots_home == pytest.approx(6)


def test_merge_keeps_first_row_per_match_and_is_idempotent(spark, tmp_path):
    archive_df = create_local_dataframe(
        spark,
        [(2, 1, 5.0), (1, 1, math.nan)],
        "row_id bigint, match_id bigint, total_goals double",
    )
    files_df = create_local_dataframe(
        spark,
        [("b", 1, 2, 8.0), ("a", 2, 2, 7.0), ("a", 3, 1, 6.0), ("a", 4, None, 9.0)],
        "path string, line_no bigint, match_id bigint, total_goals double",
    )
    table_path = f"{tmp_path}/table"
    sources = {"archive": archive_df, "files": files_df}
    assert collect_sorted_rows(
        jobs.merge_into_table({"archive": archive_df}, table_path)
    ) == [(1, None, "archive", 2)]
    merged_rows = collect_sorted_rows(jobs.merge_into_table(sources, table_path))
    assert merged_rows == [(1, None, "archive", 2), (2, 7.0, "files", 2)]
    assert (
        collect_sorted_rows(jobs.merge_into_table(sources, table_path)) == merged_rows
    )


def test_merge_ignores_uncommitted_files_from_interrupted_run(spark, tmp_path):
    sources = {
        "archive": create_local_dataframe(
            spark, [(1, 1)], "row_id bigint, match_id bigint"
        )
    }
    table_path = tmp_path / "table"
    jobs.merge_into_table(sources, str(table_path))
    for part_file in list(table_path.rglob("*.parquet")):
        uncommitted_dir = part_file.parent / "_temporary" / "0" / "task_0"
        uncommitted_dir.mkdir(parents=True, exist_ok=True)
        part_file.rename(uncommitted_dir / part_file.name)
    assert jobs.merge_into_table(sources, str(table_path)).count() == 1


def test_history_excludes_current_match(spark):
    rows = [
        (n, 10, n, date(2023, 1, n), sog, "cup") for n, sog in [(1, 1), (2, 3), (3, 5)]
    ]
    history_df = compute_player_history_averages(
        create_local_dataframe(spark, rows, PLAYER_SCHEMA)
    )
    assert collect_sorted_rows(history_df.select("match_id", "avg_sog_before")) == [
        (1, None),
        (2, 1.0),
        (3, 2.0),
    ]


@pytest.mark.parametrize("slices", [7, 150])
def test_history_is_exact_when_hot_key_spans_partitions(
    spark, tmp_path, configure, slices
):
    rng = random.Random(slices)
    rows = [
        (
            row_id,
            rng.choice([5, 5, 5, rng.randrange(10)]),
            rng.randrange(400),
            rng.choice(
                [None, *(date(2020, 1, 1) + timedelta(days) for days in range(20))]
            ),
            rng.choice([None, 0, 1, 4]),
            rng.choice([None, "cup", "league", f"rare{row_id % 40}"]),
        )
        for row_id in range(500)
    ]
    players_df = create_local_dataframe(spark, rows, PLAYER_SCHEMA)
    players_df.write.parquet(f"{tmp_path}/player_archive.parquet")
    configure(
        {
            "spark.sql.shuffle.partitions": str(slices),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    history_df = compute_player_history_averages(players_df)
    configure({"spark.sql.shuffle.partitions": "8"})
    assert_same_rows(
        history_df, run_sql(preparation_sql.PLAYER_HISTORY_AVERAGE, str(tmp_path))
    )


def create_appearances_df(spark, num_rows: int, player_id_expr: str):
    """Create one appearance per match, deriving the player ID from a SQL expression over ``id``."""
    return spark.range(0, num_rows, 1, 4).selectExpr(
        "id AS row_id",
        f"bigint({player_id_expr}) AS player_id",
        "id AS match_id",
        "date_add(DATE '2020-01-01', int(id % 900)) AS match_date",
        "id % 3 AS total_sog",
        "'cup' AS source_context",
    )


def test_history_shuffles_unskewed_data_once(spark):
    players_df = create_appearances_df(spark, 10_000, "id % 50")
    assert (
        count_shuffled_rows(
            spark, lambda: compute_player_history_averages(players_df).collect()
        )
        < 11_000
    )


def test_history_splits_only_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history_df = compute_player_history_averages(
        create_appearances_df(spark, 10_000, "if(id % 2 = 0, 0, id % 50)")
    )
    partition_ids_df = history_df.select(
        "player_id", "earlier_matches", spark_partition_id().alias("task")
    )
    partitions_per_player = (
        partition_ids_df.toPandas().groupby("player_id").task.nunique()
    )
    assert partitions_per_player[0] > 1 and set(partitions_per_player.drop(0)) == {1}


@pytest.mark.parametrize("others", [0, 200], ids=["hot", "ordinary"])
def test_history_handles_null_and_duplicate_keys(spark, others):
    day1, day2, day3 = (date(2023, 1, day) for day in (1, 2, 3))
    edge_case_rows = [
        (-9, None, 1, day1, 2, None),
        (-8, None, 2, day2, 4, None),
        (-7, -1, None, day1, 1, "cup"),
        (-6, -1, None, day3, 9, "cup"),
        (-5, -1, 1, None, 9, "cup"),
        (-4, -1, 1, day1, 9, "cup"),
        (-3, -1, 2, day2, None, "league"),
        (-2, -1, 3, day3, 5, "cup"),
        (-1, -1, 3, day1, 9, "league"),
    ]
    players_df = create_local_dataframe(spark, edge_case_rows, PLAYER_SCHEMA).union(
        create_appearances_df(spark, others, "id")
    )
    history_df = compute_player_history_averages(players_df).where(
        "player_id IS NULL OR player_id < 0"
    )
    assert collect_sorted_rows(history_df) == [
        (-1, 2, day2, 1, 1.0, 1.0, None),
        (-1, 3, day3, 2, 1.0, 1.0, 1.0),
        (-1, None, day1, 0, None, None, None),
        (None, 1, day1, 0, None, None, None),
        (None, 2, day2, 1, 2.0, 2.0, None),
    ]


def test_history_handles_empty_input(spark):
    assert compute_player_history_averages(
        create_local_dataframe(spark, [], PLAYER_SCHEMA)
    ).isEmpty()


def test_profiling_handles_constant_and_all_null_columns(team_rows):
    profile = collect_by_key(
        profiling.detect_constant_columns(team_rows), "column_name"
    )
    assert tuple(profile["ht_corners_diff"])[1:] == (5, 0, 0.0, 0.0, True)
    assert tuple(profile["total_goals"])[1:] == (3, 2, 1.0, 3.0, False)
    assert tuple(profile["ft_shots_home"])[1:] == (0, 5, None, None, False)

    correlations = collect_by_key(
        profiling.compute_feature_target_correlation(team_rows, ["total_goals"]),
        "feature",
    )
    assert (
        correlations["ht_corners_diff"].pair_rows,
        correlations["ht_corners_diff"].correlation,
    ) == (3, None)
    expected = np.corrcoef([1, 2, 4], [2, 1, 3])[0, 1]
    assert correlations["ht_shots_home"].correlation == pytest.approx(expected)
    assert (
        profiling.compute_feature_target_correlation(
            team_rows.limit(0), ["total_goals"]
        ).count()
        == 2
    )


def assert_approximate_median(values, median):
    max_per_side = math.ceil(0.501 * len(values))
    assert (values < median).sum() <= max_per_side and (
        values > median
    ).sum() <= max_per_side


def test_approximate_median_of_high_cardinality_column(spark):
    df = spark.range(0, 200_000, 1, 16).select(F.hash("id").alias("x"))
    median = profiling.compute_approximate_medians(df).first().median_value
    assert_approximate_median(df.toArrow()["x"].to_numpy(), median)


def test_approximate_medians_of_archive_tables(spark, sample_tables):
    archives = {
        granularity: run_sql(f"FROM {table}", sample_tables).to_pandas()
        for granularity, table in ARCHIVE_TABLES.items()
    }
    rows = preparation.approximate_medians(spark, sample_tables).collect()
    assert len(rows) == 37 + 12 + 4
    for row in rows:
        values = archives[row.granularity][row.column_name]
        assert (row.present_rows, row.missing_rows) == (
            values.count(),
            values.isna().sum(),
        )
        assert_approximate_median(values.dropna(), row.median_value)


def test_scaler_fits_wide_table_without_explode(spark, monkeypatch):
    column_names = [f"a.{i}" for i in range(23)]
    values = np.random.default_rng(5).normal(size=(50, 23)) * np.arange(1, 24)
    rows = [
        *values.tolist(),
        *([missing_value] * 23 for missing_value in (None, math.nan, -math.inf)),
    ]
    wide_df = create_local_dataframe(
        spark, rows, ", ".join(f"`{name}` double" for name in column_names)
    )
    original_collect = type(wide_df).collect
    plans = []

    def record_plan_and_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(wide_df), "collect", record_plan_and_collect)
    statistics = Scaler.fit(wide_df).statistics
    assert list(statistics) == column_names
    expected = np.column_stack([values.mean(axis=0), values.std(axis=0)])
    np.testing.assert_allclose(list(statistics.values()), expected, rtol=1e-12)
    assert (
        len(plans) == 1
        and "explode" not in plans[0]
        and "hashpartitioning" not in plans[0]
    )
    assert Scaler.fit(wide_df.limit(0)).statistics == dict.fromkeys(
        column_names, (None, None)
    )


def test_imputation_skips_nan_check_for_integer_columns(spark):
    df = spark.range(3).selectExpr(
        "nullif(id, 1) a", "nullif(id, 1) b", "double('nan') c"
    )
    assert "nanvl" not in get_physical_plan(
        cleaning.fill_missing_values(df, {"a": 0.5})
    )
    imputed_df = cleaning.fill_missing_values(df, {"a": 0.5, "b": None, "c": 7.0})
    assert {dtype for _, dtype in imputed_df.dtypes} == {"double"}
    assert imputed_df.collect() == [(0.0, 0.0, 7.0), (0.5, None, 7.0), (2.0, 2.0, 7.0)]
