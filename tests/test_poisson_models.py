"""Test Poisson regression against a NumPy reference implementation of Newton's method."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from matchcast.models.examples import NO_FOLD, ExampleTable
from matchcast.models.poisson import fit_poisson
from matchcast.models.registry import ModelRegistry
from matchcast.models.specs import (
    CORNERS,
    COUNT_MODELS,
    POISSON,
    SHOT_FEATURES,
    Candidate,
)
from matchcast.models.tuning import tune
from matchcast.operators.frames import create_local_dataframe
from matchcast.plans import count_models
from matchcast.queries import training
from matchcast.queries.preparation_sql import imputed_archive_sql
from matchcast.sources.tables import read_archive
from tests.support import collect_by_key, count_jobs, run_sql


def build_design_matrix(pdf, features):
    scaled = (pdf[list(features)] - pdf[list(features)].mean()) / pdf[
        list(features)
    ].std(ddof=0)
    indicators = pd.get_dummies(pdf[["competition_type"]], dtype=float)
    return pd.concat([scaled, indicators], axis=1).assign(intercept=1.0)


def fit_poisson_newton(design, target):
    x, y = design.to_numpy(), target.to_numpy()
    ridge = np.diag(design.columns != "intercept").astype(float)
    weights = np.where(design.columns == "intercept", math.log(y.mean()), 0.0)
    for _ in range(30):
        mean = np.exp(x @ weights)
        gradient = x.T @ (mean - y) / len(y) + ridge @ weights
        weights -= np.linalg.solve(x.T * mean @ x / len(y) + ridge, gradient)
    return pd.Series(weights, design.columns)


def load_imputed_archive(granularity, tables_dir):
    return (
        run_sql(imputed_archive_sql(granularity), tables_dir)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )


def test_coefficients_minimise_penalised_loss(spark, sample_tables):
    pdf = load_imputed_archive("team_outcome", sample_tables)
    expected = {
        (spec.name, feature): weight
        for spec in COUNT_MODELS
        for feature, weight in fit_poisson_newton(
            build_design_matrix(pdf, spec.features), pdf[spec.target]
        ).items()
    }
    coefficients = training.fit_poisson_models(spark, sample_tables).collect()
    assert {row[:2]: row.coefficient for row in coefficients} == pytest.approx(
        expected, abs=1e-9
    )


def test_cross_validation_and_registered_model_match_reference(
    spark, sample_tables, tmp_path
):
    pdf = load_imputed_archive("team_outcome", sample_tables)
    registry = ModelRegistry(spark, str(tmp_path))
    archive_df = read_archive(spark, sample_tables, "team_outcome")
    results = collect_by_key(
        count_models.cross_validate_poisson(archive_df, registry), "model", "fold"
    )
    assert len(results) == 15
    for spec in COUNT_MODELS:
        design = build_design_matrix(pdf, spec.features)
        target = pdf[spec.target]
        fold_maes = []
        for fold, validation_ids in enumerate(np.array_split(pdf.index, 5)):
            weights = fit_poisson_newton(
                design.drop(validation_ids), target.drop(validation_ids)
            )
            fold_maes.append(
                (np.exp(design.loc[validation_ids] @ weights) - target[validation_ids])
                .abs()
                .mean()
            )
            assert results[spec.name, fold][2:4] == pytest.approx(
                (len(validation_ids), fold_maes[-1]), 1e-9
            )
        assert results[spec.name, 0][4:] == pytest.approx(
            (np.mean(fold_maes), np.std(fold_maes))
        )

        registered = registry.load(spec.name)
        assert registered.run["chosen"]["fold_scores"] == pytest.approx(fold_maes)
        assert registered.model.predictor.weights == pytest.approx(
            fit_poisson_newton(design, target)[:-1].tolist()
        )


def test_shots_on_goal_models_train_only_on_non_null_targets(spark, sample_tables):
    design = build_design_matrix(
        load_imputed_archive("team_sog", sample_tables), SHOT_FEATURES
    )
    raw_pdf = run_sql("FROM sog_archive", sample_tables).to_pandas().set_index("row_id")
    market_pdf = (
        training.team_sog_market(spark, sample_tables).toPandas().set_index("row_id")
    )
    for side in ("home", "away"):
        labels = raw_pdf[f"ft_sog_{side}"].dropna()
        expected = np.exp(design @ fit_poisson_newton(design.loc[labels.index], labels))
        assert np.allclose(
            market_pdf[f"expected_sog_{side}"].sort_index(), expected, rtol=1e-9
        )


def test_skips_targets_without_positive_mean(spark, tiny_tables):
    outcomes_df = read_archive(spark, tiny_tables, "team_outcome").withColumns(
        {"total_red_cards": lit(0), "total_yellow_cards": lit(None).cast("bigint")}
    )
    coefficients_df = count_models.poisson_coefficients(outcomes_df)
    assert {row.model for row in coefficients_df.collect()} == {"corners"}
    shots_df = read_archive(spark, tiny_tables, "team_sog").withColumn(
        "ft_sog_home", lit(0)
    )
    row = count_models.team_sog_market(shots_df).first()
    assert row.expected_sog_home is None and row.expected_sog_away > 0


def test_reports_non_convergence_at_max_iterations(spark, caplog):
    df = create_local_dataframe(
        spark, [(0.0, 1.0), (1.0, 9.0), (2.0, 0.0)], "x double, y double"
    )
    examples = ExampleTable.count(df, ["x", "absent"], {"y": col("y")}).by_target["y"]
    assert fit_poisson(examples).converged and fit_poisson(examples).weights[1] == 0
    assert not fit_poisson(examples, max_iterations=1).converged
    assert "has not converged" in caplog.text


@pytest.mark.parametrize("held_out", [NO_FOLD, 0])
def test_fits_negative_counts_without_clipping(spark, held_out):
    pdf = pd.DataFrame(
        {"x": [0, 0, 1, 2, 3, 4], "y": [-1, -1, 9, 14, 2, 20], "fold": [0] * 6}
    )
    pdf.loc[2:, "fold"] = 1
    table = ExampleTable.count(
        spark.createDataFrame(pdf), ["x"], {"y": col("y")}, col("fold")
    )
    model = fit_poisson(table.by_target["y"], held_out)
    train_pdf = pdf[pdf.fold != held_out]
    expected = fit_poisson_newton(
        train_pdf[["x"]].assign(intercept=1.0), train_pdf.y
    ).tolist()
    assert [*model.weights, math.log(model.rate)] == pytest.approx(expected, abs=1e-7)
    assert model.converged


def test_training_tolerates_negative_counts_in_archive(spark, tiny_tables, tmp_path):
    # Inject a synthetic negative count into every 40th row.
    corners = when(col("row_id") % 40 == 0, -4).otherwise(col("total_corners"))
    archive_df = read_archive(spark, tiny_tables, "team_outcome").withColumn(
        "total_corners", corners
    )
    archive_df.write.parquet(f"{tmp_path}/outcome_archive.parquet")
    pdf = load_imputed_archive("team_outcome", str(tmp_path))
    spec = COUNT_MODELS[0]
    expected = fit_poisson_newton(
        build_design_matrix(pdf, spec.features), pdf[spec.target]
    ).to_dict()
    coefficients_df = training.fit_poisson_models(spark, str(tmp_path)).where(
        col("model") == spec.name
    )
    assert pdf[spec.target].min() == -4
    assert dict(coefficients_df.drop("model").collect()) == pytest.approx(
        expected, abs=1e-8
    )


def test_extra_folds_and_refit_add_no_spark_jobs(spark):
    spec = replace(CORNERS, name="y", candidates=(Candidate(POISSON, 1),))

    def count_tuning_and_refit_jobs(num_folds):
        df = spark.range(20 * num_folds).selectExpr(
            "id % 20 x", "id % 4 y", "int(id / 20) fold"
        )
        table = ExampleTable.count(df, ["x"], {"y": col("y")}, col("fold"))
        searches = {}
        tuning_jobs = count_jobs(spark, lambda: searches.update(tune({spec: table})))
        assert len(searches["y"].winner.fold_scores) == num_folds
        return tuning_jobs, count_jobs(spark, searches["y"].refit)

    assert count_tuning_and_refit_jobs(6) == (count_tuning_and_refit_jobs(2)[0], 0)


@pytest.mark.parametrize(
    ("feature", "label", "penalty"),
    [
        ("if(id = 0, 1, 0)", "if(id = 0, 1000000, 1)", 1e-3),
        ("id % 10 * 1e9", "pow(2, id % 10)", 1.0),
        ("id % 2", "id % 2 * 3 + id % 5", 0.0),
    ],
    ids=["overshooting", "wide_range", "unpenalised_and_dependent"],
)
def test_converges_to_zero_gradient_on_ill_conditioned_data(
    spark, feature, label, penalty
):
    df = spark.range(2_000).selectExpr(f"{feature} a", "1 - id % 2 b", f"{label} y")
    examples = ExampleTable.count(df, ["a", "b"], {"y": col("y")}).by_target["y"]
    model, (*x, y) = (
        fit_poisson(examples, penalty=penalty),
        df.toPandas().to_numpy(float).T,
    )
    design = np.vstack([x, np.ones(len(y))])
    means = model.rate * np.exp(np.dot(model.weights, x))
    penalty_gradient = penalty * np.append(model.weights, 0)
    assert design @ means / len(y) + penalty_gradient == pytest.approx(
        design @ y / len(y), rel=1e-9
    )
    assert model.converged
