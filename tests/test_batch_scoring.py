"""Test that batch scoring of tree ensembles matches Spark ML's row-wise predictions."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from matchcast.models import batch_scoring, ensembles
from matchcast.models.batch_scoring import Chain, PlainTree
from matchcast.models.ensembles import BoostedTrees
from matchcast.models.registry import ModelRegistry
from matchcast.models.trained import TrainedModel
from matchcast.operators import evaluation
from matchcast.operators.scaling import Scaler
from matchcast.plans import release
from matchcast.sources.prepared import PreparedSets
from tests.support import get_physical_plan

STUMP = PlainTree([0], [0.5], [1.0, 3.0])


@pytest.mark.parametrize("depths", [[[0]], [[3, 0, 9, 1]], [[5, 5], [2, 3], [0, 1]]])
def test_batch_scoring_matches_row_wise_scoring(spark, depths):
    rng = np.random.default_rng(3)
    thresholds = [-1e30, -1 / 3, 0.0, 1e-9, 0.1, 2.0, np.inf]

    def make_random_tree(depth):
        splits = rng.choice([0, 2, 3], 2**depth - 1), rng.choice(
            thresholds, 2**depth - 1
        )
        return PlainTree(
            *(array.tolist() for array in (*splits, rng.normal(size=2**depth)))
        )

    ensemble = BoostedTrees.of(
        spark, [list(map(make_random_tree, chain)) for chain in depths], [1.0] * 4
    )
    values = rng.choice(
        [*thresholds, *np.nextafter(thresholds, np.inf), np.nan], (4, 1_001)
    )
    df = spark.createDataFrame(pa.table(dict(zip("abcd", values))))
    features = list(map(col, "abcd"))
    output_cols = [f"output{i}" for i in range(len(depths))]
    row_scored_df = ensemble.predict(df, features, output_cols)
    batch_scored_df = replace(ensemble, in_batches=True).predict(
        df, features, output_cols
    )
    assert batch_scored_df.dtypes == row_scored_df.dtypes
    np.testing.assert_allclose(
        batch_scored_df.toPandas(), row_scored_df.toPandas(), rtol=0, atol=1e-14
    )


@pytest.mark.parametrize("size", [0, 1, 25])
def test_scores_batches_of_any_size_in_chunks(monkeypatch, size):
    monkeypatch.setattr(batch_scoring, "ROWS_AT_ONCE", 10)
    rows = pa.array([[float(i % 3)] for i in range(-1, size)])[1:]
    margins = batch_scoring.predict_chains([Chain.of([STUMP, STUMP], 1)], rows)
    assert margins.to_pylist() == [[6.0 if i % 3 else 2.0] for i in range(size)]


def make_goals_model(spark, tree):
    return TrainedModel(
        "total_goals", ("a",), BoostedTrees.of(spark, [[tree]], [1.0]), Scaler({})
    )


def test_release_validation_batch_scores_every_row_with_both_models(
    spark, tmp_path, monkeypatch
):
    datasets = PreparedSets.inside(spark, str(tmp_path))
    release_dir = f"{tmp_path}/release"
    datasets.write(
        "team_sog", spark.range(100).selectExpr("double(id % 2) a", "'train' split")
    )
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    original_parity = evaluation.parity
    plans = []
    registry.save(make_goals_model(spark, STUMP), {})
    release.export_models(registry, release_dir, names=["total_goals"])

    def parity_spy(pairs_df):
        plans.append(get_physical_plan(pairs_df))
        return original_parity(pairs_df)

    monkeypatch.setattr(evaluation, "parity", parity_spy)
    mismatched_models = {
        "total_goals": make_goals_model(spark, STUMP._replace(leaves=[1.0, 3.5]))
    }
    for fitted_models, expected in (
        (None, (100, 0.0, True)),
        (mismatched_models, (100, 0.5, False)),
    ):
        result = release.validate_release(
            release_dir, datasets, registry, fitted_models
        ).first()
        assert (result.rows_compared, result.max_difference, result.passed) == expected
    assert [plan.count("tree_margins_") for plan in plans] == [2, 2]


def test_load_rejects_trees_with_mismatched_column_names(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(ensembles, "_OUTPUT", "prediction")
        make_goals_model(spark, STUMP).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="other columns"):
        TrainedModel.load(spark, str(tmp_path))
