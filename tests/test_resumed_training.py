"""Tests that a sweep resumed from a checkpoint yields the same models as an uninterrupted one."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from matchcast.cli import main
from matchcast.models import boosting
from matchcast.models.examples import ExampleTable
from matchcast.models.registry import ModelRegistry
from matchcast.models.specs import TOTAL_GOALS, build_boosting_grid
from matchcast.models.tuning import tune
from matchcast.plans.preparation import prepare_tables
from matchcast.sources.prepared import PreparedSets
from matchcast.sources.tables import read_archives
from tests.support import TINY_GRID, boosting_settings, collect_sorted_rows


class FailingPassCounter:
    """Count training passes across all sweeps and raise on pass number ``stop_at``."""

    def __init__(self, monkeypatch):
        self.count = 0
        self.stop_at = None
        original_summed = boosting._MarginStore.summed

        def counting_summed(margins, requests):
            self.count += 1
            if self.count == self.stop_at:
                raise InterruptedError
            return original_summed(margins, requests)

        monkeypatch.setattr(boosting._MarginStore, "summed", counting_summed)

    def restart(self, stop_at=None):
        previous_count, self.count, self.stop_at = self.count, 0, stop_at
        return previous_count


@pytest.fixture
def passes(monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    return FailingPassCounter(monkeypatch)


def search(
    spark, grid, folder=None, rows=200, classes=None, overlap=True, partitions=1
):
    """Run a grid search and return each candidate's fold scores and the best model's outputs."""
    df = spark.range(0, rows, 1, partitions).selectExpr(
        "id % 7 AS a",
        "id % 5 AS b",
        "(id % 7 * (id % 5) + id DIV 150) % 3 AS y",
        "int(id % 2) f",
    )
    examples = ExampleTable.count(df, ["a", "b"], {"y": col("y")}, col("f"), classes)
    spec = replace(
        TOTAL_GOALS, name="y", metric="accuracy" if classes else "mae", candidates=grid
    )
    tuning = tune({spec.with_growth(overlap=overlap): examples}, folder)["y"]
    output_cols = [f"output_{index}" for index in range(classes or 1)]
    outputs = tuning.refit().predict(df, [col("a"), col("b")], output_cols)
    return [result.fold_scores for result in tuning.results], collect_sorted_rows(
        outputs
    )


@pytest.mark.parametrize(("classes", "overlap"), [(3, True), (None, False)])
def test_resumed_sweep_matches_uninterrupted_sweep(
    spark, tmp_path, passes, classes, overlap
):
    grid = build_boosting_grid([0.3], [2, 3], [1, 4])
    options = {"classes": classes, "overlap": overlap}
    scores, outputs = search(spark, grid, **options)
    total_passes = passes.restart(stop_at=6)
    with pytest.raises(InterruptedError):
        search(spark, grid, str(tmp_path), **options)
    passes.restart()
    resumed_scores, resumed_outputs = search(
        spark, grid, str(tmp_path), partitions=3, **options
    )
    assert resumed_outputs == outputs and 0 < passes.count <= total_passes - 3
    # Unlike gradients, errors are not rounded, so summation order can change the last bit.
    np.testing.assert_allclose(resumed_scores, scores, rtol=1e-14)


def test_sweep_restarts_on_changed_inputs_or_corrupt_checkpoint(
    spark, tmp_path, passes, caplog
):
    _, outputs = search(spark, TINY_GRID, str(tmp_path))
    total_passes, (checkpoint,) = passes.restart(), tmp_path.glob("*.npz")
    search(spark, TINY_GRID, str(tmp_path), rows=201)
    search(spark, build_boosting_grid([0.2], [2], [2]), str(tmp_path))
    assert passes.restart() == 2 * total_passes

    # Truncate the checkpoint to simulate a disk failure.
    checkpoint.write_bytes(checkpoint.read_bytes()[:700])
    assert (
        search(spark, TINY_GRID, str(tmp_path))[1] == outputs
        and passes.count == total_passes
    )
    assert "is damaged" in caplog.text


def test_train_command_skips_completed_passes(spark, tiny_tables, tmp_path, passes):
    sets = PreparedSets.inside(spark, str(tmp_path))
    prepare_tables(read_archives(spark, tiny_tables, "team_sog"), sets)
    paths = (
        f"--{name}={tmp_path}/{name}"
        for name in ("sets", "scalers", "registry", "progress")
    )
    command = ["train", *paths, "--models", "total_goals"]
    with boosting_settings(TINY_GRID):
        assert main(command, spark) == 0 and passes.restart() > 0
        assert main(command, spark) == 0 and passes.restart() == 0
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    first, second = (registry.load("total_goals", version).run for version in (1, 2))
    assert first["candidates"] == second["candidates"]
    assert first["holdout"] == pytest.approx(second["holdout"])
