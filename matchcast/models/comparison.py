"""Benchmark other Spark ML estimators against a model's candidates on the same examples and folds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame

from matchcast.models.examples import Examples, ExampleTable
from matchcast.models.specs import ModelSpec
from matchcast.models.tuning import tune
from matchcast.operators.frames import create_local_dataframe
from matchcast.session import MAX_CONCURRENT_JOBS, run_concurrently


def cross_validate(
    examples: Examples, estimator: Estimator, metric: str, grid: Sequence[dict] = ({},)
) -> CrossValidatorModel:
    """Cross-validate any estimator that supports ``weightCol`` and refit with the best parameters."""
    evaluator_cls = (
        RegressionEvaluator
        if examples.classes is None
        else MulticlassClassificationEvaluator
    )
    validator = CrossValidator(
        estimator=estimator.copy({estimator.weightCol: "weight"}),
        estimatorParamMaps=list(grid),
        evaluator=evaluator_cls(metricName=metric, weightCol="weight"),
        numFolds=len(examples.folds),
        foldCol="fold",
        parallelism=MAX_CONCURRENT_JOBS,
    )
    assembler = VectorAssembler(inputCols=examples.columns, outputCol="features")
    return validator.fit(assembler.transform(examples.rows))


def compare_learners(
    spec: ModelSpec,
    table: ExampleTable,
    baselines: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Return the mean and standard deviation of fold scores for the best candidate and each baseline.

    The default baselines are a linear regression and a random forest.
    """
    spark = table.rows.sparkSession
    examples = table.by_target[spec.name]
    baselines = baselines or {
        # The indicators are collinear with the intercept; light regularization keeps the fit unique.
        "linear": LinearRegression(regParam=1e-6),
        "random_forest": RandomForestRegressor(maxDepth=8, seed=42),
    }
    tuned, *cv_models = run_concurrently(
        spark,
        lambda: tune({spec: table})[spec.name],
        *(
            partial(cross_validate, examples, baseline, spec.metric)
            for baseline in baselines.values()
        ),
    )
    scores = {
        tuned.winner.candidate.family: (tuned.winner.mean_score, tuned.winner.std_score)
    }
    scores.update(
        (name, (cv.avgMetrics[0], cv.stdMetrics[0]))
        for name, cv in zip(baselines, cv_models)
    )
    return create_local_dataframe(
        spark,
        [(learner, spec.metric, *stats) for learner, stats in scores.items()],
        "learner string, metric string, mean_score double, std_score double",
    )
