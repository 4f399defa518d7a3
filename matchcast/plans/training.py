"""Training jobs: tune, refit, evaluate and register models using prepared datasets."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from matchcast.functions.markets import predicted_class
from matchcast.models.base import output_column, output_columns, get_type_indicators
from matchcast.models.examples import Examples, ExampleTable
from matchcast.models.registry import ModelRegistry, StoredModel
from matchcast.models.specs import MODEL_SPECS, ModelSpec
from matchcast.models.trained import TrainedModel
from matchcast.models.tuning import TuningResult, tune
from matchcast.operators import evaluation
from matchcast.operators.curves import summarize_curves
from matchcast.operators.frames import create_local_dataframe
from matchcast.operators.profiling import CARD_TARGETS, RARE_EVENT_MEAN
from matchcast.operators.scaling import Scaler
from matchcast.operators.splitting import fold_column
from matchcast.schemas import OUTCOME_CLASSES
from matchcast.session import map_concurrently, run_concurrently
from matchcast.sources.prepared import PreparedSets
from matchcast.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = {
    "model": "string",
    "train_rows": "bigint",
    "holdout_rows": "bigint",
    "metric": "string",
    "family": "string",
    "cv_mean": "double",
    "cv_std": "double",
    "holdout_score": "double",
    "baseline_score": "double",
}


@dataclass(frozen=True)
class _TrainingDataset:
    """Data and metadata shared by all models of one granularity."""

    train: DataFrame
    holdout: DataFrame
    train_rows: int
    holdout_rows: int
    scaler: Scaler
    indicators: list[str]
    fold: Column

    @classmethod
    def load(cls, sets: PreparedSets, granularity: str) -> _TrainingDataset:
        train, holdout = sets.read_both(granularity)
        metadata = run_concurrently(
            sets.spark,
            train.count,
            holdout.count,
            lambda: sets.read_scaler(granularity),
            lambda: get_type_indicators(train),
            lambda: fold_column(train),
        )
        return cls(train, holdout, *metadata)

    def examples(self, specs: Sequence[ModelSpec]) -> ExampleTable:
        """Build the example table for one classifier, or for regressions with the same features."""
        features = (*specs[0].features, *self.indicators)
        labels = {spec.name: _label_column(spec) for spec in specs}
        if not specs[0].is_classifier:
            return ExampleTable.count(self.train, features, labels, self.fold)
        (label,) = labels.values()
        train = self.train.filter(_is_valid_class(label))
        fold = fold_column(train, label=label)
        return ExampleTable.count(train, features, labels, fold, len(OUTCOME_CLASSES))


@scratch_scope()
def train_models(
    sets: PreparedSets,
    registry: ModelRegistry,
    specs: Iterable[ModelSpec] | None = None,
    progress_folder: str | None = None,
) -> dict[str, StoredModel]:
    """Train the given models (all seven by default) in one sweep and register a version of each.

    Holdout rows are never used for fitting or model selection. Raises ``FileNotFoundError`` if a
    prepared dataset is missing. An optional model whose target column is missing is skipped with a
    warning. Given the same datasets and ``progress_folder``, an interrupted run resumes from its
    saved trees.
    """
    requested_specs = list(MODEL_SPECS.values() if specs is None else specs)
    granularities = dict.fromkeys(spec.granularity for spec in requested_specs)
    datasets = map_concurrently(
        sets.spark, lambda name: _TrainingDataset.load(sets, name), granularities
    )

    trainable = {}
    for spec in requested_specs:
        if spec.target in datasets[spec.granularity].train.columns:
            trainable[spec.name] = spec
        elif spec.optional:
            log.warning(
                "skipping %s: the saved sets have no column %s", spec.name, spec.target
            )
        else:
            raise ValueError(
                f"the saved {spec.granularity} sets have no column {spec.target}"
            )

    tables = _build_example_tables(sets.spark, trainable.values(), datasets)
    tuning_results = tune(
        {spec: tables[name] for name, spec in trainable.items()}, progress_folder
    )

    def register_model(name: str) -> StoredModel:
        spec = trainable[name]
        examples = tables[name].by_target[name]
        return registry.save(
            *_finalize_best_model(
                spec, datasets[spec.granularity], examples, tuning_results[name]
            )
        )

    return map_concurrently(sets.spark, register_model, trainable)


def build_training_summary(
    spark: SparkSession, trained_models: Mapping[str, StoredModel]
) -> DataFrame:
    """Return one row per model with its cross-validation, holdout and baseline scores."""
    rows = [
        [stored.run[name] for name in SUMMARY_SCHEMA]
        for stored in trained_models.values()
    ]
    return create_local_dataframe(
        spark, rows, ", ".join(map(" ".join, SUMMARY_SCHEMA.items()))
    )


def predict_prepared_rows(model: TrainedModel, df: DataFrame) -> DataFrame:
    """Score prepared rows, adding the model outputs, ``predicted`` and the label as ``actual``."""
    spec = MODEL_SPECS[model.name]
    if spec.is_classifier:
        predicted = predicted_class(output_columns(spec)).cast("bigint")
    else:
        predicted = output_column(spec)
    scored = model.on_scaled_features().for_large_tables().transform(df)
    return scored.withColumns({"actual": _label_column(spec), "predicted": predicted})


def build_tuning_record(spec: ModelSpec, tuning: TuningResult) -> dict[str, Any]:
    """Return the best hyperparameters and every candidate's fold scores as run metadata."""
    return {
        "model": spec.name,
        "metric": spec.metric,
        "family": tuning.winner.candidate.family,
        "cv_mean": tuning.winner.mean_score,
        "cv_std": tuning.winner.std_score,
        "chosen": tuning.winner.to_document(),
        "candidates": [result.to_document() for result in tuning.results],
    }


def _label_column(spec: ModelSpec) -> Column:
    """Return the label column, flooring class labels as median imputation can make them fractional."""
    return floor(spec.target) if spec.is_classifier else col(spec.target)


def _is_valid_class(label: Column) -> Column:
    return label.between(0, len(OUTCOME_CLASSES) - 1)


def _build_example_tables(
    spark: SparkSession,
    specs: Iterable[ModelSpec],
    datasets: Mapping[str, _TrainingDataset],
) -> dict[str, ExampleTable]:
    """Build each model's example table. Classifiers get their own, as their folds are stratified."""
    spec_groups = defaultdict(list)
    for spec in specs:
        spec_groups[
            spec.granularity, spec.features, spec.is_classifier and spec.name
        ].append(spec)
    tasks = (
        partial(datasets[key[0]].examples, group) for key, group in spec_groups.items()
    )
    return {
        name: table
        for table in run_concurrently(spark, *tasks)
        for name in table.targets
    }


def _finalize_best_model(
    spec: ModelSpec, dataset: _TrainingDataset, examples: Examples, tuning: TuningResult
) -> tuple[TrainedModel, dict[str, Any]]:
    """Refit and evaluate the best candidate, and return the model with its run metadata."""
    features = examples.feature_names
    model = TrainedModel(
        spec.name, features, tuning.refit(), dataset.scaler.subset(features)
    )
    baseline_value = examples.naive_prediction()
    run_metadata = {
        **build_tuning_record(spec, tuning),
        "train_rows": dataset.train_rows,
        "holdout_rows": dataset.holdout_rows,
        "baseline_value": baseline_value,
        "learning_curves": [
            row.asDict() for row in summarize_curves(tuning.curves()).collect()
        ],
        **_evaluate_holdout(spec, model, dataset.holdout, baseline_value),
    }

    if spec.target in CARD_TARGETS:
        run_metadata["is_rare"] = baseline_value < RARE_EVENT_MEAN
        if run_metadata["is_rare"]:
            log.warning(
                "%s is a rare event: its train mean is %.3f",
                spec.target,
                baseline_value,
            )
    if spec.gate:
        run_metadata["quality_gate"] = _check_quality_gate(spec, tuning)
    log.info("%s: holdout %s %s", spec.name, spec.metric, run_metadata["holdout_score"])
    return model, run_metadata


def _evaluate_holdout(
    spec: ModelSpec, model: TrainedModel, holdout: DataFrame, baseline_value: float
) -> dict[str, Any]:
    """Compute holdout metrics and reports. Each collected report has a small, fixed row count."""
    spark = holdout.sparkSession
    labelled = (
        holdout.filter(_is_valid_class(_label_column(spec)))
        if spec.is_classifier
        else holdout
    )
    predictions = predict_prepared_rows(model, labelled).select("actual", "predicted")
    scored = materialize(predictions).withColumn("model", lit(spec.name))
    baseline_df = scored.withColumns(
        {"model": lit("baseline"), "predicted": lit(baseline_value)}
    )

    report_builders = {
        "scores": lambda: evaluation.scores(scored.union(baseline_df), ["model"]),
        "top_features": lambda: evaluation.top_features(
            model.feature_importance(spark).coalesce(1)
        ).drop("model"),
    }
    if spec.is_classifier:
        report_builders["classification_report"] = (
            lambda: evaluation.classification_report(scored)
        )
        report_builders["confusion_matrix"] = lambda: evaluation.confusion_matrix(
            scored
        )
    else:
        report_builders["residual_histogram"] = lambda: evaluation.residual_histogram(
            scored
        ).drop("model")

    reports = map_concurrently(
        spark,
        lambda name: [row.asDict() for row in report_builders[name]().collect()],
        report_builders,
    )
    scores = {row["model"]: row for row in reports.pop("scores")}
    model_scores = scores.get(spec.name, {})
    baseline_scores = scores.get("baseline", {})
    metrics = ("accuracy",) if spec.is_classifier else ("mae", "rmse", "r2")
    return {
        "holdout_score": model_scores.get(spec.metric),
        "baseline_score": baseline_scores.get(spec.metric),
        "holdout": {metric: model_scores.get(metric) for metric in metrics},
        **reports,
    }


def _check_quality_gate(spec: ModelSpec, tuning: TuningResult) -> dict[str, Any]:
    best_candidate = tuning.winner.candidate
    fold_scores = tuning.per_fold.filter(
        (col("family") == best_candidate.family)
        & (col("candidate_no") == best_candidate.number)
    )
    gate_df = evaluation.quality_gate(fold_scores.coalesce(1), spec.gate)
    row = gate_df.select("mean_r2", "mean_mae", "passed").first()
    result = row.asDict() if row else {"passed": False}
    if not result["passed"]:
        log.warning("%s misses its quality gate %s: %s", spec.name, spec.gate, result)
    return result
