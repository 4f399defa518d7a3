"""Queries that evaluate models by their logged outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchcast.models.linear import coefficient_importances
from matchcast.models.specs import PLAYER_GATE, PLAYER_SHOTS
from matchcast.operators import evaluation
from matchcast.operators.evaluation import CV_STAGE, HOLDOUT_STAGE, is_classifier_row
from matchcast.operators.frames import materialize_summary
from matchcast.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_model_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "model_outputs")


def _read_stage_outputs(spark: SparkSession, sf_dir: str, stage: str) -> DataFrame:
    return evaluation.with_predicted_class(
        _read_model_outputs(spark, sf_dir).filter(col("stage") == stage)
    )


def _read_regression_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_model_outputs(spark, sf_dir).filter(
        (col("stage") == HOLDOUT_STAGE) & ~is_classifier_row()
    )


def _read_classifier_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_stage_outputs(spark, sf_dir, HOLDOUT_STAGE).filter(is_classifier_row())


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute holdout MAE, RMSE and R2 for each regression model."""
    return evaluation.compute_regression_metrics(
        _read_regression_holdout(spark, sf_dir), ["model"]
    )


def residual_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket each regression model's holdout residuals into 30 equal-width bins."""
    return evaluation.residual_histogram(_read_regression_holdout(spark, sf_dir))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute holdout precision, recall, F1 and accuracy for the outcome model."""
    return evaluation.classification_report(_read_classifier_holdout(spark, sf_dir))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count holdout matches by actual and predicted outcome."""
    return evaluation.confusion_matrix(_read_classifier_holdout(spark, sf_dir))


def outcome_probability_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute holdout calibration, Brier score and ROC AUC for each outcome class."""
    return evaluation.compute_probability_metrics(
        _read_classifier_holdout(spark, sf_dir)
    )


def select_best_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tuning candidate's cross-validation score and flag the best per model."""
    return evaluation.select_best_candidates(
        evaluation.fold_scores(_read_stage_outputs(spark, sf_dir, CV_STAGE))
    )


def player_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check player model candidates against the quality gate; failures only log a warning."""
    out_of_fold_df = _read_model_outputs(spark, sf_dir).filter(
        (col("stage") == CV_STAGE) & (col("model") == PLAYER_SHOTS.name)
    )
    gate_results_df = materialize_summary(
        evaluation.quality_gate(
            evaluation.fold_scores(out_of_fold_df), PLAYER_GATE
        ).drop("model")
    )
    if not gate_results_df.filter(~col("passed")).isEmpty():
        log.warning(
            "not every candidate for %s reaches %s", PLAYER_SHOTS.name, PLAYER_GATE
        )
    return gate_results_df


def naive_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's holdout score to a training-mean or majority-class baseline."""
    labels_df = evaluation.get_training_labels(_read_model_outputs(spark, sf_dir))
    return evaluation.compare_to_baselines(
        labels_df, _read_stage_outputs(spark, sf_dir, HOLDOUT_STAGE)
    )


def split_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the examples that leaked from each model's training set into its holdout set."""
    return evaluation.count_split_overlap(_read_model_outputs(spark, sf_dir))


def prediction_parity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each exported model's logged outputs match the fitted model's."""
    parity_df = materialize_summary(
        evaluation.parity(
            evaluation.pair_logged_outputs(_read_model_outputs(spark, sf_dir))
        )
    )
    all_passed = evaluation.all_passed(parity_df)
    if not all_passed:
        log.warning("the exported models are not proven to match the fitted ones")
    return parity_df.withColumn("all_passed", lit(all_passed))


def top_model_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten features of each deployed model by coefficient magnitude."""
    return evaluation.top_features(
        coefficient_importances(read_table(spark, sf_dir, "model_terms"))
    )
