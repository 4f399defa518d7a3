"""Poisson models fitted to a whole table: coefficients, cross-validation and derived markets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, nullifzero

from matchcast.models.base import INTERCEPT, output_name, get_type_indicators
from matchcast.models.examples import Examples, ExampleTable
from matchcast.models.poisson import fit_poisson
from matchcast.models.registry import ModelRegistry
from matchcast.models.specs import (
    COUNT_MODELS,
    POISSON,
    SHOT_FEATURES,
    Candidate,
    ModelSpec,
)
from matchcast.models.trained import TrainedModel
from matchcast.models.tuning import Predictor, tune
from matchcast.operators.cleaning import clean_and_enrich
from matchcast.operators.frames import create_local_dataframe
from matchcast.operators.scaling import Scaler
from matchcast.operators.splitting import fold_column
from matchcast.plans.training import build_tuning_record
from matchcast.schemas import SIDES, TEAM_OUTCOME, TEAM_SOG
from matchcast.session import map_concurrently, run_concurrently


@dataclass(frozen=True)
class FullTrainingSet:
    """A training set with no holdout, together with its scaler and competition type indicators."""

    rows: DataFrame
    scaler: Scaler
    indicators: list[str]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> FullTrainingSet:
        scaler, indicators = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit(df, features),
            lambda: get_type_indicators(df),
        )
        return cls(df, scaler, indicators)

    def count(
        self,
        features: Sequence[str],
        targets: Mapping[str, str],
        fold: Column | None = None,
    ) -> ExampleTable:
        """Build the table of scaled examples; ``targets`` maps label names to source columns."""
        labels = {name: col(target) for name, target in targets.items()}
        scaled = self.scaler.transform(self.rows)
        return ExampleTable.count(scaled, (*features, *self.indicators), labels, fold)

    def examples(
        self, features: Sequence[str], target: str, fold: Column | None = None
    ) -> Examples:
        return self.count(features, {target: target}, fold).by_target[target]

    def model(
        self, name: str, examples: Examples, predictor: Predictor
    ) -> TrainedModel:
        feature_names = examples.feature_names
        return TrainedModel(
            name, feature_names, predictor, self.scaler.subset(feature_names)
        )

    def fit_poisson(
        self, name: str, features: Sequence[str], target: str
    ) -> TrainedModel:
        """Fit a Poisson regression on the rows with a non-null target."""
        examples = self.examples(features, target)
        return self.model(name, examples, fit_poisson(examples))

    def with_expected(
        self, features: Sequence[str], targets: Mapping[str, str]
    ) -> DataFrame:
        """Add each target's fitted Poisson mean; ``targets`` maps output names to target columns."""
        models = map_concurrently(
            self.rows.sparkSession,
            lambda name: self.fit_poisson(name, features, targets[name]),
            targets,
        )
        df = self.rows
        for name, model in models.items():
            df = model.transform(df).withColumnRenamed(output_name(name), name)
        return df


def _build_count_training_set(outcome_df: DataFrame) -> FullTrainingSet:
    features = list(
        dict.fromkeys(name for spec in COUNT_MODELS for name in spec.features)
    )
    required_columns = [*features, *(spec.target for spec in COUNT_MODELS)]
    return FullTrainingSet.of(
        clean_and_enrich(outcome_df, TEAM_OUTCOME, required_columns), features
    )


def poisson_coefficients(outcome_df: DataFrame) -> DataFrame:
    """Return the coefficients of the corner and card regressions on standardised features.

    A model whose target has no positive mean has no finite coefficients and is omitted.
    """
    spark = outcome_df.sparkSession
    training_set = _build_count_training_set(outcome_df)
    models = map_concurrently(
        spark,
        lambda spec: training_set.fit_poisson(spec.name, spec.features, spec.target),
        COUNT_MODELS,
    )
    rows = [
        (model.name, feature, coefficient)
        for model in models.values()
        if model.predictor.rate > 0
        for feature, coefficient in zip(
            (INTERCEPT, *model.feature_names),
            (math.log(model.predictor.rate), *model.predictor.weights),
        )
    ]
    return create_local_dataframe(
        spark, rows, "model string, feature string, coefficient double"
    )


def cross_validate_poisson(outcome_df: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Return the per-fold MAE of the corner and card regressions, and save each refit on all rows."""
    spark = outcome_df.sparkSession
    training_set, fold = run_concurrently(
        spark,
        lambda: _build_count_training_set(outcome_df),
        lambda: fold_column(outcome_df),
    )

    def cross_validate_and_save(spec: ModelSpec) -> list[tuple]:
        example_table = training_set.count(
            spec.features, {spec.name: spec.target}, fold
        )
        examples = example_table.by_target[spec.name]
        if not examples.folds:
            return []
        tuning = tune(
            {replace(spec, candidates=(Candidate(POISSON, 1),)): example_table}
        )[spec.name]
        model = training_set.model(spec.name, examples, tuning.refit())
        registry.save(model, build_tuning_record(spec, tuning))
        score_summary = (tuning.winner.mean_score, tuning.winner.std_score)
        fold_metrics = tuning.per_fold.select(
            "model", "fold", "row_count", "mae"
        ).collect()
        return [(*row, *score_summary) for row in fold_metrics]

    return create_local_dataframe(
        spark,
        chain(*map_concurrently(spark, cross_validate_and_save, COUNT_MODELS).values()),
        "model string, fold int, fold_rows bigint, mae double, mean_mae double, std_mae double",
    )


def team_sog_market(sog_df: DataFrame) -> DataFrame:
    """Predict each side's full-time shots on goal from first-half shots and goals.

    The prediction is null for a side whose shots on goal are always missing or never positive.
    """
    training_set = FullTrainingSet.of(
        clean_and_enrich(sog_df, TEAM_SOG, SHOT_FEATURES), SHOT_FEATURES
    )
    targets = {f"expected_sog_{side}": f"ft_sog_{side}" for side in SIDES}
    return training_set.with_expected(SHOT_FEATURES, targets).select(
        "row_id", "match_id", *(nullifzero(name).alias(name) for name in targets)
    )
