"""Player market job: train, price and evaluate player models from events and key passes.

Three Poisson regressions predict a player's goals, assists and shots on goal after half-time from
first-half statistics and player form. The holdout split is by match, and holdout matches are
excluded from both model fitting and player form to prevent data leakage.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, inline, lit, log1p, struct

from matchcast.models.base import Model, output_name
from matchcast.models.poisson import fit_poisson
from matchcast.models.registry import ModelRegistry
from matchcast.models.specs import RELEASE_VERSION
from matchcast.models.trained import TrainedModel
from matchcast.operators import evaluation, players
from matchcast.operators.joins import approximate_semi_join
from matchcast.operators.splitting import split_column
from matchcast.plans.count_models import FullTrainingSet
from matchcast.plans.release import Release
from matchcast.plans.serving import publish_predictions
from matchcast.schemas import HOLDOUT, TRAIN
from matchcast.session import map_concurrently
from matchcast.sources.workspace import materialize, scratch_scope, write_and_read

log = logging.getLogger(__name__)

MODEL_NAMES = {action: f"player_later_{action}" for action in players.FANTASY_POINTS}
# Player goals are so rare that the default penalty would give all players the same probability.
L2_PENALTY = 0.001

_COUNT_COLUMNS = (*players.FIRST_HALF_INVOLVEMENT, *players.FORM_COLUMNS)
_FEATURE_COLUMNS = [f"log_{name}" for name in _COUNT_COLUMNS]


class PlayerMarketResult(NamedTuple):
    """The persisted predictions and error metrics of a run."""

    predictions: DataFrame
    errors: DataFrame


@scratch_scope()
def run_player_market(
    events: DataFrame,
    matches: DataFrame,
    competitions: DataFrame,
    key_passes: DataFrame,
    registry: ModelRegistry,
    folder: str,
    version: str = RELEASE_VERSION,
) -> PlayerMarketResult:
    """Train on 90% of the finished matches, save the models, and price every finished match.

    Writes ``player_predictions`` (with actuals, model version and timestamp) and ``player_errors``
    to the folder. An action that never occurs after half-time in training is predicted as zero.
    """
    involvement = players.compute_player_involvement(
        events, matches, competitions, key_passes
    )
    counts = materialize(involvement.filter("is_finished"))
    finished_matches = materialize(
        counts.select("match_id", "competition_type").distinct()
    )
    is_train = col("split") == TRAIN
    split_df = counts.withColumn(
        "split", split_column(finished_matches, key="match_id")
    )
    features_df = materialize(players.with_form(split_df, counted=is_train))

    models = fit_player_models(features_df.filter(is_train))
    totals = {action: col(f"ft_{action}") for action in players.FANTASY_POINTS}
    prices = price_players(features_df, models).select(
        "match_id",
        "player_id",
        "split",
        totals["sog"].alias("total_sog"),
        totals["goals"].alias("goals"),
        totals["assists"].alias("assists"),
        players.fantasy_score(totals).alias("fantasy_score"),
        *_evaluation_targets(),
        lit(version).alias("model_version"),
    )
    predictions = publish_predictions(prices, f"{folder}/player_predictions")
    errors = write_and_read(
        evaluate_market_predictions(predictions), f"{folder}/player_errors"
    )

    holdout_metrics = (
        errors.filter(col("split") == HOLDOUT)
        .drop("split")
        .sort("prediction")
        .collect()
    )
    run_metadata = {
        "run_id": uuid.uuid4().hex,
        "version": version,
        "penalty": L2_PENALTY,
        "holdout": [row.asDict() for row in holdout_metrics],
    }
    for name, model in models.items():
        registry.save(model, {"model": name, **run_metadata})
    for row in holdout_metrics:
        log.info(
            "%s: holdout RMSE %s, ROC AUC %s", row.prediction, row.rmse, row.roc_auc
        )
    return PlayerMarketResult(predictions, errors)


@scratch_scope()
def price_open_matches(
    events: DataFrame,
    matches: DataFrame,
    competitions: DataFrame,
    key_passes: DataFrame,
    registry: ModelRegistry,
    folder: str,
) -> DataFrame:
    """Price the players of matches without a result, into the table ``open_player_prices``.

    Nothing is fitted: the models are the newest stored ones, and form comes from all finished
    matches. Events that have landed from after half-time change no price.
    """
    release = load_player_models(registry)
    counts = materialize(
        players.compute_player_involvement(events, matches, competitions, key_passes)
    )
    is_finished = col("is_finished")
    active_players = materialize(
        counts.filter(~is_finished).select("player_id").distinct()
    )
    player_history = approximate_semi_join(counts, active_players, "player_id")
    features_df = players.with_form(player_history, counted=is_finished).filter(
        ~is_finished
    )
    prices = price_players(features_df, release.models).select(
        "match_id",
        "player_id",
        *_evaluation_targets(),
        lit(release.version).alias("model_version"),
    )
    return publish_predictions(prices, f"{folder}/open_player_prices")


def fit_player_models(train: DataFrame) -> dict[str, TrainedModel]:
    """Fit the three regressions on shared involvement and form features, keyed by model name."""
    targets = {
        name: col(f"ft_{action}") - col(f"ht_{action}")
        for action, name in MODEL_NAMES.items()
    }
    training_set = FullTrainingSet.of(
        _with_log_features(train).withColumns(targets), _FEATURE_COLUMNS
    )
    examples = training_set.count(
        _FEATURE_COLUMNS, {name: name for name in targets}
    ).by_target

    def fit(name: str) -> TrainedModel:
        return training_set.model(
            name, examples[name], fit_poisson(examples[name], penalty=L2_PENALTY)
        )

    return map_concurrently(train.sparkSession, fit, targets)


def load_player_models(registry: ModelRegistry) -> Release:
    """Load the latest player models. Raises ``ValueError`` if they come from different runs."""
    stored_models = [registry.load(name) for name in MODEL_NAMES.values()]
    if len({stored.run["run_id"] for stored in stored_models}) > 1:
        raise ValueError(
            f"the newest player models in {registry.folder} are of different runs"
        )
    return Release(
        stored_models[0].run["version"],
        {stored.model.name: stored.model for stored in stored_models},
    )


def price_players(features_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add market predictions to first-half involvement and form rows. Supports streaming input."""
    scored = _with_log_features(features_df)
    for model in models.values():
        scored = model.transform(scored)
    outputs = {action: output_name(name) for action, name in MODEL_NAMES.items()}
    expected_counts = {action: col(name) for action, name in outputs.items()}
    return players.build_performance_market(scored, expected_counts).drop(
        *_FEATURE_COLUMNS, *outputs.values()
    )


def evaluate_market_predictions(predictions: DataFrame) -> DataFrame:
    """Compute predicted and actual means, error metrics and ROC AUC per prediction and split.

    For a probability, RMSE is the square root of the Brier score. For the fantasy score, the
    positive class for AUC is earning more than the appearance points.
    """
    prediction_structs = (
        struct(
            lit(name).alias("prediction"),
            col(name).alias("predicted"),
            actual.cast("double").alias("actual"),
            is_positive.alias("came_true"),
        )
        for name, (actual, is_positive) in _evaluation_targets().items()
    )
    unpivoted = predictions.select("split", inline(array(*prediction_structs)))
    keys = ["prediction", "split"]
    means = (avg(name).alias(f"mean_{name}") for name in ("actual", "predicted"))
    return (
        unpivoted.groupBy(*keys)
        .agg(*means)
        .join(
            evaluation.compute_regression_metrics(unpivoted, keys).drop("skipped_rows"),
            keys,
        )
        .join(evaluation.roc_auc(unpivoted, keys), keys)
    )


def _evaluation_targets() -> dict[str, tuple[Column, Column]]:
    """Map each prediction column to its actual value and its binary label for ROC AUC."""
    has_goal = col("goals") > 0
    has_assist = col("assists") > 0
    points = col("fantasy_score")
    return {
        "score_probability": (has_goal, has_goal),
        "assist_probability": (has_assist, has_assist),
        "expected_fantasy_score": (points, points > players.APPEARANCE_POINTS),
    }


def _with_log_features(df: DataFrame) -> DataFrame:
    """Add ``log1p`` features for the count columns.

    On raw counts, a log-linear model would predict dozens of goals in a long match.
    """
    return df.withColumns(dict(zip(_FEATURE_COLUMNS, map(log1p, _COUNT_COLUMNS))))
