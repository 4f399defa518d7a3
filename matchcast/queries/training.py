"""Queries that train, tune and release models."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchcast.models import specs
from matchcast.models.base import output_columns, get_type_indicators
from matchcast.models.boosting import fit_boosted
from matchcast.models.comparison import compare_learners
from matchcast.models.examples import ExampleTable
from matchcast.models.registry import ModelRegistry, StoredModel
from matchcast.models.trained import TrainedModel
from matchcast.models.tuning import tune
from matchcast.operators import evaluation
from matchcast.operators.cleaning import backfill_competition_type, clean_and_enrich
from matchcast.operators.frames import create_local_dataframe, union_sources
from matchcast.operators.markets import PUBLISHED_FIELDS
from matchcast.operators.requests import answer_requests
from matchcast.operators.scaling import Scaler
from matchcast.operators.scoring import SERVED_MODELS
from matchcast.operators.splitting import fold_column
from matchcast.plans import count_models, end_to_end, release
from matchcast.plans.player_market import price_open_matches, run_player_market
from matchcast.plans.preparation import prepare_tables, build_store_from_prepared_sets
from matchcast.plans.serving import publish_predictions
from matchcast.plans.training import (
    predict_prepared_rows,
    train_models,
    build_training_summary,
)
from matchcast.schemas import TEAM_OUTCOME, TEAM_SOG
from matchcast.session import run_concurrently
from matchcast.sources import landing
from matchcast.sources.prepared import FeatureStore, PreparedSets
from matchcast.sources.tables import (
    read_archive,
    read_archives,
    read_match_data,
    read_player_data,
    read_table,
)
from matchcast.sources.workspace import new_output_folder

_IMPORTANCE_CANDIDATE = specs.Candidate(
    specs.BOOSTED, 1, learning_rate=0.1, depth=3, trees=100
)
_PREDICTION_COLUMNS = ("row_id", "split", "actual", "predicted")


class ArchiveTrainingRun(NamedTuple):
    """The outputs of training on the archives."""

    folder: str
    sets: PreparedSets
    registry: ModelRegistry
    trained: dict[str, StoredModel]


def train_on_archives(
    spark: SparkSession, sf_dir: str, models: Iterable[specs.ModelSpec]
) -> ArchiveTrainingRun:
    """Prepare and save datasets from the full archives, then train the models on them."""
    models, folder = list(models), new_output_folder(spark, "training")
    datasets = PreparedSets.inside(spark, folder)
    registry = ModelRegistry(spark, f"{folder}/models")
    prepare_tables(
        read_archives(spark, sf_dir, *{spec.granularity for spec in models}), datasets
    )
    return ArchiveTrainingRun(
        folder, datasets, registry, train_models(datasets, registry, models)
    )


def build_release_from_archives(
    spark: SparkSession, sf_dir: str, models: Iterable[specs.ModelSpec]
) -> tuple[ArchiveTrainingRun, str]:
    """Train and export the given models, returning the training run and the release folder."""
    run = train_on_archives(spark, sf_dir, models)
    release.export_models(run.registry, f"{run.folder}/release", names=run.trained)
    return run, f"{run.folder}/release"


def _build_untuned_release(
    spark: SparkSession, sf_dir: str
) -> tuple[ArchiveTrainingRun, str]:
    """Release all seven models without tuning, since hyperparameters don't affect export logic."""
    untuned_specs = (spec.without_tuning() for spec in specs.MODEL_SPECS.values())
    return build_release_from_archives(spark, sf_dir, untuned_specs)


def _train_and_predict(
    spark: SparkSession, sf_dir: str, *models: specs.ModelSpec
) -> DataFrame:
    run = train_on_archives(spark, sf_dir, models)
    prepared_df = run.sets.read(models[0].granularity)
    if not run.trained:
        prediction_schema = (
            "row_id bigint, split string, actual double, predicted double"
        )
        return create_local_dataframe(spark, [], prediction_schema)
    return union_sources(
        predict_prepared_rows(stored_model.model, prepared_df).withColumns(
            {"model": lit(name), "family": lit(stored_model.model.family)}
        )
        for name, stored_model in run.trained.items()
    )


def train_match_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and save the home/draw/away classifier, and score every archived match."""
    output_fields = zip(
        output_columns(specs.MATCH_OUTCOME), PUBLISHED_FIELDS["MATCH_OUTCOME"]
    )
    return _train_and_predict(spark, sf_dir, specs.MATCH_OUTCOME).select(
        *_PREDICTION_COLUMNS,
        *(probability.alias(name) for probability, name in output_fields),
    )


def train_total_goals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and save the total goals model, and score every archived match."""
    return _train_and_predict(spark, sf_dir, specs.TOTAL_GOALS).select(
        *_PREDICTION_COLUMNS
    )


def train_goals_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and save the home goal share model, and score every archived match."""
    return _train_and_predict(spark, sf_dir, specs.GOALS_DISTRIBUTION).select(
        *_PREDICTION_COLUMNS
    )


def train_corners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select boosted trees or Poisson regression for corners, and score every archived match."""
    return _train_and_predict(spark, sf_dir, specs.CORNERS).select(
        *_PREDICTION_COLUMNS, "family"
    )


def train_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select a model family per card colour, and score every archived match with both models."""
    predictions = _train_and_predict(spark, sf_dir, specs.YELLOW_CARDS, specs.RED_CARDS)
    return predictions.select("model", *_PREDICTION_COLUMNS, "family")


def train_player_sog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune, quality-check and save the player shots model, and score every archived player row."""
    return _train_and_predict(spark, sf_dir, specs.PLAYER_SHOTS).select(
        *_PREDICTION_COLUMNS
    )


def train_all_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune, evaluate and save all seven models using the archives."""
    run = train_on_archives(spark, sf_dir, specs.MODEL_SPECS.values())
    return build_training_summary(spark, run.trained)


def events_to_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract feature files from match events, prepare datasets and train all seven models."""
    return end_to_end.events_to_models(
        spark, sf_dir, new_output_folder(spark, "full-run")
    )


def documents_to_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train all seven models from a copy of the data folder's JSON documents and feature files."""
    folder = new_output_folder(spark, "documents-run")
    landing.unpack(read_table(spark, sf_dir, "landed_files"), f"{folder}/data")
    return end_to_end.documents_to_models(spark, f"{folder}/data", folder)


def export_model_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and export the models, then read back the release manifest."""
    _, release_folder = _build_untuned_release(spark, sf_dir)
    return release.read_manifest(spark, release_folder)


def validate_exported_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check prediction parity between the exported and fitted models on every prepared row."""
    run, release_folder = _build_untuned_release(spark, sf_dir)
    fitted_models = {
        name: stored_model.model for name, stored_model in run.trained.items()
    }
    return release.validate_release(
        release_folder, run.sets, run.registry, fitted_models
    )


def score_requests_with_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the stored and live requests with newly trained and exported models."""
    run, release_folder = build_release_from_archives(spark, sf_dir, SERVED_MODELS)
    store = FeatureStore(spark, f"{run.folder}/store")
    build_store_from_prepared_sets(run.sets, store)
    deployed = release.load_release(spark, release_folder)
    requests = read_table(spark, sf_dir, "prediction_requests")
    responses = answer_requests(
        requests, store.read_raw(), deployed.models, deployed.version
    )
    return publish_predictions(responses, f"{run.folder}/responses").drop(
        "generated_at"
    )


def _build_archive_examples(
    spark: SparkSession, sf_dir: str, spec: specs.ModelSpec, with_folds: bool = True
) -> ExampleTable:
    """Build imputed, unscaled training examples from a model's full archive."""
    archive = read_archive(spark, sf_dir, spec.granularity)
    cleaned_df, indicators, fold = run_concurrently(
        spark,
        lambda: clean_and_enrich(
            archive, spec.granularity, [*spec.features, spec.target]
        ),
        lambda: get_type_indicators(backfill_competition_type(archive)),
        lambda: fold_column(archive) if with_folds else None,
    )
    labels = {spec.name: col(spec.target)}
    return ExampleTable.count(cleaned_df, (*spec.features, *indicators), labels, fold)


def grid_search_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five fold MAEs of each boosting candidate for total goals, flagging the best."""
    spec = specs.TOTAL_GOALS
    tuning = tune({spec: _build_archive_examples(spark, sf_dir, spec)})[spec.name]
    rows = [
        (
            result.candidate.number,
            result.candidate.learning_rate,
            result.candidate.depth,
            result.candidate.trees,
            result.fold_scores,
            result.mean_score,
            result.std_score,
            result is tuning.winner,
        )
        for result in tuning.results
    ]
    return create_local_dataframe(
        spark,
        rows,
        "candidate_no int, learning_rate double, depth int, trees int, "
        "fold_mae array<double>, mean_mae double, std_mae double, is_best boolean",
    )


def player_learning_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the player model's cross-validated R2 every ten trees, per learning rate and depth."""
    spec = specs.PLAYER_SHOTS
    return tune({spec: _build_archive_examples(spark, sf_dir, spec)})[
        spec.name
    ].curves()


def boosted_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the features of a boosted total goals model by their share of total gain."""
    examples = _build_archive_examples(
        spark, sf_dir, specs.TOTAL_GOALS, with_folds=False
    )
    (trees,) = fit_boosted(examples, _IMPORTANCE_CANDIDATE).values()
    model = TrainedModel(
        specs.TOTAL_GOALS.name, examples.feature_names, trees, Scaler({})
    )
    ranked_df = evaluation.rank_features(model.feature_importance(spark)).drop("model")
    return ranked_df.withColumn(
        "in_top_ten", col("importance_rank") <= evaluation.TOP_FEATURES
    )


def compare_player_learners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the boosted player model with simpler baselines by cross-validated R2."""
    spec = specs.PLAYER_SHOTS
    return compare_learners(spec, _build_archive_examples(spark, sf_dir, spec))


def fit_poisson_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coefficients of the regularised Poisson regressions for corners and cards."""
    return count_models.poisson_coefficients(read_archive(spark, sf_dir, TEAM_OUTCOME))


def cross_validate_poisson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-fold error of the Poisson regressions for corners and cards."""
    registry = ModelRegistry(spark, new_output_folder(spark, "poisson-models"))
    return count_models.cross_validate_poisson(
        read_archive(spark, sf_dir, TEAM_OUTCOME), registry
    )


def team_sog_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each team's full-time shots on goal for every archived match."""
    return count_models.team_sog_market(read_archive(spark, sf_dir, TEAM_SOG))


def player_performance_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each player's goal and assist probabilities and fantasy score at half-time."""
    inputs = read_player_data(spark, sf_dir)
    folder = new_output_folder(spark, "player-market")
    market = run_player_market(
        *inputs, ModelRegistry(spark, f"{folder}/models"), folder
    )
    return market.predictions.drop("model_version", "generated_at")


def open_match_player_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price the player market for matches without a result, using newly trained models."""
    inputs = read_player_data(spark, sf_dir)
    folder = new_output_folder(spark, "open-players")
    registry = ModelRegistry(spark, f"{folder}/models")
    run_player_market(*inputs, registry, folder)
    return price_open_matches(*inputs, registry, folder).drop("generated_at")
