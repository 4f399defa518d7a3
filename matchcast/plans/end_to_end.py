"""End-to-end pipelines: feature extraction, dataset preparation and model training."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchcast.models.registry import ModelRegistry
from matchcast.models.specs import MODEL_SPECS, ModelSpec
from matchcast.operators.frames import map_values
from matchcast.plans.extraction import (
    extract_feature_files,
    extract_from_documents,
    extracted_totals,
)
from matchcast.plans.preparation import prepare_datasets
from matchcast.plans.training import train_models, build_training_summary
from matchcast.schemas import PLAYER_SOG
from matchcast.sources.landing import FEATURES_FOLDER, read_folder
from matchcast.sources.prepared import PreparedSets
from matchcast.sources.tables import read_match_data


def events_to_models(
    spark: SparkSession,
    tables_folder: str,
    work_folder: str,
    training_only: bool = False,
    force: bool = False,
    specs: Iterable[ModelSpec] | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Run extraction, preparation and training, and return the training summary.

    Writes ``features``, ``reports``, ``sets``, ``scalers`` and ``models`` to the work folder. A
    restart skips finished contexts unless ``force`` is set. ``training_only`` reuses the datasets
    saved by a previous run; pass that run's ``progress_folder`` to also resume from its trees.
    """
    sets = PreparedSets.inside(spark, work_folder)
    if not training_only:
        features_folder = f"{work_folder}/features"
        reports_folder = f"{work_folder}/reports"
        extract_feature_files(
            *read_match_data(spark, tables_folder),
            features_folder,
            reports_folder,
            force,
        )
        prepare_datasets(features_folder, sets)
    registry = ModelRegistry(spark, f"{work_folder}/models")
    trained_models = train_models(sets, registry, specs, progress_folder)
    return build_training_summary(spark, trained_models)


def documents_to_models(
    spark: SparkSession,
    data_folder: str,
    work_folder: str,
    training_only: bool = False,
    force: bool = False,
    specs: Iterable[ModelSpec] | None = None,
    progress_folder: str | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Like ``events_to_models``, but read from a folder of individual JSON documents.

    Missing feature files are added to the data folder's ``features``. For each model, the summary
    also reports the rows extracted in this run (``extracted_rows``) and those reused from existing
    feature files (``kept_rows``). If given, ``inventory`` is used instead of a directory listing.
    """
    sets, match_rows, player_rows = PreparedSets.inside(spark, work_folder), 0, 0
    if not training_only:
        features_folder = f"{data_folder}/{FEATURES_FOLDER}"
        reports_folder = f"{work_folder}/reports"
        files = read_folder(spark, data_folder, inventory=inventory)
        contexts = extract_from_documents(files, features_folder, reports_folder, force)
        match_rows, player_rows = extracted_totals(contexts)[
            "match_rows", "player_rows"
        ].first()
        prepare_datasets(features_folder, sets)
    registry = ModelRegistry(spark, f"{work_folder}/models")
    trained_models = train_models(sets, registry, specs, progress_folder)

    rows_by_model = {
        name: player_rows if spec.granularity == PLAYER_SOG else match_rows
        for name, spec in MODEL_SPECS.items()
    }
    extracted_rows = map_values(col("model"), rows_by_model).cast("bigint")
    summary = build_training_summary(spark, trained_models)
    return summary.select(
        "model",
        (col("train_rows") + col("holdout_rows") - extracted_rows).alias("kept_rows"),
        extracted_rows.alias("extracted_rows"),
        *summary.columns[1:],
    )
