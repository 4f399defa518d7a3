"""Release jobs: export registered models for scoring, validate the export and stage it.

A release is a folder with a manifest and one self-contained folder per model, scaler included.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, when

from matchcast.models.base import Model, output_name
from matchcast.models.registry import ModelRegistry, utc_now
from matchcast.models.specs import MODEL_SPECS, RELEASE_VERSION
from matchcast.models.trained import TrainedModel
from matchcast.operators import evaluation
from matchcast.operators.frames import (
    create_local_dataframe,
    materialize_summary,
    union_sources,
)
from matchcast.session import map_concurrently
from matchcast.sources import storage
from matchcast.sources.prepared import PreparedSets

log = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"
MANIFEST_SCHEMA = (
    "version string, generated_at timestamp, "
    "models array<struct<model:string, version:string, n_features:int, "
    "feature_names:array<string>, metric:string, cv_mean:double, cv_std:double>>, "
    "errors array<struct<model:string, error:string>>"
)


@dataclass(frozen=True)
class Release:
    """A loaded release. ``models`` expect raw features and exclude any that failed to load."""

    version: str
    models: Mapping[str, Model]
    stored_versions: Mapping[str, int] = field(default_factory=dict)
    errors: Mapping[str, str] = field(default_factory=dict)


def export_models(
    registry: ModelRegistry,
    release_folder: str,
    version: str = RELEASE_VERSION,
    names: Iterable[str] = tuple(MODEL_SPECS),
) -> dict[str, Any]:
    """Export the latest version of each model, then write and return the manifest.

    Missing or corrupt models are listed under ``errors`` and do not block the other exports.
    """

    def export_model(name: str) -> dict[str, Any]:
        try:
            stored = registry.load(name)
        except (OSError, ValueError) as error:
            log.warning("cannot export %s: %s", name, error)
            return {"model": name, "error": str(error)}
        # Use a unique folder per export so readers of the previous manifest are unaffected.
        folder = f"{name}-v{stored.version}-{uuid.uuid4().hex[:8]}"
        stored.model.save(registry.spark, f"{release_folder}/{folder}")
        return {
            "model": name,
            "version": version,
            "stored_version": stored.version,
            "folder": folder,
            "n_features": len(stored.model.feature_names),
            "feature_names": list(stored.model.feature_names),
            **{
                key: stored.run.get(key)
                for key in ("metric", "cv_mean", "cv_std", "holdout")
            },
        }

    entries = map_concurrently(registry.spark, export_model, names).values()
    manifest = {
        "version": version,
        "generated_at": utc_now(),
        "models": [entry for entry in entries if "error" not in entry],
        "errors": [entry for entry in entries if "error" in entry],
    }
    storage.write_json(registry.spark, f"{release_folder}/{MANIFEST_FILE}", manifest)
    return manifest


def read_manifest(spark: SparkSession, release_folder: str) -> DataFrame:
    """Read the manifest as one row per model; failed exports have only ``model`` and ``error``."""
    manifest = spark.read.json(
        f"{release_folder}/{MANIFEST_FILE}", MANIFEST_SCHEMA, multiLine=True
    )
    return union_sources(
        manifest.select(inline(section)) for section in ("models", "errors")
    )


def load_release(spark: SparkSession, release_folder: str) -> Release:
    """Load the models in the manifest. A missing or corrupt file affects only its own model.

    Raises ``FileNotFoundError`` if the manifest is missing and ``ValueError`` if it lists no model.
    """
    manifest = storage.read_json(spark, f"{release_folder}/{MANIFEST_FILE}")
    if not manifest["models"]:
        raise ValueError(f"the manifest in {release_folder} lists no model")

    entries = {entry["model"]: entry for entry in manifest["models"]}
    errors = {entry["model"]: entry["error"] for entry in manifest["errors"]}

    def load_model(name: str) -> TrainedModel | None:
        try:
            model = TrainedModel.load(
                spark, f"{release_folder}/{entries[name]['folder']}"
            )
            if (model.name, list(model.feature_names)) != (
                name,
                entries[name]["feature_names"],
            ):
                raise ValueError("it is not the model that the manifest describes")
            return model
        except (OSError, ValueError) as error:
            errors[name] = str(error)
            return None

    loaded = map_concurrently(spark, load_model, entries)
    for name, error in errors.items():
        log.warning("%s is unavailable: %s", name, error)
    models = {name: model for name, model in loaded.items() if model}
    versions = {entry["model"]: entry["stored_version"] for entry in manifest["models"]}
    return Release(manifest["version"], models, versions, errors)


def validate_release(
    release_folder: str,
    sets: PreparedSets,
    registry: ModelRegistry,
    fitted: Mapping[str, TrainedModel] | None = None,
) -> DataFrame:
    """Check prediction parity between each original model and its export on all prepared rows.

    The originals are the ``fitted`` models if given, otherwise the registry versions that were
    exported. Those versions are marked as staged only if every model passes.
    """
    spark = sets.spark
    release = load_release(spark, release_folder)

    def score_model_pair(name: str) -> DataFrame:
        version = release.stored_versions[name]
        original = fitted[name] if fitted else registry.load(name, version).model
        df = sets.read(MODEL_SPECS[name].granularity)
        for column_name, model in (
            ("original", original),
            ("copy", release.models[name]),
        ):
            outputs = array(*(output_name(name, index) for index in model.classes))
            scorer = model.on_scaled_features().for_large_tables()
            df = scorer.transform(df).withColumn(column_name, outputs)
        # Prepared rows bypass the scaler, so compare it separately: live scoring depends on it.
        scalers_match = lit(original.scaler == release.models[name].scaler)
        return df.select(
            lit(name).alias("model"),
            "original",
            when(scalers_match, col("copy")).alias("copy"),
        )

    load_failures = create_local_dataframe(
        spark,
        [(name, 0, None, False) for name in release.errors],
        "model string, pairs bigint, max_difference double, passed boolean",
    )
    paired_outputs = map_concurrently(spark, score_model_pair, release.models)
    parity_checks = (
        evaluation.parity(pairs).drop("unpaired") for pairs in paired_outputs.values()
    )
    results = materialize_summary(union_sources([load_failures, *parity_checks]))

    all_passed = evaluation.all_passed(results)
    if all_passed:
        for name, version in release.stored_versions.items():
            registry.mark_staged(name, version)
    else:
        log.warning("the release in %s does not match its originals", release_folder)
    report = results.withColumn("all_passed", lit(all_passed))
    return report.withColumnRenamed("pairs", "rows_compared")
