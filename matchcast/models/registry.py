"""Model registry with one immutable, numbered version per training run.

Each version is a folder ``<model>/v<number>`` containing the model, the run metadata in
``run.json`` and, once it has passed a release check, ``stage.json``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from matchcast.models.trained import TrainedModel
from matchcast.sources import storage

STAGING = "Staging"


def utc_now() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")


@dataclass(frozen=True)
class StoredModel:
    """A model with its version number and training run metadata."""

    model: TrainedModel
    version: int
    run: dict[str, Any]


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned models stored in one folder. Only one training job may write to it at a time."""

    spark: SparkSession
    folder: str

    def save(self, model: TrainedModel, run: dict[str, Any]) -> StoredModel:
        """Save a new version. ``run.json`` is written last and acts as the commit marker."""
        version = max(self._numbers(model.name), default=0) + 1
        run_metadata = {**run, "trained_at": utc_now()}
        version_dir = self._place(model.name, version)
        model.save(self.spark, version_dir)
        storage.write_json(self.spark, f"{version_dir}/run.json", run_metadata)
        return StoredModel(model, version, run_metadata)

    def load(self, name: str, version: int | None = None) -> StoredModel:
        """Load a model version, by default the latest. Raises ``OSError`` or ``ValueError``."""
        version = version or self._newest(name)
        version_dir = self._place(name, version)
        model = TrainedModel.load(self.spark, version_dir)
        return StoredModel(
            model, version, storage.read_json(self.spark, f"{version_dir}/run.json")
        )

    def mark_staged(self, name: str, version: int) -> None:
        marker = {"stage": STAGING, "since": utc_now()}
        storage.write_json(
            self.spark, f"{self._place(name, version)}/stage.json", marker
        )

    def is_staged(self, name: str, version: int) -> bool:
        return storage.exists(self.spark, f"{self._place(name, version)}/stage.json")

    def _place(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/v{version}"

    def _numbers(self, name: str) -> list[int]:
        child_names = storage.list_child_names(self.spark, f"{self.folder}/{name}")
        return [int(child[1:]) for child in child_names if re.fullmatch(r"v\d+", child)]

    def _newest(self, name: str) -> int:
        for version in sorted(self._numbers(name), reverse=True):
            if storage.exists(self.spark, f"{self._place(name, version)}/run.json"):
                return version
        raise FileNotFoundError(f"no trained version of {name} in {self.folder}")
