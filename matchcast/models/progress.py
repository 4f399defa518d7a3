"""Checkpoints for boosting sweeps, so that an interrupted application can resume training.

Only the trees are saved, so checkpoint size does not depend on the row count. The examples' margins
can be recomputed from the trees in one pass.
"""

from __future__ import annotations

import io
import logging
from dataclasses import dataclass
from hashlib import sha256
from zipfile import BadZipFile

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from matchcast.models.examples import ExampleTable
from matchcast.sources import storage

log = logging.getLogger(__name__)

State = dict[str, np.ndarray]


def nested(name: str, state: State) -> State:
    """Prefix each key with ``name`` so the state can be merged into a parent state."""
    return {f"{name}/{key}": values for key, values in state.items()}


def get_substate(state: State, name: str) -> State:
    """Return the state that ``nested`` stored under ``name``, or an empty state if there is none."""
    prefix = f"{name}/"
    return {
        key.removeprefix(prefix): state[key] for key in state if key.startswith(prefix)
    }


@dataclass(frozen=True)
class TrainingCheckpoint:
    """The checkpoint file for all fits on one table of examples."""

    spark: SparkSession
    path: str

    @classmethod
    def of(
        cls, folder: str, table: ExampleTable, settings: object
    ) -> TrainingCheckpoint:
        """Key the checkpoint by a hash of the data and settings, so only a matching run resumes it."""
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
        data_fingerprint = tuple(table.rows.agg(count("*"), F.sum(row_hash)).first())
        run_key = repr(
            (
                data_fingerprint,
                table.feature_names,
                table.targets,
                table.classes,
                settings,
            )
        )
        return cls(
            table.rows.sparkSession,
            f"{folder}/{sha256(run_key.encode()).hexdigest()}.npz",
        )

    def save(self, state: State) -> None:
        """Overwrite the checkpoint atomically, so an interruption never leaves a partial state."""
        buffer = io.BytesIO()
        np.savez(buffer, **state)
        storage.write_bytes(self.spark, self.path, buffer.getvalue())

    def load(self) -> State:
        """Return the last saved state, or an empty state if the checkpoint is missing or corrupt."""
        try:
            with np.load(
                io.BytesIO(storage.read_bytes(self.spark, self.path))
            ) as state:
                return dict(state)
        except FileNotFoundError:
            return {}
        except (BadZipFile, EOFError, OSError, ValueError) as error:
            log.warning("starting over, since %s is damaged: %s", self.path, error)
            return {}
