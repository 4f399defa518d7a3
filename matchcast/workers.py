"""One-time Python worker setup for jobs that run many short tasks."""

from __future__ import annotations

import gc

from matchcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A new interpreter may already have a few hundred frozen objects; PySpark's imports create 70,000.
_MIN_FROZEN_OBJECTS = 10_000


def freeze_imports() -> None:
    """Exclude the worker's imported modules from garbage collection.

    Spark runs a full collection after every task, and traversing NumPy, pandas and PyArrow objects
    costs more than a short task itself. Objects created after the first call are collected as usual.
    """
    if gc.get_freeze_count() < _MIN_FROZEN_OBJECTS:
        gc.collect()
        gc.freeze()
