"""Saved models by name.

Every save under a name is a new run in a folder of its own, and earlier runs
stay. A run counts once it is complete, so a reader never meets a model that is
still being written. Which rows a model was trained on does not matter for
finding it: the caller names the model, and may name an earlier run of it.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

from rebuyer.sources.staging import list_folders, path_exists, write_marker

COMPLETE = "_COMPLETE"


def new_run(root: str, name: str) -> str:
    """The folder for a new run of the model ``name``."""
    return os.path.join(root, name, f"{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}")


def finish_run(spark: SparkSession, path: str) -> None:
    """Declare the run in ``path`` complete."""
    write_marker(spark, os.path.join(path, COMPLETE))


def complete_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """Complete runs of the model ``name``, the oldest first."""
    folder = os.path.join(root, name)
    if not path_exists(spark, folder):
        return []
    return sorted(r for r in list_folders(spark, folder) if path_exists(spark, os.path.join(folder, r, COMPLETE)))


def find_run(spark: SparkSession, root: str, name: str, run: str | None = None) -> str:
    """The folder of a complete run of the model ``name``: the newest, or the
    one called ``run``."""
    runs = complete_runs(spark, root, name)
    if not runs or run not in (None, *runs):
        raise LookupError(f"no complete run {run or ''} of the model {name} in {root}")
    return os.path.join(root, name, run or runs[-1])
