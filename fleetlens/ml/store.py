"""Versioned model storage in a shared folder.

Each save writes a new version folder and appends one line to a small
registry; loading takes the newest version.  A newer save therefore replaces
an earlier one for every reader, and nothing is ever deleted or overwritten
in place, so a reader never sees a half-written model.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Version of the saved artifact layout; models saved under another layout are
# never loaded, so changing what a model folder holds only needs a new value.
LAYOUT = "layout-4"
REGISTRY = "_registry"
REGISTRY_SCHEMA = "version string, path string, saved_at string"


def save_version(spark: SparkSession, model_dir: str, write) -> str:
    """Call ``write(path)`` for a fresh version folder, then register it; returns the path."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    version = f"{stamp}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:6]}"
    path = f"{model_dir.rstrip('/')}/versions/{version}"
    write(path)
    entry = spark.createDataFrame([(version, path, stamp)], REGISTRY_SCHEMA)
    entry.coalesce(1).write.mode("append").json(f"{model_dir.rstrip('/')}/{REGISTRY}")
    return path


def latest_version(spark: SparkSession, model_dir: str) -> str | None:
    """Path of the newest saved version, or None when nothing was saved."""
    from pyspark.errors import AnalysisException

    try:
        registry = spark.read.schema(REGISTRY_SCHEMA).json(f"{model_dir.rstrip('/')}/{REGISTRY}")
        row = registry.orderBy(F.col("version").desc()).select("path").first()
    except AnalysisException:
        return None
    return None if row is None else row["path"]
