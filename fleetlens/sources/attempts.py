"""Folders that are written whole or not at all.

Each attempt writes to a new folder below its target.  Spark puts a marker file
there once all of it is committed, and only attempts with that marker count, so what
an interrupted write leaves behind is never read and never keeps a repetition from writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ATTEMPT = "attempt="


def new_attempt(target: str) -> str:
    """A folder for one more attempt at writing ``target``."""
    return f"{target.rstrip('/')}/{ATTEMPT}{uuid.uuid4().hex}"


def _marked(spark: SparkSession, folders: str) -> list[str]:
    """Folders matching the pattern that hold Spark's marker of a finished write."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folders}/_SUCCESS")
    files = marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(marker) or []
    return sorted(str(f.getPath().getParent().toString()) for f in files)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a finished write left its table directly in ``folder``."""
    return bool(_marked(spark, folder.rstrip("/")))


def complete_attempts(spark: SparkSession, target: str) -> list[str]:
    """One complete attempt for each folder that the pattern ``target`` matches."""
    found = _marked(spark, f"{target.rstrip('/')}/{ATTEMPT}*")
    return list({folder.rsplit("/", 1)[0]: folder for folder in reversed(found)}.values())[::-1]
