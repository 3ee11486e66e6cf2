"""Headerless daily log files: one ``date,time,busID,busLine,lat,lon,speed`` line per report.

Lines are split at every comma by position.  Missing trailing fields are null,
fields after the seventh are ignored and empty fields are null, so short,
long, header and junk lines all survive as rows with mostly null values;
only empty lines give no row.  The files of all days are read in one scan and
kept as a UNION ALL: a line repeated in two files appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parsing import blank_to_null
from fleetlens.schema import RAW_COLUMNS
from fleetlens.sources.pings import type_pings

FIELD_SEPARATOR = ","
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})\.txt$"


def read_daily_logs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read daily text files in one pass into ``(file_name, line)`` rows."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def union_days(*frames: DataFrame) -> DataFrame:
    """Concatenate daily frames already read, keeping duplicates (UNION ALL by column name)."""
    if not frames:
        raise ValueError("union_days needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read daily log lines already gathered into a ``(file_name, line)`` table."""
    return spark.read.parquet(path).select("file_name", "line")


def log_fields(line: str = "line") -> F.Column:
    return F.split(F.col(line), FIELD_SEPARATOR, -1)


def split_log_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty lines split by position into the seven raw text fields."""
    fields = log_fields()
    cols = [
        blank_to_null(F.try_element_at(fields, F.lit(i + 1))).alias(name)
        for i, name in enumerate(RAW_COLUMNS)
    ]
    return lines.where(F.col("line") != "").select(*cols, *keep)


def file_date(file_name: str = "file_name") -> F.Column:
    """Calendar date that a daily file is named for (``YYYY-MM-DD.txt``)."""
    return F.try_to_date(F.regexp_extract(F.col(file_name), FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


def type_log_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed pings of every non-empty log line, with the calendar ``event_date``."""
    typed = type_pings(split_log_lines(lines, keep=keep), keep=keep)
    return typed.withColumn("event_date", F.to_date("event_time"))
