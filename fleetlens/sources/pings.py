"""Landed CSV pings: read all columns as text, then type them.

Typing rules, shared by every feed:

* ``event_time`` joins GPS date and time and reads them with
  ``MM-dd-yyyy HH:mm:ss`` as a UTC wall time; null when either is missing or
  the pair is not a real date-time;
* ``latitude``, ``longitude``, ``speed`` read decimal text as doubles; other
  text is null, ``NaN`` stays NaN;
* ``bus_id`` and ``bus_line`` are copied exactly (case, blanks, Unicode), only
  empty text becomes null.  Route names are not numbers: ``417`` and
  ``417.0`` are different lines.

No row is dropped and nothing is rounded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parsing import blank_to_null, parse_decimal, parse_event_time
from fleetlens.schema import RAW_COLUMNS, WIRE_TO_RAW


def read_header_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files with a header row, every column as text (no inference).

    Columns are selected by their header names, so extra or reordered columns
    in the files do not matter; the result has the raw column names of
    ``fleetlens.schema.RAW_COLUMNS``.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    return df.select([F.col(f"`{wire}`").cast("string").alias(raw) for wire, raw in WIRE_TO_RAW.items()])


def read_ping_records(spark: SparkSession, path: str) -> DataFrame:
    """Read landed ping rows kept as text in Parquet (the CSV rows as read)."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def with_event_time(raw: DataFrame, date: str = "ping_date", time: str = "ping_time") -> DataFrame:
    """Replace the GPS date and time text columns by one ``event_time`` timestamp."""
    return raw.withColumn("event_time", parse_event_time(date, time)).drop(date, time)


def with_measures(raw: DataFrame, columns: tuple[str, ...] = ("latitude", "longitude", "speed")) -> DataFrame:
    """Read coordinate and speed text as doubles (bad text null, NaN text NaN)."""
    for c in columns:
        raw = raw.withColumn(c, parse_decimal(c))
    return raw


def typed_columns() -> list:
    return [
        parse_event_time("ping_date", "ping_time").alias("event_time"),
        blank_to_null("bus_id").alias("bus_id"),
        blank_to_null("bus_line").alias("bus_line"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        parse_decimal("speed").alias("speed"),
    ]


def type_pings(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Raw text pings to typed pings; ``keep`` names extra columns to carry along.

    A kept raw column is renamed ``raw_<name>`` when it would clash with a typed one.
    """
    typed_names = {"event_time", "bus_id", "bus_line", "latitude", "longitude", "speed"}
    extra = [F.col(c).alias(f"raw_{c}" if c in typed_names else c) for c in keep]
    return raw.select(*typed_columns(), *extra)
