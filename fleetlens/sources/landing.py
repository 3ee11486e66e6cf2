"""Landing typed pings once into shared storage, partitioned by event date.

A landed folder is written in one job and never rewritten: when the target
holds a complete table the write is skipped, so a second run changes nothing,
and what an interrupted run left there is ignored.  A table that something else
wrote to the target counts as well and is read as it is.
Rows without a date go to Spark's null partition and are read back as null.
Reading the landed table with an ``event_date`` filter prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import LANDED_SCHEMA
from fleetlens.sources.attempts import complete_attempts, is_complete, new_attempt

PARTITION_COLUMN = "event_date"


def with_event_date(pings: DataFrame) -> DataFrame:
    if PARTITION_COLUMN in pings.columns:
        return pings
    return pings.withColumn(PARTITION_COLUMN, F.to_date("event_time"))


def holds_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` already holds a completely written table."""
    return bool(complete_attempts(spark, path)) or is_complete(spark, path)


def land_once(pings: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> bool:
    """Write typed pings to ``path`` partitioned by date unless data is already there.

    Returns True when this call wrote the table.  Rows are dealt by date first, a
    large date to several tasks, so each date gets a few full files.
    """
    spark = pings.sparkSession
    if holds_data(spark, path):
        return False
    (
        with_event_date(pings)
        .select(*LANDED_SCHEMA.fieldNames())
        .hint("rebalance", PARTITION_COLUMN)
        .write
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(PARTITION_COLUMN)
        .parquet(new_attempt(path))
    )
    return True


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed table with its declared types (dates stay dates)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(*(complete_attempts(spark, path) or [path]))
