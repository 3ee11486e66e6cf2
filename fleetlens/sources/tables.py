"""Reading the fleet's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.config import table_path
from fleetlens.schema import AREA_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "areas").select(*AREA_SCHEMA.fieldNames())
