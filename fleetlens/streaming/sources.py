"""Message streams: Kafka topics, or folders of message files with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import MESSAGE_SCHEMA


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single file and a folder stream alike."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def message_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message records from Parquet files (a file or a folder), oldest files first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_as_glob(path))


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> DataFrame:
    """Stream a Kafka topic with the column names used here (needs the Kafka connector).

    ``max_offsets_per_trigger`` bounds a micro-batch; ``min_partitions`` splits
    the offset ranges of a topic with few partitions over more tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("topic"),
        F.col("timestamp").alias("arrival_time"),
        F.col("timestampType").alias("timestamp_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
