"""Stream validation: every record goes to exactly one of two tables.

Each micro-batch is classified once (``classify_messages``), kept in memory
for the two writes, and split into typed valid records and a quarantine of
rejected records with their reason and raw body.  Both land in per-batch
folders, so a replayed batch neither loses nor duplicates a record.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.messages import STRICT_COLUMNS, classify_messages
from fleetlens.streaming.monitors import start_foreach_batch
from fleetlens.streaming.sinks import BatchFolderSink

REJECT_COLUMNS = ("msg_offset", "arrival_time", "reason", "raw_value")


def validation_query(messages: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str,
                     trigger: dict | None = None):
    classified = classify_messages(messages)
    empty = classified.sparkSession.createDataFrame([], classified.schema)
    valid_sink = BatchFolderSink(valid_path, empty.select(*STRICT_COLUMNS).schema)
    quarantine_sink = BatchFolderSink(quarantine_path, empty.select(*REJECT_COLUMNS).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if valid_sink.landed(spark, batch_id) and quarantine_sink.landed(spark, batch_id):
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid_sink.write(batch.where(F.col("reason").isNull()).select(*STRICT_COLUMNS), batch_id)
            quarantine_sink.write(batch.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    return start_foreach_batch(classified, "append", handle, checkpoint, trigger), valid_sink, quarantine_sink
