"""An archive of a live topic: every usable report once, by date, over any number of runs.

Copies of a report have the same body and the same record time, however far
apart they arrive.  Each stored report keeps a hash of both, in folders by hour
of record time, and a batch is compared with the hours it holds itself.  So no
stream state grows with the topic, and a copy is found after any number of runs.

A batch first stores its reports, then its rejected records, then the position
it reached in each partition.  Each of these is written whole or not at all, so a
batch that was cut off anywhere is completed when the job starts again.
The stream's checkpoint lies in the archive's own folder: whoever
opens the archive goes on where the last run stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schema import MESSAGE_SCHEMA
from fleetlens.sources.messages import classify_messages
from fleetlens.streaming.monitors import start_foreach_batch
from fleetlens.streaming.sinks import BatchFolderSink

ARCHIVED_COLUMNS = ("event_time", "bus_id", "bus_line", "latitude", "longitude", "speed", "sent_at", "arrival_time", "event_date")
REJECTED_COLUMNS = ("msg_partition", "msg_offset", "arrival_time", "reason", "raw_value")


def _identified(messages: DataFrame) -> DataFrame:
    """Classified records with the report's identity and the folders it belongs to."""
    micros = F.encode(F.coalesce(F.unix_micros("arrival_time").cast("string"), F.lit("")), "UTF-8")
    return classify_messages(
        messages, F.col("msg_partition"), F.unhex(F.md5(F.concat("msg_value", micros))).alias("report_key")
    ).select(
        "*",
        F.to_date("event_time").alias("event_date"),
        F.coalesce(F.date_format("arrival_time", "yyyy-MM-dd-HH"), F.lit("none")).alias("arrival_hour"),
    )


class TopicArchive:
    """The archive in ``folder``: ``reports``, ``quarantine`` and ``positions``, and the checkpoint that fills them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        known = _identified(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
        stored = T.StructType([known[c] for c in (*ARCHIVED_COLUMNS, "report_key", "arrival_hour")])
        self.reports = BatchFolderSink(f"{self.folder}/reports", stored, ("event_date", "arrival_hour"))
        self.quarantine = BatchFolderSink(f"{self.folder}/quarantine", T.StructType([known[c] for c in REJECTED_COLUMNS]))
        reached = T.StructType([known["msg_partition"], T.StructField("next_offset", T.LongType(), True)])
        self.positions = BatchFolderSink(f"{self.folder}/positions", reached)

    def _new_reports(self, usable: DataFrame, batch_id: int) -> DataFrame:
        """One row for each report of the batch that no earlier batch has stored."""
        hours = [r.arrival_hour for r in usable.select("arrival_hour").distinct().collect()]
        stored = self.reports.read_all(self.spark, through=batch_id - 1).where(F.col("arrival_hour").isin(hours)).select("report_key")
        return usable.dropDuplicates(["report_key"]).join(stored, "report_key", "left_anti")

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if self.positions.landed(self.spark, batch_id):
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not self.reports.landed(self.spark, batch_id):
                # Few, full files for each date.
                self.reports.write(self._new_reports(batch.where("reason is null"), batch_id).hint("rebalance", "event_date"), batch_id)
            self.quarantine.write(batch.where("reason is not null"), batch_id)
            self.positions.write(batch.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("next_offset")), batch_id)
        finally:
            batch.unpersist()

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Archive a stream of records from where the last run stopped; by default until all are consumed."""
        return start_foreach_batch(_identified(messages), "append", self._store, f"{self.folder}/checkpoint", trigger)

    def read(self) -> DataFrame:
        """All reports; a filter on ``event_date`` reads only that date's folders."""
        return self.reports.read_all(self.spark).select(*ARCHIVED_COLUMNS)

    def rejected(self) -> DataFrame:
        """Records that are no usable report, each with the first reason."""
        return self.quarantine.read_all(self.spark)

    def reached(self) -> DataFrame:
        """The next offset to read in each partition."""
        return self.positions.read_all(self.spark).groupBy("msg_partition").agg(F.max("next_offset").alias("next_offset"))
