"""Idempotent micro-batch sinks in shared storage.

Each micro-batch lands in its own folder, ``<sink>/batch_id=<n>``.  A batch is
written once: when Spark replays a batch after a restart and a complete attempt
is there, the write is skipped; what an interrupted attempt left is ignored
and written anew.  No file is ever overwritten or deleted.  Readers derive the current
contents from the batch folders:

* ``read_all``: every row of every batch (append sinks);
* ``read_latest_per_key``: for each key, the row of the newest batch, or the one
  that is newest by its own columns (upserts);
* ``read_latest_batch``: the rows of the newest batch (full snapshots).

Upsert sinks are compacted every so many batches: the newest row per key
through batch ``n`` is written once to ``<sink>/_compacted/through=<n>``, and
readers start from the newest compaction plus the batches after it, so reading
costs the current state plus recent changes, not the whole history.  Older
folders stay in place; nothing is deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.attempts import complete_attempts, new_attempt

BATCH_COLUMN = "batch_id"
COMPACTED = "_compacted"
_THROUGH = re.compile(r"/through=(\d+)/")
_BATCH = re.compile(r"/batch_id=(\d+)/")


class BatchFolderSink:
    def __init__(self, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={int(batch_id)}"

    def landed(self, spark: SparkSession, batch_id: int) -> bool:
        return bool(complete_attempts(spark, self.batch_path(batch_id)))

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Land one micro-batch unless it already landed; returns True when written."""
        if self.landed(df.sparkSession, batch_id):
            return False
        df.select(*self.schema.fieldNames()).write.partitionBy(*self.partition_by).parquet(new_attempt(self.batch_path(batch_id)))
        return True

    def _read(self, spark: SparkSession, after: int | None = None, through: int | None = None) -> DataFrame:
        """Rows of the batches after ``after`` and up to ``through``, with their batch ids."""
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
        numbered = [(int(_BATCH.search(f"{f}/").group(1)), f) for f in complete_attempts(spark, f"{self.path}/{BATCH_COLUMN}=*")]
        folders = [f for i, f in numbered if (after is None or i > after) and (through is None or i <= through)]
        if not folders:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", self.path).parquet(*folders).select(*full.fieldNames())

    def read_all(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        return self._read(spark, through=through).select(*self.schema.fieldNames())

    def _ids(self, spark: SparkSession, folders: str, pattern: re.Pattern) -> list[int]:
        """Ids of the complete folders that ``folders`` matches (a listing; no data is read)."""
        return sorted(int(m.group(1)) for f in complete_attempts(spark, folders) for m in [pattern.search(f)] if m)

    def latest_compaction(self, spark: SparkSession) -> int | None:
        ids = self._ids(spark, f"{self.path}/{COMPACTED}/through=*", _THROUGH)
        return ids[-1] if ids else None

    def _upserts(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        """Batch rows (with batch ids) after the newest compaction, plus that compaction."""
        base = self.latest_compaction(spark)
        if base is not None and through is not None and base > through:
            base = None
        rows = self._read(spark, base, through)
        if base is None:
            return rows
        snapshot = spark.read.schema(self.schema).parquet(*complete_attempts(spark, f"{self.path}/{COMPACTED}/through={base}"))
        return rows.unionByName(snapshot.withColumn(BATCH_COLUMN, F.lit(base).cast("long")))

    def read_latest_per_key(self, spark: SparkSession, keys: list[str], through: int | None = None,
                            newest_by: list[str] | None = None) -> DataFrame:
        """The newest row per key: that of the newest batch, or the one with the largest ``newest_by`` columns."""
        values = [c for c in self.schema.fieldNames() if c not in keys]
        latest = self._upserts(spark, through).groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.struct(*(newest_by or [BATCH_COLUMN]))).alias("_row")
        )
        return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*self.schema.fieldNames())

    def compact(self, spark: SparkSession, keys: list[str], through: int, newest_by: list[str] | None = None) -> bool:
        """Write the newest row per key through batch ``through`` once; True when written."""
        target = f"{self.path}/{COMPACTED}/through={int(through)}"
        if complete_attempts(spark, target):
            return False
        self.read_latest_per_key(spark, keys, through, newest_by).write.parquet(new_attempt(target))
        return True

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of one landed batch (empty when the batch did not land)."""
        if not self.landed(spark, batch_id):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*complete_attempts(spark, self.batch_path(batch_id)))

    def read_previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of the newest batch before ``batch_id``.

        Micro-batch ids are consecutive and every batch lands, so this is
        normally batch ``batch_id - 1`` and needs no listing of the history.
        """
        if batch_id <= 0:
            return spark.createDataFrame([], self.schema)
        if self.landed(spark, batch_id - 1):
            return self.read_batch(spark, batch_id - 1)
        return self.read_latest_batch(spark, before=batch_id)

    def read_latest_batch(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        rows = self._read(spark)
        if before is not None:
            rows = rows.where(F.col(BATCH_COLUMN) < before)
        ids = [i for i in self._ids(spark, f"{self.path}/{BATCH_COLUMN}=*", _BATCH) if before is None or i < before]
        if not ids:
            return spark.createDataFrame([], self.schema)
        return self.read_batch(spark, ids[-1])
