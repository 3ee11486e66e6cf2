"""Texts and pieces move between Spark and its tasks in batches of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.llm import jobs, packing, tables


def test_long_texts_come_in_small_batches(spark):
    texts = tables.prepared(spark).range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    found = [r.bytes for r in texts.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) >= 30_000_000
    assert max(found) <= 2 * tables.BATCH_BYTES


def test_pieces_leave_in_small_batches(spark):
    with open(jobs.vocabulary_file(), encoding="utf-8") as file:
        vocabulary = tables.prepared(spark).sparkContext.broadcast(file.read())
    pack = packing._pack(vocabulary, 2048, 1, True)

    def sizes(batches):
        for batch in pack(batches):
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    docs = spark.range(0, 2500, 1, 1).select("id", F.lit("a short text").alias("text"))
    assert [r.rows for r in docs.mapInArrow(sizes, "rows long").collect()] == [1000, 1000, 500]
