"""Shards are contiguous, gapless and as equal as their documents allow."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.shards import balanced_shards


def dealt(df):
    found = defaultdict(list)
    for r in df.collect():
        found[r.shard].append((r.slot, r))
    return {s: [r for _, r in sorted(rows, key=lambda x: x[0])] for s, rows in found.items() if [*range(len(rows))] == sorted(x for x, _ in rows)}


@pytest.mark.parametrize("shards,partitions", [(1, 3), (7, 1), (24, 5), (24, 40)])
def test_equal_contiguous_shards(spark, tmp_dir, shards, partitions):
    rng = random.Random(shards)
    texts = [None if rng.random() < 0.1 else rng.choice(["ü", "x"]) * rng.choice([0, 1, 5, 80]) for _ in range(900)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("Shard", F.lit("old")).withColumn("row", F.col("doc_id"))
    made.repartitionByRange(partitions, "doc_id").write.parquet(f"{tmp_dir}/docs")
    docs = spark.read.parquet(f"{tmp_dir}/docs")
    found = dealt(balanced_shards(docs, shards))
    size = [len((t or "").encode()) for t in texts]
    assert sorted(r.doc_id for rows in found.values() for r in rows) == [*range(900)] and all(r.row == r.doc_id and r.text == texts[r.doc_id] for rows in found.values() for r in rows)
    for rows in found.values():
        assert abs(sum(size[r.doc_id] for r in rows) - sum(size) / shards) <= max(size)
    stored = [r.doc_id for r in docs.collect()]
    assert [r.doc_id for s in sorted(found) for r in found[s]] == stored


def test_few_and_long_documents(spark):
    """One document longer than several shards takes one of them; the shards beside it stay empty."""
    docs = spark.createDataFrame([(1, "a"), (2, "b" * 100), (3, "c"), (3, "c"), (None, None)], "doc_id long, text string").coalesce(1)
    found = dealt(balanced_shards(docs, 4))
    assert {s: [r.doc_id for r in rows] for s, rows in found.items()} == {0: [1], 1: [2], 3: [3, 3, None]}
    assert balanced_shards(docs.limit(0), 4).collect() == []
    assert [(r.shard, r.slot) for r in balanced_shards(docs.where("doc_id is null"), 4).collect()] == [(0, 0)]


def test_sizes_beyond_64_bits(spark):
    docs = spark.range(8, numPartitions=3).select(F.col("id").alias("doc_id"))
    found = dealt(balanced_shards(docs, 4, F.lit(10**17)))
    assert {s: len(rows) for s, rows in found.items()} == {0: 2, 1: 2, 2: 2, 3: 2}
