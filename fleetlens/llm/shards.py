"""Deal documents to shards of nearly equal size without moving them.

Shards are contiguous in the order in which the documents are read.  Every
input partition reports its bytes once; sums over the partitions before it say
which shards it reaches, and only the few partitions in which one shard ends and
the next begins look at single documents.  Each document is then looked up in a
list of stretches, of which there are no more than partitions and shards
together, so texts are never shuffled and a source or a group of copies of any
size is cut like everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, written

#: ``monotonically_increasing_id`` counts a partition's rows in this many low bits.
ROW_BITS = 33


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _shard_at(doubled: Column, shards: int) -> Column:
    """The shard that holds a place, given as twice the bytes before it, with ``total`` bytes in all."""
    exact = doubled.cast("decimal(20,0)") * F.lit(shards).cast("decimal(10,0)")
    return F.least(F.call_function("div", exact, F.greatest(2 * F.col("total"), F.lit(1)).cast("decimal(20,0)")), F.lit(shards - 1))


def _stretches(sizes: DataFrame, shards: int) -> DataFrame:
    """Runs of rows of one partition and one shard: ``part, first, last, shard, slots_before``."""
    ordered = Window.orderBy("part")
    # One row for each input partition, so a single task orders them.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("bytes"), F.min("row").alias("first"), F.max("row").alias("last"))
    parts = parts.select(
        "*",
        (F.sum("bytes").over(ordered) - F.col("bytes")).alias("before"),
        F.sum("bytes").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    ).select("*", _shard_at(2 * F.col("before"), shards).alias("shard"), _shard_at(2 * (F.col("before") + F.col("bytes")), shards).alias("last_shard"))
    parts = written(parts, "shard-parts")
    whole = parts.where("shard = last_shard").select("part", "shard", "first", "last")
    cut = F.broadcast(parts.where("shard < last_shard").select("part", "before", "total"))  # at most one row for each cut
    middle = 2 * (F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("row"))) - F.col("size")
    split = (
        sizes.join(cut, "part")
        .select("part", "row", _shard_at(middle, shards).alias("shard"))
        .groupBy("part", "shard")
        .agg(F.min("row").alias("first"), F.max("row").alias("last"))
    )
    rows = F.col("last") - F.col("first") + 1
    earlier = F.sum(rows).over(Window.partitionBy("shard").orderBy("part")) - rows
    return whole.unionByName(split).select("*", earlier.alias("slots_before"))


def balanced_shards(docs: DataFrame, shards: int, size: Column | None = None) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its gapless place there.

    ``size`` is what a document weighs, by default the bytes of its ``text``.
    A document goes to the shard that holds its middle byte, so a shard is off
    its equal part by at most the documents at its two ends; one longer than a
    whole part leaves shards empty.  Null sizes weigh nothing, repeated rows are
    dealt one by one, and no documents give no rows.  Columns that were called
    ``shard`` or ``slot`` before are replaced.  To store the shards, write the
    result with ``partitionBy("shard")``.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    row, weight = free_name(docs, "row"), free_name(docs, "size")
    size = text_bytes(F.col("text")) if size is None else F.coalesce(size.cast("long"), F.lit(0))
    # Written once: row numbers must not change between the passes.
    stored = written(docs.select(*names, size.alias(weight), F.monotonically_increasing_id().alias(row)), "shard-rows")
    sizes = stored.select(F.shiftright(row, ROW_BITS).alias("part"), F.col(row).alias("row"), F.col(weight).alias("size"))
    found = F.broadcast(written(_stretches(sizes, shards), "shard-stretches")).alias("found")
    inside = (F.shiftright(F.col(row), ROW_BITS) == F.col("found.part")) & F.col(row).between(F.col("found.first"), F.col("found.last"))
    return stored.join(found, inside).select(
        *(stored[c] for c in names),
        F.col("found.shard").cast("int").alias("shard"),
        (F.col(row) - F.col("found.first") + F.col("found.slots_before")).alias("slot"),
    )
