"""Top-n rankings with a total, deterministic order.

``top_n`` plans as Spark's ``TakeOrderedAndProject``: every task keeps its own
n best rows and only those reach the final merge.  ``top_n_per_group`` uses
``row_number`` under a limit, which Spark turns into a partial per-group limit
before the shuffle (``WindowGroupLimit``), so a hot group ships at most n rows
per task.  Ties are broken by the given order columns, never by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def cell_order(count: str = "freq", lat: str = "latitude_rounded", lon: str = "longitude_rounded",
               leading: list[str] = ()) -> list[Column]:
    """Count descending, then the leading columns and the cell ascending, nulls last."""
    return [F.col(count).desc()] + [F.col(c).asc_nulls_last() for c in (*leading, lat, lon)]


def dense_index(df: DataFrame, group: str, order: list[Column], index_col: str = "idx") -> DataFrame:
    """0-based position of each row within its ``group`` under ``order``, computed without one big task.

    The rows are range-partitioned and sorted once; each row's position inside
    its partition comes from its generated id, and the rows of each group in
    earlier partitions are counted in a table of one row per partition and
    group.  The sorted rows are checkpointed so both steps see the same
    partitions.  Nothing is gathered in one task or on the driver.
    """
    ordered = df.orderBy(F.col(group), *order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = tagged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), ["_pid", group])
    position = F.col("_offset") + local - F.col("_first")
    return joined.withColumn(index_col, position.cast("double")).drop("_pid", "_mid", "_first", "_offset")
