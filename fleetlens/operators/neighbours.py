"""The row before each row, for groups of any size.

A window over a whole group sorts it in one task, and some groups hold a third of
all rows.  Here each group is cut into ranges of its order, a range is
sorted by itself, and the last row of each range is carried into the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, group: list[str], stretch: Column, order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with ``previous``, the ``values`` of the row before in ``group`` by ``order``.

    ``stretch`` numbers the ranges and must rise with the first column of
    ``order``.  A group's first row has no ``previous``.  Null is a group like any other.
    """
    columns = list(dict.fromkeys([*group, *order, *values]))
    ranged = rows.withColumn("_stretch", stretch)
    last = ranged.groupBy(*group, "_stretch").agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_row"))
    following = F.lead("_stretch").over(Window.partitionBy(*group).orderBy("_stretch"))
    carried = last.select("_row", following.alias("_next")).where("_next is not null").select("_row.*", F.col("_next").alias("_stretch"), F.lit(True).alias("_carried"))
    everything = ranged.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    # A carried row that ties with the next range's first one still comes before it.
    ordered = Window.partitionBy(*group, "_stretch").orderBy(F.desc("_carried"), *order)
    found = everything.withColumn("previous", F.lag(F.struct(*values)).over(ordered))
    return found.where(~F.col("_carried")).select(*rows.columns, "previous")
