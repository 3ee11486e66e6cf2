"""Speed summaries that can be added up: counts, means and squared deviations.

A summary of a large set of pings is made from those of its parts, so a stored
summary grows by what is new, and a report on any period adds up finished days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.cleaning import clean_pings
from fleetlens.operators.scope import Period, within_period
from fleetlens.sources.attempts import complete_attempts, new_attempt
from fleetlens.sources.logs import type_log_lines

DAY_KEYS = ["event_date", "bus_line"]
SUMMARY = ["pings", "mean_speed", "squared_deviation", "min_speed", "max_speed"]


def summarized(pings: DataFrame, keys: list[str]) -> DataFrame:
    """One summary of ``speed`` for each group; null keys are groups like any other."""
    return pings.groupBy(*keys).agg(
        F.count("speed").alias("pings"),
        F.avg("speed").alias("mean_speed"),
        (F.var_pop("speed") * F.count("speed")).alias("squared_deviation"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
    )


def added_up(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """One summary for each group of summaries, the same as of all their pings together."""
    n, mean = F.col("pings"), F.col("mean_speed")
    group = Window.partitionBy(*keys)
    # Squared deviations are moved to the common mean, which loses no digits as a difference of large sums would.
    centred = summaries.withColumn("_mean", F.sum(n * mean).over(group) / F.sum(n).over(group))
    return centred.groupBy(*keys).agg(
        F.sum(n).alias("pings"),
        F.max("_mean").alias("mean_speed"),
        F.sum(F.col("squared_deviation") + n * (mean - F.col("_mean")) ** 2).alias("squared_deviation"),
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
    )


def _variance() -> Column:
    return F.when(F.col("pings") > 1, F.col("squared_deviation") / (F.col("pings") - 1))


class SpeedRollup:
    """A stored summary for each date and line of the daily log files in ``folder``.

    Each file's part is stored once under its name, so files may come in any order,
    again, or after a run that was cut off.
    """

    SCHEMA = T.StructType([
        T.StructField("file_name", T.StringType(), True), T.StructField("event_date", T.DateType(), True), T.StructField("bus_line", T.StringType(), True),
        T.StructField("pings", T.LongType(), True), *(T.StructField(c, T.DoubleType(), True) for c in SUMMARY[1:]), T.StructField("added", T.StringType(), True),
    ])

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _stored(self) -> DataFrame:
        parts = complete_attempts(self.spark, f"{self.folder}/added=*")
        if not parts:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).option("basePath", self.folder).parquet(*parts).select(*self.SCHEMA.fieldNames())

    def add(self, lines: DataFrame) -> int:
        """Add the files of a ``file_name, line`` table that the summary doesn't hold yet; returns their number."""
        # The names of the stored files go to the lines: by file name, all lines of a file would meet in one task.
        new = lines.join(F.broadcast(self._stored().select("file_name").distinct()), "file_name", "left_anti")
        parts = summarized(clean_pings(type_log_lines(new, keep=("file_name",))), ["file_name", *DAY_KEYS])
        # A file without a usable ping leaves a row as well, so that it isn't read again.
        names = new.select("file_name").distinct().withColumn("pings", F.lit(0).cast("long"))
        target = f"{self.folder}/added={uuid.uuid4().hex}"
        parts.unionByName(names, allowMissingColumns=True).write.parquet(new_attempt(target))
        return self.spark.read.parquet(*complete_attempts(self.spark, target)).select("file_name").distinct().count()

    def _parts(self) -> DataFrame:
        """Each file's summaries, from one of its writes if two runs added it at once."""
        stored = self._stored()
        first = stored.groupBy("file_name").agg(F.min("added").alias("added")).withColumnRenamed("file_name", "_name")
        # The comparison of names holds for null as well.
        same = F.col("file_name").eqNullSafe(F.col("_name")) & (stored["added"] == first["added"])
        return stored.where("pings > 0").join(F.broadcast(first), same, "left_semi")

    def read(self) -> DataFrame:
        """One summary for each date and line."""
        return added_up(self._parts(), DAY_KEYS).select(*DAY_KEYS, *SUMMARY)

    def _within(self, period: Period, pings: DataFrame) -> DataFrame:
        """Summaries by line that make up ``period``: stored ones of whole days, new ones of its first and last day."""
        start, end = F.lit(period.start).cast("timestamp"), F.lit(period.end).cast("timestamp")
        day = F.col("event_date").cast("timestamp")
        whole = (day > start) & (F.date_add("event_date", 1).cast("timestamp") <= end)
        edges = pings.where(F.col("event_date").isin(*{str(period.start)[:10], str(period.end)[:10]}) & ~whole)
        partly = summarized(clean_pings(within_period(edges, period)), DAY_KEYS)
        return self.read().where(whole).unionByName(partly)

    def speed_stats(self, period: Period, pings: DataFrame) -> DataFrame:
        """One row of speed statistics; of ``pings``, with ``event_date``, only two dates are read."""
        total = added_up(self._within(period, pings).withColumn("_all", F.lit(1)), ["_all"])
        return total.agg(*(F.max(c).alias(c) for c in SUMMARY)).select(
            "mean_speed", _variance().alias("variance_speed"), F.sqrt(_variance()).alias("stddev_speed"), "min_speed", "max_speed"
        )

    def line_means(self, period: Period, pings: DataFrame) -> DataFrame:
        """Mean speed of each line in the period."""
        return added_up(self._within(period, pings), ["bus_line"]).select("bus_line", "mean_speed")
