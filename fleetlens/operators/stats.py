"""Speed statistics: overall, per line, per day, per hour of day and per vehicle.

All of them are single ``groupBy(...).agg(...)`` plans.  Spark computes every
aggregate partially on the map side, so a hot group (line ``0`` holds about a
tenth of all reports, depots a third of zero speeds) shrinks to one partial
row per task before the shuffle and never lands whole in one task.
Variances are sample variances (divisor n - 1): null for a single row.
Means are arithmetic means of the doubles, whatever their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def speed_stat_columns(speed: str = "speed") -> list[Column]:
    s = F.col(speed)
    return [
        F.avg(s).alias("mean_speed"),
        F.var_samp(s).alias("variance_speed"),
        F.stddev_samp(s).alias("stddev_speed"),
        F.min(s).alias("min_speed"),
        F.max(s).alias("max_speed"),
    ]


def stopped_count(speed: str = "speed") -> Column:
    return F.count_if(F.col(speed) == 0).alias("stopped")


def speed_stats(pings: DataFrame) -> DataFrame:
    """Exactly one row: mean, sample variance and deviation, minimum and maximum speed."""
    return pings.agg(*speed_stat_columns())


def mean_speed_by(pings: DataFrame, keys: list[str] | str) -> DataFrame:
    """Unweighted mean speed per group; null keys form their own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return pings.groupBy(*keys).agg(F.avg("speed").alias("mean_speed"))


def line_mean_speed(pings: DataFrame) -> DataFrame:
    return mean_speed_by(pings, "bus_line")


def line_speed_stats(pings: DataFrame) -> DataFrame:
    return pings.groupBy("bus_line").agg(
        F.count(F.lit(1)).alias("pings"), *speed_stat_columns(), stopped_count()
    )


def daily_speed_stats(pings: DataFrame) -> DataFrame:
    """Statistics per calendar day of ``event_time``; rows without a time are left out."""
    dated = pings.where(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("pings"), *speed_stat_columns(), stopped_count()
    )


def line_hour_mean_speed(pings: DataFrame) -> DataFrame:
    """Mean speed per line and hour of day, pooled over all dates."""
    timed = pings.where(F.col("event_time").isNotNull()).withColumn("hour", F.hour("event_time"))
    return timed.groupBy("bus_line", "hour").agg(
        F.count(F.lit(1)).alias("pings"), F.avg("speed").alias("mean_speed"), stopped_count()
    )


def vehicle_speed_stats(pings: DataFrame) -> DataFrame:
    """Per-vehicle activity: reports, first and last time, mean and top speed, stops, lines."""
    return pings.groupBy("bus_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
        stopped_count(),
        F.count_distinct("bus_line").alias("lines"),
    )


def line_speed_percentiles(pings: DataFrame, percentages: tuple[float, ...] = (0.5, 0.9),
                           accuracy: int = 10_000) -> DataFrame:
    """Speed percentiles per line from mergeable quantile sketches.

    Each value is the speed at rank ``ceil(p * n)`` of the line's pings, up to
    a rank error of ``n / accuracy``; the sketches combine map-side, so the
    hot line costs no more than any other.  Columns: ``bus_line``, ``pings``
    and ``p50_speed``, ``p90_speed``, ... for the requested percentages.
    """
    names = [f"p{round(p * 100):d}_speed" for p in percentages]
    agg = pings.where(F.col("speed").isNotNull()).groupBy("bus_line").agg(
        F.count(F.lit(1)).alias("pings"),
        F.percentile_approx("speed", list(percentages), accuracy).alias("_q"),
    )
    return agg.select("bus_line", "pings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def line_daily_activity(pings: DataFrame) -> DataFrame:
    """Per line and calendar day: reports, distinct active vehicles, mean speed, stopped reports."""
    dated = pings.where(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))
    return dated.groupBy("bus_line", "event_date").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("bus_id").alias("vehicles"),
        F.avg("speed").alias("mean_speed"),
        stopped_count(),
    )


def date_bounds(pings: DataFrame) -> DataFrame:
    """One row: calendar dates of the earliest and latest non-null ``event_time``."""
    return pings.agg(
        F.to_date(F.min("event_time")).alias("first_date"),
        F.to_date(F.max("event_time")).alias("last_date"),
    )


def speed_filter(pings: DataFrame, op: str, threshold: float) -> DataFrame:
    """Pings slower than, faster than or exactly at ``threshold``, as (line, time, speed)."""
    s, x = F.col("speed"), F.lit(float(threshold))
    cond = {"<": s < x, ">": s > x, "=": s == x}[op]
    return pings.where(cond).select("bus_line", "event_time", "speed")


def slower_than(pings: DataFrame, threshold: float = 10.0) -> DataFrame:
    return speed_filter(pings, "<", threshold)


def faster_than(pings: DataFrame, threshold: float = 50.0) -> DataFrame:
    return speed_filter(pings, ">", threshold)


def at_speed(pings: DataFrame, speed: float = 0.0) -> DataFrame:
    return speed_filter(pings, "=", speed)
