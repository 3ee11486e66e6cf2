"""Stop episodes: runs of consecutive zero-speed reports of one vehicle.

An episode starts at a stopped second whose previous report (same vehicle)
was moving, absent, or more than ``max_gap_seconds`` earlier, and goes on
while each next report is stopped and within the gap.  A second counts as
stopped when every report of the vehicle in that second has speed 0.

The plan keeps every window partition bounded regardless of skew:

1. reports are pre-aggregated per (vehicle, second), so repeated rows collapse
   and a vehicle-day holds at most 86,400 rows;
2. islands are found per (vehicle, day) with ``lag`` and a running sum;
3. only episodes touching the first or last report of a vehicle-day can
   continue across midnight; those (at most two per vehicle-day) are stitched
   in a second gaps-and-islands pass, the rest are final as they are.

The per-day episodes are checkpointed once, so the reports are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.grid import snap_half_up

MAX_GAP_SECONDS = 600


def _seconds(df: DataFrame) -> DataFrame:
    """One row per vehicle and second with its report count, stopped flag and position."""
    timed = df.where(
        F.col("bus_id").isNotNull() & F.col("event_time").isNotNull() & F.col("speed").isNotNull()
    )
    return timed.groupBy("bus_id", "event_time").agg(
        F.count(F.lit(1)).alias("reports"),
        (F.max(F.abs("speed")) == 0).alias("stopped"),
        F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"),
    ).withColumn("event_date", F.to_date("event_time"))


def _day_episodes(seconds: DataFrame, max_gap: int) -> DataFrame:
    day = Window.partitionBy("bus_id", "event_date").orderBy("event_time")
    prev_time = F.lag("event_time").over(day)
    prev_stopped = F.lag("stopped").over(day)
    gap = F.unix_seconds(F.col("event_time")) - F.unix_seconds(prev_time)
    starts = F.col("stopped") & (prev_time.isNull() | ~prev_stopped | (gap > max_gap))
    marked = seconds.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn(
        "_episode", F.sum("_start").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    whole_day = Window.partitionBy("bus_id", "event_date")
    marked = marked.withColumn("_day_first", F.min("event_time").over(whole_day)).withColumn(
        "_day_last", F.max("event_time").over(whole_day)
    )
    stops = marked.where(F.col("stopped"))
    return stops.groupBy("bus_id", "event_date", "_episode").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.sum("reports").alias("reports"),
        F.min_by(F.struct("latitude", "longitude"), F.col("event_time")).alias("_first"),
        F.first("_day_first").alias("_day_first"),
        F.first("_day_last").alias("_day_last"),
    )


def _finish(episodes: DataFrame) -> DataFrame:
    return episodes.select(
        "bus_id",
        "start_time",
        "end_time",
        (F.unix_seconds("end_time") - F.unix_seconds("start_time")).alias("duration_seconds"),
        F.col("reports").cast("bigint").alias("reports"),
        snap_half_up(F.col("_first.latitude"), 3).alias("latitude_rounded"),
        snap_half_up(F.col("_first.longitude"), 3).alias("longitude_rounded"),
    )


def stop_episodes(pings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Stop episodes per vehicle: start, end, duration, reports and the cell where it began."""
    episodes = _day_episodes(_seconds(pings), max_gap_seconds).checkpoint(eager=True)
    at_edge = (F.col("start_time") == F.col("_day_first")) | (F.col("end_time") == F.col("_day_last"))
    interior = episodes.where(~at_edge)
    edge = episodes.where(at_edge)
    # A day whose last report was stopped has an episode ending at that report.
    previous_day = edge.where(F.col("end_time") == F.col("_day_last")).select(
        "bus_id", F.date_add("event_date", 1).alias("event_date"), F.col("end_time").alias("_last_time")
    )
    joined = edge.join(previous_day, ["bus_id", "event_date"], "left")
    carried = (F.col("start_time") == F.col("_day_first")) & (
        (F.unix_seconds("start_time") - F.unix_seconds("_last_time")) <= max_gap_seconds
    )
    flagged = joined.withColumn("_new", (~F.coalesce(carried, F.lit(False))).cast("int"))
    by_vehicle = Window.partitionBy("bus_id").orderBy("start_time")
    grouped = flagged.withColumn(
        "_group", F.sum("_new").over(by_vehicle.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    stitched = grouped.groupBy("bus_id", "_group").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("reports").alias("reports"),
        F.min_by(F.col("_first"), F.col("start_time")).alias("_first"),
    )
    return _finish(interior).unionByName(_finish(stitched))


GAP_SECONDS = 600


def report_gaps(pings: DataFrame, min_gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive reports of a vehicle.

    Gaps inside a day come from ``lag`` over the vehicle-day's distinct report
    times; gaps that cross midnight (also over days without any report) come
    from one summary row per vehicle-day (first and last report), so no window
    partition grows with the data.
    """
    times = (
        pings.where(F.col("bus_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("bus_id", "event_time")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("event_date", F.to_date("event_time"))
    )
    day = Window.partitionBy("bus_id", "event_date").orderBy("event_time")
    within = times.select(
        "bus_id", F.lag("event_time").over(day).alias("gap_start"), F.col("event_time").alias("gap_end")
    )
    days = times.groupBy("bus_id", "event_date").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last")
    )
    by_vehicle = Window.partitionBy("bus_id").orderBy("event_date")
    across = days.select(
        "bus_id", F.lag("_last").over(by_vehicle).alias("gap_start"), F.col("_first").alias("gap_end")
    )
    gaps = within.unionByName(across).where(F.col("gap_start").isNotNull())
    length = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return gaps.select("bus_id", "gap_start", "gap_end", length.alias("gap_seconds")).where(
        F.col("gap_seconds") > min_gap_seconds
    )
