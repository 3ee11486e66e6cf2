"""Statistics for many named areas in one job.

An area is valid when all four bounds are present and each minimum is below
its maximum; other rows are reported, not fatal.  A ping belongs to every
valid area it lies strictly inside, so overlapping areas each count it.

Joining pings to areas is a range join, done as an equi-join on grid buckets.
Each area is keyed by buckets about as large as itself, so it lies in a few of
them whatever its size; an area too large for any grid, or without finite
bounds, lies in one bucket that covers everything.  A ping is looked up once
for each bucket size in use, and compared only with the areas of those buckets.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.stats import speed_stat_columns

log = logging.getLogger(__name__)

SMALLEST_BUCKET = 0.01  # degrees; each level doubles it
WHOLE_LEVEL = 16  # one bucket for everything
BOUNDS = ("min_lon", "max_lon", "min_lat", "max_lat")


def area_is_valid() -> Column:
    present = None
    for b in BOUNDS:
        cond = F.col(b).isNotNull() & ~F.isnan(F.col(b))
        present = cond if present is None else (present & cond)
    return present & (F.col("min_lon") < F.col("max_lon")) & (F.col("min_lat") < F.col("max_lat"))


def valid_areas(areas: DataFrame) -> DataFrame:
    return areas.where(area_is_valid())


def invalid_areas(areas: DataFrame) -> DataFrame:
    """Areas with a missing bound or an inverted box, for reporting."""
    return areas.where(~F.coalesce(area_is_valid(), F.lit(False)))


def _inside(lat: Column, lon: Column) -> Column:
    return (lon > F.col("min_lon")) & (lon < F.col("max_lon")) & (lat > F.col("min_lat")) & (lat < F.col("max_lat"))


def report_invalid_areas(areas: DataFrame, path: str | None = None) -> int:
    """Count the invalid areas, write them to ``path`` when given, and log the count."""
    invalid = invalid_areas(areas)
    count = invalid.count()
    if count:
        if path:
            invalid.write.mode("append").parquet(path)
        log.warning("ignoring %d invalid areas (missing or inverted bounds)%s", count,
                    f"; listed in {path}" if path else "")
    return count


def _bucket(value: Column, level: Column) -> Column:
    """Number of the bucket of ``level`` that holds a latitude or longitude."""
    return F.when(level < WHOLE_LEVEL, F.floor(value / (F.pow(F.lit(2.0), level) * SMALLEST_BUCKET))).otherwise(0)


def _with_level(areas: DataFrame) -> DataFrame:
    """Add the level whose buckets are at least as large as the area."""
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    level = F.ceil(F.log2(F.greatest(extent / SMALLEST_BUCKET, F.lit(1.0))))
    return areas.withColumn("bucket_level", F.least(level, F.lit(WHOLE_LEVEL)).cast("int"))


def pings_in_areas(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Each ping joined to every valid area it lies strictly inside (area_id, area_name added)."""
    leveled = _with_level(valid_areas(areas).select("area_id", "area_name", *BOUNDS))
    levels = sorted(r.bucket_level for r in leveled.select("bucket_level").distinct().collect())  # at most 17
    level = F.col("bucket_level")
    buckets = leveled
    for axis in ("lat", "lon"):
        covered = F.sequence(_bucket(F.col(f"min_{axis}"), level), _bucket(F.col(f"max_{axis}"), level))
        buckets = buckets.withColumn(f"bucket_{axis}", F.explode(covered))
    keyed = (
        pings.withColumn("bucket_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
        .withColumn("bucket_lat", _bucket(F.col("latitude"), level))
        .withColumn("bucket_lon", _bucket(F.col("longitude"), level))
    )
    keys = ["bucket_level", "bucket_lat", "bucket_lon"]
    return keyed.join(buckets, keys).where(_inside(F.col("latitude"), F.col("longitude"))).drop(*keys, *BOUNDS)


def area_speed_stats(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per valid area: pings (0 if none) and speed statistics of the pings inside it."""
    valid = valid_areas(areas).select("area_id", "area_name")
    stats = pings_in_areas(pings, areas).groupBy("area_id").agg(F.count(F.lit(1)).alias("pings"), *speed_stat_columns())
    joined = valid.join(stats, "area_id", "left")
    return joined.select(
        "area_id",
        "area_name",
        F.coalesce(F.col("pings"), F.lit(0).cast("bigint")).alias("pings"),
        "mean_speed",
        "variance_speed",
        "stddev_speed",
        "min_speed",
        "max_speed",
    )


def area_line_mean_speed(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Per valid area and line with pings inside it: count and unweighted mean speed."""
    inside = pings_in_areas(pings, areas)
    return inside.groupBy("area_id", "bus_line").agg(
        F.count(F.lit(1)).alias("pings"), F.avg("speed").alias("mean_speed")
    )
