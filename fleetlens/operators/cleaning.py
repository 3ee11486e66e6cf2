"""Cleaning rules for typed pings.

The pipelines clean differently, so the rules stay separate:

* reports and monitors drop impossible speeds only (``clean_pings``);
* model training also drops positions outside the city's region and rows
  with any missing value (``complete_pings``).

Comparisons are on bare columns so that Spark pushes them into Parquet scans
of landed tables.  Spark orders NaN above every number, so ``speed <= 120``
also drops NaN, and null fails every comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schema import PING_COLUMNS, RAW_COLUMNS

SPEED_LIMIT = 120.0


@dataclass(frozen=True)
class Region:
    """Plausible positions for the city; bounds are inclusive."""

    min_lat: float = -28.0
    max_lat: float = -18.0
    min_lon: float = -48.0
    max_lon: float = -38.0


CITY_REGION = Region()


def usable_speed(limit: float = SPEED_LIMIT) -> Column:
    return F.col("speed") <= F.lit(float(limit))


def in_region(region: Region = CITY_REGION) -> Column:
    return F.col("latitude").between(region.min_lat, region.max_lat) & F.col("longitude").between(
        region.min_lon, region.max_lon
    )


def drop_speed_outliers(pings: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Keep ``speed <= limit``; null and NaN go, negative speeds stay."""
    return pings.where(usable_speed(limit))


def clean_pings(pings: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """The cleaning shared by batch reports and monitors."""
    return drop_speed_outliers(pings, limit)


def drop_position_outliers(pings: DataFrame, region: Region = CITY_REGION) -> DataFrame:
    """Keep positions inside the region, edges included; null, zero and wrong-sign positions go."""
    return pings.where(in_region(region))


def region_pings(pings: DataFrame, region: Region = CITY_REGION) -> DataFrame:
    return drop_position_outliers(clean_pings(pings), region)


def drop_incomplete(pings: DataFrame, columns: tuple[str, ...] = PING_COLUMNS) -> DataFrame:
    return pings.dropna(how="any", subset=list(columns))


def complete_pings(pings: DataFrame, region: Region = CITY_REGION) -> DataFrame:
    """Training rows: clean speed, inside the region and no missing value."""
    return drop_incomplete(region_pings(pings, region))


def reject_reason(limit: float = SPEED_LIMIT, region: Region = CITY_REGION) -> Column:
    """First training-cleaning rule a typed ping breaks, or null when it passes."""
    incomplete = F.col("event_time").isNull() | F.col("bus_id").isNull() | F.col("bus_line").isNull()
    return (
        F.when(~F.coalesce(usable_speed(limit), F.lit(False)), F.lit("bad_speed"))
        .when(~F.coalesce(in_region(region), F.lit(False)), F.lit("out_of_region"))
        .when(incomplete, F.lit("incomplete"))
    )


def ping_rejects(typed_with_raw: DataFrame) -> DataFrame:
    """Rows the training cleaning drops, as their raw text plus the first rule they break.

    ``typed_with_raw`` holds the typed columns and the raw text columns, the
    latter named ``raw_<name>`` where they clash (see ``type_pings(keep=...)``).
    """
    raw = [
        F.col(f"raw_{c}" if f"raw_{c}" in typed_with_raw.columns else c).alias(c) for c in RAW_COLUMNS
    ]
    return typed_with_raw.select(*raw, reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def row_count(pings: DataFrame) -> DataFrame:
    """One row with the number of rows (0 when empty)."""
    return pings.agg(F.count(F.lit(1)).alias("rows"))
