"""What positions of moving vehicles tell: newest place, way covered, time between vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.cells import with_cell
from fleetlens.operators.cleaning import region_pings
from fleetlens.operators.neighbours import with_previous

EARTH_RADIUS_KM = 6371.0
PASS_SILENCE_SECONDS = 600
NEWEST_BY = ["event_time", "arrival_time", "msg_offset"]
POSITION_COLUMNS = ["bus_id", "bus_line", "event_time", "latitude", "longitude", "speed", "arrival_time", "msg_offset"]


def vehicle_positions(decoded: DataFrame) -> DataFrame:
    """Strictly decoded messages of a known vehicle and time, at a possible speed and place."""
    return region_pings(decoded).where(F.col("bus_id").isNotNull() & F.col("event_time").isNotNull())


def newest_positions(positions: DataFrame) -> DataFrame:
    """Each vehicle's position with the latest GPS time; ties go to the later record."""
    newest = positions.groupBy("bus_id").agg(F.max_by(F.struct(*POSITION_COLUMNS[1:]), F.struct(*NEWEST_BY)).alias("_row"))
    return newest.select("bus_id", "_row.*")


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance between two places in degrees on a sphere, by the haversine formula."""
    north, east = F.radians(to_latitude - latitude) / 2, F.radians(to_longitude - longitude) / 2
    chord = F.sin(north) ** 2 + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * F.sin(east) ** 2
    # Rounding can lift the chord of opposite places over 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, F.lit(1.0)).otherwise(chord)))


def daily_distance(positions: DataFrame) -> DataFrame:
    """Kilometres along each vehicle's distinct positions of a day, in order of time, latitude and longitude."""
    place = ["event_time", "latitude", "longitude"]
    days = positions.select("bus_id", F.to_date("event_time").alias("event_date"), *place)
    ordered = Window.partitionBy("bus_id", "event_date").orderBy(*place)
    # In this order copies follow each other, so a row that equals the one before it is no new position.
    moved = days.withColumn("previous", F.lag(F.struct(*place)).over(ordered)).where(~F.col("previous").eqNullSafe(F.struct(*place)))
    step = great_circle_km(F.col("previous.latitude"), F.col("previous.longitude"), F.col("latitude"), F.col("longitude"))
    return moved.groupBy("bus_id", "event_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"),
    )


def cell_passes(decoded: DataFrame, silence_seconds: int = PASS_SILENCE_SECONDS) -> DataFrame:
    """When each vehicle of a line came into a three-decimal cell; a longer silence there begins a new pass."""
    known = decoded.where(F.col("bus_id").isNotNull() & F.col("event_time").isNotNull())
    cells = with_cell(known).select("bus_line", "latitude_rounded", "longitude_rounded", "bus_id", F.col("event_time").alias("pass_time"))
    before = F.lag("pass_time").over(Window.partitionBy("bus_line", "latitude_rounded", "longitude_rounded", "bus_id").orderBy("pass_time"))
    silence = F.unix_micros("pass_time") - F.unix_micros(before)
    return cells.withColumn("_silence", silence).where(F.col("_silence").isNull() | (F.col("_silence") > silence_seconds * 1_000_000)).drop("_silence")


def headways(passes: DataFrame) -> DataFrame:
    """Time from each pass of a line through a cell to the next one there, of whichever vehicle.

    Passes are compared day by day, so a busy line and cell isn't sorted in one task.
    """
    group = ["bus_line", "latitude_rounded", "longitude_rounded"]
    day = F.unix_date(F.to_date("pass_time"))
    placed = with_previous(passes, group, day, ["pass_time", "bus_id"], ["pass_time", "bus_id"]).where("previous is not null")
    return placed.select(
        *group, "pass_time", "bus_id",
        F.col("previous.bus_id").alias("previous_bus_id"),
        (F.unix_seconds("pass_time") - F.unix_seconds("previous.pass_time")).alias("headway_seconds"),
    )
