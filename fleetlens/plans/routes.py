"""Jobs over the records of vehicles driving their routes (the ``route_messages`` table), in batch.

The records come from several partitions of one topic and are decoded strictly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.config import prepare_session
from fleetlens.operators import topics, trips
from fleetlens.plans.messages import MESSAGE_DECODE_STRICT_SQL
from fleetlens.sources.messages import decode_strict
from fleetlens.sources.tables import read_table

# ---------------------------------------------------------------- result SQL

ROUTE_MESSAGES_SQL = MESSAGE_DECODE_STRICT_SQL.replace("ping_messages", "route_messages")
VEHICLE_POSITIONS_SQL = (
    f"SELECT * FROM ({ROUTE_MESSAGES_SQL}) AS m WHERE bus_id IS NOT NULL AND event_time IS NOT NULL AND speed <= 120 "
    "AND latitude BETWEEN -28 AND -18 AND longitude BETWEEN -48 AND -38"
)
TOPIC_OFFSET_GAPS_SQL = (
    "SELECT msg_partition, before + 1 AS first_missing, msg_offset - 1 AS last_missing, msg_offset - before - 1 AS missing, "
    "time_before, CAST(arrival_time AS TIMESTAMP) AS time_after FROM (SELECT *, lag(msg_offset) OVER w AS before, "
    "CAST(lag(arrival_time) OVER w AS TIMESTAMP) AS time_before FROM route_messages "
    "WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset, arrival_time)) AS m WHERE msg_offset > before + 1"
)
VEHICLE_DAILY_DISTANCE_SQL = (
    "SELECT bus_id, event_date, count(*) AS positions, min(event_time) AS first_time, max(event_time) AS last_time, "
    "coalesce(sum(2 * 6371 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * "
    "pow(sin(radians(longitude - lon) / 2), 2)))), 0) AS distance_km FROM (SELECT *, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon "
    "FROM (SELECT DISTINCT bus_id, CAST(event_time AS DATE) AS event_date, event_time, latitude, longitude "
    f"FROM ({VEHICLE_POSITIONS_SQL}) AS v) AS d WINDOW w AS (PARTITION BY bus_id, event_date ORDER BY event_time, latitude, longitude)) AS s "
    "GROUP BY bus_id, event_date"
)
LINE_HEADWAYS_SQL = (
    "SELECT bus_line, latitude_rounded, longitude_rounded, pass_time, bus_id, previous_bus_id, "
    "epoch_us(pass_time) // 1000000 - epoch_us(previous_time) // 1000000 AS headway_seconds FROM ("
    "SELECT *, lag(bus_id) OVER w AS previous_bus_id, lag(pass_time) OVER w AS previous_time FROM ("
    "SELECT *, lag(pass_time) OVER (PARTITION BY bus_line, latitude_rounded, longitude_rounded, bus_id ORDER BY pass_time) AS seen FROM ("
    "SELECT bus_line, bus_id, event_time AS pass_time, "
    "CAST(round(CAST(latitude AS DECIMAL(18, 6)), 3) AS DOUBLE) AS latitude_rounded, "
    "CAST(round(CAST(longitude AS DECIMAL(18, 6)), 3) AS DOUBLE) AS longitude_rounded "
    f"FROM ({ROUTE_MESSAGES_SQL}) AS m WHERE bus_id IS NOT NULL AND event_time IS NOT NULL) AS c) AS t "
    "WHERE seen IS NULL OR epoch_us(pass_time) - epoch_us(seen) > 600000000 "
    "WINDOW w AS (PARTITION BY bus_line, latitude_rounded, longitude_rounded ORDER BY pass_time, bus_id)) AS p WHERE previous_time IS NOT NULL"
)

# ---------------------------------------------------------------- jobs


def decoded_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_strict(read_table(prepare_session(spark), data_dir, "route_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets that were never read, per partition, with the record times around them."""
    return topics.offset_gaps(read_table(prepare_session(spark), data_dir, "route_messages"))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres that each vehicle covered on each day."""
    return trips.daily_distance(trips.vehicle_positions(decoded_routes(spark, data_dir)))


def line_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive vehicles of a line in the same grid cell."""
    # Compared in two steps, so written once instead of decoding all records twice.
    return trips.headways(trips.cell_passes(decoded_routes(spark, data_dir)).checkpoint())
