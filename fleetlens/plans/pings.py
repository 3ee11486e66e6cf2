"""Jobs over landed CSV pings (the ``ping_records`` table).

Every job reads the table once, types it (see ``fleetlens.sources.pings``) and
applies the operators; cleaning rules follow the consumer (reports and
monitors drop impossible speeds; training also drops positions outside the
city and incomplete rows).  The ``*_SQL`` constants state the same results in
plain SQL over a ``ping_records`` view, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import prepare_session, run_folder, table_path
from fleetlens.functions.timekeys import congestion_flag, seconds_of_day, time_key
from fleetlens.operators import cells, cleaning, episodes, profile, stats
from fleetlens.operators.areas import area_line_mean_speed as _area_line_mean_speed
from fleetlens.operators.areas import area_speed_stats as _area_speed_stats
from fleetlens.operators.areas import report_invalid_areas
from fleetlens.operators.scope import STANDARD_BOX, STANDARD_PERIOD, scoped
from fleetlens.schema import PING_COLUMNS, RAW_COLUMNS
from fleetlens.sources.landing import land_once, read_landed
from fleetlens.sources.messages import encode_messages, write_message_files
from fleetlens.sources.pings import read_ping_records, type_pings
from fleetlens.sources.tables import read_areas

# ---------------------------------------------------------------- result SQL

# Means are taken over exact decimal sums of the values to six places, as the
# jobs do, so both sides give the correctly rounded double.

# Typing of wire text in SQL: a decimal number or the text NaN, else null.
DECIMAL_REGEX = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def decimal_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({col}, '{DECIMAL_REGEX}') THEN TRY_CAST({col} AS DOUBLE) END"
    )


def event_time_sql(date: str, time: str) -> str:
    return f"try_strptime({date} || ' ' || {time}, '%m-%d-%Y %H:%M:%S')"


def typed_select_sql(prefix: str = "") -> str:
    p = prefix
    return f"""
  {event_time_sql(p + 'ping_date', p + 'ping_time')} AS event_time,
  NULLIF({p}bus_id, '') AS bus_id,
  NULLIF({p}bus_line, '') AS bus_line,
  {decimal_sql(p + 'latitude')} AS latitude,
  {decimal_sql(p + 'longitude')} AS longitude,
  {decimal_sql(p + 'speed')} AS speed"""


TYPED_PINGS_SQL = f"SELECT {typed_select_sql()}\nFROM ping_records"
TYPED_PINGS_WITH_RAW_SQL = (
    f"SELECT {typed_select_sql()},\n  ping_date, ping_time, bus_id AS raw_bus_id, bus_line AS raw_bus_line,"
    " latitude AS raw_latitude, longitude AS raw_longitude, speed AS raw_speed\nFROM ping_records"
)
HEADER_CSV_INGEST_SQL = TYPED_PINGS_SQL
CLEAN_PINGS_SQL = f"SELECT * FROM ({TYPED_PINGS_SQL}) AS t WHERE speed <= 120"
REGION_PINGS_SQL = (
    f"SELECT * FROM ({CLEAN_PINGS_SQL}) AS c "
    "WHERE latitude BETWEEN -28 AND -18 AND longitude BETWEEN -48 AND -38"
)
COMPLETE_PINGS_SQL = (
    f"SELECT * FROM ({REGION_PINGS_SQL}) AS r WHERE event_time IS NOT NULL AND bus_id IS NOT NULL "
    "AND bus_line IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND speed IS NOT NULL"
)
CLEAN_ROW_COUNT_SQL = f"SELECT count(*) AS rows FROM ({REGION_PINGS_SQL}) AS r"
DATE_BOUNDS_SQL = (
    f"SELECT CAST(min(event_time) AS DATE) AS first_date, CAST(max(event_time) AS DATE) AS last_date "
    f"FROM ({CLEAN_PINGS_SQL}) AS c"
)
TIME_KEYS_SQL = (
    "SELECT event_time, strftime(event_time, '%m-%d-%Y %H:%M:%S') AS time_key, "
    "CAST(hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time) AS INTEGER) AS seconds_of_day "
    f"FROM ({COMPLETE_PINGS_SQL}) AS p"
)
CONGESTION_LABELS_SQL = (
    "SELECT *, CAST(CASE WHEN speed < 15 AND (hour(event_time) IN (7, 8) OR hour(event_time) BETWEEN 14 AND 17) "
    f"THEN 1 ELSE 0 END AS INTEGER) AS congestion FROM ({COMPLETE_PINGS_SQL}) AS p"
)
SPEED_STATS_SQL = (
    "SELECT avg(speed) AS mean_speed, var_samp(speed) AS variance_speed, stddev_samp(speed) AS stddev_speed, "
    f"min(speed) AS min_speed, max(speed) AS max_speed FROM ({CLEAN_PINGS_SQL}) AS c"
)
LINE_MEAN_SPEED_SQL = (
    f"SELECT bus_line, avg(speed) AS mean_speed FROM ({CLEAN_PINGS_SQL}) AS c "
    "WHERE longitude > -43.26 AND longitude < -43.24 AND latitude > -22.9 AND latitude < -22.875 "
    "AND event_time > TIMESTAMP '2025-03-02 15:43:20' AND event_time < TIMESTAMP '2025-03-05 17:44:20' "
    "GROUP BY bus_line"
)
SLOW_PINGS_SQL = f"SELECT bus_line, event_time, speed FROM ({CLEAN_PINGS_SQL}) AS c WHERE speed < 10"
FAST_PINGS_SQL = f"SELECT bus_line, event_time, speed FROM ({CLEAN_PINGS_SQL}) AS c WHERE speed > 50"
STOPPED_PINGS_SQL = f"SELECT bus_line, event_time, speed FROM ({CLEAN_PINGS_SQL}) AS c WHERE speed = 0"
_STATS_COLUMNS_SQL = (
    "avg(speed) AS mean_speed, var_samp(speed) AS variance_speed, stddev_samp(speed) AS stddev_speed, "
    "min(speed) AS min_speed, max(speed) AS max_speed"
)
LINE_SPEED_STATS_SQL = (
    f"SELECT bus_line, count(*) AS pings, {_STATS_COLUMNS_SQL}, count(*) FILTER (WHERE speed = 0) AS stopped "
    f"FROM ({CLEAN_PINGS_SQL}) AS c GROUP BY bus_line"
)
DAILY_SPEED_STATS_SQL = (
    f"SELECT CAST(event_time AS DATE) AS event_date, count(*) AS pings, {_STATS_COLUMNS_SQL}, "
    f"count(*) FILTER (WHERE speed = 0) AS stopped FROM ({CLEAN_PINGS_SQL}) AS c "
    "WHERE event_time IS NOT NULL GROUP BY 1"
)
LINE_HOUR_MEAN_SPEED_SQL = (
    "SELECT bus_line, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS pings, avg(speed) AS mean_speed, "
    f"count(*) FILTER (WHERE speed = 0) AS stopped FROM ({CLEAN_PINGS_SQL}) AS c "
    "WHERE event_time IS NOT NULL GROUP BY 1, 2"
)
VEHICLE_SPEED_STATS_SQL = (
    "SELECT bus_id, count(*) AS pings, min(event_time) AS first_time, max(event_time) AS last_time, "
    "avg(speed) AS mean_speed, max(speed) AS max_speed, count(*) FILTER (WHERE speed = 0) AS stopped, "
    f"count(DISTINCT bus_line) AS lines FROM ({CLEAN_PINGS_SQL}) AS c GROUP BY bus_id"
)
LINE_DAILY_ACTIVITY_SQL = (
    "SELECT bus_line, CAST(event_time AS DATE) AS event_date, count(*) AS pings, count(DISTINCT bus_id) AS vehicles, "
    "avg(speed) AS mean_speed, count(*) FILTER (WHERE speed = 0) AS stopped "
    f"FROM ({CLEAN_PINGS_SQL}) AS c WHERE event_time IS NOT NULL GROUP BY 1, 2"
)
_STOP_SECONDS_SQL = (
    "SELECT bus_id, event_time, count(*) AS n, max(abs(speed)) = 0 AS stopped, min(latitude) AS lat, "
    f"min(longitude) AS lon FROM ({CLEAN_PINGS_SQL}) AS c "
    "WHERE bus_id IS NOT NULL AND event_time IS NOT NULL AND speed IS NOT NULL GROUP BY 1, 2"
)
_STOP_ISLANDS_SQL = (
    "SELECT *, sum(CASE WHEN stopped AND (pt IS NULL OR NOT ps OR epoch(event_time) - epoch(pt) > 600) "
    "THEN 1 ELSE 0 END) OVER (PARTITION BY bus_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS episode "
    "FROM (SELECT *, lag(event_time) OVER (PARTITION BY bus_id ORDER BY event_time) AS pt, "
    f"lag(stopped) OVER (PARTITION BY bus_id ORDER BY event_time) AS ps FROM ({_STOP_SECONDS_SQL}) AS s) AS l"
)
VEHICLE_STOP_EPISODES_SQL = (
    "SELECT bus_id, min(event_time) AS start_time, max(event_time) AS end_time, "
    "CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds, "
    "CAST(sum(n) AS BIGINT) AS reports, "
    "CAST(round(CAST(arg_min_null(lat, event_time) AS DECIMAL(18, 6)), 3) AS DOUBLE) AS latitude_rounded, "
    "CAST(round(CAST(arg_min_null(lon, event_time) AS DECIMAL(18, 6)), 3) AS DOUBLE) AS longitude_rounded "
    f"FROM ({_STOP_ISLANDS_SQL}) AS m WHERE stopped GROUP BY bus_id, episode"
)
VEHICLE_REPORT_GAPS_SQL = (
    "SELECT bus_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds FROM ("
    "SELECT bus_id, lag(event_time) OVER (PARTITION BY bus_id ORDER BY event_time) AS gap_start, "
    "event_time AS gap_end FROM (SELECT DISTINCT bus_id, event_time FROM ("
    f"{CLEAN_PINGS_SQL}) AS c WHERE bus_id IS NOT NULL AND event_time IS NOT NULL) AS d) AS l "
    "WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 600"
)
# Three-decimal cells, halves away from zero on the decimal text of the coordinate.
CELL3_LAT_SQL = "CAST(round(CAST(latitude AS DECIMAL(18, 6)), 3) AS DOUBLE)"
CELL3_LON_SQL = "CAST(round(CAST(longitude AS DECIMAL(18, 6)), 3) AS DOUBLE)"
# Two-decimal cells, half-even on the exact binary value.
CELL2_LAT_SQL = "CAST(printf('%.2f', latitude) AS DOUBLE)"
CELL2_LON_SQL = "CAST(printf('%.2f', longitude) AS DOUBLE)"
GRID_CELLS_SQL = (
    f"SELECT {CELL3_LAT_SQL} AS latitude_rounded, {CELL3_LON_SQL} AS longitude_rounded, count(*) AS freq "
    f"FROM ({CLEAN_PINGS_SQL}) AS c WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"
)
GRID_CELLS_EVEN_SQL = (
    f"SELECT {CELL2_LAT_SQL} AS latitude_rounded, {CELL2_LON_SQL} AS longitude_rounded, count(*) AS freq "
    f"FROM ({CLEAN_PINGS_SQL}) AS c WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"
)
TOP_CELLS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY freq DESC, latitude_rounded, longitude_rounded) AS INTEGER) AS rank, "
    f"latitude_rounded, longitude_rounded, freq FROM ({GRID_CELLS_SQL}) AS g "
    "ORDER BY freq DESC, latitude_rounded, longitude_rounded LIMIT 5"
)
STOPPED_CELLS_TOP_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY freq DESC, latitude_rounded, longitude_rounded) AS INTEGER) AS rank, "
    "latitude_rounded, longitude_rounded, freq, vehicles FROM ("
    f"SELECT {CELL3_LAT_SQL} AS latitude_rounded, {CELL3_LON_SQL} AS longitude_rounded, count(*) AS freq, "
    f"count(DISTINCT bus_id) AS vehicles FROM ({CLEAN_PINGS_SQL}) AS c "
    "WHERE speed = 0 AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2) AS s "
    "ORDER BY freq DESC, latitude_rounded, longitude_rounded LIMIT 10"
)
TOP_CELLS_PER_LINE_SQL = (
    "SELECT bus_line, rank, latitude_rounded, longitude_rounded, freq FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY bus_line ORDER BY freq DESC, latitude_rounded, "
    "longitude_rounded) AS INTEGER) AS rank FROM ("
    f"SELECT bus_line, {CELL2_LAT_SQL} AS latitude_rounded, {CELL2_LON_SQL} AS longitude_rounded, "
    f"count(*) AS freq FROM ({CLEAN_PINGS_SQL}) AS c WHERE latitude IS NOT NULL AND longitude IS NOT NULL "
    "GROUP BY 1, 2, 3) AS g) AS r WHERE rank <= 3"
)
_VALID_AREAS_SQL = (
    "SELECT * FROM areas WHERE min_lon IS NOT NULL AND max_lon IS NOT NULL AND min_lat IS NOT NULL "
    "AND max_lat IS NOT NULL AND min_lon < max_lon AND min_lat < max_lat"
)
_PINGS_IN_AREAS_SQL = (
    f"SELECT a.area_id, c.* FROM ({CLEAN_PINGS_SQL}) AS c JOIN ({_VALID_AREAS_SQL}) AS a "
    "ON c.longitude > a.min_lon AND c.longitude < a.max_lon AND c.latitude > a.min_lat AND c.latitude < a.max_lat"
)
AREA_SPEED_STATS_SQL = (
    "SELECT a.area_id, a.area_name, coalesce(s.pings, 0) AS pings, s.mean_speed, s.variance_speed, "
    f"s.stddev_speed, s.min_speed, s.max_speed FROM ({_VALID_AREAS_SQL}) AS a LEFT JOIN ("
    f"SELECT area_id, count(*) AS pings, {_STATS_COLUMNS_SQL} FROM ({_PINGS_IN_AREAS_SQL}) AS i "
    "GROUP BY area_id) AS s ON a.area_id = s.area_id"
)
AREA_LINE_MEAN_SPEED_SQL = (
    "SELECT area_id, bus_line, count(*) AS pings, avg(speed) AS mean_speed "
    f"FROM ({_PINGS_IN_AREAS_SQL}) AS i GROUP BY area_id, bus_line"
)
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows "
    f"FROM ({TYPED_PINGS_SQL}) AS t"
    for c in PING_COLUMNS
)
DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM ({COMPLETE_PINGS_SQL}) AS p"
    for c in PING_COLUMNS
)
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count({expr}) AS count, avg({expr}) AS mean, "
    f"stddev_samp({expr}) AS stddev, "
    f"CAST(min({expr}) AS DOUBLE) AS min, CAST(max({expr}) AS DOUBLE) AS max FROM ({COMPLETE_PINGS_SQL}) AS p"
    for name, expr in (
        ("latitude", "latitude"),
        ("longitude", "longitude"),
        ("speed", "speed"),
        ("seconds_of_day", "CAST(hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time) AS DOUBLE)"),
    )
)
PING_REJECTS_SQL = (
    "SELECT ping_date, ping_time, raw_bus_id AS bus_id, raw_bus_line AS bus_line, raw_latitude AS latitude, "
    "raw_longitude AS longitude, raw_speed AS speed, reason FROM ("
    "SELECT *, CASE WHEN NOT coalesce(speed <= 120, false) THEN 'bad_speed' "
    "WHEN NOT coalesce(latitude BETWEEN -28 AND -18 AND longitude BETWEEN -48 AND -38, false) THEN 'out_of_region' "
    "WHEN event_time IS NULL OR bus_id IS NULL OR bus_line IS NULL THEN 'incomplete' END AS reason "
    f"FROM ({TYPED_PINGS_WITH_RAW_SQL}) AS t) AS r WHERE reason IS NOT NULL"
)
LAND_PINGS_ONCE_SQL = f"SELECT *, CAST(event_time AS DATE) AS event_date FROM ({TYPED_PINGS_SQL}) AS t"

# ---------------------------------------------------------------- jobs


def typed_pings(spark: SparkSession, data_dir: str, keep_raw: bool = False) -> DataFrame:
    prepare_session(spark)
    raw = read_ping_records(spark, table_path(data_dir, "ping_records"))
    return type_pings(raw, keep=RAW_COLUMNS if keep_raw else ())


def header_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings: one timestamp, two coordinates and a speed per landed row."""
    return typed_pings(spark, data_dir)


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings without impossible speeds (null, NaN or above 120 km/h)."""
    return cleaning.clean_pings(typed_pings(spark, data_dir))


def region_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings inside the city's plausible region."""
    return cleaning.region_pings(typed_pings(spark, data_dir))


def complete_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: clean, inside the region, nothing missing."""
    return cleaning.complete_pings(typed_pings(spark, data_dir))


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after removing speed and position outliers."""
    return cleaning.row_count(cleaning.region_pings(typed_pings(spark, data_dir)))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last calendar date among clean pings, late rows included."""
    return stats.date_bounds(cleaning.clean_pings(typed_pings(spark, data_dir)))


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second text key and seconds since midnight of every training row."""
    rows = cleaning.complete_pings(typed_pings(spark, data_dir))
    return rows.select(
        "event_time", time_key("event_time").alias("time_key"), seconds_of_day("event_time").alias("seconds_of_day")
    )


def congestion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows labelled 1 when slower than 15 km/h in rush hours."""
    rows = cleaning.complete_pings(typed_pings(spark, data_dir))
    return rows.withColumn("congestion", congestion_flag())


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per typed column before any cleaning."""
    return profile.null_counts(typed_pings(spark, data_dir), list(PING_COLUMNS))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per column of the training rows."""
    return profile.distinct_counts(cleaning.complete_pings(typed_pings(spark, data_dir)), list(PING_COLUMNS))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct values per column of the training rows."""
    rows = cleaning.complete_pings(typed_pings(spark, data_dir))
    return profile.approx_distinct_counts(rows, list(PING_COLUMNS))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of the training rows' numeric columns."""
    return profile.column_profile(cleaning.complete_pings(typed_pings(spark, data_dir)))


def ping_rejects(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows the training cleaning drops, written with their reason to a quarantine table."""
    target = quarantine_path or run_folder(spark, "ping_rejects")
    rejects = cleaning.ping_rejects(typed_pings(spark, data_dir, keep_raw=True))
    rejects.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def land_pings_once(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land typed pings partitioned by event date; a second landing changes nothing."""
    target = target or run_folder(spark, "landed_pings")
    pings = typed_pings(spark, data_dir)
    land_once(pings, target)
    land_once(pings, target)
    return read_landed(spark, target)


def speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and deviation, min and max speed of all clean pings."""
    return stats.speed_stats(cleaning.clean_pings(typed_pings(spark, data_dir)))


def line_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per line inside the standard area during the standard period."""
    pings = cleaning.clean_pings(typed_pings(spark, data_dir))
    return stats.line_mean_speed(scoped(pings, STANDARD_BOX, STANDARD_PERIOD))


def slow_pings(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    return stats.slower_than(cleaning.clean_pings(typed_pings(spark, data_dir)), threshold)


def fast_pings(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    return stats.faster_than(cleaning.clean_pings(typed_pings(spark, data_dir)), threshold)


def stopped_pings(spark: SparkSession, data_dir: str, speed: float = 0.0) -> DataFrame:
    return stats.at_speed(cleaning.clean_pings(typed_pings(spark, data_dir)), speed)


def line_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.line_speed_stats(cleaning.clean_pings(typed_pings(spark, data_dir)))


def line_hour_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.line_hour_mean_speed(cleaning.clean_pings(typed_pings(spark, data_dir)))


def vehicle_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.vehicle_speed_stats(cleaning.clean_pings(typed_pings(spark, data_dir)))


def daily_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_speed_stats(cleaning.clean_pings(typed_pings(spark, data_dir)))


def line_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile speed per line, robust to depots and outliers."""
    return stats.line_speed_percentiles(cleaning.clean_pings(typed_pings(spark, data_dir)))


def line_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and day: reports, active vehicles, mean speed and stopped reports."""
    return stats.line_daily_activity(cleaning.clean_pings(typed_pings(spark, data_dir)))


def vehicle_stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of consecutive zero-speed reports of a vehicle: when, how long, where it began."""
    return episodes.stop_episodes(cleaning.clean_pings(typed_pings(spark, data_dir)))


def vehicle_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than ten minutes between a vehicle's consecutive clean reports."""
    return episodes.report_gaps(cleaning.clean_pings(typed_pings(spark, data_dir)))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.grid_cells(cleaning.clean_pings(typed_pings(spark, data_dir)), 3, cells.HALF_UP)


def grid_cells_even(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.grid_cells(cleaning.clean_pings(typed_pings(spark, data_dir)), 2, cells.HALF_EVEN)


def top_cells(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return cells.top_cells(grid_cells(spark, data_dir), n)


def stopped_cells_top(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return cells.stopped_cells_top(cleaning.clean_pings(typed_pings(spark, data_dir)), n)


def top_cells_per_line(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return cells.top_cells_per_line(cleaning.clean_pings(typed_pings(spark, data_dir)), n)


def area_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed statistics for every valid named area in one job; invalid areas are logged."""
    areas = read_areas(spark, data_dir)
    report_invalid_areas(areas, f"{run_folder(spark, 'invalid_areas')}/areas")
    return _area_speed_stats(cleaning.clean_pings(typed_pings(spark, data_dir)), areas)


def area_line_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = read_areas(spark, data_dir)
    return _area_line_mean_speed(cleaning.clean_pings(typed_pings(spark, data_dir)), areas)


def message_encode(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish clean pings with a time as message bodies to a folder of message files."""
    target = target or run_folder(spark, "message_files")
    pings = cleaning.clean_pings(typed_pings(spark, data_dir)).where(F.col("event_time").isNotNull())
    write_message_files(encode_messages(pings), target)
    return spark.read.parquet(target)
