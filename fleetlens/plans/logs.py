"""Jobs over the daily log files (the ``log_lines`` table): ingest, audit and reports.

All daily files are read in one scan as a UNION ALL, split by position and
typed like landed CSV rows.  Reports validate their box or period before
touching the data, and cut their scope once (see ``fleetlens.plans.reports``).
At scale the logs are landed once by date (``daily_log_ingest``); the report
operators accept the landed table as well and then prune date folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import prepare_session, run_folder, table_path
from fleetlens.operators.cleaning import usable_speed
from fleetlens.operators.rollup import SpeedRollup
from fleetlens.operators.scope import STANDARD_BOX, STANDARD_PERIOD, Box, Period, day_period
from fleetlens.plans import reports
from fleetlens.plans.pings import typed_select_sql
from fleetlens.sources.landing import land_once, read_landed
from fleetlens.sources.logs import file_date, log_fields, read_log_lines, type_log_lines
from fleetlens.sources.pings import typed_columns

# ---------------------------------------------------------------- result SQL

_SPLIT_LINES_SQL = (
    "SELECT file_name, line, "
    + ", ".join(
        f"NULLIF(string_split(line, ',')[{i + 1}], '') AS {name}"
        for i, name in enumerate(("ping_date", "ping_time", "bus_id", "bus_line", "latitude", "longitude", "speed"))
    )
    + " FROM log_lines"
)
TYPED_LOG_LINES_SQL = (
    f"SELECT {typed_select_sql()}, file_name, line FROM ({_SPLIT_LINES_SQL}) AS s"
)
DAILY_LOG_INGEST_SQL = (
    "SELECT event_time, bus_id, bus_line, latitude, longitude, speed, CAST(event_time AS DATE) AS event_date "
    f"FROM ({TYPED_LOG_LINES_SQL}) AS t WHERE line <> ''"
)
DAILY_FILE_AUDIT_SQL = (
    "SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines, "
    "count(*) FILTER (WHERE line <> '' AND len(string_split(line, ',')) < 7) AS short_lines, "
    "count(*) FILTER (WHERE line <> '' AND NOT coalesce(speed <= 120, false)) AS bad_speed, "
    "count(*) FILTER (WHERE line <> '' AND event_time IS NULL) AS no_time, "
    "count(*) FILTER (WHERE event_time IS NOT NULL AND CAST(event_time AS DATE) <> "
    "CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})\\.txt$', 1) AS DATE)) AS other_day "
    f"FROM ({TYPED_LOG_LINES_SQL}) AS t GROUP BY file_name"
)
_CLEAN_LOG_PINGS_SQL = f"SELECT * FROM ({TYPED_LOG_LINES_SQL}) AS t WHERE line <> '' AND speed <= 120"
_BOX_SQL = "longitude > -43.26 AND longitude < -43.24 AND latitude > -22.9 AND latitude < -22.875"
_PERIOD_SQL = "event_time > TIMESTAMP '2025-03-02 15:43:20' AND event_time < TIMESTAMP '2025-03-05 17:44:20'"
_DAYS_SQL = "event_time > TIMESTAMP '2025-03-02 00:00:00' AND event_time < TIMESTAMP '2025-03-05 00:00:00'"


def report_sql(scope_where: str, row_sections) -> str:
    """A stacked report in SQL over the clean log pings matching ``scope_where``."""
    scope = f"(SELECT bus_line, event_time, speed FROM ({_CLEAN_LOG_PINGS_SQL}) AS c WHERE {scope_where})"
    parts = [
        "SELECT 'stats' AS section, CAST(NULL AS VARCHAR) AS bus_line, CAST(NULL AS TIMESTAMP) AS event_time, "
        "CAST(NULL AS DOUBLE) AS speed, avg(speed) AS mean_speed, var_samp(speed) AS variance_speed, "
        f"stddev_samp(speed) AS stddev_speed, min(speed) AS min_speed, max(speed) AS max_speed FROM {scope} AS s",
        "SELECT 'line_mean', bus_line, NULL, NULL, avg(speed), NULL, NULL, NULL, NULL "
        f"FROM {scope} AS s GROUP BY bus_line",
    ]
    for name, op, threshold in row_sections:
        parts.append(
            f"SELECT '{name}', bus_line, event_time, speed, NULL, NULL, NULL, NULL, NULL "
            f"FROM {scope} AS s WHERE speed {op} {threshold}"
        )
    return " UNION ALL ".join(parts)


AREA_REPORT_SQL = report_sql(_BOX_SQL, reports.AREA_SECTIONS)
PERIOD_REPORT_SQL = report_sql(_PERIOD_SQL, reports.PERIOD_SECTIONS)
DAY_REPORT_SQL = report_sql(_DAYS_SQL, reports.PERIOD_SECTIONS)
AREA_PERIOD_REPORT_SQL = report_sql(f"{_BOX_SQL} AND {_PERIOD_SQL}", reports.PERIOD_SECTIONS)
CLOCK_REPORT_SQL = report_sql(
    "event_time > (SELECT strptime(strftime(min(event_time), '%Y-%m-%d') || ' 15:43:20', '%Y-%m-%d %H:%M:%S') "
    f"FROM ({_CLEAN_LOG_PINGS_SQL}) AS b) "
    "AND event_time < (SELECT strptime(strftime(max(event_time), '%Y-%m-%d') || ' 17:44:20', '%Y-%m-%d %H:%M:%S') "
    f"FROM ({_CLEAN_LOG_PINGS_SQL}) AS b)",
    reports.PERIOD_SECTIONS,
)

LOG_SPEED_ROLLUP_SQL = (
    "SELECT CAST(event_time AS DATE) AS event_date, bus_line, count(*) AS pings, avg(speed) AS mean_speed, "
    "var_pop(speed) * count(*) AS squared_deviation, min(speed) AS min_speed, max(speed) AS max_speed "
    f"FROM ({_CLEAN_LOG_PINGS_SQL}) AS p GROUP BY 1, 2"
)

# ---------------------------------------------------------------- jobs


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_log_lines(spark, table_path(data_dir, "log_lines"))


def typed_log_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings of every non-empty daily log line, with ``event_date``."""
    return type_log_lines(log_lines(spark, data_dir))


def daily_log_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse all daily files in one pass and land typed pings partitioned by date."""
    target = target or run_folder(spark, "landed_logs")
    land_once(typed_log_pings(spark, data_dir), target)
    return read_landed(spark, target)


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily file: lines, empty, short, bad speed, no time, and lines of another day."""
    lines = log_lines(spark, data_dir)
    fields = log_fields()
    split = lines.select("file_name", "line", fields.alias("_fields"))
    raw = split.select(
        "file_name",
        "line",
        F.size("_fields").alias("_n"),
        *[
            F.try_element_at(F.col("_fields"), F.lit(i + 1)).alias(name)
            for i, name in enumerate(("ping_date", "ping_time", "bus_id", "bus_line", "latitude", "longitude", "speed"))
        ],
    )
    typed = raw.select("file_name", "line", "_n", *typed_columns())
    non_empty = F.col("line") != ""
    return typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~non_empty).alias("empty_lines"),
        F.count_if(non_empty & (F.col("_n") < 7)).alias("short_lines"),
        F.count_if(non_empty & ~F.coalesce(usable_speed(), F.lit(False))).alias("bad_speed"),
        F.count_if(non_empty & F.col("event_time").isNull()).alias("no_time"),
        F.count_if(
            F.col("event_time").isNotNull() & (F.to_date("event_time") != file_date("file_name"))
        ).alias("other_day"),
    )


def area_report(spark: SparkSession, data_dir: str, box: Box = STANDARD_BOX) -> DataFrame:
    """Statistics, line means, slow and fast pings strictly inside one area."""
    box = Box(box.min_lon, box.max_lon, box.min_lat, box.max_lat)
    return reports.area_report(typed_log_pings(spark, data_dir), box)


def clock_report(spark: SparkSession, data_dir: str, t1: str = "15:43:20", t2: str = "17:44:20") -> DataFrame:
    """From clock time ``t1`` on the data's first date to ``t2`` on its last date."""
    return reports.clock_report(typed_log_pings(spark, data_dir), t1, t2)


def day_report(spark: SparkSession, data_dir: str, d1: str = "2025-03-02", d2: str = "2025-03-05") -> DataFrame:
    """Whole days from midnight of ``d1`` up to, not including, ``d2``."""
    period = day_period(d1, d2)
    return reports.period_report(typed_log_pings(spark, data_dir), period)


def period_report(spark: SparkSession, data_dir: str, start: str = STANDARD_PERIOD.start,
                  end: str = STANDARD_PERIOD.end) -> DataFrame:
    """One continuous period between two date-times."""
    period = Period(start, end)
    return reports.period_report(typed_log_pings(spark, data_dir), period)


def area_period_report(spark: SparkSession, data_dir: str, box: Box = STANDARD_BOX,
                       period: Period = STANDARD_PERIOD) -> DataFrame:
    """The default report: one area and one period together."""
    return reports.area_period_report(typed_log_pings(spark, data_dir), box, period)


def landed_pings(spark: SparkSession, path: str) -> DataFrame:
    """Typed pings from a landed, date-partitioned table (for reports at scale)."""
    prepare_session(spark)
    return read_landed(spark, path)


def log_speed_rollup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Speed summary for each date and line, stored in ``folder`` and extended by the files it lacks."""
    lines = log_lines(spark, data_dir)
    rollup = SpeedRollup(spark, folder or run_folder(spark, "log_speed_rollup"))
    rollup.add(lines)
    return rollup.read()
