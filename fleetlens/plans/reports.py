"""Batch speed reports over one scope: an area, a period, or both.

A report stacks its sections in one DataFrame with a ``section`` column and
nulls in the columns a section does not use:

* ``stats``: one row of mean, sample variance and deviation, min and max speed;
* ``line_mean``: one row per line with its unweighted mean speed;
* row sections (``slow``, ``fast``, ``stopped``): one row per ping in scope
  matching the speed rule, as (line, time, speed), duplicates kept.

The scope is cut once and checkpointed (only the three columns the sections
use), so the input is read and parsed once for all sections, and the result
no longer depends on the input's lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.cleaning import clean_pings
from fleetlens.operators.scope import Box, Period, clock_period, scoped
from fleetlens.operators.stats import date_bounds, line_mean_speed, speed_filter, speed_stats

REPORT_COLUMNS = (
    ("section", "string"),
    ("bus_line", "string"),
    ("event_time", "timestamp"),
    ("speed", "double"),
    ("mean_speed", "double"),
    ("variance_speed", "double"),
    ("stddev_speed", "double"),
    ("min_speed", "double"),
    ("max_speed", "double"),
)

# Row sections of the two report kinds: (name, comparison, threshold).
AREA_SECTIONS = (("slow", "<", 10.0), ("fast", ">", 50.0))
PERIOD_SECTIONS = (("stopped", "=", 0.0), ("fast", ">", 100.0))


def _conform(df: DataFrame, section: str) -> DataFrame:
    cols = []
    for name, dtype in REPORT_COLUMNS:
        if name == "section":
            cols.append(F.lit(section).alias("section"))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def stack_sections(scope: DataFrame, row_sections) -> DataFrame:
    parts = [_conform(speed_stats(scope), "stats"), _conform(line_mean_speed(scope), "line_mean")]
    for name, op, threshold in row_sections:
        parts.append(_conform(speed_filter(scope, op, threshold), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cut_scope(pings: DataFrame, box: Box | None, period: Period | None) -> DataFrame:
    """Clean pings in scope, narrowed to the report's columns and checkpointed once."""
    scope = scoped(clean_pings(pings), box, period).select("bus_line", "event_time", "speed")
    return scope.checkpoint(eager=True)


def speed_report(pings: DataFrame, box: Box | None = None, period: Period | None = None,
                 row_sections=PERIOD_SECTIONS) -> DataFrame:
    return stack_sections(cut_scope(pings, box, period), row_sections)


def area_report(pings: DataFrame, box: Box) -> DataFrame:
    """Statistics, line means, slow (< 10) and fast (> 50) pings strictly inside ``box``."""
    return speed_report(pings, box=box, row_sections=AREA_SECTIONS)


def period_report(pings: DataFrame, period: Period) -> DataFrame:
    """Statistics, line means, stopped (= 0) and fast (> 100) pings within ``period``."""
    return speed_report(pings, period=period)


def area_period_report(pings: DataFrame, box: Box, period: Period) -> DataFrame:
    return speed_report(pings, box=box, period=period)


def data_dates(pings: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last calendar dates of the clean pings (one small aggregate)."""
    row = date_bounds(clean_pings(pings)).first()
    return row["first_date"], row["last_date"]


def clock_report(pings: DataFrame, t1: str = "15:43:20", t2: str = "17:44:20") -> DataFrame:
    """Report over one continuous period: ``t1`` on the first date to ``t2`` on the last date.

    The period depends on the data's own first and last dates, so the clean
    pings are narrowed to the report's columns and checkpointed first; the
    dates and the scope are then both taken from that copy and the input is
    parsed once.  Clock text other than ``HH:mm:ss`` raises; on a single date, a
    ``t2`` before ``t1`` leaves an empty report.
    """
    start, end = (dt.datetime.strptime(t, "%H:%M:%S").time() for t in (t1, t2))
    narrow = clean_pings(pings).select("bus_line", "event_time", "speed").checkpoint(eager=True)
    first, last = data_dates(narrow)
    if first is None or (first == last and start > end):
        return stack_sections(narrow.where(F.lit(False)), PERIOD_SECTIONS)
    period = clock_period(first, last, t1, t2)
    return stack_sections(scoped(narrow, period=period), PERIOD_SECTIONS)
