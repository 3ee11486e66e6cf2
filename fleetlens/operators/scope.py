"""Report scopes: a rectangular area, a period, or both.

Edges are strict on both sides, so a ping on a box edge or exactly at a period
bound is outside; null positions and times fall outside too.  Bounds are
literals, so Spark folds them and pushes the comparisons into Parquet scans;
on a table landed by date the period also adds an ``event_date`` predicate,
which Spark cannot derive by itself, to prune whole date folders.

Periods are given as ``yyyy-MM-dd HH:mm:ss`` text and read in the session
time zone (UTC), never through naive Python datetimes that follow the host.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


@dataclass(frozen=True)
class Box:
    """A rectangle given by named bounds; both bounds of each axis are required."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float

    def __post_init__(self):
        bounds = (self.min_lon, self.max_lon, self.min_lat, self.max_lat)
        if any(b is None for b in bounds):
            raise ValueError(f"a box needs all four bounds, got {bounds}")
        if not (self.min_lon < self.max_lon and self.min_lat < self.max_lat):
            raise ValueError(f"inverted or empty box: {bounds}")

    def contains(self, lon: str = "longitude", lat: str = "latitude") -> Column:
        return (
            (F.col(lon) > F.lit(float(self.min_lon)))
            & (F.col(lon) < F.lit(float(self.max_lon)))
            & (F.col(lat) > F.lit(float(self.min_lat)))
            & (F.col(lat) < F.lit(float(self.max_lat)))
        )


def _parse_time(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in (TIME_FORMAT, "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date-time: {value!r} (expected yyyy-MM-dd HH:mm:ss)")


@dataclass(frozen=True)
class Period:
    """An open interval ``start < event_time < end`` of UTC wall-clock times."""

    start: str
    end: str

    def __post_init__(self):
        if self.start is None or self.end is None:
            raise ValueError("a period needs both a start and an end")
        start, end = _parse_time(self.start), _parse_time(self.end)
        if end < start:
            raise ValueError(f"period ends before it starts: {self.start} .. {self.end}")
        object.__setattr__(self, "start", start.strftime(TIME_FORMAT))
        object.__setattr__(self, "end", end.strftime(TIME_FORMAT))

    def _lit(self, text: str) -> Column:
        return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss")

    def contains(self, time_col: str = "event_time") -> Column:
        return (F.col(time_col) > self._lit(self.start)) & (F.col(time_col) < self._lit(self.end))

    def date_range(self, date_col: str = "event_date") -> Column:
        return F.col(date_col).between(F.lit(self.start[:10]).cast("date"), F.lit(self.end[:10]).cast("date"))


# The standard report area (downtown) and period.
STANDARD_BOX = Box(min_lon=-43.26, max_lon=-43.24, min_lat=-22.9, max_lat=-22.875)
STANDARD_PERIOD = Period("2025-03-02 15:43:20", "2025-03-05 17:44:20")


def day_period(first_day: str | dt.date, second_day: str | dt.date) -> Period:
    """From midnight of ``first_day`` up to, not including, ``second_day``."""
    d1, d2 = _parse_time(first_day), _parse_time(second_day)
    if d2 < d1:
        raise ValueError(f"second day {second_day} is before first day {first_day}")
    return Period(d1.strftime("%Y-%m-%d 00:00:00"), d2.strftime("%Y-%m-%d 00:00:00"))


def clock_period(first_date: dt.date, last_date: dt.date, t1: str, t2: str) -> Period:
    """One continuous period from clock time ``t1`` on the first date to ``t2`` on the last."""
    return Period(f"{first_date:%Y-%m-%d} {t1}", f"{last_date:%Y-%m-%d} {t2}")


def within_box(pings: DataFrame, box: Box) -> DataFrame:
    return pings.where(box.contains())


def within_period(pings: DataFrame, period: Period, time_col: str = "event_time") -> DataFrame:
    cond = period.contains(time_col)
    if "event_date" in pings.columns:
        cond = period.date_range() & cond
    return pings.where(cond)


def scoped(pings: DataFrame, box: Box | None = None, period: Period | None = None) -> DataFrame:
    """Apply the box, the period or both; with neither, every row is in scope."""
    if box is not None:
        pings = within_box(pings, box)
    if period is not None:
        pings = within_period(pings, period)
    return pings
