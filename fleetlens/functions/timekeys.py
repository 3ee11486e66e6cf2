"""Time features of a ping and the rush-hour congestion rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_KEY_PATTERN = "MM-dd-yyyy HH:mm:ss"

# Rush hours for the congestion label: [7, 9) and [14, 18), slow below 15 km/h.
RUSH_HOURS = ((7, 9), (14, 18))
SLOW_SPEED = 15.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_key(c: Column | str) -> Column:
    """The timestamp written back as ``MM-dd-yyyy HH:mm:ss`` text, one category per second."""
    return F.date_format(_col(c), TIME_KEY_PATTERN)


def seconds_of_day(c: Column | str) -> Column:
    """Seconds since midnight, 0 to 86399."""
    c = _col(c)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def in_rush_hours(c: Column | str) -> Column:
    hour = F.hour(_col(c))
    cond = None
    for start, end in RUSH_HOURS:
        part = (hour >= start) & (hour < end)
        cond = part if cond is None else (cond | part)
    return cond


def congestion_flag(speed: Column | str = "speed", time: Column | str = "event_time") -> Column:
    """1 when the vehicle is slower than 15 km/h during rush hours, else 0."""
    slow = _col(speed) < SLOW_SPEED
    return F.when(slow & in_rush_hours(time), F.lit(1)).otherwise(F.lit(0)).cast("int")
