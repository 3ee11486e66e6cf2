"""Typing of wire text: timestamps and decimal numbers, bad text becoming null.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation; none raises on bad input even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of the GPS date and time once joined by one space.
EVENT_TIME_PATTERN = "MM-dd-yyyy HH:mm:ss"

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent.  Spark's own cast would also take "inf", "1.5d" or "Infinity".
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
NAN_TEXT = "NaN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text counts as missing."""
    c = _col(c)
    return F.when(c != "", c)


def parse_decimal(c: Column | str) -> Column:
    """Text to double: null unless it is a decimal number; the text NaN gives NaN."""
    c = _col(c)
    return F.when(c == NAN_TEXT, F.lit(float("nan"))).when(
        c.rlike(DECIMAL_PATTERN), c.try_cast("double")
    )


def parse_event_time(date: Column | str, time: Column | str) -> Column:
    """Join GPS date and time with one space and read them as a UTC wall time.

    Null when either part is missing or the pair is not a valid date-time in
    ``MM-dd-yyyy HH:mm:ss`` (for example ``02-30-2025`` or ``25:61:00``).
    """
    joined = F.concat(_col(date), F.lit(" "), _col(time))
    return F.try_to_timestamp(joined, F.lit(EVENT_TIME_PATTERN))
