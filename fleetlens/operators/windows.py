"""Tumbling-window statistics and hot spots over message record time.

Windows are ``[start, start + size)`` with starts at multiples of ``size``
since the epoch, on ``arrival_time`` (the record time of the message bus),
never on GPS time.  The windowed aggregations work on batch tables and on
streaming DataFrames alike; the rankings run on batches, which is how the
streaming monitors in ``fleetlens.streaming`` use them, inside
``foreachBatch`` on the counts of closed windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.grid import ranking_text
from fleetlens.operators.cells import HALF_EVEN, HALF_UP, with_cell
from fleetlens.operators.cleaning import clean_pings
from fleetlens.operators.ranking import cell_order, top_n, top_n_per_group
from fleetlens.operators.scope import STANDARD_BOX, Box, within_box

STATS_WINDOW = "10 seconds"
LINE_CELLS_WINDOW = "30 seconds"
TIME_COLUMN = "arrival_time"


def time_window(size: str, time_col: str = TIME_COLUMN, slide: str | None = None) -> Column:
    if slide is None:
        return F.window(time_col, size).alias("window")
    return F.window(time_col, size, slide).alias("window")


def flat_window() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def flatten_window(df: DataFrame, column: str = "window") -> DataFrame:
    """Replace a window struct column by ``window_start`` and ``window_end`` in front."""
    rest = [c for c in df.columns if c != column]
    return df.select(
        F.col(f"{column}.start").alias("window_start"), F.col(f"{column}.end").alias("window_end"), *rest
    )


def window_speed_stats(typed: DataFrame, box: Box = STANDARD_BOX, size: str = STATS_WINDOW,
                       time_col: str = TIME_COLUMN, slide: str | None = None) -> DataFrame:
    """Mean, min, max and count of clean speeds inside ``box`` per window (tumbling unless ``slide``)."""
    scoped = clean_pings(within_box(typed, box))
    agg = scoped.groupBy(time_window(size, time_col, slide)).agg(
        F.avg("speed").alias("mean_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.count("speed").alias("count_speed"),
    )
    return agg.select(*flat_window(), "mean_speed", "min_speed", "max_speed", "count_speed")


def window_cell_counts(typed: DataFrame, places: int = 3, size: str = STATS_WINDOW,
                       time_col: str = TIME_COLUMN, slide: str | None = None) -> DataFrame:
    """Clean pings per window and three-decimal cell; freq counts non-null latitudes."""
    cells = with_cell(clean_pings(typed), places, HALF_UP)
    agg = cells.groupBy(time_window(size, time_col, slide), "latitude_rounded", "longitude_rounded").agg(
        F.count("latitude").alias("freq")
    )
    return agg.select(*flat_window(), "latitude_rounded", "longitude_rounded", "freq")


def window_top_cells(counts: DataFrame, n: int = 5) -> DataFrame:
    """The n busiest (window, cell) pairs over all windows together."""
    ranked = top_n(counts, cell_order(leading=["window_start"]), n)
    return ranked.select("rank", "window_start", "window_end", "latitude_rounded", "longitude_rounded", "freq")


def window_top_cells_per_window(counts: DataFrame, n: int = 5) -> DataFrame:
    """Each window's n busiest cells, ranked 1..n without gaps."""
    ranked = top_n_per_group(counts, ["window_start"], cell_order(), n)
    return ranked.select("window_start", "window_end", "rank", "latitude_rounded", "longitude_rounded", "freq")


def line_window_stats(strict: DataFrame, box: Box = STANDARD_BOX, size: str = STATS_WINDOW,
                      time_col: str = TIME_COLUMN, slide: str | None = None) -> DataFrame:
    """Min, max, mean and count of speed per line and window inside ``box``; no speed limit."""
    agg = within_box(strict, box).groupBy(time_window(size, time_col, slide), "bus_line").agg(
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("speed").alias("mean_speed"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select(*flat_window(), "bus_line", "min_speed", "max_speed", "mean_speed", "count")


def line_window_cell_counts(strict: DataFrame, places: int = 2, size: str = LINE_CELLS_WINDOW,
                            time_col: str = TIME_COLUMN, slide: str | None = None) -> DataFrame:
    """Pings (not vehicles) per window, line and two-decimal half-even cell."""
    cells = with_cell(strict, places, HALF_EVEN)
    agg = cells.groupBy(
        time_window(size, time_col, slide), "bus_line", "latitude_rounded", "longitude_rounded"
    ).agg(
        F.count(F.lit(1)).alias("freq")
    )
    return agg.select(*flat_window(), "bus_line", "latitude_rounded", "longitude_rounded", "freq")


def rank_line_cells(counts: DataFrame, n: int = 3) -> DataFrame:
    """Per window and line, its n busiest cells rendered as one ranking text.

    Rows beyond n per group are cut before the shuffle (``WindowGroupLimit``),
    so only n cells per group are ever collected.
    """
    ranked = top_n_per_group(counts, ["window_start", "bus_line"], cell_order(), n)
    grouped = ranked.groupBy("window_start", "window_end", "bus_line").agg(
        F.sort_array(F.collect_list(F.struct("rank", "latitude_rounded", "longitude_rounded", "freq"))).alias("cells")
    )
    return grouped.select("window_start", "window_end", "bus_line", ranking_text("cells").alias("ranking"))


def line_window_top_cells(strict: DataFrame, n: int = 3, places: int = 2, size: str = LINE_CELLS_WINDOW,
                          time_col: str = TIME_COLUMN) -> DataFrame:
    return rank_line_cells(line_window_cell_counts(strict, places, size, time_col), n)


def feed_health_counts(classified: DataFrame, size: str = STATS_WINDOW, time_col: str = TIME_COLUMN) -> DataFrame:
    """Per window and distinct record (body hash, record time, reason): how many copies arrived.

    ``classified`` holds ``reason`` (null when valid) and ``raw_value``, as
    from ``classify_messages``.  A redelivery repeats the bytes and the record
    time of an earlier record, so its copies fall into the same window.
    """
    key = F.xxhash64(F.col("raw_value")).alias("body_hash")
    # The record time as plain microseconds: a second event-time column is not allowed in a stream.
    at = F.unix_micros(F.col(time_col)).alias("record_micros")
    return classified.groupBy(time_window(size, time_col), key, at, F.col("reason")).agg(
        F.count(F.lit(1)).alias("copies")
    ).select(*flat_window(), "body_hash", "reason", "copies")


def feed_health(counts: DataFrame) -> DataFrame:
    """Per window: records, valid ones, rejections by reason and redelivered copies."""
    copies = F.col("copies")
    return counts.groupBy("window_start", "window_end").agg(
        F.sum(copies).alias("records"),
        F.sum(F.when(F.col("reason").isNull(), copies).otherwise(0)).alias("valid"),
        F.sum(F.when(F.col("reason") == "malformed", copies).otherwise(0)).alias("malformed"),
        F.sum(F.when(F.col("reason") == "missing_key", copies).otherwise(0)).alias("missing_key"),
        F.sum(F.when(F.col("reason") == "bad_measure", copies).otherwise(0)).alias("bad_measure"),
        F.sum(copies - 1).alias("redelivered"),
    ).select(
        "window_start", "window_end",
        *[F.col(c).cast("bigint").alias(c) for c in ("records", "valid", "malformed", "missing_key", "bad_measure",
                                                      "redelivered")],
    )
