"""Streaming monitors of the message feed.

Running statistics (update mode, upserted per window):

* ``area_stats_query``: speed statistics inside one area per 10-second window;
* ``areas_stats_query``: the same for every valid named area at once;
* ``top_cells_query``: the five busiest (window, cell) pairs seen so far,
  a full snapshot after each batch.

Closed windows (append mode, emitted once when the watermark passes them):

* ``line_stats_query``: statistics per line and 10-second window;
* ``line_top_cells_query``: each line's three busiest cells per 30-second window;
* ``closed_top_cells_query``: each 10-second window's five busiest cells;
* ``feed_health_query``: records, rejections and redeliveries per 10-second window.

For closed windows the stateful aggregation emits all cells of a window in
the batch in which the watermark passes it, and the ranking is then done by
the batch operator inside ``foreachBatch``: no second stateful operator, and
no list of a window's cells is ever held in state.

A window closes when it ends 30 minutes before the latest record seen, any
record.  Spark moves filters below the watermark, so filtering first would
let only kept records advance it; instead every record goes through the
closed-window aggregations, the out-of-scope ones collapse into one extra
group per window, and that group is dropped after the aggregation.

The global hot-spot ranking uses that counts only grow: the new top n lies
within the previous top n plus the (window, cell) counts this batch changed,
so each batch ranks at most n + changed rows and never rescans the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import windows
from fleetlens.operators.areas import pings_in_areas
from fleetlens.operators.cells import HALF_EVEN, HALF_UP, with_cell
from fleetlens.operators.cleaning import clean_pings, usable_speed
from fleetlens.operators.scope import STANDARD_BOX, Box
from fleetlens.sources.messages import classify_messages, decode_messages, typed_messages
from fleetlens.streaming.sinks import BatchFolderSink

CLOSE_AFTER = "30 minutes"
TIME_COLUMN = "arrival_time"
AREA_WINDOW_KEYS = ["window_start"]
AREAS_WINDOW_KEYS = ["area_id", "window_start"]


def start_foreach_batch(df: DataFrame, mode: str, handler, checkpoint: str, trigger: dict | None,
                        name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler and a checkpoint.

    ``trigger`` holds keyword arguments of ``DataStreamWriter.trigger``; the
    default, ``availableNow``, consumes what the source holds and stops.  A
    live monitor passes e.g. ``{"processingTime": "10 seconds"}``.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


COMPACT_EVERY = 100


def append_handler(sink: BatchFolderSink):
    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)

    return handle


def upsert_handler(sink: BatchFolderSink, keys: list[str], compact_every: int = COMPACT_EVERY,
                   newest_by: list[str] | None = None):
    """Land each batch of changed rows; every ``compact_every`` batches, compact the sink."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            sink.compact(batch.sparkSession, keys, batch_id, newest_by)

    return handle


def area_stats_query(typed: DataFrame, sink_path: str, checkpoint: str, box: Box = STANDARD_BOX,
                     size: str = windows.STATS_WINDOW, trigger: dict | None = None,
                     allowed_lateness: str | None = None) -> tuple[StreamingQuery, BatchFolderSink]:
    """Running speed statistics in ``box`` per window, upserted by ``window_start``.

    By default there is no watermark: a late record still updates its window,
    and the state grows by one small row per window (8,640 a day).  A long-
    running monitor that trusts the feed's lateness bound passes
    ``allowed_lateness`` so windows older than that leave the state.
    """
    if allowed_lateness:
        typed = typed.withWatermark(TIME_COLUMN, allowed_lateness)
    stats = windows.window_speed_stats(typed, box, size)
    sink = BatchFolderSink(sink_path, stats.schema)
    handler = upsert_handler(sink, AREA_WINDOW_KEYS)
    return start_foreach_batch(stats, "update", handler, checkpoint, trigger), sink


def areas_window_stats(typed: DataFrame, areas: DataFrame, size: str = windows.STATS_WINDOW) -> DataFrame:
    """Speed statistics per valid area and window; a ping in overlapping areas counts in each."""
    joined = pings_in_areas(clean_pings(typed), areas)
    agg = joined.groupBy("area_id", windows.time_window(size)).agg(
        F.avg("speed").alias("mean_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.count("speed").alias("count_speed"),
    )
    return agg.select("area_id", *windows.flat_window(), "mean_speed", "min_speed", "max_speed", "count_speed")


def areas_stats_query(typed: DataFrame, areas: DataFrame, sink_path: str, checkpoint: str,
                      size: str = windows.STATS_WINDOW, trigger: dict | None = None,
                      allowed_lateness: str | None = None):
    """Running statistics per valid area and window, upserted by (area, window); see ``area_stats_query``."""
    if allowed_lateness:
        typed = typed.withWatermark(TIME_COLUMN, allowed_lateness)
    stats = areas_window_stats(typed, areas, size)
    sink = BatchFolderSink(sink_path, stats.schema)
    handler = upsert_handler(sink, AREAS_WINDOW_KEYS)
    return start_foreach_batch(stats, "update", handler, checkpoint, trigger), sink


def top_cells_query(typed: DataFrame, sink_path: str, checkpoint: str, n: int = 5,
                    allowed_lateness: str | None = None, size: str = windows.STATS_WINDOW,
                    trigger: dict | None = None):
    """After each batch, land the complete current top-n ranking of (window, cell) pairs.

    Records count however late they come.  A feed that promises a bound on
    lateness can name it in ``allowed_lateness``; older counts are then final and
    leave the state, and records later than that are dropped.
    """
    if allowed_lateness:
        typed = typed.withWatermark(TIME_COLUMN, allowed_lateness)
    counts = windows.window_cell_counts(typed, 3, size)
    empty = counts.sparkSession.createDataFrame([], counts.schema)
    sink = BatchFolderSink(sink_path, windows.window_top_cells(empty, n).schema)
    cols = ["window_start", "window_end", "latitude_rounded", "longitude_rounded", "freq"]
    keys = cols[:-1]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.landed(spark, batch_id):
            return
        previous = sink.read_previous(spark, batch_id).select(*cols)
        candidates = batch.select(*cols).unionByName(previous).groupBy(*keys).agg(F.max("freq").alias("freq"))
        ranked = windows.window_top_cells(candidates, n)
        sink.write(ranked, batch_id)

    return start_foreach_batch(counts, "update", handle, checkpoint, trigger), sink


def closed_window_handler(sink: BatchFolderSink, rank_batch):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if sink.landed(batch.sparkSession, batch_id):
            return
        sink.write(rank_batch(batch), batch_id)

    return handle


def _in_scope(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def line_stats_query(messages: DataFrame, sink_path: str, checkpoint: str, box: Box = STANDARD_BOX,
                     close_after: str = CLOSE_AFTER, size: str = windows.STATS_WINDOW,
                     trigger: dict | None = None):
    """Per line and window in ``box`` (strictly decoded records), appended once when the window closes."""
    records = classify_messages(messages.withWatermark(TIME_COLUMN, close_after))
    scope = _in_scope(F.col("reason").isNull() & box.contains())
    speed = F.when(scope, F.col("speed"))
    agg = records.groupBy(
        windows.time_window(size), F.when(scope, F.col("bus_line")).alias("bus_line"), scope.alias("_in_scope")
    ).agg(
        F.min(speed).alias("min_speed"),
        F.max(speed).alias("max_speed"),
        F.avg(speed).alias("mean_speed"),
        F.count_if(scope).alias("count"),
    )
    stats = agg.where(F.col("count") > 0).select(
        *windows.flat_window(), "bus_line", "min_speed", "max_speed", "mean_speed", "count"
    )
    sink = BatchFolderSink(sink_path, stats.schema)
    return start_foreach_batch(stats, "append", append_handler(sink), checkpoint, trigger), sink


def line_top_cells_query(messages: DataFrame, sink_path: str, checkpoint: str, n: int = 3,
                         close_after: str = CLOSE_AFTER, size: str = windows.LINE_CELLS_WINDOW,
                         trigger: dict | None = None):
    """Each line's n busiest two-decimal cells per closed window (strictly decoded records)."""
    records = with_cell(classify_messages(messages.withWatermark(TIME_COLUMN, close_after)), 2, HALF_EVEN)
    scope = _in_scope(F.col("reason").isNull())
    agg = records.groupBy(
        windows.time_window(size),
        F.when(scope, F.col("bus_line")).alias("bus_line"),
        F.when(scope, F.col("latitude_rounded")).alias("latitude_rounded"),
        F.when(scope, F.col("longitude_rounded")).alias("longitude_rounded"),
        scope.alias("_in_scope"),
    ).agg(F.count_if(scope).alias("freq"))
    counts = agg.where(F.col("freq") > 0).select(
        *windows.flat_window(), "bus_line", "latitude_rounded", "longitude_rounded", "freq"
    )
    out_schema = windows.rank_line_cells(counts.sparkSession.createDataFrame([], counts.schema), n).schema
    sink = BatchFolderSink(sink_path, out_schema)
    handler = closed_window_handler(sink, lambda batch: windows.rank_line_cells(batch, n))
    return start_foreach_batch(counts, "append", handler, checkpoint, trigger), sink


def closed_top_cells_query(messages: DataFrame, sink_path: str, checkpoint: str, n: int = 5,
                           close_after: str = CLOSE_AFTER, size: str = windows.STATS_WINDOW,
                           trigger: dict | None = None):
    """Each closed window's n busiest three-decimal cells of clean pings, appended once."""
    typed = typed_messages(decode_messages(messages.withWatermark(TIME_COLUMN, close_after)))
    records = with_cell(typed, 3, HALF_UP)
    scope = _in_scope(usable_speed())
    agg = records.groupBy(
        windows.time_window(size),
        F.when(scope, F.col("latitude_rounded")).alias("latitude_rounded"),
        F.when(scope, F.col("longitude_rounded")).alias("longitude_rounded"),
        scope.alias("_in_scope"),
    ).agg(F.count(F.when(scope, F.col("latitude"))).alias("freq"), F.count_if(scope).alias("_rows"))
    counts = agg.where(F.col("_rows") > 0).select(
        *windows.flat_window(), "latitude_rounded", "longitude_rounded", "freq"
    )
    empty = counts.sparkSession.createDataFrame([], counts.schema)
    sink = BatchFolderSink(sink_path, windows.window_top_cells_per_window(empty, n).schema)
    handler = closed_window_handler(sink, lambda batch: windows.window_top_cells_per_window(batch, n))
    return start_foreach_batch(counts, "append", handler, checkpoint, trigger), sink


def feed_health_query(messages: DataFrame, sink_path: str, checkpoint: str, close_after: str = CLOSE_AFTER,
                      size: str = windows.STATS_WINDOW, trigger: dict | None = None):
    """Per closed window: records, valid, rejected by reason, redelivered; appended once.

    The stateful step keeps one small row per distinct record (hash of the
    body, record time, reason) of the open windows; when a window closes all
    its rows are emitted together and summed by the batch operator.
    """
    counts = windows.feed_health_counts(classify_messages(messages.withWatermark(TIME_COLUMN, close_after)), size)
    empty = counts.sparkSession.createDataFrame([], counts.schema)
    sink = BatchFolderSink(sink_path, windows.feed_health(empty).schema)
    handler = closed_window_handler(sink, windows.feed_health)
    return start_foreach_batch(counts, "append", handler, checkpoint, trigger), sink


__all__ = [
    "area_stats_query",
    "areas_stats_query",
    "closed_top_cells_query",
    "feed_health_query",
    "line_stats_query",
    "line_top_cells_query",
    "top_cells_query",
]
