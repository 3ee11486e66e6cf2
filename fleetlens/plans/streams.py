"""Streaming jobs over a folder's message table or any other stream of message records.

By default a job reads its message table from the first record, with an
``availableNow`` trigger, so it processes everything present in as many
micro-batches as the source hands out and then stops, in a fresh run folder below
the shared work folder.  The returned DataFrame is the sink's current contents.

A live deployment passes three more arguments to the same jobs: ``messages``, a
stream of records such as ``kafka_message_stream`` gives; ``folder``, where the sink
and checkpoint stay, so that the next run finds them and goes on where this one
stopped; and ``trigger``, for example ``{"processingTime": "10 seconds"}``, with which
a job runs until its query is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import prepare_session, run_folder, table_path
from fleetlens.ml.metrics import hourly_errors
from fleetlens.plans import models
from fleetlens.plans.messages import (
    FEED_HEALTH_SQL,
    LINE_WINDOW_STATS_SQL,
    LINE_WINDOW_TOP_CELLS_SQL,
    MESSAGE_DECODE_STRICT_SQL,
    WINDOW_SPEED_STATS_SQL,
    WINDOW_TOP_CELLS_PER_WINDOW_SQL,
    WINDOW_TOP_CELLS_SQL,
    TYPED_MESSAGES_SQL,
    window_start_sql,
)
from fleetlens.plans.routes import ROUTE_MESSAGES_SQL, VEHICLE_POSITIONS_SQL
from fleetlens.sources.messages import decode_messages, typed_messages
from fleetlens.sources.tables import read_areas
from fleetlens.streaming import monitors
from fleetlens.streaming.archive import TopicArchive
from fleetlens.streaming.frequent import frequent_cells, frequent_cells_query
from fleetlens.streaming.positions import fleet_positions_query, read_board
from fleetlens.streaming.scoring import points_query, scoring_query
from fleetlens.streaming.sources import message_file_stream
from fleetlens.streaming.validation import validation_query

# ---------------------------------------------------------------- result SQL

_CLOSED_SQL = "window_end <= (SELECT CAST(max(arrival_time) AS TIMESTAMP) - INTERVAL 30 MINUTE FROM ping_messages)"
STREAM_AREA_WINDOW_STATS_SQL = WINDOW_SPEED_STATS_SQL
STREAM_TOP_CELLS_SQL = WINDOW_TOP_CELLS_SQL
STREAM_MESSAGE_VALIDATION_SQL = MESSAGE_DECODE_STRICT_SQL
STREAM_LINE_WINDOW_STATS_SQL = f"SELECT * FROM ({LINE_WINDOW_STATS_SQL}) AS s WHERE {_CLOSED_SQL}"
STREAM_LINE_TOP_CELLS_SQL = f"SELECT * FROM ({LINE_WINDOW_TOP_CELLS_SQL}) AS s WHERE {_CLOSED_SQL}"
STREAM_WINDOW_TOP_CELLS_CLOSED_SQL = f"SELECT * FROM ({WINDOW_TOP_CELLS_PER_WINDOW_SQL}) AS s WHERE {_CLOSED_SQL}"
STREAM_FEED_HEALTH_SQL = f"SELECT * FROM ({FEED_HEALTH_SQL}) AS s WHERE {_CLOSED_SQL}"
STREAM_AREAS_WINDOW_STATS_SQL = (
    "SELECT a.area_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, avg(speed) AS mean_speed, "
    "min(speed) AS min_speed, max(speed) AS max_speed, count(speed) AS count_speed FROM ("
    f"SELECT *, {window_start_sql(10)} AS window_start FROM ({TYPED_MESSAGES_SQL}) AS t WHERE speed <= 120) AS p "
    "JOIN (SELECT * FROM areas WHERE min_lon IS NOT NULL AND max_lon IS NOT NULL AND min_lat IS NOT NULL "
    "AND max_lat IS NOT NULL AND min_lon < max_lon AND min_lat < max_lat) AS a "
    "ON p.longitude > a.min_lon AND p.longitude < a.max_lon AND p.latitude > a.min_lat AND p.latitude < a.max_lat "
    "GROUP BY a.area_id, window_start"
)

STREAM_TOPIC_ARCHIVE_SQL = (
    "SELECT event_time, bus_id, bus_line, latitude, longitude, speed, sent_at, arrival_time, CAST(event_time AS DATE) AS event_date "
    "FROM (SELECT m.*, row_number() OVER (PARTITION BY r.msg_value, r.arrival_time ORDER BY r.msg_offset) AS copy "
    f"FROM ({ROUTE_MESSAGES_SQL}) AS m JOIN (SELECT DISTINCT msg_offset, msg_value, arrival_time FROM route_messages) AS r "
    "ON m.msg_offset = r.msg_offset) AS c WHERE copy = 1"
)
STREAM_FLEET_POSITIONS_SQL = (
    "SELECT bus_id, bus_line, event_time, latitude, longitude, speed, arrival_time, msg_offset FROM ("
    "SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY event_time DESC, arrival_time DESC, msg_offset DESC) AS place "
    f"FROM ({VEHICLE_POSITIONS_SQL}) AS v) AS p WHERE place = 1"
)

# ---------------------------------------------------------------- jobs


FILES_PER_TRIGGER = 1000


def messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                    name: str = "ping_messages") -> DataFrame:
    """A message table as a stream; a folder of many files is consumed in bounded micro-batches."""
    prepare_session(spark)
    return message_file_stream(spark, table_path(data_dir, name), max_files_per_trigger)


def _folders(spark: SparkSession, job: str, folder: str | None) -> tuple[str, str]:
    base = folder.rstrip("/") if folder else run_folder(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


def _records(spark: SparkSession, data_dir: str, messages: DataFrame | None, name: str = "ping_messages") -> DataFrame:
    prepare_session(spark)
    return messages_stream(spark, data_dir, name=name) if messages is None else messages


def _typed_stream(spark: SparkSession, data_dir: str, messages: DataFrame | None) -> DataFrame:
    return typed_messages(decode_messages(_records(spark, data_dir, messages)))


def stream_area_window_stats(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                             folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Running speed statistics in the standard area per 10-second window, upserted."""
    sink_path, checkpoint = _folders(spark, "stream_area_window_stats", folder)
    query, sink = monitors.area_stats_query(_typed_stream(spark, data_dir, messages), sink_path, checkpoint, trigger=trigger)
    query.awaitTermination()
    return sink.read_latest_per_key(spark, monitors.AREA_WINDOW_KEYS)


def stream_areas_window_stats(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                              folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Running speed statistics for every valid named area per 10-second window, upserted."""
    sink_path, checkpoint = _folders(spark, "stream_areas_window_stats", folder)
    areas = read_areas(spark, data_dir)
    query, sink = monitors.areas_stats_query(_typed_stream(spark, data_dir, messages), areas, sink_path, checkpoint, trigger=trigger)
    query.awaitTermination()
    return sink.read_latest_per_key(spark, monitors.AREAS_WINDOW_KEYS)


def stream_top_cells(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                     folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The latest snapshot of the five busiest (10-second window, cell) pairs."""
    sink_path, checkpoint = _folders(spark, "stream_top_cells", folder)
    query, sink = monitors.top_cells_query(_typed_stream(spark, data_dir, messages), sink_path, checkpoint, trigger=trigger)
    query.awaitTermination()
    return sink.read_latest_batch(spark)


def stream_line_window_stats(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                             folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-line statistics of each closed 10-second window, appended once."""
    sink_path, checkpoint = _folders(spark, "stream_line_window_stats", folder)
    query, sink = monitors.line_stats_query(_records(spark, data_dir, messages), sink_path, checkpoint, trigger=trigger)
    query.awaitTermination()
    return sink.read_all(spark)


def stream_line_top_cells(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                          folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per line and closed 30-second window, its three busiest cells as a ranking text."""
    sink_path, checkpoint = _folders(spark, "stream_line_top_cells", folder)
    query, sink = monitors.line_top_cells_query(_records(spark, data_dir, messages), sink_path, checkpoint, trigger=trigger)
    query.awaitTermination()
    return sink.read_all(spark)


def stream_window_top_cells_closed(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                                   folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per closed 10-second window, its five busiest three-decimal cells."""
    sink_path, checkpoint = _folders(spark, "stream_window_top_cells_closed", folder)
    query, sink = monitors.closed_top_cells_query(_records(spark, data_dir, messages), sink_path, checkpoint, trigger=trigger)
    query.awaitTermination()
    return sink.read_all(spark)


def stream_feed_health(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                       folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per closed 10-second window of the live feed: records, rejections by reason, redeliveries."""
    sink_path, checkpoint = _folders(spark, "stream_feed_health", folder)
    query, sink = monitors.feed_health_query(_records(spark, data_dir, messages), sink_path, checkpoint, trigger=trigger)
    query.awaitTermination()
    return sink.read_all(spark)


def stream_message_validation(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                              folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Typed valid records (returned) and rejected records with a reason (quarantined)."""
    base = folder.rstrip("/") if folder else run_folder(spark, "stream_message_validation")
    query, valid, _ = validation_query(
        _records(spark, data_dir, messages), f"{base}/valid", f"{base}/quarantine", f"{base}/checkpoint", trigger
    )
    query.awaitTermination()
    return valid.read_all(spark)


def stream_speed_scoring(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                         folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Predicted speed of every usable message from the saved speed model."""
    model = models.speed_model(spark, data_dir)
    sink_path, checkpoint = _folders(spark, "stream_speed_scoring", folder)
    query, sink = scoring_query(model, _records(spark, data_dir, messages), sink_path, checkpoint, trigger=trigger)
    query.awaitTermination()
    return sink.read_all(spark)


def speed_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the saved speed model for each hour of the feed, beside those of always guessing the training rows' mean."""
    scored = stream_speed_scoring(spark, data_dir)
    guess = models.training_rows(spark, data_dir).where("split = 'train'").agg(F.avg("speed")).first()[0]
    return hourly_errors(scored, guess)


def stream_topic_archive(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                         folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Every usable report of the topic once, stored by date; rejected records go to a quarantine beside it."""
    prepare_session(spark)
    archive = TopicArchive(spark, folder or run_folder(spark, "stream_topic_archive"))
    archive.start(_records(spark, data_dir, messages, "route_messages"), trigger).awaitTermination()
    return archive.read()


def stream_fleet_positions(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                           folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Each vehicle's newest position, line and speed."""
    sink_path, checkpoint = _folders(spark, "stream_fleet_positions", folder)
    query, sink = fleet_positions_query(_records(spark, data_dir, messages, "route_messages"), sink_path, checkpoint, trigger)
    query.awaitTermination()
    return read_board(sink, spark)


def stream_frequent_cells(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                          folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Cells with a thousandth or more of the feed's pings, with counts from a summary of fixed size."""
    sink_path, checkpoint = _folders(spark, "stream_frequent_cells", folder)
    query, sink = frequent_cells_query(_typed_stream(spark, data_dir, messages), sink_path, checkpoint, trigger)
    query.awaitTermination()
    return frequent_cells(sink.read_latest_batch(spark))


def prediction_points(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                      folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Time-series points of the scored feed, written in whole batches."""
    model = models.speed_model(spark, data_dir)
    base = folder.rstrip("/") if folder else run_folder(spark, "prediction_points")
    query, sink = points_query(
        model, _records(spark, data_dir, messages), f"{base}/points", f"{base}/line_protocol", f"{base}/checkpoint", trigger
    )
    query.awaitTermination()
    return sink.read_all(spark)


def run_monitors(spark: SparkSession, messages: DataFrame, base: str, trigger: dict | None = None):
    """Start the area statistics and hot-spot monitors side by side over one source.

    Returns both queries and sinks; the caller waits with ``await_monitors``.
    """
    typed = typed_messages(decode_messages(messages))
    # Forget queries that ended earlier in this session, so waiting sees only these two.
    spark.streams.resetTerminated()
    stats = monitors.area_stats_query(typed, f"{base}/area_stats", f"{base}/checkpoints/area_stats", trigger=trigger)
    cells = monitors.top_cells_query(typed, f"{base}/top_cells", f"{base}/checkpoints/top_cells", trigger=trigger)
    return {"area_window_stats": stats, "top_cells": cells}


def await_monitors(spark: SparkSession, running: dict, finite: bool = True) -> None:
    """Wait until either monitor stops, then stop the other; a failure is raised.

    With ``finite``, for triggers that end by themselves, both may finish first.
    """
    queries = [query for query, _ in running.values()]
    try:
        spark.streams.awaitAnyTermination()
        if finite:
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def stream_monitors(spark: SparkSession, data_dir: str, messages: DataFrame | None = None,
                    folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Run both monitors over the message source; one row per monitor with its sink's size."""
    base = folder.rstrip("/") if folder else run_folder(spark, "stream_monitors")
    running = run_monitors(spark, _records(spark, data_dir, messages), base, trigger)
    await_monitors(spark, running, finite=trigger is None or not {"processingTime", "continuous"} & trigger.keys())
    stats_sink = running["area_window_stats"][1]
    cells_sink = running["top_cells"][1]
    stats_rows = stats_sink.read_latest_per_key(spark, monitors.AREA_WINDOW_KEYS).agg(
        F.lit("area_window_stats").alias("monitor"), F.count(F.lit(1)).alias("rows")
    )
    cells_rows = cells_sink.read_latest_batch(spark).agg(
        F.lit("top_cells").alias("monitor"), F.count(F.lit(1)).alias("rows")
    )
    return stats_rows.unionByName(cells_rows)
