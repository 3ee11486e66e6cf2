"""Scoring the live feed with the saved speed model, and time-series points.

Each record is scored alone: decode, type, clean, drop rows without a GPS
time, then the saved model (category indexes joined on, then assembler,
scaler and regression) adds ``prediction``.  There is no state, so the stream scales
with its partitions.  Points carry the real vehicle and line as tags and the
record's own time, so two vehicles in the same second stay two points; they
are written in whole batches as line-protocol text and as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.ml.features import IndexedModel
from fleetlens.ml.speed import scorable_pings
from fleetlens.sources.attempts import complete_attempts, new_attempt
from fleetlens.sources.messages import decode_messages, typed_messages
from fleetlens.streaming.monitors import start_foreach_batch
from fleetlens.streaming.sinks import BatchFolderSink

MEASUREMENT = "bus-positions"
SCORED_COLUMNS = (
    "msg_offset", "bus_id", "bus_line", "event_time", "latitude", "longitude", "speed", "prediction",
)
POINT_COLUMNS = (
    "msg_offset", "measurement", "measure", "bus_id", "bus_line", "bus_index", "line_index", "latitude",
    "longitude", "seconds_of_day", "speed", "prediction_speed", "point_time",
)


def scorable_messages(messages: DataFrame) -> DataFrame:
    """Decoded, typed, clean, in-region messages with a GPS time, plus time features."""
    return scorable_pings(typed_messages(decode_messages(messages)))


def score_messages(model: IndexedModel, messages: DataFrame) -> DataFrame:
    """Every usable message with the model's category indexes and predicted speed."""
    return model.transform(scorable_messages(messages))


def prediction_points(scored: DataFrame) -> DataFrame:
    return scored.select(
        "msg_offset",
        F.lit(MEASUREMENT).alias("measurement"),
        F.lit(MEASUREMENT).alias("measure"),
        "bus_id",
        "bus_line",
        F.col("bus_index").cast("double").alias("bus_index"),
        F.col("line_index").cast("double").alias("line_index"),
        "latitude",
        "longitude",
        F.col("seconds_of_day").cast("double").alias("seconds_of_day"),
        "speed",
        F.col("prediction").alias("prediction_speed"),
        F.col("arrival_time").alias("point_time"),
    )


def _tag(value: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"\\", r"\\\\"), ",", r"\\,"), " ", r"\\ ")
    return F.regexp_replace(escaped, "=", r"\\=")


def line_protocol(points: DataFrame) -> DataFrame:
    """Render points as time-series line protocol: measurement,tags fields nanosecond-time."""
    tags = F.concat_ws(
        ",",
        F.concat(F.lit("measure="), _tag(F.col("measure"))),
        F.when(F.col("bus_id").isNotNull(), F.concat(F.lit("bus_id="), _tag(F.col("bus_id")))),
        F.when(F.col("bus_line").isNotNull(), F.concat(F.lit("bus_line="), _tag(F.col("bus_line")))),
    )
    fields = F.concat_ws(
        ",",
        *[
            F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
            for c in ("bus_index", "line_index", "latitude", "longitude", "seconds_of_day", "speed", "prediction_speed")
        ],
    )
    nanos = (F.unix_micros(F.col("point_time")) * 1000).cast("string")
    return points.select(F.concat_ws(" ", F.concat_ws(",", F.col("measurement"), tags), fields, nanos).alias("value"))


def scoring_query(model: IndexedModel, messages: DataFrame, sink_path: str, checkpoint: str,
                  trigger: dict | None = None):
    """Append one scored row per usable message, keyed by offset."""
    scored = score_messages(model, messages).select(*SCORED_COLUMNS)
    sink = BatchFolderSink(sink_path, scored.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)

    return start_foreach_batch(scored, "append", handle, checkpoint, trigger), sink


def points_query(model: IndexedModel, messages: DataFrame, points_path: str, text_path: str, checkpoint: str,
                 trigger: dict | None = None):
    """Write time-series points per batch: a table of points and their line-protocol text."""
    points = prediction_points(score_messages(model, messages))
    sink = BatchFolderSink(points_path, points.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        text_folder = f"{text_path.rstrip('/')}/batch_id={int(batch_id)}"
        text_done = bool(complete_attempts(spark, text_folder))
        if text_done and sink.landed(spark, batch_id):
            return
        batch.persist()
        try:
            if not text_done:
                line_protocol(batch).write.text(new_attempt(text_folder))
            sink.write(batch, batch_id)
        finally:
            batch.unpersist()

    return start_foreach_batch(points, "append", handle, checkpoint, trigger), sink
