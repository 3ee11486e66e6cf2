"""Checks on the records of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.neighbours import with_previous

#: Offsets that one task sorts together.
STRETCH_OFFSETS = 1_000_000


def offset_gaps(messages: DataFrame, stretch: int = STRETCH_OFFSETS) -> DataFrame:
    """Each run of offsets that no record of its partition has, with the record times on either side."""
    records = messages.select("msg_partition", "msg_offset", "arrival_time")
    number = F.floor(F.col("msg_offset") / F.lit(stretch))
    placed = with_previous(records, ["msg_partition"], number, ["msg_offset", "arrival_time"], ["msg_offset", "arrival_time"])
    return placed.where(F.col("msg_offset") > F.col("previous.msg_offset") + 1).select(
        "msg_partition",
        (F.col("previous.msg_offset") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - F.col("previous.msg_offset") - 1).alias("missing"),
        F.col("previous.arrival_time").alias("time_before"),
        F.col("arrival_time").alias("time_after"),
    )
