"""A live board of the fleet: each vehicle's newest position by its own GPS time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.trips import NEWEST_BY, newest_positions, vehicle_positions
from fleetlens.sources.messages import decode_strict
from fleetlens.streaming.monitors import COMPACT_EVERY, start_foreach_batch, upsert_handler
from fleetlens.streaming.sinks import BatchFolderSink

BOARD_KEYS = ["bus_id"]


def fleet_positions_query(messages: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None,
                          compact_every: int = COMPACT_EVERY) -> tuple[StreamingQuery, BatchFolderSink]:
    """Upsert the newest position of each vehicle that a batch holds; the stream keeps no state."""
    positions = vehicle_positions(decode_strict(messages))
    sink = BatchFolderSink(sink_path, newest_positions(positions).schema)
    upsert = upsert_handler(sink, BOARD_KEYS, compact_every, NEWEST_BY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(newest_positions(batch), batch_id)

    return start_foreach_batch(positions, "append", handle, checkpoint, trigger), sink


def read_board(sink: BatchFolderSink, spark) -> DataFrame:
    """The board as it stands: a late older report never replaces a newer one."""
    return sink.read_latest_per_key(spark, BOARD_KEYS, newest_by=NEWEST_BY)
