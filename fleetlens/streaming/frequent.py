"""The busiest cells of an endless feed, from one summary of fixed size.

A frequent-items sketch counts cells in bounded memory and never errs by more than
a small share of all pings, however they are split, because sketches can be
combined.  Each batch stores the sketch of everything up to it: the one before,
combined with its own.  A repeated batch starts from the same one before, so nothing
counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.cells import positioned, with_cell
from fleetlens.operators.cleaning import clean_pings
from fleetlens.streaming.monitors import start_foreach_batch
from fleetlens.streaming.sinks import BatchFolderSink

#: Cells that the sketch may hold.  Its error is at most a few times the number of pings divided by this.
TRACKED_CELLS = 40_000
#: Cells with this share of all pings are reported.
REPORTED_SHARE = 0.00075


def _summary(pings: DataFrame) -> DataFrame:
    """One row: the number of positioned pings and the sketch of their three-decimal cells."""
    cells = with_cell(positioned(clean_pings(pings))).select(F.concat_ws(" ", "latitude_rounded", "longitude_rounded").alias("cell"))
    return cells.agg(F.count("cell").alias("pings"), F.expr(f"approx_top_k_accumulate(cell, {TRACKED_CELLS})").alias("sketch"))


def frequent_cells_query(typed: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> tuple[StreamingQuery, BatchFolderSink]:
    """Keep the summary of all typed messages so far, one row for each batch."""
    sink = BatchFolderSink(sink_path, _summary(typed.sparkSession.createDataFrame([], typed.schema)).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if sink.landed(batch.sparkSession, batch_id):
            return
        # Two rows at most; combining fails on a partition without any.
        both = sink.read_previous(batch.sparkSession, batch_id).unionByName(_summary(batch)).coalesce(1)
        total = both.agg(F.sum("pings").alias("pings"), F.expr(f"approx_top_k_combine(sketch, {TRACKED_CELLS})").alias("sketch"))
        sink.write(total, batch_id)

    return start_foreach_batch(typed, "append", handle, checkpoint, trigger), sink


def frequent_cells(summary: DataFrame, share: float = REPORTED_SHARE) -> DataFrame:
    """Cells whose estimated count is at least ``share`` of all pings."""
    most = int(1 / share) + 1  # no more cells can have that share
    found = summary.select("pings", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})")))
    place = F.split("item", " ")
    return found.where(F.col("count") >= share * F.col("pings")).select(
        place[0].cast("double").alias("latitude_rounded"), place[1].cast("double").alias("longitude_rounded"), F.col("count").alias("freq_estimate")
    )
