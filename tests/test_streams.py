"""Streams equal batch: any batch sizes, stops and restarts, and replayed batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import windows
from fleetlens.schema import MESSAGE_SCHEMA
from fleetlens.sources import messages as msg
from fleetlens.streaming import monitors
from fleetlens.streaming.sinks import BatchFolderSink
from fleetlens.streaming.sources import message_file_stream
from fleetlens.streaming.validation import validation_query
from tests.conftest import close_rows, data_dir

FOLDER = data_dir("sf0.001")
PARTS = 4


@pytest.fixture(scope="module")
def table(spark):
    return spark.read.parquet(os.path.join(FOLDER, "ping_messages.parquet"))


def write_parts(table, folder: str, parts: range) -> None:
    """Lay records out as message files by offset range (file k holds range k)."""
    bounds = table.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    low, high = bounds[0], bounds[1] + 1
    step = (high - low + PARTS - 1) // PARTS
    for k in parts:
        part = table.where((F.col("msg_offset") >= low + k * step) & (F.col("msg_offset") < low + (k + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/part-{k}")


def stream(spark, folder):
    return message_file_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def typed(df):
    return msg.typed_messages(msg.decode_messages(df))


def test_area_stats_over_batches_and_restart_equals_batch(spark, table, tmp_dir):
    src = f"{tmp_dir}/source"
    write_parts(table, src, range(0, 2))
    query, sink = monitors.area_stats_query(typed(stream(spark, src)), f"{tmp_dir}/sink", f"{tmp_dir}/ck")
    query.awaitTermination()
    first_batches = len(query.recentProgress)
    write_parts(table, src, range(2, PARTS))
    query, sink = monitors.area_stats_query(typed(stream(spark, src)), f"{tmp_dir}/sink", f"{tmp_dir}/ck")
    query.awaitTermination()
    assert first_batches >= 2
    got = sink.read_latest_per_key(spark, monitors.AREA_WINDOW_KEYS).collect()
    expected = windows.window_speed_stats(typed(table)).collect()
    assert close_rows(got, expected)


def test_top_cells_snapshot_equals_batch_ranking(spark, table, tmp_dir):
    src = f"{tmp_dir}/source"
    write_parts(table, src, range(PARTS))
    query, sink = monitors.top_cells_query(typed(stream(spark, src)), f"{tmp_dir}/sink", f"{tmp_dir}/ck")
    query.awaitTermination()
    got = sink.read_latest_batch(spark).collect()
    expected = windows.window_top_cells(windows.window_cell_counts(typed(table))).collect()
    assert close_rows(got, expected)


def test_closed_line_windows_are_emitted_once(spark, table, tmp_dir):
    src = f"{tmp_dir}/source"
    write_parts(table, src, range(PARTS))
    query, sink = monitors.line_stats_query(stream(spark, src), f"{tmp_dir}/sink", f"{tmp_dir}/ck")
    query.awaitTermination()
    got = sink.read_all(spark)
    assert got.groupBy("window_start", "bus_line").count().where("count > 1").count() == 0
    latest = table.agg(F.max("arrival_time")).first()[0]
    closed = windows.line_window_stats(msg.decode_strict(table)).where(
        F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 30 MINUTES")
    )
    assert close_rows(got.collect(), closed.collect())


def test_validation_splits_every_record_once(spark, table, tmp_dir):
    src = f"{tmp_dir}/source"
    write_parts(table, src, range(PARTS))
    query, valid, quarantine = validation_query(
        stream(spark, src), f"{tmp_dir}/valid", f"{tmp_dir}/quarantine", f"{tmp_dir}/ck"
    )
    query.awaitTermination()
    good = valid.read_all(spark).select("msg_offset")
    bad = quarantine.read_all(spark).select("msg_offset")
    assert good.count() + bad.count() == table.count()
    assert good.intersect(bad).count() == 0


def test_replayed_batch_leaves_sink_unchanged(spark, tmp_dir):
    schema = "k int, v double"
    sink = BatchFolderSink(f"{tmp_dir}/sink", spark.createDataFrame([], schema).schema)
    first = spark.createDataFrame([(1, 1.0), (2, 2.0)], schema)
    assert sink.write(first, 0)
    assert not sink.write(first, 0)
    sink.write(spark.createDataFrame([(1, 5.0)], schema), 1)
    latest = {r.k: r.v for r in sink.read_latest_per_key(spark, ["k"]).collect()}
    assert latest == {1: 5.0, 2: 2.0}
    assert sink.read_all(spark).count() == 3


def test_message_stream_reads_single_file_table(spark, table):
    src = os.path.join(FOLDER, "ping_messages.parquet")
    df = message_file_stream(spark, src)
    assert df.isStreaming and df.schema == MESSAGE_SCHEMA


def test_compaction_keeps_latest_rows_per_key(spark, tmp_dir):
    schema = "k int, v double"
    sink = BatchFolderSink(f"{tmp_dir}/sink", spark.createDataFrame([], schema).schema)
    for batch_id in range(6):
        sink.write(spark.createDataFrame([(batch_id % 3, float(batch_id)), (9, -1.0)], schema), batch_id)
        if batch_id == 3:
            assert sink.compact(spark, ["k"], 3)
            assert not sink.compact(spark, ["k"], 3)
    assert sink.latest_compaction(spark) == 3
    latest = {r.k: r.v for r in sink.read_latest_per_key(spark, ["k"]).collect()}
    assert latest == {0: 3.0, 1: 4.0, 2: 5.0, 9: -1.0}
    through = {r.k: r.v for r in sink.read_latest_per_key(spark, ["k"], through=2).collect()}
    assert through == {0: 0.0, 1: 1.0, 2: 2.0, 9: -1.0}
    assert {r.v for r in sink.read_latest_batch(spark).collect()} == {5.0, -1.0}


def test_area_stats_with_frequent_compaction_equals_batch(spark, table, tmp_dir):
    src = f"{tmp_dir}/source"
    write_parts(table, src, range(PARTS))
    stats = windows.window_speed_stats(typed(stream(spark, src)))
    sink = BatchFolderSink(f"{tmp_dir}/sink", stats.schema)
    query = monitors.start_foreach_batch(
        stats, "update", monitors.upsert_handler(sink, monitors.AREA_WINDOW_KEYS, compact_every=2),
        f"{tmp_dir}/ck", None,
    )
    query.awaitTermination()
    assert sink.latest_compaction(spark) is not None
    got = sink.read_latest_per_key(spark, monitors.AREA_WINDOW_KEYS).collect()
    assert close_rows(got, windows.window_speed_stats(typed(table)).collect())


def test_rejected_records_still_close_windows(spark, tmp_dir):
    import datetime as dt

    # Made-up feed: one valid report in the area, then 31 minutes later only a broken body.
    good = (
        '{"date":"03-15-2025","time":"00:00:00","busID":"B1","busLine":"301","latitude":"-22.89",'
        '"longitude":"-43.25","speed":"12.5","ts":1741996800}'
    )
    start = dt.datetime(2025, 3, 15, 0, 0, 1)
    rows = [
        (0, 0, "bus-positions", start, 0, None, good.encode()),
        (1, 0, "bus-positions", start + dt.timedelta(minutes=31), 0, None, b'{"date":"03-15'),
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/source/part-0")
    query, sink = monitors.line_stats_query(stream(spark, f"{tmp_dir}/source"), f"{tmp_dir}/sink", f"{tmp_dir}/ck")
    query.awaitTermination()
    got = sink.read_all(spark).collect()
    assert [(r.bus_line, r["count"]) for r in got] == [("301", 1)]


def test_late_record_within_lateness_still_counts(spark, tmp_dir):
    import datetime as dt

    def record(offset, minute, speed):
        # A made-up valid report inside the standard area.
        body = (
            '{"date":"03-15-2025","time":"00:00:00","busID":"B1","busLine":"301","latitude":"-22.89",'
            f'"longitude":"-43.25","speed":"{speed}","ts":1741996800}}'
        )
        at = dt.datetime(2025, 3, 15, 0, 0, 0) + dt.timedelta(minutes=minute, seconds=1)
        return (offset, 0, "bus-positions", at, 0, None, body.encode())

    batches = [[record(0, 20, 10.0)], [record(1, 1, 30.0)], [record(2, 60, 50.0)]]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/source/part-{k}")
    query, sink = monitors.line_stats_query(stream(spark, f"{tmp_dir}/source"), f"{tmp_dir}/sink", f"{tmp_dir}/ck")
    query.awaitTermination()
    got = sorted((r.window_start.minute, r.max_speed) for r in sink.read_all(spark).collect())
    assert got == [(1, 30.0), (20, 10.0)]


def test_area_stats_with_lateness_bound_equal_batch(spark, table, tmp_dir):
    src = f"{tmp_dir}/source"
    write_parts(table, src, range(PARTS))
    query, sink = monitors.area_stats_query(
        typed(stream(spark, src)), f"{tmp_dir}/sink", f"{tmp_dir}/ck", allowed_lateness="30 minutes"
    )
    query.awaitTermination()
    got = sink.read_latest_per_key(spark, monitors.AREA_WINDOW_KEYS).collect()
    assert close_rows(got, windows.window_speed_stats(typed(table)).collect())


def test_scoring_and_validation_resume_without_loss_or_duplicates(spark, table, tmp_dir):
    from fleetlens.plans import models
    from fleetlens.streaming.scoring import score_messages, scoring_query

    model = models.speed_model(spark, FOLDER)
    src = f"{tmp_dir}/source"
    for parts in (range(0, 2), range(2, PARTS)):
        write_parts(table, src, parts)
        q1, scored = scoring_query(model, stream(spark, src), f"{tmp_dir}/scored", f"{tmp_dir}/ck1")
        q1.awaitTermination()
        q2, valid, rejected = validation_query(
            stream(spark, src), f"{tmp_dir}/valid", f"{tmp_dir}/rejected", f"{tmp_dir}/ck2"
        )
        q2.awaitTermination()
    got = scored.read_all(spark)
    assert got.count() == got.select("msg_offset").distinct().count()
    assert got.count() == score_messages(model, table).count()
    offsets = valid.read_all(spark).select("msg_offset").unionByName(rejected.read_all(spark).select("msg_offset"))
    assert offsets.count() == offsets.distinct().count() == table.count()


def test_areas_monitor_equals_batch(spark, table, tmp_dir):
    from fleetlens.sources.tables import read_areas

    areas = read_areas(spark, FOLDER)
    src = f"{tmp_dir}/source"
    write_parts(table, src, range(PARTS))
    query, sink = monitors.areas_stats_query(typed(stream(spark, src)), areas, f"{tmp_dir}/sink", f"{tmp_dir}/ck")
    query.awaitTermination()
    expected = monitors.areas_window_stats(typed(table), areas)
    found = sink.read_latest_per_key(spark, monitors.AREAS_WINDOW_KEYS).select(*expected.columns).collect()
    assert found and close_rows(found, expected.collect())


def test_closed_window_rankings_over_batches_equal_batch(spark, table, tmp_dir):
    src = f"{tmp_dir}/source"
    write_parts(table, src, range(PARTS))
    latest = table.agg(F.max("arrival_time")).first()[0]
    closed = F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 30 MINUTES")

    q1, cells = monitors.closed_top_cells_query(stream(spark, src), f"{tmp_dir}/cells", f"{tmp_dir}/ck1")
    q1.awaitTermination()
    expected = windows.window_top_cells_per_window(windows.window_cell_counts(typed(table))).where(closed)
    assert len(q1.recentProgress) >= PARTS
    assert close_rows(cells.read_all(spark).collect(), expected.collect())

    q2, lines = monitors.line_top_cells_query(stream(spark, src), f"{tmp_dir}/lines", f"{tmp_dir}/ck2")
    q2.awaitTermination()
    expected = windows.line_window_top_cells(msg.decode_strict(table)).where(closed)
    assert close_rows(lines.read_all(spark).collect(), expected.collect())
