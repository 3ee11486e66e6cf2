"""Lasting archives, boards and monitors: any stops, restarts and batch sizes give the rows of one run."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import topics, trips
from fleetlens.operators.neighbours import with_previous
from fleetlens.plans import routes, streams
from fleetlens.sources.messages import message_rejects
from fleetlens.streaming.archive import TopicArchive
from fleetlens.streaming.positions import fleet_positions_query, read_board
from fleetlens.streaming.sinks import BatchFolderSink
from fleetlens.streaming.sources import message_file_stream
from tests.conftest import close_rows, data_dir, duck_connection

FOLDER = data_dir("sf0.001")
PARTS = 4


@pytest.fixture(scope="module")
def topic(spark):
    return spark.read.parquet(os.path.join(FOLDER, "route_messages.parquet"))


def publish(table, folder: str, part: int) -> None:
    """One more file of records; a partition's records are spread over all files."""
    table.where(F.pmod(F.col("msg_offset") * 7, F.lit(PARTS)) == part).coalesce(1).write.parquet(f"{folder}/part-{part}")


def stream(spark, folder):
    return message_file_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("cut", ["reports", "quarantine", "positions"])
def test_archive_survives_a_stop_before_any_write(spark, topic, tmp_dir, monkeypatch, cut):
    source = f"{tmp_dir}/source"
    publish(topic, source, 0)
    publish(topic, source, 1)
    write = BatchFolderSink.write

    def fails(sink, df, batch_id):
        if sink.path.endswith(cut) and batch_id == 1:
            raise RuntimeError("stopped here by the test")
        return write(sink, df, batch_id)

    archive = TopicArchive(spark, f"{tmp_dir}/archive")
    with monkeypatch.context() as patched:
        patched.setattr(BatchFolderSink, "write", fails)
        with pytest.raises(Exception, match="stopped here"):
            archive.start(stream(spark, source)).awaitTermination()
    publish(topic, source, 2)
    publish(topic, source, 3)
    found = streams.stream_topic_archive(spark, FOLDER, stream(spark, source), f"{tmp_dir}/archive")
    expected = duck_connection(FOLDER).sql(streams.STREAM_TOPIC_ARCHIVE_SQL).fetchall()
    assert close_rows(found.collect(), expected)
    assert rows(archive.rejected().drop("msg_partition")) == rows(message_rejects(topic))
    assert rows(archive.reached()) == rows(topic.groupBy("msg_partition").agg(F.max("msg_offset") + 1))

    before = sorted(found.inputFiles())
    again = streams.stream_topic_archive(spark, FOLDER, stream(spark, source), f"{tmp_dir}/archive")
    assert sorted(again.inputFiles()) == before
    day = again.where("event_date = DATE'2025-03-17'")
    assert "event_date" in day._jdf.queryExecution().executedPlan().toString().split("PartitionFilters:")[1].split("]")[0]
    assert close_rows(day.collect(), [r for r in expected if str(r[-1]) == "2025-03-17"])


def test_copies_are_found_in_later_runs(spark, topic, tmp_dir):
    """The same records again under new offsets add nothing; the same body at another time is another report."""
    folder = f"{tmp_dir}/archive"
    part = topic.limit(200)
    publish(part, f"{tmp_dir}/a", 0)
    first = streams.stream_topic_archive(spark, FOLDER, stream(spark, f"{tmp_dir}/a"), folder).count()
    again = part.withColumn("msg_offset", F.col("msg_offset") + PARTS * 10**9)
    again.where(F.pmod(F.col("msg_offset") * 7, F.lit(PARTS)) == 0).write.parquet(f"{tmp_dir}/a/copies")
    assert streams.stream_topic_archive(spark, FOLDER, stream(spark, f"{tmp_dir}/a"), folder).count() == first
    later = again.withColumn("arrival_time", F.col("arrival_time") + F.expr("INTERVAL 1 DAY"))
    later.where(F.pmod(F.col("msg_offset") * 7, F.lit(PARTS)) == 0).write.parquet(f"{tmp_dir}/a/later")
    assert streams.stream_topic_archive(spark, FOLDER, stream(spark, f"{tmp_dir}/a"), folder).count() == 2 * first


def test_board_keeps_newer_positions(spark, topic, tmp_dir):
    """Newest records first, older ones in later batches, with compactions in between."""
    source = f"{tmp_dir}/source"
    bounds = [r[0] for r in topic.select("arrival_time").orderBy(F.desc("arrival_time")).collect()][:: topic.count() // 4 + 1] + [None]
    for i, (high, low) in enumerate(zip(bounds, bounds[1:])):
        part = topic.where(F.col("arrival_time") <= high) if low is None else topic.where((F.col("arrival_time") <= high) & (F.col("arrival_time") > low))
        part.coalesce(1).write.parquet(f"{source}/part-{i}")
        query, sink = fleet_positions_query(stream(spark, source), f"{tmp_dir}/board", f"{tmp_dir}/checkpoint", compact_every=2)
        query.awaitTermination()
    assert sink.latest_compaction(spark) == 2
    assert close_rows(read_board(sink, spark).collect(), duck_connection(FOLDER).sql(streams.STREAM_FLEET_POSITIONS_SQL).fetchall())


@pytest.mark.parametrize("job,sql", [
    (streams.stream_line_window_stats, streams.STREAM_LINE_WINDOW_STATS_SQL),
])
def test_jobs_go_on_in_their_folder(spark, tmp_dir, job, sql):
    table = spark.read.parquet(os.path.join(FOLDER, "ping_messages.parquet"))
    half = table.approxQuantile("msg_offset", [0.5], 0.0)[0]
    table.where(F.col("msg_offset") <= half).coalesce(1).write.parquet(f"{tmp_dir}/source/first")
    stopped = job(spark, FOLDER, stream(spark, f"{tmp_dir}/source"), f"{tmp_dir}/job", {"availableNow": True}).count()
    table.where(F.col("msg_offset") > half).coalesce(1).write.parquet(f"{tmp_dir}/source/second")
    found = job(spark, FOLDER, stream(spark, f"{tmp_dir}/source"), f"{tmp_dir}/job").collect()
    assert 0 < stopped < len(found)
    assert close_rows(found, duck_connection(FOLDER).sql(sql).fetchall())


def test_previous_rows_in_any_ranges(spark, topic):
    expected = rows(routes.topic_offset_gaps(spark, FOLDER))
    for size in (1, 7, 500):
        assert rows(topics.offset_gaps(topic.repartition(5), size)) == expected
    made = spark.createDataFrame([(None, 1), (None, 5), ("a", 5), ("a", 5), ("a", 12), ("a", 40)], "k string, v long")
    found = with_previous(made, ["k"], F.floor(F.col("v") / 10), ["v"], ["v"]).select("k", "v", "previous.v")
    assert rows(found) == Counter([(None, 1, None), (None, 5, 1), ("a", 5, None), ("a", 5, 5), ("a", 12, 5), ("a", 40, 12)])


def test_great_circle(spark):
    places = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (-22.9, -43.2, -22.9, -43.2), (0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    found = [r[0] for r in places.select(trips.great_circle_km(*map(F.col, "abcd"))).collect()]
    assert found == pytest.approx([20015.0868, 0.0, 111.1949], abs=1e-3)


def test_hourly_errors(spark):
    scored = streams.stream_speed_scoring(spark, FOLDER)
    found = streams.speed_model_monitor(spark, FOLDER).collect()
    assert sum(r.rows for r in found) == scored.count() > 0
    assert all(r.rmse >= r.mae - 1e-9 >= abs(r.bias) - 2e-9 for r in found)
    assert len({r.hour_start for r in found}) == len(found) and all(r.baseline_rmse > 0 for r in found)
