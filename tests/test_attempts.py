"""What an interrupted write leaves behind counts for nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetlens.config import LASTING_DIR, run_folder
from fleetlens.operators.scope import Period
from fleetlens.operators.stats import speed_stats
from fleetlens.schema import PING_SCHEMA
from fleetlens.sources.attempts import complete_attempts, new_attempt
from fleetlens.sources.landing import land_once, read_landed, with_event_date
from fleetlens.streaming.sinks import BatchFolderSink


def test_half_written_batch_is_written_anew(spark, tmp_dir):
    rows = spark.range(100).repartition(4)
    sink = BatchFolderSink(f"{tmp_dir}/sink", rows.schema)
    half = new_attempt(sink.batch_path(0))
    rows.where("id < 25").write.parquet(half)
    os.rename(f"{half}/_SUCCESS", f"{half}/_cut")  # as if the driver had died before the end
    assert not sink.landed(spark, 0)
    assert sink.write(rows, 0) and not sink.write(rows, 0)
    assert sorted(r.id for r in sink.read_all(spark).collect()) == list(range(100))
    assert len(complete_attempts(spark, f"{tmp_dir}/sink/batch_id=*")) == 1


def test_means_of_very_large_and_small_values(spark):
    mean = lambda *x: speed_stats(spark.createDataFrame([(v,) for v in x], "speed double")).first().mean_speed
    assert mean(10.0, 20.0, -1e33) == pytest.approx(-1e33 / 3)
    assert mean(4e-7, 4e-7) == pytest.approx(4e-7)


def test_period_bounds():
    zone = dt.timezone(dt.timedelta(hours=-3))
    assert Period("2025-03-02", "2025-03-02")
    assert Period(dt.datetime(2025, 3, 2, 12, tzinfo=zone), "2025-03-02 15:00:00")
    with pytest.raises(ValueError):
        Period(dt.datetime(2025, 3, 2, 12, tzinfo=zone), "2025-03-02 14:59:59")


def test_tables_written_elsewhere_are_left_alone(spark, tmp_dir):
    pings = spark.createDataFrame([(None, "b", "l", 1.0, 2.0, 3.0)], PING_SCHEMA)
    with_event_date(pings).write.partitionBy("event_date").parquet(f"{tmp_dir}/there")
    assert not land_once(pings.unionAll(pings), f"{tmp_dir}/there")
    assert read_landed(spark, f"{tmp_dir}/there").count() == 1


def test_lasting_folder(spark, tmp_dir):
    assert not run_folder(spark, "job").startswith(tmp_dir)
    spark.conf.set(LASTING_DIR, tmp_dir)
    try:
        assert run_folder(spark, "job").startswith(f"{tmp_dir}/fleetlens/job/")
    finally:
        spark.conf.unset(LASTING_DIR)
