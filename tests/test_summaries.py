"""Stored and streamed summaries against plain statistics of the same pings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from fleetlens.operators.cleaning import clean_pings
from fleetlens.operators.rollup import SpeedRollup
from fleetlens.operators.scope import Period, within_period
from fleetlens.operators.stats import line_mean_speed, speed_stats
from fleetlens.plans import logs, streams
from fleetlens.sources.messages import decode_messages, typed_messages
from tests.conftest import close_rows, data_dir

FOLDER = data_dir("sf0.001")


@pytest.fixture(scope="module")
def lines(spark):
    return logs.log_lines(spark, FOLDER)


def test_rollup_grows_file_by_file(spark, lines, tmp_dir):
    rollup = SpeedRollup(spark, tmp_dir)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    unusable = spark.createDataFrame([("2025-03-07.txt", "no ping")], lines.schema)
    assert rollup.add(lines.where(F.col("file_name") == files[3])) == 1
    assert rollup.add(lines.where(F.col("file_name") <= files[3]).unionAll(unusable)) == 4
    assert rollup.add(lines.unionAll(unusable)) == len(files) - 4
    assert rollup.add(lines.unionAll(unusable)) == 0
    assert close_rows(rollup.read().collect(), logs.log_speed_rollup(spark, FOLDER).collect(), rel=1e-9, abs_tol=1e-6)


def test_rollup_is_made_by_many_tasks(spark, lines, tmp_dir):
    """The summaries don't all pass through one task."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rollup = SpeedRollup(spark, tmp_dir)
        rollup.add(lines)
        written = spark.read.parquet(f"{tmp_dir}/added=*/attempt=*").select(F.input_file_name().alias("part"), "bus_line")
        rows = [r["count"] for r in written.groupBy("part").count().collect()]
        assert len(rows) > 4 and max(rows) < sum(rows) / 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("start,end", [
    ("2025-03-01 10:30:00", "2025-03-05 18:00:00"), ("2025-03-02 08:00:00", "2025-03-02 09:00:00"),
    ("2025-03-02 00:00:00", "2025-03-04 00:00:00"), ("2020-01-01 00:00:00", "2020-01-02 00:00:00"),
])
def test_rollup_answers_any_period(spark, lines, tmp_dir, start, end):
    rollup, pings, period = SpeedRollup(spark, tmp_dir), logs.typed_log_pings(spark, FOLDER), Period(start, end)
    rollup.add(lines)
    scope = within_period(clean_pings(pings), period)
    assert close_rows(rollup.speed_stats(period, pings).collect(), speed_stats(scope).collect(), abs_tol=1e-6)
    assert close_rows(rollup.line_means(period, pings).collect(), line_mean_speed(scope).collect())
