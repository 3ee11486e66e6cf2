"""Readers on real files, landing once, and properties of the physical plans."""

from __future__ import annotations

import contextlib
import io
import glob
import os

from pyspark.sql import functions as F

from fleetlens.operators import cleaning, stats
from fleetlens.operators.scope import STANDARD_BOX, STANDARD_PERIOD, scoped
from fleetlens.plans import logs, pings
from fleetlens.schema import RAW_COLUMNS, WIRE_FIELDS
from fleetlens.sources.landing import land_once, read_landed
from fleetlens.sources.logs import read_daily_logs, type_log_lines
from fleetlens.sources.pings import read_header_csv, type_pings

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_header_csv_reads_all_text(spark, tmp_dir):
    raw = spark.read.parquet(os.path.join(FOLDER, "ping_records.parquet"))
    wire = raw.select(*[F.col(r).alias(w) for r, w in zip(RAW_COLUMNS, WIRE_FIELDS)])
    (
        wire.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{tmp_dir}/csv")
    )
    typed = type_pings(read_header_csv(spark, f"{tmp_dir}/csv"))
    expected = type_pings(raw)
    assert typed.exceptAll(expected).count() == 0 and expected.exceptAll(typed).count() == 0


def test_daily_text_files_read_in_one_scan(spark, tmp_dir):
    lines = spark.read.parquet(os.path.join(FOLDER, "log_lines.parquet"))
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    for name in names:
        lines.where(F.col("file_name") == name).select("line").coalesce(1).write.text(f"{tmp_dir}/logs/{name}")
    read = read_daily_logs(spark, f"{tmp_dir}/logs/*/*.txt")
    # Text files name their parts, so compare the typed pings, not the file names.
    a = type_log_lines(read).drop("event_date")
    b = type_log_lines(lines).drop("event_date")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_twice_changes_nothing_and_prunes_dates(spark, tmp_dir):
    typed = pings.typed_pings(spark, FOLDER)
    assert land_once(typed, f"{tmp_dir}/landed")
    assert not land_once(typed, f"{tmp_dir}/landed")
    landed = read_landed(spark, f"{tmp_dir}/landed")
    assert landed.count() == typed.count()
    day = landed.where(F.col("event_date") == F.lit("2025-03-03").cast("date"))
    assert day.count() == typed.where(F.to_date("event_time") == F.lit("2025-03-03").cast("date")).count()
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(day)


def test_filters_reach_landed_parquet_scan(spark, tmp_dir):
    typed = pings.typed_pings(spark, FOLDER)
    land_once(typed, f"{tmp_dir}/landed")
    landed = read_landed(spark, f"{tmp_dir}/landed")
    plan = plan_text(stats.line_mean_speed(scoped(cleaning.clean_pings(landed), STANDARD_BOX, STANDARD_PERIOD)))
    assert "PushedFilters: [" in plan and "LessThanOrEqual(speed,120.0)" in plan
    assert "GreaterThan(longitude,-43.26)" in plan
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "ReadSchema: struct<event_time:timestamp,bus_line:string,latitude:double,longitude:double,speed:double>" in plan


def test_results_do_not_depend_on_partitioning(spark):
    typed = pings.typed_pings(spark, FOLDER)
    a = stats.line_speed_stats(cleaning.clean_pings(typed)).collect()
    b = stats.line_speed_stats(cleaning.clean_pings(typed.repartition(13))).collect()
    from tests.conftest import close_rows

    assert close_rows(a, b)


def test_encoded_messages_decode_back_to_the_same_pings(spark):
    from fleetlens.sources import messages as msg

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pings_in = cleaning.clean_pings(pings.typed_pings(spark, folder)).where(F.col("event_time").isNotNull())
    encoded = msg.encode_messages(pings_in)
    records = encoded.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("arrival_time"),
        F.col("msg_value").cast("binary").alias("msg_value"),
    )
    back = msg.typed_messages(msg.decode_messages(records)).select(*pings_in.columns)
    assert back.exceptAll(pings_in).count() == 0 and pings_in.exceptAll(back).count() == 0
    ts = encoded.select(F.get_json_object("msg_value", "$.ts").cast("bigint").alias("ts"), "sent_at")
    assert ts.where(~F.col("ts").eqNullSafe(F.col("sent_at"))).count() == 0


def test_daily_logs_land_rows_without_date_in_null_partition(spark, tmp_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landed = logs.daily_log_ingest(spark, folder, target=f"{tmp_dir}/landed")
    typed = logs.typed_log_pings(spark, folder)
    assert landed.count() == typed.count()
    missing = typed.where(F.col("event_date").isNull()).count()
    assert missing > 0
    assert landed.where(F.col("event_date").isNull()).count() == missing
    assert glob.glob(f"{tmp_dir}/landed/attempt=*/event_date=__HIVE_DEFAULT_PARTITION__")


def test_command_line_runs_a_job_into_parquet(spark, tmp_dir):
    from fleetlens.__main__ import find_job, main

    assert find_job("line_mean_speed") is pings.line_mean_speed and find_job("typed_pings_x") is None
    assert main(["line_mean_speed", FOLDER, "--output", f"{tmp_dir}/out"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/out").count() == pings.line_mean_speed(spark, FOLDER).count()


def test_reports_read_their_input_once(spark):
    for job in (logs.area_report, logs.period_report, logs.clock_report, pings.vehicle_stop_episodes):
        plan = plan_text(job(spark, FOLDER))
        assert "FileScan" not in plan and "Scan ExistingRDD" in plan, job.__name__
