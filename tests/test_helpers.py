"""Small helpers: frame unions, random split, cluster settings, empty reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.config import recommended_settings
from fleetlens.ml.features import random_split
from fleetlens.plans import reports
from fleetlens.plans.logs import typed_log_pings
from fleetlens.sources.logs import union_days

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_union_days_keeps_duplicates(spark):
    day = spark.createDataFrame([("2025-03-01.txt", "a"), ("2025-03-01.txt", "a")], "file_name string, line string")
    assert union_days(day, day).count() == 4


def test_random_split_covers_every_row_once(spark):
    rows = spark.range(1000)
    train, test = random_split(rows)
    assert train.count() + test.count() == 1000
    assert train.intersect(test).count() == 0


def test_recommended_settings_size_partitions():
    settings = recommended_settings(10 * 1024**3, 16)
    assert settings["spark.sql.shuffle.partitions"] == "40"
    assert recommended_settings(1, 16)["spark.sql.shuffle.partitions"] == "32"
    assert settings["spark.sql.session.timeZone"] == "UTC"


def test_clock_report_on_no_rows_is_one_row_of_nulls(spark):
    empty = typed_log_pings(spark, FOLDER).where(F.lit(False))
    rows = reports.clock_report(empty).collect()
    assert [r.section for r in rows] == ["stats"] and rows[0].mean_speed is None


def test_clock_report_with_times_leaving_no_period(spark):
    pings = typed_log_pings(spark, FOLDER)
    first = reports.data_dates(pings)[0]
    one_day = pings.where(F.to_date("event_time") == F.lit(first))
    rows = reports.clock_report(one_day, t1="18:00:00", t2="06:00:00").collect()
    assert [r.section for r in rows] == ["stats"] and rows[0].max_speed is None


def test_dense_index_equals_row_number_for_any_partitioning(spark):
    import random

    from pyspark.sql import Window

    from fleetlens.operators.ranking import dense_index

    rng = random.Random(5)
    # Made-up categories with repeated frequencies, so ties are broken by value.
    rows = {(rng.choice("abc"), f"v{rng.randint(0, 3000)}"): rng.randint(1, 30) for _ in range(6000)}
    df = spark.createDataFrame([(f, v, n) for (f, v), n in rows.items()], "feature string, value string, frequency int")
    order = [F.col("frequency").desc(), F.col("value").asc()]
    w = Window.partitionBy("feature").orderBy(*order)
    expected = sorted(
        tuple(r) for r in df.select("feature", "value", (F.row_number().over(w) - 1).cast("double")).collect()
    )
    for parts in (1, 7, 23):
        got = dense_index(df.repartition(parts), "feature", order).select("feature", "value", "idx").collect()
        assert sorted(tuple(r) for r in got) == expected
