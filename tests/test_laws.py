"""Laws that tie jobs together, checked on the table copy with nulls and repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.operators import stats
from fleetlens.plans import models, pings

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_slow_stopped_fast_hold_every_clean_ping_once(spark):
    clean = pings.clean_pings(spark, FOLDER)
    for x in (0.0, 10.0, 50.0):
        parts = (stats.slower_than(clean, x).count() + stats.at_speed(clean, x).count()
                 + stats.faster_than(clean, x).count())
        assert parts == clean.count()


def test_counts_add_up(spark):
    clean = pings.clean_pings(spark, FOLDER)
    positioned = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    assert pings.grid_cells(spark, FOLDER).agg(F.sum("freq")).first()[0] == positioned
    assert pings.daily_speed_stats(spark, FOLDER).agg(F.sum("pings")).first()[0] == clean.where(
        F.col("event_time").isNotNull()
    ).count()
    labels = pings.congestion_labels(spark, FOLDER)
    shares = models.congestion_share_by_line(spark, FOLDER)
    assert shares.agg(F.sum("congested")).first()[0] == labels.where(F.col("congestion") == 1).count()
    assert shares.where((F.col("share") < 0) | (F.col("share") > 1)).count() == 0


def test_area_one_equals_the_area_report_statistics(spark):
    from fleetlens.operators.cleaning import clean_pings
    from fleetlens.operators.scope import STANDARD_BOX
    from fleetlens.plans import reports

    area = {r.area_id: r for r in pings.area_speed_stats(spark, FOLDER).collect()}[1]
    report = reports.area_report(clean_pings(pings.typed_pings(spark, FOLDER)), STANDARD_BOX)
    stats_row = report.where(F.col("section") == "stats").first()
    for c in ("mean_speed", "variance_speed", "stddev_speed", "min_speed", "max_speed"):
        assert abs(getattr(area, c) - getattr(stats_row, c)) <= 1e-9 * max(1.0, abs(getattr(area, c)))
