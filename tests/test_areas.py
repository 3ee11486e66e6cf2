"""Named areas: the join finds every ping inside every area, however large or many they are."""

from __future__ import annotations

import os

import numpy as np
import pytest

from fleetlens.operators.areas import area_speed_stats, invalid_areas, pings_in_areas
from fleetlens.operators.cleaning import clean_pings
from fleetlens.plans.pings import typed_pings
from fleetlens.sources.tables import read_areas

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("count", [0, 1, 64, 65, 10_000])
def test_join_equals_plain_comparison(spark, count):
    random = np.random.default_rng(count)
    lon, lat = random.uniform(-43.8, -43.0, 300), random.uniform(-23.1, -22.7, 300)
    lon[:3], lat[:3] = [-43.25, 179.0, 1e12], [-22.75, -89.0, 5.0]
    west, south = random.uniform(-43.8, -43.0, count), random.uniform(-23.1, -22.7, count)
    size = 10 ** random.uniform(-5, 0, (2, count))
    boxes = np.stack([west, west + size[0], south, south + size[1]], axis=1)
    special = [
        (-np.inf, np.inf, -np.inf, np.inf), (-43.5, np.inf, -23.0, -22.8), (-180.0, 180.0, -90.0, 90.0),
        (-60.0, -20.0, -40.0, 0.0), (-43.25, -43.24, -22.8, -22.7),  # the first ping lies on this one's edge
    ]
    boxes = np.concatenate([boxes, special[:count]]) if count else boxes
    pings = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(lon, lat))] + [(-1, None, 1.0), (-2, float("nan"), 1.0)],
                                  "ping int, longitude double, latitude double")
    areas = spark.createDataFrame([(i, f"area {i}", *map(float, b)) for i, b in enumerate(boxes)],
                                  "area_id int, area_name string, min_lon double, max_lon double, min_lat double, max_lat double")
    found = sorted((r.ping, r.area_id) for r in pings_in_areas(pings, areas).collect())
    inside = (lon[:, None] > boxes[:, 0]) & (lon[:, None] < boxes[:, 1]) & (lat[:, None] > boxes[:, 2]) & (lat[:, None] < boxes[:, 3])
    assert found == [tuple(map(int, pair)) for pair in np.argwhere(inside)]


def test_invalid_areas_are_reported_not_counted(spark):
    areas = read_areas(spark, FOLDER)
    bad = {r.area_id for r in invalid_areas(areas).collect()}
    stats = {r.area_id for r in area_speed_stats(clean_pings(typed_pings(spark, FOLDER)), areas).collect()}
    assert bad and not (bad & stats)
    assert len(stats) + len(bad) == areas.count()
