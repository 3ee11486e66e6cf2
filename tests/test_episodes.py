"""Stop episodes against a plain scan of each vehicle's reports."""

from __future__ import annotations

import datetime as dt
import os

from fleetlens.operators.episodes import stop_episodes
from fleetlens.plans.pings import clean_pings
from fleetlens.schema import PING_SCHEMA

GAP = 600


def brute_force(rows, gap=GAP):
    seconds = {}
    for r in rows:
        if r.bus_id is None or r.event_time is None or r.speed is None:
            continue
        key = (r.bus_id, r.event_time)
        n, stopped, lat, lon = seconds.get(key, (0, True, None, None))
        lat = r.latitude if lat is None or (r.latitude is not None and r.latitude < lat) else lat
        lon = r.longitude if lon is None or (r.longitude is not None and r.longitude < lon) else lon
        seconds[key] = (n + 1, stopped and r.speed == 0, lat, lon)
    out = []
    by_bus = {}
    for (bus, t), v in seconds.items():
        by_bus.setdefault(bus, []).append((t, v))
    for bus, items in by_bus.items():
        items.sort()
        cur, prev_t, prev_stopped = None, None, False
        for t, (n, stopped, lat, lon) in items:
            if stopped:
                if cur is not None and prev_stopped and (t - prev_t).total_seconds() <= gap:
                    cur[2] = t
                    cur[3] += n
                else:
                    if cur is not None:
                        out.append(tuple(cur))
                    cur = [bus, t, t, n, lat, lon]
            elif cur is not None:
                out.append(tuple(cur))
                cur = None
            prev_t, prev_stopped = t, stopped
        if cur is not None:
            out.append(tuple(cur))
    return sorted((b, s, e, int((e - s).total_seconds()), n) for b, s, e, n, _, _ in out)


def got_rows(df):
    return sorted(
        (r.bus_id, r.start_time, r.end_time, r.duration_seconds, r.reports) for r in df.collect()
    )


def test_episodes_match_plain_scan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pings = clean_pings(spark, folder)
    assert got_rows(stop_episodes(pings)) == brute_force(pings.collect())


def test_stop_across_midnight_is_one_episode(spark):
    # Made-up reports of one vehicle: stopped from 23:55 to 00:05, then moving; a copy at 23:57.
    base = dt.datetime(2025, 3, 1, 23, 50)
    rows = [
        (base, "B1", "1", -22.9, -43.2, 20.0),
        (base + dt.timedelta(minutes=5), "B1", "1", -22.9, -43.2, 0.0),
        (base + dt.timedelta(minutes=7), "B1", "1", -22.9, -43.2, 0.0),
        (base + dt.timedelta(minutes=7), "B1", "1", -22.9, -43.2, 0.0),
        (base + dt.timedelta(minutes=12), "B1", "1", -22.9, -43.2, 0.0),
        (base + dt.timedelta(minutes=15), "B1", "1", -22.9, -43.2, 0.0),
        (base + dt.timedelta(minutes=16), "B1", "1", -22.9, -43.2, 30.0),
        (base + dt.timedelta(minutes=40), "B1", "1", -22.9, -43.2, 0.0),
    ]
    df = spark.createDataFrame(rows, PING_SCHEMA)
    got = got_rows(stop_episodes(df))
    assert got == brute_force(df.collect())
    assert got[0][1] == base + dt.timedelta(minutes=5) and got[0][2] == base + dt.timedelta(minutes=15)
    assert got[0][4] == 5 and len(got) == 2


def test_report_gaps_cross_days_without_reports(spark):
    from fleetlens.operators.episodes import report_gaps

    # Made-up reports of one vehicle: a 30-minute silence, then three days without reports.
    t0 = dt.datetime(2025, 3, 1, 8, 0, 0)
    times = [t0, t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=35), t0 + dt.timedelta(days=3, hours=1)]
    rows = [(t, "B1", "1", -22.9, -43.2, 10.0) for t in times] + [(times[1], "B1", "1", -22.9, -43.2, 10.0)]
    got = sorted((r.gap_start, r.gap_end, r.gap_seconds) for r in report_gaps(spark.createDataFrame(rows, PING_SCHEMA)).collect())
    assert got == [
        (times[1], times[2], 1800),
        (times[2], times[3], int((times[3] - times[2]).total_seconds())),
    ]
