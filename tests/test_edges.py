"""Hand-written rows for every boundary of typing, cleaning, scoping and ranking.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fleetlens.functions.timekeys import congestion_flag
from fleetlens.operators import cleaning, stats, windows
from fleetlens.operators.profile import approx_distinct_counts
from fleetlens.operators.scope import STANDARD_BOX, Box, Period, day_period, scoped
from fleetlens.plans import reports
from fleetlens.schema import RAW_COLUMNS
from fleetlens.sources import messages as msg
from fleetlens.sources.logs import type_log_lines
from fleetlens.sources.pings import type_pings

RAW = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


def ping(date="03-01-2025", time="08:00:00", bus="B1", line="301", lat="-22.89", lon="-43.25", speed="10.0"):
    return (date, time, bus, line, lat, lon, speed)


def test_typing_keeps_identifiers_and_nulls_bad_text(spark):
    rows = [
        ping(line=" 0"),
        ping(line="0 "),
        ping(line=""),
        ping(speed="NaN"),
        ping(speed="abc"),
        ping(speed="n/a"),
        ping(speed=""),
        ping(speed="inf"),
        ping(date="02-30-2025"),
        ping(time="25:61:00"),
        ping(date="2025-03-04"),
    ]
    typed = type_pings(raw_rows(spark, rows)).collect()
    assert [r.bus_line for r in typed[:3]] == [" 0", "0 ", None]
    assert typed[3].speed != typed[3].speed  # NaN stays NaN
    assert [r.speed for r in typed[4:8]] == [None, None, None, None]
    assert [r.event_time for r in typed[8:]] == [None, None, None]
    assert typed[0].event_time == dt.datetime(2025, 3, 1, 8, 0, 0)


def test_speed_cleaning_boundaries(spark):
    speeds = ["120", "-1", "120.01", "abc", "NaN", ""]
    kept = cleaning.clean_pings(type_pings(raw_rows(spark, [ping(speed=s) for s in speeds])))
    assert sorted(r.speed for r in kept.collect()) == [-1.0, 120.0]


def test_region_is_inclusive_and_box_is_strict(spark):
    rows = [ping(lat="-18", lon="-38"), ping(lat="-28", lon="-48"), ping(lat="0.0"), ping(lat="22.9")]
    typed = type_pings(raw_rows(spark, rows))
    assert cleaning.region_pings(typed).count() == 2
    edge = [ping(lat="-22.9", lon="-43.25"), ping(lat="-22.89", lon="-43.24"), ping(lat="-22.89", lon="-43.25")]
    assert scoped(type_pings(raw_rows(spark, edge)), box=STANDARD_BOX).count() == 1


def test_period_is_strict_and_days_exclude_second_day(spark):
    rows = [
        ping(date="03-02-2025", time="00:00:00"),
        ping(date="03-02-2025", time="00:00:01"),
        ping(date="03-05-2025", time="12:00:00"),
        ping(date="03-04-2025", time="23:59:59"),
    ]
    typed = type_pings(raw_rows(spark, rows))
    kept = scoped(typed, period=day_period("2025-03-02", "2025-03-05")).collect()
    assert sorted(r.event_time.day for r in kept) == [2, 4]
    bound = Period("2025-03-02 00:00:01", "2025-03-04 23:59:59")
    assert scoped(typed, period=bound).count() == 0


def test_partial_and_inverted_scopes_are_rejected():
    with pytest.raises(ValueError):
        Box(-43.24, -43.26, -22.9, -22.875)
    with pytest.raises(ValueError):
        Box(None, -43.24, -22.9, -22.875)
    with pytest.raises(ValueError):
        Period("2025-03-05 00:00:00", "2025-03-02 00:00:00")
    with pytest.raises(ValueError):
        day_period("2025-03-05", "2025-03-02")


def test_speed_stats_one_row_and_empty(spark):
    typed = type_pings(raw_rows(spark, [ping(speed=s) for s in ("10", "20", "30")]))
    row = stats.speed_stats(typed).first()
    assert (row.mean_speed, row.variance_speed, row.stddev_speed) == (20.0, 100.0, 10.0)
    one = stats.speed_stats(typed.limit(1)).first()
    assert one.variance_speed is None and one.stddev_speed is None
    empty = stats.speed_stats(typed.where(F.lit(False))).collect()
    assert len(empty) == 1 and all(v is None for v in empty[0])


def test_line_names_are_not_numbers(spark):
    typed = type_pings(raw_rows(spark, [ping(line="301"), ping(line="301.0")]))
    assert stats.line_mean_speed(typed).count() == 2


def test_slow_stopped_fast_partition_clean_pings(spark):
    speeds = ["0", "0.0", "5", "10", "10.0", "50", "51", "-3"]
    typed = cleaning.clean_pings(type_pings(raw_rows(spark, [ping(speed=s) for s in speeds])))
    x = 10.0
    total = (
        stats.slower_than(typed, x).count() + stats.at_speed(typed, x).count() + stats.faster_than(typed, x).count()
    )
    assert total == typed.count()
    assert stats.at_speed(typed).count() == 2


def test_congestion_rule(spark):
    rows = [
        ping(time="06:59:59", speed="14.9"),
        ping(time="07:00:00", speed="14.9"),
        ping(time="09:00:00", speed="14.9"),
        ping(time="14:00:00", speed="14.9"),
        ping(time="18:00:00", speed="14.9"),
        ping(time="07:00:00", speed="15"),
        ping(time="16:00:00", speed="-2"),
    ]
    typed = type_pings(raw_rows(spark, rows))
    flags = [r.c for r in typed.select(congestion_flag().alias("c")).collect()]
    assert flags == [0, 1, 0, 1, 0, 0, 1]


def _messages(spark, bodies, start=dt.datetime(2025, 3, 15, 0, 0, 0)):
    rows = [
        (i, 0, "bus-positions", start + dt.timedelta(milliseconds=int(ms)), 0, None,
         None if b is None else b.encode("utf-8"))
        for i, (ms, b) in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows,
        "msg_offset bigint, msg_partition int, topic string, arrival_time timestamp, timestamp_type int, "
        "msg_key binary, msg_value binary",
    )


def body(speed='"12.5"', ts=',"ts":1741996800', lat='"-22.89"', lon='"-43.25"', line='"301"', bus='"B1"'):
    return (
        '{"date":"03-15-2025","time":"00:00:00","busID":' + bus + ',"busLine":' + line
        + ',"latitude":' + lat + ',"longitude":' + lon + ',"speed":' + speed + ts + "}"
    )


def test_message_decoders(spark):
    # Message bodies below are made up for the test, including the broken ones.
    bodies = [
        (0, body()),
        (1, '{"date":"03-15'),
        (2, body(ts="")),
        (3, body(speed='"abc"')),
        (4, body(bus="null")),
        (5, ""),
    ]
    df = _messages(spark, bodies)
    lenient = {r.msg_offset: r for r in msg.decode_messages(df).collect()}
    assert len(lenient) == 6
    assert lenient[1].date is None and lenient[1].sent_at is None
    assert lenient[2].sent_at is None and lenient[2].speed == "12.5"
    strict = {r.msg_offset for r in msg.decode_strict(df).collect()}
    assert strict == {0, 4}
    coerced = {r.msg_offset: r for r in msg.decode_coerce(df).collect()}
    assert set(coerced) == {0, 3, 4}
    assert coerced[3].speed == 0.0 and coerced[4].bus_id == "null"
    reasons = {r.msg_offset: r.reason for r in msg.message_rejects(df).collect()}
    assert reasons == {1: "malformed", 2: "missing_key", 3: "bad_measure", 5: "malformed"}


def test_distinct_estimates_for_any_split(spark):
    for size in (50, 3_000, 60_000):
        rows = spark.range(3 * size).select((F.col("id") % size).alias("n"))
        found = {approx_distinct_counts(df, ["n"]).first().distinct_estimate for df in (rows.coalesce(1), rows.repartition(3), rows.repartition(17), rows.orderBy(F.desc("n")))}
        assert len(found) == 1 and abs(found.pop() - size) <= (0.1 * size if size > 4_000 else 0)


def test_complete_message_bodies(spark):
    # Message bodies below are made up for the test, including the broken ones.
    whole = [body() + "\n", body() + "\t \r\n", " " + body()]
    broken = [body() + body(), body() + "," + body(), body() + " junk}", body() + "] junk}", body() + "} junk}", body(speed="NaN")]
    endless = [body(speed='"1e999"'), body(speed='"-1e999"')]
    df = _messages(spark, list(enumerate(whole + broken + endless)))
    assert {r.msg_offset for r in msg.decode_strict(df).collect()} == {0, 1, 2}
    reasons = {r.msg_offset: r.reason for r in msg.message_rejects(df).collect()}
    assert reasons == {k: "malformed" for k in range(3, 9)} | {9: "bad_measure", 10: "bad_measure"}
    assert {r.msg_offset: r.speed for r in msg.decode_coerce(df).collect()} == {0: 12.5, 1: 12.5, 2: 12.5, 9: 0.0, 10: 0.0}


def test_encode_round_trip(spark):
    rows = [ping(speed="45.0"), ping(lat="-22.123456", speed="-0.5", line=None), ping(speed="NaN")]
    typed = type_pings(raw_rows(spark, rows))
    encoded = msg.encode_messages(typed)
    assert encoded.where(F.col("msg_key").isNotNull()).count() == 0
    records = encoded.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(dt.datetime(2025, 3, 15)).alias("arrival_time"),
        F.col("msg_value").cast("binary").alias("msg_value"),
    )
    back = msg.typed_messages(msg.decode_messages(records)).select(*typed.columns)
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0
    assert '"busLine":null' in encoded.collect()[1].msg_value


def test_window_boundaries_and_counts(spark):
    bodies = [(9999, body()), (10000, body()), (10001, body(speed='"130"'))]
    df = _messages(spark, bodies)
    typed = msg.typed_messages(msg.decode_messages(df))
    got = windows.window_speed_stats(typed).orderBy("window_start").collect()
    assert [r.count_speed for r in got] == [1, 1]
    strict = windows.line_window_stats(msg.decode_strict(df)).orderBy("window_start").collect()
    assert [r["count"] for r in strict] == [1, 2]
    assert strict[1].max_speed == 130.0


def test_line_window_max_is_zero_when_all_stopped(spark):
    df = _messages(spark, [(0, body(speed='"0.0"')), (1, body(speed='"0"'))])
    row = windows.line_window_stats(msg.decode_strict(df)).first()
    assert row.max_speed == 0.0 and row.min_speed == 0.0


def test_window_top_cells_are_global(spark):
    bodies = []
    for w in (0, 10_000):
        for i in range(6):
            bodies.append((w + i, body(lat=f'"-22.8{i}"')))
    typed = msg.typed_messages(msg.decode_messages(_messages(spark, bodies)))
    assert windows.window_top_cells(windows.window_cell_counts(typed)).count() == 5


def test_report_sections_stack(spark):
    rows = [ping(speed="0"), ping(speed="120"), ping(speed="55", line="X"), ping(lat="-22.95")]
    typed = type_pings(raw_rows(spark, rows))
    rep = reports.area_report(typed, STANDARD_BOX).collect()
    sections = sorted(r.section for r in rep)
    assert sections == ["fast", "fast", "line_mean", "line_mean", "slow", "stats"]


def test_log_lines_split_by_position(spark):
    lines = spark.createDataFrame(
        [
            ("2025-03-01.txt", "03-01-2025,08:00:00,B1,301,-22.89,-43.25"),
            ("2025-03-01.txt", "03-01-2025,08:00:00,B1,301,-22.89,-43.25,10.0,extra"),
            ("2025-03-01.txt", "03-01-2025,08:00:00,B1,,-22.89,-43.25,10.0"),
            ("2025-03-01.txt", ""),
            ("2025-03-01.txt", "date,time,busID,busLine,latitude,longitude,speed"),
        ],
        "file_name string, line string",
    )
    typed = type_log_lines(lines).collect()
    assert len(typed) == 4
    assert typed[0].speed is None and typed[1].speed == 10.0 and typed[2].bus_line is None
    assert typed[3].event_time is None and typed[3].event_date is None


def test_line_speed_percentiles_match_exact_ranks(spark):
    import math

    from fleetlens.plans.pings import clean_pings as clean_job
    from tests.conftest import data_dir

    pings = clean_job(spark, data_dir("sf0.001"))
    got = {r.bus_line: r for r in stats.line_speed_percentiles(pings).collect()}
    speeds = {}
    for r in pings.select("bus_line", "speed").collect():
        speeds.setdefault(r.bus_line, []).append(r.speed)
    for line, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[line].pings == n
        for p, name in ((0.5, "p50_speed"), (0.9, "p90_speed")):
            # Small groups lie within the sketch's exact range: the value at rank ceil(p * n).
            assert getattr(got[line], name) == values[max(math.ceil(p * n), 1) - 1]


def test_points_of_two_vehicles_in_one_second_stay_two(spark):
    from fleetlens.streaming.scoring import line_protocol

    # Two made-up points in the same second; tag values need escaping.
    schema = (
        "msg_offset bigint, measurement string, measure string, bus_id string, bus_line string, bus_index double, "
        "line_index double, latitude double, longitude double, seconds_of_day double, speed double, "
        "prediction_speed double, point_time timestamp"
    )
    at = dt.datetime(2025, 3, 15, 0, 0, 1)
    pts = spark.createDataFrame(
        [
            (1, "bus-positions", "bus-positions", "B 1", "30,1", 3.0, 1.0, -22.9, -43.2, 30.0, 10.0, 12.5, at),
            (2, "bus-positions", "bus-positions", "B2", None, 4.0, 2.0, -22.9, -43.2, 30.0, 10.0, 12.5, at),
        ],
        schema,
    )
    lines = [r.value for r in line_protocol(pts).orderBy("msg_offset").collect()]
    assert lines[0].startswith("bus-positions,measure=bus-positions,bus_id=B\\ 1,bus_line=30\\,1 bus_index=3.0,")
    assert lines[1].startswith("bus-positions,measure=bus-positions,bus_id=B2 bus_index=4.0,")
    assert all(line.endswith(" 1741996801000000000") for line in lines)


def test_distinct_estimates_exact_when_small_and_close_when_large(spark):
    import random

    from fleetlens.operators.profile import approx_distinct_counts

    rng = random.Random(7)
    checks = {}
    for n in (1, 2, 17, 64, 99, 150, 3000, 40000):
        values = [f"v{rng.getrandbits(48)}" for _ in range(n)]
        df = spark.createDataFrame([(v, float(i) / 7.0) for i, v in enumerate(values)], "s string, d double")
        a = {r.column_name: r.distinct_estimate for r in approx_distinct_counts(df.repartition(8), ["s", "d"]).collect()}
        b = {r.column_name: r.distinct_estimate for r in approx_distinct_counts(df.repartition(3), ["s", "d"]).collect()}
        assert a == b
        checks[n] = a
    for n, est in checks.items():
        for value in est.values():
            assert value == n if n < 100 else abs(value - n) <= 0.1 * n


def test_sliding_windows_count_each_ping_in_every_window_it_falls_in(spark):
    bodies = [(0, body()), (4000, body()), (12000, body())]
    typed = msg.typed_messages(msg.decode_messages(_messages(spark, bodies)))
    tumbling = windows.window_speed_stats(typed).agg(F.sum("count_speed")).first()[0]
    sliding = windows.window_speed_stats(typed, slide="5 seconds").agg(F.sum("count_speed")).first()[0]
    assert tumbling == 3 and sliding == 6


def test_flatten_window(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 15, 0, 0, 1), 1.0)], "t timestamp, v double")
    agg = df.groupBy(F.window("t", "10 seconds")).agg(F.sum("v").alias("v"))
    flat = windows.flatten_window(agg)
    assert flat.columns == ["window_start", "window_end", "v"]
    assert flat.first().window_end - flat.first().window_start == dt.timedelta(seconds=10)


def test_decimal_text_rule_against_python_reference(spark):
    import math
    import random
    import re

    from fleetlens.functions.parsing import DECIMAL_PATTERN, parse_decimal

    rng = random.Random(5)
    # Made-up numeric text, including forms a plain cast would accept but the rule rejects.
    texts = ["", " ", "NaN", "nan", "inf", "-Infinity", "1.5d", "0x10", "1e3", "-0.0", ".5", "5.", "+7",
             "1_000", "12,5", "--1", "1e", "abc", "n/a", " 42 "]
    for _ in range(2000):
        sign = rng.choice(["", "-", "+"])
        whole = str(rng.randint(0, 99999))
        frac = rng.choice(["", "." + str(rng.randint(0, 999999)).zfill(rng.randint(1, 6))])
        exp = rng.choice(["", "", "", f"e{rng.randint(-5, 5)}", f"E+{rng.randint(0, 3)}"])
        texts.append(sign + whole + frac + exp)
    pattern = re.compile(DECIMAL_PATTERN)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_decimal("t").alias("v")).collect():
        if r.t == "NaN":
            assert math.isnan(r.v)
        elif pattern.match(r.t):
            assert r.v == float(r.t), r.t
        else:
            assert r.v is None, r.t


def test_event_time_and_measure_helpers_match_full_typing(spark):
    from fleetlens.sources.pings import with_event_time, with_measures

    rows = [ping(), ping(speed="NaN", date="02-30-2025"), ping(lat="abc", bus="B2")]
    raw = raw_rows(spark, rows)
    stepwise = with_measures(with_event_time(raw)).select("event_time", "bus_id", "latitude", "longitude", "speed")
    full = type_pings(raw).select("event_time", "bus_id", "latitude", "longitude", "speed")
    assert [tuple(map(str, r)) for r in stepwise.collect()] == [tuple(map(str, r)) for r in full.collect()]
