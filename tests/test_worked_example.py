"""Hand-sized event log with shared positions, a handover, duplicates, an incomplete
row, a detach-only phone and a missing tick."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from celltrace.functions.parsing import parse_delimited
from celltrace.operators import basic, counts, movement, ranking, windows
from celltrace.schemas import LOG_SCHEMA

# Made-up event log for the test: seq, t, antenna, code, phone, x, y, tile.
ROWS = [
    (1, 0, 1, 0, 10, 600000.0, 649000.0, 111),
    (2, 0, 2, 0, 11, 600000.0, 649000.0, 111),
    (3, 1, 1, 2, 10, 600500.0, 649500.0, 251),
    (4, 1, 2, 2, 11, 602000.0, 651000.0, 671),
    (5, 3, 1, 1, 10, 601000.0, 650000.0, 391),
    (6, 3, 3, 0, 10, 601000.0, 650000.0, 391),
    (7, 3, 2, 1, 11, 602000.0, 651000.0, 671),
    (8, 3, 2, 1, 12, 602000.0, 651000.0, 671),
    (9, 3, 2, 1, 12, 602000.0, 651000.0, 671),
    (10, 4, 3, 2, 10, None, None, None),
]


@pytest.fixture(scope="module")
def log(spark):
    data = [("sim/Antenna1_MNO_MNO1.csv", seq + 1, *rest) for seq, *rest in ROWS]
    return spark.createDataFrame(data, LOG_SCHEMA)


def seqs(df):
    return sorted(r["line_no"] - 1 for r in df.collect())


def test_drop_detach_events(log):
    assert seqs(basic.drop_detach_events(log)) == [1, 2, 3, 4, 6, 10]


def test_mean_position_in_km(log):
    got = {r["phone_id"]: (r["x"], r["y"]) for r in counts.mean_position(log, km=True).collect()}
    assert got == {10: (600.5, 649.5), 11: (601.0, 650.0)}


def test_events_per_tick(log):
    assert sorted(tuple(r) for r in counts.events_per_tick(log).collect()) == [(0, 2), (1, 2), (3, 5), (4, 1)]


def test_quality_counts(log):
    r = counts.quality_counts(log).first()
    assert (r["total"], r["distinct_rows"], r["complete_rows"]) == (10, 9, 9)


def test_latest_per_phone_prefers_attach_in_handover(log):
    got = {r["phone_id"]: (r["t"], r["antenna_id"]) for r in ranking.latest_per_phone(log).collect()}
    assert got == {10: (3, 3), 11: (3, 2), 12: (3, 2)}


def test_refresh_last_seen_with_older_batch(log):
    base = ranking.latest_per_phone(log.where(F.col("t") > 1))
    merged = ranking.refresh_last_seen(base, log.where(F.col("t") <= 1))
    full = ranking.latest_per_phone(log)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
    again = ranking.refresh_last_seen(merged, log.where(F.col("t") <= 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def test_handover_counts(log):
    assert [tuple(r) for r in counts.handover_counts(log).collect()] == [(10, 1)]


def test_tile_occupancy(log):
    got = {r["tile_id"]: r["phones"] for r in counts.tile_occupancy(ranking.latest_per_phone(log)).collect()}
    assert got == {391: 1, 671: 2}


def test_visits(log):
    got = sorted(tuple(r) for r in movement.phone_visits(log).collect())
    assert got == [(10, 1, 0, True, 3, True, 3), (10, 3, 3, True, 4, False, 2), (11, 2, 0, True, 3, True, 3), (12, 2, 3, False, 3, True, 1)]


def test_visits_that_end_and_begin_in_one_tick(spark):
    # Made-up events of one phone: still attached, detached and attached again in tick 5, then detached twice.
    rows = [("f", i, t, 1, code, 9, 0.0, 0.0, 0) for i, (t, code) in enumerate([(5, 0), (5, 1), (5, 2), (7, 1), (8, 1), (8, 1)])]
    got = sorted(tuple(r)[2:] for r in movement.phone_visits(spark.createDataFrame(rows, LOG_SCHEMA)).collect())
    assert got == [(5, False, 5, True, 2), (5, True, 7, True, 2), (8, False, 8, True, 1)]


def test_flows_between_hours(spark):
    # Made-up events: phone 1 moves on and then skips an hour, phone 2 stays.
    rows = [("f", i, t, antenna, 2, phone, 0.0, 0.0, 0) for i, (phone, t, antenna) in enumerate(
        [(1, 3, 7), (1, 59, 5), (1, 60, 6), (1, 200, 5), (2, 0, 5), (2, 119, 5)])]
    got = sorted(tuple(r) for r in movement.hourly_antenna_flows(spark.createDataFrame(rows, LOG_SCHEMA)).collect())
    assert got == [(0, 5, 5, 1), (0, 5, 6, 1)]


def test_coverage_uses_the_site_of_the_time(spark, log):
    registry = spark.createDataFrame([(1, 1, 600500.0, 649000.0), (1, 3, 601000.0, 650300.0), (2, 9, 0.0, 0.0)],
                                     "antenna_id int, t int, x double, y double")
    got = {r["antenna_id"]: tuple(r)[1:] for r in movement.antenna_coverage(log, registry).collect()}
    assert got == {1: (3, 2, 400.0, 500.0), 2: (5, 0, None, None), 3: (1, 0, None, None)}


def test_tick_clock_closes_gaps(spark, log):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r["t"]: r["timestamp"] for r in ranking.tick_clock(log).collect()}
    base = dt.datetime(2024, 1, 1)
    assert got == {0: base, 1: base + dt.timedelta(minutes=1), 3: base + dt.timedelta(minutes=2),
                   4: base + dt.timedelta(minutes=3)}


def test_antenna_map_after_drop_incomplete(log):
    got = {r["antenna_id"]: (r["x"], r["y"]) for r in ranking.antenna_map(basic.drop_incomplete(log)).collect()}
    assert got == {1: (600000.0, 649000.0), 2: (602000.0, 651000.0)}


def test_antenna_map_keeps_null_position(log):
    got = {r["antenna_id"]: (r["x"], r["y"]) for r in ranking.antenna_map(log).collect()}
    assert got == {1: (600000.0, 649000.0), 2: (602000.0, 651000.0), 3: (None, None)}


def test_sliding_windows_for_one_phone(spark, log):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = [f"{t},{a},{c},{p},{'' if x is None else x},{'' if y is None else y},{'' if k is None else k},"
             f"01-01-2024 00:{t:02d}:00" for _, t, a, c, p, x, y, k in ROWS]
    msgs = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = windows.windowed_mean(windows.kept_timed_rows(msgs), "2 minutes", "1 minute")
    got = {r["window_start"].strftime("%H:%M"): r["x"] for r in rows.where("phone_id = 11").collect()}
    assert got == {"23:59": 600.0, "00:00": 601.0, "00:01": 602.0}


def test_malformed_messages_never_fail(spark):
    # Made-up input lines covering header, missing, bad and extra fields.
    lines = [
        "0,1,0,10,600000,649000,111,01-02-2024 03:04:05",
        "t,AntennaId,EventCode,PhoneId,x,y,TileId,timestamp",
        "0,1,0,10,600000,649000,111",
        "0,1,0,10,oops,649000,111,01-02-2024 03:04:05",
        "0,1,,10,600000,649000,111,01-02-2024 03:04:05",
        "0,1,0,,600000,649000,111,01-02-2024 03:04:05",
        "0,1,0,10,600000,649000,111,01-02-2024 03:04:05,extra",
        "12.0,１２,NaN,1e999,Infinity, 5 ,99999999999,01/02/2024 03:04:05",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    parsed = {r["i"]: r for r in parse_delimited(df, keep=["i"]).collect()}
    assert parsed[0]["x"] == 600000.0 and parsed[0]["timestamp"] == "01-02-2024 03:04:05"
    assert all(parsed[1][c] is None for c in ["t", "antenna_id", "event_code", "phone_id", "x", "y", "tile_id", "timestamp"])
    assert parsed[2]["timestamp"] is None and parsed[2]["phone_id"] == 10
    assert parsed[3]["x"] is None and parsed[3]["y"] == 649000.0
    assert parsed[4]["event_code"] is None
    assert parsed[5]["phone_id"] is None
    assert parsed[6]["tile_id"] == 111
    bad = parsed[7]
    assert (bad["t"], bad["antenna_id"], bad["event_code"], bad["phone_id"], bad["x"], bad["y"], bad["tile_id"],
            bad["timestamp"]) == (None, None, None, None, None, 5.0, None, "01/02/2024 03:04:05")
    kept = basic.drop_detach_events(parse_delimited(df, keep=["i"]))
    assert sorted(r["i"] for r in kept.collect()) == [0, 2, 3, 5, 6]
