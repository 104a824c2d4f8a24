"""JSON-valued outputs decoded and compared with the rows they were built from."""

from __future__ import annotations

import json
import math

from celltrace.operators.ranking import INGESTION_LOG_SQL, LATEST_PER_PHONE_SQL
from celltrace.plans import analytics as A
from celltrace.functions.codec import decode_payload
from tables import duck, tables_dir


def _sort_key(e):
    pid, x, y = e
    return (pid is not None, pid or 0, x is not None, x or 0.0, y is not None, y or 0.0)


def _ingestion_by_tick():
    rows = duck().execute(f"SELECT t, phone_id, x, y, timestamp FROM ({INGESTION_LOG_SQL})").fetchall()
    by_tick = {}
    for t, pid, x, y, ts in rows:
        by_tick.setdefault(t, []).append((pid, x, y, ts))
    for t in by_tick:
        by_tick[t].sort(key=lambda r: _sort_key(r[:3]))
    return by_tick


def _km(v):
    return None if v is None else v / 1000


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_tick_frames_records(spark):
    expected = _ingestion_by_tick()
    got = {r["t"]: json.loads(r["frame"]) for r in A.tick_frames_records(spark, tables_dir()).collect()}
    assert set(got) == set(expected)
    for t, frame in got.items():
        want = [(t, None if p is None else str(p), _km(x), _km(y)) for p, x, y, _ in expected[t]]
        assert len(frame) == len(want)
        for e, w in zip(frame, want):
            assert set(e) == {"t", "PhoneId", "x", "y"}
            assert all(_same(a, b) for a, b in zip((e["t"], e["PhoneId"], e["x"], e["y"]), w)), (e, w)


def test_tick_frames_columnar(spark):
    expected = _ingestion_by_tick()
    got = {r["t"]: json.loads(r["frame"]) for r in A.tick_frames_columnar(spark, tables_dir()).collect()}
    assert set(got) == set(expected)
    for t, frame in got.items():
        rows = expected[t]
        assert set(frame) == {"x", "y", "text", "time"}
        assert len({len(v) for v in frame.values()}) == 1 and len(frame["x"]) == len(rows)
        for i, (p, x, y, ts) in enumerate(rows):
            assert _same(frame["x"][i], _km(x)) and _same(frame["y"][i], _km(y))
            assert frame["text"][i] == (None if p is None else str(p)) and frame["time"][i] == ts


def test_explode_frames_round_trip(spark):
    def order(r):
        return tuple((v is not None, v if v is not None else 0) for v in r)

    expected = sorted(((t, None if p is None else str(p), _km(x), _km(y))
                       for t, rows in _ingestion_by_tick().items() for p, x, y, _ in rows), key=order)
    got = sorted((tuple(r) for r in A.explode_frames(spark, tables_dir()).collect()), key=order)
    assert len(got) == len(expected)
    assert all(all(_same(a, b) for a, b in zip(g, e)) for g, e in zip(got, expected))


def test_encode_messages_decode_to_last_seen(spark):
    rows = duck().execute(LATEST_PER_PHONE_SQL).fetchall()
    cols = ["t", "antenna_id", "event_code", "phone_id", "x", "y", "tile_id"]
    expected = {str(r[3]): dict(zip(cols, r)) for r in rows}
    got = {r["key"]: json.loads(r["value"]) for r in A.encode_messages(spark, tables_dir()).collect()}
    assert got == expected
    for v in got.values():
        assert isinstance(v["t"], int) and isinstance(v["phone_id"], int) and isinstance(v["x"], float)


def test_frame_parts_join_to_whole_frames(spark):
    whole = {r["t"]: json.loads(r["frame"]) for r in A.tick_frames_records(spark, tables_dir("sf0.001")).collect()}
    parts = {(r["t"], r["part"]): json.loads(r["frame"]) for r in A.tick_frames_records_sharded(spark, tables_dir("sf0.001")).collect()}
    joined = {}
    for t, part in sorted(parts):
        assert 1 <= len(parts[t, part]) <= 10 and len(joined.get(t, [])) == 10 * part
        joined.setdefault(t, []).extend(parts[t, part])
    assert joined == whole


def test_invalid_bytes_do_not_stop_decoding(spark):
    # Made-up payloads, the second one damaged.
    df = spark.createDataFrame([(b"plain",), (b"a\xffb",), (None,)], "value binary")
    assert [r["text"] for r in decode_payload(df).collect()] == ["plain", "a\ufffdb", None]
