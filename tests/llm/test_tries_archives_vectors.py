"""Prefix tries, archive conversion and whitening against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
from base64 import b32encode

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltrace.llm.prefix_trie import prefix_trie, subtree_totals, turn_chains
from celltrace.llm.web_archives import arc_records, convert_arc, read_arc, read_warc, with_referred
from celltrace.llm.whitening import covariance, whiten

TURNS = "conv_id long, turn long, role string, text string, depth int, parent string"


def made_up_turns() -> list[tuple]:
    """Invented chats: shared beginnings, copies, one very long chat, ties, nulls and a repeated row."""
    rng = random.Random(3)
    chats = {c: [rng.choice("ab") for _ in range(rng.randint(1, 6))] for c in range(60)}
    chats |= {c: ["a", "b", "a"] for c in range(60, 75)}
    chats[99] = [rng.choice("abc") for _ in range(700)]
    rows = [(c, t, "user" if t % 2 else "bot", text) for c, texts in chats.items() for t, text in enumerate(texts)]
    rows += [(3, None, None, "before all others"), (4, 2, "user", None), (4, 2, None, "tie"), (5, 0, "bot", "a"), (5, 0, "bot", "a")]
    rows += [(None, 1, "user", "a turn without a chat"), (-7, 0, "user", "é" * 5000)]
    rng.shuffle(rows)
    return [(*r, 0, "clashing names") for r in rows]


def brute_trie(rows: list[tuple], ids: set[int]) -> list[tuple]:
    chats = {c: [] for c in ids}
    for c, t, role, text, *_ in rows:
        if c is not None:
            chats.setdefault(c, []).append(((t is not None, t or 0), role or "", text or ""))
    paths = {c: tuple((r, x) for _, r, x in sorted(turns)) for c, turns in chats.items()}
    members, ends = {}, {}
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members.setdefault(paths[c][:d], []).append(c)
        ends.setdefault(paths[c], []).append(c)
    kids = {p: 0 for p in members}
    for p in members:
        if p:
            kids[p[:-1]] += 1
    leaves, saved = {p: int(not kids[p]) for p in members}, {p: (len(m) - 1) * len(p[-1][1]) if p else 0 for p, m in members.items()}
    for p in sorted(members, key=len, reverse=True):
        if p:
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    return [(m[0], len(p), members[p[:-1]][0] if p else None, len(m), kids[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()) for p, m in members.items()]


@pytest.mark.parametrize("partitions, batch", [(1, 7), (9, 1000)])
def test_trie_equals_one_built_in_memory(spark, partitions, batch):
    rows = made_up_turns()
    ids = {c for c, *_ in rows if c is not None} | {1000, 1001}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(rows, TURNS)
        got = prefix_trie(turns, spark.createDataFrame([(i,) for i in [*ids, None, 1000]], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, brute_trie(rows, ids)))


def test_trie_of_nothing_and_of_turnless_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    root = prefix_trie(none, spark.createDataFrame([(12,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,12").hexdigest())]


def test_conversation_is_numbered_across_partitions(spark):
    rows = [(1, i, "user", str(i % 7)) for i in range(500)] + [(2, 0, "user", "0")]
    got = turn_chains(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7), ("turn",)).collect()
    assert sorted((r["conv_id"], r["turn"], r["depth"]) for r in got) == sorted((c, t, t + 1) for c, t, *_ in rows)
    by_place = {(r["conv_id"], r["depth"]): r for r in got}
    assert by_place[1, 1]["id"] == by_place[2, 1]["id"] and len({bytes(r["id"]) for r in got}) == 500
    assert all(by_place[1, d]["parent"] == by_place[1, d - 1]["id"] for d in range(2, 501))


def test_subtree_totals_of_odd_trees(spark):
    """Random trees, a star and a chain whose depths have gaps, in one forest."""
    rng = random.Random(8)
    parent = {i: rng.choice([i, *range(max(0, i - 5), i)]) for i in range(150)}
    parent |= {i: 200 for i in range(200, 260)}
    parent |= {300: 300} | {i: i - 1 for i in range(301, 420)}
    depth = {}
    for i in parent:
        depth[i] = 0 if parent[i] == i else depth[parent[i]] + rng.choice([1, 1, 2, 8])
    totals = {i: [i, 1] for i in parent}
    for i in sorted(parent, reverse=True):
        if parent[i] != i:
            totals[parent[i]] = [a + b for a, b in zip(totals[parent[i]], totals[i])]
    name = "%04d"
    nodes = spark.createDataFrame([((name % i).encode(), (name % p).encode(), depth[i], i, 1) for i, p in parent.items()],
                                  "id binary, parent binary, depth long, a long, b long")
    got = {int(bytes(r["id"])): [r["a"], r["b"]] for r in subtree_totals(nodes, ["a", "b"]).collect()}
    assert got == totals


# Made-up archives: the header lines of both versions, a wrong length, a record that is cut off and one without HTTP headers.
PAGE = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n<p>one</p>\r\n\r\nWARC/1.0\r\n"


def arc(version: int) -> bytes:
    more = b"" if version == 1 else b"200 - - 0 a.arc "
    about = b"%d 0 Test\nthe fields\n" % version
    records = [(b"http://a.example/", b"text/html", PAGE, len(PAGE)), (b"http://a.example/b c", b"text/html; charset=x", PAGE, len(PAGE)),
               (b"dns:a.example", b"text/dns", b"a.example. 1 IN A 192.0.2.1", 27), (b"http://a.example/bad", b"text/html", b"HTTP/1.0 200 OK\n\nshort", 10),
               (b"http://a.example/\xff", b"text/html", b"HTTP/1.0 200 OK\n\n\xff\xfe\x00", 20), (b"http://a.example/cut", b"text/html", b"HTTP/1.0 200 OK\n\ncut off", 900)]
    lines = [b"%s 192.0.2.9 %s %s %s%d\n%s\n" % (u, b"20010203040506"[:14 - 6 * (u[-1:] == b"c")], t, more, n, b) for u, t, b, n in records]
    return b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain %s%d\n%s\n" % (more, len(about), about) + b"".join(lines)


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_follow_their_declared_lengths(version):
    found = list(arc_records("x/a.arc", arc(version)))
    assert [r[3] for r in found] == ["warcinfo", "response", "response", "resource", "response", "response", "response"]
    assert [r[4] for r in found][2:4] == ["http://a.example/b c", "dns:a.example"]
    assert [r[5] for r in found][:3] == ["1999-01-01T00:00:00Z", "2001-02-03T04:05:06Z", "2001-02-03T00:00:00Z"]
    payload = PAGE.split(b"\r\n\r\n", 1)[1]
    assert found[1][8:] == (b32encode(hashlib.sha1(payload).digest()).decode(), len(payload), PAGE[: -len(payload)], payload)
    assert found[5][-1] == b"\xff\xfe\x00" and found[6][-1] == b"cut off\n" and len({r[2] for r in found}) == len(found)


def test_converted_archives_hold_the_same_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(arc(1))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(arc(2)[:200]) + gzip.compress(arc(2)[200:]))
    (tmp_path / "arc" / "empty.arc").write_bytes(b"")
    source, out = str(tmp_path / "arc"), str(tmp_path / "warc")
    convert_arc(spark, source, out, F.concat("archive", F.col("offset").cast("string")))
    before = {r["record_id"]: r for r in read_arc(spark, source).collect()}
    after = {r["record_id"]: r for r in read_warc(spark, out).collect()}
    assert before.keys() == after.keys() and len(after) == 14
    firsts = {}
    for r in sorted(before.values(), key=lambda r: r["archive"] + str(r["offset"])):
        if r["record_type"] == "response":
            firsts.setdefault(r["payload_digest"], r["record_id"])
    for name, r in after.items():
        old = before[name]
        assert bytes(r["head"]) == bytes(old["head"]) and r["record_date"] == old["record_date"]
        copy = old["record_type"] == "response" and firsts[old["payload_digest"]] != name
        assert r["record_type"] == ("revisit" if copy else old["record_type"])
        assert r["refers_to"] == (firsts[old["payload_digest"]] if copy else None)
        assert r["intact"] is not False and bytes(r["payload"]) == (b"" if copy else bytes(old["payload"]))
    named = with_referred(read_warc(spark, out, with_payload=False), ["target_uri"]).where("record_type = 'revisit'").collect()
    assert named and all(r["payload_bytes"] == before[r["record_id"]]["payload_bytes"] and r["referred"] for r in named)


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 3
    rows = [(i, [float(v) for v in np.float32(row)] + [1.5], 9) for i, row in enumerate(mixed)]
    rows += [(0, rows[0][1], 9), (None, rows[1][1], 9)]
    odd = [None, [], [1.0, None, 2.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    return rows + [(900 + i, v, 9) for i, v in enumerate(odd)]


def test_whitening_equals_numpy(spark):
    rows = made_up_vectors()
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(5)).collect()
    kept = [(i, v) for i, v, _ in rows if v and len(v) == 6 and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in kept])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = np.abs((x - sums / n) @ vectors[:, :5] / np.sqrt(values[:5]))
    assert len(got) == 6 * len(kept)
    by_row = {}
    for r in got:
        by_row.setdefault((r["vec_id"], r["component"]), r)
    for (i, _), row, white in zip(kept, x, expected):
        assert by_row[i, 1]["deviation"] == int(((n * row - sums) ** 2).sum()) and by_row[i, 6]["whitened"] is None
        np.testing.assert_allclose([abs(by_row[i, c + 1]["whitened"]) for c in range(5)], white, atol=1e-8)
    np.testing.assert_allclose([by_row[0, c + 1]["explained"] for c in range(6)], np.maximum(values, 0) / values.sum(), atol=1e-12)
    assert {r["n"] for r in got} == {n} and 0 <= got[0]["identity_error"] < 1e-9


def test_whitening_of_extremes(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).collect() == []
    same = whiten(spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], schema)).collect()
    assert [(r["deviation"], r["whitened"], r["explained"]) for r in same] == [(0, None, 0.0)] * 4
    huge = whiten(spark.createDataFrame([(1, [3e38, 1.0]), (2, [-3e38, 1.0])], schema)).collect()
    assert {r["deviation"] for r in huge} == {None} and [round(abs(r["whitened"]), 9) for r in huge if r["component"] == 1] == [1.0, 1.0]


def test_covariance_is_exact(spark):
    n, sums, found = covariance(spark.createDataFrame([([0.0, 1.0],), ([1.0, 3.0],)], "v array<double>"), 2)
    assert (n, sums, found.tolist()) == (2, [2_000_064, 2_000_256], [[1024.0, 2048.0], [2048.0, 4096.0]])
