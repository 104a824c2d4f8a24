"""Replays deliver chunks and ticks as separate micro-batches, in order."""

from __future__ import annotations

import tempfile

import pytest

from celltrace.schemas import INGESTION_SCHEMA
from celltrace.sources.fs import data_files, list_dir
from celltrace.streaming import replay


def _log(spark):
    # Made-up ingestion-log rows for the test: a tick gap, repeats and nulls.
    rows = [
        (5, 1, 0, 30, 5000.0, 6000.0, 9, "01-01-2024 00:02:00"),
        (0, 1, 0, 20, 1000.0, 2000.0, 7, "01-01-2024 00:00:00"),
        (0, 2, 2, 10, 3000.0, None, 8, "01-01-2024 00:00:00"),
        (1, 1, 1, None, 1500.0, 2500.0, 7, "01-01-2024 00:01:00"),
        (5, 2, 2, 10, 5500.0, 6500.0, 9, "01-01-2024 00:02:00"),
        (5, 2, 2, 10, 5500.0, 6500.0, 9, "01-01-2024 00:02:00"),
        (None, 2, 2, 10, 1.0, 1.0, 9, None),
    ]
    return spark.createDataFrame(rows, INGESTION_SCHEMA)


def test_tick_spans_are_micro_batches(spark):
    got = replay.replay_tick_spans(_log(spark), tempfile.mkdtemp(prefix="ticks-"), ticks=2).collect()
    assert sorted(map(tuple, got)) == [(0, 0, 1, 3), (1, 5, 5, 3)]


def test_chunks_follow_log_order(spark):
    rows = spark.createDataFrame(
        [(2, "b.csv", 3), (1, "b.csv", 2), (1, "a.csv", 9), (3, "a.csv", 2), (2, "b.csv", 3)],
        "t int, source_file string, line_no int",
    )
    out = replay.replay_chunks(rows, tempfile.mkdtemp(prefix="chunks-"), chunk_rows=2).collect()
    got = sorted((r["chunk_no"], r["source_file"], r["line_no"]) for r in out)
    assert got == [(0, "a.csv", 9), (0, "b.csv", 2), (1, "b.csv", 3), (1, "b.csv", 3), (2, "a.csv", 2)]
    assert all(r["chunk_no"] == r["staged_chunk"] for r in out)


def test_chunks_have_plain_checkpoints(spark):
    root, key = tempfile.mkdtemp(prefix="chunks-"), "spark.sql.streaming.checkpoint.fileChecksum.enabled"
    before = spark.conf.get(key)
    rows = spark.range(6).selectExpr("int(id) as t", "'a.csv' as source_file", "int(id) as line_no")
    assert replay.replay_chunks(rows, root, chunk_rows=2).count() == 6
    assert sorted(n for n in list_dir(spark, f"{root}/checkpoint/commits") if n[0] != ".") == ["0", "1", "2"]  # no file of checksums beside them
    assert spark.conf.get(key) == before


def test_a_large_span_is_one_micro_batch_of_many_files(spark):
    root = tempfile.mkdtemp(prefix="spans-")
    rows = spark.range(3000).selectExpr("id", "if(id < 2900, 10, id % 3) as span")
    got = replay.replay_spans(rows, root).groupBy("batch").agg({"span": "max", "id": "count"}).collect()
    assert sorted((r["batch"], r["max(span)"], r["count(id)"]) for r in got) == [(0, 0, 33), (1, 1, 33), (2, 2, 34), (3, 10, 2900)]
    assert len(data_files(spark, f"{root}/arrived/span=10")) > 4


def test_a_stopped_replay_goes_on(spark):
    root = tempfile.mkdtemp(prefix="spans-")
    rows = spark.range(40).selectExpr("id", "id div 10 as span")
    moves, move = [], replay.move_folder

    def stop_at_third(*args):
        moves.append(args)
        if len(moves) == 3:
            raise InterruptedError
        move(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "move_folder", stop_at_third)
        with pytest.raises(InterruptedError):
            replay.replay_spans(rows, root)
    assert sorted(list_dir(spark, f"{root}/arrived")) == ["span=0", "span=1"]
    assert sorted(map(tuple, replay.replay_spans(rows, root).select("id", "span", "batch").collect())) == [(i, i // 10, i // 10) for i in range(40)]


def test_replay_without_rows(spark):
    assert replay.replay_tick_spans(_log(spark).where("t is null"), tempfile.mkdtemp(prefix="ticks-")).count() == 0
