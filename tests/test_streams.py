"""Streams against their batch meaning: late data, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from celltrace.operators import windows
from celltrace.sources.fs import commit_folder, data_files, set_modification_times
from celltrace.sources.topics import FEED_SCHEMA, OUT_SCHEMA, FileTopic, append_messages, publish, read_topic
from celltrace.streaming.archive import archive_events
from celltrace.streaming.replay import watermarked_mean_stream
from celltrace.streaming.runner import run_available
from celltrace.streaming.tracking import start_tracking

BASE = dt.datetime(2024, 1, 1)


def _stage_batches(spark, folder, batches):
    """One Parquet file per batch of (minute, x) rows, file times in batch order."""
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(
            [(10, BASE + dt.timedelta(minutes=m), float(x), 0.0, i) for m, x in rows],
            "phone_id long, event_time timestamp, x double, y double, arrival int",
        )
        df.coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    files = sorted(data_files(spark, folder), key=lambda f: int(f.split("/b")[-1].split("/")[0]))
    set_modification_times(spark, files, 1_700_000_000_000)


def test_watermark_drops_late_rows_and_appends_closed_windows(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    batches = [[(0, 10)], [(30, 20)], [(31, 30)], [(0, 99), (25, 40)]]
    folder = tempfile.mkdtemp(prefix="late-")
    _stage_batches(spark, f"{folder}/in", batches)
    schema = "phone_id long, event_time timestamp, x double, y double, arrival int"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True)
    out = []
    run_available(
        watermarked_mean_stream(stream.parquet(f"{folder}/in")), f"{folder}/ck",
        lambda b, i: out.extend((r["window_start"], r["x"]) for r in b.collect()), "append",
    )
    emitted = sorted((int((s - BASE).total_seconds() // 60), x * 1000) for s, x in out)
    # The final watermark is 31 - 10 = 21 minutes: only the window [0, 1) closes,
    # and the row for minute 0 in the last batch was too late to count.
    assert emitted == [(0, 10.0)]


def test_live_tracking_publishes_while_messages_come(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = tempfile.mkdtemp(prefix="live-")
    topic, out = FileTopic(f"{root}/feed"), FileTopic(f"{root}/positions")

    def send(offset, x):  # made-up feed messages of one phone
        line = f"1,1,0,7,{x},0,3,01-01-2024 00:00:30"
        append_messages(spark.createDataFrame([(offset, 0, None, line, BASE)], FEED_SCHEMA).coalesce(1), topic)

    send(0, 1000)
    query = start_tracking(spark, topic, out, f"{root}/checkpoint")
    try:
        query.processAllAvailable()
        send(1, 3000)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [json.loads(r["value"])["x"] for r in read_topic(spark, out).orderBy("batch").collect()] == [1.0, 2.0]


def test_archive_goes_on_after_a_stop(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    topic = FileTopic(f"{root}/feed")
    # Made-up messages: an event sent three times in different forms, one without a tile, a header and junk.
    parts = [["1,1,0,7,10,0,3,01-01-2024 00:01:00", "t,AntennaId,EventCode,PhoneId,x,y,TileId,timestamp", None],
             ["1,1,0,7,10.0,-0,3,01-01-2024 00:01:00,more", " 1,1,0,7,10,0,3,01-01-2024 00:01:00", "2,1,1,7,10,0,,01-01-2024 00:02:00", "junk"]]
    for i, lines in enumerate(parts):
        append_messages(spark.createDataFrame([(10 * i + k, 0, None, v, BASE) for k, v in enumerate(lines)], FEED_SCHEMA).coalesce(1), topic)
        history, quarantine = archive_events(spark, topic, f"{root}/archive")
    assert sorted((r["t"], r["tile_id"]) for r in history.collect()) == [(1, 3), (2, None)]
    assert sorted(r["msg_offset"] for r in quarantine.collect()) == [1, 2, 13]
    assert quarantine.columns == FEED_SCHEMA.names


def test_a_finished_attempt_that_was_never_renamed_does_no_harm(spark):
    topic = FileTopic(tempfile.mkdtemp(prefix="attempt-") + "/topic")
    messages = spark.createDataFrame([("a", "1")], "key string, value string")
    publish(messages, topic, 0)
    messages.withColumn("value", F.lit("lost")).write.parquet(f"{topic.path}/_attempt-batch-1-0123456789ab")
    assert [r["value"] for r in read_topic(spark, topic).collect()] == ["1"]
    publish(messages, topic, 1)
    assert sorted((r["batch"], r["value"]) for r in read_topic(spark, topic).collect()) == [(0, "1"), (1, "1")]
    seen = []
    stream = spark.readStream.schema(OUT_SCHEMA).parquet(topic.path)
    run_available(stream, f"{topic.path}-checkpoint", lambda b, i: seen.extend(r["value"] for r in b.collect()), "append")
    assert seen == ["1", "1"]


def test_attempts_have_plain_names(spark):
    seen = []
    commit_folder(spark, tempfile.mkdtemp(prefix="attempt-") + "/batch=3", lambda tmp: (seen.append(tmp), spark.range(1).write.parquet(tmp)))
    assert "=" not in seen[0].rsplit("/", 1)[1]


def test_window_helpers_use_event_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    msgs = spark.createDataFrame([("1,1,0,7,1000,2000,3,01-01-2024 00:00:30",)], "value string")
    r = windows.windowed_mean(windows.kept_timed_rows(msgs), "1 minute").first()
    assert (r["window_start"], r["window_end"], r["x"], r["y"]) == (BASE, BASE + dt.timedelta(minutes=1), 1.0, 2.0)
