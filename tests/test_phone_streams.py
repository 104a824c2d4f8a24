"""Streams that keep recent positions, stays and restorable state: batch meaning, late events, restarts."""

from __future__ import annotations

import tempfile

import pytest

from celltrace.sources.topics import FEED_SCHEMA, FileTopic, append_messages, read_message_stream, read_topic
from celltrace.sources.versioned import VersionedTable
from celltrace.streaming import recent, restore, stays
from celltrace.streaming.tracking import folded_positions, publish_positions_stream
from compare import assert_same_rows
from tables import duck, tables_dir

CASES = {
    "track_recent_positions": (recent.track_recent_positions, recent.TRACK_RECENT_POSITIONS_SQL),
    "phone_stays": (stays.phone_stays, stays.PHONE_STAYS_SQL),
    "restore_positions": (restore.restore_positions, restore.RESTORE_POSITIONS_SQL),
}


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.read.parquet(f"{tables_dir('sf0.001')}/feed_messages.parquet").repartition(3).write.parquet(f"{folder}/feed_messages.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("files", [None, 1])
def test_job_matches_expected_sql(spark, split_tables, name, files):
    job, sql = CASES[name]
    got, expected = job(spark, split_tables, files_per_trigger=files), duck("sf0.001").execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows([tuple(r) for r in got.collect()], expected.fetchall(), got.columns)


def feed(spark, topic: FileTopic, lines: list[str]) -> None:
    """Add made-up messages to a topic."""
    append_messages(spark.createDataFrame([(i, 0, None, v, None) for i, v in enumerate(lines)], FEED_SCHEMA).coalesce(1), topic)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_late_event_joins_two_stays(spark):
    root = tempfile.mkdtemp(prefix="stays-")
    topic = FileTopic(f"{root}/feed")

    def run(*lines):
        feed(spark, topic, list(lines))
        return rows(stays.keep_stays(read_message_stream(spark, topic), root))

    assert run("0,1,0,7,1500,-1,3,", "50,1,1,7,1999,-900,3,", "50,1,1,7,1999,-900,3,", "5,1,1,8,0,0,3,") == [
        (7, 1, -1, 0, 0, 1), (7, 1, -1, 50, 50, 1), (8, 0, 0, 5, 5, 1)]
    assert run("25,1,2,7,1000,-5,3,", "0,1,0,7,1500,-1,3,", "81,1,2,7,1000,-5,3,") == [(7, 1, -1, 0, 50, 3), (7, 1, -1, 81, 81, 1), (8, 0, 0, 5, 5, 1)]


def test_recent_positions_follow_the_phone_and_never_break(spark):
    root = tempfile.mkdtemp(prefix="recent-")
    topic, out = FileTopic(f"{root}/feed"), FileTopic(f"{root}/out")

    def run(*lines):
        feed(spark, topic, list(lines))
        recent.track_recent(read_message_stream(spark, topic), root, out)
        return rows(recent.published_recent(spark, out))

    assert run("10,1,0,7,1000,0,3,", "0,1,0,7,4000,0,3,", "5,1,0,8,3000,3000,3,", "6,1,1,8,9000,9000,3,") == [
        (7, 10, pytest.approx(2.0), 0.0), (8, 5, 3.0, 3.0)]
    # Far apart in both directions, and an old event that comes late.
    assert run("2147483647,1,0,7,6000,0,3,", "-2147483648,1,0,8,5000,5000,3,") == [(7, 2147483647, 6.0, 0.0), (8, 5, 3.0, 3.0)]
    messages = read_topic(spark, out).where("batch = 1").collect()
    assert [m["key"] for m in messages] == ["7"]


def test_restored_positions_replace_the_table_and_leave_the_job_able_to_go_on(spark):
    root = tempfile.mkdtemp(prefix="restore-")
    topic, out, checkpoint = FileTopic(f"{root}/feed"), FileTopic(f"{root}/out"), f"{root}/checkpoint"
    table = VersionedTable(spark, f"{root}/table")
    table.commit(spark.createDataFrame([(1, "left over")], "phone_id long, other string"), 0)
    feed(spark, topic, ["1,1,0,7,1000,2000,3,", "1,1,0,,1000,2000,3,", "1,1,0,8,,,3,", "1,1,1,9,1,1,3,"])
    publish_positions_stream(spark, topic, out, checkpoint)
    expected = rows(folded_positions(spark, out))
    for i in range(2):
        assert rows(restore.restore(spark, checkpoint, table, FileTopic(f"{root}/again-{i}"))) == expected
        assert rows(folded_positions(spark, FileTopic(f"{root}/again-{i}"))) == expected
    assert expected == sorted([("7", 7, 1.0, 2.0), ("8", 8, None, None), (None, None, 1.0, 2.0)], key=repr)
    feed(spark, topic, ["2,1,0,7,3000,4000,3,"])
    publish_positions_stream(spark, topic, out, checkpoint)
    assert ("7", 7, 2.0, 3.0) in rows(folded_positions(spark, out))
