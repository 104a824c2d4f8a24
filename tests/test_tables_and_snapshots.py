"""Resetting versioned tables and unpacking published snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile
from celltrace.sinks.tables import reset_table
from celltrace.sources.versioned import VersionedTable


def test_reset_table_commits_a_seeded_version(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="state-") + "/counts")
    first = reset_table(spark, table, "key bigint, count bigint", [(0, 0)])
    assert [tuple(r) for r in first.collect()] == [(0, 0)]
    table.commit(spark.createDataFrame([(0, 5), (1, 2)], "key bigint, count bigint"), 1)
    again = reset_table(spark, table, "key bigint, count bigint")
    assert again.count() == 0
    assert table.versions() == [0, 1, 2]
    assert sorted(tuple(r) for r in table.read(1).collect()) == [(0, 5), (1, 2)]


def test_version_is_written_once(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="state-") + "/t")
    assert table.commit(spark.createDataFrame([(1,)], "a int"), 0)
    assert not table.commit(spark.createDataFrame([(2,)], "a int"), 0)
    assert [r["a"] for r in table.read().collect()] == [1]


def test_only_own_old_versions_are_dropped(spark):
    path = tempfile.mkdtemp(prefix="state-") + "/t"
    VersionedTable(spark, path).commit(spark.range(1), 0)
    table = VersionedTable(spark, path)
    for version in range(1, 6):
        table.commit(spark.range(version), version)
    table.drop_old(2)
    assert table.versions() == [0, 4, 5]
    assert table.read().count() == 5
