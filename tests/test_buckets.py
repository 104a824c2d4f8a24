"""Keyed tables in buckets: what a commit rewrites, retries, whole versions; the messages of the snapshot; the stored positions."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from celltrace.operators import counts
from celltrace.plans.publishing import scan_store

BASE = dt.datetime(2024, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_occupancy_follows_moves(spark):
    tiles = spark.createDataFrame([(1, 2), (2, 1)], "tile_id int, phones bigint")
    before, after = (spark.createDataFrame([(t,) for t in found], "tile_id int") for found in ([1, 2], [1, 3, 3]))
    assert rows(counts.move_occupancy(tiles, before, after)) == [(1, 2), (3, 2)]
