"""Restore published positions from the state that the tracking stream saved to resume from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.functions.codec import key_text
from celltrace.functions.coords import to_km
from celltrace.plans.publishing import WRITE_MESSAGE_STREAM_SQL, position_messages
from celltrace.session import work_dir
from celltrace.sources.topics import FileTopic, publish
from celltrace.sources.versioned import VersionedTable
from celltrace.streaming.tracking import feed_topic, publish_positions_stream


def saved_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each phone's mean position in km, from the sums and counts in the tracking stream's checkpoint.

    Reads the state of the last finished micro-batch with Spark's state reader, which changes nothing there.
    """
    state = spark.read.format("statestore").load(checkpoint)
    # Spark names both sums and both counts alike, so they are told apart by their order.
    sums = state.select(F.col("key.phone_id"), F.col("value").cast("struct<x: double, n_x: long, y: double, n_y: long>").alias("v")).select("phone_id", "v.*")
    mean = {c: to_km(F.when(F.col(f"n_{c}") > 0, F.col(c) / F.col(f"n_{c}"))).alias(c) for c in "xy"}
    return sums.select("phone_id", mean["x"], mean["y"])


def restore(spark: SparkSession, checkpoint: str, table: VersionedTable, out: FileTopic) -> DataFrame:
    """Replace the position table by the saved positions and publish them as keyed messages.

    Nothing of the table's last version stays in the new one. The tracking stream can go on from its checkpoint.
    """
    saved = saved_positions(spark, checkpoint).select(key_text(F.col("phone_id")).alias("phone_key"), "phone_id", "x", "y")
    latest = table.latest_version()
    version = 0 if latest is None else latest + 1
    table.commit(saved, version)
    publish(position_messages(table.read(version)), out)
    return table.read(version)


def restore_positions(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Track all phones, then restore their positions as if the published messages were lost."""
    root = work_dir(spark, "restored")
    publish_positions_stream(spark, feed_topic(tables_dir), FileTopic(f"{root}/lost"), f"{root}/checkpoint", files_per_trigger=files_per_trigger)
    return restore(spark, f"{root}/checkpoint", VersionedTable(spark, f"{root}/positions"), FileTopic(f"{root}/restored"))


RESTORE_POSITIONS_SQL = WRITE_MESSAGE_STREAM_SQL
