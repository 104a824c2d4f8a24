"""Recent positions: means in which an event counts half for every ten ticks that it lies back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.functions.codec import json_value, key_text
from celltrace.functions.coords import to_km
from celltrace.functions.parsing import parse_delimited
from celltrace.operators.basic import drop_detach_events
from celltrace.operators.quality import PARSED_MESSAGES_SQL
from celltrace.session import work_dir
from celltrace.sources.buckets import BucketedTable
from celltrace.sources.topics import FileTopic, fold_last, publish, read_message_stream, read_topic
from celltrace.streaming.runner import run_available
from celltrace.streaming.tracking import feed_topic

HALF_LIFE = 10
# Ticks whose weights are summed on one scale; over so many half-lives no weight gets too small.
SPAN = 60 * HALF_LIFE
SUMS = ["weight", "wx", "wy"]
SUMS_SCHEMA = "phone_id long, t int, at long, weight double, wx double, wy double"


def decayed_sums(rows: DataFrame) -> DataFrame:
    """Weighted sums per phone and span of ticks, on the scale of the span's end, ``at``; ``t`` is the newest tick."""
    at = (F.floor(F.col("t") / SPAN) + 1) * SPAN
    weight = F.pow(F.lit(2.0), (F.col("t") - at) / HALF_LIFE)
    return rows.select("phone_id", "t", at.alias("at"), weight.alias("weight"), (weight * F.col("x")).alias("wx"), (weight * F.col("y")).alias("wy")).groupBy(
        "phone_id", "at").agg(F.max("t").alias("t"), *[F.sum(c).alias(c) for c in SUMS])


def merge_sums(sums: DataFrame) -> DataFrame:
    """One row per phone, on the scale of its newest tick.

    Sums can be merged in any order and grouping. Weights only ever shrink when a newer tick
    comes, so the newest event always weighs 1 and nothing overflows.
    """
    newest = sums.withColumn("newest", F.max("t").over(Window.partitionBy("phone_id")))  # a few spans per phone
    scale = F.pow(F.lit(2.0), (F.col("at") - F.col("newest")) / HALF_LIFE)
    return newest.groupBy("phone_id", F.col("newest").alias("t")).agg(*[F.sum(F.col(c) * scale).alias(c) for c in SUMS]).select(
        "phone_id", "t", F.col("t").cast("long").alias("at"), *SUMS)


def track_recent(messages: DataFrame, root: str, out: FileTopic) -> None:
    """Keep each phone's recent mean under ``root`` and publish those that change, for all messages available now.

    Starting it again goes on after the last finished micro-batch. Late messages count with the
    weight of their tick.
    """
    table = BucketedTable(messages.sparkSession, f"{root}/sums", "phone_id", SUMS_SCHEMA)
    kept = drop_detach_events(parse_delimited(messages)).where("t is not null and phone_id is not null and x is not null and y is not null")

    def update(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        table.update(merge_sums(decayed_sums(batch)), lambda old, new: merge_sums(old.unionByName(new)), version)
        before, after = table.changed(version)
        changed = after.exceptAll(before).select("phone_id", "t", *[to_km(F.col(f"w{c}") / F.col("weight")).alias(c) for c in "xy"])
        publish(changed.select(key_text(F.col("phone_id")).alias("key"), json_value(F.col("phone_id").alias("PhoneId"), "t", "x", "y").alias("value")),
                out, batch_id)

    run_available(kept.select("phone_id", "t", "x", "y"), f"{root}/checkpoint", update, "append")


def published_recent(spark: SparkSession, out: FileTopic) -> DataFrame:
    """The last published recent position of each phone."""
    m = F.from_json("value", "PhoneId BIGINT, t INT, x DOUBLE, y DOUBLE")
    return fold_last(read_topic(spark, out)).select(m.alias("m")).select(F.col("m.PhoneId").alias("phone_id"), "m.t", "m.x", "m.y")


def track_recent_positions(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Each phone's recent mean position in km, as the stream published it last."""
    root = work_dir(spark, "recent-positions")
    out = FileTopic(f"{root}/positions")
    track_recent(read_message_stream(spark, feed_topic(tables_dir), files_per_trigger), root, out)
    return published_recent(spark, out)


TRACK_RECENT_POSITIONS_SQL = f"""
WITH kept AS (
  SELECT phone_id, t, x, y, max(t) OVER (PARTITION BY phone_id) AS newest FROM ({PARSED_MESSAGES_SQL})
  WHERE event_code IS NOT NULL AND event_code <> 1 AND t IS NOT NULL AND phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
weighted AS (SELECT *, pow(2.0, (t - newest) / 10.0) AS w FROM kept)
SELECT phone_id, newest AS t, sum(w * x) / sum(w) / 1000 AS x, sum(w * y) / sum(w) / 1000 AS y FROM weighted GROUP BY phone_id, newest
"""
