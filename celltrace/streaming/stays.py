"""Where phones stayed and for how long, from a stream of positions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.functions.parsing import parse_delimited
from celltrace.operators.quality import PARSED_MESSAGES_SQL
from celltrace.session import work_dir
from celltrace.sources.buckets import BucketedTable
from celltrace.sources.topics import read_message_stream
from celltrace.streaming.runner import run_available
from celltrace.streaming.tracking import feed_topic

SQUARE_METRES = 1000
MOST_GAP = 30
PLACE = ["phone_id", "square_x", "square_y"]
STAYS_SCHEMA = "phone_id long, square_x long, square_y long, start_tick int, end_tick int, ticks long, seen array<int>"


def ticks_in_squares(rows: DataFrame) -> DataFrame:
    """The different ticks at which each phone was in each square."""
    complete = rows.where("t is not null and phone_id is not null and x is not null and y is not null")
    return complete.select("phone_id", *[F.floor(F.col(c) / SQUARE_METRES).alias(f"square_{c}") for c in "xy"], "t").distinct()


def find_stays(ticks: DataFrame) -> DataFrame:
    """Stays of at most ``MOST_GAP`` ticks between neighbours, with the ticks ``seen`` in each.

    ``ticks`` has no row twice, so a phone has at most one row per tick and square, however many events it has.
    """
    by_time = Window.partitionBy(*PLACE).orderBy("t")
    begins = F.coalesce((F.col("t") - F.lag("t").over(by_time) > MOST_GAP).cast("int"), F.lit(0))
    numbered = ticks.withColumn("_begins", begins).withColumn("_stay", F.sum("_begins").over(by_time))
    return numbered.groupBy(*PLACE, "_stay").agg(
        F.min("t").alias("start_tick"), F.max("t").alias("end_tick"), F.count(F.lit(1)).alias("ticks"),
        F.array_sort(F.collect_list("t")).alias("seen")).drop("_stay")


def extend_stays(stays: DataFrame, ticks: DataFrame) -> DataFrame:
    """Stays with more ticks put in: they may lengthen a stay, join two or begin one; known ticks change nothing.

    Only stays of the same phones and squares are worked out anew.
    """
    places = ticks.select(*PLACE).distinct()
    known = stays.join(places, PLACE, "left_semi").select(*PLACE, F.explode("seen").alias("t"))
    return stays.join(places, PLACE, "left_anti").unionByName(find_stays(known.unionByName(ticks).distinct()))


def keep_stays(messages: DataFrame, root: str) -> DataFrame:
    """Keep the stays found so far in a table under ``root``, for all messages available now, and return them.

    Each micro-batch makes a new version of the table. Starting it again goes on after the last finished one.
    """
    table = BucketedTable(messages.sparkSession, f"{root}/stays", "phone_id", STAYS_SCHEMA)
    run_available(parse_delimited(messages).select("t", "phone_id", "x", "y"), f"{root}/checkpoint",
                  lambda batch, i: table.update(ticks_in_squares(batch), extend_stays, i + 1), "append")
    return table.read().drop("seen")


def phone_stays(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """All stays of all phones in squares of 1 km, found from the message stream."""
    return keep_stays(read_message_stream(spark, feed_topic(tables_dir), files_per_trigger), work_dir(spark, "stays"))


PHONE_STAYS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT phone_id, CAST(floor(x / 1000) AS BIGINT) AS square_x, CAST(floor(y / 1000) AS BIGINT) AS square_y, t
  FROM ({PARSED_MESSAGES_SQL}) WHERE t IS NOT NULL AND phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
gaps AS (SELECT *, t - lag(t) OVER w > 30 AS begins FROM seen WINDOW w AS (PARTITION BY phone_id, square_x, square_y ORDER BY t)),
numbered AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY phone_id, square_x, square_y ORDER BY t) AS stay FROM gaps)
SELECT phone_id, square_x, square_y, min(t) AS start_tick, max(t) AS end_tick, count(*) AS ticks
FROM numbered GROUP BY phone_id, square_x, square_y, stay
"""
