"""Who is where over time: the last state of each phone at the end of every hour, and visitors per tile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.operators.basic import drop_incomplete
from celltrace.operators.joins import join_dimension
from celltrace.operators.ranking import last_seen_order, pick_by
from celltrace.schemas import DETACH, EVENT_COLUMNS

TICKS_PER_HOUR = 60
# Size of a visitor summary: 2^12 registers of a byte, for a standard error of 1.6 %.
SUMMARY_BITS = 12


def hour_of(t: Column) -> Column:
    return F.floor(t / TICKS_PER_HOUR).cast("int")


def present_phones(log: DataFrame) -> DataFrame:
    """Every phone present at the end of each hour: hour, phone_id, t, x, y and tile_id of its newest complete event.

    A phone is present from an hour with an attach or still-attached event as its newest until
    a detach is. Hours without any complete event are left out. A phone's events are
    first reduced to one for each of its hours; these are then carried on to the hours that follow.
    """
    complete = drop_incomplete(log.select(*EVENT_COLUMNS)).withColumn("hour", hour_of(F.col("t")))
    hours = complete.select("hour").distinct()
    newest = pick_by(complete, ["phone_id", "hour"], last_seen_order(), ["t", "event_code", "x", "y", "tile_id"])
    last = hours.agg(F.max("hour").alias("hour")).first()["hour"]
    until = F.coalesce(F.lead("hour").over(Window.partitionBy("phone_id").orderBy("hour")) - 1, F.lit(last))
    stays = newest.withColumn("until", until).where(F.col("event_code") != DETACH)
    each = stays.select(F.explode(F.sequence("hour", "until")).alias("hour"), "phone_id", "t", "x", "y", "tile_id")
    return join_dimension(each, hours, "hour")


def visitor_summaries(log: DataFrame) -> DataFrame:
    """A sketch of the different phones seen in each tile and hour, whatever their event. It has a bounded size."""
    seen = log.where("t is not null and phone_id is not null and tile_id is not null")
    return seen.groupBy("tile_id", hour_of(F.col("t")).alias("hour")).agg(F.hll_sketch_agg("phone_id", F.lit(SUMMARY_BITS)).alias("phones"))


def visitors(summaries: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Different phones per tile over a range of hours, from the summaries alone."""
    inside = summaries.where(F.col("hour").between(first_hour, last_hour))
    return inside.groupBy("tile_id").agg(F.hll_sketch_estimate(F.hll_union_agg("phones")).cast("double").alias("visitors"))


HOURLY_TILE_POPULATION_SQL = """
WITH complete AS (
  SELECT *, CAST(floor(t / 60) AS INTEGER) AS hour FROM antenna_logs
  WHERE t IS NOT NULL AND antenna_id IS NOT NULL AND event_code IS NOT NULL AND phone_id IS NOT NULL
    AND x IS NOT NULL AND y IS NOT NULL AND tile_id IS NOT NULL),
newest AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY phone_id, hour
    ORDER BY t DESC, (event_code <> 1) DESC, antenna_id DESC, event_code DESC, x DESC, y DESC, tile_id DESC) = 1),
state AS (SELECT h.hour, n.tile_id, n.event_code FROM (SELECT DISTINCT hour FROM complete) h
  CROSS JOIN (SELECT DISTINCT phone_id FROM complete) p
  ASOF JOIN newest n ON p.phone_id = n.phone_id AND h.hour >= n.hour)
SELECT hour, tile_id, count(*) AS phones FROM state WHERE event_code <> 1 GROUP BY hour, tile_id
"""

# Exact numbers, from which the estimates are at most 10 % away.
TILE_VISITORS_EXACT_SQL = """
SELECT tile_id, CAST(count(DISTINCT phone_id) AS DOUBLE) AS visitors FROM antenna_logs
WHERE t >= 1440 AND t < 2880 AND phone_id IS NOT NULL AND tile_id IS NOT NULL GROUP BY tile_id
"""
