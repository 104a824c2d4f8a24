"""Movement and coverage from the event log: visits, flows between antennas, distances to sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.operators.basic import drop_incomplete
from celltrace.operators.joins import join_dimension
from celltrace.operators.ranking import last_seen_order, pick_by
from celltrace.schemas import ATTACH, DETACH, EVENT_COLUMNS

TICKS_PER_HOUR = 60


def phone_visits(log: DataFrame) -> DataFrame:
    """Each phone's visits to antennas, with first and last tick and whether attach and detach were logged.

    A visit begins at a phone's first row at an antenna, at every attach and after
    every detach. Rows are distinct by then, so the window of a phone and antenna
    holds at most three rows a tick, however often a file was loaded.
    """
    rows = log.select("t", "antenna_id", "phone_id", "event_code").where(
        "t is not null and antenna_id is not null and phone_id is not null and event_code in (0, 1, 2)").distinct()
    # Within a tick: still attached (2), detach (1), attach (0).
    in_order = Window.partitionBy("phone_id", "antenna_id").orderBy("t", F.desc("event_code"))
    begins = (F.col("event_code") == ATTACH) | F.coalesce(F.lag("event_code").over(in_order) == DETACH, F.lit(False))
    visits = rows.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(in_order))
    place = F.struct("t", (-F.col("event_code")).alias("order"))
    return visits.groupBy("phone_id", "antenna_id", "_visit").agg(
        F.min(place).alias("_first"), F.max(place).alias("_last"), F.count(F.lit(1)).alias("events"),
    ).select("phone_id", "antenna_id", F.col("_first.t").alias("start_tick"), (F.col("_first.order") == -ATTACH).alias("attached"),
             F.col("_last.t").alias("end_tick"), (F.col("_last.order") == -DETACH).alias("detached"), "events")


def hourly_antenna_flows(log: DataFrame) -> DataFrame:
    """How many phones went from one antenna to another between consecutive hours, those that stayed included.

    A phone's place in an hour is the antenna of its newest complete event. Each
    place counts as the start of one move and the end of the one before, so a
    second aggregation pairs them without a join.
    """
    events = drop_incomplete(log.select(*EVENT_COLUMNS)).withColumn("hour", F.floor(F.col("t") / TICKS_PER_HOUR).cast("int"))
    places = pick_by(events, ["phone_id", "hour"], last_seen_order(), ["antenna_id"])
    nothing = F.lit(None).cast("int")
    ends = F.array(F.struct("hour", F.col("antenna_id").alias("from_antenna"), nothing.alias("to_antenna")),
                   F.struct((F.col("hour") - 1).alias("hour"), nothing.alias("from_antenna"), F.col("antenna_id").alias("to_antenna")))
    moves = places.select("phone_id", F.inline(ends)).groupBy("phone_id", "hour").agg(
        F.max("from_antenna").alias("from_antenna"), F.max("to_antenna").alias("to_antenna"))
    return moves.na.drop().groupBy("hour", "from_antenna", "to_antenna").agg(F.count(F.lit(1)).alias("phones"))


def site_periods(registry: DataFrame) -> DataFrame:
    """Sites with the ticks [since, until) in which they hold; until is null for an antenna's newest registration."""
    sites = registry.groupBy("antenna_id", F.col("t").alias("since")).agg(F.max(F.struct("x", "y")).alias("site"))
    following = F.lead("since").over(Window.partitionBy("antenna_id").orderBy("since"))
    return sites.select(F.col("antenna_id").alias("site_antenna"), "since", following.alias("until"),
                        F.col("site.x").alias("site_x"), F.col("site.y").alias("site_y"))


def antenna_coverage(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Events per antenna and their mean and greatest distance (metres) from the site registered at the time.

    Lines loaded twice count once. Events before the first registration, or of an
    unregistered antenna, have no site and no distance.
    """
    events = log.select("source_file", "line_no", "t", "antenna_id", "x", "y").where(
        "t is not null and antenna_id is not null and x is not null and y is not null").dropDuplicates(["source_file", "line_no"])
    holds = (F.col("antenna_id") == F.col("site_antenna")) & (F.col("t") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("t") < F.col("until")))
    sited = join_dimension(events, site_periods(registry), holds, "left")
    distance = F.hypot(F.col("x") - F.col("site_x"), F.col("y") - F.col("site_y"))
    return sited.groupBy("antenna_id").agg(
        F.count(F.lit(1)).alias("events"), F.count("since").alias("sited_events"),
        F.avg(distance).alias("mean_distance"), F.max(distance).alias("max_distance"))


# Expected-result SQL (DuckDB, over views named after the tables) ------------------

PHONE_VISITS_SQL = """
WITH marked AS (
  SELECT *, event_code = 0 OR coalesce(lag(event_code) OVER w = 1, true) AS begins
  FROM (SELECT DISTINCT phone_id, antenna_id, t, event_code FROM antenna_logs
        WHERE phone_id IS NOT NULL AND antenna_id IS NOT NULL AND t IS NOT NULL AND event_code IN (0, 1, 2))
  WINDOW w AS (PARTITION BY phone_id, antenna_id ORDER BY t, event_code DESC)),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY phone_id, antenna_id ORDER BY t, event_code DESC) AS visit FROM marked)
SELECT phone_id, antenna_id, min(t) AS start_tick, first(event_code ORDER BY t, event_code DESC) = 0 AS attached,
       max(t) AS end_tick, last(event_code ORDER BY t, event_code DESC) = 1 AS detached, count(*) AS events
FROM numbered GROUP BY phone_id, antenna_id, visit
"""

HOURLY_ANTENNA_FLOWS_SQL = """
WITH places AS (
  SELECT phone_id, t // 60 AS hour, antenna_id FROM antenna_logs
  WHERE t IS NOT NULL AND antenna_id IS NOT NULL AND event_code IS NOT NULL
    AND phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND tile_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone_id, t // 60 ORDER BY t DESC, (event_code <> 1) DESC, antenna_id DESC,
                             event_code DESC, x DESC, y DESC, tile_id DESC) = 1)
SELECT a.hour, a.antenna_id AS from_antenna, b.antenna_id AS to_antenna, count(*) AS phones
FROM places a JOIN places b ON a.phone_id = b.phone_id AND b.hour = a.hour + 1 GROUP BY ALL
"""

ANTENNA_COVERAGE_SQL = """
WITH events AS (
  SELECT DISTINCT source_file, line_no, t, antenna_id, x, y FROM antenna_logs
  WHERE t IS NOT NULL AND antenna_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
sited AS (
  SELECT e.antenna_id, r.t AS since, sqrt((e.x - r.x) ** 2 + (e.y - r.y) ** 2) AS distance
  FROM events e ASOF LEFT JOIN (SELECT DISTINCT antenna_id, t, x, y FROM antenna_registry) r
    ON e.antenna_id = r.antenna_id AND e.t >= r.t)
SELECT antenna_id, count(*) AS events, count(since) AS sited_events, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM sited GROUP BY antenna_id
"""
