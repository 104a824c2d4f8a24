"""Aggregations over the event log: means, counts and data-quality totals.

Every aggregate here is decomposable (count, sum, min, max), so Spark combines
partial results inside each task before the shuffle; a hot antenna or a busy
phone adds rows to one partial buffer, not to one reducer's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions.coords import to_km
from celltrace.operators.basic import drop_detach_events
from celltrace.schemas import ATTACH, DETACH, EVENT_COLUMNS


def mean_position(df: DataFrame, phone: str = "phone_id", code: str = "event_code",
                  km: bool = False) -> DataFrame:
    """Mean position per phone over attach and still-attached events.

    Means are taken in metres and then scaled, so ``km=True`` divides the mean
    by 1000. A null phone id is one group; a phone with only detaches is absent.
    """
    kept = drop_detach_events(df, code)
    mx, my = F.avg("x"), F.avg("y")
    if km:
        mx, my = to_km(mx), to_km(my)
    return kept.groupBy(F.col(phone).alias("phone_id")).agg(mx.alias("x"), my.alias("y"))


def count_by(df: DataFrame, keys: list[str], name: str = "events") -> DataFrame:
    """Rows per distinct key combination, nulls forming their own values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def antenna_load(df: DataFrame) -> DataFrame:
    """Events per tick and antenna, detaches and repeated rows included."""
    return count_by(df, ["t", "antenna_id"])


def events_per_tick(df: DataFrame) -> DataFrame:
    return count_by(df, ["t"])


def events_per_phone(df: DataFrame) -> DataFrame:
    return count_by(df, ["phone_id"])


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_phones(df: DataFrame, phone: str = "phone_id") -> DataFrame:
    """Distinct phone ids, a null id counting as one phone when present."""
    has_null = F.coalesce(F.max(F.col(phone).isNull().cast("long")), F.lit(0))
    return df.agg((F.count_distinct(phone) + has_null).alias("phones"))


def max_tick(df: DataFrame) -> DataFrame:
    return df.agg(F.max("t").alias("max_t"))


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact duplicates removed over ``columns`` (the seven event columns by default)."""
    return df.select(*(columns or EVENT_COLUMNS)).distinct()


def quality_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Total, distinct and complete row counts in one grouped pass."""
    columns = columns or EVENT_COLUMNS
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).withColumn("complete", complete)
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("complete"), F.col("n")).otherwise(0)), F.lit(0)).cast("long")
        .alias("complete_rows"),
    )


def handover_counts(df: DataFrame) -> DataFrame:
    """Handovers per phone: ticks in which the phone both detached and attached.

    Two decomposable aggregations: flags per (phone, tick), then a count per
    phone, each combined map-side before its shuffle.
    """
    code = F.col("event_code")
    per_tick = df.where(F.col("phone_id").isNotNull() & F.col("t").isNotNull()).groupBy("phone_id", "t").agg(
        F.max((code == DETACH).cast("int")).alias("_detach"), F.max((code == ATTACH).cast("int")).alias("_attach")
    )
    both = per_tick.where((F.col("_detach") == 1) & (F.col("_attach") == 1))
    return both.groupBy("phone_id").agg(F.count(F.lit(1)).alias("handovers"))


def tile_occupancy(last_seen: DataFrame) -> DataFrame:
    """Phones per tile, from a last-seen table (one row per phone)."""
    return last_seen.groupBy("tile_id").agg(F.count(F.lit(1)).alias("phones"))


def move_occupancy(occupancy: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Phones per tile once the last-seen rows ``before`` have become ``after``; empty tiles go."""
    moves = before.select("tile_id", F.lit(-1).alias("phones")).unionByName(after.select("tile_id", F.lit(1).alias("phones")))
    return (occupancy.unionByName(moves).groupBy("tile_id").agg(F.sum("phones").cast("long").alias("phones"))
            .where("phones > 0"))


MEAN_POSITION_SQL = """
SELECT phone_id, avg(x) AS x, avg(y) AS y
FROM antenna_logs WHERE event_code IS NOT NULL AND event_code <> 1
GROUP BY phone_id
"""

ANTENNA_LOAD_SQL = "SELECT t, antenna_id, count(*) AS events FROM antenna_logs GROUP BY t, antenna_id"

EVENTS_PER_TICK_SQL = "SELECT t, count(*) AS events FROM antenna_logs GROUP BY t"

EVENTS_PER_PHONE_SQL = "SELECT phone_id, count(*) AS events FROM antenna_logs GROUP BY phone_id"

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM antenna_logs"

DISTINCT_PHONES_SQL = "SELECT count(*) AS phones FROM (SELECT DISTINCT phone_id FROM antenna_logs)"

MAX_TICK_SQL = "SELECT max(t) AS max_t FROM antenna_logs"

DISTINCT_ROWS_SQL = """
SELECT DISTINCT t, antenna_id, event_code, phone_id, x, y, tile_id FROM antenna_logs
"""

QUALITY_COUNTS_SQL = """
SELECT count(*) AS total,
       (SELECT count(*) FROM (SELECT DISTINCT t, antenna_id, event_code, phone_id, x, y, tile_id
                              FROM antenna_logs)) AS distinct_rows,
       count(*) FILTER (WHERE t IS NOT NULL AND antenna_id IS NOT NULL AND event_code IS NOT NULL
                        AND phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
                        AND tile_id IS NOT NULL) AS complete_rows
FROM antenna_logs
"""

HANDOVER_COUNTS_SQL = """
SELECT phone_id, count(*) AS handovers FROM (
  SELECT phone_id, t FROM antenna_logs
  WHERE phone_id IS NOT NULL AND t IS NOT NULL
  GROUP BY phone_id, t
  HAVING bool_or(event_code = 1) AND bool_or(event_code = 0)
) GROUP BY phone_id
"""
