"""Top-1 per key, ordered de-duplication and the tick clock.

"First" and "latest" rows are found with ``min``/``max`` over a struct whose
leading fields are the ordering. These are ordinary aggregates with map-side
partial results, so a key holding a third of all rows is reduced inside each
task before the shuffle instead of being sorted in one task, as a
``row_number`` window partitioned by that key would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions.timefmt import add_minutes, format_clock
from celltrace.operators.basic import drop_incomplete
from celltrace.operators.joins import join_dimension
from celltrace.schemas import DEFAULT_BASE_TIME, DETACH, EVENT_COLUMNS


def pick_by(df: DataFrame, keys: list[str], order: list[Column], payload: list[str],
            latest: bool = True) -> DataFrame:
    """One row per key: the greatest (``latest``) or least row by ``order``.

    Ties on ``order`` are broken by ``payload`` values, so the result does not
    depend on partitioning.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    agg = F.max if latest else F.min
    best = agg(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def last_seen_order() -> list[Column]:
    """Newest first by tick; in a same-tick handover the attach beats the detach."""
    return [F.col("t"), F.col("event_code") != DETACH, F.col("antenna_id"), F.col("event_code"),
            F.col("x"), F.col("y"), F.col("tile_id")]


def latest_per_phone(df: DataFrame) -> DataFrame:
    """Last-seen table: each phone's greatest complete event, seven columns."""
    complete = drop_incomplete(df.select(*EVENT_COLUMNS))
    others = [c for c in EVENT_COLUMNS if c != "phone_id"]
    out = pick_by(complete, ["phone_id"], last_seen_order(), others, latest=True)
    return out.select(*EVENT_COLUMNS)


def refresh_last_seen(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a last-seen table; the newest complete event per phone wins.

    The rule is a max, so the merge is idempotent and independent of batch order.
    """
    return latest_per_phone(base.select(*EVENT_COLUMNS).unionByName(drop_incomplete(batch.select(*EVENT_COLUMNS))))


def file_order() -> list[Column]:
    return [F.col("source_file"), F.col("line_no")]


def keep_first(df: DataFrame, keys: list[str]) -> DataFrame:
    """The first row in file order (source_file, line_no) for each value of ``keys``."""
    payload = [c for c in df.columns if c not in keys]
    out = pick_by(df, keys, file_order(), payload, latest=False)
    return out.select(*df.columns)


def antenna_sites_at(registry: DataFrame, tick: int) -> DataFrame:
    """Each antenna's registration that holds at ``tick``: the newest not after it."""
    site = F.max(F.struct("t", "x", "y", "mno_id", "tile_id")).alias("site")
    return registry.where(F.col("t") <= tick).groupBy("antenna_id").agg(site).select("antenna_id", "site.*")


def antenna_map(df: DataFrame) -> DataFrame:
    """Approximate antenna locations by three ordered de-duplication passes.

    In file order: drop repeated (antenna_id, x, y) triples, keep the first row
    per position, then the first row per antenna. The first row of a position
    is always the first of its triple, so the first two passes are one
    first-per-position aggregate. The result holds a logged phone position per
    antenna; writers sort it by antenna id.
    """
    rows = df.select("source_file", "line_no", "antenna_id", "x", "y")
    per_position = pick_by(rows, ["x", "y"], file_order(), ["source_file", "line_no", "antenna_id"], latest=False)
    per_antenna = pick_by(per_position, ["antenna_id"], file_order(), ["x", "y"], latest=False)
    return per_antenna.select("antenna_id", "x", "y")


def tick_clock(df: DataFrame, base: str = DEFAULT_BASE_TIME, t: str = "t") -> DataFrame:
    """Each distinct non-null tick with base + i minutes, i its rank from 0.

    Gaps between ticks close up. The rank runs over the distinct ticks only,
    whose number is bounded by the simulated time span, not by the row count.
    """
    ticks = df.where(F.col(t).isNotNull()).select(F.col(t).alias("t")).distinct()
    rank = F.row_number().over(Window.orderBy("t")) - 1
    return ticks.select("t", add_minutes(base, rank).alias("timestamp"))


def attach_timestamps(events: DataFrame, clock: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Inner join on t giving each event its tick's clock time."""
    kwargs = {} if max_broadcast_rows is None else {"max_broadcast_rows": max_broadcast_rows}
    joined = join_dimension(events, clock.select("t", "timestamp"), "t", **kwargs)
    return joined.select(*events.columns, "timestamp")


def ingestion_log(events: DataFrame, base: str = DEFAULT_BASE_TIME) -> DataFrame:
    """Events with a non-null tick plus their tick's clock time as 'MM-dd-yyyy HH:mm:ss' text."""
    ev = events.select(*EVENT_COLUMNS)
    joined = attach_timestamps(ev, tick_clock(ev, base))
    return joined.select(*EVENT_COLUMNS, format_clock(F.col("timestamp")).alias("timestamp"))


LAST_SEEN_SQL_TEMPLATE = """
SELECT t, antenna_id, event_code, phone_id, x, y, tile_id FROM (
  SELECT *, row_number() OVER (
      PARTITION BY phone_id
      ORDER BY t DESC, (event_code <> 1) DESC, antenna_id DESC, event_code DESC,
               x DESC, y DESC, tile_id DESC) AS rn
  FROM {source}
  WHERE t IS NOT NULL AND antenna_id IS NOT NULL AND event_code IS NOT NULL
    AND phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND tile_id IS NOT NULL
) WHERE rn = 1
"""

LATEST_PER_PHONE_SQL = LAST_SEEN_SQL_TEMPLATE.format(source="antenna_logs")

TILE_OCCUPANCY_SQL = (
    "SELECT tile_id, count(*) AS phones FROM (" + LATEST_PER_PHONE_SQL + ") GROUP BY tile_id"
)

# Merging the older half into the last-seen table of the newer half gives the
# last-seen table of all complete rows.
REFRESH_LAST_SEEN_SQL = LAST_SEEN_SQL_TEMPLATE.format(
    source="(" + LAST_SEEN_SQL_TEMPLATE.format(source="(SELECT * FROM antenna_logs WHERE t > 2160)")
    + " UNION ALL SELECT t, antenna_id, event_code, phone_id, x, y, tile_id FROM antenna_logs WHERE t <= 2160)"
)

KEEP_FIRST_SQL = """
SELECT source_file, line_no, t, antenna_id, event_code, phone_id, x, y, tile_id FROM (
  SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY source_file, line_no) AS rn
  FROM antenna_logs
) WHERE rn = 1
"""

ANTENNA_MAP_SQL = """
WITH pass1 AS (
  SELECT * FROM (
    SELECT source_file, line_no, antenna_id, x, y,
           row_number() OVER (PARTITION BY antenna_id, x, y ORDER BY source_file, line_no) AS rn
    FROM antenna_logs) WHERE rn = 1
), pass2 AS (
  SELECT * FROM (
    SELECT source_file, line_no, antenna_id, x, y,
           row_number() OVER (PARTITION BY x, y ORDER BY source_file, line_no) AS rn
    FROM pass1) WHERE rn = 1
), pass3 AS (
  SELECT * FROM (
    SELECT antenna_id, x, y,
           row_number() OVER (PARTITION BY antenna_id ORDER BY source_file, line_no) AS rn
    FROM pass2) WHERE rn = 1
)
SELECT antenna_id, x, y FROM pass3 ORDER BY antenna_id NULLS LAST
"""

TICK_CLOCK_SQL = """
SELECT t, TIMESTAMP '2024-01-01 00:00:00' + to_minutes(CAST(row_number() OVER (ORDER BY t) - 1 AS BIGINT))
       AS timestamp
FROM (SELECT DISTINCT t FROM antenna_logs WHERE t IS NOT NULL)
"""

ATTACH_TIMESTAMPS_SQL = """
SELECT l.source_file, l.line_no, l.t, l.antenna_id, l.event_code, l.phone_id, l.x, l.y, l.tile_id,
       c.timestamp
FROM antenna_logs l JOIN (""" + TICK_CLOCK_SQL + """) c ON l.t = c.t
"""

INGESTION_LOG_SQL = """
SELECT l.t, l.antenna_id, l.event_code, l.phone_id, l.x, l.y, l.tile_id,
       strftime(c.timestamp, '%m-%d-%Y %H:%M:%S') AS timestamp
FROM antenna_logs l JOIN (""" + TICK_CLOCK_SQL + """) c ON l.t = c.t
"""
