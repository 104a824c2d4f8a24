"""Row-level operators: projection, renaming, filters, unions, ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.schemas import DETACH
from celltrace.session import shared_root

# Names of the combined log, bound to the event columns by position.
COMBINED_LOG_NAMES = ["t", "Antenna_Id", "Event_code", "Device_ID", "x", "y", "Tile_ID"]


def project_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the requested columns that exist, in the table's own order."""
    wanted = set(names)
    return df.select(*[c for c in df.columns if c in wanted])


def rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position."""
    return df.toDF(*names)


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a literal column, for example a key that puts every row in one group."""
    return df.withColumn(name, F.lit(value))


def drop_detach_events(df: DataFrame, code: str = "event_code") -> DataFrame:
    """Keep attach and still-attached events; detaches and rows without a code go."""
    c = F.col(code)
    return df.where(c.isNotNull() & (c != DETACH))


def at_tick(df: DataFrame, tick: int, t: str = "t") -> DataFrame:
    """Rows of one tick; a null tick never matches."""
    return df.where(F.col(t) == tick)


def split_at_tick(df: DataFrame, tick: int, t: str = "t") -> tuple[DataFrame, DataFrame]:
    """(rows with t <= tick, rows with t > tick); rows with a null tick are in neither."""
    return df.where(F.col(t) <= tick), df.where(F.col(t) > tick)


def label_split_at_tick(df: DataFrame, tick: int, t: str = "t") -> DataFrame:
    """Both halves of ``split_at_tick`` in one pass, tagged 'early' or 'late' in ``side``."""
    side = F.when(F.col(t) <= tick, F.lit("early")).otherwise(F.lit("late"))
    return df.where(F.col(t).isNotNull()).select(side.alias("side"), *df.columns)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove rows with a null in any of ``columns`` (all by default)."""
    return df.na.drop("any", subset=columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         start: int = 1) -> DataFrame:
    """Number rows consecutively in ``order``, without moving all rows to one task.

    The table is range-partitioned and sorted, then written once to the
    checkpoint folder so that partition contents are fixed. Each partition's
    row count is small metadata (one row per partition), from which every row
    gets its partition's starting offset.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per partition: the broadcast side is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(start)).alias(name)
    return out.select(pos, *df.columns)


def sort_rows(df: DataFrame, keys: list[str], ascending: bool = True) -> DataFrame:
    """Sort by ``keys`` with nulls last, numbering rows from 1 in ``position``."""
    order = [F.col(k).asc_nulls_last() if ascending else F.col(k).desc_nulls_last() for k in keys]
    return with_global_position(df, order)


def first_rows(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in a stated order (a per-task top-n, then a merge)."""
    return df.orderBy(*order).limit(n)


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY antenna_id ASC NULLS LAST, t ASC NULLS LAST,
                          source_file ASC NULLS LAST, line_no ASC NULLS LAST) AS position,
       source_file, line_no, t, antenna_id, event_code, phone_id, x, y, tile_id
FROM antenna_logs
"""

PROJECT_COLUMNS_SQL = "SELECT t, phone_id, x, y FROM antenna_logs"

RENAME_COLUMNS_SQL = """
SELECT t, antenna_id AS Antenna_Id, event_code AS Event_code, phone_id AS Device_ID,
       x, y, tile_id AS Tile_ID
FROM antenna_logs
"""

WITH_CONSTANT_SQL = "SELECT phone_id, x, y, CAST(0 AS INTEGER) AS key FROM antenna_logs"

DROP_DETACH_EVENTS_SQL = """
SELECT source_file, line_no, t, antenna_id, event_code, phone_id, x, y, tile_id
FROM antenna_logs WHERE event_code IS NOT NULL AND event_code <> 1
"""

AT_TICK_SQL = """
SELECT source_file, line_no, t, antenna_id, event_code, phone_id, x, y, tile_id
FROM antenna_logs WHERE t = 720
"""

SPLIT_AT_TICK_SQL = """
SELECT CASE WHEN t <= 20 THEN 'early' ELSE 'late' END AS side,
       source_file, line_no, t, antenna_id, event_code, phone_id, x, y, tile_id
FROM antenna_logs WHERE t IS NOT NULL
"""

DROP_INCOMPLETE_SQL = """
SELECT source_file, line_no, t, antenna_id, event_code, phone_id, x, y, tile_id
FROM antenna_logs
WHERE source_file IS NOT NULL AND line_no IS NOT NULL AND t IS NOT NULL
  AND antenna_id IS NOT NULL AND event_code IS NOT NULL AND phone_id IS NOT NULL
  AND x IS NOT NULL AND y IS NOT NULL AND tile_id IS NOT NULL
"""

UNION_ALL_SQL = """
SELECT t, antenna_id, event_code, phone_id, x, y, tile_id, CAST(NULL AS INTEGER) AS mno_id
FROM antenna_logs
UNION ALL
SELECT t, antenna_id, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), x, y, tile_id, mno_id
FROM antenna_registry
"""

FIRST_ROWS_SQL = """
SELECT phone_key, x, y, updated_at FROM position_store
ORDER BY updated_at DESC, phone_key ASC NULLS LAST, x ASC NULLS LAST, y ASC NULLS LAST
LIMIT 500
"""
