"""Data-quality checks on input messages and reported tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions.coords import expected_tile
from celltrace.functions.parsing import parse_delimited, strip_space
from celltrace.schemas import MESSAGE_FIELDS, MESSAGE_HEADER

GRID_COLUMNS = ["origin_x", "origin_y", "tile_dim_x", "tile_dim_y", "tiles_x", "tiles_y"]


def message_quality_report(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages per class (null, empty, header, complete, extra, malformed); first match wins.

    The counts sum to the number of messages.
    """
    parsed = parse_delimited(messages, value_col, keep=[value_col], diagnostics=True)
    value = F.col(value_col)
    fields_ok = F.col("event_time").isNotNull()
    for name, _ in MESSAGE_FIELDS:
        fields_ok = fields_ok & F.col(name).isNotNull()
    cls = (
        F.when(value.isNull(), "null")
        .when(value == "", "empty")
        .when(strip_space(value) == MESSAGE_HEADER, "header")
        .when((F.col("n_fields") == 8) & fields_ok, "complete")
        .when((F.col("n_fields") > 8) & fields_ok, "extra")
        .otherwise("malformed")
    )
    return parsed.select(cls.alias("class")).groupBy("class").agg(F.count(F.lit(1)).alias("messages"))


def read_grid(grid: DataFrame) -> dict:
    """The single row of a tile-grid table as a dict of parameters."""
    rows = grid.select(*GRID_COLUMNS).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"a tile grid has exactly one row, found {len(rows)}")
    return rows[0].asDict()


def tile_id_check(logs: DataFrame, grid: dict) -> DataFrame:
    """Rows with a position whose reported tile differs from the grid's tile for it."""
    exp = expected_tile(F.col("x"), F.col("y"), {k: F.lit(v) for k, v in grid.items()})
    return (
        logs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("source_file", "line_no", "x", "y", "tile_id", exp.alias("expected_tile"))
        .where(~F.col("tile_id").eqNullSafe(F.col("expected_tile")))
    )


# DuckDB forms of the strict field parsers (same rules as functions.parsing).
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_int(expr: str, type_name: str = "INTEGER") -> str:
    s = sql_strip(expr)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {type_name}) END)"


def sql_double(expr: str) -> str:
    s = sql_strip(expr)
    d = (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({s} AS DOUBLE) END)")
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def sql_clock(expr: str) -> str:
    s = sql_strip(expr)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%m-%d-%Y %H:%M:%S') END)")


def sql_field(i: int) -> str:
    return f"(string_split(value, ','))[{i + 1}]"


# Parsed input messages; a view shared by several expected-result queries.
PARSED_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, value, arrival_ts,
       {sql_int(sql_field(0))} AS t,
       {sql_int(sql_field(1))} AS antenna_id,
       {sql_int(sql_field(2))} AS event_code,
       {sql_int(sql_field(3), 'BIGINT')} AS phone_id,
       {sql_double(sql_field(4))} AS x,
       {sql_double(sql_field(5))} AS y,
       {sql_int(sql_field(6))} AS tile_id,
       CASE WHEN {sql_strip(sql_field(7))} NOT IN ('', 'timestamp') THEN {sql_field(7)} END AS timestamp,
       {sql_clock(sql_field(7))} AS event_time,
       len(string_split(value, ',')) AS n_fields
FROM feed_messages
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
SELECT class, count(*) AS messages FROM (
  SELECT CASE
    WHEN value IS NULL THEN 'null'
    WHEN value = '' THEN 'empty'
    WHEN {sql_strip('value')} = '{MESSAGE_HEADER}' THEN 'header'
    WHEN n_fields = 8 AND t IS NOT NULL AND antenna_id IS NOT NULL AND event_code IS NOT NULL
         AND phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND tile_id IS NOT NULL
         AND event_time IS NOT NULL THEN 'complete'
    WHEN n_fields > 8 AND t IS NOT NULL AND antenna_id IS NOT NULL AND event_code IS NOT NULL
         AND phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND tile_id IS NOT NULL
         AND event_time IS NOT NULL THEN 'extra'
    ELSE 'malformed' END AS class
  FROM ({PARSED_MESSAGES_SQL})
) GROUP BY class
"""

TILE_ID_CHECK_SQL = """
SELECT source_file, line_no, x, y, tile_id, expected_tile FROM (
  SELECT l.source_file, l.line_no, l.x, l.y, l.tile_id,
         CASE WHEN floor((l.x - g.origin_x) / g.tile_dim_x) >= 0
               AND floor((l.x - g.origin_x) / g.tile_dim_x) < g.tiles_x
               AND floor((l.y - g.origin_y) / g.tile_dim_y) >= 0
               AND floor((l.y - g.origin_y) / g.tile_dim_y) < g.tiles_y
              THEN CAST(floor((l.y - g.origin_y) / g.tile_dim_y) * g.tiles_x
                        + floor((l.x - g.origin_x) / g.tile_dim_x) AS INTEGER) END AS expected_tile
  FROM antenna_logs l, tile_grid g
  WHERE l.x IS NOT NULL AND l.y IS NOT NULL
) WHERE tile_id IS DISTINCT FROM expected_tile
"""
