"""Batch jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet table per name: antenna_logs, feed_messages,
position_messages, position_store, antenna_registry and tile_grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.functions import codec, coords, timefmt
from celltrace.functions.parsing import clock_text_to_timestamp
from celltrace.functions.parsing import parse_delimited as parse_lines
from celltrace.operators import basic, counts, frames, movement, quality, ranking, windows
from celltrace.operators.quality import PARSED_MESSAGES_SQL, sql_int
from celltrace.schemas import DEFAULT_BASE_TIME, EVENT_COLUMNS, LOG_COLUMNS
from celltrace.session import use_utc
from celltrace.sources.files import read_table

# Parameters of the published queries.
SPLIT_TICK = 20
PROBE_TICK = 720
REFRESH_SPLIT_TICK = 2160
FIRST_ROWS = 500
REQUESTED_COLUMNS = ["phone_id", "t", "x", "y", "speed"]


def logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "antenna_logs")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages")


# Counts and means ---------------------------------------------------------

def mean_position(spark, tables_dir):
    """Mean logged position (metres) per phone over attach and still-attached events."""
    return counts.mean_position(logs(spark, tables_dir))


def antenna_load(spark, tables_dir):
    """Events per tick and antenna, detaches included."""
    return counts.antenna_load(logs(spark, tables_dir))


def events_per_tick(spark, tables_dir):
    return counts.events_per_tick(logs(spark, tables_dir))


def events_per_phone(spark, tables_dir):
    return counts.events_per_phone(logs(spark, tables_dir))


def row_count(spark, tables_dir):
    return counts.row_count(logs(spark, tables_dir))


def distinct_phones(spark, tables_dir):
    return counts.distinct_phones(logs(spark, tables_dir))


def max_tick(spark, tables_dir):
    return counts.max_tick(logs(spark, tables_dir))


def distinct_rows(spark, tables_dir):
    return counts.distinct_rows(logs(spark, tables_dir))


def quality_counts(spark, tables_dir):
    return counts.quality_counts(logs(spark, tables_dir))


def handover_counts(spark, tables_dir):
    """Handovers per phone: ticks with both a detach and an attach."""
    return counts.handover_counts(logs(spark, tables_dir))


def latest_per_phone(spark, tables_dir):
    """Last-seen table: each phone's newest complete event."""
    return ranking.latest_per_phone(logs(spark, tables_dir))


def tile_occupancy(spark, tables_dir):
    """Phones per tile, each phone placed by its latest complete event."""
    return counts.tile_occupancy(ranking.latest_per_phone(logs(spark, tables_dir)))


def keep_first(spark, tables_dir):
    """The first event in file order for each logged position."""
    return ranking.keep_first(logs(spark, tables_dir), ["x", "y"])


def tick_clock(spark, tables_dir):
    use_utc(spark)
    return ranking.tick_clock(logs(spark, tables_dir), DEFAULT_BASE_TIME)


def attach_timestamps(spark, tables_dir):
    use_utc(spark)
    events = logs(spark, tables_dir)
    return ranking.attach_timestamps(events, ranking.tick_clock(events, DEFAULT_BASE_TIME))


def add_minutes(spark, tables_dir):
    """Each distinct tick with base + t minutes."""
    use_utc(spark)
    ticks = logs(spark, tables_dir).where(F.col("t").isNotNull()).select("t").distinct()
    return ticks.select("t", timefmt.add_minutes(DEFAULT_BASE_TIME, F.col("t")).alias("ts"))


# Data quality -------------------------------------------------------------

def message_quality_report(spark, tables_dir):
    """Input messages per class: null, empty, header, complete, extra, malformed."""
    return quality.message_quality_report(feed(spark, tables_dir))


def tile_id_check(spark, tables_dir):
    """Logged rows whose reported tile disagrees with the grid tile of their position."""
    grid = quality.read_grid(read_table(spark, tables_dir, "tile_grid"))
    return quality.tile_id_check(logs(spark, tables_dir), grid)


# Frames -------------------------------------------------------------------

def ingestion_log(spark, tables_dir) -> DataFrame:
    use_utc(spark)
    return ranking.ingestion_log(logs(spark, tables_dir), DEFAULT_BASE_TIME)


def collect_positions(spark, tables_dir):
    return frames.collect_positions(logs(spark, tables_dir))


def tick_frames_records(spark, tables_dir):
    return frames.tick_frames_records(ingestion_log(spark, tables_dir))


def tick_frames_columnar(spark, tables_dir):
    return frames.tick_frames_columnar(ingestion_log(spark, tables_dir))


def explode_frames(spark, tables_dir):
    """Record frames unpacked back into one point per phone and tick."""
    return frames.explode_frames(tick_frames_records(spark, tables_dir))


# Row-level operators ------------------------------------------------------

def with_point(spark, tables_dir):
    df = logs(spark, tables_dir)
    x, y = F.col("x"), F.col("y")
    return df.select("source_file", "line_no", coords.point(x, y).alias("point"), coords.point_wkt(x, y).alias("wkt"))


def project_columns(spark, tables_dir):
    return basic.project_columns(logs(spark, tables_dir), REQUESTED_COLUMNS)


def rename_columns(spark, tables_dir):
    return basic.rename_columns(logs(spark, tables_dir).select(*EVENT_COLUMNS), basic.COMBINED_LOG_NAMES)


def with_constant(spark, tables_dir):
    return basic.with_constant(logs(spark, tables_dir).select("phone_id", "x", "y"), "key", 0)


def drop_detach_events(spark, tables_dir):
    return basic.drop_detach_events(logs(spark, tables_dir).select(*LOG_COLUMNS))


def at_tick(spark, tables_dir):
    return basic.at_tick(logs(spark, tables_dir).select(*LOG_COLUMNS), PROBE_TICK)


def split_at_tick(spark, tables_dir):
    return basic.label_split_at_tick(logs(spark, tables_dir).select(*LOG_COLUMNS), SPLIT_TICK)


def drop_incomplete(spark, tables_dir):
    return basic.drop_incomplete(logs(spark, tables_dir).select(*LOG_COLUMNS))


def sort_rows(spark, tables_dir):
    """Rows ordered by antenna, tick, file and line, numbered from 1."""
    return basic.sort_rows(logs(spark, tables_dir).select(*LOG_COLUMNS), ["antenna_id", "t", "source_file", "line_no"])


def first_rows(spark, tables_dir):
    """The 500 most recently updated stored positions."""
    store = read_table(spark, tables_dir, "position_store").select("phone_key", "x", "y", "updated_at")
    order = [F.col("updated_at").desc_nulls_last(), F.col("phone_key").asc_nulls_last(),
             F.col("x").asc_nulls_last(), F.col("y").asc_nulls_last()]
    return basic.first_rows(store, FIRST_ROWS, order)


def union_all(spark, tables_dir):
    """Event rows and registry rows appended by column name."""
    return basic.union_all(logs(spark, tables_dir).select(*EVENT_COLUMNS), read_table(spark, tables_dir, "antenna_registry"))


def scale_coordinates(spark, tables_dir):
    df = logs(spark, tables_dir)
    return df.select("source_file", "line_no", coords.to_km(F.col("x")).alias("x"), coords.to_km(F.col("y")).alias("y"))


# Messages -----------------------------------------------------------------

def parse_delimited(spark, tables_dir):
    """Input message lines split into typed event fields."""
    return parse_lines(feed(spark, tables_dir), keep=["topic_partition", "msg_offset"])


def parse_timestamp(spark, tables_dir):
    use_utc(spark)
    parsed = parse_lines(feed(spark, tables_dir), keep=["topic_partition", "msg_offset"])
    return parsed.select("topic_partition", "msg_offset", clock_text_to_timestamp(F.col("timestamp")).alias("event_time"))


def format_timestamp(spark, tables_dir):
    use_utc(spark)
    return feed(spark, tables_dir).select(
        "topic_partition", "msg_offset", timefmt.format_clock(F.col("arrival_ts")).alias("arrival_text")
    )


def cast_columns(spark, tables_dir):
    return codec.cast_columns(read_table(spark, tables_dir, "position_store"))


def encode_messages(spark, tables_dir):
    """The last-seen table as keyed JSON messages."""
    return codec.encode_messages(ranking.latest_per_phone(logs(spark, tables_dir)), "phone_id", EVENT_COLUMNS)


def decode_messages(spark, tables_dir):
    msgs = read_table(spark, tables_dir, "position_messages")
    return codec.decode_messages(msgs, keep=["topic_partition", "msg_offset"])


# Event-time windows -------------------------------------------------------

def tumbling_mean_position(spark, tables_dir):
    use_utc(spark)
    return windows.windowed_mean(windows.kept_timed_rows(feed(spark, tables_dir)), "1 minute")


def sliding_mean_position(spark, tables_dir):
    use_utc(spark)
    return windows.windowed_mean(windows.kept_timed_rows(feed(spark, tables_dir)), "2 minutes", "1 minute")


def tick_frames_records_sharded(spark, tables_dir):
    """Per-tick record frames in parts of ten records."""
    return frames.tick_frame_parts(logs(spark, tables_dir))


def antenna_sites_at_tick(spark, tables_dir):
    """The registered site of each antenna halfway through the log."""
    return ranking.antenna_sites_at(read_table(spark, tables_dir, "antenna_registry"), REFRESH_SPLIT_TICK)


# Movement -----------------------------------------------------------------

def phone_visits(spark, tables_dir):
    """Each phone's visits to antennas."""
    return movement.phone_visits(logs(spark, tables_dir))


def hourly_antenna_flows(spark, tables_dir):
    """Phones that went from antenna to antenna between consecutive hours."""
    return movement.hourly_antenna_flows(logs(spark, tables_dir))


def antenna_coverage(spark, tables_dir):
    """How far from its site each antenna serves phones."""
    return movement.antenna_coverage(logs(spark, tables_dir), read_table(spark, tables_dir, "antenna_registry"))


# Expected-result SQL (DuckDB, over views named after the tables) ------------------

ADD_MINUTES_SQL = """
SELECT DISTINCT t, TIMESTAMP '2024-01-01 00:00:00' + to_minutes(CAST(t AS BIGINT)) AS ts
FROM antenna_logs WHERE t IS NOT NULL
"""

WITH_POINT_SQL = """
SELECT source_file, line_no,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN {'x': x, 'y': y} END AS point,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN printf('POINT (%.6f %.6f)', x, y) END AS wkt
FROM antenna_logs
"""

SCALE_COORDINATES_SQL = "SELECT source_file, line_no, x / 1000.0 AS x, y / 1000.0 AS y FROM antenna_logs"

PARSE_DELIMITED_SQL = f"""
SELECT topic_partition, msg_offset, t, antenna_id, event_code, phone_id, x, y, tile_id, timestamp
FROM ({PARSED_MESSAGES_SQL})
"""

PARSE_TIMESTAMP_SQL = f"SELECT topic_partition, msg_offset, event_time FROM ({PARSED_MESSAGES_SQL})"

FORMAT_TIMESTAMP_SQL = """
SELECT topic_partition, msg_offset, strftime(arrival_ts AT TIME ZONE 'UTC', '%m-%d-%Y %H:%M:%S') AS arrival_text
FROM feed_messages
"""

CAST_COLUMNS_SQL = f"""
SELECT phone_key, {sql_int('phone_key', 'BIGINT')} AS phone_id, x, y FROM position_store
"""

DECODE_MESSAGES_SQL = """
SELECT topic_partition, msg_offset,
       CASE WHEN regexp_full_match(pid, '[+-]?[0-9]+') THEN TRY_CAST(pid AS BIGINT) END AS phone_id,
       x, y
FROM (
  SELECT topic_partition, msg_offset,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN
           CASE json_type(value, '$.PhoneId') WHEN 'VARCHAR' THEN value ->> '$.PhoneId'
                WHEN 'BIGINT' THEN value ->> '$.PhoneId' WHEN 'UBIGINT' THEN value ->> '$.PhoneId' END END AS pid,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              AND json_type(value, '$.x') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(value ->> '$.x' AS DOUBLE) END AS x,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              AND json_type(value, '$.y') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(value ->> '$.y' AS DOUBLE) END AS y
  FROM position_messages
)
"""

_KEPT_TIMED_SQL = f"""
SELECT * FROM ({PARSED_MESSAGES_SQL})
WHERE event_code IS NOT NULL AND event_code <> 1 AND event_time IS NOT NULL
"""

TUMBLING_MEAN_POSITION_SQL = f"""
SELECT phone_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       avg(x) / 1000 AS x, avg(y) / 1000 AS y
FROM ({_KEPT_TIMED_SQL}) GROUP BY ALL
"""

SLIDING_MEAN_POSITION_SQL = f"""
SELECT phone_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
       avg(x) / 1000 AS x, avg(y) / 1000 AS y
FROM (
  SELECT phone_id, x, y, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start FROM ({_KEPT_TIMED_SQL})
  UNION ALL
  SELECT phone_id, x, y, time_bucket(INTERVAL 1 MINUTE, event_time) - INTERVAL 1 MINUTE FROM ({_KEPT_TIMED_SQL})
) GROUP BY phone_id, window_start
"""

ANTENNA_SITES_AT_TICK_SQL = """
SELECT antenna_id, t, x, y, mno_id, tile_id FROM antenna_registry WHERE t <= 2160
QUALIFY row_number() OVER (PARTITION BY antenna_id ORDER BY t DESC) = 1
"""

EXPLODE_FRAMES_SQL = f"""
SELECT t, CAST(phone_id AS VARCHAR) AS phone_key, x / 1000 AS x, y / 1000 AS y FROM ({ranking.INGESTION_LOG_SQL})
"""
