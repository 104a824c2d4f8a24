"""Jobs that publish or persist results: topics, CSV and JSON files, versioned tables.

Each job writes through the sink it names and returns what a reader of that
sink gets back, so the returned rows are the published ones. Outputs go to a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.codec import decode_text, json_value, key_text
from celltrace.functions.coords import to_km
from celltrace.functions.parsing import parse_delimited, strict_integer
from celltrace.operators import basic, counts, merge, ranking
from celltrace.operators.quality import PARSED_MESSAGES_SQL
from celltrace.operators.ranking import ANTENNA_MAP_SQL, INGESTION_LOG_SQL
from celltrace.plans.analytics import REFRESH_SPLIT_TICK, ingestion_log, logs
from celltrace.schemas import EVENT_COLUMNS, INGESTION_SCHEMA, LOG_COLUMNS, LOG_SCHEMA, REGISTRY_SCHEMA
from celltrace.session import work_dir
from celltrace.sinks.files import write_csv as write_csv_folder
from celltrace.sinks.files import write_json_array
from celltrace.sinks.files import write_partitioned as write_by_value
from celltrace.sources.files import read_partitioned_csv, read_table, scan_csv_typed, scan_json_records
from celltrace.sources.topics import FileTopic, publish, read_topic
from celltrace.sources.versioned import VersionedTable

# JSON schema of a phone position message.
POSITION_MESSAGE_SCHEMA = "PhoneId STRING, x DOUBLE, y DOUBLE"


def payload_text(df: DataFrame, column: str = "value"):
    """Message payloads as text: bytes are decoded as UTF-8, text passes through."""
    if isinstance(df.schema[column].dataType, T.BinaryType):
        return decode_text(F.col(column))
    return F.col(column)


def position_means(messages: DataFrame) -> DataFrame:
    """Parse CSV messages, drop detaches, mean position per phone in km."""
    lines = messages.select(payload_text(messages).alias("value"))
    return counts.mean_position(parse_delimited(lines), km=True)


def position_messages(means: DataFrame) -> DataFrame:
    """Keyed JSON messages: key the phone id as text, value {PhoneId, x, y}."""
    return means.select(
        key_text(F.col("phone_id")).alias("key"),
        json_value(F.col("phone_id").alias("PhoneId"), "x", "y").alias("value"),
    )


def decode_positions(messages: DataFrame) -> DataFrame:
    """phone_key, phone_id, x, y of published position messages."""
    m = F.from_json(F.col("value"), POSITION_MESSAGE_SCHEMA)
    return messages.select(
        F.col("key").alias("phone_key"),
        strict_integer(m.PhoneId, "bigint").alias("phone_id"),
        m.x.alias("x"),
        m.y.alias("y"),
    )


def track_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: CSV messages in, each phone's mean position in km out as keyed JSON.

    The means are published to a topic, one message per phone; the result is
    the topic read back and decoded.
    """
    topic = FileTopic(work_dir(spark, "positions"))
    publish(position_messages(position_means(read_table(spark, tables_dir, "feed_messages"))), topic)
    return decode_positions(read_topic(spark, topic)).select("phone_id", "x", "y")


def publish_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-detach event's position in km, in tick order, one message per event keyed by tick."""
    kept = basic.drop_detach_events(logs(spark, tables_dir))
    msgs = kept.orderBy(F.col("t").asc_nulls_last()).select(
        key_text(F.col("t")).alias("key"),
        json_value("t", F.col("phone_id").alias("PhoneId"), to_km(F.col("x")).alias("x"),
                   to_km(F.col("y")).alias("y")).alias("value"),
    )
    topic = FileTopic(work_dir(spark, "events-by-tick"))
    publish(msgs, topic)
    m = F.from_json(F.col("value"), "t INT, PhoneId BIGINT, x DOUBLE, y DOUBLE")
    back = read_topic(spark, topic).select("key", m.t.alias("t"), m.PhoneId.alias("phone_id"), m.x.alias("x"), m.y.alias("y"))
    return back.orderBy(F.col("t").asc_nulls_last())


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log written as a CSV folder with headers and read back under its schema."""
    path = work_dir(spark, "log-csv")
    write_csv_folder(logs(spark, tables_dir).select(*LOG_COLUMNS), path)
    return scan_csv_typed(spark, path, LOG_SCHEMA)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingestion log written as one CSV folder per tick and read back, t from the folder name."""
    path = work_dir(spark, "log-by-tick")
    write_by_value(ingestion_log(spark, tables_dir), path, "t")
    data_fields = [f for f in INGESTION_SCHEMA.fields if f.name != "t"]
    schema = T.StructType([*data_fields, T.StructField("t", T.IntegerType())])
    back = read_partitioned_csv(spark, path, schema)
    return back.select(*[f.name for f in INGESTION_SCHEMA.fields])


ANTENNA_RECORD_SCHEMA = "Antenna_Id INT, x DOUBLE, y DOUBLE"


def write_antenna_map(amap: DataFrame, path: str) -> None:
    """The antenna map as one JSON array of {Antenna_Id, x, y}, sorted by id, null id last."""
    recs = amap.select(F.col("antenna_id").alias("Antenna_Id"), "x", "y")
    write_json_array(recs, path, [F.col("Antenna_Id").asc_nulls_last(), F.col("x").asc_nulls_last(),
                                  F.col("y").asc_nulls_last()])


def antenna_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate antenna locations from logged positions, written as a JSON array file."""
    path = work_dir(spark, "antenna-map")
    write_antenna_map(ranking.antenna_map(logs(spark, tables_dir)), path)
    back = scan_json_records(spark, path, ANTENNA_RECORD_SCHEMA)
    return back.select(F.col("Antenna_Id").alias("antenna_id"), "x", "y")


def write_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The antenna map's JSON array file read back, with each element's index."""
    path = work_dir(spark, "antenna-map")
    write_antenna_map(ranking.antenna_map(logs(spark, tables_dir)), path)
    back = scan_json_records(spark, path, ANTENNA_RECORD_SCHEMA)
    # A single JSON array file is one partition, so ids count elements from 0.
    return back.select(
        F.monotonically_increasing_id().alias("position"),
        F.col("Antenna_Id").alias("antenna_id"), "x", "y",
    )


def write_message_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The antenna registry published in one batch write, one keyed JSON message per row."""
    reg = read_table(spark, tables_dir, "antenna_registry")
    msgs = reg.select(key_text(F.col("antenna_id")).alias("key"),
                      json_value("antenna_id", "t", "x", "y", "mno_id", "tile_id").alias("value"))
    topic = FileTopic(work_dir(spark, "registry-topic"))
    publish(msgs, topic)
    m = F.from_json(F.col("value"), REGISTRY_SCHEMA)
    return read_topic(spark, topic).select("key", m.antenna_id.alias("antenna_id"), m.t.alias("t"), m.x.alias("x"),
                                           m.y.alias("y"), m.mno_id.alias("mno_id"), m.tile_id.alias("tile_id"))


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry re-registrations merged into the first registration, committed as a new version."""
    reg = read_table(spark, tables_dir, "antenna_registry").select("antenna_id", "t", "x", "y", "mno_id", "tile_id")
    table = VersionedTable(spark, work_dir(spark, "antenna-sites"))
    table.commit(reg.where(F.col("t") == 0), 0)
    updates = merge.latest_update_per_key(reg.where(F.col("t") > 0), "antenna_id", "t")
    table.commit(merge.merge_upsert(table.read(0), updates, "antenna_id"), 1)
    return table.read()


def refresh_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-seen table of the newer half refreshed with the older half, as a new version."""
    events = logs(spark, tables_dir).select(*EVENT_COLUMNS)
    table = VersionedTable(spark, work_dir(spark, "last-seen"))
    table.commit(ranking.latest_per_phone(events.where(F.col("t") > REFRESH_SPLIT_TICK)), 0)
    batch = events.where(F.col("t") <= REFRESH_SPLIT_TICK)
    table.commit(ranking.refresh_last_seen(table.read(0), batch), 1)
    return table.read()


def scan_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored position document: phone key and coordinates."""
    return read_table(spark, tables_dir, "position_store").select("phone_key", "x", "y")


def layers(amap: DataFrame, store: DataFrame) -> DataFrame:
    """Antennas and stored phone positions that have coordinates, in km, as one labelled table."""
    antennas = amap.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.lit("antenna").alias("layer"), key_text(F.col("antenna_id")).alias("label"),
        to_km(F.col("x")).alias("x"), to_km(F.col("y")).alias("y"),
    )
    phones = store.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.lit("phone").alias("layer"), F.col("phone_key").alias("label"), "x", "y"
    )
    return antennas.unionByName(phones)


def map_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map of antennas and phones as stored."""
    return layers(ranking.antenna_map(logs(spark, tables_dir)), read_table(spark, tables_dir, "position_store"))


# Expected-result SQL (DuckDB, over views named after the tables) ------------------

_PARSED = PARSED_MESSAGES_SQL

TRACK_POSITIONS_SQL = f"""
SELECT phone_id, avg(x) / 1000 AS x, avg(y) / 1000 AS y
FROM ({_PARSED}) WHERE event_code IS NOT NULL AND event_code <> 1
GROUP BY phone_id
"""

WRITE_MESSAGE_STREAM_SQL = f"""
SELECT CAST(phone_id AS VARCHAR) AS phone_key, phone_id, x, y FROM ({TRACK_POSITIONS_SQL})
"""

PUBLISH_POSITIONS_SQL = """
SELECT CAST(t AS VARCHAR) AS key, t, phone_id, x / 1000 AS x, y / 1000 AS y
FROM antenna_logs WHERE event_code IS NOT NULL AND event_code <> 1
"""

WRITE_CSV_SQL = "SELECT source_file, line_no, t, antenna_id, event_code, phone_id, x, y, tile_id FROM antenna_logs"

WRITE_PARTITIONED_SQL = INGESTION_LOG_SQL

WRITE_JSON_RECORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY antenna_id NULLS LAST) - 1 AS BIGINT) AS position, antenna_id, x, y
FROM ({ANTENNA_MAP_SQL})
"""

WRITE_MESSAGE_BATCH_SQL = """
SELECT CAST(antenna_id AS VARCHAR) AS key, antenna_id, t, x, y, mno_id, tile_id FROM antenna_registry
"""

SCAN_STORE_SQL = "SELECT phone_key, x, y FROM position_store"

MAP_LAYERS_SQL = f"""
SELECT 'antenna' AS layer, CAST(antenna_id AS VARCHAR) AS label, x / 1000 AS x, y / 1000 AS y
FROM ({ANTENNA_MAP_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'phone', phone_key, x, y FROM position_store WHERE x IS NOT NULL AND y IS NOT NULL
"""

# Decoded position messages: key text, coordinates, and the message order.
_POSITIONS = """
SELECT publish_ts, topic_partition, msg_offset,
       CASE WHEN ok THEN CASE json_type(value, '$.PhoneId')
            WHEN 'VARCHAR' THEN value ->> '$.PhoneId' WHEN 'BIGINT' THEN value ->> '$.PhoneId'
            WHEN 'UBIGINT' THEN value ->> '$.PhoneId' END END AS phone_key,
       CASE WHEN ok AND json_type(value, '$.x') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(value ->> '$.x' AS DOUBLE) END AS x,
       CASE WHEN ok AND json_type(value, '$.y') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(value ->> '$.y' AS DOUBLE) END AS y
FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
      FROM position_messages)
"""

POSITION_SNAPSHOT_SQL = f"""
SELECT phone_key, x, y FROM (
  SELECT *, row_number() OVER (PARTITION BY phone_key
                               ORDER BY publish_ts DESC, topic_partition DESC, msg_offset DESC) AS rn
  FROM ({_POSITIONS}) WHERE phone_key IS NOT NULL
) WHERE rn = 1
"""

UPSERT_POSITION_STORE_SQL = f"""
WITH w AS (
  SELECT phone_key, x, y FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_key
                                 ORDER BY publish_ts DESC, topic_partition DESC, msg_offset DESC) AS rn
    FROM ({_POSITIONS}) WHERE phone_key IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.phone_key, COALESCE(w.x, s.x) AS x, CASE WHEN w.phone_key IS NOT NULL THEN w.y ELSE s.y END AS y,
       s.label, s.updated_at
FROM position_store s LEFT JOIN w ON s.phone_key = w.phone_key
UNION ALL
SELECT w.phone_key, w.x, w.y, CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ)
FROM w WHERE w.phone_key NOT IN (SELECT phone_key FROM position_store)
"""
