"""Per-tick frames: every phone of a tick packed into one row for map replay.

A frame is one row per tick by definition. ``collect_list`` keeps partial lists
per task before the shuffle, and the sort happens once per tick. A frame holds
all rows of its tick, so very busy ticks make very large rows; callers that
publish frames at scale should keep ticks fine-grained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions.codec import KEEP_NULLS
from celltrace.functions.coords import to_km
from celltrace.operators.basic import with_global_position
from celltrace.operators.joins import join_dimension

# Element order inside a frame: phone id, then x, then y, ascending, nulls first.
_SORT_FIELDS = ["phone_id", "x", "y"]

# Records in one part of a split frame.
RECORDS_PER_PART = 10

# Schema of one record of a record frame.
RECORD_FRAME_SCHEMA = "array<struct<t:int,PhoneId:string,x:double,y:double>>"


def _sorted_rows(df: DataFrame, extra: list[str]) -> DataFrame:
    """One row per tick with ``rows``, its events sorted by (phone_id, x, y)."""
    fields = [F.col(c) for c in _SORT_FIELDS + extra]
    return df.groupBy("t").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("rows"))


def collect_positions(df: DataFrame) -> DataFrame:
    """Aligned arrays x, y and phone_id per tick, one element per row of the tick."""
    g = _sorted_rows(df, [])
    return g.select(
        "t",
        F.transform("rows", lambda r: r["x"]).alias("x"),
        F.transform("rows", lambda r: r["y"]).alias("y"),
        F.transform("rows", lambda r: r["phone_id"]).alias("phone_id"),
    )


def tick_frames_records(log: DataFrame) -> DataFrame:
    """One JSON array of {t, PhoneId, x, y} records (km, id as text) per tick."""
    g = _sorted_rows(log.where(F.col("t").isNotNull()), ["t"])
    records = F.transform(
        "rows",
        lambda r: F.struct(
            r["t"].alias("t"),
            r["phone_id"].cast("string").alias("PhoneId"),
            to_km(r["x"]).alias("x"),
            to_km(r["y"]).alias("y"),
        ),
    )
    return g.select("t", F.to_json(records, KEEP_NULLS).alias("frame"))


def tick_frame_parts(log: DataFrame, records: int = RECORDS_PER_PART) -> DataFrame:
    """Record frames in parts of at most ``records`` records, so a busy tick is many rows instead of a huge one.

    Rows are numbered in frame order across all tasks; no task has to hold a whole tick.
    """
    rows = log.where(F.col("t").isNotNull()).select("t", "phone_id", "x", "y")
    order = [F.col(c).asc_nulls_first() for c in ("t", *_SORT_FIELDS)]
    numbered = with_global_position(rows, order, start=0)
    firsts = numbered.groupBy("t").agg(F.min("position").alias("_first"))
    placed = join_dimension(numbered, firsts, "t").withColumn("part", F.floor((F.col("position") - F.col("_first")) / records).cast("int"))
    record = F.struct("position", F.struct("t", F.col("phone_id").cast("string").alias("PhoneId"), to_km(F.col("x")).alias("x"),
                                           to_km(F.col("y")).alias("y")).alias("record"))
    parts = placed.groupBy("t", "part").agg(F.array_sort(F.collect_list(record)).alias("records"))
    return parts.select("t", "part", F.to_json(F.transform("records", lambda r: r["record"]), KEEP_NULLS).alias("frame"))


def tick_frames_columnar(log: DataFrame) -> DataFrame:
    """One JSON object {x, y, text, time} of aligned arrays (km) per tick."""
    g = _sorted_rows(log.where(F.col("t").isNotNull()), ["timestamp"])
    frame = F.struct(
        F.transform("rows", lambda r: to_km(r["x"])).alias("x"),
        F.transform("rows", lambda r: to_km(r["y"])).alias("y"),
        F.transform("rows", lambda r: r["phone_id"].cast("string")).alias("text"),
        F.transform("rows", lambda r: r["timestamp"]).alias("time"),
    )
    return g.select("t", F.to_json(frame, KEEP_NULLS).alias("frame"))


def explode_frames(frames: DataFrame, frame_col: str = "frame") -> DataFrame:
    """Unpack record frames into one row per element: t, phone_key, x, y."""
    elems = F.from_json(F.col(frame_col), RECORD_FRAME_SCHEMA)
    return frames.select(F.inline(elems)).select(
        "t", F.col("PhoneId").alias("phone_key"), "x", "y"
    )


COLLECT_POSITIONS_SQL = """
SELECT t,
       list(x ORDER BY phone_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST) AS x,
       list(y ORDER BY phone_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST) AS y,
       list(phone_id ORDER BY phone_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST) AS phone_id
FROM antenna_logs GROUP BY t
"""


# Schema of a published snapshot: phone key -> last position message.
SNAPSHOT_SCHEMA = "map<string,struct<PhoneId:string,x:double,y:double>>"


def explode_snapshot(snapshots: DataFrame, value_col: str = "value") -> DataFrame:
    """Unpack published snapshot objects into one row per phone: phone_key, x, y."""
    entries = F.explode(F.from_json(F.col(value_col), SNAPSHOT_SCHEMA))
    return snapshots.select(entries.alias("phone_key", "m")).select("phone_key", "m.x", "m.y")
