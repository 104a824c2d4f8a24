"""The live map: phones tracked from the message stream, their stored positions kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltrace.operators import merge, ranking
from celltrace.plans.publishing import MAP_LAYERS_SQL, TRACK_POSITIONS_SQL, layers, position_means, position_messages
from celltrace.session import work_dir
from celltrace.sources.buckets import BucketedTable
from celltrace.sources.files import read_table
from celltrace.sources.topics import FileTopic, publish, read_message_stream, read_topic
from celltrace.streaming.tracking import feed_topic

VERSIONS_KEPT = 10


def start_live_map(spark: SparkSession, topic, out: FileTopic, store: BucketedTable, checkpoint: str,
                   trigger: str = "1 second", files_per_trigger: int | None = None) -> StreamingQuery:
    """Start tracking phones into ``store`` and return the running query.

    Each micro-batch publishes the changed mean positions to ``out`` and writes
    them to the store, which is in buckets by ``phone_key``: only those of the changed
    phones are written again. The query runs until the caller stops it and resumes from the
    checkpoint; a repeated micro-batch finds its messages and version written.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        publish(position_messages(batch), out, batch_id)
        changed = read_topic(spark, out).where(F.col("batch") == batch_id)
        store.update(merge.position_winners(changed, require_xy=True),
                     lambda base, new: merge.apply_positions(base, new).select(*merge.STORE_COLUMNS), batch_id + 1)
        store.drop_old(VERSIONS_KEPT)

    means = position_means(read_message_stream(spark, topic, files_per_trigger))
    return (means.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(update).trigger(processingTime=trigger).start())


def live_phone_map(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the live map over the stored feed and return its antennas and phones after the last message."""
    root = work_dir(spark, "live-map")
    store = BucketedTable(spark, f"{root}/store", "phone_key", merge.STORE_SCHEMA)
    store.commit(read_table(spark, tables_dir, "position_store").select(*merge.STORE_COLUMNS), 0)
    query = start_live_map(spark, feed_topic(tables_dir), FileTopic(f"{root}/positions"), store, f"{root}/checkpoint",
                           files_per_trigger=files_per_trigger)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return layers(ranking.antenna_map(read_table(spark, tables_dir, "antenna_logs")), store.read())


# The map of the stored positions, with those of all tracked phones put in.
LIVE_PHONE_MAP_SQL = f"""
WITH tracked AS (
  SELECT CAST(phone_id AS VARCHAR) AS phone_key, x, y FROM ({TRACK_POSITIONS_SQL})
  WHERE phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)
SELECT * FROM ({MAP_LAYERS_SQL}) WHERE layer = 'antenna' OR label NOT IN (SELECT phone_key FROM tracked)
UNION ALL
SELECT 'phone', phone_key, t.x, t.y FROM tracked t LEFT JOIN position_store USING (phone_key)
"""
