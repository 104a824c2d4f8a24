"""Tracking streams: running mean positions, the input topic reader and restarts.

``start_tracking`` runs until it is stopped. The other jobs run a checkpointed
stream over the stored input to its end and return what the stream published,
folded to the last row per key. ``files_per_trigger`` limits a micro-batch to so
many input files; by default it takes all there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltrace.operators import counts
from celltrace.plans.publishing import TRACK_POSITIONS_SQL, decode_positions, position_means, position_messages
from celltrace.schemas import LOG_SCHEMA
from celltrace.session import work_dir
from celltrace.sources.files import read_table, table_files
from celltrace.sources.topics import FEED_SCHEMA, FileTopic, append_messages, fold_last, publish, read_message_stream, read_topic
from celltrace.streaming.runner import (
    changelog_writer,
    fold_changelog,
    read_changelog,
    read_staged_stream,
    run_available,
)

def halves_by_offset(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages in the first and in the second half of each partition's offset range."""
    bounds = messages.groupBy("topic_partition").agg(F.min("msg_offset").alias("_lo"), F.max("msg_offset").alias("_hi"))
    # One row per topic partition: a bounded broadcast.
    joined = messages.join(F.broadcast(bounds), "topic_partition")
    first = (F.col("msg_offset") - F.col("_lo")) * 2 < (F.col("_hi") - F.col("_lo") + 1)
    return joined.where(first).select(*messages.columns), joined.where(~first).select(*messages.columns)


def feed_topic(tables_dir: str) -> FileTopic:
    """The stored feed as a topic; its files are streamed where they are."""
    return FileTopic(table_files(tables_dir, "feed_messages"))


def start_tracking(spark: SparkSession, topic, out, checkpoint: str, trigger: str = "1 second") -> StreamingQuery:
    """Start tracking phones live and return the running query.

    Every ``trigger`` interval it publishes the current mean position of each
    phone with new messages. It runs until the caller stops it, and resumes from
    the checkpoint.
    """
    means = position_means(read_message_stream(spark, topic))
    return (
        means.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, i: publish(position_messages(batch), out, i))
        .trigger(processingTime=trigger)
        .start()
    )


def publish_positions_stream(spark: SparkSession, topic, out: FileTopic, checkpoint: str,
                             processing_time: str | None = None, files_per_trigger: int | None = None) -> None:
    """Running mean position per phone (km) from the input topic, keyed JSON per micro-batch.

    Update mode: each micro-batch publishes the current mean of every phone it
    touched. Aggregation state lives in the checkpoint and never expires, so
    late messages always count.
    """
    stream = read_message_stream(spark, topic, max_files_per_trigger=files_per_trigger)
    means = position_means(stream)
    run_available(means, checkpoint, lambda b, i: publish(position_messages(b), out, i), "update", processing_time)


def folded_positions(spark: SparkSession, out: FileTopic) -> DataFrame:
    return decode_positions(fold_last(read_topic(spark, out)))


def track_positions_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The flagship as a checkpointed stream; the folded output per phone."""
    return write_message_stream(spark, tables_dir, files_per_trigger).select("phone_id", "x", "y")


def write_message_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The position topic written by the tracking stream, folded per key and decoded."""
    root = work_dir(spark, "position-topic")
    out = FileTopic(f"{root}/positions")
    publish_positions_stream(spark, feed_topic(tables_dir), out, f"{root}/checkpoint", files_per_trigger=files_per_trigger)
    return folded_positions(spark, out)


def run_checkpointed(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the tracking stream on the first half of the feed, stop, then resume on all of it."""
    root = work_dir(spark, "checkpointed")
    topic, out, ckpt = FileTopic(f"{root}/feed"), FileTopic(f"{root}/positions"), f"{root}/checkpoint"
    first, second = halves_by_offset(read_table(spark, tables_dir, "feed_messages"))
    append_messages(first, topic)
    publish_positions_stream(spark, topic, out, ckpt, "1 second", files_per_trigger)
    append_messages(second, topic)
    publish_positions_stream(spark, topic, out, ckpt, files_per_trigger=files_per_trigger)
    return folded_positions(spark, out).select("phone_id", "x", "y")


def read_message_stream_job(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Every stored input message delivered once, across a restart from the checkpoint."""
    root = work_dir(spark, "feed-reader")
    topic, sink, ckpt = FileTopic(f"{root}/feed"), f"{root}/delivered", f"{root}/checkpoint"
    cols = ["topic_partition", "msg_offset", "value", "arrival_ts"]
    for half in halves_by_offset(read_table(spark, tables_dir, "feed_messages")):
        append_messages(half, topic)
        run_available(read_message_stream(spark, topic, files_per_trigger).select(*cols), ckpt, changelog_writer(sink), "append")
    delivered = spark.read.parquet(sink)
    return delivered.select(*[F.col(c).cast(FEED_SCHEMA[c].dataType) for c in cols])


def stream_mean_position(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running mean position per phone (km) over the event log read as a stream of files."""
    root = work_dir(spark, "mean-stream")
    sink = f"{root}/changes"
    stream = read_staged_stream(spark, table_files(tables_dir, "antenna_logs"), LOG_SCHEMA, files_per_trigger)
    means = counts.mean_position(stream, km=True)
    run_available(means, f"{root}/checkpoint", changelog_writer(sink), "update")
    return fold_changelog(read_changelog(spark, sink, means.schema), ["phone_id"])


# Expected-result SQL (DuckDB): what the folded stream output must equal.

TRACK_POSITIONS_STREAM_SQL = TRACK_POSITIONS_SQL

RUN_CHECKPOINTED_SQL = TRACK_POSITIONS_SQL

READ_MESSAGE_STREAM_SQL = "SELECT topic_partition, msg_offset, value, arrival_ts FROM feed_messages"

STREAM_MEAN_POSITION_SQL = """
SELECT phone_id, avg(x) / 1000 AS x, avg(y) / 1000 AS y
FROM antenna_logs WHERE event_code IS NOT NULL AND event_code <> 1
GROUP BY phone_id
"""
