"""Message topics: Kafka when a broker is configured, otherwise a folder of Parquet files.

A file-backed topic keeps each write (a batch, or a streaming micro-batch) in
its own sub-folder ``batch=<n>``, committed once by renaming a finished
folder into place; a retried micro-batch finds its batch committed and writes
nothing, so messages are never duplicated. Messages carry
``topic_partition`` and ``msg_offset``; within a batch the offset is a
monotonically increasing position, and (batch, msg_offset) orders a
partition's messages.

The Kafka path uses Spark's built-in Kafka connector and needs its package on
the classpath; it is not exercised by the tests, which have no broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.codec import decode_text
from celltrace.sources.fs import commit_folder


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic: bootstrap servers, topic name and extra connector options."""

    servers: str
    topic: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files under ``path``, hashed into ``partitions`` by key."""

    path: str
    partitions: int = 1


# Input-topic messages: the layout of the replayed antenna feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Position-topic messages: the layout of the stored position changelog.
POSITION_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
    ]
)

# Messages written by this library to a file-backed topic.
OUT_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _kafka_reader(reader, topic: KafkaTopic):
    r = reader.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("subscribe", topic.topic)
    r = r.option("startingOffsets", "earliest")
    for k, v in topic.options.items():
        r = r.option(k, v)
    return r


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        decode_text(F.col("key")).alias("msg_key"),
        decode_text(F.col("value")).alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def read_message_stream(spark: SparkSession, topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The input topic as a stream from the earliest offsets, value decoded as UTF-8 text.

    Columns: msg_offset, topic_partition, msg_key, value, arrival_ts. Offsets
    are checkpointed by the query that consumes the stream.
    """
    if isinstance(topic, KafkaTopic):
        return _from_kafka(_kafka_reader(spark.readStream, topic).load())
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.path)


def append_messages(messages: DataFrame, topic: FileTopic) -> None:
    """Add stored messages to a file-backed topic, as many files as the table has partitions."""
    messages.write.mode("append").parquet(topic.path)


def publish(messages: DataFrame, topic, batch_id: int = 0) -> None:
    """Write ``key, value`` rows to a topic as one batch.

    For a file-backed topic a batch is committed once; writing the same
    ``batch_id`` again is a no-op, which makes a retried micro-batch harmless.
    """
    if isinstance(topic, KafkaTopic):
        kv = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        w = kv.write.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.topic)
        for k, v in topic.options.items():
            w = w.option(k, v)
        w.save()
        return
    part = F.pmod(F.xxhash64(F.col("key")), F.lit(topic.partitions)).cast("int") if topic.partitions > 1 else F.lit(0)
    out = messages.select(
        part.alias("topic_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.current_timestamp().alias("publish_ts"),
    )
    commit_folder(messages.sparkSession, f"{topic.path}/batch={batch_id}", lambda tmp: out.write.parquet(tmp))


def read_topic(spark: SparkSession, topic: FileTopic) -> DataFrame:
    """All messages of a file-backed output topic, with the batch that wrote them."""
    return spark.read.schema(OUT_SCHEMA).parquet(topic.path)


def fold_last(messages: DataFrame, key: str = "key") -> DataFrame:
    """The last message per key by (batch, partition, offset); a null key is one key."""
    best = F.max(F.struct("batch", "topic_partition", "msg_offset", "value")).alias("_b")
    return messages.groupBy(key).agg(best).select(key, F.col("_b.value").alias("value"))
