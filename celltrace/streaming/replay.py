"""Replays: a stored log fed to a stream in fixed chunks or spans of ticks,
and the watermarked windowed mean for live streams.

Chunks of a fixed number of rows are small. A file stream takes files in
modification-time order, so these are staged as one file each, with modification
times in replay order; with one file per trigger each micro-batch is exactly one chunk.

Spans of time can be large, so many tasks write and read each. They are staged
outside the stream's folder and moved into it one by one, each once the one
before is done, so that each micro-batch is exactly one span.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.coords import to_km
from celltrace.operators.basic import with_global_position
from celltrace.operators.quality import PARSED_MESSAGES_SQL
from celltrace.operators.windows import kept_timed_rows
from celltrace.plans.analytics import ingestion_log
from celltrace.session import use_utc, work_dir
from celltrace.sources.files import listed_by_driver, listing_parallelism, read_table
from celltrace.sources.fs import data_files, list_dir, make_folder, move_folder, set_modification_times
from celltrace.streaming.runner import changelog_writer, read_changelog, run_available

CHUNK_ROWS = 500
TICKS_PER_BATCH = 60
ARRIVAL_HOURS = 6
# Spark's default looks up links and permissions by starting programs on local disks, some 40 ms a file.
PLAIN_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def stage_in_order(df: DataFrame, path: str, by: str) -> None:
    """Write one file per value of ``by`` (folders ``by=value``), file times in value order.

    The shuffle by value has the session's width, which adaptive execution may
    not lower, since a few tasks would then write thousands of folders each.
    """
    spark = df.sparkSession
    (
        df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), by)
        .write.mode("errorifexists")
        .partitionBy(by)
        .parquet(path)
    )

    def value_of(f: str) -> int:
        seg = [p for p in f.split("/") if p.startswith(f"{by}=")][0]
        return int(seg.split("=", 1)[1])

    files = sorted(data_files(spark, path), key=value_of)
    start_ms = int(time.time() * 1000) - 1000 * (len(files) + 1)
    set_modification_times(spark, files, start_ms)


def replay_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A staged replay as a stream, one file (one chunk or tick) per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


@contextmanager
def plain_checkpoints(spark: SparkSession):
    """Write checkpoint files the quick way, for streams of very many tiny micro-batches that are never resumed."""
    before = {key: spark.conf.get(key, None) for key in PLAIN_CHECKPOINTS}
    for key, value in PLAIN_CHECKPOINTS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_replay(stream: DataFrame, checkpoint: str, batch_fn) -> None:
    """Run a replay to its end; its many staged folders are listed with bounded parallelism."""
    with listing_parallelism(stream.sparkSession), plain_checkpoints(stream.sparkSession):
        run_available(stream, checkpoint, batch_fn, "append")


def stage_spans(rows: DataFrame, path: str) -> None:
    """Write ``rows`` into one folder per value of ``span``, each by as many tasks as its share of the rows asks for."""
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[c for c in rows.columns if c != "span"])
    rows.repartitionByRange(width, "span", spread).write.mode("errorifexists").partitionBy("span").parquet(path)


def replay_spans(rows: DataFrame, root: str, change: Callable[[DataFrame], DataFrame] = lambda stream: stream) -> DataFrame:
    """Feed ``rows`` to a stream, one value of ``span`` (a long, never null) per micro-batch, ascending.

    Returns what ``change`` makes of the stream in append mode, with the micro-batch
    that delivered it (``batch``). Values without rows make no micro-batch. A replay that
    was stopped goes on from the span it had reached, if called again with the same ``root``.
    """
    spark = rows.sparkSession
    staged, arrived = f"{root}/staged", f"{root}/arrived"
    if "_SUCCESS" not in list_dir(spark, staged):
        stage_spans(rows, staged)
    make_folder(spark, arrived)
    out = change(spark.readStream.schema(rows.schema).parquet(arrived))
    with listed_by_driver(spark):
        query = (out.writeStream.outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
                 .foreachBatch(changelog_writer(f"{root}/delivered")).start())
        try:
            query.processAllAvailable()  # a span that had arrived when an earlier run stopped
            spans = [name for name in list_dir(spark, staged) if name.startswith("span=")]
            for name in sorted(spans, key=lambda n: int(n.removeprefix("span="))):
                move_folder(spark, f"{staged}/{name}", f"{arrived}/{name}")
                query.processAllAvailable()
        finally:
            query.stop()
    make_folder(spark, f"{root}/delivered")  # there is none if no rows came
    return read_changelog(spark, f"{root}/delivered", out.schema)


def replay_chunks(rows: DataFrame, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Replay ``rows`` (t, source_file, line_no) in chunks of ``chunk_rows`` in that order.

    Positions come from a distributed numbering (no single-task window); chunk
    i is staged as one file and delivered as micro-batch i. The result lists
    each delivered row with the number of the micro-batch that carried it.
    """
    spark = rows.sparkSession
    order = [F.col("t").asc(), F.col("source_file").asc(), F.col("line_no").asc()]
    numbered = with_global_position(rows.select("t", "source_file", "line_no"), order, start=0)
    chunks = numbered.select(F.floor(F.col("position") / chunk_rows).cast("long").alias("chunk"), "t", "source_file", "line_no")
    stage_in_order(chunks, f"{root}/staged", "chunk")
    schema = T.StructType([T.StructField("t", T.IntegerType()), T.StructField("source_file", T.StringType()),
                           T.StructField("line_no", T.IntegerType()), T.StructField("chunk", T.LongType())])
    sink = f"{root}/delivered"
    run_replay(replay_stream(spark, f"{root}/staged", schema), f"{root}/checkpoint", changelog_writer(sink))
    delivered = read_changelog(spark, sink, schema)
    return delivered.select(F.col("batch").alias("chunk_no"), "source_file", "line_no", F.col("chunk").alias("staged_chunk"))


def replay_log_in_chunks(spark: SparkSession, tables_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The event log (rows with a tick) replayed in chunks of 500 rows in (t, file, line) order."""
    rows = read_table(spark, tables_dir, "antenna_logs").where(F.col("t").isNotNull())
    return replay_chunks(rows, work_dir(spark, "chunk-replay"), chunk_rows).drop("staged_chunk")


def replay_tick_spans(log: DataFrame, root: str, ticks: int = TICKS_PER_BATCH) -> DataFrame:
    """Replay ``log`` in spans of ``ticks`` ticks, one span per micro-batch, ascending, the last tick included.

    Spans without rows make no batch. Returns one row per batch, counted from the
    rows that it delivered: batch_no, first_t, last_t and rows.
    """
    rows = log.where(F.col("t").isNotNull()).withColumn("span", F.floor(F.col("t") / ticks).cast("long"))
    return replay_spans(rows, root).groupBy(F.col("batch").alias("batch_no")).agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("rows"))


def replay_by_tick_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log replayed an hour of ticks per micro-batch."""
    return replay_tick_spans(ingestion_log(spark, tables_dir), work_dir(spark, "tick-replay"))


def watermarked_mean_by_arrival(spark: SparkSession, tables_dir: str, hours: int = ARRIVAL_HOURS) -> DataFrame:
    """Windowed means of an append-mode stream with a watermark, fed with ``hours`` of arrivals per micro-batch.

    The watermark is 10 minutes below the newest event of all earlier micro-batches. Rows for windows
    behind it are dropped. A window is output once, when the watermark passes its end.
    """
    use_utc(spark)
    rows = kept_timed_rows(read_table(spark, tables_dir, "feed_messages"), keep=["arrival_ts"]).select(
        "phone_id", "event_time", "x", "y", F.floor(F.unix_timestamp("arrival_ts") / (3600 * hours)).cast("long").alias("span"))
    return replay_spans(rows, work_dir(spark, "watermarked"), watermarked_mean_stream).drop("batch")


def watermarked_mean_stream(rows: DataFrame, size: str = "1 minute", delay: str = "10 minutes",
                            time_col: str = "event_time") -> DataFrame:
    """Windowed mean position (km) per phone on a live stream with a watermark.

    Meant for append mode: a window is emitted once the watermark passes its
    end, and rows for windows already behind the watermark are dropped, so the
    aggregation state stays bounded.
    """
    return (
        rows.withWatermark(time_col, delay)
        .groupBy("phone_id", F.window(time_col, size).alias("w"))
        .agg(to_km(F.avg("x")).alias("x"), to_km(F.avg("y")).alias("y"))
        .select("phone_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "x", "y")
    )


# Expected-result SQL (DuckDB) for the replays' delivered rows.

REPLAY_LOG_IN_CHUNKS_SQL = """
SELECT CAST((row_number() OVER (ORDER BY t, source_file, line_no) - 1) // 500 AS BIGINT) AS chunk_no,
       source_file, line_no
FROM antenna_logs WHERE t IS NOT NULL
"""

REPLAY_BY_TICK_SPAN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_t) - 1 AS BIGINT) AS batch_no, first_t, last_t, rows FROM (
  SELECT min(t) AS first_t, max(t) AS last_t, count(*) AS rows FROM antenna_logs WHERE t IS NOT NULL GROUP BY t // 60
)
"""

# Ten minutes below the newest event of all earlier micro-batches is the watermark that drops late rows.
WATERMARKED_MEAN_BY_ARRIVAL_SQL = f"""
WITH kept AS (
  SELECT phone_id, x, y, event_time, CAST(floor(epoch(arrival_ts) / 21600) AS BIGINT) AS span,
         date_trunc('minute', event_time) AS window_start
  FROM ({PARSED_MESSAGES_SQL}) WHERE event_time IS NOT NULL AND event_code IS NOT NULL AND event_code <> 1),
marks AS (
  SELECT span, max(max(event_time)) OVER (ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS mark
  FROM kept GROUP BY span)
SELECT phone_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, avg(x) / 1000 AS x, avg(y) / 1000 AS y
FROM kept JOIN marks USING (span)
WHERE (mark IS NULL OR window_start + INTERVAL 1 MINUTE > mark)
  AND window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM kept)
GROUP BY phone_id, window_start
"""
