"""Running Structured Streaming queries to the end of their input, and changelogs.

Every query here is checkpointed (source offsets, state and the commit log),
so a restart from the same checkpoint resumes after the last committed
micro-batch. Sinks are written per micro-batch into a folder named by the
batch id and committed once; a batch retried after a failure finds its folder
committed and writes nothing, so output is exactly-once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.sources.fs import commit_folder


def run_available(df: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
                  output_mode: str = "update", processing_time: str | None = None) -> None:
    """Run a streaming query over all input available now, then stop.

    With ``processing_time`` the query uses that trigger and is stopped once
    everything available has been processed; otherwise it runs with an
    available-now trigger, which honours the source's per-trigger limits.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if processing_time:
        q = writer.trigger(processingTime=processing_time).start()
        try:
            q.processAllAvailable()
        finally:
            q.stop()
    else:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch sink appending each batch's rows under ``<path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_folder(batch.sparkSession, f"{path}/batch={batch_id}", lambda tmp: batch.write.parquet(tmp))

    return write


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a changelog with the batch that wrote them (``batch``)."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(full).parquet(path)


def fold_changelog(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row per key (update mode emits a key at most once per batch)."""
    payload = [c for c in changes.columns if c not in keys and c != "batch"]
    best = F.max(F.struct(F.col("batch"), *[F.col(c) for c in payload])).alias("_b")
    return changes.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in payload])


def read_staged_stream(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of staged Parquet files as a stream, optionally a few files per trigger."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
