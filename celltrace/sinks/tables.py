"""State tables: resetting a versioned table, and previewing a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from celltrace.sources.versioned import VersionedTable


def reset_table(spark: SparkSession, table: VersionedTable, schema: T.StructType | str,
                rows: list[tuple] | None = None) -> DataFrame:
    """Start a table over: commit an empty (or seeded) version after the latest one.

    Earlier versions stay on disk and readable by number; readers of the
    latest version see only the seed rows.
    """
    seed = spark.createDataFrame(rows or [], schema)
    latest = table.latest_version()
    version = 0 if latest is None else latest + 1
    table.commit(seed, version)
    return table.read(version)


def preview_stream(stream: DataFrame, columns: list[str], output_mode: str = "append",
                   rows: int = 20) -> StreamingQuery:
    """Print selected columns of each micro-batch to the console (for inspection)."""
    return (
        stream.select(*columns)
        .writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", rows)
        .option("truncate", False)
        .start()
    )
