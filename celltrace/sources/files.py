"""File readers: per-antenna CSV folders, typed and inferred CSV, CSV dialects, JSON arrays."""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.schemas import EVENT_FILE_GLOB, EVENT_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_files(folder: str, name: str) -> str:
    """Path of a table for a file stream, whether the table is one file or a folder of files.

    Written as a pattern that matches only this name, since a stream refuses a plain path to a single file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def scan_event_files(spark: SparkSession, folder: str, schema: T.StructType = EVENT_SCHEMA,
                     name_glob: str = EVENT_FILE_GLOB) -> DataFrame:
    """All per-antenna event files under ``folder``, in every subfolder, as one table.

    One scan with a declared schema bound by position. Only files whose names
    end in a digit and '_MNO_MNO1.csv' are read, which skips the combined log,
    the registry and the grid files kept beside them.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", name_glob)
        .option("mode", "PERMISSIVE")
        .csv(folder)
    )


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV with a header line read under a declared schema, columns bound by position."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header whose column types are inferred from the values."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def snake_case(name: str) -> str:
    """'Person ID' -> 'person_id'."""
    return re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()


def scan_csv_dialect(spark: SparkSession, path: str, sep: str = ";", quote: str = "|",
                     types: dict[str, str] | None = None) -> DataFrame:
    """A CSV with its own separator and quote character; header names become snake_case.

    ``types`` casts named columns (after renaming), for example person ids to BIGINT.
    Types are inferred, at the cost of another pass, only where ``types`` leaves some open.
    """
    names = spark.read.option("header", True).option("sep", sep).option("quote", quote).csv(path).columns
    infer = not {snake_case(n) for n in names} <= set(types or {})
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("inferSchema", infer)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = df.toDF(*[snake_case(c) for c in df.columns])
    if types:
        df = df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
    return df


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A file holding one JSON array (possibly over many lines), one row per element."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


@contextmanager
def listing_parallelism(spark: SparkSession, tasks: int | None = None):
    """Spread the listing of many ``key=value`` sub-folders over ``tasks`` tasks.

    Listing thousands of sub-folders is a Spark job that by default runs one
    tiny task per folder; within this block it runs ``tasks`` tasks (default:
    four per core). The previous setting is restored afterwards.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(tasks or 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def read_partitioned_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV folder split into ``key=value`` sub-folders, partition values taken from the names."""
    with listing_parallelism(spark):
        return spark.read.schema(schema).option("header", True).csv(path)


@contextmanager
def listed_by_driver(spark: SparkSession, most_folders: int = 10_000):
    """List up to so many folders without a Spark job, for streams that look at a few folders again and again."""
    key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most_folders))
    try:
        yield
    finally:
        spark.conf.set(key, before)
