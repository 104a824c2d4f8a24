"""Helpers shared by the document operators.

Words are runs of characters other than space and the control characters
\\t \\n \\v \\f \\r. On UTF-8 bytes that is exactly what ``bytes.split()`` returns,
and ``bytes.lower()`` lower-cases A-Z alone, so most operators work on bytes.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from celltrace.session import shared_root, work_dir

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary()}
TEXTS_AT_ONCE = 1000
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Memo(dict):
    """Results of ``compute`` by text, up to about ``most_bytes`` of them, then started anew.

    Results of long texts are not kept: these hardly come again, and one could fill the memory.
    """

    LONGEST, OVERHEAD = 64, 250

    def __init__(self, compute: Callable, most_bytes: int):
        super().__init__()
        self.compute, self.most_bytes, self.size = compute, most_bytes, 0

    def __missing__(self, text):
        out = self.compute(text)
        if len(text) <= self.LONGEST:
            if self.size >= self.most_bytes:
                self.clear()
                self.size = 0
            self.size += self.OVERHEAD + len(text) + len(out)
            self[text] = out
        return out


def release_memory() -> None:
    """Hand back memory that a finished task no longer uses, since Spark keeps its Python workers for later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps freed memory otherwise
    if trim:
        trim(0)


def arrow_type(kind: str) -> pa.DataType:
    """The Arrow type of a scalar, ``array<scalar>`` or ``array<struct<..>>`` column."""
    if kind.startswith("array<"):
        return pa.list_(arrow_type(kind[6:-1]))
    if kind.startswith("struct<"):
        return pa.struct([(n, arrow_type(t)) for n, t in (f.split(":") for f in kind[7:-1].split(","))])
    return ARROW_TYPES[kind]


def map_batches(df: DataFrame, columns: dict[str, str],
                make: Callable[[], Callable[[Iterator[pa.RecordBatch]], Iterator[list]]],
                kept: list[StructField] = ()) -> DataFrame:
    """Turn each partition's Arrow batches into rows of the ``kept`` fields and ``columns`` (name: type).

    ``make`` is called once in each task and returns a function from the
    partition's batches to an iterator of lists, one list of values per column.
    Values of kept fields stay Arrow arrays.
    """
    types = [None] * len(kept) + [arrow_type(t) for t in columns.values()]
    names = [f.name for f in kept] + list(columns)

    def run(batches):
        try:
            for values in make()(batches):
                yield pa.RecordBatch.from_arrays([pa.array(v, type=t) if t else v for v, t in zip(values, types)], names=names)
        finally:
            values = None
            release_memory()

    new = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns.items()))
    return df.mapInArrow(run, StructType([*kept, *new.fields]))


def map_texts(docs: DataFrame, keep: list[str], columns: dict[str, str],
              make: Callable[[], Callable[[list[bytes]], list]], text: str = "text") -> DataFrame:
    """Add columns computed from each document's whole text; null texts count as empty.

    ``make()`` runs once per task and returns a function from a list of UTF-8
    texts to one list of values per new column. Only ``keep`` stays of the others.
    """
    narrow = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))

    def per_task():
        compute = make()

        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(at, TEXTS_AT_ONCE)
                    yield part.columns[:-1] + list(compute(part.column(len(keep)).to_pylist()))
        return run

    return map_batches(narrow, columns, per_task, [docs.schema[c] for c in keep])


def row_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """A key for joining results back to documents. Rows equal in id and text share it."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared work folder and read it from there, which cuts its lineage."""
    return stored_at(df, name)[0]


def stored_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The same with the table's folder, for callers that delete it once nothing reads it any more.

    Nothing needs the shuffles behind it any more, so Spark deletes their files at once, not some time later.
    """
    spark = df.sparkSession
    path, before = work_dir(spark, name), spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path), path


def with_running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows in ``order``, and ``_row``, a unique number.

    The table is range-partitioned and sorted, then checkpointed so that its
    partitions stay fixed. One total per partition gives every partition its start.
    """
    shared_root(df.sparkSession)
    rows = df.orderBy(*order).checkpoint().withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy("_part").agg(F.sum(value).alias("_sum"))
    starts = totals.select("_part", F.coalesce(
        F.sum("_sum").over(Window.orderBy("_part").rowsBetween(*earlier)), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(*earlier)
    # One row per partition, so the broadcast side is bounded by the partition count.
    return (rows.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_part", "_start"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, limit: int) -> DataFrame:
    """Documents with their ``label``, at most about ``limit`` of them, never from the held-out fold.

    The sample is chosen by a hash of the id, so it is the same in every run. Its
    bound makes the label side small enough to broadcast at any table size.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, limit / max(1, known.count()))
    cut = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_003)) < F.lit(share * 1_000_003)
    return docs.select("doc_id", "text").join(F.broadcast(known.where(cut)), "doc_id")
