"""Tables of points laid out along a space-filling curve, so that a view reads only files near it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shifts and masks that put a zero bit before each bit of a 16-bit number.
SPREAD = [(8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)]
CURVE_CELLS = 1 << 16


@dataclass(frozen=True)
class View:
    """A rectangle: x0 <= x < x1 and y0 <= y < y1."""

    x0: float
    x1: float
    y0: float
    y1: float

    def holds(self, x: Column, y: Column) -> Column:
        return (x >= self.x0) & (x < self.x1) & (y >= self.y0) & (y < self.y1)


def curve_position(x: Column, y: Column, box: View) -> Column:
    """Place of a point on a Z-shaped curve through a grid over ``box``; near places are near points."""
    def spread(value: Column, low: float, high: float) -> Column:
        share = (value - low) / (high - low) if high > low else F.lit(0.0)
        bits = F.least(F.floor(share * CURVE_CELLS), F.lit(CURVE_CELLS - 1)).cast("long")
        for shift, mask in SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return spread(x, box.x0, box.x1).bitwiseOR(F.shiftleft(spread(y, box.y0, box.y1), 1))


def write_points(points: DataFrame, path: str, files: int | None = None) -> None:
    """Write a table with columns x and y (never null) under ``path``, with the bounding box of each file beside it.

    ``files`` is their number; by default Spark chooses it by size.
    """
    ends = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    place = curve_position(F.col("x"), F.col("y"), View(*[v or 0.0 for v in ends]))
    rows = points.withColumn("_place", place)
    rows = rows.repartitionByRange(files, "_place") if files else rows.repartitionByRange("_place")
    rows.sortWithinPartitions("_place").drop("_place").write.parquet(f"{path}/points")
    written = points.sparkSession.read.schema(points.schema).parquet(f"{path}/points")
    boxes = written.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    boxes.coalesce(1).write.parquet(f"{path}/boxes")


def read_view(spark: SparkSession, path: str, view: View) -> DataFrame:
    """The points of a view, read from the files whose boxes touch it."""
    near = (F.col("x1") >= view.x0) & (F.col("x0") < view.x1) & (F.col("y1") >= view.y0) & (F.col("y0") < view.y1)
    files = [r["file"] for r in spark.read.parquet(f"{path}/boxes").where(near).select("file").collect()]
    everything = spark.read.parquet(f"{path}/points")
    points = spark.read.schema(everything.schema).parquet(*files) if files else everything.limit(0)
    return points.where(view.holds(F.col("x"), F.col("y")))
