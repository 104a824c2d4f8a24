"""Thin out crowded points of a map by a quadtree that splits dense squares only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.operators.joins import materialize
from celltrace.sources.points import View

LEVELS = 12


def merge_crowds(points: DataFrame, view: View, most: int, levels: int = LEVELS) -> DataFrame:
    """At most ``most`` points for all those of the view: x, y and label, with ``phones``, their number.

    The view is a square. A square with more than T points is divided into four, up to
    ``levels`` times; T is the least number that leaves at most ``most`` squares with points.
    Each gives the mean of its points, and the label if it holds one. The numbers add up to
    all points. Points outside the view are left out.

    All squares of all levels are counted in one pass. A square is undivided for those T that
    are at least its own count and below that of the square around it, so T follows from
    the counts alone.
    """
    side = 1 << levels
    at = {"cx": F.floor((F.col("x") - view.x0) / (view.x1 - view.x0) * side), "cy": F.floor((F.col("y") - view.y0) / (view.y1 - view.y0) * side)}
    inside = points.where(view.holds(F.col("x"), F.col("y"))).withColumns({c: F.least(v, F.lit(side - 1)).cast("int") for c, v in at.items()})

    def counted(squares: DataFrame, *by: str) -> DataFrame:
        return squares.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("phones", "x", "y")], F.min("label").alias("label"))

    smallest = counted(inside.select("cx", "cy", F.lit(1).cast("long").alias("phones"), "x", "y", "label"), "cx", "cy")
    squares = counted(smallest.select(
        F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"), "*").withColumns(
        {c: F.expr(f"shiftright({c}, {levels} - level)") for c in ("cx", "cy")}), "level", "cx", "cy")
    around = Window.partitionBy("level", F.shiftright("cx", 1), F.shiftright("cy", 1))  # at most four squares
    tree = materialize(squares.withColumns({
        "least": F.when(F.col("level") == levels, 1).otherwise(F.col("phones")),
        "below": F.when(F.col("level") > 0, F.sum("phones").over(around))}))
    # One row per distinct count, of which there are few, as large counts need many points.
    steps = tree.select("least", F.lit(1).alias("n")).unionByName(tree.where("below is not null").select(F.col("below").alias("least"), F.lit(-1).alias("n")))
    squares_left = steps.groupBy("least").agg(F.sum("n").alias("n")).withColumn("left", F.sum("n").over(Window.orderBy("least")))
    limit = squares_left.where(F.col("left") <= most).agg(F.min("least").alias("t")).first()["t"]
    undivided = (F.col("least") <= F.lit(limit)) & (F.col("below").isNull() | (F.col("below") > F.lit(limit)))
    return tree.where(undivided).select(F.when(F.col("phones") == 1, F.col("label")).alias("label"),
                                        (F.col("x") / F.col("phones")).alias("x"), (F.col("y") / F.col("phones")).alias("y"), "phones")
