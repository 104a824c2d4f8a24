"""Where antennas stand, estimated from the positions of the phones that they served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.operators.joins import join_dimension, materialize

# Estimates stop once the mean distance is surely within this share of the least possible.
TOLERANCE = 8e-6
MOST_ROUNDS = 200


def geometric_medians(points: DataFrame, key: str, tolerance: float = TOLERANCE) -> DataFrame:
    """For each ``key``, the point with the least mean distance to its points.

    ``points`` has the key, x, y and n, how often the position counts. Returns key, points
    (their number), x, y and mean_distance.

    All keys are improved together, one pass of plain sums per round. A round tries several
    points for each key and keeps the best: a Newton step, a step to the mean weighted by
    inverse distance, which never makes it worse, and the nearest position itself, since the
    median often is one. How steep the mean distance still is bounds what is left to gain.
    """
    state = materialize(middles(points, key).select(key, F.array(F.struct("x", "y")).alias("tries"), F.lit(False).alias("done"), F.lit(0).cast("long").alias("points"),
                                      F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.lit(0.0).alias("mean_distance")))
    for _ in range(MOST_ROUNDS):
        tried = state.where("not done").select(key, F.explode("tries").alias("at")).select(key, F.col("at.x").alias("ax"), F.col("at.y").alias("ay"))
        if not tried.limit(1).count():
            break
        state = materialize(state.where("done").unionByName(better(points, tried.distinct(), key, tolerance)))
    return state.select(key, "points", "x", "y", "mean_distance")


def middles(points: DataFrame, key: str) -> DataFrame:
    """A point near the middle of each key's positions, to start from.

    Exact medians would hold all positions of a busy key in one task; these keep a summary of bounded size.
    """
    # Of an even number, the middle two count alike.
    return points.groupBy(key).agg(*[((F.percentile_approx(c, 0.5) - F.percentile_approx(-F.col(c), 0.5)) / 2).alias(c) for c in ("x", "y")])


def better(points: DataFrame, tried: DataFrame, key: str, tolerance: float) -> DataFrame:
    """The best point tried for each key, whether it is good enough, and what to try next."""
    dx, dy, d = F.col("x") - F.col("ax"), F.col("y") - F.col("ay"), F.col("d")
    pairs = join_dimension(points, tried, key).withColumn("d", F.hypot(dx, dy))
    apart = pairs.withColumn("w", F.when(d > 0, F.col("n") / d).otherwise(0.0)).withColumn("w3", F.when(d > 0, F.col("w") / d / d).otherwise(0.0))
    sums = apart.groupBy(key, "ax", "ay").agg(
        F.sum(F.col("n") * d).alias("total"), F.sum("n").alias("points"), F.sum(F.when(d == 0, F.col("n")).otherwise(0)).alias("here"),
        F.sum(F.col("w") * dx).alias("ux"), F.sum(F.col("w") * dy).alias("uy"), F.sum("w").alias("w"),
        F.sum(F.col("w3") * dx * dx).alias("xx"), F.sum(F.col("w3") * dx * dy).alias("xy"), F.sum(F.col("w3") * dy * dy).alias("yy"),
        F.min(F.struct("d", "x", "y")).alias("nearest"))
    names = [c for c in sums.columns if c != key]
    best = sums.groupBy(key).agg(F.min(F.struct("total", *[c for c in names if c != "total"])).alias("b")).select(key, "b.*")
    pull = F.hypot("ux", "uy")
    # Positions right here hold the point back by their number.
    left = F.greatest(pull - F.col("here"), F.lit(0.0))
    reach = F.try_divide(left, pull * F.col("w"))
    hxx, hxy, hyy = F.col("w") - F.col("xx"), -F.col("xy"), F.col("w") - F.col("yy")
    det = hxx * hyy - hxy * hxy
    newton = F.struct((F.col("ax") + F.try_divide(hyy * F.col("ux") - hxy * F.col("uy"), det)).alias("x"),
                      (F.col("ay") + F.try_divide(hxx * F.col("uy") - hxy * F.col("ux"), det)).alias("y"))
    mean = F.struct((F.col("ax") + reach * F.col("ux")).alias("x"), (F.col("ay") + reach * F.col("uy")).alias("y"))
    tries = F.filter(F.array(newton, mean, F.struct("nearest.x", "nearest.y")), lambda p: (F.abs(p.x) < 1e300) & (F.abs(p.y) < 1e300))
    # Two points that both are no worse than this one are at most two mean distances apart.
    return best.select(key, tries.alias("tries"), (2 * left <= tolerance * F.col("points")).alias("done"), "points",
                       F.col("ax").alias("x"), F.col("ay").alias("y"), (F.col("total") / F.col("points")).alias("mean_distance"))


def antenna_sites(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimated site of each antenna of the event log, and how far the registered one is.

    Lines loaded twice count once. Antennas may be missing from the registry; of several
    registrations the newest counts.
    """
    lines = log.where("antenna_id is not null and x is not null and y is not null").select("source_file", "line_no", "antenna_id", "x", "y")
    weighted = materialize(lines.dropDuplicates(["source_file", "line_no"]).groupBy("antenna_id", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    newest = registry.groupBy("antenna_id").agg(F.max(F.struct("t", "x", "y")).alias("site"))
    found = geometric_medians(weighted, "antenna_id").join(newest, "antenna_id", "left")
    return found.select("antenna_id", F.col("points").alias("events"), "x", "y", "mean_distance",
                        F.hypot(F.col("x") - F.col("site.x"), F.col("y") - F.col("site.y")).alias("site_error"))
