"""Whiten embeddings with a covariance found by polarisation.

A covariance is a difference of variances: 2 cov(a, b) = var(a + b) - var(a) - var(b).
So one pass that sums squares, of every dimension and of every sum of two
dimensions, gives the whole covariance matrix. Entries are first put on a grid of
whole numbers, which makes all sums exact: they do not depend on the order in which
Spark adds them, and nothing is lost when large squares are subtracted.

Only sums travel: a task sends one row per dimension or pair, however many vectors
it has, and the machine that starts the job solves one matrix of dimensions x
dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import map_batches

STEPS_PER_UNIT = 64
SHIFT = 1_000_000
COMPONENTS = 32
# Farther from zero than this, an entry counts as this, so that sums of squares stay within Spark's decimals.
FARTHEST = 1 << 50
ENTRIES_AT_ONCE = 1 << 20
LONG_MAX = (1 << 63) - 1


def usable(vector: Column, length: int | None = None) -> Column:
    """Whether a vector is there, without null or non-finite entries, and of the given length."""
    fine = F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))
    return fine if length is None else fine & (F.size(vector) == length)


def to_grid(entries: np.ndarray) -> np.ndarray:
    """Entries as whole numbers: floor(64 c) + 1,000,000."""
    steps = np.floor(STEPS_PER_UNIT * entries.astype(np.float64))
    return np.clip(steps, -FARTHEST, FARTHEST).astype(np.int64) + SHIFT


def grid_blocks(batch: pa.RecordBatch, column: int, length: int):
    """The batch's vectors as (first row, whole-number matrix), a bounded number of entries at a time."""
    rows = max(1, ENTRIES_AT_ONCE // length)
    for at in range(0, batch.num_rows, rows):
        part = batch.column(column).slice(at, rows)
        yield at, to_grid(part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), length))


def column_sums(matrix: np.ndarray, power: int = 1) -> list[int]:
    """Exact sums over the rows, of the values or of their squares."""
    largest = int(np.abs(matrix).max(initial=0))
    if largest**power * max(1, len(matrix)) > LONG_MAX:
        matrix = matrix.astype(object)
    return [int(v) for v in (matrix**power).sum(axis=0)]


def sums_by_position(vectors: DataFrame, length: int, make) -> dict[int, int]:
    """Add up what ``make(matrix)`` lists for each block of vectors, position by position."""
    def per_task():
        def run(batches):
            totals: list[int] = []
            for batch in batches:
                for _, matrix in grid_blocks(batch, 0, length):
                    found = make(matrix)
                    totals = [a + b for a, b in zip(totals, found)] if totals else found
            yield [list(range(len(totals))), [str(t) for t in totals]]
        return run

    parts = map_batches(vectors, {"position": "int", "total": "string"}, per_task)
    summed = parts.groupBy("position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {r["position"]: int(r["total"]) for r in summed.collect()}


def covariance(vectors: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums per dimension and the covariance matrix (divisor n), from exact sums.

    Values are centred before they are squared: on the whole number below the mean,
    so that all stay whole. What is left of the mean, under 1, is taken off exactly afterwards.
    """
    firsts = sums_by_position(vectors, length, lambda m: [len(m), *column_sums(m)])
    n, sums = firsts.get(0, 0), [firsts.get(i + 1, 0) for i in range(length)]
    if n == 0:
        return 0, sums, np.zeros((length, length))
    centre, rest = [s // n for s in sums], [s % n for s in sums]

    def squares(matrix: np.ndarray) -> list[int]:
        y = matrix - np.array(centre)
        out = column_sums(y, 2)
        for i in range(length - 1):
            out += column_sums(y[:, i, None] + y[:, i + 1:], 2)
        return out

    found = sums_by_position(vectors, length, squares)
    spread = [n * found[i] - rest[i] ** 2 for i in range(length)]  # n^2 times the variance
    matrix = np.diag([v / n**2 for v in spread])
    at = length
    for i in range(length - 1):
        for j in range(i + 1, length):
            both = n * found[at] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
            at += 1
    return n, sums, matrix


def components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns; an eigenvector's largest entry is positive."""
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return np.maximum(values, 0), vectors * signs


def squared_distance(y: np.ndarray, n: int, rest: list[int]) -> list[int | None]:
    """Sum over the dimensions of (n x - S)^2, exact; null where it exceeds a long."""
    if y.shape[1] * (n * (int(np.abs(y).max(initial=0)) + 1)) ** 2 <= LONG_MAX:
        return ((n * y - np.array(rest)) ** 2).sum(axis=1).tolist()
    exact = ((n * y.astype(object) - np.array(rest, dtype=object)) ** 2).sum(axis=1)
    return [int(v) if v <= LONG_MAX else None for v in exact]


def whiten(embeddings: DataFrame, most: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened values of all vectors, one row per vector and component.

    Columns: the id, component (from 1, by falling variance), n (vectors), deviation (sum
    over the dimensions of (n x - S)^2, S being the sum of x over all vectors; null if it
    exceeds a long), whitened, explained (the component's share of the variance) and
    identity_error (how far the whitened values' measured covariance is from the identity).

    Vectors that are null or have null or non-finite entries are left out. So are those
    of another length than most vectors have (the greater length in a tie). Repeated
    rows count and return as often as they occur. A component without variance has a null
    ``whitened`` and no part in ``identity_error``. Without vectors there are no rows.
    """
    rows = embeddings.select(F.col(vec_id), F.col(vector).cast("array<double>").alias("_vector"))
    common = (rows.where(usable(F.col("_vector"))).groupBy(F.size("_vector").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).limit(1).collect())
    length = common[0]["length"] if common else 0
    rows = rows.where(usable(F.col("_vector"), max(1, length)))
    n, sums, matrix = covariance(rows.select("_vector"), max(1, length))
    values, vectors = components(matrix, most)
    # Rounding leaves an eigenvalue that should be 0 at about this.
    flat = values <= np.finfo(float).eps * len(matrix) * max(values[0], 1e-300)
    scale = vectors / np.sqrt(np.where(flat, 1, values))
    explained = (values / np.trace(matrix) if np.trace(matrix) > 0 else values).tolist()
    centre, rest = np.array([s // max(1, n) for s in sums]), [s % max(1, n) for s in sums]
    left = np.array(rest) / max(1, n)

    def project(matrix: np.ndarray) -> np.ndarray:
        return (matrix - centre - left) @ scale

    error = identity_error(rows.select("_vector"), len(matrix), project, ~flat, n)

    def per_task():
        def run(batches):
            for batch in batches:
                for at, block in grid_blocks(batch, 1, len(matrix)):
                    k, whole = len(values), len(block)
                    white = pa.array(project(block).ravel(), mask=np.tile(flat, whole))
                    yield [batch.column(0).slice(at, whole).take(np.repeat(np.arange(whole), k)), np.tile(np.arange(1, k + 1), whole),
                           np.full(whole * k, n), pa.array(squared_distance(block - centre, n, rest), pa.int64()).take(np.repeat(np.arange(whole), k)),
                           white, explained * whole, np.full(whole * k, error)]
        return run

    return map_batches(rows, {"component": "int", "n": "long", "deviation": "long", "whitened": "double",
                              "explained": "double", "identity_error": "double"}, per_task, [rows.schema[vec_id]])


def identity_error(vectors: DataFrame, length: int, project, varied: np.ndarray, n: int) -> float:
    """Largest absolute entry of the projected vectors' covariance minus the identity.

    Projected values have mean 0 and variance 1 but for rounding, so plain sums of products serve.
    """
    k = int(varied.sum())
    if n == 0 or k == 0:
        return 0.0

    def per_task():
        def run(batches):
            total = np.zeros((k + 1, k))
            for batch in batches:
                for _, block in grid_blocks(batch, 0, length):
                    white = project(block)[:, varied]
                    total[:k] += white.T @ white
                    total[k] += white.sum(axis=0)
            yield [np.arange(total.size), total.ravel()]
        return run

    parts = map_batches(vectors, {"position": "int", "total": "double"}, per_task)
    total = np.zeros((k + 1) * k)
    for r in parts.groupBy("position").agg(F.sum("total").alias("total")).collect():
        total[r["position"]] = r["total"]
    products, mean = total[: k * k].reshape(k, k) / n, total[k * k:] / n
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())
