"""Document fingerprints that tell how much of two versions is alike.

A text is a set of digests of its paragraphs' parts (runs of up to four words of a
line). The fingerprint is an invertible Bloom lookup sketch of that set: each digest
is added to three cells that hold a count, a sum of digests and a sum of their
checks. Subtracting two versions' cells leaves only the digests that differ. They
are peeled off from cells that hold a single one. If some remain, the sketch was
too small for the difference, and the pair is tried again with four times the cells.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import map_batches

PART = re.compile(rb"[^ \t\n\v\f\r]+(?:[ \t\v\f\r]+[^ \t\n\v\f\r]+){0,3}")
CELLS = 4  # cells in each of a fingerprint's three tables
TEXTS_AT_ONCE = 500


def digests(text: bytes) -> np.ndarray:
    """Distinct 64-bit digests of a text's parts; a part's k-th occurrence counts as another part."""
    parts = PART.findall(text)
    if len(set(parts)) == len(parts):
        return np.array([xxhash.xxh64_intdigest(p) for p in parts], dtype=np.uint64)
    return np.array([xxhash.xxh64_intdigest(p, k) for p, n in Counter(parts).items() for k in range(n)], dtype=np.uint64)


def check(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (keys ^ keys >> np.uint64(32)) & np.uint64(0xFFFFFFFF)


class Sketches:
    """Cells of many sketches of one size side by side."""

    def __init__(self, number: int, cells: int):
        self.cells = cells
        size = 3 * cells * number
        self.count, self.keys, self.checks = np.zeros(size, dtype=np.int64), np.zeros(size, np.uint64), np.zeros(size, np.uint64)

    def add(self, owner: np.ndarray, keys: np.ndarray, sign: np.ndarray) -> None:
        """Add digests (sign 1) to their owners' sketches or take them away (-1)."""
        factor, checks = sign.astype(np.uint64), check(keys)
        for table in range(3):
            at = self.place(owner, keys, table)
            np.add.at(self.count, at, sign)
            np.add.at(self.keys, at, keys * factor)
            np.add.at(self.checks, at, checks * factor)

    def place(self, owner, keys, table):
        return (3 * owner + table) * self.cells + (keys >> np.uint64(20 * table) & np.uint64(self.cells - 1)).astype(np.int64)

    def peel(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(only in the first, only in the second, whether all was recovered), for each sketch."""
        more, less = np.zeros(number, dtype=np.int64), np.zeros(number, dtype=np.int64)
        look = np.arange(len(self.count))
        while len(look):
            single = look[np.abs(self.count[look]) == 1]
            sign = self.count[single]
            keys = self.keys[single] * sign.astype(np.uint64)
            pure = check(keys) == self.checks[single] * sign.astype(np.uint64) & np.uint64(0xFFFFFFFF)  # fingerprints keep 32 bits
            owner = single // (3 * self.cells)
            owner, keys, sign = owner[pure], keys[pure], sign[pure]
            _, once = np.unique(keys ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            owner, keys, sign = owner[once], keys[once], sign[once]
            more += np.bincount(owner[sign > 0], minlength=number)
            less += np.bincount(owner[sign < 0], minlength=number)
            self.add(owner, keys, -sign)
            look = np.unique(np.concatenate([self.place(owner, keys, t) for t in range(3)]))
        left = (self.count != 0) | (self.keys != 0)
        return more, less, ~left.reshape(number, -1).any(axis=1)

    def texts(self, number: int) -> list[str]:
        rows = np.concatenate([a.reshape(number, -1).astype(t).view(np.uint8).reshape(number, -1) for a, t in (
            (self.count, "<i4"), (self.keys, "<u8"), (self.checks, "<u4"))], axis=1)
        return [base64.b64encode(r.tobytes()).decode() for r in rows]


def read_cells(fingerprints: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, sums of digests and sums of checks of stored fingerprints, a row for each."""
    rows = np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), dtype=np.uint8).reshape(len(fingerprints), -1)
    n = rows.shape[1] // 16
    return tuple(rows[:, a * n:b * n].copy().view(t) for a, b, t in ((0, 4, "<i4"), (4, 12, "<u8"), (12, 16, "<u4")))


def stored_likeness(first: list[str], second: list[str]) -> list[float | None]:
    """Likeness of texts by their fingerprints alone; None where these differ in too many parts to tell."""
    if not first:
        return []
    (count, keys, checks), (count2, keys2, checks2) = read_cells(first), read_cells(second)
    sketches = Sketches(len(first), count.shape[1] // 3)
    sketches.count = (count.astype(np.int64) - count2).ravel()
    sketches.keys = (keys - keys2).ravel()
    sketches.checks = (checks - checks2).astype(np.uint64).ravel()
    more, less, done = sketches.peel(len(first))
    sizes = (count.sum(axis=1, dtype=np.int64) + count2.sum(axis=1, dtype=np.int64)) // 3
    either = (sizes + more + less) / 2
    found = np.where(either > 0, (either - more - less) / np.maximum(either, 1), 1)
    return [float(x) if ok else None for x, ok in zip(found, done)]


def compare_fingerprints(pairs: DataFrame, first: str = "fingerprint", second: str = "edited_fingerprint") -> DataFrame:
    """Add ``likeness`` of two columns of stored fingerprints, without the texts.

    It is null where a fingerprint is null, or where the texts differ in more parts (about
    eight) than the fingerprints can recover. Such pairs need the texts. Other columns stay.
    """
    def make():
        def run(batches):
            for batch in batches:
                a, b = (c.to_pylist() for c in batch.columns[-2:])
                known = [i for i in range(len(a)) if a[i] is not None and b[i] is not None]
                out = [None] * len(a)
                for i, x in zip(known, stored_likeness([a[i] for i in known], [b[i] for i in known])):
                    out[i] = x
                yield batch.columns[:-2] + [out]
        return run

    kept = [f for f in pairs.schema.fields if f.name != "likeness"]
    return map_batches(pairs.select(*[f.name for f in kept], F.col(first).alias("_first"), F.col(second).alias("_second")),
                       {"likeness": "double"}, make, kept)


def joined(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([*sets, np.zeros(0, np.uint64)])


def sketch_texts(sets: list[np.ndarray], cells: int = CELLS) -> list[str]:
    """Fingerprints (base64 of the cells) of sets of digests."""
    owner, keys = joined(sets)
    sketches = Sketches(len(sets), cells)
    sketches.add(owner, keys, np.ones(len(keys), dtype=np.int64))
    return sketches.texts(len(sets))


def likeness(first: list[np.ndarray], second: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """Common parts over all parts of each pair, 0 to 1; two texts without words are alike (1)."""
    out, todo = np.ones(len(first)), np.arange(len(first))
    while len(todo):
        a, b = [first[i] for i in todo], [second[i] for i in todo]
        sketches = Sketches(len(todo), cells)
        for sets, sign in ((a, 1), (b, -1)):
            owner, keys = joined(sets)
            sketches.add(owner, keys, np.full(len(keys), sign, dtype=np.int64))
        more, less, done = sketches.peel(len(todo))
        sizes = np.array([len(s) for s in a]) + np.array([len(s) for s in b])
        either = (sizes + more + less) / 2
        out[todo[done]] = np.where(either > 0, (either - more - less) / np.maximum(either, 1), 1)[done]
        todo, cells = todo[~done], 4 * cells
    return out


def with_following(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of doc_id, each in order and with the first document of the next range at its end.

    Such an extra row has ``extra`` 1. The last range ends with the first document
    of all. Null ids come last. Whole texts are shuffled once.
    """
    spark = docs.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("double").alias("_id"))
    cuts = sorted(set(ids.approxQuantile("_id", [i / width for i in range(1, width)], 0.2 / width))) if width > 1 else []
    cuts = cuts or [0.0]  # at least two ranges are needed
    ranged = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_id", outputCol="_range", handleInvalid="keep").transform(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan"))).alias("_id")))
    # One row per range.
    firsts = [(r["_range"], r["first"]) for r in ranged.groupBy("_range").agg(F.min("doc_id").alias("first")).orderBy("_range").collect()]
    also = spark.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "first long, before double")
    places = F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("extra")), F.struct(F.col("before").alias("range"), F.lit(1).alias("extra")))
    return (ranged.join(F.broadcast(also), F.col("doc_id").eqNullSafe(F.col("first")), "left")
            .select("doc_id", F.col("text").cast("binary").alias("text"), F.explode(places).alias("place")).where("place.range is not null")
            .select("place.range", "place.extra", "doc_id", "text").repartition(width, "range")
            .sortWithinPartitions("range", "extra", "doc_id", "text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text and its edited version, whose second half comes from the next document.

    The last floor(n_chars / 2) characters give way to as many (or all) of the
    start of the next document by doc_id, the first one following the last. Null
    texts count as empty. Rows that repeat an id are ordered by text. Adds n_chars,
    edited_sha256, both fingerprints, and the likeness of the text's fingerprint to
    that of the edited text (near_edited) and of the next document (near_next).
    """
    columns = {"doc_id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string", "edited_fingerprint": "string",
               "near_edited": "double", "near_next": "double"}

    def work(rows):
        texts = [r[3] for r in rows]
        sets = [digests(t) for t in texts]
        own = [i for i in range(len(rows) - 1) if not rows[i][1]]
        if not own:
            return None
        chars = [t.decode("utf-8", "replace") for t in texts]
        halves = [len(chars[i]) // 2 for i in own]
        edited = [(chars[i][: len(chars[i]) - half] + chars[i + 1][:half]).encode() for i, half in zip(own, halves)]
        first, changed = [sets[i] for i in own], [digests(t) for t in edited]
        return [[rows[i][2] for i in own], [len(chars[i]) for i in own], [hashlib.sha256(t).hexdigest() for t in edited],
                sketch_texts(first), sketch_texts(changed), likeness(first, changed), likeness(first, [sets[i + 1] for i in own])]

    def make():
        def run(batches):
            last = []  # a row waits for the one after it
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    rows = last + list(zip(*(c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)))
                    last = rows[-1:]
                    if found := work(rows):
                        yield found
        return run

    return map_batches(with_following(docs), columns, make)
