"""Remove byte strings that occur more than once anywhere in a collection.

Every 200-byte window is named by its anchor, the 50-byte string in it with the
smallest hash. Equal windows have equal anchors, so only places with the same
anchor need comparing, and most anchors occur once. Neighbouring windows with one
anchor form a piece. Pieces that are copies of each other are repeated throughout.
For the rest, the texts of all different pieces around an anchor go to one task,
which sorts their suffixes: it sorts directly those smaller than their successor,
induces the others by scanning the buckets of first bytes, and compares neighbours.
A window is repeated if a neighbour shares its first 200 bytes.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import map_batches, row_key, stored

WINDOW, ANCHOR = 200, 50
BYTES_AT_ONCE = 2_000_000
# Above so many different pieces around one anchor, single windows are dealt out by their hash instead.
MOST_PIECES = 4000
PLACE_BITS = np.uint64(28)
FACTOR = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)  # emptied at the end of a task
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR^i and its inverse modulo 2^64."""
    out = []
    for factor in (FACTOR, pow(FACTOR, -1, 2**64)):
        row = np.full(size, factor, dtype=np.uint64)
        row[0] = 1
        out.append(np.cumprod(row))
    return tuple(out)


class Hashes:
    """Hashes of any stretch of a byte string, in a few steps for many stretches."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = powers(1 << max(21, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(CODES[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, size) -> np.ndarray:
        h = (self.sums[start + size] - self.sums[start]) * self.down[start]
        h ^= h >> np.uint64(31)
        return h * np.uint64(0xD6E8FEB86659FD93)


def cut_pieces(texts: list[bytes], window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(text number, first window, windows, anchor hash, content hash) of each piece of texts with a window."""
    data, sizes = np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts], dtype=np.int64)
    if len(data) < window:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    hashes = Hashes(data)
    grams = hashes.of(np.arange(len(data) - anchor + 1), anchor)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    span, width = window - anchor + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width:])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + window <= ends[owner])
    place = (least[starts] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    if not len(starts):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(starts) != 1)]))
    count = np.diff(np.append(new, len(starts)))
    first, text = starts[new], owner[starts[new]]
    return (text, first - (ends - sizes)[text], count, grams[place[new]].view(np.int64),
            hashes.of(first, count + window - 1).view(np.int64))


def suffix_order(data: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes, by two-stage sorting.

    ``words`` has the 8 bytes from each place on as one number, padded with zeros.
    """
    n = len(data)
    change = np.flatnonzero(data[1:] != data[:-1])
    run_ends = np.append(change, n - 1)
    rises = np.append(data[change + 1] > data[change], False)
    smaller = np.repeat(rises, np.diff(run_ends, prepend=-1))

    # Stage 1: sort the suffixes that are smaller than their successor, 8 bytes at a time while ties remain.
    order = np.flatnonzero(smaller)
    order = order[np.argsort(words[order])]
    tied, group, at = np.arange(len(order)), None, 0
    while len(tied) and at < depth:
        keys = words[order[tied] + at]
        if at:
            by = np.lexsort((keys, group))
            order[tied], keys, group = order[tied][by], keys[by], group[by]
        fresh = np.ones(len(tied) + 1, dtype=bool)
        fresh[1:-1] = keys[1:] != keys[:-1]
        if at:
            fresh[1:-1] |= group[1:] != group[:-1]
        alone = fresh[1:] & fresh[:-1]
        tied, group, at = tied[~alone], np.cumsum(fresh[:-1])[~alone], at + 8

    # Stage 2: a larger suffix follows from its successor's place, so a scan in order fills the buckets' fronts.
    bounds = np.searchsorted(data[order], np.arange(257))
    fronts: list[list[np.ndarray]] = [[] for _ in range(256)]
    fronts[data[-1]].append(np.array([n - 1]))

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        by = np.argsort(first, kind="stable")
        before, first = before[by], first[by]
        edges = np.flatnonzero(np.diff(first, prepend=-1)) if len(first) else []
        same = before[:0]
        for a, b in zip(edges, [*edges[1:], len(first)]):
            if first[a] == byte:
                same = before[a:b]
            else:
                fronts[first[a]].append(before[a:b])
        return same

    result = []
    for byte in range(256):
        found = np.concatenate(fronts[byte]) if fronts[byte] else order[:0]
        while len(found):
            result.append(found)
            found = induce(found, byte)
        sorted_ = order[bounds[byte]:bounds[byte + 1]]
        if len(sorted_):
            result.append(sorted_)
            induce(sorted_, byte)
    return np.concatenate(result)


def repeated_windows(pieces: list[bytes], window: int = WINDOW) -> list[np.ndarray]:
    """For each piece, which of its windows also start elsewhere in these pieces."""
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", dtype=np.uint8)  # no UTF-8 text has this byte
    words = np.zeros(len(data) + window + 8, dtype=np.uint64)
    words[: len(data)] = data
    for k in (1, 2, 4):
        words[:-k] = (words[:-k] << np.uint64(8 * k)) | words[k:]
        words[-k:] <<= np.uint64(8 * k)
    order = suffix_order(data, words, window)
    alike, rest = np.arange(len(order) - 1), window
    for at in range(0, window, 8):  # common prefixes of neighbours, as far as they matter
        cut = np.uint64(8 * max(0, 8 - rest))
        alike = alike[words[order[alike] + at] >> cut == words[order[alike + 1] + at] >> cut]
        rest -= 8
    hit = np.zeros(len(data), dtype=bool)
    hit[order[alike]] = hit[order[alike + 1]] = True
    ends = np.cumsum([len(p) + 1 for p in pieces])
    return [hit[e - len(p) - 1:e - window] for e, p in zip(ends, pieces)]


def ranges(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def find_pieces(docs: DataFrame, window: int) -> DataFrame:
    def make():
        def run(batches):
            for batch in batches:
                keys, texts, begin, size = batch.column(0), batch.column(1), 0, 0
                for i in range(batch.num_rows):
                    size += len(texts[i].as_buffer() or b"")
                    if size >= BYTES_AT_ONCE or i == batch.num_rows - 1:
                        text, start, count, anchor, content = cut_pieces(texts.slice(begin, i + 1 - begin).to_pylist(), window)
                        yield [keys.slice(begin, i + 1 - begin).take(text), start.astype(np.int32), count.astype(np.int32), anchor, content]
                        begin, size = i + 1, 0
            powers.cache_clear()
        return run

    columns = {"key": "long", "start": "int", "count": "int", "anchor": "long", "content": "long"}
    return map_batches(docs.select("key", F.col("text").cast("binary")), columns, make)


def compare_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Ranges of repeated windows in different pieces around the same anchors: (anchor, content, lo, hi)."""
    def make():
        def sort(group):
            out = []
            for (anchor, content, copies, text), hit in zip(group, repeated_windows([g[3] for g in group], window)):
                out += [(anchor, content, a, b) for a, b in ([(0, len(hit))] if copies > 1 else ranges(hit))]
            return list(zip(*out)) if out else [[]] * 4

        def run(batches):
            group, size = [], 0
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if size >= BYTES_AT_ONCE and row[0] != group[-1][0]:
                        yield sort(group)
                        group, size = [], 0
                    group.append(row)
                    size += len(row[3])
            if group:
                yield sort(group)
        return run

    width = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = pieces.select("anchor", "content", "copies", "piece").repartition(width, "anchor").sortWithinPartitions("anchor")
    return map_batches(together, {"anchor": "long", "content": "long", "lo": "int", "hi": "int"}, make)


def compare_windows(pieces: DataFrame, window: int) -> DataFrame:
    """The same for anchors with very many different pieces: equal windows are counted by hash, wherever they are."""
    def make():
        def run(batches):
            for batch in batches:
                for anchor, content, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                    n = len(text) - window + 1
                    hashes = Hashes(np.frombuffer(text, dtype=np.uint8)).of(np.arange(n), window).view(np.int64)
                    yield [[anchor] * n, [content] * n, [copies] * n, np.arange(n, dtype=np.int32), hashes]
        return run

    columns = {"anchor": "long", "content": "long", "copies": "long", "lo": "int", "window": "long"}
    single = map_batches(pieces.select("anchor", "content", "copies", "piece"), columns, make)
    again = single.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
    return single.join(again, ["anchor", "window"]).select("anchor", "content", "lo", (F.col("lo") + 1).alias("hi"))


def repeated_spans(docs: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Documents (``keep``, key, text) with ``spans``: byte ranges [lo, hi) covered by repeated windows, null if none."""
    texts = docs.select(*keep, row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = stored(find_pieces(texts, window), "pieces")
    anchors = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("lo"), F.max("content").alias("hi")).where("n > 1")
    # Stored, so that the join shuffles both sides and Spark can split an anchor that very many places share.
    anchors = stored(anchors.selectExpr("anchor", "lo != hi as differ"), "anchors")
    shared = stored(pieces.join(anchors, "anchor").select("key", "start", "count", "anchor", "content", "differ"), "shared-pieces")
    mixed = shared.where("differ")
    variants = stored(mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "count")).alias("at")), "piece-variants")
    crowded = variants.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > MOST_PIECES).select("anchor", F.lit(True).alias("crowded"))
    wanted = variants.join(crowded, "anchor", "left").groupBy("at.key").agg(F.collect_list(
        F.struct("anchor", "content", "copies", "at.start", "at.count", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))

    def make():
        def run(batches):
            for batch in batches:
                text, wanted = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
                out = []
                for i in np.flatnonzero(wanted.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    whole = text[i].as_py()
                    out += [(w["anchor"], w["content"], w["copies"], w["crowded"], whole[w["start"]:w["start"] + w["count"] + window - 1])
                            for w in wanted[i].as_py()]
                if out:
                    yield list(zip(*out))
        return run

    # Both joins take the same columns of the texts, so that Spark can shuffle these once.
    fetched = stored(map_batches(texts.join(wanted, "key", "left").select(
        *keep, "key", F.when(F.col("wanted").isNotNull(), F.col("text").cast("binary")).alias("text"), "wanted"),
        {"anchor": "long", "content": "long", "copies": "long", "crowded": "boolean", "piece": "binary"}, make), "piece-texts")
    found = compare_pieces(fetched.where("not crowded"), window).union(compare_windows(fetched.where("crowded"), window))
    spans = shared.where("not differ").selectExpr("key", "start as lo", f"start + count - 1 + {window} as hi").union(
        mixed.join(found, ["anchor", "content"]).selectExpr("key", "start + lo", f"start + hi - 1 + {window}"))
    # A set, since rows that repeat an id and text have the same spans under the same key.
    return texts.join(spans.groupBy("key").agg(F.collect_set(F.struct("lo", "hi")).alias("spans")), "key", "left")


def remove_repeats(docs: DataFrame, keep: tuple = ("doc_id",), window: int = WINDOW, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts elsewhere, in this document or another.

    Adds n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and, if
    wanted, ``kept_text``, without characters that a cut left incomplete. All
    copies of a string go. Null texts count as empty; rows that repeat a text
    make all of it repeated, if it has a whole window.
    """
    found = repeated_spans(docs, list(keep), window)

    def cut(text, spans):
        kept, at, removed, runs = [], 0, 0, 0
        for span in sorted((s["lo"], s["hi"]) for s in spans or ()):
            if span[0] > at or not runs:
                kept.append(text[at:span[0]])
                runs, removed, at = runs + 1, removed + span[1] - span[0], span[1]
            elif span[1] > at:
                removed, at = removed + span[1] - at, span[1]
        kept = b"".join(kept) + text[at:]
        return [len(text), removed, runs, hashlib.sha256(kept).hexdigest()] + [kept.decode("utf-8", "ignore")] * with_text

    def make():
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    yield batch.columns[:-2] + list(zip(*(cut(t.as_py(), s.as_py()) for t, s in zip(*batch.columns[-2:]))))
        return run

    columns = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
    if with_text:
        columns["kept_text"] = "string"
    return map_batches(found.select(*keep, F.col("text").cast("binary"), "spans"), columns, make, [found.schema[c] for c in keep])
