"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints at most 3 bits apart meet halfway: some bit string lies within 2
flips of one and 1 flip of the other. Fingerprints of even parity emit their
variants with up to 2 flips, odd ones with up to 1, and equal variants meet in a
shuffle. A distance of 3 joins an even and an odd fingerprint, and of its three
bits two lie in the same half, so pairs of flips within one half are enough.
Everything that meets a fingerprint 1 flip from the variant is linked to it, so a
group of many copies gives a star of links, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import map_texts, row_key, stored

BITS, BLOCK = 64, 16
MOST_BITS = 3
SHINGLE_WORDS = 3


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Signed 64-bit SimHash of each text: bit i is set if it is in over half of the shingles' XXH64 (seed 42)."""
    out = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0]
    return out


def signed(value: int) -> int:
    value &= 2**64 - 1
    return value - 2**64 if value >= 2**63 else value


def longs(values) -> Column:
    return F.array(*[F.lit(signed(v)).cast("long") for v in values])


def flipped(value: Column, flips: list[int]) -> Column:
    """The value with each of these masks flipped."""
    return F.transform(longs(flips), lambda flip: value.bitwiseXOR(flip))


def with_neighbours(points: DataFrame) -> DataFrame:
    """Leave out fingerprints that surely have none within 3 bits.

    One of four 16-bit blocks holds one of the differing bits. Without that block
    at most 2 bits differ, so variants with a single flip meet.
    """
    variants = []
    for b in range(0, BITS, BLOCK):
        block = ((1 << BLOCK) - 1) << b
        flips = [0] + [1 << i for i in range(BITS) if not block >> i & 1]
        kept = F.col("fp").bitwiseAND(F.lit(signed(~block))).bitwiseOR(F.lit(signed((0xA5C3 + b << b) & block)))
        variants.append(flipped(kept, flips))
    met = points.select("fp", F.explode(F.concat(*variants)).alias("variant"))
    # A group holds distinct fingerprints near one variant, a number that the bits bound.
    return met.selectExpr("fp", "min(fp) over (partition by variant) as lo", "max(fp) over (partition by variant) as hi").where(
        "lo != hi").select("fp").distinct()


def links(points: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``most_bits`` apart (1 to 3), enough to connect all that are."""
    if not 1 <= most_bits <= 3:
        raise ValueError("most_bits must be 1, 2 or 3")
    near, far = most_bits // 2, most_bits - most_bits // 2
    ones = [1 << i for i in range(BITS)]
    twos = [a | b for half in (ones[:32], ones[32:]) for a, b in combinations(half, 2)]
    flips = [[0], ones, twos]
    even, odd = (longs([f for k in flips[: n + 1] for f in k]) for n in (far, near))
    met = with_neighbours(points).select("fp", F.explode(F.when(F.bit_count("fp") % 2 == 0, even).otherwise(odd)).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"), (F.bit_count("flip") <= near).alias("near"))
    star = met.selectExpr("fp as a", "min(if(near, fp, null)) over (partition by variant) as b").where("a != b")
    return star.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being the smallest node that it reaches.

    Each round hangs neighbours on the smallest node around, first the larger ones,
    then the smaller, until nothing changes; paths shorten by half or better.
    """
    edges, before = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now


def near_duplicates(docs: DataFrame, most_bits: int = MOST_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, key, fp (signed 64-bit SimHash), root and component_id, the smallest doc_id that links reach.

    ``root``, a fingerprint, tells groups apart; ids may be null or repeated, so component_id may not.
    Texts without words (null too) have fingerprint 0 and are linked like others.
    Equal texts are one point, so copies in any number cost no links.
    """
    docs = docs.select("doc_id", "text", row_key().alias("key"))
    marked = stored(map_texts(docs, ["doc_id", "key"], {"fp": "long"}, lambda: lambda t: [fingerprints(t, shingle_words)]), "fingerprints")
    points = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "points")
    joined = points.join(components(links(points, most_bits)), F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    roots = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(joined.join(roots, "root").select("fp", "root", "component_id"), "fp").select(
        "doc_id", "key", "fp", "root", "component_id")


def first_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id and its text, one stays.
    """
    first = near_duplicates(docs, **options).where("doc_id <=> component_id").groupBy("root").agg(F.min("key").alias("_key"))
    return docs.withColumn("_key", row_key()).dropDuplicates(["_key"]).join(first.select("_key"), "_key", "left_semi").select(*docs.columns)
