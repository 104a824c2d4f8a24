"""Prefix trie of conversations, with totals for every subtree by parallel tree contraction.

A node stands for a distinct sequence of first turns. It is known by a 128-bit
fingerprint of the sequence, which is a sum over the turns; so it can be carried
across partitions, and a conversation may be longer than one task can hold.

Totals over subtrees don't follow the depth of the tree step by step, which would take
as many rounds as the longest conversation has turns. Each round of joins rakes all
leaves into their parents and splices out half of each unary chain, so rounds grow with
the logarithm of the depth. Nodes that were spliced out get their totals when the rounds
are gone through backwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import map_batches, stored
from celltrace.session import shared_root

# Turn k of a conversation adds its hash times the k-th power of an odd number, modulo 2^64, for two hashes.
BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], dtype=np.uint64)
ROOT = bytes(16)
NOTHING = hashlib.sha256(b"").hexdigest()


class Chain:
    """Numbers turns in order and sums up their fingerprints; keeps its place from batch to batch."""

    def __init__(self, conv: int | None = None, turns: int = 0, sums: tuple[int, int] = (0, 0)):
        self.conv, self.turns, self.sums = conv, turns, sums

    def add(self, convs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Depth and fingerprint of each turn and the fingerprint before it; ``hashes`` has two columns."""
        first = np.r_[True, convs[1:] != convs[:-1]]
        starts = np.flatnonzero(first)
        group = np.cumsum(first) - 1
        goes_on = self.conv == convs[0]
        depth = np.arange(len(convs)) - starts[group]
        depth[group == 0] += self.turns * goes_on
        terms = hashes * np.power(BASES, depth[:, None].astype(np.uint64))
        ends = np.cumsum(terms, axis=0, dtype=np.uint64)
        before = ends - terms
        base = before[starts][group]
        if goes_on:
            base[group == 0] -= np.array(self.sums, dtype=np.uint64)
        self.conv, self.turns, self.sums = int(convs[-1]), int(depth[-1]) + 1, tuple(int(v) for v in ends[-1] - base[-1])
        return depth + 1, ends - base, before - base

    def followed_by(self, other: Chain, only: bool) -> Chain:
        """The place after another partition; ``only`` says that it holds a single conversation."""
        if self.conv != other.conv or not only:
            return other
        shift = np.power(BASES, np.array([self.turns] * 2, dtype=np.uint64))
        sums = np.array(self.sums, dtype=np.uint64) + shift * np.array(other.sums, dtype=np.uint64)
        return Chain(other.conv, self.turns + other.turns, tuple(int(v) for v in sums))


def keys(sums: np.ndarray) -> pa.Array:
    """Pairs of 64-bit numbers as 16-byte values."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(sums), [None, pa.py_buffer(np.ascontiguousarray(sums))]).cast(pa.binary())


def turn_chains(turns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each turn with its ``depth`` (from 1), the fingerprint ``id`` of the turns up to it and ``parent``, that before it.

    Turns are ordered by ``turn``, null first, then by role and text (its first 32 characters,
    then a hash). A null role or text counts as empty. Rows without a conv_id are left
    out. ``keep`` names more columns to return. Sorted partitions are numbered on their own;
    what a conversation has in earlier partitions is worked out from one row for each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    shared_root(turns.sparkSession)
    hashes = [F.xxhash64(role, text).alias("_a"), F.xxhash64(F.lit(1), role, text).alias("_b")]
    rows = (turns.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("_role"), F.left(text, F.lit(32)).alias("_start"), *hashes,
                    F.char_length(text).cast("long").alias("n_chars"), *keep)
            .orderBy("conv_id", F.col("turn").asc_nulls_first(), "_role", "_start", "_a", "_b")
            .select("conv_id", "_a", "_b", "n_chars", *keep).checkpoint().withColumn("_part", F.spark_partition_id()))

    def numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        return columns[0], np.stack(columns[1:], axis=1).view(np.uint64)

    def ends():
        def run(batches):
            chain, first, part = Chain(), None, None
            for batch in batches:
                if batch.num_rows:
                    convs, hashed = numbers(batch)
                    first = int(convs[0]) if first is None else first
                    part = batch.column(3)[0].as_py()
                    chain.add(convs, hashed)
            if part is not None:
                yield [[part], [first], [chain.conv], [chain.turns], [str(chain.sums[0])], [str(chain.sums[1])]]
        return run

    summary = map_batches(rows.select("conv_id", "_a", "_b", "_part"), {"part": "int", "first": "long", "conv": "long", "turns": "long",
                                                                      "a": "string", "b": "string"}, ends)
    place, places = Chain(), {}
    for r in sorted(summary.collect()):  # one row per partition
        places[r["part"]] = place
        place = place.followed_by(Chain(r["conv"], r["turns"], (int(r["a"]), int(r["b"]))), r["first"] == r["conv"])

    def chains():
        def run(batches):
            chain = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                if chain is None:
                    before = places[batch.column(3)[0].as_py()]
                    chain = Chain(before.conv, before.turns, before.sums)
                depth, after, before = chain.add(*numbers(batch))
                yield [batch.column(0), *batch.columns[4:], depth, keys(after), keys(before)]
        return run

    kept = ["conv_id", "n_chars", *keep]
    return map_batches(rows.select("conv_id", "_a", "_b", "_part", "n_chars", *keep), {"depth": "long", "id": "binary", "parent": "binary"},
                       chains, [rows.schema[c] for c in kept])


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node of a forest: columns id and one total per value.

    ``nodes`` has id, parent (the id itself for a top node), depth (greater than the parent's)
    and the values as whole numbers, never null. The forest may be of any shape and depth.
    """
    zero = F.lit(0).cast("long")
    own = F.struct(*[F.col(v).cast("long").alias(v) for v in values])
    kids = nodes.where("parent != id").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("kids"))
    # ``own``: the node with all that was raked into it. ``edge``: what nodes that were spliced out above it
    # add on the way to its parent. ``spliced``: the node taken out in this round and what its total has on top of this one's.
    nothing = F.struct(*[zero.alias(v) for v in values])
    tree = nodes.select("id", "parent", "depth", own.alias("own")).join(kids, "id", "left").select(
        "id", "parent", "depth", F.coalesce("kids", zero).alias("kids"), "own", nothing.alias("edge"),
        F.lit(None).cast("binary").alias("spliced"), nothing.alias("gap"))
    rounds = [stored(tree, "tree-round")]
    while rounds[-1].where("kids > 0").limit(1).count():
        rounds.append(stored(contracted(rounds[-1], values, len(rounds) - 1), "tree-round"))
    return expanded(rounds, values)


def plus(values: list[str], *terms: str):
    return F.struct(*[sum((F.col(f"{t}.{v}") for t in terms[1:]), F.col(f"{terms[0]}.{v}")).alias(v) for v in values])


def contracted(tree: DataFrame, values: list[str], number: int) -> DataFrame:
    """One round: leaves go into their parents, then unary nodes that draw 1 and whose child draws 0 are spliced out.

    In the first rounds a node draws a binary digit of its depth, which halves each chain; later, when
    depths have become irregular, a digit of a hash.
    """
    digit = F.shiftright("depth", number).bitwiseAND(1) if number < 12 else F.xxhash64("id", F.lit(number)).bitwiseAND(1)
    drawn = tree.withColumn("draw", digit)
    leaf = F.col("kids") == 0
    from_below = drawn.where("parent != id").groupBy(F.col("parent").alias("id")).agg(
        F.sum(F.when(leaf, 0).otherwise(1)).alias("left"), F.max(F.when(~leaf, F.col("draw"))).alias("child_draw"),
        *[F.sum(F.when(leaf, F.col(f"own.{v}") + F.col(f"edge.{v}")).otherwise(0)).alias(f"raked_{v}") for v in values])
    raked = drawn.where(~leaf).join(from_below, "id").select(
        "id", "parent", "depth", F.col("left").alias("kids"), "edge",
        F.struct(*[(F.col(f"own.{v}") + F.col(f"raked_{v}")).alias(v) for v in values]).alias("own"),
        ((F.col("left") == 1) & (F.col("draw") == 1) & (F.col("child_draw") == 0)).alias("out"))
    out = raked.where("out").select(F.col("id").alias("above"), F.when(F.col("parent") != F.col("id"), F.col("parent")).alias("next"),
                                    F.col("own").alias("above_own"), F.col("edge").alias("above_edge"))
    linked = raked.where("not out").join(out, F.col("parent") == F.col("above"), "left")
    gone = F.col("above").isNotNull()
    return linked.select(
        "id", F.when(gone, F.coalesce("next", "id")).otherwise(F.col("parent")).alias("parent"), "depth", "kids", "own",
        F.when(gone, plus(values, "edge", "above_own", "above_edge")).otherwise(F.col("edge")).alias("edge"),
        F.col("above").alias("spliced"), F.when(gone, plus(values, "edge", "above_own")).otherwise(F.col("edge")).alias("gap"))


def expanded(rounds: list[DataFrame], values: list[str]) -> DataFrame:
    """Totals of all nodes, from the last round back: leaves have theirs, and nodes spliced out take their child's and the gap."""
    totals = None
    for tree in reversed(rounds):
        leaves = tree.where("kids = 0").select("id", F.col("own").alias("total"))
        known = leaves if totals is None else leaves.unionByName(totals)
        if tree is rounds[0]:
            return known.select("id", *[F.col(f"total.{v}").alias(v) for v in values])
        gaps = tree.where("spliced is not null").select("id", "spliced", "gap")
        both = F.array(F.struct("id", "total"), F.when(F.col("spliced").isNotNull(), F.struct(F.col("spliced").alias("id"), plus(values, "total", "gap").alias("total"))))
        totals = known.join(gaps, "id", "left").select(F.explode(F.array_compact(both)).alias("n")).select("n.*")


def digest_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conversation ids of each ``id``; they stream through, however many there are."""
    def per_task():
        def run(batches):
            current, state = None, None
            for batch in batches:
                done = [[], []]
                for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    if node == current:
                        state.update(b",%d" % conv)
                        continue
                    if state:
                        done[0].append(current)
                        done[1].append(state.hexdigest())
                    current, state = node, hashlib.sha256(b"%d" % conv)
                yield done
            if state:
                yield [[current], [state.hexdigest()]]
        return run

    ordered = ends.select("id", "conv_id").repartition("id").sortWithinPartitions("id", "conv_id")
    return map_batches(ordered, {"id": "binary", "ends_sha256": "string"}, per_task)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``turns`` has conv_id, turn, role and text; see ``turn_chains`` for its order, nulls and ties.
    ``conversations`` may name conv_ids that have no turns. Columns, all but the last long:
    conv_id (the node's smallest member), depth, parent_conv_id (null for the root), n_convs
    (members), n_children, n_leaves (childless nodes in the subtree, itself included),
    saved_tokens (characters of the subtree's last turns that sharing them saves) and
    ends_sha256 (digest of the ids that end at the node). Repeated rows are turns of their own.
    Without conversations there are no nodes.
    """
    chains = stored(turn_chains(turns), "turn-chains")
    last = chains.groupBy("conv_id").agg(F.max(F.struct("depth", "id")).alias("last")).select("conv_id", "last.id")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        last = ids.join(last, "conv_id", "full").select("conv_id", F.coalesce("id", F.lit(ROOT)).alias("id"))
    last = stored(last, "last-turns")
    nodes = stored(chains.groupBy("id", "parent", "depth", "n_chars").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "trie-nodes")

    children = nodes.where("depth > 1").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = stored(nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-children")
    totals = subtree_totals(counted.select(
        "id", F.when(F.col("depth") == 1, F.col("id")).otherwise(F.col("parent")).alias("parent"), "depth",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens")),
        ["n_leaves", "saved_tokens"])
    below = stored(counted.join(totals, "id").join(digest_of_ids(last), "id", "left"), "trie-totals")

    # The root is the one row that every conversation adds to, so it is summed up on its own.
    columns = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
               "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string"}
    members = last.agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n")).first()
    tops = below.where("depth = 1").agg(F.count(F.lit(1)).alias("n"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")).first()
    turnless = digest_of_ids(last.where(F.col("id") == F.lit(ROOT))).first()
    root = [(members["first"], 0, None, members["n"], tops["n"], tops["n_leaves"] or 1, tops["saved"] or 0, turnless and turnless["ends_sha256"])]
    schema = ", ".join(f"{c} {t}" for c, t in columns.items())
    found = turns.sparkSession.createDataFrame(root if members["n"] else [], schema)
    first = below.where("depth = 1").withColumn("parent_conv_id", F.lit(members["first"]).cast("long"))
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    for part in (first, below.where("depth > 1").join(parents, "parent")):
        found = found.unionByName(part.select(*columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
