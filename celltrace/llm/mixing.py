"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks.

Each source's documents are put in a random order and read as one endless stream
of words, cut into blocks of equal size. The mix is a sequence of slots. Slot i
takes the i-th van der Corput point (i with its binary digits reversed), and the
source whose share of the cumulative weights holds that point; the slot's rank
among its source's slots says which block it plays. So every stretch of the mix
has nearly the target proportions, and no random numbers or global sort decide it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import row_key, stored, with_running_total

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Share ``total`` words by weight; no source gets over ``most`` times its size.

    What a capped source can't take is shared among the others by weight, until
    no target is above its cap. With nothing to take, all targets are 0.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in over or open_:
            targets[i] = float(most * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ -= over
    return targets


def slot_schedule(spark, slots: list[int]) -> DataFrame:
    """The mix's slots: ``position`` (ascending, with gaps), ``source_no`` and ``rank``, from 0 in each source.

    ``slots`` says how many slots each source has; it gets exactly so many. The
    rank is the count of earlier points in the source's interval, which follows
    from the binary digits of the position, so slots need no sort or window.
    """
    ends = [sum(slots[: i + 1]) for i in range(len(slots))]
    total = ends[-1] if ends else 0
    digits = max(1, (max(total, 1) - 1).bit_length())
    points = spark.range(1 << digits if total else 0).select(
        F.col("id").alias("position"),
        F.conv(F.reverse(F.lpad(F.bin("id"), digits, "0")), 2, 10).cast("long").alias("point"),
    ).where(F.col("point") < total)
    bounds = F.array(*[F.lit(e).cast("long") for e in ends or [0]])
    owned = points.withColumn("source_no", F.size(F.filter(bounds, lambda e: e <= F.col("point")))).withColumns({
        "hi": F.element_at(bounds, F.col("source_no") + 1),
        "lo": F.when(F.col("source_no") == 0, F.lit(0)).otherwise(F.element_at(bounds, F.greatest("source_no", F.lit(1)))),
    })
    # Positions below i that agree with i above digit b, where i has a 1 and they a 0, have the points
    # k * 2^(digits - b) + rest for k below 2^b. ``below`` counts those under a bound.
    below = "least(greatest(shiftright({a} - (point & {mask}L) + {step}L - 1, {free}), 0L), {most}L)"
    terms = []
    for b in range(digits):
        numbers = {"mask": (1 << (digits - 1 - b)) - 1, "step": 1 << (digits - b), "free": digits - b, "most": 1 << b}
        terms.append(f"if(shiftright(position, {b}) & 1 = 1, {below.format(a='hi', **numbers)} - {below.format(a='lo', **numbers)}, 0L)")
    rank = " + ".join(terms)
    return owned.select("position", "source_no", F.expr(rank).alias("rank"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE,
                most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Mix all documents; returns (the mix, the documents with what was taken of each and where it is first played).

    ``weights`` repeat over the sources in code point order, null last; together
    the sources give ``total_share`` times all words. The mix has one row for each
    run of words that a slot takes: position, doc_id, key, row (its number), size, pass (how often
    the source was played before), first_word, words. The documents come with size, source_size, target,
    taken and first_position, their place in the mix. Texts that are null or have no words
    take no part (taken 0, no place); repeated rows are mixed one by one.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", row_key().alias("key"), word_count(F.col("text")).alias("size")), "sizes")
    # One row per source; sources are few, as each has a weight.
    per_source = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                        key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in per_source]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total_share * sum(sizes), most)
    takes = [int(t) for t in targets]
    table = spark.createDataFrame(
        [(s, i, n, t, k, before) for i, ((s, n), t, k, before) in enumerate(
            zip(per_source, targets, takes, [sum(sizes[:i]) for i in range(len(sizes))]))],
        "name string, source_no int, source_size long, target double, take long, before long")
    placed = with_running_total(
        sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))),
        [F.col("source_no"), F.xxhash64("key", F.lit(seed)), F.col("key"), F.col("doc_id")], "size", "start",
    ).withColumn("start", F.col("start") - F.col("before"))
    # A document returns in every pass over its source, up to the source's target.
    passes = placed.select("*", F.explode(F.expr(
        "sequence(0L, greatest(0L, cast(ceil(take / greatest(source_size, 1L)) - 1 as bigint)))")).alias("pass"))
    runs = passes.withColumn("from", F.col("pass") * F.col("source_size") + F.col("start")).withColumn(
        "to", F.least(F.col("from") + F.col("size"), F.col("take"))).where("to > from")
    pieces = runs.select("*", F.explode(F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})")).alias("rank"))
    begin = F.greatest(F.col("from"), F.col("rank") * block_words)
    slots = stored(slot_schedule(spark, [-(-k // block_words) for k in takes]), "slots")
    mix = pieces.join(slots, ["source_no", "rank"]).select(
        "position", "doc_id", "key", F.col("_row").alias("row"), "size", "pass", (begin - F.col("from")).alias("first_word"),
        (F.least(F.col("to"), (F.col("rank") + 1) * block_words) - begin).alias("words"))
    taken = mix.groupBy(F.col("row").alias("_row")).agg(F.sum("words").alias("taken"), F.min(F.struct("position", "first_word")).alias("first"))
    result = placed.join(taken, "_row", "left").select(
        "doc_id", "key", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.col("first.position").alias("first_position"))
    return mix, result


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents in the order of the mix, whole, once for each pass that plays at least half of their words.

    Every stretch of the result so has nearly the target shares. Rows that repeat an id and text are played alike.
    """
    mix, _ = mix_sources(docs, **options)
    plays = mix.groupBy("row", "key", "pass", "size").agg(F.min("position").alias("position"), F.sum("words").alias("words"))
    plays = plays.where("2 * words >= size").groupBy(F.col("key").alias("_key"), "pass").agg(F.min("position").alias("_position")).drop("pass")
    played = docs.withColumn("_key", row_key()).join(plays, "_key")
    order = ["_position", "_key"]
    return played.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)
