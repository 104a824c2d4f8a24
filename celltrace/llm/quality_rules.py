"""Quality rules in the order that rejects most for the least work.

A document is kept if no rule rejects it, whatever their order, and checking
stops at the first that does. So the order only sets the cost: rules are timed on
a sample, and those with most rejections per second go first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import map_batches, map_texts

SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\v\f\r"
CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
WINDOW, FEWEST_WORDS, MOST_REPEATED_PERCENT = 8, 20, 30
UPPER = bytes(range(65, 91))
SAMPLE_ONE_IN = 64

# Each rule says whether a text's words reject it.
RULES: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "symbols": lambda text, words: len(text) - len(text.translate(None, SYMBOLS)) > 0.3 * len(words),
    "capitals": lambda text, words: len(text) - len(text.translate(None, UPPER)) > 0.4 * sum(map(len, words)),
    "long_words": lambda text, words: not 2 * len(words) <= sum(map(len, words)) <= 20 * len(words),
    "one_word": lambda text, words: max(Counter(words).values(), default=0) > 0.3 * len(words),
    "doubled_words": lambda text, words: sum(map(eq, words, words[1:])) > 0.2 * len(words),
    "repeated_lines": lambda text, words: repeated_lines(text) > 0.6 * (text.count(b"\n") + 1),
}


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    if b"\n" not in text:
        return 0
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


class RepeatedWords:
    """Counts words inside 8-word windows that occur twice or more in their text."""

    def __init__(self):
        self.ids: dict[bytes, int] = {}
        self.factors = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, dtype=np.uint64))

    def count(self, texts: list[list[bytes]]) -> np.ndarray:
        if len(self.ids) > 1_000_000:
            self.ids.clear()
        ids, sizes = self.ids, np.array([len(t) for t in texts])
        numbers = np.fromiter((ids.setdefault(w, len(ids)) for t in texts for w in t), dtype=np.uint64, count=sizes.sum())
        if len(numbers) < WINDOW:
            return np.zeros(len(texts), dtype=np.int64)
        numbers = (numbers + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        numbers ^= numbers >> np.uint64(32)
        owner = np.repeat(np.arange(len(texts)), sizes)
        last = len(numbers) - WINDOW + 1
        keys = sum(numbers[k:k + last] * f for k, f in enumerate(self.factors))
        keys ^= (owner[:last].astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)
        starts = np.flatnonzero(owner[:last] == owner[WINDOW - 1:])
        order = starts[np.argsort(keys[starts])]
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(order), dtype=bool)
        again[1:] |= same
        again[:-1] |= same
        edges = np.zeros(len(numbers) + 1, dtype=np.int64)
        edges[order[again]] += 1
        edges[order[again] + WINDOW] -= 1
        return np.bincount(owner, np.cumsum(edges[:-1]) > 0, len(texts)).astype(np.int64)


def order_rules(docs: DataFrame, rules: dict = RULES, one_in: int = SAMPLE_ONE_IN) -> list[str]:
    """Rule names by rejections per second, from one in ``one_in`` documents; rules that reject none go last."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select(F.coalesce("text", F.lit("")).cast("binary"))

    def make():
        def run(batches):
            for batch in batches:
                texts = [(t, t.split()) for t in batch.column(0).to_pylist()]
                for name, rejects in rules.items():
                    began = time.perf_counter()
                    rejected = sum(rejects(*t) for t in texts)
                    yield [[name], [rejected], [time.perf_counter() - began]]
        return run

    found = map_batches(sample, {"rule": "string", "rejected": "long", "seconds": "double"}, make).groupBy("rule").agg(
        F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()
    gain = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def apply_rules(docs: DataFrame, rules: dict = RULES, keep: tuple = ("doc_id",)) -> DataFrame:
    """Statistics and verdict for every whole text; null counts as a text without words.

    ``base_failed``: under 20 words, or over 30 % of the words repeated in 8-word
    windows. ``kept``: neither that nor rejected by a rule.
    """
    order = order_rules(docs, rules)

    def make():
        repeats = RepeatedWords()

        def compute(texts):
            words = [t.split() for t in texts]
            n_words, n_repeated = [len(w) for w in words], repeats.count(words).tolist()
            failed = [n < FEWEST_WORDS or 100 * r > MOST_REPEATED_PERCENT * n for n, r in zip(n_words, n_repeated)]
            return [n_words, [len(t.translate(None, SPACES + CONTINUED)) for t in texts],
                    [len(t) - len(t.translate(None, SYMBOLS)) for t in texts], [repeated_lines(t) for t in texts], n_repeated, failed,
                    [not f and not any(rules[name](t, w) for name in order) for f, t, w in zip(failed, texts, words)]]
        return compute

    return map_texts(docs, list(keep), {
        "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
        "base_failed": "boolean", "kept": "boolean"}, make)
