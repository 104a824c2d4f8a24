"""Quality classifier: gradient-boosted trees over statistics of each document.

Trees grow on histograms: each statistic is cut into bins once, and a level of a
tree needs only sums of gradients per node and bin. All trees are complete and
of one depth, so the model is three flat arrays and a batch of documents walks
through a tree in a few numpy steps.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import labelled_sample, map_texts

STATISTICS = ["words", "word_length", "upper", "digits", "marks", "symbols", "bars", "exclaims", "non_ascii", "distinct_words",
              "top_word", "doubled_words", "line_words", "repeated_lines"]
MOST_LABELLED = 20_000
TREES, DEPTH, BINS, RATE, RIDGE = 60, 3, 32, 0.2, 5.0
DECISION = 0.3


def byte_set(chars: str) -> np.ndarray:
    out = np.zeros(256)
    out[list(chars.encode("latin-1"))] = 1
    return out


BYTE_SETS = np.stack([byte_set(c) for c in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "#*$%&<>@^~=+", "|", "!", "".join(map(chr, range(128, 256))))], axis=1)


def statistics(text: bytes) -> list[float]:
    """The values named in STATISTICS; all 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, counts = len(words), Counter(words)
    letters = sum(map(len, words))
    shares = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ BYTE_SETS / letters
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [float(n), letters / n, *shares, len(counts) / n, max(counts.values()) / n, sum(map(eq, words, words[1:])) / n,
            n / len(lines), 1 - len(set(lines)) / len(lines)]


class BoostedTrees:
    """Complete binary trees in arrays: node i's children are 2i+1 and 2i+2."""

    def __init__(self, values: np.ndarray, labels: np.ndarray):
        inner = 2 ** DEPTH - 1
        self.feature, self.cut = np.zeros((TREES, inner), dtype=np.int64), np.full((TREES, inner), np.inf)
        self.leaf = np.zeros((TREES, inner + 1))
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        if not len(labels):
            return
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in values.T]
        bins = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, values.T)], axis=1)
        score = np.full(len(labels), self.base)
        for t in range(TREES):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = labels - p, p * (1 - p)
            node = np.zeros(len(labels), dtype=np.int64)
            for level in range(DEPTH):
                first, width = 2 ** level - 1, 2 ** level
                best = np.full(width, 1e-6)
                for f, own in enumerate(cuts):
                    if not len(own):
                        continue
                    cell = (node - first) * BINS + bins[:, f]
                    g, h = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (gradient, weight))
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = (g ** 2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g ** 2 / (all_h + RIDGE))[:, :len(own)]
                    top = gain.argmax(axis=1)
                    for k in np.flatnonzero(gain[np.arange(width), top] > best):
                        best[k] = gain[k, top[k]]
                        self.feature[t, first + k], self.cut[t, first + k] = f, own[top[k]]
                node = 2 * node + 1 + (values[np.arange(len(node)), self.feature[t, node]] > self.cut[t, node])
            ends = node - inner
            g, h = (np.bincount(ends, w, inner + 1) for w in (gradient, weight))
            self.leaf[t] = RATE * g / (h + RIDGE)
            score += self.leaf[t, ends]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        score, rows = np.full(len(values), self.base), np.arange(len(values))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(values), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (values[rows, feature[node]] > cut[node])
            score += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, keep: tuple = ("doc_id",),
                  most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every whole text: adds ``score`` (0 to 1) and ``predicted`` (score at least 0.3).

    The trees are trained on the statistics of at most ``most_labelled`` labelled
    documents outside the held-out fold. Null texts count as empty; without
    labels every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", held_out, most_labelled)
    rows = map_texts(sample, ["label"], {s: "double" for s in STATISTICS}, lambda: lambda texts: list(zip(*map(statistics, texts)))).collect()
    table = np.array([tuple(r) for r in sorted(rows)], dtype=float).reshape(-1, len(STATISTICS) + 1)
    model = docs.sparkSession.sparkContext.broadcast(BoostedTrees(table[:, 1:], table[:, 0]))

    def make():
        def compute(texts):
            scores = model.value.predict(np.array([statistics(t) for t in texts]))
            return [scores, (scores >= DECISION).astype(np.int32)]
        return compute

    return map_texts(docs, list(keep), {"score": "double", "predicted": "int"}, make)
