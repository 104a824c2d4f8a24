"""Documents made up for the tests: plain and odd texts, copies, nulls and clashing column names."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ta", "ri", "mo", "len", "sus", "ka", "do", "ver", "in", "el", "pa", "qua"]


def prose(rng: random.Random, words: int) -> str:
    out = []
    for i in range(words):
        out.append("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) + ("." if i % 9 == 8 else ""))
    return " ".join(out).replace(". ", ".\n")


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    passage = prose(rng, 60)
    texts = [prose(rng, n) for n in (0, 1, 2, 3, 7, 8, 25, 60, 200, 900)]
    texts += [None, "", " ", "\n \t", "é" * 300, "a" * 450, "ab" * 400, "x y " * 90, "日本 語 😀 ﬁ\x00", "A B C d", "a b c D"]
    texts += [texts[8], texts[8], texts[8] + " end", passage + " one " + prose(rng, 30), prose(rng, 20) + passage, passage[:150] + "q" + passage[150:]]
    texts += [f"{prose(rng, 12)}\n{passage}\n{prose(rng, 9)}" for _ in range(6)]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One row per odd text, with ids in no order, one row twice, a null id and extra columns named like the library's own."""
    rows = [((i * 37) % 101, t, None if i % 7 == 3 else f"s{i % 3}", "de", i, -1) for i, t in enumerate(odd_texts())]
    rows += [rows[8], (None, "a text without an id", "s1", "en", 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, size long, start long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
