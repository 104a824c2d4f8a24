"""Learned operators: held-out accuracy on labelled documents and behaviour on odd input."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from celltrace.llm import class_lm, quality_trees, queries, toxicity
from celltrace.llm.common import in_fold

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tables(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 0, 1), (5, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def ranked(found, label):
    """Share of (label 1, label 0) pairs among held-out documents that the score orders right."""
    rows = found.where("held_out").join(label, "doc_id").select("score", "label").collect()
    ones, zeros = ([r.score for r in rows if r.label == k] for k in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_quality_on_held_out_documents(spark):
    known = queries.labels(spark, tables("sf0.1")).select("doc_id", F.col("quality").alias("label"))
    assert ranked(queries.score_quality(spark, tables("sf0.1")), known) > 0.75


def test_toxicity_on_held_out_documents(spark):
    known = queries.labels(spark, tables("sf0.1")).select("doc_id", F.col("toxic").alias("label"))
    found = queries.score_toxicity(spark, tables("sf0.1")).cache()
    assert ranked(found, known) > 0.7
    sure = found.where("held_out and predicted = 1").join(known, "doc_id")
    assert sure.where("label = 1").count() > 0.9 * sure.count() > 30


def test_disguised_words_are_restored():
    # Made-up insults and disguises, for the test only.
    model = toxicity.CharacterModel({"grumble": 50, "noddle": 40, "the": 90, "stone": 30, "letters": 20, "basket": 20})
    restore = toxicity.Restorer(model)
    for token, word in {"n0ddle": "noddle", "n.o.d.d.l.e": "noddle", "gruuuumble!!": "grumble", "5t0ne": "stone", "gr*mble": "grumble",
                        "the,": "the", "b@sket": "basket"}.items():
        assert restore[token] == word
    assert restore.spaced("you n 0 d d l e !") == ["noddle"]


def test_doubled_letters_and_bare_signs_hide_lexicon_words():
    # Made-up insults and disguises, for the test only.
    restore = toxicity.Restorer(toxicity.CharacterModel({"noddle": 40, "toss": 9, "stone": 30}), {"noddle": 0.9, "toss": 0.9, "grum-": 0.9}, {"noodle", "7055"})
    for token, word in {"nnoddle": "noddle", "noddlee!": "noddle", "7o55": "toss", "70$$": "toss", "705$!": "toss", "ggrumble": "grum", "noodle": "noodle",
                        "7055": "7055", "stoone": "stoone", "455": "455"}.items():
        assert restore[token] == word
    assert "noddle" in restore.spaced("you n  o  d  d  l  e") and "noddle" in restore.spaced("n o d d l e   a b c")


def test_words_that_only_accompany_others_are_not_chosen():
    documents = [(1, ["bad", "copy"])] * 9 + [(1, ["bad"])] * 9 + [(0, ["fine"])] * 50 + [(1, ["fine"])] * 2
    assert list(toxicity.choose_words(documents)) == ["bad"]


def test_copies_of_a_long_toxic_text_leave_other_insults_in(spark):
    # Made-up texts and insult, for the test only.
    word = lambda i: "".join("abcdefghij"[int(d)] for d in f"{i:04}")
    long = " ".join(map(word, range(400)))
    texts = [(1, long)] * 30 + [(1, f"{long} {word(1000 + i)}") for i in range(30)]
    texts += [(1, f"you noddle {word(2000 + i)}") for i in range(9)] + [(0, f"you there {word(3000 + i)}") for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, (k, _) in enumerate(texts)], "doc_id long, toxic int")
    _, _, weights, _ = toxicity.learn_lexicon(docs, labels, F.lit(False))
    assert len(weights) == 2 and "noddle" in weights


def test_every_labelled_document_teaches_the_lexicon(spark):
    # Made-up texts: an insult in 30 of 21,000 labelled documents.
    docs = spark.range(21_000).selectExpr("id as doc_id", "concat('note ', id, if(id % 700 = 0, ' you zorgl', ' for you')) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 700 = 0) as toxic")
    weights, rate = toxicity.learn_lexicon(docs, labels, F.lit(False))[2:]
    assert weights == {"zorgl": pytest.approx(30.5 / 31)} and rate == pytest.approx(0.5 / 20_980)


def test_learning_moves_each_token_of_a_text_once(spark):
    # Made-up texts: a copy, one with both labels, one held out and one without a label.
    rows = [(1, "So  so it IS\nso", 0), (2, "So  so it IS\nso", 0), (3, "a b", 1), (4, "a b", 0), (5, "b a", 1), (6, None, 0), (7, "out", 1), (8, "no", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.labelled_tokens(docs.drop("toxic"), docs.drop("text"), F.col("doc_id") == 7)
    assert sorted(map(tuple, found.collect())) == [(0, ""), (0, "a b"), (0, "is it so"), (1, "a b"), (1, "a b")]


def test_scores_of_odd_texts(odd_docs, no_docs, labels):
    for score in (toxicity.score_toxicity, quality_trees.score_quality):
        found = score(odd_docs, labels, F.lit(False)).collect()
        assert len(found) == odd_docs.count()
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
        assert score(no_docs, labels, F.lit(False)).count() == 0
        assert score(odd_docs, labels.limit(0), F.lit(False)).count() == odd_docs.count()


def test_language_scores(odd_docs, no_docs):
    docs = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    out = {d for d, _ in docs if d is not None and zlib.crc32(str(d).encode()) % 7 == 2}
    lines = [(d, [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), "\n"]) for d, t in docs]
    counts = Counter(w for d, line in lines if d not in out for w in line)
    n, v = counts.total(), len(counts)
    want = sorted((repr(d), d in out, len(line), sum(counts[w] > 0 for w in line), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in line), 6))
                  for d, line in lines)
    found = class_lm.score_documents(odd_docs, in_fold("doc_id", 7, 2)).collect()
    assert sorted((repr(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)
    assert class_lm.score_documents(no_docs, F.lit(False)).count() == 0


def test_classes_beat_single_words_on_held_out_documents(spark):
    row = queries.score_language(spark, tables("sf0.01")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert row[0] > row[1]


def test_words_of_equal_ending_move_by_their_neighbours(spark):
    counts = spark.createDataFrame([(b"redun", 9), (b"bluun", 9), (b"rarun", 1)], "word binary, n long").coalesce(1)
    ids = {bytes(r["word"]): r["id"] for r in class_lm.number_units(counts, []).collect()}
    assert ids[b"rarun"] < 0 <= min(ids[b"redun"], ids[b"bluun"])
    packed = []  # each word is seen 4 and 5 times, in two chunks
    for n in (4, 5):
        places = sorted(ids[w] * class_lm.PLACES + p for w, c in ((b"redun", 1), (b"bluun", 2)) for p in (0, class_lm.CLASSES + c))
        packed.append((0, class_lm.pack(np.diff(places, prepend=0)), class_lm.pack([n] * 4)))
    neighbours = spark.createDataFrame(packed, "bucket long, places binary, times binary")
    follow = np.full((class_lm.CLASSES, class_lm.CLASSES), -3.0)
    follow[1, 3] = follow[2, 4] = -0.1
    moved = class_lm.move_words(neighbours, follow, np.ones(class_lm.CLASSES))
    assert {r["id"]: (r["class"], r["n"]) for r in moved.collect()} == {ids[b"redun"]: (3, 9), ids[b"bluun"]: (4, 9)}
