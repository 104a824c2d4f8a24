"""Toxicity scores that see through disguised words.

Writers hide words as ``1d10t``, ``i.d.i.o.t`` or ``idiooot``. Such a token is a
noisy copy of some word: every character has a few readings (a look-alike letter,
one of a stretched run, nothing at all for a separator), which span a lattice. A
Viterbi search picks the path that a character trigram model finds likeliest.
Restored words are then looked up in a lexicon learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import TEXTS_AT_ONCE, Memo, map_batches, map_texts, stored_at
from celltrace.sources.fs import delete_folder

# Letters that digits and signs stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
              "+": "t", "|": "il"}
SEPARATORS = ".-_~,'"
ANY_LETTER = "*"
BEFORE, AFTER = ".,;:?\"'()[]{}#*%&|<>-_~=/\\", ".,;:?\"'()[]{}#*%&|<>-_~=/\\!$@+"
SUBSTITUTED, DROPPED, GUESSED = math.log(0.2), math.log(0.3), math.log(0.02)
ONE_BLANK = re.compile(r"(?<!\S)\S(?:[ \t]\S(?!\S)){2,}")
SPACED_LETTERS = re.compile(r"(?<!\S)\S(?:[ \t]+\S(?!\S)){2,}")
STRETCHED, DOUBLED = re.compile(r"(.)\1\1"), re.compile(r"(.)\1")

MOST_LM_WORDS = 20_000
CACHE_BYTES = 48_000_000
MOST_SEEN = 100_000
DECISION = 0.3


def only_signs(token: str) -> bool:
    """Whether all characters are digits or signs that letters hide behind."""
    return bool(token) and LOOKS_LIKE.keys() >= set(token)


class CharacterModel:
    """Smoothed character trigrams of a word list, each word with its count."""

    def __init__(self, words: dict[str, int]):
        self.triples, self.pairs = Counter(), Counter()
        for word, n in words.items():
            padded = f"^^{word}$"
            for i in range(len(padded) - 2):
                self.triples[padded[i:i + 3]] += n
                self.pairs[padded[i:i + 2]] += n
        self.letters = "".join(sorted({c for t in self.triples for c in t} - set("^$")))

    def log_p(self, context: str, letter: str) -> float:
        return math.log((self.triples[context + letter] + 0.1) / (self.pairs[context] + 3.0))

    def decode(self, token: str) -> str:
        """The likeliest word behind a token; separators vanish, runs shrink to one or two letters."""
        paths = {"^^": (0.0, "")}
        for char, run in groupby(token):
            n = len(list(run))
            if char in SEPARATORS:
                readings = [("", DROPPED)]
            elif char == ANY_LETTER:
                readings = [(c, GUESSED) for c in self.letters] if n == 1 else [("", DROPPED)]
            else:
                options = LOOKS_LIKE.get(char, char)
                readings = [(c * k, SUBSTITUTED * (options != char) + DROPPED * (k < n)) for c in options for k in range(1, min(n, 2) + 1)]
            best: dict[str, tuple[float, str]] = {}
            for context, (score, text) in paths.items():
                for reading, cost in readings:
                    now, at = score + cost, context
                    for c in reading:
                        now += self.log_p(at, c)
                        at = at[1] + c
                    if at not in best or (now, text + reading) > best[at]:
                        best[at] = (now, text + reading)
            paths = best
        return max((score + self.log_p(context, "$"), text) for context, (score, text) in paths.items())[1]


class Restorer(Memo):
    """Restored word by lower-case token, worked out once for each token.

    A doubled letter or a number is mostly no disguise. Such tokens are restored only
    to words of the lexicon, and not at all if they are ``known``.
    """

    def __init__(self, model: CharacterModel | None, lexicon: Collection[str] = (), known: Collection[str] = ()):
        super().__init__(self.restore, CACHE_BYTES)
        self.model, self.lexicon, self.known = model, lexicon, known
        self.starts = {w[:i] for w in lexicon for i in range(1, len(w) + 1)}

    def restore(self, token: str) -> str:
        core = token.strip(BEFORE).rstrip("!")
        signs = only_signs(core)
        if not signs:
            core = token.lstrip(BEFORE).rstrip(AFTER)
        if self.model and (not core.isalpha() or STRETCHED.search(core)) and any(c.isalpha() for c in core):
            core = self.model.decode(core)
        elif self.model and (signs or DOUBLED.search(core)) and core not in self.known and not self.listed(core):
            core = self.lexicon_word(core) or core
        return core

    def listed(self, word: str) -> bool:
        return word in self.lexicon or word[:4] + "-" in self.lexicon

    def lexicon_word(self, token: str) -> str | None:
        """A word of the lexicon that the token can be read as, or the first four letters if these are enough."""
        texts = {""}
        for char, run in groupby(token):
            lengths = range(1, min(len(list(run)), 2) + 1)
            texts = {t + c * k for t in texts for c in LOOKS_LIKE.get(char, char) for k in lengths}
            for text in sorted(texts):
                if len(text) >= 4 and text[:4] + "-" in self.lexicon:
                    return text[:4]
            texts &= self.starts
        return max(filter(self.listed, texts), default=None)

    def words(self, text: str) -> set[str]:
        """Distinct restored words of a text, and their first four letters as ``lett-`` for languages with many endings."""
        words = set(map(self.__getitem__, text.lower().split()))
        return words | {w[:4] + "-" for w in words}

    def spaced(self, text: str) -> list[str]:
        """Letters written apart, joined and restored."""
        found = set()
        for run in SPACED_LETTERS.findall(text.lower()):
            found.update([run, *ONE_BLANK.findall(run)])  # wider gaps may part words
        return [self["".join(run.split())] for run in sorted(found)]


def choose_words(documents: list[tuple[int, list[str]]], times: list[int] | None = None) -> dict[str, float]:
    """Words that mark toxic documents, with the share of toxic ones among their documents.

    The word that explains most goes first and takes its documents away, so words
    that merely occur beside it (in copies of one document, say) gain nothing. A
    word counts only if that share is above one half beyond chance (two sigma).
    ``times`` tells how many documents each entry stands for (default: one).
    """
    toxic, clean, holders, chosen = Counter(), Counter(), defaultdict(list), {}
    times = times or [1] * len(documents)
    for i, (label, words) in enumerate(documents):
        (toxic if label else clean).update(dict.fromkeys(words, times[i]))
        for word in set(words):
            holders[word].append(i)
    left = [True] * len(documents)
    while True:
        word = max((w for w, t in toxic.items() if t / (t + clean[w] + 4) > 0.5), key=lambda w: (toxic[w] - clean[w], w), default=None)
        if word is None:
            return chosen
        chosen[word] = (toxic[word] + 0.5) / (toxic[word] + clean[word] + 1)
        for i in holders[word]:
            if left[i]:
                left[i] = False
                label, words = documents[i]
                (toxic if label else clean).subtract(dict.fromkeys(words, times[i]))


def labelled_tokens(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``label`` and the distinct lower-case tokens of each labelled text outside the held-out fold, equal texts once.

    Texts are long, so only hashes of them meet the labels by document. Tokens move between machines once.
    ``held_out`` is a condition on doc_id.
    """
    label = labels.where(F.col("toxic").isNotNull() & ~held_out).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    hashed = docs.where(~held_out).select("doc_id", F.unhex(F.sha2(text, 256)).alias("key"), text.alias("text"))

    def tokens():
        def run(batches):
            seen = set()  # spares most copies the way to other machines
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(at, TEXTS_AT_ONCE)
                    new = {k: t for k, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist()) if k not in seen}
                    if len(seen) > MOST_SEEN:
                        seen.clear()
                    seen.update(new)
                    yield [list(new), [" ".join(sorted(set(t.decode("utf-8", "replace").lower().split()))) for t in new.values()]]
        return run

    found = map_batches(hashed.select("key", "text"), {"key": "binary", "text": "string"}, tokens)
    marks = hashed.select("doc_id", "key").join(label, "doc_id").select("key", "label").distinct()
    return found.join(marks, "key").select("label", "key", "text").distinct().select("label", "text")


def learn_lexicon(docs: DataFrame, labels: DataFrame, held_out: Column):
    """(character model, known words, word weights, rate of toxic documents without such words).

    Known are tokens with a doubled letter or without letters that clean documents use as much as toxic
    ones, although they can be read as a word of the lexicon.

    Learned from all labelled documents outside the held-out fold. Equal texts count once.
    """
    spark = docs.sparkSession
    labelled, labelled_path = stored_at(labelled_tokens(docs, labels, held_out), "labelled-tokens")

    def count():
        restore = Restorer(None)

        def run(batches):
            for batch in batches:
                seen, toxic = Counter(), Counter()
                for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    words = [w for w in restore.words(text) if w.rstrip("-").isalpha() or only_signs(w)]
                    seen.update(words)
                    toxic.update(words if label else ())
                yield [list(seen), [toxic[w] for w in seen], list(seen.values())]
        return run

    counts, counts_path = stored_at(map_batches(labelled, {"word": "string", "toxic": "long", "n": "long"}, count).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")), "word-counts")
    letters = counts.where(F.col("word").rlike(r"\p{L}") & F.expr("n > 1 or toxic > 0"))
    common = {r["word"]: r["n"] for r in letters.where("word not like '%-'").orderBy(F.desc("n"), "word").limit(MOST_LM_WORDS).collect()}
    suspects = {r["word"]: r["n"] for r in letters.where("toxic / (n + 4) > 0.5").collect()}
    names = sorted(suspects)

    def match():
        restore, number = Restorer(None), {w: i for i, w in enumerate(names)}

        def run(batches):
            for batch in batches:
                yield [batch.column(0).to_pylist(), [sorted(number[w] for w in restore.words(t) & number.keys()) for t in batch.column(1).to_pylist()]]
        return run

    # Most documents have no such word or the same few, so each set of words comes here once, with its number of documents.
    sets = map_batches(labelled, {"label": "int", "words": "array<int>"}, match).groupBy("label", "words").agg(F.count(F.lit(1)).alias("n")).toArrow()
    found = [(label, [names[i] for i in words]) for label, words in zip(sets["label"].to_pylist(), sets["words"].to_pylist())]
    times = sets["n"].to_pylist()
    weights = choose_words(found, times)
    rest = [(label * n, n) for (label, words), n in zip(found, times) if not weights.keys() & set(words)]

    def misread():
        restore = Restorer(None, weights)

        def run(batches):
            for batch in batches:
                yield [[w for w in batch.column(0).to_pylist() if restore.lexicon_word(w)]]
        return run

    plain = counts.where(F.col("word").rlike(r"(.)\1|^\P{L}+$") & F.expr("2 * toxic <= n and word not like '%-'")).select("word")
    known = set(map_batches(plain, {"word": "string"}, misread).toArrow()["word"].to_pylist())
    for path in (labelled_path, counts_path):
        delete_folder(spark, path)
    model = CharacterModel(common | {w: n for w, n in suspects.items() if w[-1] != "-"})
    return model, known, weights, (sum(t for t, _ in rest) + 0.5) / (sum(n for _, n in rest) + 10)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, keep: tuple = ("doc_id",)) -> DataFrame:
    """Score every whole text: adds ``score`` (0 to 1), ``predicted`` (score at least 0.3) and ``toxic_words``.

    Null and empty texts get the rate of toxic documents among those without a
    lexicon word. Without labels the lexicon is empty and all texts score alike.
    """
    learned = docs.sparkSession.sparkContext.broadcast(learn_lexicon(docs, labels, held_out))

    def make():
        model, known, weights, base = learned.value
        restore = Restorer(model, weights, known)

        def compute(texts):
            found = []
            for text in texts:
                text = text.decode("utf-8", "replace")
                hits = restore.words(text) & weights.keys()
                hits |= {w for joined in restore.spaced(text) for w in weights if w[-1] != "-" and w in joined}
                found.append(sorted(hits))
            scores = [1 - (1 - base) * math.prod(1 - weights[w] for w in hits) for hits in found]
            return [scores, [int(s >= DECISION) for s in scores], found]
        return compute

    return map_texts(docs, list(keep), {"score": "double", "predicted": "int", "toxic_words": "array<string>"}, make)
