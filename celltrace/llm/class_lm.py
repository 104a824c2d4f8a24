"""Score texts with a class-based bigram language model.

Every word belongs to a class. A text's probability is that of its sequence of
classes times that of each word in its class. The classes come from exchange
clustering, which starts small: units are moved one by one to the class where they
make the corpus likeliest. Units are the most frequent words, and the other words
grouped by ending. From there every word seen a few times moves by itself, all at
once in each round, by the classes of its neighbours. Rarer and unseen words keep
the class of their ending.

Texts are read once. Where they lie, they are cut into chunks and stored as numbers of
words, with a small dictionary for each chunk. The dictionaries add up to the word counts,
which are a table, not a broadcast. Words that move lie in buckets, and a chunk sends each
bucket one packed row with the neighbours of its words, so rounds ship neither texts nor a
row for each word.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import map_batches, stored, stored_at
from celltrace.sources.fs import delete_folder

END = b"\n"  # no word has this character
FREQUENT, ENDINGS = 700, 323
UNITS = 1 + FREQUENT + ENDINGS
CLASSES, SWEEPS = 32, 12
LEAST_COUNT, ROUNDS = 5, 2
CHUNK_BYTES = 16_000_000
PLACES = 2 * CLASSES  # of a neighbour: each class after the word, then each class before it
SLOTS = 1 << 14  # words in a bucket


class Units(dict):
    """Unit of a word: 0 for the end of a text, then frequent words by rank, then groups of equal endings."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({END: 0} | {w: i + 1 for i, w in enumerate(frequent)})

    def __missing__(self, word: bytes) -> int:
        return 1 + FREQUENT + zlib.crc32(word[-2:]) % ENDINGS


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Assign units to classes so that the class bigrams explain the unit bigrams ``pairs`` best.

    Starts with units dealt out by frequency, then moves each to its best class until none moves.
    """
    n = len(pairs)
    totals = pairs.sum(axis=0) + pairs.sum(axis=1)
    by_size = np.argsort(-totals, kind="stable")
    of = np.empty(n, dtype=np.int64)
    of[by_size] = np.arange(n) % classes
    log = lambda x: x * np.log(np.maximum(x, 1))
    one = np.eye(classes)
    table = one[of].T @ pairs @ one[of]
    for _ in range(sweeps):
        moved = 0
        for u in by_size[totals[by_size] > 0]:
            own, old = pairs[u, u], of[u]
            out, into = np.bincount(of, pairs[u], classes), np.bincount(of, pairs[:, u], classes)
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            # Gain of joining class c: its row and column grow, and so do its totals.
            rows, columns, sums_out, sums_in = table, table, table.sum(axis=1), table.sum(axis=0)
            gain = (log(rows + out) - log(rows)).sum(axis=1) + (log(columns + into[:, None]) - log(columns)).sum(axis=0)
            corner, a, b = table.diagonal(), out, into
            gain += log(corner + a + b + own) - log(corner + a) - log(corner + b) + log(corner)
            gain -= log(sums_out + out.sum() + own) - log(sums_out) + log(sums_in + into.sum() + own) - log(sums_in)
            new = int(gain.argmax())
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            of[u] = new
            moved += new != old
        if not moved:
            break
    return of


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as four planes of bytes, lowest first: most numbers are small, so that Spark compresses the rest away."""
    return np.asarray(numbers).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def number_words(docs: DataFrame) -> DataFrame:
    """All documents as numbers of lower-case words, in chunks of about CHUNK_BYTES of text that stay where the texts are.

    A row is either a document (chunk, doc_id, held_out, line) or the dictionary of a chunk
    (chunk, words, counts), with how often training documents have each word. Number 0 is the end of a text.
    """
    def make():
        first = TaskContext.get().partitionId() << 32

        def new_index():
            index = defaultdict(None, {END: 0})
            index.default_factory = index.__len__  # a new word gets the next number
            return index

        def dictionary(chunk, index, training):
            counts = np.bincount(np.concatenate([np.zeros(0, np.int64), *training]), minlength=len(index))
            return chunk, None, None, None, list(index), counts

        def run(batches):
            chunk, index, training, size = first, new_index(), [], 0
            for batch in batches:
                rows = []
                for doc_id, held_out, text in zip(*(c.to_pylist() for c in batch.columns)):
                    line = np.array([*map(index.__getitem__, (text or b"").lower().split()), 0], dtype=np.uint32)
                    rows.append((chunk, doc_id, held_out, pack(line), None, None))
                    size += len(text or b"")
                    if not held_out:
                        training.append(line)
                    if size >= CHUNK_BYTES:
                        rows.append(dictionary(chunk, index, training))
                        yield list(zip(*rows))
                        rows, chunk, index, training, size = [], chunk + 1, new_index(), [], 0
                if rows:
                    yield list(zip(*rows))
            yield [[v] for v in dictionary(chunk, index, training)]
        return run

    columns = {"chunk": "long", "doc_id": "long", "held_out": "boolean", "line": "binary", "words": "array<binary>", "counts": "array<long>"}
    return map_batches(docs.select("doc_id", "held_out", F.col("text").cast("binary")), columns, make)


def number_units(words: DataFrame, frequent: list[bytes]) -> DataFrame:
    """Add each word's unit and an id: from 0 for words that may move, SLOTS of them to a bucket, and below 0 for others."""
    def make():
        units, first = Units(frequent), TaskContext.get().partitionId() << 36

        def run(batches):
            moving = others = first
            for batch in batches:
                word, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                unit = np.array([units[w] for w in word], dtype=np.int64)
                moves = (n >= LEAST_COUNT) & (unit > 0)
                ids = np.where(moves, moving - 1 + np.cumsum(moves), -others - np.cumsum(~moves))
                moving, others = moving + moves.sum(), others + (~moves).sum()
                yield [word, n, unit, ids]
        return run

    return map_batches(words.select("word", "n"), {"word": "binary", "n": "long", "unit": "long", "id": "long"}, make)


def training_line(documents: pa.Table) -> np.ndarray:
    """Training documents of a chunk as one line of numbers; each starts after an end."""
    lines = documents.filter(pc.invert(documents["held_out"]))["line"]
    return np.concatenate([np.zeros(1, dtype=np.int64), *(unpack(line.as_py()) for line in lines)])


def count_pairs(texts: DataFrame, lookups: DataFrame) -> np.ndarray:
    """How often each unit follows each other unit in training documents."""
    def count(documents: pa.Table, known: pa.Table) -> pa.Table:
        units = known.sort_by("number")["unit"].to_numpy()[training_line(documents)]
        pairs, n = np.unique(units[:-1] * UNITS + units[1:], return_counts=True)
        return pa.table({"pair": pa.array(pairs, pa.int64()), "n": pa.array(n, pa.int64())})

    counted = texts.groupBy("chunk").cogroup(lookups.select("chunk", "number", "unit").groupBy("chunk")).applyInArrow(
        count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = stored(counted, "unit-pairs").toArrow()  # at most UNITS squared
    pairs = np.zeros(UNITS * UNITS)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(UNITS, UNITS)


def count_neighbours(texts: DataFrame, lookups: DataFrame, moving: bool) -> DataFrame:
    """For each chunk a row with how often classes follow each other in training documents (pairs), and if ``moving``
    a row for each bucket: the places (id in the bucket * PLACES + place, as differences) where its words have
    neighbours, and how many."""
    schema = pa.schema({"bucket": pa.int64(), "places": pa.binary(), "times": pa.binary(), "pairs": pa.list_(pa.int64())})

    def count(documents: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("id")  # so words of a bucket lie together
        ids, of = known["id"].to_numpy(), known["class"].to_numpy()
        rank = np.empty(len(ids), dtype=np.int64)
        rank[known["number"].to_numpy()] = np.arange(len(ids))
        line = rank[training_line(documents)]
        classes, moves = of[line], ids[line] >= 0
        rows = [(None, None, None, np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES**2))]
        if moving:
            after, before = line[:-1] * PLACES + classes[1:], line[1:] * PLACES + CLASSES + classes[:-1]
            codes, times = np.unique(np.concatenate([after[moves[:-1]], before[moves[1:]]]), return_counts=True)
            places = ids[codes // PLACES] * PLACES + codes % PLACES
            buckets, starts = np.unique(places // (SLOTS * PLACES), return_index=True)
            for bucket, own, n in zip(buckets, np.split(places, starts[1:]), np.split(times, starts[1:])):
                rows.append((bucket, pack(np.diff(own, prepend=bucket * SLOTS * PLACES)), pack(n), None))
        return pa.Table.from_arrays([pa.array(v, type=t) for v, t in zip(zip(*rows), schema.types)], schema=schema)

    return texts.groupBy("chunk").cogroup(lookups.select("chunk", "number", "id", "class").groupBy("chunk")).applyInArrow(
        count, "bucket long, places binary, times binary, pairs array<long>")


def move_words(neighbours: DataFrame, follow: np.ndarray, size: np.ndarray) -> DataFrame:
    """Give each word with ``neighbours`` the class in which the class model finds its places likeliest: (id, class, n).

    A task adds up one bucket after the other, so its memory doesn't grow with the corpus.
    """
    def moved(bucket: int, seen: np.ndarray) -> list:
        seen = seen.reshape(SLOTS, PLACES)
        n = seen[:, :CLASSES].sum(axis=1)  # a word always has something after it
        here = np.flatnonzero(n)
        gain = seen[here, :CLASSES] @ follow.T + seen[here, CLASSES:] @ follow - np.outer(n[here], np.log10(size + 1))
        return [bucket * SLOTS + here, gain.argmax(axis=1), n[here].astype(np.int64)]

    def make():
        def run(batches):
            bucket = seen = None
            for batch in batches:
                for row, places, times in zip(*(c.to_pylist() for c in batch.columns)):
                    if row != bucket:
                        if seen is not None:
                            yield moved(bucket, seen)
                        bucket, seen = row, np.zeros(SLOTS * PLACES)
                    seen[np.cumsum(unpack(places))] += unpack(times)
            if seen is not None:
                yield moved(bucket, seen)
        return run

    rows = neighbours.where("bucket is not null").select("bucket", "places", "times").repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(rows, {"id": "long", "class": "long", "n": "long"}, make)


def transitions(neighbours: DataFrame, size: np.ndarray) -> np.ndarray:
    """log10 probability of each class after each other class, smoothed by the classes' sizes."""
    table = np.zeros(CLASSES**2)
    for r in neighbours.where("pairs is not null").select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        table[r["pos"]] = r["n"]
    table, share = table.reshape(CLASSES, CLASSES), (size + 1) / (size.sum() + CLASSES)
    return np.log10((table + 10 * share) / (table.sum(axis=1, keepdims=True) + 10))


def class_sizes(counts: DataFrame, label: str, of: np.ndarray) -> np.ndarray:
    """Tokens and different words of each class, from words seen in training; ``of`` has the class of each label."""
    sizes = np.zeros((2, CLASSES))
    for r in counts.where("n > 0").groupBy(label).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        sizes[:, of[r[label]]] += r["n"], r["kinds"]
    return sizes


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text (null: empty) with a model of the documents that aren't held out.

    Per document: doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (log10 probability under add-one unigrams)
    and score (under the class model). Unseen words are scored by their ending's class.
    """
    coded = stored(number_words(docs.select("doc_id", "text", held_out.alias("held_out"))), "word-numbers")
    texts = coded.where("words is null").select("chunk", "doc_id", "held_out", "line")
    chunk_words = coded.where("words is not null").select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "w")).select(
        "chunk", "number", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = stored(chunk_words.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    frequent = [bytes(r["word"]) for r in counts.where((F.col("word") != F.lit(END)) & (F.col("n") > 0)).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    words = stored(number_units(counts, frequent), "word-units")
    numbered = stored(chunk_words.drop("n").join(words, "word").select("chunk", "number", "id", "n", "unit"), "chunk-words")

    of = exchange(count_pairs(texts, numbered))
    first_class = F.lit(of.tolist())[F.col("unit")]
    staying = class_sizes(words.where("id < 0"), "unit", of)
    size, kinds = staying + class_sizes(words.where("id >= 0"), "unit", of)
    lookups, spent = numbered.withColumn("class", first_class), []
    for _ in range(ROUNDS):
        neighbours, folder = stored_at(count_neighbours(texts, lookups, True), "neighbour-classes")
        moved = stored(move_words(neighbours, transitions(neighbours, size), size), "moved-words")
        size, kinds = staying + class_sizes(moved, "class", np.arange(CLASSES))
        for path in [*spent, folder]:
            delete_folder(docs.sparkSession, path)
        lookups, folder = stored_at(numbered.join(moved.select("id", "class"), "id", "left").select(
            "chunk", "number", "id", "n", F.coalesce("class", first_class).alias("class")), "word-classes")
        spent = [folder]
    follow = transitions(stored(count_neighbours(texts, lookups, False), "class-pairs"), size)
    train_tokens, vocabulary = int(size.sum()), int(kinds.sum())
    room, base_room = np.log10(size + kinds + 1), np.log10(train_tokens + vocabulary + 1)
    start = int(of[0])

    def score(documents: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("number")
        n, classes = counts["n"].to_numpy(), counts["class"].to_numpy()
        base, emit = np.log10(n + 1) - base_room, np.log10(n + 1) - room[classes]
        rows = []
        for packed in documents["line"]:
            line = unpack(packed.as_py())
            own = classes[line]
            before = np.concatenate([[start], own[:-1]])
            rows.append((len(line), int((n[line] > 0).sum()), base[line].sum(), emit[line].sum() + follow[before, own].sum()))
        sizes, n_known, base_score, full = zip(*rows)
        return pa.table({"doc_id": documents["doc_id"], "held_out": documents["held_out"], "n_tokens": pa.array(sizes, pa.int64()),
                         "n_known": pa.array(n_known, pa.int64()), "train_tokens": pa.array([int(train_tokens)] * len(sizes), pa.int64()),
                         "base_score": pa.array(base_score, pa.float64()), "score": pa.array(full, pa.float64())})

    def score_chunk(documents: pa.Table, counts: pa.Table) -> pa.Table:
        return score(documents, counts) if documents.num_rows else pa.table({
            "doc_id": pa.array([], pa.int64()), "held_out": pa.array([], pa.bool_()), **{c: pa.array([], pa.int64()) for c in (
                "n_tokens", "n_known", "train_tokens")}, **{c: pa.array([], pa.float64()) for c in ("base_score", "score")}})

    return texts.groupBy("chunk").cogroup(lookups.select("chunk", "number", "n", "class").groupBy("chunk")).applyInArrow(
        score_chunk, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
