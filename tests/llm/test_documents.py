"""Document operators against plain brute-force versions on made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from celltrace.llm import fingerprints, mixing, piece_bpe, quality_rules, range_coder, simhash, suffix_dedup, token_files
from celltrace.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def texts_of(docs):
    return [(r.doc_id, r.text or "", r.source) for r in docs.select("doc_id", "text", "source").collect()]


# Source mix -----------------------------------------------------------------

def test_targets_stop_at_their_caps():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 450) == [200.0, 250 / 3, 500 / 3]
    assert mixing.source_targets([0, 10], [3, 1], 15) == [0.0, 15.0]
    assert mixing.source_targets([], [], 0) == []


def test_schedule_ranks_slots_and_spreads_sources(spark):
    got = sorted(tuple(r) for r in mixing.slot_schedule(spark, [50, 0, 25, 5]).collect())
    ranks = defaultdict(list)
    for _, source, rank in got:
        ranks[source].append(rank)
    assert {s: len(r) for s, r in ranks.items()} == {0: 50, 2: 25, 3: 5}
    assert all(r == list(range(len(r))) for r in ranks.values())
    for half in (got[:40], got[40:]):
        assert abs(sum(s == 0 for _, s, _ in half) - 25) <= 3


def test_mix_reaches_targets_without_overuse(odd_docs, no_docs):
    mix, taken = mixing.mix_sources(odd_docs, block_words=16)
    found, want = taken.collect(), Counter((d, len(WORD.findall(t))) for d, t, _ in texts_of(odd_docs))
    assert Counter((r.doc_id, r["size"]) for r in found) == want
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    by_source = defaultdict(int)
    for r in found:
        by_source[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in by_source.items())
    assert abs(sum(t for _, t in by_source) - 1.5 * sum(n for (_, n), k in want.items() for _ in range(k))) < 1e-6
    assert mix.agg(F.sum("words")).first()[0] == sum(r.taken for r in found)
    assert mixing.mix_sources(no_docs)[1].count() == 0


def play(texts, size=16, seed=11):
    """The mix played slot by slot: (position, doc_id, first word, words), and each document's first position."""
    sources = defaultdict(list)
    for doc_id, words, source, key, order in texts:
        sources[source].append((order, key, doc_id is not None, doc_id, words))
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    streams = [[(d, i) for *_, d, words in sorted(sources[s], key=lambda r: r[:4]) for i in range(words)] for s in names]
    takes = [int(t) for t in mixing.source_targets([len(s) for s in streams], [(3, 1, 2)[i % 3] for i in range(len(names))],
                                                   1.5 * sum(map(len, streams)))]
    slots = [-(-t // size) for t in takes]
    digits = (sum(slots) - 1).bit_length()
    played, out = [0] * len(names), []
    for i in range(1 << digits):
        point = int(f"{i:0{digits}b}"[::-1], 2)
        source = next((k for k in range(len(names)) if point < sum(slots[: k + 1])), None)
        if source is not None:
            block = range(played[source] * size, min(takes[source], (played[source] + 1) * size))
            played[source] += 1
            out += [(i, *streams[source][w % len(streams[source])]) for w in block]
    return out


def test_mix_equals_one_played_slot_by_slot(spark):
    rng = np.random.default_rng(6)
    docs = spark.createDataFrame([(i, "w " * int(n), f"s{i % 4}" if i % 4 else None) for i, n in enumerate(rng.integers(0, 60, 80))],
                                 "doc_id long, text string, source string")
    texts = [(r.doc_id, len(r.text.split()), r.source, r.key, r.order) for r in docs.withColumn("key", mixing.row_key()).withColumn(
        "order", F.xxhash64("key", F.lit(11))).collect()]
    mix, taken = mixing.mix_sources(docs, block_words=16)
    got = sorted((r.position, r.doc_id, r.first_word + i) for r in mix.collect() for i in range(r.words))
    expected = play(texts)
    assert got == sorted(expected)
    first = {}
    for position, doc_id, _ in expected:
        first.setdefault(doc_id, position)
    assert {r.doc_id: r.first_position for r in taken.collect()} == {i: first.get(i) for i, *_ in texts}


def test_every_stretch_of_the_mixed_documents_has_the_target_shares(spark):
    docs = spark.range(3000).select("*", F.lit("a b c d e f g h").alias("text"), F.when(F.col("id") < 1500, "x").when(F.col("id") < 2300, "y").otherwise("z").alias("source"))
    mixed = [r.source for r in mixing.mixed_documents(docs.withColumnRenamed("id", "doc_id"), block_words=16).collect()]
    counts = Counter(mixed)
    assert len(mixed) == 4500
    for at in range(0, 4500, 500):
        part = Counter(mixed[at:at + 500])
        assert all(abs(part[s] / 500 - counts[s] / 4500) < 0.04 for s in "xyz")


def test_mixed_documents_keep_their_columns(odd_docs):
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.exceptAll(odd_docs.union(odd_docs)).count() == 0


# Fingerprints -----------------------------------------------------------------

def plain_likeness(a: bytes, b: bytes) -> float:
    x, y = (Counter(fingerprints.PART.findall(t)) for t in (a, b))
    return (x & y).total() / max(1, (x | y).total()) if x | y else 1.0


def test_stored_fingerprints_are_compared_without_texts(spark):
    words = [f"word{i}" for i in range(400)]
    texts = {"same": words, "one": words[:200] + ["other"] + words[201:], "far": words[::-1], "none": []}
    prints = {k: fingerprints.sketch_texts([fingerprints.digests(" ".join(w).encode())])[0] for k, w in texts.items()}
    pairs = [("same", prints["same"], prints["same"]), ("one", prints["same"], prints["one"]), ("far", prints["same"], prints["far"]),
             ("none", prints["none"], prints["none"]), ("null", None, prints["one"])]
    found = fingerprints.compare_fingerprints(spark.createDataFrame(pairs, "name string, a string, b string"), "a", "b")
    assert {r["name"]: r["likeness"] for r in found.collect()} == {
        "same": 1.0, "one": 99 / 101, "far": None, "none": 1.0, "null": None}


def test_fingerprints_of_edited_documents(odd_docs, no_docs):
    found = fingerprints.fingerprint_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    docs = sorted({d: t for d, t, _ in texts_of(odd_docs) if d is not None}.items())
    assert len(found) == len(docs)
    by_id, prints = {r.doc_id: r for r in found}, {}
    for i, (doc_id, text) in enumerate(docs):
        follower, half, r = docs[(i + 1) % len(docs)][1], len(text) // 2, by_id[doc_id]
        edited = text[: len(text) - half] + follower[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(plain_likeness(text.encode(), edited.encode()))
        assert r.near_next == pytest.approx(plain_likeness(text.encode(), follower.encode()))
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
    assert fingerprints.fingerprint_documents(odd_docs).count() == odd_docs.count()
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


# Repeated passages --------------------------------------------------------------

def plain_removal(texts: list[bytes], window: int) -> list[tuple]:
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, dtype=bool)
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                gone[i + 1:i + 1 + window] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out.append((len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most_pieces", [4000, 1])
def test_repeated_bytes_go(odd_docs, no_docs, monkeypatch, most_pieces):
    monkeypatch.setattr(suffix_dedup, "MOST_PIECES", most_pieces)
    docs = texts_of(odd_docs)
    want = sorted(((d, *r) for (d, _, _), r in zip(docs, plain_removal([t.encode() for _, t, _ in docs], 200))), key=repr)
    assert rows(suffix_dedup.remove_repeats(odd_docs)) == want
    if most_pieces == 1:
        assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_suffixes_are_in_order():
    rng = np.random.default_rng(3)
    for alphabet, size in ((2, 400), (4, 900), (1, 50), (200, 700)):
        data = rng.integers(65, 65 + min(alphabet, 180), size).astype(np.uint8)
        words = np.zeros(size + 2000, dtype=np.uint64)
        for i in range(size):
            words[i] = int.from_bytes(data[i:i + 8].tobytes().ljust(8, b"\0"), "big")
        text = data.tobytes()
        assert suffix_dedup.suffix_order(data, words, size + 8).tolist() == sorted(range(size), key=lambda i: text[i:])


# Tokens ---------------------------------------------------------------------------

def test_pieces_match_the_library(odd_docs):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, docs = sentencepiece.SentencePieceProcessor(model_file=model), texts_of(odd_docs)
    ids = [library.encode(t, add_bos=True, add_eos=True) for _, t, _ in docs]
    want = sorted(((d, len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(i).encode()).hexdigest())
                   for (d, _, _), i in zip(docs, ids)), key=repr)
    assert rows(piece_bpe.encode_documents(odd_docs, model, with_ids=False)) == want


def test_pieces_match_the_library_on_random_pieces():
    import random

    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, library, rng = piece_bpe.codec(piece_bpe.read_vocabulary(model)), sentencepiece.SentencePieceProcessor(model_file=model), random.Random(2)
    pieces = list(codec.rank)
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))).replace("▁", " ")
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(codec.encode(text)) == library.decode(ids)


def test_token_files_round_trip(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, at, want = Tokenizer.from_file(file), 0, []
    for doc_id, text, _ in sorted(texts_of(odd_docs), key=lambda d: (d[0] is not None, d[0] or 0, d[1])):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    for docs, expected in ((odd_docs, want), (no_docs, [])):
        path = work_dir(spark, "tokens")
        token_files.write_token_files(docs, path, file, 2)
        assert rows(token_files.read_token_files(spark, path)) == sorted(expected, key=repr)


def test_words_are_looked_up_once_and_like_the_library(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    words, library = token_files.WordTokens(source), Tokenizer.from_str(source)
    text = "École ÀÉ. straße!? J\u030c \u01f0 \u212a \u0130x e\u0301t it's don't... a_b x1 (543) <|x|> \u01c5 ΣΑΣ abc\u00a0def, --- ﬁn ªº"
    for t in (text, text.replace("<|", ""), text.upper()):
        assert np.frombuffer(words.encode([t.encode()])[0], "<u4").tolist() == library.encode(t, add_special_tokens=False).ids
    # A full cache forgets only words that no longer occur.
    monkeypatch.setattr(token_files, "MOST_CACHED", 3)
    first = words.encode([text.encode()])
    monkeypatch.setattr(words, "look_up", None)
    assert words.encode([text.encode()]) == first == words.encode([text.encode()])


def test_repeated_long_words_are_looked_up_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = token_files.WordTokens(f.read())
    seen, look_up = [], words.look_up
    monkeypatch.setattr(words, "look_up", lambda word: seen.append(word) or look_up(word))
    long = b"abc" * 50
    one, many, none = words.encode([long, b" ".join([long] * 20), b" "])
    assert (many, none, seen) == (one * 20, b"", [long])


def test_texts_are_tokenized_in_slices_of_bounded_size(monkeypatch):
    monkeypatch.setattr(token_files, "BYTES_AT_ONCE", 10)
    texts = [b"", b"a" * 6, b"b" * 4, b"", b"c" * 30, b"d" * 5, b"e" * 6]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(7), "text": texts})
    assert [part.column(0).to_pylist() for part in token_files.slices([batch, batch[:0]])] == [[0, 1, 2, 3], [4], [5], [6]]


def test_coder_round_trips_and_finds_damage():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0), np.array([7]), np.zeros(3000), rng.integers(0, 49000, 5000), np.tile(rng.integers(0, 900, 70), 90)):
        coded = range_coder.encode_frame(ids.astype("<u4"))
        assert np.array_equal(range_coder.decode_frame(coded), ids)
    assert len(coded) < 2 * len(ids) * 0.7  # repeated phrases are predicted
    with pytest.raises(ValueError):
        range_coder.decode_frame(coded[:-40] + bytes(40))


# Quality rules -----------------------------------------------------------------------

def test_rule_statistics(odd_docs):
    want = []
    for doc_id, text, _ in texts_of(odd_docs):
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again, inside = Counter(windows), set()
        for i, w in enumerate(windows):
            if again[w] > 1:
                inside.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want.append((doc_id, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside),
                     len(words) < 20 or 100 * len(inside) > 30 * len(words)))
    found = quality_rules.apply_rules(odd_docs)
    assert rows(found.drop("kept")) == sorted(want, key=repr)
    assert found.where("kept and base_failed").count() == 0


def test_rule_order_leaves_the_verdict_alone(odd_docs):
    backwards = dict(reversed(quality_rules.RULES.items()))
    assert rows(quality_rules.apply_rules(odd_docs)) == rows(quality_rules.apply_rules(odd_docs, backwards))
    assert sorted(quality_rules.order_rules(odd_docs, one_in=1)) == sorted(quality_rules.RULES)


# Near duplicates ---------------------------------------------------------------------

def plain_fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points: list[int], most: int) -> dict[int, int]:
    root = {p: p for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for i, a in enumerate(points):
        for b in points[:i]:
            if (a ^ b).bit_count() <= most:
                root[find(a)] = find(b)
    return {p: find(p) for p in points}


def test_near_duplicate_groups(odd_docs):
    docs = [(d, plain_fingerprint(t)) for d, t, _ in texts_of(odd_docs)]
    group = plain_groups(sorted({fp for _, fp in docs}), 3)
    first = defaultdict(lambda: 10**9)
    for d, fp in docs:
        first[group[fp]] = min(first[group[fp]], 10**9 if d is None else d)
    found = simhash.near_duplicates(odd_docs)
    assert rows(found.select("doc_id", "fp", "component_id")) == sorted(
        ((d, simhash.signed(fp), None if first[group[fp]] == 10**9 else first[group[fp]]) for d, fp in docs), key=repr)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_links_join_all_close_fingerprints(spark, most):
    rng = np.random.default_rng(most)
    points = {int(p) for p in rng.integers(0, 2**63, 25)}
    for p in list(points):
        for _ in range(6):  # chains of fingerprints a few bits apart, some too far
            p ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))
            points.add(p)
    frame = spark.createDataFrame([(simhash.signed(p),) for p in points], "fp long")
    roots = {r.node: r.root for r in simhash.components(simhash.links(frame, most)).collect()}
    want = plain_groups(sorted(points), most)
    pairs = {(roots.get(simhash.signed(p), simhash.signed(p)), want[p]) for p in points}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_lone_fingerprints_are_left_out(spark):
    points = spark.createDataFrame([(0,), (7 << 20,), (2**40 - 1,), (0x0F0F0F0F0F0F0F0F,)], "fp long")
    assert sorted(r.fp for r in simhash.with_neighbours(points).collect()) == [0, 7 << 20]


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.first_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = plain_groups(sorted({plain_fingerprint(t) for _, t, _ in texts_of(odd_docs)}), 3)
    assert kept.count() == len(set(groups.values()))
    assert simhash.first_of_each_group(no_docs).count() == 0


def test_groups_with_null_or_equal_ids_stay_apart(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 50))) for _ in range(5)]
    docs = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[3]), (8, texts[4]), (None, texts[4])]
    kept = simhash.first_of_each_group(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows(kept) == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])], key=repr)
