"""Write tokenized documents as compressed id files in document order, and read them back.

A file set is a Parquet folder whose rows are frames: whole documents in ascending
order, their ids and lengths, and one coded frame of token ids. Spark's writer
commits the files, so a lost executor or a second attempt leaves no half frames,
and any store that Spark reads will do.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.common import map_batches, with_running_total
from celltrace.llm.range_coder import decode_frame, encode_frame

FRAME_IDS = 1 << 21
MOST_CACHED, LONGEST_CACHED = 400_000, 64
BYTES_AT_ONCE = 16 << 20
# The tokenizer separates letters from marks after them and sees these letters as they are, so both can be looked up apart.
MARKS = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c.islower() and c.lower() == c)
ONLY_LETTERS = re.compile(f"[{LETTERS}]+")


class WordTokens:
    """Ids by word, so that the tokenizer sees each word once; words of long ago are forgotten.

    Right for tokenizers that split at white space first, ignore case and mark
    the last token of a word; others are refused.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(tokenizer_json), {}
        self.model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelled = {ord(c): "".join(piece for piece, _ in split(c)) for c in LETTERS}
        for text in ("Ab, cD!\n\tx.  y's a-b?", "", " q 1,2;; É. ", f"{LETTERS} {LETTERS.upper()} x{MARKS.decode()} <|a|>"):
            if self.tokenizer.encode(text, add_special_tokens=False).ids != np.frombuffer(self.encode([text.encode()])[0], "<u4").tolist():
                raise ValueError("this tokenizer doesn't encode word by word")

    def ids(self, word: bytes) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self.look_up(word)
            if len(word) <= LONGEST_CACHED:
                self.known[word] = found
        return found

    def look_up(self, word: bytes) -> bytes:
        """Ids of a new word. Letters go straight to the tokenizer's model, since nothing else changes them."""
        letters = word.rstrip(MARKS)
        text = letters.decode("utf-8", "replace").lower()
        if not (letters.isalpha() or ONLY_LETTERS.fullmatch(text)):
            return array("I", self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()
        if len(letters) < len(word):
            return self.ids(letters) + self.ids(word[len(letters):])
        return array("I", [token.id for token in self.model.tokenize(text if text.isascii() else text.translate(self.spelled))]).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers. Each different word is looked up once for all texts."""
        # Case matters to special tokens such as <|name|>, and to U+0300 to U+033F, which join some letters in lower case only.
        lower = pa.array([t if b"<|" in t or b"\xcc" in t else t.lower() for t in texts], pa.binary())
        words = pc.ascii_split_whitespace(lower.cast(pa.string(), safe=False))
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.cast(pa.binary()).to_pylist()
        found = list(map(self.known.get, different))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = self.ids(different[i])
        if len(self.known) > MOST_CACHED:
            self.known = {word: ids for word, ids in zip(different, found) if len(word) <= LONGEST_CACHED}
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids))])[words.offsets].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One tokenizer and cache per Python worker."""
    return WordTokens(tokenizer_json)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about ``BYTES_AT_ONCE`` of text at a time, or one longer text."""
    for batch in batches:
        ends, at = np.cumsum(pc.binary_length(batch.column(1))), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
            yield batch.slice(at, end - at)
            at = end


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize every whole text (null: empty), append ``end_id``, write ids in ascending doc_id order.

    Null ids come first; documents with equal ids are ordered by a hash of their text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def make():
        words, part = word_tokens(tokenizer.value), TaskContext.get().partitionId()

        def run(batches):
            frame, doc_ids, ids, size = 0, [], [], 0
            for rows in slices(batches):
                for doc_id, got in zip(rows.column(0).to_pylist(), words.encode(rows.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    ids.append(got + end)
                    size += len(ids[-1]) // 4
                    if size >= FRAME_IDS:
                        yield coded(part, frame, doc_ids, ids)
                        frame, doc_ids, ids, size = frame + 1, [], [], 0
            if doc_ids:
                yield coded(part, frame, doc_ids, ids)
        return run

    def coded(part, frame, doc_ids, ids):
        numbers = np.frombuffer(b"".join(ids), dtype="<u4")
        return [[part], [frame], [len(numbers)], [doc_ids], [[len(i) // 4 for i in ids]], [encode_frame(numbers)]]

    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    # A hash parts equal ids, as Spark sends a sample of the keys to the machine that starts the job.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), text).repartitionByRange(width, *order).sortWithinPartitions(*order)
    map_batches(ordered, {"part": "int", "frame": "int", "n_ids": "long", "doc_ids": "array<long>", "n_tokens": "array<long>",
                          "data": "binary"}, make).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode a file set: per document doc_id, start (ids before it), n_tokens, ids_crc32 and, if wanted, ids."""
    frames = spark.read.parquet(path)

    def make():
        def run(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    part, frame, doc_ids, n_tokens, data = (batch.column(k)[i].as_py() for k in range(5))
                    ids, ends = decode_frame(data), np.cumsum(n_tokens)
                    own = [ids[e - n:e].tobytes() for e, n in zip(ends, n_tokens)]
                    n = len(own)
                    yield [[part] * n, [frame] * n, doc_ids, ends - n_tokens, n_tokens, [zlib.crc32(x) for x in own]] + [own] * with_ids
        return run

    columns = {"part": "int", "frame": "int", "doc_id": "long", "inside": "long", "n_tokens": "long", "ids_crc32": "long"}
    if with_ids:
        columns["ids"] = "binary"
    found = map_batches(frames.select("part", "frame", "doc_ids", "n_tokens", "data"), columns, make)
    starts = with_running_total(frames.select("part", "frame", "n_ids"), [F.col("part"), F.col("frame")], "n_ids", "before")
    return found.join(starts, ["part", "frame"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), *list(columns)[4:])
