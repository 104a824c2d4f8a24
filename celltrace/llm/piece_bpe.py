"""Exact encoding and decoding with a SentencePiece BPE vocabulary.

The library merges the best-scored adjacent pair again and again. The same result
follows from left to right: take the longest piece that starts here (all matches
of a run come from one Aho-Corasick pass), accept it if it could stand after the
piece before it, else try its next shorter prefix, else step back. Two pieces may
be neighbours if merging their joined characters anew gives just these two.
Positions from which no valid rest exists are marked, so none is tried twice.
"""

from __future__ import annotations

import hashlib
import re
import struct
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from celltrace.llm.common import Memo, map_texts

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHE_BYTES = 64_000_000


def read_vocabulary(model_file: str) -> tuple:
    """Pieces of a SentencePiece BPE model as (text, score, kind), by id.

    Only models that change nothing but spaces before merging are supported.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    rules, piece = model.normalizer_spec, proto.ModelProto.SentencePiece
    if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or rules.precompiled_charsmap or not rules.add_dummy_prefix
            or rules.remove_extra_whitespaces or any(p.type == piece.USER_DEFINED for p in model.pieces)):
        raise ValueError("a BPE model with identity normalization and no user-defined pieces is needed")
    kinds = {piece.NORMAL: "text", piece.BYTE: "byte"}
    return tuple((p.piece, p.score, kinds.get(p.type, "control")) for p in model.pieces)


class PieceCodec:
    """Encoder and decoder for one vocabulary, with ids 1 and 2 as begin and end."""

    def __init__(self, vocabulary: tuple, begin: int = 1, end: int = 2):
        self.begin, self.end = struct.pack("<I", begin), struct.pack("<I", end)
        self.rank = {p: (-score, i) for i, (p, score, kind) in enumerate(vocabulary) if kind == "text"}
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(vocabulary) if kind == "byte"}
        self.raw = [bytes([int(p[3:5], 16)]) if kind == "byte" else p.replace(SPACE, " ").encode() if kind == "text" else b""
                    for p, _, kind in vocabulary]
        self.inner = {p[i:i + 2] for p in self.rank for i in range(len(p) - 1)}
        if any(a != SPACE and b == SPACE for a, b in self.inner):
            raise ValueError("a piece goes on past a space, so chunks can't be encoded one by one")
        # Pieces that merging never yields can't be in a result.
        usable = [p for p in self.rank if self.merge(p) == [p]]
        self.text = {self.rank[p][1]: p for p in usable}
        ids = {p: i for i, p in self.text.items()}
        self.shorter = {i: next((ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in ids), None) for p, i in ids.items()}
        self.matches = ahocorasick.Automaton()
        for p, i in ids.items():
            self.matches.add_word(p, (len(p), i))
        self.matches.make_automaton()
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.length = {i: len(p) for i, p in self.text.items()}
        self.chunks, self.runs = Memo(self.encode_chunk, CACHE_BYTES), Memo(self.encode_run, CACHE_BYTES)

    def merge(self, text: str) -> list[str]:
        """Merge the best-ranked adjacent pair, the leftmost of equals, until none is in the vocabulary."""
        parts = list(text)
        while len(parts) > 1:
            best = min(((self.rank[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank),
                       default=None)
            if best is None:
                break
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def can_follow(self, a: int, b: int) -> bool:
        x, y = self.text[a], self.text[b]
        self.neighbours[a, b] = found = self.merge(x + y) == [x, y]
        return found

    def encode_run(self, run: str) -> bytes:
        """Ids of a run of characters that no piece leaves; one unknown character becomes its bytes."""
        if len(run) == 1 and run not in self.rank:
            return struct.pack(f"<{len(run.encode())}I", *[self.bytes[b] for b in run.encode()])
        longest, size = {}, len(run)
        for last, (n, i) in self.matches.iter(run):  # longer matches of the same start come later
            longest[last - n + 1] = i
        length, neighbours = self.length, self.neighbours
        failed, out, at, piece = bytearray(size + 1), [], 0, longest[0]
        while True:
            to = at + length[piece]
            if not failed[to]:
                fits = not out or neighbours.get((out[-1], piece))
                if fits is None:
                    fits = self.can_follow(out[-1], piece)
                if fits:
                    out.append(piece)
                    at = to
                    if at == size:
                        return struct.pack(f"<{len(out)}I", *out)
                    piece = longest[at]
                    continue
            piece = self.shorter[piece]
            while piece is None:  # nothing fits here: go back and shorten the piece before
                failed[at] = 1
                piece = out.pop()
                at -= length[piece]
                piece = self.shorter[piece]

    def encode_chunk(self, chunk: str) -> bytes:
        inner, start, ids = self.inner, 0, []
        for i in range(1, len(chunk)):
            if chunk[i - 1:i + 1] not in inner:  # no piece spans this place
                ids.append(self.runs[chunk[start:i]])
                start = i
        ids.append(self.runs[chunk[start:]])
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, begin and end included."""
        chunks = CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return self.begin + b"".join(map(self.chunks.__getitem__, chunks)) + self.end

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids. Byte pieces that are no UTF-8 become replacement characters."""
        raw = b"".join(map(self.raw.__getitem__, memoryview(ids).cast("I")))
        return raw[raw[:1] == b" ":].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(vocabulary: tuple) -> PieceCodec:
    """One codec per Python worker, so its cache serves all of the worker's tasks."""
    return PieceCodec(vocabulary)


def encode_documents(docs: DataFrame, model_file: str, keep: tuple = ("doc_id",), with_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text; null counts as empty.

    Adds ``n_tokens`` (begin and end included), ``ids_sha256`` over the ids as
    little-endian 32-bit integers, ``decoded_sha256`` and, if wanted, ``ids``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))  # its size is the vocabulary's

    def make():
        pieces = codec(vocabulary.value)

        def compute(texts):
            ids = [pieces.encode(t.decode("utf-8", "replace")) for t in texts]
            decoded = [hashlib.sha256(pieces.decode(i).encode()).hexdigest() for i in ids]
            return [[len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids], decoded] + [ids] * with_ids
        return compute

    columns = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    if with_ids:
        columns["ids"] = "binary"
    return map_texts(docs, list(keep), columns, make)
