"""Context-mixing range coder for token ids, many blocks in step.

Every block of ids is coded on its own: its model starts anew, and a checksum
guards it. Three predictors drive the coder. Order 0 gives each id its share in the
frame; order 1 and order 2 each name the id that last followed the same one or two
ids, weighted by how often they have just been right. The mixed distribution
decides the interval of the arithmetic code. All blocks of a frame advance
together as numpy lanes, so a step of Python serves hundreds of ids.

A frame's bytes: the header (ids, ids per block, bytes of the share table), the
share table (zlib), per block its 16-bit units and the crc32 of its ids, then the units.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"CMR1"
BLOCK_IDS = 512
SHARE_BITS, MIX_BITS, SLOT_BITS = 20, 6, 9
TOP, BOTTOM, UNIT = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)
# Weight of a prediction, of 64, by the length of its run of hits (0: nothing seen yet).
TRUST = np.array([0, 8, 28, 42, 50, 55, 58, 60], dtype=np.int32)
LONGEST_RUN = np.int32(7)
HASH = np.uint32(0x9E3779B1)


class Predictor:
    """The id that last followed a context, with the length of its run of hits in the low 3 bits; one table per lane."""

    def __init__(self, lanes: int):
        self.base = np.arange(lanes, dtype=np.int64) << SLOT_BITS
        self.slots = np.zeros(lanes << SLOT_BITS, dtype=np.int32)

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.at = self.base[: len(context)] + ((context * HASH >> 12) & ((1 << SLOT_BITS) - 1))
        self.slot = self.slots.take(self.at)
        self.run = self.slot & LONGEST_RUN
        return self.slot >> 3, TRUST.take(self.run)

    def learn(self, first: np.ndarray) -> None:
        """A hit lengthens the run. A miss halves it, or puts the new id, ``first``, in place of one with a short run."""
        halved = self.slot - self.run + (self.run >> 1)
        longer = np.minimum(self.slot + 1, self.slot | LONGEST_RUN)
        hit = (self.slot ^ first) <= LONGEST_RUN
        self.slots[self.at] = np.where(hit, longer, np.where(self.run > 2, halved, first))


class Model:
    """The mixed distribution of the next id in each lane, over 2^26 parts, so that 32 bits hold every number."""

    def __init__(self, share: np.ndarray, lanes: int):
        self.share, self.start = share.astype(np.int32), np.concatenate([[0], np.cumsum(share)]).astype(np.int32)
        self.one, self.two = Predictor(lanes), Predictor(lanes)
        self.last = self.before = np.zeros(lanes, dtype=np.uint32)

    def mix(self, lanes: int) -> None:
        self.last, self.before = self.last[:lanes], self.before[:lanes]
        self.g1, w1 = self.one.predict(self.last + 1)
        self.g2, w2 = self.two.predict(self.last * 65599 + self.before + 7)
        w1 = (63 - w2) * w1 >> MIX_BITS
        self.w0, self.w1, self.w2 = 64 - w1 - w2, w1 << SHARE_BITS, w2 << SHARE_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (self.w0 * self.start.take(ids) + self.w1 * (self.g1 < ids) + self.w2 * (self.g2 < ids),
                self.w0 * self.share.take(ids) + self.w1 * (self.g1 == ids) + self.w2 * (self.g2 == ids))

    def find(self, part: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold ``part``."""
        both = self.g1 == self.g2
        from1 = self.w0 * self.start.take(self.g1) + self.w2 * (self.g2 < self.g1)
        from2 = self.w0 * self.start.take(self.g2) + self.w1 * (self.g1 < self.g2)
        past1 = part >= from1 + self.w0 * self.share.take(self.g1) + self.w1 + self.w2 * both
        past2 = part >= from2 + self.w0 * self.share.take(self.g2) + self.w2 + self.w1 * both
        plain = part - self.w1 * past1 - self.w2 * past2
        is1, is2 = (part >= from1) & ~past1, (part >= from2) & ~past2
        plain = np.where(is1 | is2, 0, plain / self.w0).astype(np.int64)  # exact, as both numbers are below 2^27
        return np.where(is1, self.g1, np.where(is2, self.g2, owner.take(plain)))

    def learn(self, ids: np.ndarray) -> None:
        first = ids << 3 | 1
        self.one.learn(first)
        self.two.learn(first)
        self.last, self.before = ids.view(np.uint32), self.last


def shift(low: np.ndarray, size: np.ndarray, move) -> None:
    """Move out leading units that are settled; narrow an interval that straddles a border for too long."""
    while True:
        open_ = (low ^ (low + size)) >= TOP
        narrow = open_ & (size < BOTTOM)
        out = ~open_ | narrow
        ready = np.flatnonzero(out)
        if not len(ready):
            return
        if narrow.any():
            size[narrow] = (~low[narrow] + np.uint64(1)) & (BOTTOM - np.uint64(1))
        move(ready)
        by = out.astype(np.uint64) * UNIT
        low <<= by
        size <<= by


def lengths(n: int, block: int) -> np.ndarray:
    return np.minimum(block, n - np.arange(0, n, block))


def encode_frame(ids: np.ndarray, block: int = BLOCK_IDS) -> bytes:
    """Code one frame of non-negative ids."""
    n = len(ids)
    if not n:
        return MAGIC + struct.pack("<III", 0, block, 0)
    ids = ids.astype(np.int64)
    if ids.max() >= 1 << 28:
        raise ValueError("ids must be below 2^28")
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    if len(present) >= 1 << SHARE_BITS - 1:
        raise ValueError("too many different ids for one frame")
    share = np.zeros(len(counts), dtype=np.int64)
    share[present] = 1 + counts[present] * ((1 << SHARE_BITS) - len(present)) // n
    share[counts.argmax()] += (1 << SHARE_BITS) - share.sum()
    table = zlib.compress(np.diff(present, prepend=0).astype("<u4").tobytes() + share[present].astype("<u4").tobytes())

    long = lengths(n, block)
    lanes = len(long)
    grid = np.zeros(lanes * block, dtype=np.int32)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, block).T)
    low, size = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2**64 - 1, dtype=np.uint64)
    units = np.zeros((lanes, 2 * block + 8), dtype="<u2")
    flat, first = units.reshape(-1), np.arange(lanes) * units.shape[1]
    next_ = first.copy()
    model = Model(share, lanes)
    for step in range(int(long[0])):
        live = lanes if step < long[-1] else lanes - 1  # only the last block can be shorter
        now, a, b = grid[step, :live], low[:live], size[:live]
        model.mix(live)
        start, part = model.interval(now)
        b >>= np.uint64(SHARE_BITS + MIX_BITS)
        a += b * start.astype(np.uint64)
        b *= part.astype(np.uint64)

        def move(ready):
            at = next_.take(ready)
            flat[at] = a.take(ready) >> np.uint64(48)
            next_[ready] = at + 1
        shift(a, b, move)
        model.learn(now)
    last = low + (BOTTOM - np.uint64(1))  # two more units name a number inside the interval
    for k in (48, 32):
        flat[next_] = (last >> np.uint64(k)) & np.uint64(0xFFFF)
        next_ += 1
    used = next_ - first
    little = ids.astype("<u4")
    sums = [zlib.crc32(little[i:i + block]) for i in range(0, n, block)]
    blocks = np.stack([used, np.array(sums)], axis=1).astype("<u4").tobytes()
    data = units[np.arange(units.shape[1]) < used[:, None]].tobytes()
    return MAGIC + struct.pack("<III", n, block, len(table)) + table + blocks + data


def decode_frame(data: bytes) -> np.ndarray:
    """Ids of a frame as unsigned 32-bit integers; ValueError where a block's checksum differs."""
    if data[:4] != MAGIC:
        raise ValueError("not a frame of token ids")
    n, block, size_of_table = struct.unpack_from("<III", data, 4)
    if not n:
        return np.zeros(0, dtype="<u4")
    at = 16 + size_of_table
    present, shares = np.frombuffer(zlib.decompress(data[16:at]), dtype="<u4").reshape(2, -1).astype(np.int64)
    present = np.cumsum(present)
    share = np.zeros(present[-1] + 1, dtype=np.int64)
    share[present] = shares
    owner = np.repeat(present.astype(np.int32), shares)

    long = lengths(n, block)
    lanes = len(long)
    used, sums = np.frombuffer(data, dtype="<u4", count=2 * lanes, offset=at).reshape(lanes, 2).T.astype(np.int64)
    units = np.concatenate([np.frombuffer(data, dtype="<u2", offset=at + 8 * lanes), np.zeros(4, dtype="<u2")]).astype(np.uint64)
    end = np.cumsum(used)
    next_ = end - used

    def read(lane):
        at = next_.take(lane)
        next_[lane] = at + 1
        return units.take(at, mode="clip") * (at < end.take(lane))

    every = np.arange(lanes)
    code = np.zeros(lanes, dtype=np.uint64)
    for _ in range(4):
        code = code << UNIT | read(every)
    low, size = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2**64 - 1, dtype=np.uint64)
    grid, model = np.zeros((block, lanes), dtype=np.int32), Model(share, lanes)
    most = np.uint64((1 << SHARE_BITS + MIX_BITS) - 1)
    for step in range(int(long[0])):
        live = lanes if step < long[-1] else lanes - 1
        a, b, c = low[:live], size[:live], code[:live]
        model.mix(live)
        b >>= np.uint64(SHARE_BITS + MIX_BITS)
        now = model.find(np.minimum((c - a) // b, most).astype(np.int32), owner)
        start, part = model.interval(now)
        a += b * start.astype(np.uint64)
        b *= part.astype(np.uint64)

        def move(ready):
            c[ready] = c[ready] << UNIT | read(ready)
        shift(a, b, move)
        grid[step, :live] = now
        model.learn(now)
    ids = np.ascontiguousarray(grid.T).reshape(-1)[:n].astype("<u4")
    if any(zlib.crc32(ids[i * block:(i + 1) * block]) != s for i, s in enumerate(sums)):
        raise ValueError("a block of token ids is damaged")
    return ids
