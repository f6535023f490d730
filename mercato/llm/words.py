"""Words of many texts at once, as numpy arrays over one Arrow text column.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  Those are single bytes in UTF-8 and never part of another
character, so the work is done on the column's bytes without a Python loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BLOCK = 1 << 18
_LONG = 1 << 16
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and minima of them behave like random ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_STEP))
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32


@lru_cache(maxsize=8)
def _powers(step: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 .. 2**bits of an odd step and of its inverse, modulo 2**64."""

    def up(base: int) -> np.ndarray:
        out = np.full((1 << bits) + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(step), up(pow(step, -1, 1 << 64))


def _spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, step: int) -> np.ndarray:
    """A position-free polynomial hash of each values[start:end], from one running sum."""
    power, inverse = _powers(step, max(10, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def hash_bytes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each raw[start:end]; spans are ascending and don't overlap.  ``lower`` folds A-Z to a-z."""
    out = np.empty(len(start), np.uint64)
    long = end - start > _LONG
    for i in np.flatnonzero(long):
        span = raw[start[i] : end[i]]
        out[i] = xxhash.xxh3_64_intdigest((_TO_LOWER[span] if lower else span).tobytes())
    short = np.flatnonzero(~long)
    start, end = start[short], end[short]
    values = _LOWER_VALUE if lower else _BYTE_VALUE
    bounds = np.searchsorted(start, np.arange(0, len(raw) + _BLOCK + 1, _BLOCK))
    for i, j in zip(bounds[:-1], bounds[1:]):
        if i < j:
            base = start[i]
            out[short[i:j]] = _spans(values[raw[base : end[j - 1]]], start[i:j] - base, end[i:j] - base, _BYTE_STEP)
    return out


class Words:
    """Words of a column of texts; NULL texts have none.

    ``start`` and ``end`` are byte positions in ``raw``, ``hash`` holds one 64-bit value
    per word, and text i owns the words ``first[i] : first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        cuts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[cuts[0] : cuts[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
        self.raw, self.cuts = raw, cuts - cuts[0]
        inside = ~_SPACE[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[self.cuts] = True
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1] if len(raw) else inside
        after = np.concatenate((inside[1:], [False])) & ~edge[1:] if len(raw) else inside
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, self.cuts)
        self.hash = hash_bytes(raw, self.start, self.end, lower)

    @property
    def count(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``size`` words within one text: first word and hash, in order."""
        n = np.maximum(self.count - size + 1, 0)
        at = ranges(self.first[:-1], n)
        return at, _spans(self.hash, at, at + size, _WORD_STEP)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] values), then the same from start[1], and so on."""
    total = int(count.sum())
    skip = np.repeat(start - np.concatenate(([0], np.cumsum(count)[:-1])), count) if total else np.zeros(0, np.int64)
    return np.arange(total) + skip


def span_hashes(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run of words start[i] : end[i]; equal runs have equal hashes."""
    return _spans(words.hash, start, end, _WORD_STEP)


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``max_bytes`` of text, or one longer text."""
    size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    at = 0
    total = np.cumsum(size)
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + max_bytes, "right")))
        yield batch.slice(at, stop - at)
        at = stop
    # Workers wait for their next task; what they keep is lost to the executor.
    pa.default_memory_pool().release_unused()
