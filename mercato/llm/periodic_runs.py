"""Find stretches of words that repeat with a fixed period, and collapse them to one period.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that no
neighbouring word extends, and that holds the period several times.  Any run of four periods covers a place g that is a
multiple of 3q together with g + q, so only such pairs are tried (about n log n / 3 of them, most of
which differ in their first word).  How far a pair agrees to the right and left is a longest-common-extension
query, answered by a grammar of the text made by recompression: runs of one symbol become a symbol, then
neighbouring pairs do, and so on until one symbol is left.  Equal stretches are cut alike except near their ends, so
a query compares a few symbols per level on its way up and down again.

All texts of a batch form one row of numbers, with a separator of its own after each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercato.llm.words import Words, mix, pieces

RUN = "struct<start:int,length:int,period:int>"
_RUN = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))
_GRID = 1 << 20


class _Level:
    """Symbols of one level, and how the next level cuts them into phrases.

    ``cut`` holds the first symbol of each phrase and the number of symbols; ``phrase`` the phrase of each symbol.
    ``ends`` marks symbols that end their phrase wherever they stand, in levels that join pairs; it is None in those that join equal symbols.
    """

    def __init__(self, symbol: np.ndarray, starts: np.ndarray | None = None, ends: np.ndarray | None = None):
        self.symbol, self.ends = symbol, ends
        if starts is not None:
            self.cut = np.append(np.flatnonzero(starts), len(symbol)).astype(np.int32)
            self.phrase = np.cumsum(starts, dtype=np.int32) - np.int32(1)

    def mirrored(self) -> _Level:
        out = _Level(self.symbol[::-1])
        if hasattr(self, "cut"):
            out.cut = (self.cut[-1] - self.cut)[::-1]
            out.phrase = self.phrase[-1] - self.phrase[::-1]
            out.ends = None if self.ends is None else ~self.ends[::-1]
        return out


def _named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same number for the same pair of numbers."""
    return np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)[1].astype(np.int32)


def grammar(symbol: np.ndarray) -> list[_Level]:
    """The levels of a row of numbers, each number below 2**31, up to a single symbol."""
    levels, turn = [], 0
    while len(symbol) > 1:
        starts = np.concatenate(([True], symbol[1:] != symbol[:-1]))
        if not starts.all():
            levels.append(_Level(symbol, starts))
            cut = levels[-1].cut
            symbol = _named(symbol[cut[:-1]], np.diff(cut))
            continue
        # Neighbours differ now.  Each symbol may only begin or only end a pair, by a bit of its hash.
        turn += 1
        ends = (mix(symbol.astype(np.uint64) + np.uint64(turn << 32)) & np.uint64(1)).astype(bool)
        second = np.concatenate(([False], ~ends[:-1] & ends[1:]))
        if second.any():
            levels.append(_Level(symbol, ~second, ends))
            first = levels[-1].cut[:-1]
            paired = np.append(second[1:], False)[first]
            symbol = _named(symbol[first], np.where(paired, symbol[np.minimum(first + 1, len(symbol) - 1)] + 1, 0))
    return [*levels, _Level(symbol)]


def extensions(levels: list[_Level], p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How many symbols from p[i] on equal those from q[i] on, for p[i] != q[i].

    The row must end with a symbol that occurs once.
    """
    start, query = p, np.arange(len(p))
    stopped: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for level in levels:
        same = level.symbol[p] == level.symbol[q]
        if not same.all():
            stopped.append((query[~same], p[~same], q[~same]))
            query, p, q = query[same], p[same], q[same]
        else:
            stopped.append((query[:0], p[:0], q[:0]))
        if not len(query):
            break
        a, b = level.phrase[p], level.phrase[q]
        if level.ends is None:
            # Equal symbols in a row: both rows agree to the end of the shorter one, and go on if both end there.
            left, right = level.cut[a + 1] - p, level.cut[b + 1] - q
            apart, less = left != right, np.minimum(left, right)
            old = stopped[-1]
            new = (query[apart], (p + less)[apart], (q + less)[apart])
            stopped[-1] = tuple(np.concatenate(x) for x in zip(old, new))
            query, p, q = query[~apart], a[~apart] + 1, b[~apart] + 1
        else:
            step = level.ends[p]
            p, q = a + step, b + step
    query, p, q = stopped.pop()
    for level, more in zip(levels[len(stopped) - 1 :: -1] if stopped else [], reversed(stopped)):
        # The phrases differ, so their symbols do after the first at the latest, or where the shorter row of equal ones ends.
        a, b = level.cut[p], level.cut[q]
        same = level.symbol[a] == level.symbol[b]
        step = same if level.ends is not None else np.where(same, np.minimum(level.cut[p + 1] - a, level.cut[q + 1] - b), 0)
        query, p, q = (np.concatenate(x) for x in zip((query, a + step, b + step), more))
    out = np.empty(len(start), np.int64)
    out[query] = p
    return out - start


def find_runs(words: np.ndarray, first: np.ndarray, least: int = 6, times: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs of ``least`` words and ``times`` (4 or more) periods, in order.

    ``words`` holds one number per word, and text i owns words first[i] : first[i + 1]; starts and ends are places in ``words``.
    """
    count = np.diff(first)
    names = np.unique(words, return_inverse=True)[1].astype(np.int32)
    # A separator before, between and after the texts: place i of a text moves on by its number + 1.
    shift = np.repeat(np.arange(1, len(count) + 1), count)
    row = np.empty(len(words) + len(count) + 1, np.int32)
    row[np.concatenate(([0], first[1:] + np.arange(1, len(count) + 1)))] = np.arange(len(count) + 1) + len(words)
    row[np.arange(len(words)) + shift] = names
    size, longest = len(row), int(count.max(initial=0)) // times
    levels: list[_Level] = []
    found = np.zeros((0, 3), np.int64)
    period = 1
    while period <= longest:
        # Periods from here to below twice as many, or as many as give a bounded number of pairs.
        stop = min(2 * period, longest + 1, period + max(1, _GRID * 3 * period // size))
        periods = np.arange(period, stop)
        grids = -(-(size - periods) // (3 * periods))
        q = np.repeat(periods, grids)
        g = (np.arange(len(q)) - np.repeat(np.cumsum(grids) - grids, grids)) * 3 * q
        period = stop
        near = row[g] == row[g + q]
        g, q = g[near], q[near]
        # Of the places q apart around the pair, those of the run hold the same word.
        at = lambda k: row[np.clip(g + k * q, 0, size - 1)] == row[g]
        before, after = at(-1), at(2)
        fits = before & at(-2) | before & after | after & at(3)
        g, q = g[fits], q[fits]
        if len(g) and len(found):
            # A pair with room around it inside a run of a smaller period belongs to that run.
            reach = np.maximum.accumulate(found[:, 1])
            i = np.searchsorted(found[:, 0], g - q, "right") - 1
            new = (i < 0) | (reach[np.maximum(i, 0)] <= g + 2 * q)
            g, q = g[new], q[new]
        if not len(g):
            continue
        if not levels:
            levels = grammar(row)
            mirror = [x.mirrored() for x in levels]
        right = extensions(levels, g, g + q)
        left = extensions(mirror, size - 1 - g, size - 1 - g - q)
        start, end = g - left + 1, g + q + right
        long = end - start >= np.maximum(least, times * q)
        runs = np.concatenate((found, np.stack((start, end, q), 1)[long]))
        # The same stretch with a larger period is no run of its own.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        found = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(1)))] if len(runs) else runs
    start, end, q = found.T
    doc = np.searchsorted(first + np.arange(len(first)), start, "right")
    return start - doc, end - doc, q


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """Per document its id, ``n_words``, ``runs`` (start and length in words, and period; by start, then period) and ``kept_text``.

    ``kept_text`` joins by one space the words that no run contains after its first period.  A NULL text has no
    words.  Ids and repeated rows are taken as they come; no row is moved.  A text must fit in a task's memory about thirty times.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text_col):
                words = Words(part[text_col])
                start, end, period = find_runs(words.hash, words.first, least, times)
                doc = np.searchsorted(words.first, start, "right") - 1
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                bounds = np.searchsorted(kept, words.first)
                raw, a, b = words.raw.tobytes(), words.start[kept].tolist(), words.end[kept].tolist()
                texts = [b" ".join([raw[x:y] for x, y in zip(a[i:j], b[i:j])]) for i, j in zip(bounds[:-1], bounds[1:])]
                ends = np.searchsorted(doc, np.arange(part.num_rows + 1))
                columns = [start - words.first[doc], end - start, period]
                runs = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], pa.array(words.count, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(texts, pa.binary()).cast(pa.string())],
                    [id_col, "n_words", "runs", "kept_text"],
                )

    return docs.select(id_col, text_col).mapInArrow(collapse, f"`{id_col}` {kind}, n_words long, runs array<{RUN}>, kept_text string")
