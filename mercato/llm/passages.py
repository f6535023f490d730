"""Remove repeated passages by relative parsing against an index of the whole corpus.

Every document is parsed, left to right, into blocks cut at content-selected anchors, and all
blocks of all documents form the reference.  A block that the reference holds elsewhere too is a factor:
it is copied text as a whole, and neighbouring factors make up long copied spans.  Only
where a factor ends, and a block shares its anchor but not all its words with another, single windows
are compared.  The result is exact: a word goes if and only if it lies in a window of
``window`` words that also starts somewhere else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.anchors import stretches
from mercato.llm.tables import stored
from mercato.llm.words import Words, pieces, ranges, span_hashes


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``version`` (tells texts under one id apart) and ``text``."""
    return docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))


def per_document(marks: DataFrame, columns: list[str]) -> DataFrame:
    """All marks of a document in one row."""
    marks = marks.groupBy("id", "version").agg(F.collect_list(F.struct(*columns)).alias("marks"))
    return marks.withColumnsRenamed({"id": "__id", "version": "__version"})


def of_document() -> Column:
    return F.col("id").eqNullSafe(F.col("__id")) & (F.col("version") == F.col("__version"))


def mark_arrays(marks: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """For each mark the row it belongs to, and the fields of all marks."""
    row = np.repeat(np.arange(len(marks)), marks.value_lengths().fill_null(0).to_numpy())
    flat = marks.flatten()
    return row, {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}


def _blocks(docs: DataFrame, window: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = Words(part["text"])
                s = stretches(words, window)
                text = pa.array(s.text)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(s.anchor.view(np.int64)),
                        pa.array(span_hashes(words, s.first, s.last + window).view(np.int64)),
                        part["id"].take(text),
                        part["version"].take(text),
                        pa.array((s.first - words.first[s.text]).astype(np.int32)),
                        pa.array((s.last - s.first + 1).astype(np.int32)),
                        pa.array(s.anchors > 1),
                    ],
                    ["anchor", "block", "id", "version", "start", "windows", "looped"],
                )

    return docs.mapInArrow(parse, f"anchor long, block long, id {kind}, version int, start int, windows int, looped boolean")


def _windows(docs: DataFrame, marks: DataFrame, window: int) -> DataFrame:
    """One row (value, id, version, start, open) for each window of the marked blocks."""
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = Words(part["text"])
                row, mark = mark_arrays(part["marks"])
                n = mark["windows"].astype(np.int64)
                at, row = ranges(mark["start"] + words.first[row], n), np.repeat(row, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(span_hashes(words, at, at + window).view(np.int64)),
                        part["id"].take(pa.array(row)),
                        part["version"].take(pa.array(row)),
                        pa.array((at - words.first[row]).astype(np.int32)),
                        pa.array(np.repeat(mark["open"], n).astype(bool)),
                    ],
                    ["value", "id", "version", "start", "open"],
                )

    marked = docs.join(per_document(marks, ["start", "windows", "open"]), of_document()).select("id", "version", "text", "marks")
    return marked.mapInArrow(cut, f"value long, id {kind}, version int, start int, open boolean")


def repeated_windows(docs: DataFrame, window: int, anchors: DataFrame | None = None) -> DataFrame:
    """Rows (id, version, start, windows): stretches of windows that also start elsewhere.

    ``docs`` is from ``keyed``.  With ``anchors`` (one column, anchor) only windows with one of these anchors count.
    """
    blocks = _blocks(docs, window)
    blocks = stored(blocks if anchors is None else blocks.join(anchors, "anchor", "left_semi"), "parsed-blocks")
    # A looped block has its anchor twice, so it may hold the same window twice.
    often = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("looped").alias("any")).where("n > 1 or any").select("anchor")
    shared = stored(blocks.join(often, "anchor"), "shared-blocks")
    here = F.struct("id", "version", "start")
    counts = shared.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("n"), F.min(here).alias("one"))
    kinds = counts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    judged = stored(shared.join(counts, ["anchor", "block"]).join(kinds, "anchor").drop("anchor", "block"), "judged-blocks")
    # Blocks found once, and one copy of each other block with the same anchor, are compared window by window.
    open_ = judged.where(((F.col("kinds") > 1) | F.col("looped")) & ((F.col("n") == 1) | here.eqNullSafe(F.col("one"))))
    windows = _windows(docs, open_.select("id", "version", "start", "windows", (F.col("n") == 1).alias("open")), window)
    twice = windows.groupBy("value").count().where("count > 1").select("value")
    single = windows.where("open").join(twice, "value").select("id", "version", "start", F.lit(1).alias("windows"))
    return judged.where("n > 1").select("id", "version", "start", "windows").unionByName(single)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_text``, its other words joined by one space.

    Windows are judged on the input: all places of a repeated passage go, the first one too.
    A NULL text has no words.  A row repeated as a whole is two documents with the same passages.
    """
    docs = keyed(docs, id_col, text_col)
    kind = docs.schema["id"].dataType.simpleString()
    found = per_document(repeated_windows(docs, window), ["start", "windows"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, mark = mark_arrays(batch["marks"])
            cut = np.searchsorted(row, np.arange(batch.num_rows + 1))
            total, removed, kept = [], [], []
            for i, text in enumerate(batch["text"]):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, np.int32)
                start = mark["start"][cut[i] : cut[i + 1]]
                np.add.at(change, start, 1)
                np.add.at(change, start + mark["windows"][cut[i] : cut[i + 1]] + window - 1, -1)
                keep = np.cumsum(change)[:-1] == 0
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep.tolist()) if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    joined = docs.join(found, of_document(), "left").select("id", "version", "text", "marks")
    return joined.mapInArrow(remove, f"id {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
