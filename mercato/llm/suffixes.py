"""Find repeated passages with a sparse suffix array over the whole corpus.

A suffix array of every word would be far larger than the text.  Only suffixes that start at
content-selected anchors are kept; any passage of ``window`` words holds an anchor, the
same one in every copy.  Suffixes whose first words occur once are dropped.  The others are
sorted across the cluster, each is compared with its neighbours, and matches are extended to the
right and to the left.  What reaches ``window`` words is a repeated passage.

Copies can be sorted far apart if many texts share the words after an anchor.  So an anchor with more
places than the neighbours cover is left out of the suffix array, and the windows around it are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.anchors import stretches
from mercato.llm.passages import keyed, mark_arrays, of_document, per_document, repeated_windows
from mercato.llm.tables import stored
from mercato.llm.words import Words, pieces

NEIGHBOURS = 4
_ORDER = ["anchor", "right", "left"]


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = Words(part["text"])
                s = stretches(words, window)
                at, new = np.unique(s.anchor_at, return_index=True)
                stretch = np.repeat(np.arange(len(s.anchor)), s.anchors)[new]
                text = pa.array(s.text[stretch])
                place = (at - words.first[s.text[stretch]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.anchor[stretch].view(np.int64)), part["id"].take(text), part["version"].take(text), pa.array(place)],
                    ["anchor", "id", "version", "place"],
                )

    return docs.mapInArrow(select, f"anchor long, id {kind}, version int, place int")


def _suffixes(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Each retained suffix with up to ``window`` words on either side, four bytes a word; the left ones run backwards."""
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = Words(part["text"])
                row, mark = mark_arrays(part["marks"])
                value = (words.hash >> np.uint64(32)).astype(">u4")
                ahead, back, n = value.tobytes(), value[::-1].tobytes(), len(value)
                at = mark["place"] + words.first[row]
                stop, start = np.minimum(at + window, words.first[row + 1]), np.maximum(at - window, words.first[row])
                key = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(mark["anchor"]),
                        pa.array([ahead[4 * a : 4 * b] for a, b in zip(at, stop)], pa.binary()),
                        pa.array([back[4 * (n - b) : 4 * (n - a)] for a, b in zip(start, at)], pa.binary()),
                        part["id"].take(key),
                        part["version"].take(key),
                        pa.array(mark["place"]),
                    ],
                    [*_ORDER, "id", "version", "place"],
                )

    marked = docs.join(per_document(places, ["anchor", "place"]), of_document()).select("id", "version", "text", "marks")
    return marked.mapInArrow(cut, f"anchor long, right binary, left binary, id {kind}, version int, place int")


def _common(column: pa.Array, window: int, gap: int) -> np.ndarray:
    """Words that each value shares with the one ``gap`` rows before, from the start."""
    size = pc.binary_length(column).to_numpy() // 4
    flat = np.frombuffer(b"".join(column.to_pylist()), ">u4")
    table = np.zeros((len(size), window + 1), np.uint32)
    table[np.arange(window + 1) < size[:, None]] = flat
    differ = table[gap:] != table[:-gap]
    differ[:, -1] = True
    return np.minimum(differ.argmax(1), np.minimum(size[gap:], size[:-gap]))


def _matches(rows: pa.Table, window: int) -> pa.Table:
    """Passages (id, version, start, end) around the suffixes that match a neighbour; ``rows`` are sorted."""
    n = rows.num_rows
    reach = np.zeros((2, n), np.int64)
    column = {c: rows[c].combine_chunks() for c in _ORDER}
    anchor = column["anchor"].to_numpy()
    for gap in range(1, min(NEIGHBOURS, n - 1) + 1):
        right, left = (_common(column[c], window, gap) for c in ("right", "left"))
        found = np.flatnonzero((anchor[gap:] == anchor[:-gap]) & (right + left >= window))
        for side, length in enumerate((left, right)):
            np.maximum.at(reach[side], found, length[found])
            np.maximum.at(reach[side], found + gap, length[found])
    hit = np.flatnonzero(reach.sum(0))
    place = rows["place"].to_numpy()[hit]
    some = rows.select(["id", "version"]).take(pa.array(hit))
    return some.append_column("start", pa.array((place - reach[0][hit]).astype(np.int32))).append_column(
        "end", pa.array((place + reach[1][hit]).astype(np.int32))
    )


def _neighbours(suffixes: DataFrame, window: int) -> DataFrame:
    """Passages, and the suffixes at both ends of each sorted partition (without start and end), whose neighbours may lie in the next."""
    schema = suffixes.schema
    kind = schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if last is None:
                yield from _edge(rows[:NEIGHBOURS])
            rows = rows if last is None else pa.concat_tables([last, rows])
            found = _matches(rows, window)
            for c in (*_ORDER, "place"):
                found = found.append_column(c, pa.nulls(found.num_rows, rows.schema.field(c).type))
            yield from found.to_batches()
            last = rows[-NEIGHBOURS:]
        if last is not None:
            yield from _edge(last)

    def _edge(rows: pa.Table) -> list[pa.RecordBatch]:
        none = pa.nulls(rows.num_rows, pa.int32())
        columns = [rows["id"], rows["version"], none, none, *(rows[c] for c in (*_ORDER, "place"))]
        return pa.table(columns, ["id", "version", "start", "end", *_ORDER, "place"]).to_batches()

    return suffixes.mapInArrow(compare, f"id {kind}, version int, start int, end int, anchor long, right binary, left binary, place int")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per document that holds a passage of ``window`` words found elsewhere too, in it or another document.

    Columns: id, ``passages`` (first word and end of each, merged where they meet) and ``n_words`` in them.
    Words are compared as they stand.  NULL, empty and short texts have no passages; a repeated row is a second copy.
    """
    docs = keyed(docs, id_col, text_col)
    kind = docs.schema["id"].dataType.simpleString()
    anchors = stored(_anchors(docs, window), "anchors")
    places = anchors.groupBy("anchor").count()
    # So few places that each suffix of an anchor is compared with all others.
    few = places.where(F.col("count").between(2, NEIGHBOURS + 1)).select("anchor")
    crowded = places.where(F.col("count") > NEIGHBOURS + 1).select("anchor")
    suffixes = _suffixes(docs, anchors.join(few, "anchor"), window)
    found = stored(_neighbours(suffixes.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER), window), "passages")
    # A few suffixes per partition: those whose neighbours lie in another partition.
    edges = found.where("start is null").select(*_ORDER, "id", "version", "place").distinct()
    across = _neighbours(edges.coalesce(1).sortWithinPartitions(*_ORDER), window)
    hashed = repeated_windows(docs, window, crowded).select("id", "version", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))
    spans = found.unionByName(across).where("start is not null").select("id", "version", "start", "end").unionByName(hashed)
    merged = per_document(spans, ["start", "end"]).withColumn("marks", F.array_sort("marks"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for marks in batch["marks"].to_pylist():
                joined = [marks[0]]
                for m in marks[1:]:
                    if m["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], m["end"])
                    else:
                        joined.append(m)
                out.append(joined)
            yield pa.RecordBatch.from_arrays([batch["__id"], pa.array(out, batch["marks"].type)], ["id", "passages"])

    result = merged.select("__id", "marks").mapInArrow(merge, f"id {kind}, passages array<struct<start:int,end:int>>")
    words = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return result.select(F.col("id").alias(id_col), "passages", words.alias("n_words"))
