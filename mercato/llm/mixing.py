"""Mix sources to target weights by proportionate-fair scheduling.

The output order is a row of slots, and each slot takes one block of one source.  A
source with weight w releases its block k (from 0) at slot floor(k / w) and must place it
before slot ceil((k + 1) / w); the released block with the earliest deadline goes first.
With one block a slot this meets every deadline, so at every point of the order a
source is less than one block away from its target.

The schedule is worked out for every block, so no rounding of weights adds up over a long
order.  That takes one number per block, a small part of the data.  When a source is used
up, a new phase shares its slots among the others; no document is dropped or repeated.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.ranking import running_totals, shuffled

MAX_SOURCES = 1000
PRECISION = 1 << 50
_ROW = 1000


def period(shares: list[int], blocks: list[int] | None = None) -> list[list[int]]:
    """For each source, the slots of its blocks within one period of sum(shares) slots.

    With ``blocks``, the schedule ends as soon as one source has placed that many.
    """
    length, slots = sum(shares), [[] for _ in shares]
    later = [(0, s) for s, n in enumerate(shares) if n]
    ready: list[tuple[int, int]] = []
    for slot in range(length):
        while later and later[0][0] <= slot:
            s = heapq.heappop(later)[1]
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * length // shares[s]), s))
        s = heapq.heappop(ready)[1]
        slots[s].append(slot)
        k = len(slots[s])
        if blocks and k == blocks[s]:
            break
        heapq.heappush(later, (k * length // shares[s], s))
    return slots


def whole_shares(weights: list[float]) -> list[int]:
    """Weights as whole numbers, at least 1 each, so fine that rounding moves no block."""
    total = Fraction(sum(weights)) or 1
    return [max(1, round(Fraction(w) / total * PRECISION)) for w in weights]


def block_slots(blocks: list[int], weights: list[float]) -> list[array]:
    """For each source, the slot of each of its blocks."""
    out, start = [array("q") for _ in blocks], 0
    while active := [s for s, n in enumerate(blocks) if len(out[s]) < n]:
        left = [blocks[s] - len(out[s]) for s in active]
        placed = period(whole_shares([weights[s] for s in active]), left)
        for s, own in zip(active, placed):
            out[s].extend(start + slot for slot in own)
        start += sum(map(len, placed))
    return out


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    size: Column | None = None,
    block_size: int = 1 << 16,
    smoothing: float = 0.7,
    seed: int = 0,
    slot: str = "mix_slot",
    offset: str = "mix_offset",
) -> DataFrame:
    """Add the columns ``slot`` and ``offset``; sorted by both, the documents follow the target weights.

    A source's documents are shuffled by the seed and cut into blocks of ``block_size`` bytes
    (``size`` says how much a document counts; by default its UTF-8 bytes, plus 1).  A document
    belongs to the block it starts in.  Weights are relative; without them a source weighs its size to the power
    ``smoothing``, which lifts small sources.  A source without a weight gets the smallest one
    given.  NULL is a source of its own.  Sources are a short list: more than 1,000 raise ValueError.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1) if size is None else size
    docs = docs.drop(slot, offset).withColumns({"__key": shuffled(seed, id_col), "__size": size.cast("long")})
    totals = docs.groupBy(F.col(source_col).alias("s")).agg(F.sum("__size").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"column {source_col} has more than {MAX_SOURCES} sources")
    totals = sorted(totals, key=lambda r: (r["s"] is not None, r["s"]))
    if weights:
        target = [float(weights.get(r["s"], min(weights.values()))) for r in totals]
    else:
        target = [float(r["n"]) ** smoothing for r in totals]
    plan = block_slots([-(-r["n"] // block_size) for r in totals], target)
    kind = docs.schema[source_col].dataType.simpleString()
    table = docs.sparkSession.createDataFrame(
        [(r["s"], i // _ROW, own[i : i + _ROW].tolist()) for r, own in zip(totals, plan) for i in range(0, len(own), _ROW)],
        f"__s {kind}, __row long, __slots array<long>",
    )
    docs = running_totals(docs, "__key", [id_col, "__size"], F.col("__size"), [source_col], "__mix")
    docs = docs.withColumn("__block", F.expr(f"__mix_before div {block_size}L"))
    here = docs[source_col].eqNullSafe(F.col("__s")) & (F.expr(f"__block div {_ROW}L") == F.col("__row"))
    # Eight bytes for each block of documents.
    return (
        docs.join(F.broadcast(table), here)
        .withColumn(slot, F.get("__slots", (F.col("__block") % _ROW).cast("int")))
        .withColumn(offset, F.col("__mix_before"))
        .drop("__key", "__size", "__block", "__mix_before", "__mix_total", *table.columns)
    )


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The same documents and columns, sorted so that any stretch follows the target weights."""
    return mix_sources(docs, slot="__slot", offset="__offset", **options).orderBy("__slot", "__offset").select(*docs.columns)
