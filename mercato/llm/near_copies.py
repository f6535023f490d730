"""Near duplicates by SetSketch registers, confirmed on whole shingle sets.

Each text's set of word shingles gets a SetSketch: for each of m hash functions the least
exponential hash value, kept as its position on an exponentially spaced, truncated scale.
Sketches of two sets merge by taking the larger registers, and the share of equal
registers grows with the sets' similarity.

1. Texts with equal sets are one node from here on.
2. Registers are cut into bands; nodes that agree in all registers of a band share a bucket.
   The number of bands is such that a pair at the threshold is missed with a chance below one in a million.
3. In a small bucket every pair is a candidate.  In a larger one, each node is paired with the most
   central node, the one with the most company over all its bands, so that thousands of variants
   of one text don't yield millions of pairs.
4. The joint likelihood of two sketches estimates their similarity; clearly different pairs are dropped.
5. The others are compared by their full sets, and confirmed links form connected components.
6. Nodes of a larger bucket that ended up outside the component of its most central node are then compared
   with those nodes around it that belong to other components and differ from the central node in some of the same
   shingles.  Without such common differences, all possible links lead to one node, and it is compared with each.
   Central nodes that are linked share most of the nodes around them, so one stands for the others here.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import components
from mercato.llm.tables import stored
from mercato.llm.words import Words, mix, pieces, ranges, span_hashes

BASE, RATE, TOP = 1.001, 20.0, 65535
BAND = 6
SMALL_BUCKET = 8


def bands_for(similarity: float, missed: float = 1e-6) -> int:
    """Bands of BAND registers that miss a pair of this similarity with at most this chance."""
    return math.ceil(math.log(missed) / math.log1p(-(similarity**BAND)))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles, text after text, and where each text's begin.  A shorter text is one shingle."""
    count = words.count
    n = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    at = ranges(words.first[:-1], n)
    end = np.minimum(at + size, np.repeat(words.first[1:], n))
    return span_hashes(words, at, end), np.concatenate(([0], np.cumsum(n)))


def distinct_sets(words: Words, size: int) -> list[np.ndarray]:
    values, cut = shingles(words, size)
    out = []
    for a, b in zip(cut[:-1], cut[1:]):
        s = np.sort(values[a:b])
        out.append(s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) else s)
    return out


def registers(sets: list[np.ndarray], m: int) -> np.ndarray:
    """One row of m registers for each set; no set may be empty."""
    values = np.concatenate(sets)
    cut = np.cumsum([0, *map(len, sets)])[:-1]
    step = mix(np.arange(1, m + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.stack([np.minimum.reduceat(values * a, cut) for a in step], axis=1)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) * 2.0**-64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, TOP).astype("<u2")


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity, in hundredths, that best explains two rows of registers given the set sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    j = np.minimum(np.linspace(0, 1, 101)[None, :], np.minimum(u / v, v / u))
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / math.log(BASE)
    more, less = chance(u - v * j), chance(v - u * j)
    log = above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-12))
    return np.take_along_axis(j, log.argmax(1)[:, None], 1)[:, 0]


def _sketches(docs: DataFrame, words: int, m: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = distinct_sets(Words(part["text"], lower=True), words)
                filled = [s for s in sets if len(s)]
                rows = iter(registers(filled, m) if filled else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["id", "n", "content", "registers"],
                )

    return docs.mapInArrow(sketch, f"id {kind}, n long, content binary, registers binary")


def _buckets(nodes: DataFrame, m: int) -> DataFrame:
    kind = nodes.schema["node"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch["registers"].to_pylist()), "<u2").reshape(-1, m // BAND, BAND).astype(np.uint64)
                key = np.broadcast_to(np.arange(m // BAND, dtype=np.uint64), rows.shape[:2])
                for i in range(BAND):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
                node = batch["node"].take(pa.array(np.repeat(np.arange(len(rows)), m // BAND)))
                yield pa.RecordBatch.from_arrays([node, pa.array(key.ravel().view(np.int64))], ["node", "bucket"])

    return nodes.select("node", "registers").mapInArrow(cut, f"node {kind}, bucket long")


def _candidates(shared: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs (hub, node) to compare: all within small buckets, those with the most central node in larger ones."""
    small = shared.where(F.col("size") <= SMALL_BUCKET)
    near = small.select("bucket", F.col("node").alias("hub")).join(small.select("bucket", "node"), "bucket").where("hub < node")
    star = shared.join(hubs, "bucket").where("hub <> node")
    return near.select("hub", "node").unionByName(star.select("hub", "node")).distinct()


def _central(shared: DataFrame) -> DataFrame:
    """The most central node of each larger bucket, with its company."""
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    large = shared.where(F.col("size") > SMALL_BUCKET).join(company, "node")
    return large.groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("top")).select("bucket", F.col("top.node").alias("hub"), "top.company")


def _joint_hubs(hubs: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets' central nodes, each replaced by the one with the most company among itself and those linked to it.

    Texts with many variants have several central nodes, which share most of the nodes around them.
    """
    known = hubs.select("hub", "company").distinct()
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = both.join(known.withColumnRenamed("hub", "v"), "v").groupBy("u").agg(F.max(F.struct("company", F.col("v").alias("hub"))).alias("near"))
    joint = known.join(near, F.col("hub") == F.col("u"), "left").select("hub", F.greatest(F.struct("company", "hub"), "near")["hub"].alias("joint"))
    return hubs.join(joint, "hub").select("bucket", F.col("joint").alias("hub"))


def _signed_difference(a: np.ndarray, central: np.ndarray) -> np.ndarray:
    """Shingles in one of two sets: those that the central one lacks as negative numbers, the others as positive ones."""
    new, gone = np.setdiff1d(a, central, assume_unique=True), np.setdiff1d(central, a, assume_unique=True)
    return np.concatenate((new >> np.uint64(1) | np.uint64(1 << 63), gone >> np.uint64(1))).view(np.int64)


def _differences(placed: DataFrame, nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Each node with ``unlike``: the shingles that it or its most central node has, but not both."""
    kind = nodes.schema["node"].dataType.simpleString()
    for side in ("node", "hub"):
        text = docs.join(nodes.select("node", "content"), F.col("id") == F.col("node"))
        placed = placed.join(text.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"), F.col("content").alias(f"content_{side}")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text_node"):
                for row in range(0, part.num_rows, 64):
                    some = part.slice(row, 64)
                    sets = [distinct_sets(Words(some[f"text_{side}"], lower=True), words) for side in ("node", "hub")]
                    # An id can have several texts; only the one that the node stands for counts.
                    same = [
                        all(xxhash.xxh3_128_digest(s.tobytes()) == c for s, c in ((a, c_a), (b, c_b)))
                        for a, b, c_a, c_b in zip(*sets, some["content_node"].to_pylist(), some["content_hub"].to_pylist())
                    ]
                    unlike = pa.array([_signed_difference(a, b) for a, b in zip(*sets)], pa.list_(pa.int64()))
                    yield some.select(["hub", "node", "n", "root"]).append_column("unlike", unlike).filter(pa.array(same, pa.bool_()))

    columns = ["hub", "node", "n", "root", "text_node", "text_hub", "content_node", "content_hub"]
    return placed.select(*columns).mapInArrow(compare, f"hub {kind}, node {kind}, n long, root {kind}, unlike array<long>")


def _across(shared: DataFrame, hubs: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs in different components, around the same most central node, that can be linked.

    Each set is described by how it differs from a reference set, which can be any: the central node's, corrected where more
    than half of the others differ from it.  Two sets x and y are linked if they differ in at most
    (100 - percent) / (100 + percent) of n_x + n_y shingles.  They differ by both differences together,
    less twice what these have in common.  So with excess = (100 + percent) * difference - (100 - percent) * n,
    x and y are linked exactly if excess_x + excess_y <= 2 * (100 + percent) * (differences in common).

    The node with the least excess is thus linked with every node that can be linked without a common
    difference.  All other links need common differences, and are found by joining on a few of them.
    """
    placed = (
        shared.join(hubs, "bucket").select("hub", "node").distinct().join(nodes.select("node", "n"), "node").join(roots, "node", "left")
    ).select("hub", "node", "n", F.coalesce("root", "node").alias("root"))
    main = placed.select("hub").distinct().join(roots, F.col("hub") == F.col("node"), "left").select("hub", F.coalesce("root", "hub").alias("main"))
    mixed = placed.join(main, "hub").where("root <> main").select("hub").distinct()
    unlike = stored(_differences(placed.join(mixed, "hub"), nodes, docs, words), "differences")
    members = unlike.groupBy("hub").agg(F.count(F.lit(1)).alias("members"))
    usual = unlike.select("hub", F.explode("unlike").alias("shingle")).groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("times"))
    usual = usual.join(members, "hub").where("2 * times > members").groupBy("hub").agg(F.collect_list("shingle").alias("usual"))
    corrected = F.when(F.col("usual").isNull(), F.col("unlike")).otherwise(
        F.concat(F.array_except("unlike", "usual"), F.array_except("usual", "unlike"))
    )
    excess = (100 + percent) * F.size("unlike") - (100 - percent) * F.col("n")
    rated = unlike.join(usual, "hub", "left").select("hub", "node", "n", "root", F.sort_array(corrected).alias("unlike")).withColumn("excess", excess)
    rated = stored(rated, "rated-nodes")
    best = rated.groupBy("hub").agg(F.min(F.struct("excess", "node", "root")).alias("best"))
    rated = rated.join(best, "hub").select("hub", "node", "root", "excess", "unlike", "best")
    inner = F.col("excess") + F.col("best.excess") <= 0
    direct = rated.where(inner & (F.col("root") != F.col("best.root"))).select(F.col("node").alias("node_a"), F.col("best.node").alias("node"))

    # Sets with q differences in common share one of the first (all - q + 1), in any common order.  Negative ones, which
    # few others have, come first.
    common = lambda total: F.greatest(F.lit(1), F.ceil(total / (2 * (100 + percent))))
    first = lambda other: F.posexplode(
        F.slice("unlike", F.lit(1), F.greatest(F.lit(0), F.size("unlike") - common(F.col("excess") + other) + 1).cast("int"))
    ).alias("place", "shingle")
    heads = lambda rows, other: rows.select("hub", "node", "root", "excess", F.size("unlike").alias("all"), first(other))
    outer = heads(rated.where(~inner), F.col("best.excess"))
    outer = outer.select("hub", "shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "root", "excess", "all", "place")])
    needed = common(F.col("excess") + F.col("excess_a"))
    pairs = outer.join(heads(rated, -F.col("best.excess")), ["hub", "shingle"]).where(
        (F.col("root") != F.col("root_a")) & (F.col("place") <= F.col("all") - needed) & (F.col("place_a") <= F.col("all_a") - needed)
    )
    pairs = pairs.select("node_a", "node").unionByName(direct)
    return pairs.select(F.least("node", "node_a").alias("hub"), F.greatest("node", "node_a").alias("node")).distinct()


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    for side in ("hub", "node"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("registers").alias(f"r_{side}")), side)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(batch.num_rows, -1) for c in ("r_hub", "r_node"))
                found = likely_similarity(a, b, batch["n_hub"].to_numpy().astype(float), batch["n_node"].to_numpy().astype(float))
                yield batch.select(["hub", "node"]).filter(pa.array(found >= least))

    kind = nodes.schema["node"].dataType.simpleString()
    columns = ["hub", "node", "n_hub", "n_node", "r_hub", "r_node"]
    return pairs.select(*columns).mapInArrow(keep, f"hub {kind}, node {kind}")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose intersection is at least ``percent`` hundredths of their union."""
    kind = pairs.schema["node"].dataType.simpleString()
    for side in ("node", "hub"):
        pairs = pairs.join(docs.select("id", "text").withColumnsRenamed({"id": side, "text": f"text_{side}"}), side)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text_node"):
                linked = []
                for row in range(0, part.num_rows, 64):
                    some = part.slice(row, 64)
                    a, b = (distinct_sets(Words(some[c], lower=True), words) for c in ("text_hub", "text_node"))
                    for s, t in zip(a, b):
                        both = len(np.intersect1d(s, t, assume_unique=True))
                        linked.append(both > 0 and 100 * both >= percent * (len(s) + len(t) - both))
                yield part.select(["hub", "node"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("hub", "node", "text_hub", "text_node").mapInArrow(confirm, f"hub {kind}, node {kind}")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (the least id it is linked to, directly or not) and ``kept``.

    Texts are lower-cased (A-Z) and linked when their sets of ``words``-word shingles overlap
    by ``percent`` hundredths of their union or more.  A text without words, or NULL, is linked with nothing.
    Rows with the same id are one document with several texts.  A row with a NULL id stays by itself.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    m = BAND * bands_for(percent / 100)
    sketches = stored(_sketches(docs, words, m), "set-sketches")
    known = sketches.where("n > 0 and id is not null")
    nodes = stored(known.groupBy("content").agg(F.min("id").alias("node"), F.first("n").alias("n"), F.first("registers").alias("registers")), "set-nodes")
    # Five standard deviations of the estimate below the threshold.
    least = percent / 100 - 5 * math.sqrt(percent / 100 * (1 - percent / 100) / m)
    buckets = _buckets(nodes, m)
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(buckets.join(sizes, "bucket"), "shared-buckets")
    hubs = stored(_central(shared), "central-nodes")

    def links(candidates: DataFrame) -> DataFrame:
        pairs = stored(_likely(candidates, nodes, least), "likely-pairs")
        return _confirmed(pairs, docs, words, percent).select(F.col("hub").alias("u"), F.col("node").alias("v"))

    # An id with several texts links their nodes.
    own = known.join(nodes.select("content", "node"), "content").where("id <> node").select(F.col("id").alias("u"), F.col("node").alias("v"))
    linked = stored(links(_candidates(shared, hubs.select("bucket", "hub"))), "linked-pairs")
    roots = components(linked.unionByName(own))
    more = stored(links(_across(shared, _joint_hubs(hubs, linked), roots, nodes, docs, words, percent)), "further-links")
    if not more.isEmpty():
        roots = components(more.unionByName(roots.select(F.col("node").alias("u"), F.col("root").alias("v"))))
    found = sketches.select("id", "n").join(roots, F.col("id") == F.col("node"), "left")
    root = F.coalesce("root", "id")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), root.alias("component_id"), F.col("id").eqNullSafe(root).alias("kept"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each component, with all its columns."""
    drop = near_copies(docs, id_col, text_col, **options).where(~F.col("kept")).select(F.col(id_col).alias("__id"))
    return docs.join(drop, docs[id_col] == F.col("__id"), "left_anti")
