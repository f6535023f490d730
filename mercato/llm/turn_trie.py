"""The prefix tree of conversations: every distinct opening sequence of turns, with what hangs below it.

Conversations are range-partitioned and sorted by their turns, so those with a common opening stand together and a
frequent opening simply spans several tasks.  A task reads them in blocks of bounded size and packs each
block into a double-array trie: state s goes to state BASE[s] + t on turn t if CHECK there holds s, with turns
numbered densely within the block.  All openings but those of a block's first and last conversation
lie wholly inside it and are finished there.  These two paths per block, the upper nodes that blocks may share, are merged
afterwards in the order of the blocks: a few rows per block, however large the groups are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import stored

BLOCK_TURNS, BLOCK_CONVERSATIONS = 1 << 20, 1 << 17
#: A node of one block.  ``path``: 0 inside the block, 1 on the path of its first conversation, 2 on that of its last one only.
#: ``above``: the path that its parent lies on.  ``key`` and ``ends`` (ids of conversations that end here) are for merging.
NODE = (
    "block long, path int, above int, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, chars long, ends_sha256 string, key binary, ends binary"
)
_NAMES = [part.split()[0] for part in NODE.split(", ")]


class DoubleArray:
    """BASE and CHECK of the trie of sorted sequences; sequence i is turn[first[i] : first[i + 1]].

    State 0 is the root.  ``levels`` lists the states of each depth, ``end`` the state in which each sequence ends.
    """

    def __init__(self, turn: np.ndarray, first: np.ndarray):
        self.base, self.check, self.free = np.zeros(1, np.int64), np.zeros(1, np.int64), 1
        self.end = np.zeros(len(first) - 1, np.int64)
        self.levels, kinds = [np.zeros(1, np.int64)], int(turn.max(initial=0)) + 1
        live = np.flatnonzero(np.diff(first))
        while len(live):
            depth = len(self.levels) - 1
            state, now = self.end[live], turn[first[live] + depth]
            parent, child = np.divmod(np.unique(state * kinds + now), kinds)
            begin = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
            width = np.diff(np.append(begin, len(parent)))
            for i, n in zip(begin[width > 1], width[width > 1]):
                self.base[parent[i]] = self._room(child[i : i + n])
                self._take(self.base[parent[i]] + child[i : i + n], parent[i])
            single = begin[width == 1]
            places = self._vacant(len(single))
            self.base[parent[single]] = places - child[single]
            self._take(places, parent[single])
            self.levels.append(self.base[parent] + child)
            self.end[live] = self.base[state] + now
            live = live[first[live + 1] - first[live] > depth + 1]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1)))

    def _take(self, places: np.ndarray, parent: np.ndarray) -> None:
        self.check[places] = parent

    def _room(self, child: np.ndarray) -> int:
        """A base that puts all these turns, in ascending order, on vacant places."""
        at, step = self.free, max(16, (1 << 16) // len(child))
        while True:
            self._grow(at + step + int(child[-1] - child[0]))
            places = at + np.flatnonzero(self.check[at : at + step] < 0)
            fits = (self.check[places[:, None] + (child - child[0])] < 0).all(1)
            if fits.any():
                return int(places[np.argmax(fits)] - child[0])
            at += step

    def _vacant(self, n: int) -> np.ndarray:
        """The first n vacant places."""
        size = 2 * n + 16
        while True:
            self._grow(self.free + size)
            places = self.free + np.flatnonzero(self.check[self.free : self.free + size] < 0)[:n]
            if len(places) == n:
                self.free = int(places[-1]) + 1 if n else self.free
                return places
            size *= 2

    def path(self, state: int) -> list[int]:
        """The states from the root to this one."""
        out = [state]
        while out[-1]:
            out.append(int(self.check[out[-1]]))
        return out[::-1]


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def block_nodes(block: int, conv: np.ndarray, first: np.ndarray, key: np.ndarray, chars: np.ndarray) -> pa.RecordBatch:
    """All nodes of a block of sorted conversations; ``key`` (16 bytes) and ``chars`` belong to the turns."""
    keys, at, turn = np.unique(key, return_index=True, return_inverse=True)
    trie = DoubleArray(turn.astype(np.int64), first)
    size, parent = len(trie.check), trie.check
    depth, path, last = (np.zeros(size, np.int64) for _ in range(3))
    for d, states in enumerate(trie.levels):
        depth[states] = d
        last[states] = states - trie.base[parent[states]]
    path[trie.path(int(trie.end[-1]))] = 2
    path[trie.path(int(trie.end[0]))] = 1
    least = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(least, trie.end, conv)
    members = np.bincount(trie.end, minlength=size)
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    length = np.zeros(size, np.int64)
    for states in trie.levels[:0:-1]:
        up = parent[states]
        length[states] = chars[at[last[states]]]
        np.minimum.at(least, up, least[states])
        np.add.at(members, up, members[states])
        inner = states[path[states] == 0]
        up = parent[inner]
        leaves[inner] += children[inner] == 0
        saved[inner] += (members[inner] - 1) * length[inner]
        np.add.at(children, up, 1)
        np.add.at(leaves, up, leaves[inner])
        np.add.at(saved, up, saved[inner])
    nodes = np.concatenate(trie.levels)
    # Conversations that end in the same state stand together, in the order of their ids.
    begin = np.flatnonzero(np.concatenate(([True], trie.end[1:] != trie.end[:-1])))
    ends = {int(trie.end[i]): _joined(conv[i:j]) for i, j in zip(begin, np.append(begin[1:], len(conv)))}
    shared, above = path[nodes] > 0, path[parent[nodes]]
    above[0] = 0
    held = [ends.get(s, b"") for s in nodes.tolist()]
    nothing = hashlib.sha256().hexdigest()
    digests = [None if s else hashlib.sha256(e).hexdigest() if e else nothing for s, e in zip(shared.tolist(), held)]
    columns = [np.full(len(nodes), block), path[nodes], above, depth[nodes], least[nodes]]
    known = pa.array(least[parent[nodes]], mask=(above > 0) | (depth[nodes] == 0))
    values = [members[nodes], children[nodes], leaves[nodes], saved[nodes], length[nodes]]
    marks = [keys[i].tobytes() if s and d else None for i, s, d in zip(last[nodes], shared, depth[nodes])]
    kept = [e if s else None for s, e in zip(shared.tolist(), held)]
    small = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
    arrays = [*(pa.array(c, t) for c, t in zip(columns, small)), known, *map(pa.array, values)]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(digests, pa.string()), pa.array(marks, pa.binary()), pa.array(kept, pa.binary())], _NAMES)


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each block of the sorted conversations of a partition."""
    block, held, turns, rows = TaskContext.get().partitionId() << 32, [], 0, 0

    def finish() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        keys, chars = table["keys"].combine_chunks(), table["chars"].combine_chunks()
        first = np.cumsum(np.concatenate(([0], pa.compute.list_value_length(chars).to_numpy(zero_copy_only=False))))
        pairs = np.ascontiguousarray(keys.flatten().to_numpy(zero_copy_only=False)).view("V16")
        return block_nodes(block, table["conv_id"].to_numpy(), first, pairs, chars.flatten().to_numpy(zero_copy_only=False))

    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            held.append(part)
            turns, rows = turns + len(part["chars"].flatten()), rows + part.num_rows
            if turns >= BLOCK_TURNS or rows >= BLOCK_CONVERSATIONS:
                nodes = finish()
                yield from (nodes.slice(i, 8192) for i in range(0, nodes.num_rows, 8192))
                block, held, turns, rows = block + 1, [], 0, 0
    if held:
        nodes = finish()
        yield from (nodes.slice(i, 8192) for i in range(0, nodes.num_rows, 8192))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the shared paths, sorted by block, path and depth.

    Gives each node once for every block that has it, with all its values; ``chars`` is 1 in one of these rows and 0 in the others.
    """
    stack: list[dict] = []
    out: list[tuple] = []

    def leave(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
            if stack:
                stack[-1]["n_children"] += 1
                stack[-1]["n_leaves"] += node["n_leaves"]
                stack[-1]["saved_tokens"] += node["saved_tokens"]
            values = [node[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
            digest = node["sha"].hexdigest()
            for i, (block, path, above) in enumerate(node["places"]):
                out.append((block, path, above, node["depth"], node["conv_id"], None, *values, int(i == 0), digest, None, None))

    def rows(all_of_it: bool) -> Iterator[pa.RecordBatch]:
        if out and (all_of_it or len(out) >= 8192):
            schema = pa.schema([(n, _TYPES[t]) for n, t in (part.split() for part in NODE.split(", "))])
            yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, row)) for row in out], schema)
            out.clear()

    for batch in batches:
        for row in batch.to_pylist():
            depth, place = row["depth"], (row["block"], row["path"], row["above"])
            if len(stack) > depth and stack[depth]["key"] == row["key"]:
                node = stack[depth]
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += row[c]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node["places"].append(place)
            else:
                leave(depth)
                node = row | {"places": [place], "sha": hashlib.sha256(), "any": False}
                stack.append(node)
            if row["ends"]:
                node["sha"].update(b"," * node["any"] + row["ends"])
                node["any"] = True
        yield from rows(False)
    leave(0)
    yield from rows(True)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening sequence of turns, the empty one included.

    ``turns`` has conv_id (a whole number), turn, role and text; ``conversations`` may name further ids that have no turns.
    Turns follow their number, NULL first, then role and a hash of the text.  A NULL role or text is an empty one.
    Repeated rows are turns of their own, other columns are ignored, and without any conversation there are no rows.  One conversation's turns, 28 bytes each
    whatever their texts, must fit in a task.

    ``conv_id`` is the smallest id that starts with the sequence and ``depth`` the sequence's length: together they
    name a node.  Further: ``parent_conv_id``; ``n_convs``, conversations that start so; ``n_children``; ``n_leaves`` and ``saved_tokens``
    of the whole subtree, where each node saves its last turn's characters for every conversation but one; ``ends_sha256``, the
    digest of the ids, comma-joined in ascending order, of the conversations that end here.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select(
        "conv_id", F.flatten(F.transform("said", lambda s: F.array(s["a"], s["b"]))).alias("keys"), F.col("said.chars").alias("chars")
    )
    ordered = whole.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    nodes = stored(ordered.mapInArrow(_in_blocks, NODE), "trie-blocks")
    shared = nodes.where("path > 0").repartition(1).sortWithinPartitions("block", "path", "depth")
    upper = stored(shared.mapInArrow(_merged, NODE), "trie-upper")
    done = nodes.where("path = 0").unionByName(upper.where("chars = 1")).drop("chars", "key", "ends")
    parents = upper.select("block", F.col("path").alias("above"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("__parent"))
    below = done.where("above > 0").join(parents, ["block", "above", "depth"]).withColumn("parent_conv_id", F.col("__parent")).drop("__parent")
    return done.where("above = 0").unionByName(below).drop("block", "path", "above")
