"""Pack token streams into sequences of bounded length, cutting where a reader would.

Documents keep their order.  Each partition's documents form one stream of token ids, and a
dynamic program chooses where to cut it: a sequence holds at most ``length`` ids, each
unused place costs 1, a cut at a sentence end costs a little, a cut inside a sentence more, and a cut
between documents nothing.  Padding is (number of sequences) x length - (number of ids), so the best
cost up to a cut is its own penalty plus ``length`` plus the least cost among the cuts that
one sequence can reach back to, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

SENTENCE_CUT, INNER_CUT = 4, 24
_INNER_STEP = 16
_STREAM = 1 << 19
_LONG_RUN = 1 << 16
#: The split into words that byte-level BPE files of this kind (50,257 ids) are made with.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _token_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in the names of tokens."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids as the tokenizers library gives them for a byte-level BPE file.

    The file's ids are in the order of its merges, so tiktoken, which is several times
    quicker, can use them as ranks.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer, as_byte = Tokenizer.from_file(path), _token_bytes()
        added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(as_byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        self.encoding = tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=added)
        self.ends_sentence = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_sentence[[i for token, i in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.

        The pattern takes white space up to the last character before a word as one piece, but it tracks back one step at a time
        and gives up on runs of a million.  Such runs are cut out and encoded as the piece they are.
        """
        if len(text) < _LONG_RUN:
            return self._encode(text)
        parts, at = [], 0
        for run in regex.finditer(rf"\p{{White_Space}}{{{_LONG_RUN},}}", text):
            end = run.end() - (run.end() < len(text))
            piece = text[run.start() : end].encode()
            parts += [self._encode(text[at : run.start()]), np.array(self.encoding._encode_single_piece(piece), np.uint32)]
            at = end
        return np.concatenate([*parts, self._encode(text[at:])])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def choose_cuts(places: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """The cheapest ascending subset of ``places`` that ends with the last one, steps at most ``length`` from 0."""
    at, cost = [0, *places.tolist()], [0, *penalty.tolist()]
    back = [0] * len(at)
    reach: deque[int] = deque([0])
    for j in range(1, len(at)):
        oldest = at[j] - length
        while at[reach[0]] < oldest:
            reach.popleft()
        back[j] = reach[0]
        cost[j] += length + cost[reach[0]]
        while reach and cost[reach[-1]] >= cost[j]:
            reach.pop()
        reach.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, with penalties; no gap between two places exceeds ``length``."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[min(_INNER_STEP, length) :: min(_INNER_STEP, length)] = INNER_CUT
    penalty[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[-1], penalty[0] = 0, -1
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = 1024, end_id: int = 0
) -> DataFrame:
    """One row per piece of a document: its id, ``start`` and ``length`` in the document's ids,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and ``ids`` (little-endian 32-bit).

    Every document ends with ``end_id``, so an empty or NULL text is one id.  Ids and repeated
    rows are taken as they come; each row is packed by itself.  No row is moved: a partition makes its own
    sequences and leaves at most one of them partly filled.  ``tokenizer_file`` is read on the executors.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 33
        # The stream not yet written: ids, and per document its row, place of its first id (may be before the stream) and size.
        ids, keys, first, size = np.zeros(0, np.uint32), None, np.zeros(0, np.int64), np.zeros(0, np.int64)

        def write(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, keys, first, size, sequence
            ends = first + size
            cuts = np.array(choose_cuts(*_places(ids, ends, encoder.ends_sentence, length), length), np.int64)
            cuts = cuts if last else cuts[:-1]
            if not len(cuts):
                return
            stop = np.union1d(cuts, ends[ends <= cuts[-1]])
            start = np.concatenate(([0], stop[:-1]))
            doc = np.searchsorted(ends, start, "right")
            window = np.searchsorted(cuts, start, "right")
            begin = np.concatenate(([0], cuts))[window]
            for i in range(0, len(start), 4096):
                part = slice(i, i + 4096)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(doc[part])),
                        pa.array(start[part] - first[doc[part]]),
                        pa.array(stop[part] - start[part]),
                        pa.array(size[doc[part]]),
                        pa.array(sequence + window[part]),
                        pa.array(start[part] - begin[part]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(start[part], stop[part])], pa.binary()),
                    ],
                    [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            sequence += len(cuts)
            open_docs = ends > cuts[-1]
            ids, keys = ids[cuts[-1] :], keys.filter(pa.array(open_docs))
            first, size = first[open_docs] - cuts[-1], size[open_docs]

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                new = [np.append(encoder.encode(t.as_py() or ""), np.uint32(end_id)) for t in rows[text_col]]
                count = np.array([len(x) for x in new])
                first = np.concatenate((first, len(ids) + np.cumsum(count) - count))
                size = np.concatenate((size, count))
                keys = rows[id_col] if keys is None else pa.concat_arrays([keys, rows[id_col]])
                ids = np.concatenate((ids, *new))
                if len(ids) >= _STREAM:
                    yield from write(False)
        if len(ids):
            yield from write(True)

    return docs.select(id_col, text_col).mapInArrow(
        pack, f"`{id_col}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
