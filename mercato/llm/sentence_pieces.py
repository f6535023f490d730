"""Encode and decode texts with a SentencePiece BPE model, as its own library does.

BPE merges the best-ranked pair of neighbours again and again.  A row of tokens is the result of
that exactly when every two neighbours are compatible: merging the text of the two
from scratch gives the same two back.  So no text is merged as a whole.  At each position
the longest known token is tried (an Aho-Corasick automaton finds them all in one pass), then its
shorter beginnings; when none fits its left neighbour, the last token is taken back and its end
marked in a bitfield, so that no position fails twice.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_NEVER = float("inf")
_CACHED_UNITS, _CACHED_LENGTH = 1 << 18, 48


def default_model() -> str:
    """The SentencePiece BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Token ids of texts, and back, for a BPE model with byte fallback and without user-defined pieces."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.id = {model.id_to_piece(i): i for i in plain}
        self.rank = {piece: -model.get_score(i) for piece, i in self.id.items()}
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        if len(self.byte) < 256:
            raise ValueError(f"{path}: not a model with byte fallback")
        self.surface = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        for byte, i in self.byte.items():
            self.surface[i] = bytes([byte])
        for i in every:
            if model.is_control(i):
                self.surface[i] = b""
            elif model.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
        self.tokens = ahocorasick.Automaton()
        for piece in self.id:
            self.tokens.add_word(piece[::-1], piece)
        self.tokens.make_automaton()
        beginnings = {piece: [piece[:n] for n in range(len(piece) - 1, 0, -1)] for piece in self.id if len(piece) > 1}
        self.shorter = {piece: next((b for b in shorter if b in self.id), piece[0]) for piece, shorter in beginnings.items()}
        # No piece goes on with a space after another character, so no merge crosses the places before such spaces.
        splits = not any(SPACE in piece.lstrip(SPACE) for piece in self.id)
        self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if splits else r"(?s:.+)")
        self.known = lru_cache(maxsize=_CACHED_UNITS)(self._unit)
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text by merging: best rank first, then the leftmost pair."""
        parts, rank = list(text), self.rank
        ranks = [rank.get(a + b, _NEVER) for a, b in zip(text, text[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank.get(parts[i - 1] + parts[i], _NEVER)
            if i < len(ranks):
                ranks[i] = rank.get(parts[i] + parts[i + 1], _NEVER)
        return parts

    def _fits(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def tokenize(self, text: str) -> list[str]:
        """The tokens of a text without merging it; characters that no token covers stand alone."""
        # Read backwards, all tokens that start at a place are found there at once, the longest first.
        longest = dict(reversed([*self.tokens.iter(text[::-1])]))
        failed = bytearray(len(text) // 8 + 1)
        out: list[str] = []
        at, left, last, fits, shorter = 0, "", len(text) - 1, self.fits, self.shorter
        token = longest.get(last, text[:1])
        while at <= last:
            end = at + len(token)
            if not failed[end >> 3] >> (end & 7) & 1 and fits(left, token):
                out.append(token)
                at, left, token = end, token, longest.get(last - end) or text[end : end + 1]
            elif token in shorter:
                token = shorter[token]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = out.pop()
                at, left = at - len(token), out[-1] if out else ""
        return out

    def _unit(self, unit: str) -> bytes:
        """The ids of a unit as 32-bit integers, the shortest form to keep many of."""
        ids, byte, out = self.id, self.byte, array("i")
        for token in self.tokenize(unit):
            if token in ids:
                out.append(ids[token])
            else:
                out.extend([byte[b] for b in token.encode()])
        return out.tobytes()

    def encode(self, text: str) -> np.ndarray:
        units = self.units.findall(self.model.normalize(text))
        short = max(map(len, units), default=0) <= _CACHED_LENGTH
        ids = map(self.known, units) if short else (self.known(u) if len(u) <= _CACHED_LENGTH else self._unit(u) for u in units)
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids that ``encode`` gave; the space that stands before every text is left out."""
        return b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def codec_for(model_file: str) -> PieceCodec:
    """One codec per Python process, so that what it learns about units and pairs serves later tasks too."""
    return PieceCodec(model_file)


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode_pieces(text: Column, model_file: str) -> Column:
    """Token ids of each text, without begin or end ids; a NULL or empty text has none.

    ``model_file`` is read on the executors.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(model_file)
        for texts in batches:
            yield _lists([codec.encode(t.as_py() or "") for t in texts])

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of each array of token ids; NULL and an empty array give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(model_file)
        for rows in batches:
            yield pa.array([codec.decode(r.as_py() or []) for r in rows], pa.string())

    return decode(ids)


def encode_and_decode(text: Column, model_file: str) -> Column:
    """Token ids of each text and the text that they decode to, in one pass: a struct of ``ids`` and ``text``."""

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(model_file)
        for texts in batches:
            ids = [codec.encode(t.as_py() or "") for t in texts]
            back = pa.array([codec.decode(x.tolist()) for x in ids], pa.string())
            yield pa.StructArray.from_arrays([_lists(ids), back], ["ids", "text"])
            # Workers wait for their next task; what they keep is lost to the executor.
            del texts, ids, back
            pa.default_memory_pool().release_unused()

    return both(text)
