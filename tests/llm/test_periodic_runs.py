"""Periodic runs: equal to a search that compares all words for each period."""

import random

import numpy as np

from mercato.llm.periodic_runs import collapse_runs, extensions, find_runs, grammar

from .corpus import SCHEMA, sample, words


def plain_runs(text: list, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing all words for each period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(text) // times + 1):
        i = 0
        while i + q < len(text):
            j = i
            while j + q < len(text) and text[j] == text[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, times * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def _loops(rng: random.Random) -> list[int]:
    kinds, out = rng.randint(1, 4), []
    for _ in range(rng.randint(0, 5)):
        part = [rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
        out += (part * 40)[: rng.randint(1, 40)] if rng.random() < 0.5 else part
    return out


def test_grammar_answers_extensions():
    rng = np.random.default_rng(1)
    for kinds in (1, 2, 3, 50):
        row = np.append(np.tile(rng.integers(0, kinds, 60), 5), 99).astype(np.int32)
        p, q = np.array([(a, b) for a in range(0, 300, 7) for b in range(0, 300, 5) if a != b]).T
        want = [next(k for k in range(301 - max(a, b)) if row[a + k] != row[b + k]) for a, b in zip(p, q)]
        assert extensions(grammar(row), p, q).tolist() == want


def test_runs_match_plain_search():
    rng = random.Random(2)
    for _ in range(400):
        texts = [_loops(rng) for _ in range(rng.randint(0, 6))]
        first = np.cumsum([0, *map(len, texts)])
        start, end, period = find_runs(np.array([x for t in texts for x in t], np.uint64), first)
        want = [(a + int(at), n, q) for t, at in zip(texts, first) for a, n, q in plain_runs(t)]
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == want


def test_long_loops():
    start, end, period = find_runs(np.arange(400_000, dtype=np.uint64) % np.uint64(700), np.array([0, 400_000]))
    assert (start.tolist(), end.tolist(), period.tolist()) == ([0], [400_000], [700])


def test_documents(spark):
    docs = spark.createDataFrame(sample(), SCHEMA).repartition(3)
    out = collapse_runs(docs).collect()
    assert len(out) == len(sample())
    texts = {i: words(text) for i, text, *_ in sample()}
    for row in out:
        text = texts[row["doc_id"]]
        runs = [tuple(r) for r in row["runs"]]
        if len(text) < 1000:
            assert runs == plain_runs(text)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row["n_words"] == len(text)
        assert row["kept_text"] == " ".join(w for i, w in enumerate(text) if i not in dropped)
    assert any(row["runs"] for row in out)
    assert collapse_runs(docs.where("false")).count() == 0
