"""Exact copies, near copies and repeated passages against plain versions."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from mercato.llm.exact_copies import exact_copies, without_copies
from mercato.llm.near_copies import near_copies, without_near_copies
from mercato.llm.passages import remove_repeats
from mercato.llm.suffixes import repeated_passages
from mercato.llm.tables import stored

from .corpus import SCHEMA, sample, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs):
    groups = defaultdict(list)
    for i, text, *_ in sample():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, i in g
    }
    assert {r[0]: tuple(r[1:]) for r in exact_copies(docs).collect()} == expected
    # With a high share nothing counts as frequent, with a low one everything does.
    assert {r[0]: tuple(r[1:]) for r in exact_copies(docs, frequent_share=0.9).collect()} == expected
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, e in expected.items() if e[2]}


def near_groups(texts, size, percent):
    """Number of shingles, least linked id and whether it stays, for each id, from all pairs of texts."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        w = words((text or "").translate(lower))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    links = []
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            links.append((a, b))
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_copies(docs):
    result = {r[0]: tuple(r[1:]) for r in near_copies(docs, words=3, percent=85).collect()}
    assert result == near_groups({i: text for i, text, *_ in sample()}, 3, 85)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_many_variants_of_one_text(spark, size, percent):
    """Edits to a shared text, some of them inherited from another variant, so that many pairs lie close to the limit."""
    rng = random.Random(size)
    variants = [[f"w{i}" for i in range(150)]]
    for i in range(300):
        text = list(variants[0] if i % 3 else rng.choice(variants))
        for _ in range(rng.randint(1, 6)):
            at = rng.randrange(len(text))
            text[at : at + rng.randint(0, 2)] = [f"v{rng.randrange(10**6)}" for _ in range(rng.randint(0, 2))]
        variants.append(text)
    texts = {i: " ".join(w) for i, w in enumerate(variants[1:])}
    found = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=size, percent=percent)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == near_groups(texts, size, percent)


def test_variants_are_described_around_few_central_texts(spark, monkeypatch):
    """A text with many variants has several central ones; nodes near all of them are compared around one."""
    rows = {}

    def counted(df, label):
        out = stored(df, label)
        rows[label] = out.count()
        return out

    monkeypatch.setattr("mercato.llm.near_copies.stored", counted)
    rng = random.Random(7)
    texts = {}
    for i in range(400):
        text = [f"w{k}" for k in range(150)]
        for _ in range(rng.randint(1, 7)):
            text[rng.randrange(150)] = f"v{rng.randrange(10**6)}"
        texts[i] = " ".join(text)
    found = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=5, percent=80)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == near_groups(texts, 5, 80)
    assert 0 < rows["differences"] < 1.5 * len(texts)


def test_chains_of_near_copies_hold_together(spark):
    """Neighbours share enough shingles, texts further apart don't, and a second chain shares less with the first."""
    long = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(long[4 * i : 4 * i + 200])) for i in range(80)]
    other = [w if i % 14 else f"v{i}" for i, w in enumerate(long)]
    rows += [(100 + i, " ".join(other[4 * i : 4 * i + 200])) for i in range(80)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i // 100 * 100 for i, _ in rows}


@pytest.mark.parametrize("window", [10, 35])
def test_remove_repeats(docs, window):
    texts = {i: words(text) for i, text, *_ in sample()}
    seen = Counter(tuple(w[k : k + window]) for w in texts.values() for k in range(len(w) - window + 1))
    expected = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(docs, window=window).collect()} == expected


def test_repeated_passages(docs):
    texts = {i: words(text) for i, text, *_ in sample()}
    seen = Counter(tuple(w[k : k + 50]) for w in texts.values() for k in range(len(w) - 49))
    expected = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - 49) if seen[tuple(w[k : k + 50])] > 1 for j in range(50)}
        if gone:
            expected[i] = len(gone)
    found = {r["doc_id"]: r["n_words"] for r in repeated_passages(docs).collect()}
    assert found == expected


def test_passages_with_a_widely_shared_end(spark):
    """Copies are found although many other texts share their last words and are sorted between them."""
    rng = random.Random(3)
    make = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for _ in range(12):
        passage = make(52)
        rows += [passage + make(60) for _ in range(2)] + [make(40) + passage[-20:] + make(60) for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["n_words"] for r in repeated_passages(docs).collect()}
    assert found == {i: 52 for i in range(len(rows)) if i % 152 < 2}


def test_empty_tables(empty):
    for job in (exact_copies, near_copies, remove_repeats, repeated_passages, without_copies, without_near_copies):
        assert job(empty).count() == 0


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (1, "other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r["keep_id"] is None and r["group_size"] == 4 for r in exact_copies(docs).collect() if r["group_size"] > 1)
    assert near_copies(docs).count() == 5
    assert remove_repeats(docs, window=3).agg({"n_removed": "sum"}).first()[0] == 24
