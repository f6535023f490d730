"""Mixing, sharding and packing: exact laws on small made-up documents."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercato.llm.mixing import block_slots, in_mixed_order, mix_sources, period
from mercato.llm.packing import Encoder, choose_cuts, default_tokenizer, pack_documents
from mercato.llm.sharding import stratified_shards

from .corpus import SCHEMA, sample


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample(), SCHEMA).repartition(3)


def test_schedule_stays_within_one_block():
    shares = [500, 333, 100, 60, 7]
    order = sorted((slot, s) for s, slots in enumerate(period(shares)) for slot in slots)
    assert [slot for slot, _ in order] == list(range(sum(shares)))
    done = [0] * len(shares)
    for slot, s in order:
        done[s] += 1
        assert all(abs(d - n * (slot + 1) / sum(shares)) < 1 for d, n in zip(done, shares))


def test_small_weights_hold_over_a_long_order():
    weights = [0.7, 0.2992, 0.0006, 0.0002]
    slots = block_slots([100_000, 40_000, 900, 900], weights)
    assert sorted(x for own in slots for x in own) == list(range(141_800))
    for own, w in zip(slots, weights):
        before = np.searchsorted(own, np.arange(1, 100_001))
        assert np.abs(before - w * np.arange(1, 100_001)).max() < 1


def test_mixture(spark, docs):
    rows = [(i, "big" if i % 10 else "small", 1) for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mix_sources(table, {"big": 3, "small": 1}, size=table["n"], block_size=10).orderBy("mix_slot", "mix_offset").collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(5000))
    small = np.cumsum([r["source"] == "small" for r in mixed])
    both = int(np.argmax(small == 500)) + 1  # until the small source is used up
    assert np.abs(small[:both] - np.arange(1, both + 1) / 4).max() < 10
    again = in_mixed_order(docs)
    assert again.columns == docs.columns and sorted(map(str, again.collect())) == sorted(map(str, docs.collect()))
    assert mix_sources(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        mix_sources(spark.range(1001).selectExpr("id doc_id", "id source", "'' text"))


def test_shards_share_the_mixture(spark, docs):
    rows = [(i, "abcdefgh"[min(7, i % 23)]) for i in range(4001)] + [(None, None)] * 3
    out = stratified_shards(spark.createDataFrame(rows, "doc_id long, source string"), 8, "source", "doc_id").collect()
    sizes = Counter(r["shard"] for r in out)
    assert len(out) == 4004 and sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(n))
    by = Counter((r["source"], r["shard"]) for r in out)
    for source, total in Counter(r["source"] for r in out).items():
        assert all(abs(by[source, shard] - total / 8) <= 2 for shard in range(8))
    few = stratified_shards(docs.select("doc_id", "source").limit(3), 8, "source", "doc_id").collect()
    assert [r["slot"] for r in few] == [0, 0, 0] and len({r["shard"] for r in few}) == 3
    assert stratified_shards(docs.where("false"), 8, "source", "doc_id").count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(0)
    for _ in range(20):
        places = np.unique(np.concatenate((np.arange(7, 90, 7), rng.integers(1, 90, 12), [90])))
        penalty = rng.integers(0, 9, len(places))
        best = {0: 0}
        for p, c in zip(places.tolist(), penalty.tolist()):
            best[p] = min(v + 20 + c for q, v in best.items() if p - q <= 20 and q < p)
        cuts, cost = choose_cuts(places, penalty, 20), dict(zip(places.tolist(), penalty.tolist()))
        assert cuts[-1] == 90 and max(np.diff([0, *cuts])) <= 20
        assert sum(20 + cost[c] for c in cuts) == best[90]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
@pytest.mark.parametrize("space", [" ", "\t", "\n", "\u00a0 "])
def test_long_white_space(space):
    tokenizer, encoder = Tokenizer.from_file(default_tokenizer()), Encoder(default_tokenizer())
    run = space * (3_000_000 // len(space))
    for text in (run, f"some words{run}and more  words\n", f"{run}x{run}"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    out = pack_documents(docs, default_tokenizer()).collect()
    for i, text, *_ in sample():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in out if r["doc_id"] == i), key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in pieces) == np.array(ids, "<u4").tobytes()
        assert all(r["doc_tokens"] == len(ids) and r["length"] == len(r["ids"]) // 4 for r in pieces)
    for sequence in {r["sequence_id"] for r in out}:
        at = 0
        for r in sorted((r for r in out if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024
    assert pack_documents(docs.where("false"), default_tokenizer()).count() == 0
