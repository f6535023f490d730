"""SentencePiece tokens: the same ids and texts as its own library gives."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mercato.llm.queries import token_ids_and_round_trip
from mercato.llm.sentence_pieces import PieceCodec, decode_pieces, default_model, encode_pieces

from .corpus import SCHEMA, sample

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def test_random_texts_match_the_library(library):
    codec, rng = PieceCodec(default_model()), random.Random(3)
    parts = [" ", " " * 5, "a", "e", "th", "ing ", "the", "\n", "\t", "\x00", "é", "漢", "🎉", "▁", "0", "=", "-.", "<s>", "<0x41>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("text", [" " * 300_003 + "word", "ab" * 100_000, "\n" * 99_999, "x" + "=" * 100_001])
def test_very_long_units(library, text):
    assert PieceCodec(default_model()).encode(text).tolist() == library.encode(text)


def test_columns(spark, library):
    docs = spark.createDataFrame(sample(), SCHEMA).repartition(3)
    ids = docs.withColumn("ids", encode_pieces(F.col("text"), default_model()))
    out = ids.withColumn("back", decode_pieces(F.col("ids"), default_model())).collect()
    assert len(out) == len(sample())
    for row in out:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["back"] == library.decode(row["ids"])
    assert ids.where("false").count() == 0


def test_query_digests(spark, library, scratch_dir):
    import hashlib

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    spark.createDataFrame(sample(), SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    texts = {i: text or "" for i, text, *_ in sample()}
    out = token_ids_and_round_trip(spark, scratch_dir).collect()
    assert len(out) == len(texts)
    for row in out:
        ids = library.encode(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == digest(",".join(map(str, ids)))
        assert row["decoded_sha256"] == digest(library.decode(ids))
