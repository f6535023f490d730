"""Each corpus job applied to a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.exact_copies import exact_copies
from mercato.llm.mixing import mix_sources
from mercato.llm.near_copies import near_copies
from mercato.llm.packing import default_tokenizer, pack_documents
from mercato.llm.passages import remove_repeats
from mercato.llm.quality import base_failed, judge, safe_cutoffs, with_counts
from mercato.llm.secrets import scan_secrets
from mercato.llm.sentence_pieces import default_model, encode_and_decode
from mercato.llm.sharding import stratified_shards
from mercato.llm.site_lines import drop_site_lines, html_lines, url_host
from mercato.llm.suffixes import repeated_passages
from mercato.llm.tables import stored
from mercato.session import ensure_checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    return exact_copies(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in an order that follows the sources' target weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    return mix_sources(docs, size=F.col("size"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, one of eight that share the mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return stratified_shards(docs, 8, "source", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a new ledger."""
    ledger = f"{ensure_checkpoint_dir(spark).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"
    found = scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"), ledger)
    places = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places, 256).alias("base_sha256"), places.alias("spans")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and verdict, with cutoffs from the labelled documents."""
    counted = stored(with_counts(_table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text"), "quality-counts")
    cutoffs = safe_cutoffs(counted, _table(spark, folder, "labels"), "doc_id", "lang")
    judged = judge(counted, cutoffs, "lang").withColumn("base_failed", base_failed())
    counts = [F.col("__counts")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "lang")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1,024 tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: 85 % of three-word shingles in common."""
    return near_copies(_table(spark, folder, "documents"), words=3, percent=85)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 35-word passages that also occur elsewhere."""
    kept = remove_repeats(_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 words or more that occur elsewhere, and where they are."""
    return repeated_passages(_table(spark, folder, "documents"), window=50)


def site_boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page without the lines that its site repeats."""
    pages = _table(spark, folder, "pages").select("page_id", url_host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines"))
    return drop_site_lines(pages).drop("lines")


def token_ids_and_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece tokens, and the text that they decode to, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), default_model()).alias("done"))
    return docs.select(
        "doc_id",
        F.size("done.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("done.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("done.text", 256).alias("decoded_sha256"),
    )
