"""Turn raw documents into packed training sequences.

Five stages, each a function of (spark, docs, folder) over all documents that the one before
kept: quality rules, exact copies, near copies, mixing of sources, and packing.  Between stages the
documents are written as Parquet and read back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.exact_copies import without_copies
from mercato.llm.mixing import in_mixed_order
from mercato.llm.near_copies import without_near_copies
from mercato.llm.packing import default_tokenizer, pack_documents
from mercato.llm.quality import without_poor_texts
from mercato.llm.tables import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a cutoff proven on labelled documents."""
    return without_poor_texts(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_copies(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that follows the sources' target weights."""
    return in_mixed_order(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents, in that order, into sequences of 1,024 tokens.

    Spark deals files to tasks by size, so the order in which the documents were written is restored first.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    written = [F.length(part), part, F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return pack_documents(docs.orderBy(*written), default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_mixture", source_mixture),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
