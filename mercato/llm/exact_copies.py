"""Exact duplicates of texts, with very frequent texts settled before the shuffle.

Texts are compared by a SHA-256 digest after white space is removed.  The Misra-Gries
counters behind ``DataFrame.freqItems`` name every digest that holds more than a given
share of the rows (and at most 1 / share digests).  Those few groups are counted exactly,
and their winners are broadcast, so that their rows are settled where they lie.  The
other digests, each with a small share of the rows, are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: str) -> Column:
    """SHA-256 of a text without white space; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, ""), 256)


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: the row count and the row that stays, the longest text and then the smallest id."""
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("id")))
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_share: float = 0.001) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    NULL texts are empty texts, and all empty texts are copies of each other.  A NULL id
    counts as the smallest.  Rows that repeat both id and text are one document: all of them
    are kept or none.  An empty table gives an empty result.  Other columns are not read.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
            text_digest(text_col).alias("digest"),
        ),
        "text-digests",
    )
    frequent = rows.freqItems(["digest"], frequent_share).select(F.explode("digest_freqItems").alias("digest"))
    # At most 1 / frequent_share digests, whatever the input.
    winners = stored(_winners(rows.join(F.broadcast(frequent), "digest", "left_semi")), "frequent-texts")
    rare = rows.join(F.broadcast(winners), "digest", "left_anti")
    settled = rows.join(F.broadcast(winners), "digest").unionByName(rare.join(_winners(rare), "digest"))
    keep = F.col("best.id")
    return settled.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    drop = exact_copies(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__digest"))
    gone = docs[id_col].eqNullSafe(F.col("__id")) & (text_digest(text_col) == F.col("__digest"))
    return docs.join(drop, gone, "left_anti")
