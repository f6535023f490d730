"""Scan texts for secrets, reading each distinct text once per version of the rules.

Every version of every file is addressed by the SHA-256 of its content (its blob).  A
ledger holds one row for each blob and rule version that has been scanned, with the
places found.  A run scans only blobs that the ledger lacks for the current rules, adds them, and
joins the findings back to every path and version that has that content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, the group whose length counts, and its least length.

    ``hints``: a text without any of these lower-case words cannot match.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hints: tuple[str, ...] = ()


RULES = (
    Rule(
        "assign",
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def rule_version(rules: Sequence[Rule]) -> str:
    return hashlib.sha256(repr(tuple(rules)).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: Sequence[Rule] = RULES) -> list[dict]:
    """Places of secrets by start, then in the order of the rules; positions are code points, ends exclusive."""
    low, found = text.lower(), []
    for order, rule in enumerate(rules):
        if not rule.hints or any(h in low for h in rule.hints):
            for m in re.finditer(rule.pattern, text):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found.append((m.start(), order, m.end()))
    return [{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(found)]


def _ledger(docs: DataFrame, folder: str, version: str) -> DataFrame:
    schema = f"blob string, rules string, spans array<{SPAN}>"
    spark = docs.sparkSession
    try:
        ledger = spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = spark.createDataFrame([], schema)
    return ledger.where(F.col("rules") == version).drop("rules")


def scan_secrets(docs: DataFrame, ledger: str, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``blob`` and ``spans`` to each row; ``ledger`` is a folder kept from run to run.

    A NULL text is an empty text, without secrets.  Rows may repeat; each gets the findings of
    its content.  Existing columns named blob or spans are replaced.  A run that stops half-way
    leaves the ledger as it was.  Runs that overlap may scan a text twice; readers take one entry.
    """
    version = rule_version(rules)
    docs = docs.drop("blob", "spans").withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    docs = docs.withColumn("blob", F.sha2("__text", 256))
    blobs = docs.groupBy("blob").agg(F.first("__text").alias("text"))
    unseen = blobs.join(_ledger(docs, ledger, version), "blob", "left_anti")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([find_secrets(t.as_py(), rules) for t in batch["text"]], _SPAN)
            yield pa.RecordBatch.from_arrays([batch["blob"], pa.array([version] * batch.num_rows, pa.string()), spans], ["blob", "rules", "spans"])

    unseen.mapInArrow(scan, f"blob string, rules string, spans array<{SPAN}>").write.mode("append").parquet(ledger)
    found = _ledger(docs, ledger, version).where(F.size("spans") > 0).dropDuplicates(["blob"])
    return docs.drop("__text").join(found, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")))
