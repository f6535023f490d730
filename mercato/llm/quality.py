"""Quality rules whose cutoffs come with a bound on falsely rejected good documents.

Each rule rejects a document whose score lies above a cutoff.  Cutoffs are chosen per
stratum (by default the language) on labelled documents: starting from the most lenient,
a cutoff is accepted while an exact binomial test shows that it rejects less than the
allowed share of good documents, and the strictest accepted one is used.  The tests of one
rule form a fixed sequence, and the error is divided by the number of strata and rules
(Bonferroni), so all bounds hold together with the stated confidence.

A stratum with too few labels for a quarter of the allowed share tests all rules as one
sequence instead: rule after rule, each candidate is judged by what it and the cutoffs accepted before
reject together, against the whole share.  With four strata about 220 good labels then suffice
instead of 1,150, but the first candidate that fails ends the sequence for the later rules too.  The number
of labels alone decides between the two, so the bounds hold either way.  A stratum with fewer
labels still can prove nothing and keeps the fixed limits only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import stored
from mercato.llm.words import Words, hash_bytes, mix, pieces

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _count(name: str) -> Column:
    return F.col("__counts")[name]


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(_count(part), _count(whole)), F.lit(0.0))


#: Name: score of a document, most lenient cutoff, and step from one candidate cutoff to the next stricter one.
#: Rules whose strictest cutoff spares most good texts come first, so that a joint sequence gets past them.
RULES = {
    "symbols": (lambda: _ratio("n_symbols", "word_chars"), 0.5, 0.01),
    "word_length": (lambda: _ratio("word_chars", "n_words"), 25.0, 0.25),
    "repeated_lines": (lambda: _ratio("n_dup_lines", "n_lines"), 1.0, 0.02),
    "repeated_words": (lambda: _ratio("n_repeat_words", "n_words"), 0.5, 0.01),
}
STEPS = 50
_JOINT = "all"


def _twice(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more within their document, and which repeat an earlier one."""
    key = mix(value + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(key)
    often = np.isin(key, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])) if len(key) else np.zeros(0, bool)
    at = np.flatnonzero(often)
    at = at[np.argsort(key[at], kind="stable")]
    later = np.zeros(len(key), bool)
    later[at[1:][key[at][1:] == key[at][:-1]]] = True
    return often, later


def _per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[cuts])


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each text; NULL counts as empty."""
    words = Words(texts)
    raw, cuts = words.raw, words.cuts
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[words.start] = 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # Lines end at a line feed or with the text; only those with a word count.
    ends = np.unique(np.concatenate((np.flatnonzero(raw == 10), cuts[1:])))
    starts = np.concatenate(([0], ends[:-1] + (raw[np.minimum(ends[:-1], len(raw) - 1)] == 10) if len(raw) else ends[:-1]))
    starts = np.minimum(starts, ends)
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    line_doc = np.searchsorted(cuts, starts, "right") - 1
    _, later = _twice(line_doc, hash_bytes(raw, starts, ends))
    n = len(cuts) - 1
    at, value = words.runs(3)
    often, _ = _twice(np.searchsorted(words.first, at, "right") - 1, value)
    cover = np.zeros(len(words.start), bool)
    for i in range(3):
        cover[at[often] + i] = True
    return {
        "n_words": words.count,
        "word_chars": _per_text(inside & ((raw & 0xC0) != 0x80), cuts),
        "n_symbols": _per_text(_SYMBOL[raw], cuts),
        "n_lines": np.bincount(line_doc, minlength=n),
        "n_dup_lines": np.bincount(line_doc[later], minlength=n),
        "n_repeat_words": _per_text(cover, words.first),
    }


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of each text as one column, ``__counts``."""

    @F.arrow_udf(f"struct<{','.join(f'{c}:long' for c in COUNTS)}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [text_counts(p["text"]) for p in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in COUNTS], list(COUNTS))

    return docs.withColumn("__counts", measure(F.col(text_col)))


def base_failed() -> Column:
    """The fixed limits: fewer than 50 words, or over half of them in repeated three-word runs."""
    return (_count("n_words") < 50) | (100 * _count("n_repeat_words") > 50 * _count("n_words"))


def binomial_tail(k: np.ndarray, n: int, p: float) -> np.ndarray:
    """P(X <= k) for X ~ Binomial(n, p), exactly."""
    i = np.arange(int(k.max()) + 1)
    log = np.array([math.lgamma(n + 1) - math.lgamma(x + 1) - math.lgamma(n - x + 1) for x in i]) + i * math.log(p) + (n - i) * math.log1p(-p)
    return np.minimum(np.cumsum(np.exp(log)), 1.0)[k]


def safe_cutoffs(counted: DataFrame, labels: DataFrame, id_col: str, stratum_col: str, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum with a proven cutoff: ``__stratum`` and a map of rule to cutoff.

    ``allowed`` is the share of good documents that all rules of a stratum together may reject,
    ``error`` the chance that any of the bounds is wrong.
    """
    good = labels.where(F.col("quality") == 1).select(F.col(id_col).alias("__id")).distinct()
    held = counted.where(~base_failed()).join(good, F.col(id_col) == F.col("__id"), "left_semi")
    # For each rule the number of candidate cutoffs, from the lenient end, that keep the document.
    keeps = {
        name: F.greatest(F.lit(0), F.least(F.lit(STEPS), F.floor((F.lit(top) - score()) / step + 1e-9) + 1)).cast("int")
        for name, (score, top, step) in RULES.items()
    }
    # The same for the joint sequence, which a document leaves at the first rule that rejects it.
    joint = F.coalesce(*[F.when(n < STEPS, n + i * STEPS) for i, n in enumerate(keeps.values())], F.lit(len(RULES) * STEPS))
    pairs = [x for name, n in (keeps | {_JOINT: joint}).items() for x in (F.lit(name), n)]
    held = held.select(F.col(stratum_col).alias("__stratum"), F.explode(F.create_map(*pairs)).alias("rule", "keeps"))
    table = held.groupBy("__stratum", "rule", "keeps").count()
    strata = max(1, table.select("__stratum").distinct().count())
    share, level = allowed / len(RULES), error / (strata * len(RULES))

    def accepted(rows: pd.DataFrame, steps: int, share: float, level: float) -> int:
        """How many candidates, from the lenient end, provably reject less than ``share``."""
        kept = np.bincount(rows["keeps"], weights=rows["count"], minlength=steps + 1).astype(int)
        rejected = np.cumsum(kept)[:steps]  # by candidate: documents that fewer candidates keep
        return int(np.argmin(np.append(binomial_tail(rejected, int(rows["count"].sum()), share) <= level, False)))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        name, each = rows["rule"].iloc[0], (1 - share) ** int(rows["count"].sum()) <= level
        if name != _JOINT:
            passed = {name: accepted(rows, STEPS, share, level)}
        else:
            total = 0 if each else accepted(rows, len(RULES) * STEPS, allowed, error / strata)
            passed = {rule: min(STEPS, total - i * STEPS) for i, rule in enumerate(RULES)}
        cutoffs = [(rule, RULES[rule][1] - RULES[rule][2] * (n - 1)) for rule, n in passed.items() if n > 0]
        out = pd.DataFrame(cutoffs, columns=["rule", "cutoff"])
        out.insert(0, "__stratum", pd.Series([rows["__stratum"].iloc[0]] * len(out), dtype=rows["__stratum"].dtype))
        return out

    kind = counted.schema[stratum_col].dataType.simpleString()
    cutoffs = table.groupBy("__stratum", "rule").applyInPandas(choose, f"__stratum {kind}, rule string, cutoff double")
    return cutoffs.groupBy("__stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("__cutoffs"))


def judge(counted: DataFrame, cutoffs: DataFrame, stratum_col: str, verdict: str = "kept") -> DataFrame:
    """Add the verdict.  ``cutoffs`` has one row per stratum with some two hundred labels or more, so it is broadcast."""
    fine = ~base_failed()
    for name, (score, _, _) in RULES.items():
        fine = fine & F.coalesce(score() <= F.col("__cutoffs")[name], F.lit(True))
    joined = counted.join(F.broadcast(cutoffs), F.col(stratum_col).eqNullSafe(F.col("__stratum")), "left")
    return joined.withColumn(verdict, fine).drop("__stratum", "__cutoffs")


def without_poor_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """The documents that pass the fixed limits and the proven cutoffs, with all their columns.

    A NULL or empty text fails.  NULL is a stratum of its own.
    """
    counted = stored(with_counts(docs.select(id_col, stratum_col, text_col), text_col).drop(text_col), "quality-counts")
    cutoffs = stored(safe_cutoffs(counted, labels, id_col, stratum_col), "quality-cutoffs")
    return judge(with_counts(docs, text_col), cutoffs, stratum_col, "__kept").where("__kept").select(*docs.columns)
