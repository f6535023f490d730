"""Compare a Spark result with the reference SQL run on DuckDB over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

from mercato.sources.raw import RAW_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and False:
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(records):
    out = []
    for r in records:
        out.append(tuple(_norm(v) for v in r))
    return out


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, "", ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, "", float(v)))
        else:
            out.append((2, type(v).__name__ if not isinstance(v, datetime.date) else "date", str(v)[:10] if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime) else str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] and str(a)[10:].strip(" 0:") == str(b)[10:].strip(" 0:")
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree as multisets)."""
    cols = spark_df.columns
    got = _rows([tuple(r) for r in spark_df.collect()])
    ref_df = con.execute(sql).fetchdf()
    problems = []
    if list(ref_df.columns) != cols:
        problems.append(f"columns differ: spark={cols} sql={list(ref_df.columns)}")
        ref_df = ref_df[[c for c in cols if c in ref_df.columns]]
    ref = _rows(ref_df.astype(object).itertuples(index=False, name=None))
    if len(got) != len(ref):
        problems.append(f"row counts differ: spark={len(got)} sql={len(ref)}")
    got_s, ref_s = sorted(got, key=_sort_key), sorted(ref, key=_sort_key)
    for g, r in zip(got_s, ref_s):
        if len(g) != len(r) or not all(_close(a, b) for a, b in zip(g, r)):
            problems.append(f"row differs: spark={g} sql={r}")
            if len(problems) >= max_report:
                break
    return problems
