"""Aggregate idioms shared by the reports and checks."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def int_avg(c: Column) -> Column:
    """Truncating mean: integer sum divided by count, rounded toward zero.

    Integer averages in the source system truncate (scores 4 and 5 average 4); the
    exploratory queries keep that behaviour.  NULL when there is nothing to average.
    """
    return F.try_divide(F.sum(c), F.count(c)).cast("long")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when either side is NULL or the base is 0."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` as double, NULL for an empty base."""
    return ratio(num * F.lit(100.0), den)


def share_of_total(c: Column, places: int | None = 2) -> Column:
    """Percentage of ``c`` in the sum of ``c`` over all rows of the (small) result.

    Meant for aggregated results with a handful of rows, where a global window is
    cheap; the window moves every row into one partition.
    """
    value = pct(c, F.sum(c).over(Window.partitionBy()))
    return F.round(value, places) if places is not None else value


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when the base is 0 or NULL (dashboard convention)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def blank_add(a: Column, b: Column) -> Column:
    """Addition where NULL counts as 0 unless both sides are NULL (dashboard blanks)."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
