"""The calendar dimension: one row per day with retail and Brazilian holiday flags.

Built with ``explode(sequence(start, end))`` (a few thousand rows at most), so the
whole table is a handful of column expressions with no joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import CALENDAR_END, CALENDAR_START, yyyymmdd

# Fixed-date Brazilian holidays: (month, day, name).
FIXED_HOLIDAYS = [
    (1, 1, "New Year"),
    (4, 21, "Tiradentes"),
    (5, 1, "Work Day"),
    (9, 7, "Independence Day"),
    (10, 12, "Children’s Day"),
    (11, 2, "Finados"),
    (11, 15, "Proclamation Day"),
    (12, 25, "Christmas"),
]

# Movable holidays, counted back in days from April 1 of the year (the source
# system's stand-in for Easter): (days back, name).
MOVABLE_HOLIDAYS = [
    (46, "Carnaval Monday"),
    (47, "Carnaval Tuesday"),
]
GOOD_FRIDAY_DAYS_BEFORE_APRIL_1 = 2


def _on(d: Column, month: int, day: int) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day)


def holiday_name(d: Column) -> Column:
    """Name of the Brazilian holiday on ``d``, or NULL; first match wins."""
    april_first = F.make_date(F.year(d), F.lit(4), F.lit(1))
    rules: list[tuple[Column, str]] = [(_on(d, *FIXED_HOLIDAYS[0][:2]), FIXED_HOLIDAYS[0][2])]
    for back, name in MOVABLE_HOLIDAYS:
        rules.append(((F.month(d) == 2) & (F.dayofmonth(d) == F.dayofmonth(F.date_sub(april_first, back))), name))
    rules.append((d == F.date_sub(april_first, GOOD_FRIDAY_DAYS_BEFORE_APRIL_1), "Good Friday"))
    for month, day, name in FIXED_HOLIDAYS[1:]:
        rules.append((_on(d, month, day), name))
    chain = None
    for cond, name in rules:
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    return chain


def black_friday(d: Column) -> Column:
    """Fourth Friday of November, counted as first Friday + 3 weeks."""
    nov1 = F.make_date(F.year(d), F.lit(11), F.lit(1))
    first_friday = F.date_add(nov1, ((F.lit(6) - F.dayofweek(nov1) + 7) % 7).cast("int"))
    return d == F.date_add(first_friday, 21)


def mothers_day(d: Column) -> Column:
    """Mother's Day as the source calendar computes it (weekday of May 1, Sunday = 1)."""
    may1 = F.make_date(F.year(d), F.lit(5), F.lit(1))
    w = F.dayofweek(may1)
    offset = F.when(w == 1, F.lit(7)).otherwise((F.lit(14) - w) % 7 + 7)
    return d == F.date_add(may1, offset.cast("int"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar from ``start`` to ``end`` inclusive, with 27 attributes per day."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    q = F.quarter(d)
    week = F.weekofyear(d)
    dayname = F.date_format(d, "EEEE")
    weekend = dayname.isin("Saturday", "Sunday")
    month = F.month(d)
    hname = holiday_name(d)
    return days.select(
        yyyymmdd(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.date_format(d, "yyyy").alias("year_text"),
        q.alias("quarter_number"),
        F.concat(F.lit("Q"), q.cast("string")).alias("quarter"),
        month.alias("month_number"),
        F.date_format(d, "MM").alias("month_text"),
        F.date_format(d, "MMMM").alias("month_name_full"),
        F.date_format(d, "MMM").alias("month_name_short"),
        week.alias("week_number_iso"),
        F.concat(F.lit("W"), F.lpad(week.cast("string"), 2, "0")).alias("week_text"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        dayname.alias("day_name_full"),
        F.substring(dayname, 1, 3).alias("day_name_short"),
        weekend.alias("is_weekend"),
        (~weekend).alias("is_weekday"),
        hname.isNotNull().alias("is_brazilian_holiday"),
        hname.alias("holiday_name"),
        black_friday(d).alias("is_black_friday"),
        mothers_day(d).alias("is_mothers_day"),
        _on(d, 6, 12).alias("is_valentines_day"),
        _on(d, 10, 12).alias("is_childrens_day"),
        _on(d, 3, 15).alias("is_consumers_day"),
        F.when(month >= 7, F.year(d) + 1).otherwise(F.year(d)).alias("fiscal_year"),
        F.when(month.between(7, 9), "FQ1")
        .when(month.between(10, 12), "FQ2")
        .when(month.between(1, 3), "FQ3")
        .otherwise("FQ4")
        .alias("fiscal_quarter"),
    )
