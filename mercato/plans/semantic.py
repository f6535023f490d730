"""Dashboard measures by name, for any grouping of the star's slicers.

``measures(star, ["total_orders", "aov"], by=["year", "month_number", "customer_state"])``
returns one row per group with one column per measure, computed as one plan.

Each base measure aggregates one frame, a fact joined to the dimensions that can
slice it.  Slicers reach facts one way, along the star's keys: the calendar month
reaches orders by purchase date, lines by shipping-limit date and payments by
payment date; the product category and seller state reach lines; the customer state
reaches orders and payments; order status reaches orders; payment type reaches
payments.  Measures on "orders in scope" (order revenue, order payments) carry the
selected orders' ids to their lines or payments; order revenue is also sliced by
the line's category and seller state.  A slicer that cannot reach a
measure's frame leaves that measure unsliced along it, so its value repeats across
that slicer's values.  Derived measures (ratios, blank-aware sums) are computed
after the per-frame results are joined on the shared slicers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.aggs import blank_add, ratio
from mercato.plans.common import CANCELED, DELIVERED, month_of
from mercato.plans.star import Star

SLICERS = ("year", "month_number", "category", "customer_state", "seller_state", "order_status", "payment_type")


def _guarded(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _frames(star: Star) -> dict[str, DataFrame]:
    cust = star.dim_customer.select("customer_key", "customer_unique_id", "customer_state")
    orders = star.fact_orders.join(cust, "customer_key", "left").select(
        "order_id", "customer_unique_id", "customer_state", "order_status", "delivery_days",
        "delivered_customer_date_key", "estimated_delivery_date_key", *month_of("purchase_date_key"),
    )
    paid = star.fact_payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    lines = (
        star.fact_order_items.join(star.dim_product.select("product_key", F.col("product_category_name_en").alias("category")), "product_key", "left")
        .join(star.dim_seller.select("seller_key", "seller_state"), "seller_key", "left")
        .select("order_id", "seller_key", "price", "freight_value", "category", "seller_state", *month_of("shipping_limit_date_key"))
    )
    # Lines of the orders in scope: order slicers come from the order (purchase month,
    # customer state, status), line slicers (category, seller state) from the line.
    order_lines = lines.drop("year", "month_number").join(
        orders.select("order_id", "year", "month_number", "customer_state", "order_status"), "order_id"
    )
    payments = star.fact_payments.join(cust, "customer_key", "left").select(
        "order_id", "payment_value", "payment_type", "customer_state", *month_of("payment_date_key")
    )
    return {
        "orders": orders,
        "order_lines": order_lines,
        "order_payments": orders.join(paid, "order_id"),
        "lines": lines,
        "payments": payments,
        "customers": cust,
        "sellers": star.dim_seller.select("seller_id", "seller_state"),
        "products": star.dim_product.select(
            F.col("product_category_name_en").alias("category"), "product_weight_g", "product_length_cm", "product_width_cm", "product_height_cm"
        ),
    }


@dataclass(frozen=True)
class Base:
    frame: str
    agg: Column
    ignores: tuple[str, ...] = ()


def _bases() -> dict[str, Base]:
    delivered = F.col("order_status") == DELIVERED
    d, e = F.coalesce(F.col("delivered_customer_date_key"), F.lit(0)), F.coalesce(F.col("estimated_delivery_date_key"), F.lit(0))
    volume = (F.col("product_length_cm").cast("long") * F.col("product_width_cm") * F.col("product_height_cm")).cast("double")
    return {
        "total_orders": Base("orders", F.nullif(F.count_distinct("order_id"), F.lit(0))),
        "_order_price": Base("order_lines", F.sum("price")),
        "_order_freight": Base("order_lines", F.sum("freight_value")),
        "payment_revenue": Base("order_payments", F.sum("_paid").cast("decimal(20,2)")),
        "total_customers": Base("customers", F.nullif(F.count_distinct("customer_unique_id"), F.lit(0))),
        "total_sellers": Base("sellers", F.nullif(F.count_distinct("seller_id"), F.lit(0))),
        "item_revenue": Base("lines", F.sum("price").cast("decimal(20,2)")),
        "freight_total": Base("lines", F.sum("freight_value").cast("decimal(20,2)")),
        "items_sold": Base("lines", F.nullif(F.count(F.lit(1)), F.lit(0))),
        "_line_orders": Base("lines", F.nullif(F.count_distinct("order_id"), F.lit(0))),
        "active_sellers": Base("lines", F.nullif(F.count_distinct(F.struct("seller_key")), F.lit(0))),
        "payments_total": Base("payments", F.sum("payment_value").cast("decimal(20,2)")),
        "avg_product_volume": Base("products", F.avg(volume)),
        "avg_product_weight": Base("products", F.avg(F.col("product_weight_g").cast("double"))),
        "avg_delivery_days": Base("orders", F.avg(F.col("delivery_days").cast("double"))),
        # These two replace any outer status filter with their own status.
        "delivered_orders": Base("orders", F.nullif(F.count_distinct(F.when(delivered, F.col("order_id"))), F.lit(0)), ("order_status",)),
        "canceled_orders": Base(
            "orders", F.nullif(F.count_distinct(F.when(F.col("order_status") == CANCELED, F.col("order_id"))), F.lit(0)), ("order_status",)
        ),
        "late_orders": Base("orders", F.nullif(F.count_if(delivered & (d > e)), F.lit(0))),
        "on_time_orders": Base("orders", F.nullif(F.count_if(delivered & (d <= e)), F.lit(0))),
    }


# Derived measures: name -> (needed base or derived measures, expression builder).
DERIVED = {
    "total_revenue": (("_order_price", "_order_freight"), lambda c: blank_add(c("_order_price"), c("_order_freight")).cast("decimal(21,2)")),
    "aov": (("total_revenue", "total_orders"), lambda c: ratio(c("total_revenue"), c("total_orders"))),
    "item_freight_revenue": (("item_revenue", "freight_total"), lambda c: blank_add(c("item_revenue"), c("freight_total")).cast("decimal(21,2)")),
    "avg_revenue_per_order": (("item_freight_revenue", "_line_orders"), lambda c: ratio(c("item_freight_revenue"), c("_line_orders"))),
    "avg_freight_cost": (("freight_total", "items_sold"), lambda c: ratio(c("freight_total"), c("items_sold"))),
    "avg_item_price": (("item_revenue", "items_sold"), lambda c: ratio(c("item_revenue"), c("items_sold"))),
    "avg_items_per_order": (("items_sold", "_line_orders"), lambda c: ratio(c("items_sold"), c("_line_orders"))),
    "has_items": (("items_sold",), lambda c: F.when(c("items_sold") > 0, 1).otherwise(0)),
    "has_revenue": (("total_revenue",), lambda c: F.when(c("total_revenue") > 0, 1).otherwise(0)),
    "revenue_per_kg": (("item_freight_revenue", "avg_product_weight"), lambda c: ratio(c("item_freight_revenue"), c("avg_product_weight") / 1000.0)),
    "revenue_per_customer": (("payments_total", "total_customers"), lambda c: ratio(c("payments_total"), c("total_customers"))),
    "items_per_placed_order": (("items_sold", "total_orders"), lambda c: _guarded(c("items_sold"), c("total_orders"))),
    "shipping_per_order": (("freight_total", "total_orders"), lambda c: _guarded(c("freight_total"), c("total_orders"))),
    "on_time_rate": (("on_time_orders", "delivered_orders"), lambda c: _guarded(c("on_time_orders"), c("delivered_orders"))),
    "fulfillment_rate": (("delivered_orders", "total_orders"), lambda c: _guarded(c("delivered_orders"), c("total_orders"))),
}
# Shares: measure over the same measure with some grouping and filters removed.
# (numerator, slicers removed from both grouping and filters; None removes the whole grouping
# but keeps the filters).
SHARES = {
    "revenue_contribution": ("total_revenue", None),
    "items_share": ("items_sold", ("category",)),
    "revenue_share": ("item_freight_revenue", ("category",)),
}
ALIASES = {
    "orders_placed": "total_orders",
    "orders_in_scope": "total_orders",
    "customers_in_scope": "total_customers",
    "revenue_by_geography": "total_revenue",
    "shipping_total": "freight_total",
}


# Measures against the previous calendar month; they need year and month_number in ``by``.
SHIFTED = ("revenue_prev_month", "revenue_mom")
# Order revenue kept only for the categories ranked in the top N (dense rank by revenue)
# within each group of the other slicers; needs category in ``by``.
TOP_N = "revenue_top_n"
DEFAULT_TOP_N = 5


def available_measures() -> list[str]:
    return sorted(
        [n for n in _bases() if not n.startswith("_")] + list(DERIVED) + list(ALIASES) + list(SHARES) + list(SHIFTED) + [TOP_N]
    )


def _with_previous_month(star: Star, names: Sequence[str], by: list[str], where: dict) -> DataFrame:
    """Revenue of the previous calendar month (not the previous month present) and growth."""
    if "year" not in by or "month_number" not in by:
        raise ValueError("previous-month measures need year and month_number in `by`")
    plain = [n for n in names if n not in SHIFTED]
    cur = measures(star, [*plain, *(["total_revenue"] if "total_revenue" not in plain else [])], by, where)
    others = [b for b in by if b not in ("year", "month_number")]
    rev = measures(star, ["total_revenue"], by, where).where(F.col("total_revenue").isNotNull())
    ym = F.col("year") * 12 + F.col("month_number") - 1 + 1
    prev = rev.select(
        (F.floor(ym / 12)).cast("int").alias("_k_year"),
        (ym % 12 + 1).cast("int").alias("_k_month_number"),
        *[F.col(k).alias(f"_k_{k}") for k in others],
        F.col("total_revenue").alias("revenue_prev_month"),
    )
    cond = None
    for k in by:
        eq = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = eq if cond is None else cond & eq
    cells = cur.join(prev, cond, "left").drop(*[f"_k_{k}" for k in by])
    cells = cells.withColumn(
        "revenue_mom", ratio(F.coalesce(F.col("total_revenue"), F.lit(0)) - F.col("revenue_prev_month"), F.col("revenue_prev_month"))
    )
    return cells.select(*by, *names)


def _needed(names: Sequence[str], bases: dict[str, Base]) -> list[str]:
    out: list[str] = []

    def visit(name: str) -> None:
        name = ALIASES.get(name, name)
        if name in out:
            return
        if name in DERIVED:
            for dep in DERIVED[name][0]:
                visit(dep)
        elif name not in bases:
            raise KeyError(f"unknown measure {name!r}")
        out.append(name)

    for n in names:
        visit(n)
    return out


def _filtered(df: DataFrame, where: dict, ignores: tuple[str, ...]) -> DataFrame:
    """Apply the slicer filters that reach this frame (a value or a list of values each)."""
    for column, wanted in where.items():
        if column in df.columns and column not in ignores:
            values = list(wanted) if isinstance(wanted, (list, tuple, set, frozenset)) else [wanted]
            cond = F.col(column).isin([v for v in values if v is not None])
            if any(v is None for v in values):
                cond = cond | F.col(column).isNull()
            df = df.where(cond)
    return df


def _with_top_n(star: Star, names: Sequence[str], by: list[str], where: dict, top_n: int) -> DataFrame:
    if "category" not in by:
        raise ValueError("revenue_top_n needs category in `by`")
    plain = [n for n in names if n != TOP_N]
    cells = measures(star, [*plain, *(["total_revenue"] if "total_revenue" not in plain else [])], by, where)
    others = [b for b in by if b != "category"]
    # Categories are a small, fixed set, so ranking them per group is a small window.
    rank = F.dense_rank().over(Window.partitionBy(*others).orderBy(F.desc_nulls_last("total_revenue")))
    cells = cells.withColumn(TOP_N, F.when(F.col("total_revenue").isNotNull() & (rank <= top_n), F.col("total_revenue")))
    return cells.select(*by, *names)


def measures(
    star: Star, names: Sequence[str], by: Sequence[str] = (), where: dict | None = None, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """One row per group of ``by`` (slicers from ``SLICERS``) and one column per measure.

    ``where`` maps slicers to a value or a list of values; each filter applies to
    the frames it can reach, like a dashboard slicer.
    """
    by = list(by)
    where = dict(where or {})
    unknown = [b for b in [*by, *where] if b not in SLICERS]
    if unknown:
        raise ValueError(f"unknown slicers {unknown}; choose from {SLICERS}")
    if TOP_N in names:
        return _with_top_n(star, names, by, where, top_n)
    if any(n in SHIFTED for n in names):
        return _with_previous_month(star, names, by, where)
    shares = [n for n in names if n in SHARES]
    if shares:
        plain = [n for n in names if n not in SHARES]
        extra = [SHARES[n][0] for n in shares if SHARES[n][0] not in plain]
        cells = measures(star, [*plain, *extra], by, where)
        for n in shares:
            base, removed = SHARES[n]
            if removed is None:
                den_by, den_where = [], where
            else:
                den_by = [b for b in by if b not in removed]
                den_where = {k: v for k, v in where.items() if k not in removed}
            den = measures(star, [base], den_by, den_where).withColumnRenamed(base, f"_den_{n}")
            if den_by:
                den = den.select(*[F.col(k).alias(f"_k_{k}") for k in den_by], f"_den_{n}")
                cond = None
                for k in den_by:
                    eq = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
                    cond = eq if cond is None else cond & eq
                cells = cells.join(den, cond, "left").drop(*[f"_k_{k}" for k in den_by])
            else:
                # The ungrouped total is a single value.
                cells = cells.withColumn(f"_den_{n}", F.lit(den.first()[f"_den_{n}"]))
            cells = cells.withColumn(n, ratio(F.col(base), F.col(f"_den_{n}")))
        return cells.select(*by, *names)
    bases = _bases()
    frames = _frames(star)
    needed = _needed(names, bases)
    per_frame: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for n in needed:
        if n in bases:
            per_frame.setdefault((bases[n].frame, bases[n].ignores), []).append(n)
    results = []
    for (frame, ignores), members in per_frame.items():
        df = _filtered(frames[frame], where, ignores)
        keys = [b for b in by if b in df.columns]
        agg = df.groupBy(*keys).agg(*[bases[m].agg.alias(m) for m in members])
        results.append((keys, agg))
    full = [agg.select(*by) for keys, agg in results if len(keys) == len(by)]
    if not full:
        raise ValueError("no requested measure can be sliced by every column of `by`")
    cells = full[0]
    for extra in full[1:]:
        cells = cells.unionByName(extra)
    cells = cells.distinct() if by else cells.limit(1)
    for keys, agg in results:
        if keys:
            renamed = agg.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in agg.columns if c not in keys])
            cond = None
            for k in keys:
                eq = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
                cond = eq if cond is None else cond & eq
            cells = cells.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])
        else:
            # Unsliced along every requested slicer: one row repeated on every group.
            values = agg.first()
            cells = cells.select("*", *[F.lit(values[c]).alias(c) for c in agg.columns])
    for n in needed:
        if n in DERIVED:
            cells = cells.withColumn(n, DERIVED[n][1](F.col))
    out = [*by, *[F.col(ALIASES.get(n, n)).alias(n) for n in names]]
    return cells.select(*out)
