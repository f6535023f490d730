"""Hand-worked cases: small inputs whose expected results were derived by reading the rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import T, customer, item, order, payment, review, write_raw
from mercato import jobs
from mercato.functions.text import normalize_customer_city, normalize_seller_city, repair_geolocation_city
from mercato.plans.calendar import dim_date


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_geolocation_vote_centroid_and_validity(spark, scratch_dir):
    geo = [
        (1000, "-23", "-46", "b", "sp"),
        (1000, "-24", "-47", "a", "RJ"),
        (1000, "95", "-46", "b", "SP"),
        (999, "-23", "-46", "x", "SP"),
        (2000, "-23", "-46", None, "SP"),
        (2000, "-23", "-46", None, "SP"),
        (2000, "-23", "-46", "x", "SP"),
        (3000, "n/a", "-46", "y", "SP"),
        (3000, "-23,5", "-46", "y", "SP"),
        (3000, "NaN", "-46", "y", "SP"),
    ]
    folder = write_raw(spark, scratch_dir, geolocation=geo)
    got = sorted(rows(jobs.silver_geolocation(spark, folder)))
    assert got == [(1000, -23.5, -46.5, "a", "RJ"), (2000, -23.0, -46.0, None, "SP")]


def test_geolocation_city_repairs(spark):
    df = spark.createDataFrame([("guarulhos-sp",), ("* cidade",), ("sao paulo",), ("promissao",)], "c string")
    got = [r[0] for r in df.select(repair_geolocation_city(F.col("c"))).collect()]
    assert got == ["Guarulhos", None, "São paulo", "promisSão"]


def test_seller_city_rules(spark):
    df = spark.createDataFrame([("sao paulo / sp",), ("BELO HORIZONTE",), ("jandira",), (" x",)], "c string")
    got = [r[0] for r in df.select(normalize_seller_city(F.col("c"))).collect()]
    assert got == ["são paulo", "Belo horizonte", "andirá", " x"]


def test_customer_city_rules(spark):
    df = spark.createDataFrame(
        [("embu-guacu",), ("olho d'agua das flores",), ("foo (bar)",), ("campinas",), ("vendas@x.com",), ("quilometro 14",)], "c string"
    )
    got = [r[0] for r in df.select(normalize_customer_city(F.col("c"))).collect()]
    assert got == ["embu", "olho", "foo ", "Campinas", None, "Porto Seguro"]


def test_products_zero_and_null_repairs(spark, scratch_dir):
    folder = write_raw(spark, scratch_dir, products=[("p1", "casa", None, None, None, 0, 0, 5, None)])
    assert rows(jobs.silver_products(spark, folder)) == [("p1", "casa", None, 0, 0, None, None, 5, None)]


def test_customer_address_survivorship(spark, scratch_dir):
    cs = [customer("c1", "u1", 1000), customer("c2", "u1", 2000), customer("c3", "u1", 2000)]
    folder = write_raw(spark, scratch_dir, customers=cs)
    got = sorted(rows(jobs.silver_customers(spark, folder), "customer_id", "customer_zip_code_prefix"))
    assert got == [("c1", 2000), ("c2", 2000), ("c3", 2000)]


def test_order_timeline_clamp_and_null_chain(spark, scratch_dir):
    d = lambda day: T(2017, 1, day)
    os_ = [
        order("o1", "c1", purchase=d(5), approved=d(4), carrier=d(3), delivered=d(2), estimate=d(20)),
        order("o2", "c1", purchase=d(5), approved=None, carrier=d(3), delivered=d(2), estimate=d(20)),
        order("o3", "c1", purchase=T(2017, 1, 5, 9), approved=T(2017, 1, 5, 10, 30), estimate=T(2017, 1, 1)),
    ]
    folder = write_raw(spark, scratch_dir, order_headers=os_, customers=[customer("c1", "u1")])
    got = {r[0]: r[1:] for r in rows(jobs.silver_orders(spark, folder), "order_id", "order_approved_at", "order_delivered_carrier_date",
                                      "order_delivered_customer_date", "order_estimated_delivery_date")}
    assert got["o1"][:3] == (d(5), d(5), d(5))
    assert got["o2"][:3] == (None, d(3), d(3))
    assert got["o3"][3] == T(2017, 1, 15, 10, 30)
    facts = {r[0]: r[1] for r in rows(jobs.fact_orders(spark, folder), "order_id", "delivery_days")}
    assert facts["o2"] == -2


def test_payment_renumbering(spark, scratch_dir):
    ps = [payment("o1", 2, "credit_card", 0, "5.00"), payment("o1", 5, "voucher", 0, "5.00")]
    folder = write_raw(spark, scratch_dir, order_payments=ps)
    got = sorted(rows(jobs.silver_order_payments(spark, folder), "payment_sequential", "payment_type", "payment_installments"))
    assert got == [(1, "credit_card", 1), (2, "voucher", 0)]


def test_review_keeps_latest_and_blanks_titles(spark, scratch_dir):
    rs = [review("r1", "o1", 3, "ok", created=T(2017, 1, 1)), review("r1", "o1", 4, "   ", created=T(2017, 1, 2))]
    folder = write_raw(spark, scratch_dir, order_reviews=rs)
    assert rows(jobs.silver_order_reviews(spark, folder), "review_score", "review_comment_title", "review_creation_date") == [
        (4, None, T(2017, 1, 2))
    ]


def test_calendar_holidays_retail_days_and_fiscal_year(spark):
    cal = dim_date(spark, dt.date(2017, 1, 1), dt.date(2017, 12, 31))
    named = dict(rows(cal.where("holiday_name is not null"), "full_date", "holiday_name"))
    assert named[dt.date(2017, 2, 13)] == "Carnaval Tuesday"
    assert named[dt.date(2017, 2, 14)] == "Carnaval Monday"
    assert named[dt.date(2017, 3, 30)] == "Good Friday"
    assert rows(cal.where("is_mothers_day"), "full_date") == [(dt.date(2017, 5, 13),)]
    assert rows(cal.where("is_black_friday"), "full_date") == [(dt.date(2017, 11, 24),)]
    fiscal = dict((r[0], r[1:]) for r in rows(cal, "full_date", "fiscal_year", "fiscal_quarter"))
    assert fiscal[dt.date(2017, 6, 30)] == (2017, "FQ4")
    assert fiscal[dt.date(2017, 7, 1)] == (2018, "FQ1")
    full = dim_date(spark)
    assert full.count() == 1462
    first = full.where("date_key = 20160101").first()
    assert (first["week_number_iso"], first["week_text"], first["year"]) == (53, "W53", 2016)


def test_delivery_days_count_midnights_and_late_shipping_limit_keeps_row(spark, scratch_dir):
    os_ = [order("o1", "c1", purchase=T(2017, 1, 5, 23, 59), delivered=T(2017, 1, 6, 0, 1))]
    its = [item("o1", 1, limit=T(2020, 2, 3))]
    folder = write_raw(spark, scratch_dir, order_headers=os_, order_items=its, customers=[customer("c1", "u1")])
    assert rows(jobs.fact_orders(spark, folder), "delivery_days") == [(1,)]
    assert rows(jobs.fact_order_items(spark, folder), "order_id", "shipping_limit_date_key") == [("o1", None)]


def test_payment_reconciliation_tolerance(spark, scratch_dir):
    os_ = [order("o1", "c1"), order("o2", "c1")]
    its = [item("o1", 1, price="100.00"), item("o2", 1, price="100.00")]
    ps = [payment("o1", 1, value="100.01"), payment("o2", 1, value="100.02")]
    folder = write_raw(spark, scratch_dir, order_headers=os_, order_items=its, order_payments=ps, customers=[customer("c1", "u1")])
    assert rows(jobs.payment_reconciliation(spark, folder), "order_id", "payment_difference") == [("o2", Decimal("0.02"))]


def test_truncating_review_average(spark, scratch_dir):
    os_ = [order("o1", "c1"), order("o2", "c1")]
    rs = [review("r1", "o1", 4), review("r2", "o2", 5)]
    folder = write_raw(spark, scratch_dir, order_headers=os_, order_reviews=rs, customers=[customer("c1", "u1")])
    assert rows(jobs.monthly_review_score(spark, folder), "avg_review_score", "total_reviews") == [(4, 2)]


def test_executive_overview_bases(spark, scratch_dir):
    d = lambda day: T(2017, 1, day)
    os_ = [
        order("a1", "ca1", "delivered", d(1), delivered=d(5), estimate=d(10)),
        order("a2", "ca2", "delivered", d(2), delivered=d(20), estimate=d(10)),
        order("b1", "cb", "canceled", d(3)),
        order("c1", "cc", "shipped", d(4)),
    ]
    cs = [customer("ca1", "A"), customer("ca2", "A"), customer("cb", "B"), customer("cc", "C")]
    its = [item("a1", 1, price="100.00"), item("a2", 1, price="50.00")]
    folder = write_raw(spark, scratch_dir, order_headers=os_, customers=cs, order_items=its)
    r = jobs.executive_overview(spark, folder).first()
    assert (r.total_orders, r.active_customers) == (4, 3)
    assert r.repeat_customer_rate_pct == pytest.approx(100 / 3)
    assert r.cancellation_rate_pct == pytest.approx(25.0)
    assert r.total_revenue == Decimal("150.00")
    assert r.avg_order_value == pytest.approx(75.0)
    assert r.on_time_delivery_rate_pct == pytest.approx(25.0)


def _monthly_orders(jan_orders, jan_value, mar_orders, mar_value):
    os_, its = [], []
    for month, n, total in ((1, jan_orders, jan_value), (3, mar_orders, mar_value)):
        per = Decimal(total) / n
        for i in range(n):
            oid = f"m{month}-{i}"
            os_.append(order(oid, "c1", "delivered", T(2017, month, 10)))
            its.append(item(oid, 1, price=str(per.quantize(Decimal("0.01")))))
    return os_, its


def test_growth_against_previous_row_and_previous_calendar_month(spark, scratch_dir):
    os_, its = _monthly_orders(100, 10000, 150, 12000)
    folder = write_raw(spark, scratch_dir, order_headers=os_, order_items=its, customers=[customer("c1", "u1")])
    march = jobs.monthly_sales(spark, folder).where("month_number = 3").first()
    assert march.orders_mom_pct == pytest.approx(50.0)
    assert march.revenue_mom_pct == pytest.approx(20.0)
    growth = {r.month_number: r for r in jobs.revenue_growth_by_month(spark, folder).where("year = 2017").collect()}
    assert growth[3].revenue_mom is None
    assert growth[2].total_revenue is None and growth[2].revenue_prev_month == Decimal("10000.00")
    assert growth[2].revenue_mom == pytest.approx(-1.0)


def test_retention_new_against_repeat(spark, scratch_dir):
    os_ = [order("o1", "c1", purchase=T(2017, 1, 2)), order("o2", "c2", purchase=T(2017, 1, 9)), order("o3", "c3", purchase=T(2017, 3, 1))]
    cs = [customer("c1", "P"), customer("c2", "P"), customer("c3", "P")]
    its = [item(o, 1) for o in ("o1", "o2", "o3")]
    folder = write_raw(spark, scratch_dir, order_headers=os_, customers=cs, order_items=its)
    got = {r.month_number: (r.new_customers, r.repeat_customers, r.avg_orders_per_customer) for r in jobs.monthly_retention(spark, folder).collect()}
    assert got == {1: (1, 0, 2.0), 3: (0, 1, 1.0)}


def test_cohorts_skip_empty_offsets(spark, scratch_dir):
    os_ = [order("a1", "ca1", purchase=T(2017, 1, 2)), order("a2", "ca2", purchase=T(2017, 3, 2)), order("b1", "cb", purchase=T(2017, 1, 3))]
    cs = [customer("ca1", "A"), customer("ca2", "A"), customer("cb", "B")]
    folder = write_raw(spark, scratch_dir, order_headers=os_, customers=cs)
    got = sorted(rows(jobs.cohort_retention(spark, folder), "months_since_acquisition", "retained_customers", "cohort_size"))
    assert got == [(0, 2, 2), (2, 1, 2)]


def test_payment_rows_multiply_order_value(spark, scratch_dir):
    folder = write_raw(
        spark,
        scratch_dir,
        order_headers=[order("o1", "c1")],
        order_items=[item("o1", 1, price="100.00")],
        order_payments=[payment("o1", 1, "credit_card", 3, "50.00"), payment("o1", 2, "credit_card", 3, "50.00")],
        customers=[customer("c1", "u1")],
    )
    r = jobs.payment_behavior(spark, folder).first()
    assert (r.total_orders, r.total_revenue, r.installment_usage_rate_pct) == (1, Decimal("200.00"), 200.0)


def test_regional_places_ignore_case(spark, scratch_dir):
    folder = write_raw(
        spark,
        scratch_dir,
        order_headers=[order("o1", "c1")],
        order_items=[item("o1", 1, seller="s1")],
        customers=[customer("c1", "u1", 1000, "São Paulo", "SP")],
        sellers=[("s1", 1000, "são paulo", "SP")],
    )
    got = rows(jobs.regional_distribution(spark, folder), "total_buyers", "total_sellers")
    assert got == [(1, 1)]


def test_top_n_categories_by_dense_rank(spark, scratch_dir):
    from mercato.plans import catalog
    from mercato.plans.measures import category_measures

    products = [(f"p{i}", f"c{i}", 10, 100, 1, 100, 10, 10, 10) for i in range(4)]
    translation = [("product_category_name", "product_category_name_english")] + [(f"c{i}", f"e{i}") for i in range(4)]
    its = [item("o1", i + 1, product=f"p{i}", price=p) for i, p in enumerate(["10.00", "10.00", "7.00", "5.00"])]
    folder = write_raw(spark, scratch_dir, order_headers=[order("o1", "c1")], order_items=its, products=products,
                       category_translation=translation, customers=[customer("c1", "u1")])
    got = dict(rows(category_measures(catalog.star_for(spark, folder), top_n=2), "category", "revenue_top_n"))
    assert got == {"e0": Decimal("10.00"), "e1": Decimal("10.00"), "e2": Decimal("7.00"), "e3": None}


def test_sequence_checks(spark, scratch_dir):
    its = [item("o1", n) for n in (1, 3, 4)]
    folder = write_raw(spark, scratch_dir, order_items=its)
    got = {(r.table_name, r.rule): r.violations for r in jobs.sequence_violations(spark, folder).collect()}
    assert got[("order_items", "position")] == 2
    assert got[("order_items", "start")] == 0
    assert got[("order_items", "gap")] == 1
