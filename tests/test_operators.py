"""Operators on small hand-built tables: boundaries, ties, nulls and skew."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F

from orderlens.operators import behavior, cleaning, cohorts, revenue
from orderlens.sources.schemas import CATEGORY_LIST, CUSTOMERS_RAW, ORDERS_RAW, PRODUCTS_RAW

TS = dt.datetime(2024, 6, 1, 12, 0, 0)
CATEGORIES = [("Skincare", 1), ("Haircare", 2), ("Makeup", 3), ("Fragrance", 4), ("Personal Care", 5),
              ("Wellness", 6), ("Apparel", 7), ("Rainwear", 8)]


def order(oid, cid, date, pid="P1", cat="Skincare", qty=1, price="10.00", disc="0.00", rev="10.00", ch="Web"):
    return (oid, cid, date, pid, cat, qty, None if price is None else Decimal(price),
            None if disc is None else Decimal(disc), None if rev is None else Decimal(rev), ch, TS)


def tables(spark, orders, products=(("P1", "Cream", "Skincare", Decimal("10.00")),)):
    return (
        spark.createDataFrame(orders, ORDERS_RAW),
        spark.createDataFrame(list(products), PRODUCTS_RAW),
        spark.createDataFrame(CATEGORIES, CATEGORY_LIST),
    )


def clean(spark, orders, products=(("P1", "Cream", "Skincare", Decimal("10.00")),)):
    return cleaning.clean_orders(*tables(spark, orders, products))


def test_cleaning_flags_and_inner_product_match(spark):
    # Made-up order lines covering each defect the clean table flags.
    rows = [
        order("O1", " ", "2024-01-05", cat=" skin care "),
        order("O2", None, "05-01-2024", qty=0, cat="SKINCARE"),
        order("O3", "C1", "2024-01-05", qty=-2, price="50.00", cat="Skin\tcare"),
        order("O4", "C1 ", "bad", price="50.01", cat="Gadgets"),
        order("O5", "C2", None, pid="P9"),
        order("O6", "C2", "2024-01-06", pid=None),
        order("O7", "C3", "2024-01-07", pid="P2", qty=None, price=None),
    ]
    products = (("P1", "Cream", "Skincare", Decimal("10.00")), ("P2", "Gel", None, Decimal("10.00")),
                ("P2", "Gel", None, Decimal("20.00")))
    got = {(r.order_id, r.list_price): r for r in clean(spark, rows, products).collect()}
    assert sorted(k[0] for k in got) == ["O1", "O2", "O3", "O4", "O7", "O7"]
    o1, o2, o3, o4 = (got[(k, Decimal("10.00"))] for k in ("O1", "O2", "O3", "O4"))
    assert (o1.customer_id, o1.is_guest_checkout, o1.category) == (None, 1, "Skincare")
    assert (o2.customer_id, o2.is_guest_checkout, o2.order_date, o2.is_bad_quantity) == (None, 1, dt.date(2024, 1, 5), 1)
    assert (o3.category, o3.is_bad_quantity, o3.is_price_outlier) == (None, 1, 0)
    assert (o4.customer_id, o4.order_date, o4.category, o4.is_price_outlier) == ("C1 ", None, None, 1)
    o7 = got[("O7", Decimal("10.00"))]
    assert (o7.is_bad_quantity, o7.is_price_outlier) == (0, 0)


def test_duplicate_signup_flag_needs_literal_suffix(spark):
    rows = [("C1_DUP", "Web", "X", None), ("C1_dup", " ", "X", None), ("C1XDUP", "", "X", None), ("C1", None, "X", None)]
    got = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMERS_RAW)).collect()
    assert [r.is_duplicate_signup for r in got] == [1, 1, 0, 0]
    assert [r.acquisition_channel for r in got] == ["Web", None, None, None]


def test_growth_uses_previous_observed_month_and_filters_after_lag(spark):
    rows = [order("O1", "C1", "2024-01-10", rev="100.00"), order("O2", "C1", "2024-03-10", rev="150.00"),
            order("O3", "C1", None, rev="0.00"), order("O4", "C1", "2024-04-10", rev="150.00")]
    growth = {r.order_month: r for r in revenue.monthly_growth(clean(spark, rows)).collect()}
    assert growth["2024-01"].previous_month_revenue == Decimal("0.00")
    assert growth["2024-01"].mom_growth_pct is None
    assert growth["2024-03"].previous_month_revenue == Decimal("100.00")
    assert growth["2024-03"].mom_growth_pct == 50.0
    assert growth["2024-04"].mom_growth_pct == 0.0
    full = revenue.category_monthly_growth(clean(spark, rows), months=None).collect()
    shown = revenue.category_monthly_growth(clean(spark, rows), months=["2024-03"]).collect()
    assert set(shown) <= set(full) and shown[0].previous_month_revenue == Decimal("100.00")


def test_festive_window_boundaries_and_day_count(spark):
    rows = [order("O1", "C1", "2024-10-09"), order("O2", "C1", "2024-10-10"), order("O3", "C1", "2024-11-15"),
            order("O4", "C1", "2024-11-16"), order("O5", "C1", None), order("O6", "C1", "2024-10-10", cat="Makeup")]
    got = {(r.category, r.period_type): r for r in revenue.festive_seasonality(clean(spark, rows)).collect()}
    assert got[("Skincare", "Festive")].order_count == 2
    assert got[("Skincare", "Festive")].day_count == 2
    assert got[("Makeup", "Festive")].orders_per_day == 0.5
    assert got[("Skincare", "Non-Festive")].order_count == 3
    assert got[("Skincare", "Non-Festive")].day_count == 2


def test_top_products_keep_ties_at_the_cut(spark):
    rows = [order(f"O{i}", "C1", "2024-01-01", pid=p, rev=r) for i, (p, r) in
            enumerate([("P1", "9.00"), ("P2", "8.00"), ("P3", "7.00"), ("P4", "7.00"), ("P5", "1.00")])]
    products = [(p, "x", None, Decimal("10.00")) for p in ("P1", "P2", "P3", "P4", "P5")]
    got = revenue.top_products_per_category(clean(spark, rows, products)).collect()
    assert [(r.product_id, r.revenue_rank) for r in got] == [("P1", 1), ("P2", 2), ("P3", 3), ("P4", 3)]


def test_sequences_and_gaps_with_a_hot_customer(spark):
    # One customer holds most rows, many on one day; chunks of two rows force
    # the generator to split the group.
    rows = [order(f"H{i}", "HOT", "2024-01-01") for i in range(7)] + [
        order("H7", "HOT", "2024-01-11"), order("H8", "HOT", None), order("C1", "C1", "2024-02-01")]
    orders = clean(spark, rows)
    groups = behavior.customer_date_counts(orders)
    seq = behavior.explode_count(groups, "rows", chunk=2).select(
        "customer_id", "order_date", (F.col("rows_before") + F.col("_i") + 1).alias("n"))
    hot = sorted((r.n, r.order_date) for r in seq.where("customer_id = 'HOT'").collect())
    assert [n for n, _ in hot] == list(range(1, 10))
    assert hot[0][1] is None and hot[-1][1] == dt.date(2024, 1, 11)
    gaps = sorted((r.days_since_last_order is None, r.days_since_last_order or 0)
                  for r in behavior.order_gaps(orders).where("customer_id = 'HOT'").collect())
    assert gaps.count((False, 0)) == 6 and (False, 10) in gaps and gaps.count((True, 0)) == 2
    stats = behavior.reorder_gap_stats(orders).first()
    assert (stats.min_gap, stats.max_gap, stats.avg_days_between_orders) == (0, 10, round(10 / 7, 1))


def test_cohorts_allow_negative_offsets_and_empty_cohorts(spark):
    rows = [order("O1", "C1", "2024-01-31"), order("O2", "C1", "2024-02-01"), order("O3", "C2", "2023-12-15")]
    customers = spark.createDataFrame(
        [("C1", "Web", "X", dt.date(2024, 1, 1)), ("C2", "Web", "X", dt.date(2024, 1, 20)),
         ("C3", "Web", "X", dt.date(2024, 5, 1)), ("C1", "Ads", "Y", dt.date(2024, 1, 2))], CUSTOMERS_RAW)
    cust = cleaning.clean_customers(customers)
    ret = {(r.signup_month, r.months_since_signup): r for r in cohorts.cohort_retention(clean(spark, rows), cust).collect()}
    assert ret[("2024-01", 0)].active_customers == 1 and ret[("2024-01", 0)].cohort_size == 2
    assert ret[("2024-01", 1)].retention_pct == 50.0 and ret[("2024-01", -1)].active_customers == 1
    matrix = cohorts.cohort_retention_matrix(clean(spark, rows), cust)
    assert matrix.columns == ["signup_month", "-1", "0", "1"]
    empty = matrix.where("signup_month = '2024-05'").first()
    assert all(empty[c] is None for c in ("-1", "0", "1"))
