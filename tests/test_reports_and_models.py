"""Queries without a SQL statement, checked against brute-force versions,
exact round trips and the error bounds the approximate ones promise."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from orderlens.operators import approx, identity
from orderlens.operators.cleaning import identified_valid_orders
from orderlens.plans import approx_jobs, behavior_jobs, cohort_jobs, dashboard
from orderlens.plans.inputs import customers_clean, orders_clean


def _cells(matrix_rows, offset_cols):
    cells = {}
    for r in matrix_rows:
        for c in offset_cols:
            if r[c] is not None:
                cells[(r["signup_month"], int(c))] = r[c]
    return cells


def test_activity_matrix_holds_exactly_the_long_form_cells(spark, small_dir):
    long = {(r[0], r[1]): r[2] for r in cohort_jobs.cohort_activity(spark, small_dir).collect()}
    matrix = cohort_jobs.cohort_activity_matrix(spark, small_dir)
    offset_cols = matrix.columns[1:]
    assert [int(c) for c in offset_cols] == sorted({k[1] for k in long})
    assert _cells(matrix.collect(), offset_cols) == long


def test_retention_export_reads_back_the_unrounded_matrix(spark, small_dir, tmp_path):
    exported = cohort_jobs.export_retention_matrix(spark, small_dir, str(tmp_path / "retention"))
    rows = exported.collect()
    long = {(r[0], r[1]): r[4] for r in cohort_jobs.cohort_retention(spark, small_dir).collect()}
    got = _cells(rows, exported.columns[1:])
    assert got.keys() == long.keys()
    for k, v in long.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)
    # Cohorts with no orders are kept as all-empty rows.
    sizes = {r[0] for r in cohort_jobs.cohort_sizes(spark, small_dir).collect()}
    assert {r["signup_month"] for r in rows} == sizes
    assert len(rows) == len(sizes)


def test_preview_is_first_cohorts_and_offset_columns_rounded(spark, small_dir, tmp_path):
    matrix = cohort_jobs.export_retention_matrix(spark, small_dir, str(tmp_path / "retention"))
    full = sorted(matrix.collect(), key=lambda r: r["signup_month"])[:8]
    cols = matrix.columns[1:8]
    preview = cohort_jobs.cohort_retention_preview(spark, small_dir)
    assert preview.columns == ["signup_month", *cols]
    expected = [[r["signup_month"]] + [None if r[c] is None else round(r[c] + 1e-12, 1) for c in cols] for r in full]
    got = [list(r) for r in preview.orderBy("signup_month").collect()]
    assert [g[0] for g in got] == [e[0] for e in expected]
    for g, e in zip(got, expected):
        for a, b in zip(g[1:], e[1:]):
            assert (a is None and b is None) or math.isclose(float(a), b, abs_tol=1e-9)


def _month_end(month: str) -> dt.date:
    y, m = int(month[:4]), int(month[5:])
    first_next = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first_next - dt.timedelta(days=1)


def _identified_valid(spark, data_dir):
    return orders_clean(spark, data_dir).where((F.col("is_bad_quantity") == 0) & F.col("customer_id").isNotNull())


def test_approx_distinct_buyers_within_five_percent(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        exact = {
            r[0]: r[1]
            for r in _identified_valid(spark, data_dir)
            .where(F.col("order_date").isNotNull())
            .groupBy(F.date_format("order_date", "yyyy-MM"))
            .agg(F.countDistinct("customer_id"))
            .collect()
        }
        got = {r[0]: r[1] for r in approx_jobs.approx_monthly_distinct_buyers(spark, data_dir).collect()}
        assert got.keys() == exact.keys()
        for month, n in exact.items():
            assert abs(got[month] - n) <= 0.05 * n


def test_approx_cohort_activity_within_bound_and_mergeable(spark, small_dir):
    exact = {(r[0], r[1]): r[2] for r in cohort_jobs.cohort_activity(spark, small_dir).collect()}
    got = {(r[0], r[1]): r[2] for r in approx_jobs.approx_cohort_activity(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
    orders, customers = orders_clean(spark, small_dir), customers_clean(spark, small_dir)
    early = orders.where(F.col("order_date") < "2025-01-01")
    late = orders.where((F.col("order_date") >= "2025-01-01") | F.col("order_date").isNull())
    merged = approx.merge_cohort_sketches(
        approx.cohort_activity_sketches(early, customers), approx.cohort_activity_sketches(late, customers)
    )
    merged_est = {(r[0], r[1]): r[2] for r in approx.estimate_cohort_activity(merged).collect()}
    assert merged_est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(merged_est[k] - n) <= 0.05 * n


def test_approx_top_products_keep_heavy_and_drop_light(spark, small_dir):
    valid = orders_clean(spark, small_dir).where(F.col("is_bad_quantity") == 0)
    total = valid.count()
    exact = {r[0]: r[1] for r in valid.groupBy("product_id").count().collect()}
    got = {r[0]: r[1] for r in approx_jobs.approx_top_products(spark, small_dir).collect()}
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.005 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * total
    assert max(exact, key=exact.get) in got


def test_approx_gap_quantiles_are_within_one_percent_of_rank(spark, small_dir):
    gaps = sorted(
        r[0] for r in behavior_jobs.order_gaps(spark, small_dir).where(F.col("days_since_last_order").isNotNull())
        .select("days_since_last_order").collect()
    )
    g = len(gaps)
    row = approx_jobs.approx_reorder_gap_quantiles(spark, small_dir).first()
    assert row["gap_count"] == g
    for p, name in ((0.5, "gap_p50"), (0.9, "gap_p90"), (0.99, "gap_p99")):
        value = row[name]
        lo = sum(1 for x in gaps if x < value)
        hi = sum(1 for x in gaps if x <= value)
        # Some rank the value holds in the multiset is within 0.01 * G of p * G.
        assert hi > 0 and lo - 0.01 * g <= p * g <= hi + 0.01 * g


def test_approx_gap_quantiles_are_null_without_gaps(spark):
    # Made-up rows for the test: each customer has a single order, so no gaps.
    orders = spark.createDataFrame(
        [("A", dt.date(2025, 1, 1), 0, "o1"), ("B", dt.date(2025, 2, 1), 0, "o2")],
        "customer_id string, order_date date, is_bad_quantity int, order_id string",
    )
    row = approx.approx_reorder_gap_quantiles(orders).first()
    assert row["gap_count"] == 0 and row["gap_p50"] is None and row["gap_p99"] is None


def test_identity_resolution_links_suffix_case_and_spaces(spark):
    # Made-up signup records for the test.
    rows = [
        ("C001", "Email", "Pune", "2025-01-05"),
        (" c001_dup ", "Email", "pune ", "2025-01-07"),
        ("C001_DUP", "Paid", "Delhi", "2025-03-01"),
        ("C001", "Email", "Pune", "2025-01-05"),
        ("C002", None, None, "2025-02-01"),
        (None, "Organic", "Goa", "2025-02-02"),
    ]
    raw = spark.createDataFrame(rows, "customer_id string, acquisition_channel string, city string, signup_date string")
    got = identity.resolve_identities(raw).orderBy("signup_date", "customer_id").collect()
    links = {(r["customer_id"], r["city"], r["signup_date"]): (r["identity_id"], r["link"]) for r in got}
    assert links[(" c001_dup ", "pune ", "2025-01-07")] == ("C001", "strong")
    assert links[("C001_DUP", "Delhi", "2025-03-01")] == ("C001", "weak")
    assert links[("C002", None, "2025-02-01")] == ("C002", "anchor")
    assert links[(None, "Goa", "2025-02-02")][0] is None
    c001 = [r["link"] for r in got if r["identity_id"] == "C001"]
    assert sorted(c001) == ["anchor", "same_record", "strong", "weak"]
    assert {r["identity_records"] for r in got if r["identity_id"] == "C001"} == {4}


def test_dashboard_refresh_writes_every_table(spark, small_dir, tmp_path):
    written = dashboard.refresh_dashboard(spark, small_dir, str(tmp_path / "dash")).collect()
    assert len(written) == len({r["table_name"] for r in written})
    for r in written:
        if r["table_name"] == "retention_heatmap":
            table = spark.read.option("header", True).csv(r["path"])
        else:
            table = spark.read.parquet(r["path"])
        assert table.count() == r["rows"] > 0
    names = {r["table_name"] for r in written}
    assert {"executive_kpis", "monthly_revenue", "revenue_by_category", "segment_distribution"} <= names
    heatmap = next(r["rows"] for r in written if r["table_name"] == "retention_heatmap")
    assert heatmap == cohort_jobs.cohort_sizes(spark, small_dir).count()


def test_an_identity_has_one_anchor(spark):
    # Made-up signups of one id and date in two cities, one of them twice.
    rows = [("C1", "Web", "Pune", "2025-01-05"), ("C1", "Web", "Delhi", "2025-01-05"), ("C1", "Web", "Delhi", "2025-01-05")]
    signups = spark.createDataFrame(rows, "customer_id string, acquisition_channel string, city string, signup_date string")
    resolved = identity.resolve_identities(signups.withColumn("signup_date", F.to_date("signup_date")))
    assert sorted((r.city, r.link) for r in resolved.collect()) == [("Delhi", "anchor"), ("Delhi", "same_record"), ("Pune", "weak")]
