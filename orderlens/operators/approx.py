"""Cheap estimates for very large order histories.

- distinct buyers per month: HyperLogLog++ (``approx_count_distinct``);
- cohort activity: HLL sketches per cell that merge across order batches;
- heavy-hitter products: one pass of map-side partial counting;
- reorder-gap quantiles: read off the gap histogram, whose size is bounded
  by the calendar span, so the estimate is in fact exact;
- RFM scores: quintile edges from mergeable quantile summaries over all
  customers instead of exact global ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_string
from orderlens.operators.behavior import customer_date_counts
from orderlens.operators.cleaning import identified_valid_orders
from orderlens.operators.cohorts import active_months
from orderlens.operators.ranking import exact_rank
from orderlens.operators.rfm import QUANTILES
from orderlens.plans.workspace import shared_dir

HLL_LG_K = 14
# Edges are off by at most one rank in so many.
EDGE_ACCURACY = 100_000


def approx_monthly_distinct_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct identified buyers per dated month (HyperLogLog++)."""
    return (
        identified_valid_orders(orders)
        .where(F.col("order_date").isNotNull())
        .groupBy(month_string("order_date").alias("order_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"))
        .orderBy("order_month")
    )


def cohort_activity_sketches(orders: DataFrame, customers: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of active customer ids per (signup month, offset).

    Sketches of separate order batches merge with ``merge_cohort_sketches``
    into the sketch of all orders.
    """
    return active_months(orders, customers).groupBy("signup_month", "months_since_signup").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch")
    )


def merge_cohort_sketches(*sketch_tables: DataFrame) -> DataFrame:
    """Union cell sketches of several batches into one sketch per cell."""
    stacked = sketch_tables[0]
    for t in sketch_tables[1:]:
        stacked = stacked.unionByName(t)
    return stacked.groupBy("signup_month", "months_since_signup").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )


def estimate_cohort_activity(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "signup_month",
        "months_since_signup",
        F.hll_sketch_estimate("sketch").cast("double").alias("approx_active"),
    )


def approx_cohort_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return estimate_cohort_activity(cohort_activity_sketches(orders, customers))


def approx_top_products(totals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of valid order rows, and always the best seller.

    Takes the rows per category and product of ``product_totals``. The
    per-product table is checkpointed and the total derived from it, so the
    orders are not read twice.
    """
    per_product = totals.groupBy("product_id").agg(F.sum("order_count").alias("_n"))
    shared_dir(totals.sparkSession)
    per_product = per_product.checkpoint(eager=True)
    total = per_product.agg(F.sum("_n").alias("_total"), F.max("_n").alias("_most"))
    return (
        per_product.crossJoin(F.broadcast(total))
        .where(F.col("_n") >= F.least(F.col("_total") * F.lit(min_share), F.col("_most")))
        .select("product_id", F.col("_n").cast("double").alias("approx_order_count"))
    )


def approx_reorder_gap_quantiles(orders: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of reorder gaps and their count.

    Gaps are counted per value without regenerating rows: a (customer, date)
    group of c rows gives its gap to the previous date once and c - 1 zero
    gaps. The histogram has one row per distinct gap, at most the number of
    days the data spans, so the cumulative window over it is bounded.
    """
    groups = customer_date_counts(orders)
    first_gaps = groups.where(~F.col("is_first_date") & F.col("order_date").isNotNull()).select(
        F.datediff("order_date", "previous_date").alias("gap"), F.lit(1).cast("long").alias("n")
    ).where(F.col("gap").isNotNull())
    zero_gaps = groups.where(F.col("order_date").isNotNull() & (F.col("rows") > 1)).select(
        F.lit(0).alias("gap"), (F.col("rows") - 1).alias("n")
    )
    hist = first_gaps.unionByName(zero_gaps).groupBy("gap").agg(F.sum("n").alias("n"))
    w = Window.orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumns({"cum": F.sum("n").over(w), "total": F.sum("n").over(Window.partitionBy())})
    # The value at 0-based position floor(p * G) of the sorted gaps.
    picks = [
        F.min(F.when(F.col("cum") > F.floor(F.col("total") * F.lit(p)), F.col("gap"))).cast("int").alias(name)
        for p, name in zip(probs, ("gap_p50", "gap_p90", "gap_p99"))
    ]
    summary = cum.agg(F.max("total").alias("gap_count"), *picks)
    return summary.select(
        F.coalesce(F.col("gap_count"), F.lit(0).cast("long")).alias("gap_count"), "gap_p50", "gap_p90", "gap_p99"
    )


def _edge_places(n: int, q: int) -> list[int]:
    """0-based place of each of the q - 1 edges among n sorted values."""
    return [(n - 1) * k // q for k in range(1, q)]


def quantile_edges(df: DataFrame, column: str, q: int = QUANTILES) -> list:
    """Values at the q - 1 quantile edges of a column, from a summary over all its rows; none for an empty one."""
    n = df.where(F.col(column).isNotNull()).count()
    if not n:
        return []
    shares = [(place + 1) / n for place in _edge_places(n, q)]
    return list(df.agg(F.percentile_approx(column, shares, EDGE_ACCURACY)).first()[0])


def _above(value: F.Column, edges: list) -> F.Column:
    """1 plus the number of edges the value is strictly above."""
    total = F.lit(1)
    for edge in edges:
        total = total + (value > F.lit(edge)).cast("int")
    return total


def approx_rfm_scores(metrics: DataFrame, q: int = QUANTILES) -> DataFrame:
    """R, F and M scores from approximate quintile edges over all customers.

    Recency and spend compare values with the edges. Few frequencies occur,
    and many customers share each, so their counts are exact and customers at
    one frequency are ranked by id, as the exact scores split them. A null
    recency gives a null R score.
    """
    r_edges, m_edges = quantile_edges(metrics, "recency_days", q), quantile_edges(metrics, "monetary", q)
    frequencies = metrics.groupBy("frequency").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("frequency").rowsBetween(Window.unboundedPreceding, -1)
    before = frequencies.select("frequency", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    ranked = exact_rank(metrics, ["customer_id"], "_rank", "_size", ties="first", group_cols=["frequency"])
    places = _edge_places(metrics.count(), q)
    return ranked.join(before, "frequency").select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.when(F.col("recency_days").isNotNull(), F.lit(q + 1) - _above(F.col("recency_days"), r_edges)).cast("int").alias("r_score"),
        _above(F.col("_before") + F.col("_rank") - 1, places).cast("int").alias("f_score"),
        _above(F.col("monetary"), m_edges).cast("int").alias("m_score"),
    )
