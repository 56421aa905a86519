"""Purchase behaviour of identified customers over valid orders.

Per-customer sequences and gaps are computed on rows pre-aggregated to
(customer, date, row count) first. The window over a customer's history then
runs over distinct dates, not rows, so a customer holding a large share of
all orders stays a small group; rows are regenerated afterwards in chunks
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_string, pct, round_half_up
from orderlens.operators.cleaning import identified_valid_orders, with_clean_tables

# Largest number of rows one generator task emits for a single group.
EXPANSION_CHUNK = 100_000


def explode_count(df: DataFrame, count_col: str, index_col: str = "_i", chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times with a 0-based ``index_col``.

    Rows are repeated where they lie. Only counts above ``chunk`` are cut into
    chunks and redistributed first, so no task emits more than that for one group.
    """
    n, zero = F.col(count_col).cast("long"), F.lit(0).cast("long")
    in_place = df.where(n <= chunk).withColumn(index_col, F.explode(F.sequence(zero, n - 1)))
    starts = df.where(n > chunk).withColumn("_chunk", F.explode(F.sequence(zero, F.ceil(n / chunk).cast("long") - 1)))
    starts = starts.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns[:1]])
    lo = F.col("_chunk") * chunk
    hi = F.least(n, lo + chunk) - 1
    return in_place.unionByName(starts.withColumn(index_col, F.explode(F.sequence(lo, hi))).drop("_chunk"))


def customer_date_counts(orders: DataFrame) -> DataFrame:
    """Identified valid rows counted per (customer, order date), with the
    number of the customer's rows on earlier dates (null dates first)."""
    counts = identified_valid_orders(orders).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_first())
    return counts.withColumns(
        {
            "rows_before": F.coalesce(
                F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")
            ),
            "previous_date": F.lag("order_date").over(w),
            "is_first_date": F.row_number().over(w) == 1,
        }
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's valid orders by date, 1-based, null dates first.

    Rows on the same date are interchangeable, so the output multiset does
    not depend on how ties are ordered.
    """
    groups = customer_date_counts(orders)
    return explode_count(groups, "rows").select(
        "customer_id",
        "order_date",
        (F.col("rows_before") + F.col("_i") + 1).cast("int").alias("order_sequence"),
    )


def _first_gap() -> F.Column:
    """Gap of the first row of a (customer, date) group to the previous date."""
    return F.when(~F.col("is_first_date"), F.datediff("order_date", "previous_date"))


def order_gaps(orders: DataFrame) -> DataFrame:
    """Days since the customer's previous valid order; 0 on a shared day,
    null for the first row and next to a null date."""
    groups = customer_date_counts(orders)
    gap = F.when(F.col("_i") == 0, _first_gap()).otherwise(
        F.when(F.col("order_date").isNotNull(), F.lit(0))
    )
    return explode_count(groups, "rows").select(
        "customer_id", "order_date", gap.cast("int").alias("days_since_last_order")
    )


def gap_summary(orders: DataFrame) -> DataFrame:
    """Pooled gap count, sum, minimum and maximum, without regenerating rows.

    A group of c rows on one date contributes its first gap and c - 1 zero
    gaps.
    """
    groups = customer_date_counts(orders)
    first = _first_gap()
    zeros = F.when(F.col("order_date").isNotNull(), F.col("rows") - 1).otherwise(F.lit(0))
    return groups.agg(
        (F.count(first) + F.sum(zeros)).alias("gap_count"),
        F.sum(first).alias("gap_sum"),
        F.least(F.min(first), F.min(F.when(zeros > 0, F.lit(0)))).alias("min_gap"),
        F.greatest(F.max(first), F.max(F.when(zeros > 0, F.lit(0)))).alias("max_gap"),
    )


def reorder_gap_stats(orders: DataFrame) -> DataFrame:
    """Mean (one decimal, halves away from zero), minimum and maximum gap."""
    return gap_summary(orders).select(
        round_half_up("gap_sum", "gap_count", 1).alias("avg_days_between_orders"),
        F.col("min_gap").cast("int").alias("min_gap"),
        F.col("max_gap").cast("int").alias("max_gap"),
    )


def churn_threshold(orders: DataFrame, multiplier: int = 2) -> DataFrame:
    """Twice the rounded mean reorder gap in whole days (104.9 gives 210)."""
    stats = reorder_gap_stats(orders)
    return stats.select(
        "avg_days_between_orders",
        F.round(F.col("avg_days_between_orders") * F.lit(multiplier), 0).cast("int").alias("threshold_days"),
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Share of buyers with at least two valid rows, one decimal."""
    per_customer = identified_valid_orders(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_customer.agg(
        F.count(F.lit(1)).alias("total_customers_with_orders"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"),
    )
    return totals.withColumn(
        "repeat_customer_rate_pct",
        round_half_up("repeat_customers", "total_customers_with_orders", 1, scale=100),
    )


def first_order_dates(orders: DataFrame) -> DataFrame:
    """Each identified buyer's earliest valid order date."""
    return (
        identified_valid_orders(orders)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_date"))
    )


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue of first-purchase rows against returning rows.

    Rows on the customer's first date are all new. Orders are summed per
    customer and day first, so a customer has no more rows than days when the
    first date is looked up. A customer counts on their first day of each kind in a month.
    """
    dated = identified_valid_orders(orders).where(F.col("order_date").isNotNull())
    days = dated.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("rows"), F.sum("gross_revenue").alias("revenue"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    placed = days.withColumns({"place": F.row_number().over(w), "previous": F.lag("order_date").over(w)})
    month = month_string("order_date")
    # The first day is new and the second the first returning one.
    counted = (F.col("place") <= 2) | (month_string("previous") != month)
    customer_type = F.when(F.col("place") == 1, "new").otherwise("returning")
    return placed.groupBy(month.alias("order_month"), customer_type.alias("customer_type")).agg(
        F.count_if(counted).alias("customers"),
        F.sum("rows").alias("order_count"),
        F.sum("revenue").cast(days.schema["revenue"].dataType).alias("total_revenue"),
    ).orderBy("order_month", "customer_type")


def time_to_second_order(orders: DataFrame) -> DataFrame:
    """Days from first to second dated valid order, per buyer with two."""
    groups = (
        identified_valid_orders(orders)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    firsts = groups.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    per_customer = firsts.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max(F.when(F.col("_rn") == 1, F.col("rows"))).alias("_first_rows"),
        F.max(F.when(F.col("_rn") == 2, F.col("order_date"))).alias("_next_date"),
    )
    second = F.when(F.col("_first_rows") >= 2, F.col("first_order_date")).otherwise(F.col("_next_date"))
    return (
        per_customer.withColumn("second_order_date", second)
        .where(F.col("second_order_date").isNotNull())
        .select(
            "customer_id",
            "first_order_date",
            "second_order_date",
            F.datediff("second_order_date", "first_order_date").alias("days_to_second_order"),
        )
    )


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct buyers per month and how many of them bought for the first time."""
    dated = identified_valid_orders(orders).where(F.col("order_date").isNotNull())
    active = dated.groupBy(month_string("order_date").alias("order_month")).agg(
        F.countDistinct("customer_id").alias("active_customers")
    )
    new = (
        first_order_dates(orders)
        .groupBy(month_string("first_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    # Both sides have one row per month, so the join is bounded by the calendar.
    return (
        active.join(F.broadcast(new), "order_month", "left")
        .select("order_month", "active_customers", F.coalesce("new_customers", F.lit(0)).alias("new_customers"))
        .orderBy("order_month")
    )


def signup_channels(customers: DataFrame) -> DataFrame:
    """Distinct non-null (customer_id, channel) pairs of original signups."""
    return (
        customers.where((F.col("is_duplicate_signup") == 0) & F.col("acquisition_channel").isNotNull())
        .select("customer_id", F.col("acquisition_channel").alias("channel"))
        .distinct()
    )


def repeat_rate_by_channel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Repeat-buyer rate per signup channel; a buyer with several channels
    counts in each, one with none in the null channel."""
    buyers = identified_valid_orders(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    with_channel = buyers.join(signup_channels(customers), "customer_id", "left")
    return (
        with_channel.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate_pct", pct("repeat_buyers", "buyers"))
        .orderBy(F.col("channel").asc_nulls_first())
    )


_IDV = "(SELECT * FROM orders_clean WHERE is_bad_quantity = 0 AND customer_id IS NOT NULL)"

ORDER_SEQUENCE_SQL = with_clean_tables(
    f"""
SELECT customer_id, order_date,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST) AS INTEGER)
         AS order_sequence
FROM {_IDV} v"""
)

ORDER_GAPS_SQL = with_clean_tables(
    f"""
SELECT customer_id, order_date,
       CAST(date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST),
                      order_date) AS INTEGER) AS days_since_last_order
FROM {_IDV} v"""
)

_GAPS_SQL = f"""
g AS (SELECT date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST),
                       order_date) AS gap
      FROM {_IDV} v)"""

REORDER_GAP_STATS_SQL = with_clean_tables(
    f"""{_GAPS_SQL}
SELECT round(CAST(sum(gap) * 10 AS DOUBLE) / nullif(count(gap), 0), 0) / 10.0 AS avg_days_between_orders,
       CAST(min(gap) AS INTEGER) AS min_gap, CAST(max(gap) AS INTEGER) AS max_gap
FROM g"""
)

CHURN_THRESHOLD_SQL = with_clean_tables(
    f"""{_GAPS_SQL},
s AS (SELECT round(CAST(sum(gap) * 10 AS DOUBLE) / nullif(count(gap), 0), 0) / 10.0 AS a FROM g)
SELECT a AS avg_days_between_orders, CAST(round(a * 2, 0) AS INTEGER) AS threshold_days FROM s"""
)

REPEAT_CUSTOMER_RATE_SQL = with_clean_tables(
    f"""
c AS (SELECT customer_id, count(*) AS n FROM {_IDV} v GROUP BY 1)
SELECT count(*) AS total_customers_with_orders, count_if(n >= 2) AS repeat_customers,
       round(CAST(count_if(n >= 2) * 1000 AS DOUBLE) / nullif(count(*), 0), 0) / 10.0
         AS repeat_customer_rate_pct
FROM c"""
)

NEW_VS_RETURNING_REVENUE_SQL = with_clean_tables(
    f"""
d AS (SELECT * FROM {_IDV} v WHERE order_date IS NOT NULL),
t AS (SELECT *, CASE WHEN order_date = min(order_date) OVER (PARTITION BY customer_id)
                     THEN 'new' ELSE 'returning' END AS customer_type FROM d)
SELECT strftime(order_date, '%Y-%m') AS order_month, customer_type,
       count(DISTINCT customer_id) AS customers, count(*) AS order_count,
       CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM t GROUP BY 1, 2 ORDER BY 1, 2"""
)

TIME_TO_SECOND_ORDER_SQL = with_clean_tables(
    f"""
r AS (SELECT customer_id, order_date,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS rn
      FROM {_IDV} v WHERE order_date IS NOT NULL),
p AS (SELECT customer_id, max(order_date) FILTER (WHERE rn = 1) AS first_order_date,
             max(order_date) FILTER (WHERE rn = 2) AS second_order_date
      FROM r WHERE rn <= 2 GROUP BY 1)
SELECT customer_id, first_order_date, second_order_date,
       CAST(date_diff('day', first_order_date, second_order_date) AS INTEGER) AS days_to_second_order
FROM p WHERE second_order_date IS NOT NULL"""
)

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_clean_tables(
    f"""
d AS (SELECT * FROM {_IDV} v WHERE order_date IS NOT NULL),
f AS (SELECT strftime(min(order_date), '%Y-%m') AS order_month FROM d GROUP BY customer_id),
n AS (SELECT order_month, count(*) AS new_customers FROM f GROUP BY 1),
a AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT customer_id) AS active_customers
      FROM d GROUP BY 1)
SELECT a.order_month, a.active_customers, coalesce(n.new_customers, 0) AS new_customers
FROM a LEFT JOIN n USING (order_month) ORDER BY 1"""
)

REPEAT_RATE_BY_CHANNEL_SQL = with_clean_tables(
    f"""
b AS (SELECT customer_id, count(*) AS n FROM {_IDV} v GROUP BY 1),
ch AS (SELECT DISTINCT customer_id, acquisition_channel AS channel FROM customers_clean
       WHERE is_duplicate_signup = 0 AND acquisition_channel IS NOT NULL),
j AS (SELECT b.*, ch.channel FROM b LEFT JOIN ch USING (customer_id))
SELECT channel, count(*) AS buyers, count_if(n >= 2) AS repeat_buyers,
       CAST(count_if(n >= 2) AS DOUBLE) * 100.0 / count(*) AS repeat_rate_pct
FROM j GROUP BY 1 ORDER BY 1 NULLS FIRST""",
    customers=True,
)
