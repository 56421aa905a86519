"""Signup cohorts: activity, retention and revenue by calendar-month offset.

A cohort is the month a customer signed up. An order's offset is the number
of calendar months from the signup month to the order month, so 31 January
to 1 February is 1, and orders placed before signup give negative offsets.
Retention is activity in a month, not survival, so it can rise with offset.
Cohort orders are all clean orders of known customers, bad quantities
included; the cohort size counts every signup, whether or not it ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_index, month_string, ratio, round_half_even
from orderlens.operators.cleaning import valid_orders, with_clean_tables
from orderlens.plans.workspace import shared_dir

PREVIEW_COHORTS = 8
PREVIEW_OFFSETS = 7


def orders_with_cohort(orders: DataFrame, customers: DataFrame, keep: list | None = None) -> DataFrame:
    """Clean orders matched to clean customers on equal non-null ids.

    A customer id on several signup rows repeats the order once per row.
    """
    keep = ["order_id", *(keep or [])]
    matched = match_signups(orders.select("customer_id", "order_date", *keep), customers, keep)
    order = ["order_id", "customer_id", "order_date", "signup_month", "order_month", "months_since_signup", "signup_channel"]
    return matched.select(*order, *keep[1:])


def match_signups(orders: DataFrame, customers: DataFrame, keep: list) -> DataFrame:
    """Signup month and channel for rows with a customer and an order date.

    Both sides drop null ids before the shuffle, so guests never form a hot partition.
    """
    o = orders.where(F.col("customer_id").isNotNull())
    c = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "signup_date", F.col("acquisition_channel").alias("signup_channel")
    )
    joined = o.join(c, "customer_id", "inner")
    return joined.select(
        "customer_id",
        "order_date",
        month_string("signup_date").alias("signup_month"),
        month_string("order_date").alias("order_month"),
        (month_index("order_date") - month_index("signup_date")).cast("int").alias("months_since_signup"),
        "signup_channel",
        *keep,
    )


def active_months(orders: DataFrame, customers: DataFrame, **sums: F.Column) -> DataFrame:
    """Months in which known customers ordered, with their signup month and the sums of each month.

    Orders are reduced to one row per customer and month before they meet the
    signups, so neither many orders of a customer nor long histories are shuffled.
    """
    ordered = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    totals = [F.sum(c).alias(name) for name, c in sums.items()]
    by_month = ordered.groupBy("customer_id", F.trunc("order_date", "month").alias("order_date"))
    months = by_month.agg(*totals) if totals else by_month.agg(F.count(F.lit(1)).alias("order_rows"))
    return match_signups(months, customers, list(sums)).where(F.col("signup_month").isNotNull())


def cohort_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct active customers per (signup month, offset)."""
    return (
        active_months(orders, customers)
        .groupBy("signup_month", "months_since_signup")
        .agg(F.countDistinct("customer_id").alias("active_customers"))
    )


def cohort_sizes(customers: DataFrame, by_channel: bool = False) -> DataFrame:
    """Distinct signed-up customers per signup month, duplicates included."""
    keys = [month_string("signup_date").alias("signup_month")]
    if by_channel:
        keys = [F.col("acquisition_channel").alias("channel")] + keys
    return (
        customers.where(F.col("signup_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(*keys)
        .agg(F.countDistinct("customer_id").alias("cohort_size"))
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers, cohort size and retention per observed cell.

    Cohort sizes have one row per signup month, a table bounded by the
    calendar, so they are broadcast to the cells.
    """
    activity = cohort_activity(orders, customers)
    sizes = cohort_sizes(customers)
    return activity.join(F.broadcast(sizes), "signup_month", "inner").select(
        "signup_month",
        "months_since_signup",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size") * 100.0).alias("retention_pct"),
    )


def observed_offsets(cells: DataFrame) -> list[int]:
    """Sorted distinct offsets of a cell table.

    Offsets are bounded by the calendar span of the data (a few hundred at
    most), so this small list is the only thing a pivot brings to the driver.
    """
    rows = cells.select("months_since_signup").distinct().collect()
    return sorted(int(r[0]) for r in rows if r[0] is not None)


def pivot_cells(cells: DataFrame, value_col: str, offsets: list[int] | None = None) -> DataFrame:
    """One row per signup month, one column per offset named by the offset.

    Without given offsets the cells are checkpointed first, so listing the
    offsets and pivoting read one computed cell table instead of aggregating
    the orders twice. The table has one row per cohort and offset.
    """
    if offsets is None:
        shared_dir(cells.sparkSession)
        cells = cells.checkpoint(eager=True)
        offsets = observed_offsets(cells)
    wide = cells.groupBy("signup_month").pivot("months_since_signup", offsets).agg(F.first(value_col))
    return wide.select("signup_month", *[F.col(str(o)) for o in offsets])


def cohort_activity_matrix(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active-customer counts pivoted to one column per observed offset."""
    return pivot_cells(cohort_activity(orders, customers), "active_customers").orderBy("signup_month")


def cohort_retention_matrix(orders: DataFrame, customers: DataFrame, retention: DataFrame | None = None) -> DataFrame:
    """Retention pivoted to one column per observed offset, one row per
    cohort with a size; a cohort without orders is an all-null row.

    ``retention`` is the result of ``cohort_retention``, where it is at hand."""
    if retention is None:
        retention = cohort_retention(orders, customers)
    wide = pivot_cells(retention, "retention_pct")
    sizes = cohort_sizes(customers).select("signup_month")
    offsets = [c for c in wide.columns if c != "signup_month"]
    return (
        sizes.join(wide, "signup_month", "left")
        .select("signup_month", *[F.col(c).cast("double") for c in offsets])
        .orderBy("signup_month")
    )


def cohort_retention_preview(
    orders: DataFrame, customers: DataFrame, cohorts: int = PREVIEW_COHORTS, offsets: int = PREVIEW_OFFSETS
) -> DataFrame:
    """First cohorts and first offset columns of the matrix, by position,
    rounded to one decimal with halves to even."""
    matrix = cohort_retention_matrix(orders, customers)
    cols = [c for c in matrix.columns if c != "signup_month"][:offsets]
    return (
        matrix.orderBy("signup_month")
        .limit(cohorts)
        .select("signup_month", *[round_half_even(F.col(c), 1).alias(c) for c in cols])
    )


def retention_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Unweighted mean retention at each offset over the cohorts observed there."""
    return (
        cohort_retention(orders, customers)
        .groupBy("months_since_signup")
        .agg(
            F.count(F.lit(1)).alias("cohort_count"),
            F.avg("retention_pct").alias("avg_retention_pct"),
        )
        .orderBy("months_since_signup")
    )


def weighted_retention_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Retention at each offset weighted by cohort size, over cohorts at risk.

    A cohort is at risk at offset k (k >= 0) when its signup month plus k
    months is no later than the latest month holding cohort activity, so a
    cohort old enough to be seen but with no active customer counts as 0,
    unlike the unweighted curve. Each cohort's offsets are generated from its
    own row, so the work grows with cohorts times the calendar span only.
    """
    activity = cohort_activity(orders, customers)
    cohort_idx = (
        F.substring("signup_month", 1, 4).cast("int") * 12 + F.substring("signup_month", 6, 2).cast("int")
    )
    last = activity.agg(F.max(cohort_idx + F.col("months_since_signup"))).first()[0]
    if last is None:
        return activity.sparkSession.createDataFrame(
            [],
            "months_since_signup int, cohort_count bigint, cohort_customers bigint, "
            "active_customers bigint, weighted_retention_pct double",
        )
    at_risk = (
        cohort_sizes(customers)
        .where(cohort_idx <= F.lit(last))
        .select(
            "signup_month",
            "cohort_size",
            F.explode(F.sequence(F.lit(0), F.lit(last) - cohort_idx)).alias("months_since_signup"),
        )
    )
    return (
        at_risk.join(activity, ["signup_month", "months_since_signup"], "left")
        .groupBy("months_since_signup")
        .agg(
            F.count(F.lit(1)).alias("cohort_count"),
            F.sum("cohort_size").alias("cohort_customers"),
            F.coalesce(F.sum("active_customers"), F.lit(0)).cast("long").alias("active_customers"),
        )
        .withColumn("weighted_retention_pct", F.col("active_customers") * 100.0 / F.col("cohort_customers"))
        .orderBy("months_since_signup")
    )


def retention_by_channel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohort retention split by the matched signup row's channel."""
    activity = (
        active_months(orders, customers)
        .withColumnRenamed("signup_channel", "channel")
        .groupBy("channel", "signup_month", "months_since_signup")
        .agg(F.countDistinct("customer_id").alias("active_customers"))
    )
    sizes = cohort_sizes(customers, by_channel=True)
    return activity.join(
        sizes,
        (activity["signup_month"] == sizes["signup_month"]) & activity["channel"].eqNullSafe(sizes["channel"]),
    ).select(
        activity["channel"],
        activity["signup_month"],
        "months_since_signup",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size") * 100.0).alias("retention_pct"),
    )


def cohort_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid revenue per cohort cell and per cohort member."""
    months = active_months(valid_orders(orders), customers, revenue=F.col("gross_revenue"))
    cells = months.groupBy("signup_month", "months_since_signup").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue")
    )
    sizes = cohort_sizes(customers)
    return cells.join(F.broadcast(sizes), "signup_month", "inner").select(
        "signup_month",
        "months_since_signup",
        "total_revenue",
        "cohort_size",
        ratio("total_revenue", "cohort_size").alias("revenue_per_member"),
    )


def signup_to_first_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from a customer's earliest signup to their first dated order;
    negative when the order came first, null without orders."""
    signups = (
        customers.where(F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    firsts = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    return signups.join(firsts, "customer_id", "left").select(
        "customer_id",
        "signup_date",
        "first_order_date",
        F.datediff("first_order_date", "signup_date").alias("days_to_first_order"),
    )


_PAIRS_SQL = """
pairs AS (SELECT o.order_id, o.customer_id, o.order_date, o.is_bad_quantity, o.gross_revenue,
                 c.acquisition_channel AS channel,
                 strftime(c.signup_date, '%Y-%m') AS signup_month,
                 strftime(o.order_date, '%Y-%m') AS order_month,
                 CAST((year(o.order_date) * 12 + month(o.order_date))
                      - (year(c.signup_date) * 12 + month(c.signup_date)) AS INTEGER) AS months_since_signup
          FROM orders_clean o JOIN customers_clean c ON o.customer_id = c.customer_id),
act AS (SELECT signup_month, months_since_signup, count(DISTINCT customer_id) AS active_customers
        FROM pairs WHERE signup_month IS NOT NULL AND order_month IS NOT NULL GROUP BY 1, 2),
sizes AS (SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(DISTINCT customer_id) AS cohort_size
          FROM customers_clean WHERE signup_date IS NOT NULL GROUP BY 1),
ret AS (SELECT a.signup_month, a.months_since_signup, a.active_customers, s.cohort_size,
               a.active_customers / s.cohort_size * 100.0 AS retention_pct
        FROM act a JOIN sizes s USING (signup_month))"""

ORDERS_WITH_COHORT_SQL = with_clean_tables(
    _PAIRS_SQL
    + """
SELECT order_id, customer_id, order_date, signup_month, order_month, months_since_signup FROM pairs""",
    customers=True,
)

COHORT_ACTIVITY_SQL = with_clean_tables(_PAIRS_SQL + "\nSELECT * FROM act", customers=True)

COHORT_SIZES_SQL = with_clean_tables(
    """
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(DISTINCT customer_id) AS cohort_size
FROM customers_clean WHERE signup_date IS NOT NULL GROUP BY 1""",
    customers=True,
    orders=False,
)

COHORT_RETENTION_SQL = with_clean_tables(_PAIRS_SQL + "\nSELECT * FROM ret", customers=True)

RETENTION_CURVE_SQL = with_clean_tables(
    _PAIRS_SQL
    + """
SELECT months_since_signup, count(*) AS cohort_count, avg(retention_pct) AS avg_retention_pct
FROM ret GROUP BY 1 ORDER BY 1""",
    customers=True,
)

WEIGHTED_RETENTION_CURVE_SQL = with_clean_tables(
    _PAIRS_SQL
    + """,
cal AS (SELECT max(CAST(substr(signup_month, 1, 4) AS INTEGER) * 12 + CAST(substr(signup_month, 6, 2) AS INTEGER)
                   + months_since_signup) AS last_idx FROM act),
risk AS (SELECT s.signup_month, s.cohort_size,
                CAST(unnest(range(0, cal.last_idx - (CAST(substr(s.signup_month, 1, 4) AS INTEGER) * 12
                                                     + CAST(substr(s.signup_month, 6, 2) AS INTEGER)) + 1))
                     AS INTEGER) AS months_since_signup
         FROM sizes s CROSS JOIN cal)
SELECT r.months_since_signup, count(*) AS cohort_count, sum(r.cohort_size) AS cohort_customers,
       CAST(coalesce(sum(a.active_customers), 0) AS BIGINT) AS active_customers,
       coalesce(sum(a.active_customers), 0) * 100.0 / sum(r.cohort_size) AS weighted_retention_pct
FROM risk r LEFT JOIN act a USING (signup_month, months_since_signup)
GROUP BY 1 ORDER BY 1""",
    customers=True,
)

RETENTION_BY_CHANNEL_SQL = with_clean_tables(
    _PAIRS_SQL
    + """,
ca AS (SELECT channel, signup_month, months_since_signup, count(DISTINCT customer_id) AS active_customers
       FROM pairs WHERE signup_month IS NOT NULL AND order_month IS NOT NULL GROUP BY 1, 2, 3),
cs AS (SELECT acquisition_channel AS channel, strftime(signup_date, '%Y-%m') AS signup_month,
              count(DISTINCT customer_id) AS cohort_size
       FROM customers_clean WHERE signup_date IS NOT NULL GROUP BY 1, 2)
SELECT ca.channel, ca.signup_month, ca.months_since_signup, ca.active_customers, cs.cohort_size,
       ca.active_customers / cs.cohort_size * 100.0 AS retention_pct
FROM ca JOIN cs ON ca.signup_month = cs.signup_month AND ca.channel IS NOT DISTINCT FROM cs.channel""",
    customers=True,
)

COHORT_REVENUE_SQL = with_clean_tables(
    _PAIRS_SQL
    + """,
rv AS (SELECT signup_month, months_since_signup, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue
       FROM pairs WHERE is_bad_quantity = 0 AND signup_month IS NOT NULL AND order_month IS NOT NULL
       GROUP BY 1, 2)
SELECT rv.signup_month, rv.months_since_signup, rv.total_revenue, s.cohort_size,
       CAST(rv.total_revenue AS DOUBLE) / s.cohort_size AS revenue_per_member
FROM rv JOIN sizes s USING (signup_month)""",
    customers=True,
)

SIGNUP_TO_FIRST_ORDER_SQL = with_clean_tables(
    """
s AS (SELECT customer_id, min(signup_date) AS signup_date FROM customers_clean
      WHERE signup_date IS NOT NULL GROUP BY 1),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM orders_clean
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT s.customer_id, s.signup_date, f.first_order_date,
       CAST(date_diff('day', s.signup_date, f.first_order_date) AS INTEGER) AS days_to_first_order
FROM s LEFT JOIN f USING (customer_id)""",
    customers=True,
)
