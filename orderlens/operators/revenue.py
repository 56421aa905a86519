"""Revenue, growth and seasonality over valid orders.

Every operator here reads the clean orders table and keeps rows with a usable
quantity; guest checkouts and price outliers stay in. Money is summed as
exact decimal. Monthly outputs have one row per observed month, so the
windows over months run on a table bounded by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_string, pct, ratio, round_half_up
from orderlens.operators.cleaning import valid_orders, with_clean_tables

FESTIVE_START = (10, 10)
FESTIVE_END = (11, 15)
GROWTH_MONTHS = ("2024-09", "2024-10", "2024-11", "2025-09", "2025-10", "2025-11")


def _revenue_aggs():
    return [
        F.sum("gross_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    ]


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and order rows per ``yyyy-MM`` month; null dates form one month."""
    return (
        valid_orders(orders)
        .groupBy(month_string("order_date").alias("order_month"))
        .agg(*_revenue_aggs())
        .orderBy(F.col("order_month").asc_nulls_first())
    )


def _growth(df: DataFrame, window) -> DataFrame:
    prev = F.lag("total_revenue").over(window)
    return df.withColumn("previous_month_revenue", prev).withColumn(
        "mom_growth_pct",
        round_half_up(
            F.col("total_revenue") - F.col("previous_month_revenue"),
            F.col("previous_month_revenue"),
            1,
            scale=100,
        ),
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous observed month.

    Missing months are not filled; the null month sorts first and is the
    previous month of the first real one. Growth is rounded to one decimal,
    halves away from zero, and is null against a null or zero revenue.
    The window is unpartitioned but runs over one row per month.
    """
    monthly = (
        valid_orders(orders)
        .groupBy(month_string("order_date").alias("order_month"))
        .agg(F.sum("gross_revenue").alias("total_revenue"))
    )
    w = Window.orderBy(F.col("order_month").asc_nulls_first())
    return _growth(monthly, w).select(
        "order_month", "total_revenue", "previous_month_revenue", "mom_growth_pct"
    ).orderBy(F.col("order_month").asc_nulls_first())


def category_monthly_growth(orders: DataFrame, months=GROWTH_MONTHS) -> DataFrame:
    """Per-category growth on the full monthly series, then shown for ``months``.

    The month filter sits above the window, so the previous month of a shown
    month is never removed before the lag is taken.
    """
    monthly = (
        valid_orders(orders)
        .groupBy("category", month_string("order_date").alias("order_month"))
        .agg(F.sum("gross_revenue").alias("total_revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("order_month").asc_nulls_first())
    grown = _growth(monthly, w)
    if months is not None:
        grown = grown.where(F.col("order_month").isin(list(months)))
    return grown.select(
        "order_month", "category", "total_revenue", "previous_month_revenue", "mom_growth_pct"
    ).orderBy(F.col("category").asc_nulls_first(), F.col("order_month").asc_nulls_first())


def festive_period(order_date, start=FESTIVE_START, end=FESTIVE_END):
    """'Festive' inside the yearly window [start, end] (month, day), else
    'Non-Festive'; a null date is 'Non-Festive'. A window that wraps the new
    year is supported."""
    md = F.month(order_date) * 100 + F.dayofmonth(order_date)
    lo, hi = start[0] * 100 + start[1], end[0] * 100 + end[1]
    inside = md.between(lo, hi) if lo <= hi else (md >= lo) | (md <= hi)
    return F.when(inside, F.lit("Festive")).otherwise(F.lit("Non-Festive"))


def _seasonality_parts(orders: DataFrame, start, end) -> DataFrame:
    """Unrounded per (category, period) figures with the period's day count."""
    tagged = valid_orders(orders).withColumn("period_type", festive_period(F.col("order_date"), start, end))
    # Distinct days per period over all categories and years. The result has
    # at most two rows, so it is broadcast to the per-category aggregate.
    days = (
        tagged.where(F.col("order_date").isNotNull())
        .groupBy("period_type")
        .agg(F.countDistinct("order_date").alias("day_count"))
    )
    per_cat = tagged.groupBy("category", "period_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("gross_revenue").alias("_revenue_sum"),
        F.count("gross_revenue").alias("_revenue_n"),
        F.sum("discount_pct").alias("_discount_sum"),
        F.count("discount_pct").alias("_discount_n"),
    )
    return per_cat.join(F.broadcast(days), "period_type", "left").withColumn(
        "day_count", F.coalesce(F.col("day_count"), F.lit(0).cast("long"))
    )


def festive_seasonality(orders: DataFrame, start=FESTIVE_START, end=FESTIVE_END) -> DataFrame:
    """Festive against non-festive daily volume, order value and discount.

    ``day_count`` counts distinct order dates in the period over all
    categories; averages weight each row equally and ignore nulls.
    """
    parts = _seasonality_parts(orders, start, end)
    return parts.select(
        "category",
        "period_type",
        "order_count",
        "day_count",
        round_half_up("order_count", "day_count", 2).alias("orders_per_day"),
        round_half_up("_revenue_sum", "_revenue_n", 0).alias("avg_order_value"),
        round_half_up("_discount_sum", "_discount_n", 1).alias("avg_discount_pct"),
    ).orderBy(F.col("category").asc_nulls_first(), "period_type")


def festive_uplift(orders: DataFrame, start=FESTIVE_START, end=FESTIVE_END) -> DataFrame:
    """Per category, festive daily volume and discount against the rest of
    the year, from unrounded figures. Only categories with both periods."""
    parts = _seasonality_parts(orders, start, end).select(
        "category",
        "period_type",
        ratio("order_count", "day_count").alias("opd"),
        ratio("_discount_sum", "_discount_n").alias("disc"),
    )
    fest = F.col("period_type") == "Festive"
    wide = parts.groupBy("category").agg(
        F.max(F.when(fest, F.col("opd"))).alias("f_opd"),
        F.max(F.when(~fest, F.col("opd"))).alias("n_opd"),
        F.max(F.when(fest, F.col("disc"))).alias("f_disc"),
        F.max(F.when(~fest, F.col("disc"))).alias("n_disc"),
        F.count_if(fest).alias("_has_f"),
        F.count_if(~fest).alias("_has_n"),
    )
    return wide.where((F.col("_has_f") > 0) & (F.col("_has_n") > 0)).select(
        "category",
        ((F.try_divide(F.col("f_opd"), F.col("n_opd")) - 1.0) * 100.0).alias("volume_uplift_pct"),
        (F.col("f_disc") - F.col("n_disc")).alias("discount_change_points"),
    )


def top_products_per_category(orders: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products per category of a clean orders table."""
    return rank_products(valid_orders(orders).groupBy("category", "product_id").agg(*_revenue_aggs()), k)


def rank_products(per_product: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products per category from product totals, ties sharing a rank.

    The rank filter lets Spark keep only the top rows of each category on the
    map side of the shuffle, so a category with many products does not move
    all of them to one task.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc_nulls_last())
    return (
        per_product.withColumn("revenue_rank", F.rank().over(w))
        .where(F.col("revenue_rank") <= k)
        .select("category", "product_id", "total_revenue", "order_count", "revenue_rank")
        .orderBy(F.col("category").asc_nulls_first(), "revenue_rank", "product_id")
    )


def executive_kpis(orders: DataFrame) -> DataFrame:
    """Valid revenue, order rows, distinct buyers and average order value."""
    return (
        valid_orders(orders)
        .agg(
            F.sum("gross_revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.countDistinct("customer_id").alias("customer_count"),
        )
        .withColumn("avg_order_value", ratio("total_revenue", "order_count"))
    )


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Valid revenue and order rows per canonical category, null included."""
    return (
        valid_orders(orders)
        .groupBy("category")
        .agg(*_revenue_aggs())
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


def peak_growth_month(orders: DataFrame) -> DataFrame:
    """Per year, the month(s) with the highest rounded growth, ties kept."""
    growth = monthly_growth(orders).where(
        F.col("order_month").isNotNull() & F.col("mom_growth_pct").isNotNull()
    )
    by_year = growth.withColumn("order_year", F.substring("order_month", 1, 4))
    w = Window.partitionBy("order_year")
    return (
        by_year.withColumn("_best", F.max("mom_growth_pct").over(w))
        .where(F.col("mom_growth_pct") == F.col("_best"))
        .select("order_year", "order_month", "mom_growth_pct")
        .orderBy("order_year", "order_month")
    )


def revenue_by_channel_month(orders: DataFrame) -> DataFrame:
    """Valid revenue per month and checkout channel; blank channels group as null."""
    channel = F.when(F.rtrim("acquisition_channel") != "", F.col("acquisition_channel"))
    return (
        valid_orders(orders)
        .groupBy(month_string("order_date").alias("order_month"), channel.alias("channel"))
        .agg(*_revenue_aggs())
        .orderBy(F.col("order_month").asc_nulls_first(), F.col("channel").asc_nulls_first())
    )


def price_outlier_rate_by_product(outliers: DataFrame) -> DataFrame:
    """Products with at least one price outlier and their share, from ``price_outliers``."""
    return (
        outliers.where(F.col("outlier_rows") > 0)
        .withColumn("outlier_rate_pct", pct("outlier_rows", "order_rows"))
        .orderBy(F.col("outlier_rate_pct").desc(), "product_id")
    )


def discount_depth_by_month(orders: DataFrame) -> DataFrame:
    """Average discount and the share of discounted rows per month and category.

    Shows how discounting moves through the year, not only in the festive
    window. Valid orders only; a null discount is left out of the average
    and does not count as discounted. Null dates form one month and an
    unmatched category is its own group.
    """
    return (
        valid_orders(orders)
        .groupBy(month_string("order_date").alias("order_month"), "category")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("discount_pct").alias("_discount_sum"),
            F.count("discount_pct").alias("_discount_n"),
            F.count_if(F.col("discount_pct") > 0).alias("_discounted"),
        )
        .select(
            "order_month",
            "category",
            "order_count",
            round_half_up("_discount_sum", "_discount_n", 1).alias("avg_discount_pct"),
            round_half_up("_discounted", "order_count", 1, scale=100).alias("discounted_share_pct"),
        )
        .orderBy(F.col("order_month").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


def guest_share_by_month(orders: DataFrame) -> DataFrame:
    """Share of valid order rows per month placed as guest checkouts."""
    return (
        valid_orders(orders)
        .groupBy(month_string("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("is_guest_checkout") == 1).alias("guest_orders"),
        )
        .withColumn("guest_share_pct", pct("guest_orders", "order_count"))
        .orderBy(F.col("order_month").asc_nulls_first())
    )


# DuckDB statements of the same results, over the raw tables registered as
# views under their names. They share the clean-table definitions.
_VALID = "(SELECT * FROM orders_clean WHERE is_bad_quantity = 0)"
_MONTH = "strftime(order_date, '%Y-%m')"

MONTHLY_REVENUE_SQL = with_clean_tables(
    f"""
SELECT {_MONTH} AS order_month,
       CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue,
       count(*) AS order_count
FROM {_VALID} v
GROUP BY 1
ORDER BY 1 NULLS FIRST"""
)

MONTHLY_GROWTH_SQL = with_clean_tables(
    f"""
m AS (SELECT {_MONTH} AS order_month, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue
        FROM {_VALID} v GROUP BY 1),
g AS (SELECT *, lag(total_revenue) OVER (ORDER BY order_month NULLS FIRST) AS previous_month_revenue FROM m)
SELECT order_month, total_revenue, previous_month_revenue,
       round(CAST((total_revenue - previous_month_revenue) * 1000 AS DOUBLE)
             / CAST(nullif(previous_month_revenue, 0) AS DOUBLE), 0) / 10.0 AS mom_growth_pct
FROM g ORDER BY order_month NULLS FIRST"""
)

CATEGORY_MONTHLY_GROWTH_SQL = with_clean_tables(
    f"""
m AS (SELECT category, {_MONTH} AS order_month, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue
      FROM {_VALID} v GROUP BY 1, 2),
g AS (SELECT *, lag(total_revenue) OVER (PARTITION BY category ORDER BY order_month NULLS FIRST)
                AS previous_month_revenue FROM m)
SELECT order_month, category, total_revenue, previous_month_revenue,
       round(CAST((total_revenue - previous_month_revenue) * 1000 AS DOUBLE)
             / CAST(nullif(previous_month_revenue, 0) AS DOUBLE), 0) / 10.0 AS mom_growth_pct
FROM g
WHERE order_month IN ('2024-09', '2024-10', '2024-11', '2025-09', '2025-10', '2025-11')
ORDER BY category NULLS FIRST, order_month"""
)

_FESTIVE_PARTS_SQL = f"""
t AS (SELECT *, CASE WHEN month(order_date) * 100 + day(order_date) BETWEEN 1010 AND 1115
                     THEN 'Festive' ELSE 'Non-Festive' END AS period_type
      FROM {_VALID} v),
d AS (SELECT period_type, count(DISTINCT order_date) AS day_count FROM t
      WHERE order_date IS NOT NULL GROUP BY 1),
p AS (SELECT category, period_type, count(*) AS order_count,
             sum(gross_revenue) AS rs, count(gross_revenue) AS rn,
             sum(discount_pct) AS ds, count(discount_pct) AS dn
      FROM t GROUP BY 1, 2),
j AS (SELECT p.*, coalesce(d.day_count, 0) AS day_count FROM p LEFT JOIN d USING (period_type))"""

FESTIVE_SEASONALITY_SQL = with_clean_tables(
    f"""{_FESTIVE_PARTS_SQL}
SELECT category, period_type, order_count, day_count,
       round(CAST(order_count * 100 AS DOUBLE) / nullif(day_count, 0), 0) / 100.0 AS orders_per_day,
       round(CAST(rs AS DOUBLE) / nullif(rn, 0), 0) / 1.0 AS avg_order_value,
       round(CAST(ds * 10 AS DOUBLE) / nullif(dn, 0), 0) / 10.0 AS avg_discount_pct
FROM j ORDER BY category NULLS FIRST, period_type"""
)

FESTIVE_UPLIFT_SQL = with_clean_tables(
    f"""{_FESTIVE_PARTS_SQL},
u AS (SELECT category, period_type,
             CAST(order_count AS DOUBLE) / nullif(day_count, 0) AS opd,
             CAST(ds AS DOUBLE) / nullif(dn, 0) AS disc FROM j)
SELECT f.category,
       (f.opd / nullif(n.opd, 0) - 1.0) * 100.0 AS volume_uplift_pct,
       f.disc - n.disc AS discount_change_points
FROM u f JOIN u n ON f.category IS NOT DISTINCT FROM n.category
WHERE f.period_type = 'Festive' AND n.period_type = 'Non-Festive'"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_clean_tables(
    f"""
p AS (SELECT category, product_id, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue,
             count(*) AS order_count
      FROM {_VALID} v GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER)
                AS revenue_rank FROM p)
SELECT category, product_id, total_revenue, order_count, revenue_rank FROM r
WHERE revenue_rank <= 3 ORDER BY category NULLS FIRST, revenue_rank, product_id"""
)

EXECUTIVE_KPIS_SQL = with_clean_tables(
    f"""
SELECT CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       CAST(sum(gross_revenue) AS DOUBLE) / nullif(count(*), 0) AS avg_order_value
FROM {_VALID} v"""
)

REVENUE_BY_CATEGORY_SQL = with_clean_tables(
    f"""
SELECT category, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue, count(*) AS order_count
FROM {_VALID} v GROUP BY 1 ORDER BY 2 DESC NULLS LAST"""
)

PEAK_GROWTH_MONTH_SQL = with_clean_tables(
    f"""
m AS (SELECT {_MONTH} AS order_month, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue
      FROM {_VALID} v GROUP BY 1),
g AS (SELECT order_month,
             round(CAST((total_revenue - lag(total_revenue) OVER w) * 1000 AS DOUBLE)
                   / CAST(nullif(lag(total_revenue) OVER w, 0) AS DOUBLE), 0) / 10.0 AS mom_growth_pct
      FROM m WINDOW w AS (ORDER BY order_month NULLS FIRST)),
y AS (SELECT substr(order_month, 1, 4) AS order_year, order_month, mom_growth_pct FROM g
      WHERE order_month IS NOT NULL AND mom_growth_pct IS NOT NULL)
SELECT order_year, order_month, mom_growth_pct FROM y
WHERE mom_growth_pct = (SELECT max(mom_growth_pct) FROM y y2 WHERE y2.order_year = y.order_year)
ORDER BY 1, 2"""
)

REVENUE_BY_CHANNEL_MONTH_SQL = with_clean_tables(
    f"""
SELECT {_MONTH} AS order_month,
       CASE WHEN rtrim(acquisition_channel, ' ') <> '' THEN acquisition_channel END AS channel,
       CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue, count(*) AS order_count
FROM {_VALID} v GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
)

PRICE_OUTLIER_RATE_BY_PRODUCT_SQL = with_clean_tables(
    """
SELECT product_id, count(*) AS order_rows, count_if(is_price_outlier = 1) AS outlier_rows,
       count_if(is_price_outlier = 1) * 100.0 / count(*) AS outlier_rate_pct
FROM orders_clean GROUP BY 1 HAVING count_if(is_price_outlier = 1) > 0"""
)

GUEST_SHARE_BY_MONTH_SQL = with_clean_tables(
    f"""
SELECT {_MONTH} AS order_month, count(*) AS order_count,
       count_if(is_guest_checkout = 1) AS guest_orders,
       CAST(count_if(is_guest_checkout = 1) AS DOUBLE) * 100.0 / count(*) AS guest_share_pct
FROM {_VALID} v GROUP BY 1 ORDER BY 1 NULLS FIRST"""
)

DISCOUNT_DEPTH_BY_MONTH_SQL = with_clean_tables(
    f"""
SELECT {_MONTH} AS order_month, category, count(*) AS order_count,
       round(CAST(sum(discount_pct) * 10 AS DOUBLE) / nullif(count(discount_pct), 0), 0) / 10.0 AS avg_discount_pct,
       round(CAST(count_if(discount_pct > 0) * 1000 AS DOUBLE) / count(*), 0) / 10.0 AS discounted_share_pct
FROM {_VALID} v GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
)
