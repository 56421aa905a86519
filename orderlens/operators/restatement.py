"""Monthly revenue as reported at each month's close and as it stands now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_string, utc_date
from orderlens.operators.cleaning import ORDERS_CLEAN_SQL, clean_orders, valid_orders

CLOSE_DAY = 5


def restate_closed_months(
    orders_raw: DataFrame, products_raw: DataFrame, category_list: DataFrame, close_day: int = CLOSE_DAY
) -> DataFrame:
    """Reported, late, corrected and current revenue per order month.

    A month closes at 00:00 UTC on ``close_day`` of the next one. A version of an
    order holds from its arrival until the next version's, so whether it counted
    at the close follows from these two times; no state is rebuilt per month.
    Versions with equal times are settled by the remaining columns.
    """
    others = [c for c in orders_raw.columns if c not in ("order_id", "ingested_at")]
    versions = Window.partitionBy("order_id").orderBy("ingested_at", *others)
    # Exact repeats go first, combined where they are read.
    known = orders_raw.distinct().select(
        "*",
        utc_date(F.lead("ingested_at").over(versions)).alias("_replaced"),
        utc_date(F.min("ingested_at").over(Window.partitionBy("order_id"))).alias("_first"),
        F.lead(F.lit(True)).over(versions).isNull().alias("_final"),
    )
    cleaned = clean_orders(known, products_raw, category_list, extra_columns=("ingested_at", "_replaced", "_first", "_final"))
    close = F.date_add(F.add_months(F.trunc("order_date", "month"), 1), close_day - 1)
    reported = (utc_date("ingested_at") < close) & (F.col("_final") | (F.col("_replaced") >= close))
    late = F.col("_final") & (F.col("_first") >= close)
    counted = valid_orders(cleaned).where(F.col("order_date").isNotNull() & (reported | F.col("_final")))

    def revenue(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("gross_revenue"))), F.lit(0)).cast("decimal(28,2)")

    months = counted.groupBy(month_string("order_date").alias("order_month")).agg(
        revenue(reported).alias("reported_revenue"), revenue(late).alias("late_revenue"), revenue(F.col("_final")).alias("current_revenue")
    )
    correction = F.col("current_revenue") - F.col("reported_revenue") - F.col("late_revenue")
    return months.select(
        "order_month", "reported_revenue", "late_revenue", correction.cast("decimal(28,2)").alias("correction_revenue"), "current_revenue"
    )


_LATEST_FIRST = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("ingested_at", "customer_id", "order_date", "product_id", "category", "quantity", "unit_price",
              "discount_pct", "gross_revenue", "acquisition_channel")
)

# Rebuilds the state at every close and at the end, one after the other.
RESTATE_CLOSED_MONTHS_SQL = (
    "WITH closes AS (SELECT m, m + INTERVAL 1 MONTH + INTERVAL 4 DAY AS close FROM (SELECT unnest(generate_series("
    "TIMESTAMP '2022-01-01', TIMESTAMP '2027-12-01', INTERVAL 1 MONTH)) AS m)),"
    " first_seen AS (SELECT order_id, min(timezone('UTC', ingested_at)) AS first FROM orders_raw GROUP BY 1),"
    " states AS (SELECT o.*, c.m, c.close FROM orders_raw o JOIN closes c ON timezone('UTC', o.ingested_at) < c.close"
    f" QUALIFY row_number() OVER (PARTITION BY o.order_id, c.m ORDER BY {_LATEST_FIRST}) = 1"
    " UNION ALL SELECT *, NULL, NULL FROM orders_raw"
    f" QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_LATEST_FIRST}) = 1),"
    + ORDERS_CLEAN_SQL.replace("FROM orders_raw o", "FROM states o").replace("o.acquisition_channel\n", "o.acquisition_channel, o.m\n")
    + """,
kept AS (
  SELECT strftime(order_date, '%Y-%m') AS month, c.m IS NULL AS final, gross_revenue,
         first >= date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS late
  FROM orders_clean c JOIN first_seen USING (order_id)
  WHERE is_bad_quantity = 0 AND order_date IS NOT NULL AND (c.m IS NULL OR c.m = date_trunc('month', order_date)))
SELECT month, coalesce(sum(gross_revenue) FILTER (WHERE NOT final), 0) AS reported,
       coalesce(sum(gross_revenue) FILTER (WHERE final AND late), 0) AS came_late,
       coalesce(sum(gross_revenue) FILTER (WHERE final), 0) - reported - came_late,
       coalesce(sum(gross_revenue) FILTER (WHERE final), 0)
FROM kept GROUP BY 1"""
)
