"""Revenue subtotals for every combination of dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import blank_to_null, month_string
from orderlens.operators.cleaning import valid_orders, with_clean_tables

DIMENSIONS = ("order_month", "category", "channel")
#: Orders of the dimensions, and how many leading ones of each make a level.
SORTS = (
    (("order_month", "category", "channel"), (2, 1, 0)),
    (("category", "channel", "order_month"), (2, 1)),
    (("channel", "order_month", "category"), (2, 1)),
)


def _level(kept: tuple) -> str:
    """Column for the buyers of the level that keeps these dimensions."""
    return "buyers_" + "".join("1" if d in kept else "0" for d in DIMENSIONS)


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Revenue, order rows and distinct buyers per month, category and checkout channel, at all subtotals.

    ``all_months``, ``all_categories`` and ``all_channels`` are 1 where the row
    sums over that dimension, which tells it from a null value. Orders are summed
    per customer and cell first. For each level one of a customer's cells is marked
    in every subtotal it belongs to, so that buyers add up like orders do and the
    levels are formed from one row per cell.
    """
    per_customer = (
        valid_orders(orders)
        .groupBy(
            month_string("order_date").alias("order_month"),
            "category",
            blank_to_null("acquisition_channel").alias("channel"),
            "customer_id",
        )
        .agg(F.sum("gross_revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    known = F.col("customer_id").isNotNull()
    marked = per_customer.withColumn(_level(DIMENSIONS), known.cast("int"))
    # Levels that share an order of the dimensions share a sort.
    for order, lengths in SORTS:
        for n in lengths:
            first = F.row_number().over(Window.partitionBy("customer_id", *order[:n]).orderBy(*order[n:])) == 1
            marked = marked.withColumn(_level(order[:n]), (known & first).cast("int"))
    levels = [_level(order[:n]) for order, lengths in SORTS for n in lengths] + [_level(DIMENSIONS)]
    cells = marked.groupBy(*DIMENSIONS).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), *[F.sum(level).alias(level) for level in levels]
    )
    totals = cells.cube(*DIMENSIONS).agg(
        F.grouping("order_month").cast("int").alias("all_months"),
        F.grouping("category").cast("int").alias("all_categories"),
        F.grouping("channel").cast("int").alias("all_channels"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("orders").alias("order_count"),
        *[F.sum(level).alias(level) for level in levels],
    )
    kept = F.concat(*[(1 - F.col(c)).cast("string") for c in ("all_months", "all_categories", "all_channels")])
    buyers = F.coalesce(*[F.when(kept == level.removeprefix("buyers_"), F.col(level)) for level in levels])
    # The grand total of an empty table has no order rows.
    return totals.where(F.col("order_count") > 0).withColumn("buyers", buyers).drop(*levels)


REVENUE_CUBE_SQL = with_clean_tables(
    """
v AS (SELECT strftime(order_date, '%Y-%m') AS order_month, category,
             CASE WHEN rtrim(acquisition_channel, ' ') <> '' THEN acquisition_channel END AS channel, customer_id, gross_revenue
      FROM orders_clean WHERE is_bad_quantity = 0)
SELECT order_month, category, channel, grouping(order_month), grouping(category), grouping(channel),
       sum(gross_revenue), count(*), count(DISTINCT customer_id)
FROM v GROUP BY CUBE (order_month, category, channel)"""
)
