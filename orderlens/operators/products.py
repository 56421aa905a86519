"""Totals per product, formed before orders meet the catalogue.

One best seller can hold a tenth of all orders. Orders are therefore summed per
product where they are read, and only these totals are joined to the catalogue.
A product listed several times counts once per entry, as in the clean orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import category_key
from orderlens.operators.cleaning import OUTLIER_FACTOR, category_dimension


def product_totals(orders_raw: DataFrame, products_raw: DataFrame, category_list: DataFrame) -> DataFrame:
    """Revenue and rows of valid orders per canonical category and product."""
    valid = F.coalesce(F.col("quantity") > 0, F.lit(True))
    spelled = orders_raw.where(valid).groupBy("product_id", F.col("category").alias("_spelling")).agg(
        F.sum("gross_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_rows")
    )
    entries = products_raw.groupBy("product_id").agg(F.count(F.lit(1)).cast("int").alias("_entries"))
    named = spelled.join(entries, "product_id").join(
        category_dimension(category_list), category_key("_spelling") == F.col("_category_key"), "left"
    )
    return named.groupBy("category", "product_id").agg(
        F.sum(F.col("_revenue") * F.col("_entries")).cast("decimal(28,2)").alias("total_revenue"),
        F.sum(F.col("_rows") * F.col("_entries")).alias("order_count"),
    )


def price_outliers(orders_raw: DataFrame, products_raw: DataFrame, outlier_factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Order rows per product, and those charged above ``outlier_factor`` times a list price."""
    charged = orders_raw.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_rows"))
    above = F.col("unit_price") > F.lit(outlier_factor) * F.col("price")
    return charged.join(products_raw.select("product_id", "price"), "product_id").groupBy("product_id").agg(
        F.sum("_rows").alias("order_rows"), F.sum(F.when(above, F.col("_rows")).otherwise(F.lit(0))).alias("outlier_rows")
    )
