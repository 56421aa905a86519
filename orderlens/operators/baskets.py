"""Categories that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_string
from orderlens.operators.cleaning import identified_valid_orders, with_clean_tables


def basket_affinity(orders: DataFrame) -> DataFrame:
    """Support and lift of each pair of categories found in one basket.

    A basket is what one customer bought in one month, as a set of categories.
    Equal baskets are counted first; there are few different ones, since the
    canonical list is short, so pairs are formed from that small table.
    """
    bought = identified_valid_orders(orders).where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
    baskets = bought.groupBy("customer_id", month_string("order_date").alias("month")).agg(
        F.sort_array(F.collect_set("category")).alias("basket")
    )
    kinds = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("baskets"))
    total = kinds.agg(F.sum("baskets").alias("total"))
    first = kinds.select("basket", "baskets", F.explode("basket").alias("category_a"))
    pairs = first.withColumn("category_b", F.explode("basket")).where(F.col("category_a") < F.col("category_b"))
    pairs = pairs.groupBy("category_a", "category_b").agg(F.sum("baskets").alias("baskets_together"))
    single = first.groupBy("category_a").agg(F.sum("baskets").alias("with_a"))
    other = single.select(F.col("category_a").alias("category_b"), F.col("with_a").alias("with_b"))
    together, n = F.col("baskets_together").cast("double"), F.col("total").cast("double")
    return pairs.join(single, "category_a").join(other, "category_b").crossJoin(F.broadcast(total)).select(
        "category_a",
        "category_b",
        "baskets_together",
        (together / n).alias("support"),
        (together * n / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
    )


BASKET_AFFINITY_SQL = with_clean_tables(
    """
baskets AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month, category FROM orders_clean
  WHERE is_bad_quantity = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL),
single AS (SELECT category, count(*) AS n FROM baskets GROUP BY 1),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, month FROM baskets)),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.month = b.month AND a.category < b.category
  GROUP BY 1, 2)
SELECT category_a, category_b, p.n AS baskets_together, CAST(p.n AS DOUBLE) / t.n AS support,
       CAST(p.n AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b CROSS JOIN total t"""
)
