"""What moved revenue: a bridge from year to year, and days out of line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_string
from orderlens.operators.cleaning import valid_orders, with_clean_tables

#: Distances in days to the same weekdays whose median is a day's expected revenue.
SAME_WEEKDAYS = (7, 14, 21, 28)
#: Days before and after that tell how far revenue usually strays.
USUAL_DAYS = 28
#: A day is reported when it strays by more than this many times the usual amount.
ANOMALY_LIMIT = 6


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Each month's revenue change against the year before, split by cause, per category.

    - ``volume_effect``: more or fewer units, at last year's revenue per unit;
    - ``price_effect``: other unit prices of products sold in both months;
    - ``discount_effect``: a smaller or larger part of the full price taken off these;
    - ``mix_effect``: the rest, from dearer or cheaper products being bought.

    The four add up to the change. Orders are summed per product and month
    first. Each sum then counts in its own month and in the one a year later,
    so the table needs no join with itself.
    """
    usable = F.col("order_date").isNotNull() & F.col("quantity").isNotNull() & F.col("gross_revenue").isNotNull()
    sold = (
        valid_orders(orders)
        .where(usable & (F.col("unit_price") > 0))
        .groupBy("category", "product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("quantity").alias("q"), F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("full"), F.sum("gross_revenue").alias("net"))
    )
    uses = F.array(
        F.struct("month", F.lit(True).alias("now")), F.struct(F.add_months("month", 12).alias("month"), F.lit(False).alias("now"))
    )
    sides = [F.sum(F.when(F.col("now") == now, F.col(c))).alias(f"{c}{int(now)}") for c in ("q", "full", "net") for now in (True, False)]
    products = sold.withColumn("use", F.explode(uses)).select("category", "product_id", "use.*", "q", "full", "net")
    pairs = products.groupBy("category", "product_id", "month").agg(*sides)
    kept_share = F.col("net0").cast("double") / F.col("full0")
    months = pairs.groupBy("category", "month").agg(
        *[F.sum(c).alias(c) for c in ("q1", "q0", "net1", "net0")],
        F.coalesce(F.sum((F.col("full1") - F.col("q1") * F.col("full0") / F.col("q0")) * kept_share), F.lit(0.0)).alias("price_effect"),
        F.coalesce(F.sum(F.col("net1").cast("double") - F.col("full1") * kept_share), F.lit(0.0)).alias("discount_effect"),
    )
    revenue, previous = F.col("net1").cast("double"), F.col("net0").cast("double")
    return (
        months.where(F.col("q1").isNotNull() & F.col("q0").isNotNull())
        .withColumn("volume_effect", (F.col("q1") - F.col("q0")) * previous / F.col("q0"))
        .select(
            month_string("month").alias("order_month"),
            "category",
            F.col("net1").cast("decimal(28,2)").alias("revenue"),
            F.col("net0").cast("decimal(28,2)").alias("previous_revenue"),
            "volume_effect",
            "price_effect",
            "discount_effect",
            (revenue - previous - F.col("volume_effect") - F.col("price_effect") - F.col("discount_effect")).alias("mix_effect"),
        )
    )


def _median(values: Column) -> Column:
    """Median of an array's values without nulls; null if there are none."""
    ordered = F.array_sort(F.array_compact(values))
    n = F.size(ordered)
    middle = [F.get(ordered, F.floor(i).cast("int")) for i in ((n - 1) / 2, n / 2)]
    return (middle[0] + middle[1]) / 2


def revenue_anomaly_days(orders: DataFrame, limit: float = ANOMALY_LIMIT) -> DataFrame:
    """Days on which a category's revenue is far from that of the same weekday in nearby weeks.

    ``score`` tells by how many times the usual deviation of the weeks around, and
    is negative for too little revenue. Days without any order count as zero. All
    windows run over daily totals, so a category never has more rows than the
    calendar has days. Amounts are whole cents until the end, so medians are exact.
    """
    daily = (
        valid_orders(orders)
        .where(F.col("order_date").isNotNull())
        .groupBy("category", "order_date")
        .agg((F.coalesce(F.sum("gross_revenue"), F.lit(0)) * 100).cast("double").alias("cents"))
    )
    everywhere, category = Window.partitionBy(), Window.partitionBy("category").orderBy("order_date")
    bounds = daily.groupBy("category").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    calendar = bounds.select("category", F.min("first").over(everywhere).alias("first"), F.max("last").over(everywhere).alias("last")).select(
        "category", F.explode(F.sequence("first", "last")).alias("order_date")
    )
    same_day = daily["category"].eqNullSafe(calendar["category"]) & (daily["order_date"] == calendar["order_date"])
    filled = calendar.join(daily, same_day, "left").select(calendar["category"], calendar["order_date"], F.coalesce("cents", F.lit(0.0)).alias("cents"))
    neighbours = F.array(*[F.lag("cents", days * side).over(category) for days in SAME_WEEKDAYS for side in (1, -1)])
    around = F.collect_list(F.abs("deviation")).over(category.rowsBetween(-USUAL_DAYS, USUAL_DAYS))
    judged = (
        filled.withColumn("near", neighbours)
        .withColumn("expected", _median(F.col("near")))
        .withColumn("deviation", F.col("cents") - F.col("expected"))
        .withColumn("around", around)
        .withColumn("usual", _median(F.col("around")))
    )
    return judged.where((F.col("usual") > 0) & (F.abs("deviation") > limit * F.col("usual"))).select(
        "category",
        "order_date",
        (F.col("cents") / 100).cast("decimal(28,2)").alias("revenue"),
        (F.col("expected") / 100).alias("expected_revenue"),
        (F.col("deviation") / F.col("usual")).alias("score"),
    )


REVENUE_BRIDGE_SQL = with_clean_tables(
    """
sold AS (
  SELECT category, product_id, date_trunc('month', order_date) AS m, sum(quantity)::DOUBLE AS q,
         sum(quantity * unit_price)::DOUBLE AS f, sum(gross_revenue) AS n
  FROM orders_clean
  WHERE is_bad_quantity = 0 AND order_date IS NOT NULL AND quantity IS NOT NULL AND gross_revenue IS NOT NULL AND unit_price > 0
  GROUP BY ALL),
totals AS (SELECT category, m, sum(q) AS q, sum(n) AS n FROM sold GROUP BY ALL),
both_years AS (
  SELECT a.category, a.m, sum((a.f - a.q * b.f / b.q) * b.n::DOUBLE / b.f) AS price, sum(a.n::DOUBLE - a.f * b.n::DOUBLE / b.f) AS discount
  FROM sold a JOIN sold b ON a.category IS NOT DISTINCT FROM b.category AND a.product_id = b.product_id AND a.m = b.m + INTERVAL 1 YEAR
  GROUP BY ALL),
effects AS (
  SELECT t.m, t.category, t.n AS revenue, y.n AS previous, (t.q - y.q) * y.n::DOUBLE / y.q AS volume,
         coalesce(price, 0) AS price, coalesce(discount, 0) AS discount
  FROM totals t JOIN totals y ON t.category IS NOT DISTINCT FROM y.category AND t.m = y.m + INTERVAL 1 YEAR
  LEFT JOIN both_years b ON t.category IS NOT DISTINCT FROM b.category AND t.m = b.m)
SELECT strftime(m, '%Y-%m'), category, revenue, previous, volume, price, discount,
       (revenue - previous)::DOUBLE - volume - price - discount FROM effects"""
)

REVENUE_ANOMALY_DAYS_SQL = with_clean_tables(
    """
bought AS (SELECT category, order_date, gross_revenue FROM orders_clean WHERE is_bad_quantity = 0 AND order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d FROM bought),
daily AS (
  SELECT c.category, d, (coalesce(sum(gross_revenue), 0) * 100)::DOUBLE AS cents
  FROM (SELECT DISTINCT category FROM bought) c CROSS JOIN days
  LEFT JOIN bought b ON b.order_date = d AND b.category IS NOT DISTINCT FROM c.category GROUP BY ALL),
expected AS (
  SELECT a.category, a.d, a.cents, median(b.cents) AS expected
  FROM daily a LEFT JOIN daily b ON a.category IS NOT DISTINCT FROM b.category AND abs(a.d - b.d) IN (7, 14, 21, 28) GROUP BY ALL),
usual AS (
  SELECT a.category, a.d, a.cents, a.expected, median(abs(b.cents - b.expected)) AS usual
  FROM expected a JOIN expected b ON a.category IS NOT DISTINCT FROM b.category AND abs(a.d - b.d) <= 28 GROUP BY ALL)
SELECT category, d, (cents / 100)::DECIMAL(28, 2), expected / 100, (cents - expected) / usual
FROM usual WHERE usual > 0 AND abs(cents - expected) > 6 * usual"""
)
