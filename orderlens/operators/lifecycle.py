"""How customers come, stay, return and leave.

All reports here start from the days on which identified customers bought.
Orders are reduced to one row per customer and day first, so repeated order
rows change nothing and a customer with very many orders stays a small group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_index, ratio
from orderlens.operators.cleaning import with_clean_tables
from orderlens.operators.revenue import festive_period
from orderlens.operators.rfm import CHURN_DAYS
from orderlens.plans.workspace import shared_dir

THRESHOLDS = tuple(range(30, 361, 30))
HORIZON_DAYS = 180


def buying_days(orders: DataFrame, *keys: str, **sums: Column) -> tuple[DataFrame, dt.date | None]:
    """Days on which identified customers bought, and the latest date of all clean orders.

    One row per customer, day and further ``keys``, with ``sums`` over its valid
    rows. The table is checkpointed, so the orders are read once for both.
    """
    shared_dir(orders.sparkSession)
    valid = F.col("is_bad_quantity") == 0
    days = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date", *keys)
        .agg(F.count_if(valid).alias("_rows"), *[F.sum(F.when(valid, c)).alias(name) for name, c in sums.items()])
        .checkpoint(eager=True)
    )
    latest = days.agg(F.max("order_date")).first()[0]
    return days.where(F.col("customer_id").isNotNull() & (F.col("_rows") > 0)).drop("_rows"), latest


def _month_name(index: Column) -> Column:
    """yyyy-MM text of a month number as ``month_index`` gives it."""
    return F.format_string("%04d-%02d", F.floor((index - 1) / 12), (index - 1) % 12 + 1)


def customer_base_movement(orders: DataFrame, threshold_days: int = CHURN_DAYS) -> DataFrame:
    """Opening, new, won back, lost and closing customers of every calendar month.

    A customer is active at a month's end when their latest order is at most
    ``threshold_days`` (31 or more) old. Only a customer's last day in each month
    matters. From it follows the month in which they would be lost, so each
    customer gives a few events instead of one row per month of their life.
    """
    if threshold_days < 31:
        raise ValueError("threshold_days must be at least 31, so that an order counts at the end of its month")
    days, _ = buying_days(orders)
    months = days.groupBy("customer_id", month_index("order_date").alias("month")).agg(F.max("order_date").alias("day"))
    history = Window.partitionBy("customer_id").orderBy("month")
    expires = month_index(F.date_add("day", threshold_days + 1))
    moves = months.withColumn("expires", expires).select(
        "month",
        "expires",
        F.lag("expires").over(history).alias("expired"),
        F.lead("month").over(history).alias("next_month"),
    )
    one = F.lit(1).cast("long")
    none = F.lit(0).cast("long")
    came = F.struct(
        F.col("month"),
        F.when(F.col("expired").isNull(), one).otherwise(none).alias("new"),
        F.when(F.col("expired") < F.col("month"), one).otherwise(none).alias("back"),
        none.alias("lost"),
        F.lit(True).alias("ordered"),
    )
    stays = F.col("next_month") <= F.col("expires")
    left = F.struct(
        F.col("expires").alias("month"), none.alias("new"), none.alias("back"), one.alias("lost"), F.lit(False).alias("ordered")
    )
    events = moves.select(F.inline(F.when(stays, F.array(came)).otherwise(F.array(came, left))))
    per_month = events.groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("new", "back", "lost")], F.max("ordered").alias("ordered")
    )
    # From here on there is one row per month.
    calendar = Window.orderBy("month")
    following = F.coalesce(F.lead("month").over(calendar), F.col("month") + 1)
    filled = per_month.select(
        "*",
        following.alias("following"),
        F.max(F.when(F.col("ordered"), F.col("month"))).over(Window.partitionBy()).alias("last"),
    ).withColumn("shown", F.explode(F.sequence("month", F.col("following") - 1)))
    counts = filled.where(F.col("shown") <= F.col("last")).select(
        F.col("shown").alias("month"),
        *[F.when(F.col("shown") == F.col("month"), F.col(c)).otherwise(none).alias(c) for c in ("new", "back", "lost")],
    )
    closing = F.sum(F.col("new") + F.col("back") - F.col("lost")).over(calendar)
    return counts.withColumn("closing", closing).select(
        _month_name(F.col("month")).alias("month"),
        (F.col("closing") - F.col("new") - F.col("back") + F.col("lost")).alias("opening_customers"),
        F.col("new").alias("new_customers"),
        F.col("back").alias("won_back_customers"),
        F.col("lost").alias("lost_customers"),
        F.col("closing").alias("closing_customers"),
    )


def churn_threshold_backtest(orders: DataFrame, thresholds=THRESHOLDS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """How well each inactivity threshold foretells that a customer stays away.

    A case is a customer at a month's end after their first order, as long as the
    ``horizon`` after it is covered by data. It is lost when no order follows
    within the horizon. Customers with the same last and next day are counted
    together before their month ends are listed.
    """
    days, latest = buying_days(orders)
    until = F.lit(latest).cast("date")
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    spans = days.select("order_date", following.alias("next_day")).groupBy("order_date", "next_day").agg(F.count(F.lit(1)).alias("n"))
    end = F.least(F.date_sub(until, horizon), F.date_sub("next_day", 1))
    first_end = F.last_day("order_date")
    ends = spans.where(first_end <= end).select(
        "order_date", "next_day", "n", F.explode(F.sequence(F.trunc(first_end, "month"), end, F.expr("interval 1 month"))).alias("month")
    ).withColumn("day", F.last_day("month")).where(F.col("day") <= end)
    lost = F.col("next_day").isNull() | (F.col("next_day") > F.date_add("day", horizon))
    idle = ends.groupBy(F.datediff("day", "order_date").alias("idle"), lost.alias("lost")).agg(F.sum("n").alias("n"))
    tested = F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("threshold_days")
    flagged = F.col("idle") > F.col("threshold_days")

    def cases(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    counted = idle.select("*", tested).groupBy("threshold_days").agg(
        cases(flagged).alias("flagged_cases"),
        cases(flagged & F.col("lost")).alias("flagged_lost_cases"),
        cases(F.col("lost")).alias("lost_cases"),
    )
    listed = orders.sparkSession.range(1).select(tested)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("flagged_cases", "flagged_lost_cases", "lost_cases")]
    return listed.join(counted, "threshold_days", "left").select("threshold_days", *counts).select(
        "*",
        (ratio("flagged_lost_cases", "flagged_cases") * 100).alias("precision_pct"),
        (ratio("flagged_lost_cases", "lost_cases") * 100).alias("recall_pct"),
    )


def repurchase_curve(orders: DataFrame) -> DataFrame:
    """Share of buyers who have returned by each day after their first purchase.

    A Kaplan-Meier estimate: customers who have not returned yet count as at risk
    until the latest order date. The windows run over one row per duration.
    """
    days, latest = buying_days(orders)
    history = Window.partitionBy("customer_id").orderBy("order_date")
    first = days.select(
        "order_date", F.lead("order_date").over(history).alias("back"), F.row_number().over(history).alias("place")
    ).where(F.col("place") == 1)
    waited = F.datediff(F.coalesce("back", F.lit(latest).cast("date")), "order_date")
    durations = first.groupBy(waited.alias("days_since_first")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("back").alias("returned")
    )
    later = Window.orderBy(F.col("days_since_first").desc())
    at_risk = durations.withColumn("at_risk", F.sum("customers").over(later)).where(F.col("returned") > 0)
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days_since_first"))
    return at_risk.select("days_since_first", "at_risk", "returned", (1 - stayed_away).alias("returned_share"))


def festive_buyer_quality(orders: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What customers won in the festive window and at other times buy afterwards.

    Customers count in each category of their first day, if the ``horizon`` after
    it is covered by data. Returns and revenue are those of any category.
    """
    days, latest = buying_days(
        orders,
        "category",
        discount=F.col("discount_pct"),
        discounted=F.col("discount_pct").isNotNull().cast("int"),
        revenue=F.col("gross_revenue"),
    )
    customer = Window.partitionBy("customer_id")
    later = F.col("order_date").between(F.date_add("first_day", 1), F.date_add("first_day", horizon))
    judged = (
        days.withColumn("first_day", F.min("order_date").over(customer))
        .withColumn("returned", F.max(later.cast("int")).over(customer))
        .withColumn("later_revenue", F.sum(F.when(later, F.col("revenue"))).over(customer))
        .where((F.col("order_date") == F.col("first_day")) & (F.date_add("first_day", horizon) <= F.lit(latest).cast("date")))
    )
    return judged.groupBy("category", festive_period(F.col("first_day")).alias("first_period")).agg(
        F.count(F.lit(1)).alias("buyers"),
        ratio(F.sum("discount"), F.sum("discounted")).alias("avg_first_discount_pct"),
        (F.sum("returned") * 100.0 / F.count(F.lit(1))).cast("double").alias("return_rate_pct"),
        ratio(F.coalesce(F.sum("later_revenue"), F.lit(0)), F.count(F.lit(1))).alias("later_revenue_per_buyer"),
    )


_DAYS = """
latest AS (SELECT max(order_date) AS day FROM orders_clean),
bought AS (SELECT * FROM orders_clean WHERE is_bad_quantity = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL),
ends AS (SELECT last_day(CAST(m AS DATE)) AS d FROM (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS m
  FROM bought))"""

CUSTOMER_BASE_MOVEMENT_SQL = with_clean_tables(
    _DAYS
    + """,
state AS (
  SELECT d, customer_id, min(order_date) AS first_day,
         coalesce(date_diff('day', max(order_date), d) <= 210, false) AS at_end,
         coalesce(date_diff('day', max(order_date) FILTER (WHERE order_date < date_trunc('month', d)),
                            CAST(date_trunc('month', d) AS DATE) - 1) <= 210, false) AS at_start
  FROM ends JOIN bought ON order_date <= d GROUP BY 1, 2)
SELECT strftime(d, '%Y-%m') AS month, count_if(at_start), count_if(first_day >= date_trunc('month', d)),
       count_if(first_day < date_trunc('month', d) AND NOT at_start AND at_end),
       count_if(at_start AND NOT at_end), count_if(at_end)
FROM state GROUP BY d"""
)

CHURN_THRESHOLD_BACKTEST_SQL = with_clean_tables(
    _DAYS
    + """,
cases AS (
  SELECT d, customer_id, date_diff('day', max(order_date) FILTER (WHERE order_date <= d), d) AS idle,
         count_if(order_date > d AND order_date <= d + 180) = 0 AS lost
  FROM ends CROSS JOIN bought WHERE d + 180 <= (SELECT day FROM latest)
  GROUP BY 1, 2 HAVING min(order_date) <= d),
limits AS (SELECT CAST(unnest(range(30, 361, 30)) AS INTEGER) AS threshold_days)
SELECT threshold_days, count_if(idle > threshold_days) AS flagged, count_if(idle > threshold_days AND lost) AS both_,
       count_if(lost) AS lost_cases, both_ * 100.0::DOUBLE / nullif(flagged, 0), both_ * 100.0::DOUBLE / nullif(lost_cases, 0)
FROM limits CROSS JOIN cases GROUP BY 1"""
)

REPURCHASE_CURVE_SQL = with_clean_tables(
    _DAYS
    + """,
firsts AS (SELECT customer_id, min(order_date) AS f FROM bought GROUP BY 1),
waits AS (
  SELECT date_diff('day', f, coalesce(min(order_date) FILTER (WHERE order_date > f), (SELECT day FROM latest))) AS t,
         count_if(order_date > f) > 0 AS returned
  FROM firsts JOIN bought USING (customer_id) GROUP BY customer_id, f),
steps AS (SELECT t, (SELECT count(*) FROM waits w WHERE w.t >= s.t) AS n, count(*) AS r FROM waits s WHERE returned GROUP BY t)
SELECT CAST(t AS INTEGER), n, r,
       1 - (SELECT product(1 - e.r / e.n) FROM steps e WHERE e.t <= s.t) FROM steps s"""
)

FESTIVE_BUYER_QUALITY_SQL = with_clean_tables(
    _DAYS
    + """,
firsts AS (SELECT customer_id, min(order_date) AS f FROM bought GROUP BY 1 HAVING f + 180 <= (SELECT day FROM latest)),
after_first AS (
  SELECT customer_id, coalesce(sum(gross_revenue), 0) AS revenue FROM firsts JOIN bought USING (customer_id)
  WHERE order_date > f AND order_date <= f + 180 GROUP BY 1),
won AS (
  SELECT category, customer_id, f, sum(discount_pct) AS s, count(discount_pct) AS n FROM firsts JOIN bought USING (customer_id)
  WHERE order_date = f GROUP BY 1, 2, 3)
SELECT category, CASE WHEN month(f) * 100 + day(f) BETWEEN 1010 AND 1115 THEN 'Festive' ELSE 'Non-Festive' END,
       count(*), CAST(sum(s) AS DOUBLE) / sum(n), count(a.customer_id) * 100.0::DOUBLE / count(*),
       CAST(coalesce(sum(a.revenue), 0) AS DOUBLE) / count(*)
FROM won LEFT JOIN after_first a USING (customer_id) GROUP BY 1, 2"""
)
