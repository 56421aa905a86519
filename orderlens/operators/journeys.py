"""How first discounts and earlier purchases shape what customers do next."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import identified_valid_orders, with_clean_tables
from orderlens.operators.lifecycle import HORIZON_DAYS, buying_days

#: Mean discount, in percent, from which a first purchase counts as deeply discounted.
DEEP_PCT = 25
MAX_PATH = 4
MIN_PATH_SHARE = 0.01
#: Paths held at a time while they are counted.
MOST_PATHS = 4_000_000


def discount_effect_on_return(orders: DataFrame, deep_pct: float = DEEP_PCT, horizon: int = HORIZON_DAYS) -> DataFrame:
    """How a deep discount on the first purchase changes the share of customers who return.

    ``raw_effect_points`` compares all deeply discounted buyers of a category with
    all others. ``effect_points`` compares each one only with the others won on
    the same day, so that seasons with many discounts don't bias it. Customers
    are counted per category, first day and kind of discount; the comparison
    works on these counts.
    """
    days, latest = buying_days(
        orders, "category", discount=F.col("discount_pct"), discounted=F.col("discount_pct").isNotNull().cast("int")
    )
    customer = Window.partitionBy("customer_id")
    later = F.col("order_date").between(F.date_add("first_day", 1), F.date_add("first_day", horizon))
    won = (
        days.withColumn("first_day", F.min("order_date").over(customer))
        .withColumn("returned", F.max(later.cast("int")).over(customer))
        .where((F.col("order_date") == F.col("first_day")) & (F.date_add("first_day", horizon) <= F.lit(latest).cast("date")))
        .where(F.col("discounted") > 0)
        .withColumn("deep", F.col("discount") >= F.lit(deep_pct) * F.col("discounted"))
    )
    deep, other = F.col("deep"), ~F.col("deep")
    per_day = won.groupBy("category", "first_day").agg(
        F.count_if(deep).alias("deep"),
        F.count_if(other).alias("other"),
        F.coalesce(F.sum(F.when(deep, F.col("returned"))), F.lit(0)).alias("deep_back"),
        F.coalesce(F.sum(F.when(other, F.col("returned"))), F.lit(0)).alias("other_back"),
    )
    compared = F.when(F.col("other") > 0, F.col("deep")).otherwise(0)
    gain = F.when(F.col("other") > 0, F.col("deep_back") - F.col("deep") * F.col("other_back") / F.col("other"))

    def percent(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part * 100.0 / whole).cast("double")

    return per_day.groupBy("category").agg(
        F.sum("deep").alias("deep_buyers"),
        (percent(F.sum("deep_back"), F.sum("deep")) - percent(F.sum("other_back"), F.sum("other"))).alias("raw_effect_points"),
        F.sum(compared).alias("compared_buyers"),
        percent(F.sum(gain), F.sum(compared)).alias("effect_points"),
    )


def count_paths(batches: Iterable[pa.RecordBatch], max_length: int) -> Iterator[pa.RecordBatch]:
    """Customers following each path of up to ``max_length`` categories; the empty path, which everybody follows, counts them all.

    A row of the batches holds what one customer bought, as structs of category and day.
    """
    followers = Counter()
    for batch in batches:
        bought = batch.column(0)
        flat = bought.flatten()
        categories = pc.struct_field(flat, "category").dictionary_encode()
        names, code = categories.dictionary.to_pylist(), categories.indices.to_numpy().astype(np.int64)
        day = pc.struct_field(flat, "day").to_numpy().astype(np.int64)
        day -= day.min(initial=0)
        ends = np.concatenate([[0], np.cumsum(bought.value_lengths().to_numpy())])
        most = max(1, MOST_PATHS // len(names) ** max_length) if names else len(bought)
        for start in range(0, len(bought), most):
            part = slice(ends[start], ends[min(start + most, len(bought))])
            lengths = np.diff(ends[start : start + most + 1])
            for ids, counts, length in _paths_of(np.repeat(np.arange(len(lengths)), lengths), code[part], day[part], len(lengths), len(names), max_length):
                steps = ids[:, None] // len(names) ** np.arange(length - 1, -1, -1) % len(names)
                followers.update({tuple(names[i] for i in path): n for path, n in zip(steps.tolist(), counts.tolist(), strict=True)})
            followers[()] += len(lengths)
    yield pa.RecordBatch.from_arrays(
        [pa.array(map(list, followers), pa.list_(pa.string())), pa.array(followers.values(), pa.int64())], ["path", "customers"]
    )


def _paths_of(who: np.ndarray, code: np.ndarray, day: np.ndarray, customers: int, categories: int, max_length: int) -> Iterator[tuple]:
    """Numbers of the paths of each length, written in base ``categories``, with their followers."""
    width = day.max(initial=0) + 2
    purchases = np.unique((who * categories + code) * width + day)
    follower, path, last = np.arange(customers), np.zeros(customers, np.int64), np.full(customers, -1)
    for length in range(1, max_length + 1):
        following = np.tile(np.arange(categories), len(path))
        follower, path, last = (np.repeat(x, categories) for x in (follower, path, last))
        first = (follower * categories + following) * width
        # The first purchase of the category after the path's last day.
        found = np.searchsorted(purchases, first + last + 1)
        next_day = np.append(purchases, np.iinfo(np.int64).max)[found] - first
        met = next_day < width
        follower, path, last = follower[met], (path * categories + following)[met], next_day[met]
        yield *np.unique(path, return_counts=True), length


def category_sequences(orders: DataFrame, max_length: int = MAX_PATH, min_share: float = MIN_PATH_SHARE) -> DataFrame:
    """Paths through the categories that at least ``min_share`` of the customers follow.

    A customer follows a path who bought its categories in this order, each on a
    later day than the one before. It is enough to know the earliest day on which
    each path can be completed, so every customer's paths grow by one category at
    a time. Customers are counted per path within their tasks before anything is shuffled.
    """
    bought = identified_valid_orders(orders).where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
    purchase = F.struct("category", F.unix_date("order_date").alias("day"))
    customers = bought.groupBy("customer_id").agg(F.collect_set(purchase).alias("bought")).select("bought")
    counts = customers.mapInArrow(partial(count_paths, max_length=max_length), "path array<string>, customers long")
    followed = counts.groupBy("path").agg(F.sum("customers").alias("customers"))
    # From here on there is one row per path.
    everyone = F.max("customers").over(Window.partitionBy())
    common = followed.withColumn("share", F.col("customers") / everyone).where(F.col("share") >= min_share)
    shorter = common.select(F.col("path").alias("start"), F.col("customers").alias("started"))
    return (
        common.where(F.size("path") > 1)
        .join(shorter, F.slice("path", F.lit(1), F.size("path") - 1) == F.col("start"))
        .select(
            F.array_join("path", " > ").alias("path"),
            F.size("path").alias("path_length"),
            "customers",
            "share",
            (F.col("customers") / F.col("started")).alias("continued_share"),
        )
    )


_BOUGHT = "bought AS (SELECT * FROM orders_clean WHERE is_bad_quantity = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL)"

DISCOUNT_EFFECT_ON_RETURN_SQL = with_clean_tables(
    _BOUGHT
    + """,
firsts AS (
  SELECT customer_id, min(order_date) AS f FROM bought GROUP BY 1 HAVING f + 180 <= (SELECT max(order_date) FROM orders_clean)),
back AS (SELECT customer_id, f, count_if(order_date > f AND order_date <= f + 180) > 0 AS returned FROM firsts JOIN bought USING (customer_id) GROUP BY 1, 2),
won AS (
  SELECT category, customer_id, f, returned, sum(discount_pct) >= 25 * count(discount_pct) AS deep
  FROM back JOIN bought USING (customer_id) WHERE order_date = f GROUP BY ALL HAVING count(discount_pct) > 0),
others AS (SELECT category, f, avg(returned::INT) AS rate FROM won WHERE NOT deep GROUP BY ALL)
SELECT w.category, count_if(deep), 100 * (avg(returned::INT) FILTER (WHERE deep) - avg(returned::INT) FILTER (WHERE NOT deep)),
       count_if(deep AND rate IS NOT NULL), 100 * avg(returned::INT - rate) FILTER (WHERE deep)
FROM won w LEFT JOIN others o ON w.category IS NOT DISTINCT FROM o.category AND w.f = o.f GROUP BY 1"""
)

CATEGORY_SEQUENCES_SQL = with_clean_tables(
    _BOUGHT
    + """,
steps AS (SELECT DISTINCT customer_id AS c, order_date AS d, category AS k FROM bought WHERE category IS NOT NULL),
one AS (SELECT DISTINCT c, d, k AS path, NULL AS start, 1 AS n FROM steps),
two AS (SELECT DISTINCT c, s.d, path || ' > ' || k AS path, path AS start, 2 AS n FROM one JOIN steps s USING (c) WHERE s.d > one.d),
three AS (SELECT DISTINCT c, s.d, path || ' > ' || k AS path, path AS start, 3 AS n FROM two JOIN steps s USING (c) WHERE s.d > two.d),
four AS (SELECT DISTINCT c, s.d, path || ' > ' || k AS path, path AS start, 4 AS n FROM three JOIN steps s USING (c) WHERE s.d > three.d),
followed AS (
  SELECT path, start, n, count(DISTINCT c) AS customers
  FROM (FROM one UNION ALL FROM two UNION ALL FROM three UNION ALL FROM four) GROUP BY ALL),
everyone AS (SELECT count(DISTINCT c) AS total FROM steps)
SELECT p.path, p.n, p.customers, p.customers / total, p.customers / s.customers
FROM followed p JOIN followed s ON p.start = s.path CROSS JOIN everyone WHERE p.customers / total >= 0.01"""
)
