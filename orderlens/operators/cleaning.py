"""Cleaning: raw order lines and signups into the clean tables.

Cleaning flags defects instead of deleting rows, with one exception: order
lines are matched to the catalogue with an inner join, so an unknown or null
product id drops the line and a product id listed twice repeats it. Both
effects are visible through ``reconcile_row_counts`` and the quarantine job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    blank_to_null,
    category_key,
    flag,
    is_blank,
    parse_mixed_date,
)

DUPLICATE_SUFFIX = "_DUP"
OUTLIER_FACTOR = 5


def category_dimension(category_list: DataFrame) -> DataFrame:
    """Canonical categories keyed by their matching key.

    Two canonical names sharing a matching key would repeat order lines, so
    such a list fails the job when it runs. The check is part of the plan (a
    window over the list, which has one row per category) and costs no
    separate job. The list is not hinted for broadcast: the planner
    broadcasts it because its measured size is under the broadcast
    threshold, and would shuffle it otherwise.
    """
    key = category_key("category")
    per_key = F.count(F.lit(1)).over(Window.partitionBy(key))
    return category_list.select(
        key.alias("_category_key"),
        F.when(per_key > 1, F.raise_error(F.lit("canonical categories collide after removing spaces and upper-casing")))
        .otherwise(F.col("category"))
        .alias("category"),
    )


def clean_orders(
    orders_raw: DataFrame,
    products_raw: DataFrame,
    category_list: DataFrame,
    outlier_factor: int = OUTLIER_FACTOR,
    extra_columns: tuple = (),
) -> DataFrame:
    """The clean orders table, one row per order line and matching product.

    - ``customer_id`` becomes null when blank and ``is_guest_checkout`` is 1;
    - ``order_date`` is parsed from ``yyyy-MM-dd`` or ``dd-MM-yyyy`` text;
    - ``category`` is the canonical name whose key equals the raw text with
      every ASCII space removed, upper-cased; anything else is null;
    - ``is_bad_quantity`` flags ``quantity <= 0``;
    - ``list_price`` is the catalogue price and ``is_price_outlier`` flags a
      unit price strictly above ``outlier_factor`` times it.

    ``extra_columns`` names raw columns (such as ``ingested_at``) carried
    through after the clean ones.

    The catalogue join is left to the optimizer: the catalogue grows with
    the business, so it is broadcast only when its statistics are small. Reports
    per product sum the orders before this join (see ``products``), so that a
    best seller does not fill one task.
    """
    products = products_raw.select("product_id", F.col("price").alias("list_price"))
    dim = category_dimension(category_list)
    joined = orders_raw.join(products, "product_id", "inner").join(
        dim, category_key(orders_raw["category"]) == dim["_category_key"], "left"
    )
    return joined.select(
        orders_raw["order_id"],
        blank_to_null(orders_raw["customer_id"]).alias("customer_id"),
        flag(is_blank(orders_raw["customer_id"])).alias("is_guest_checkout"),
        parse_mixed_date(orders_raw["order_date"]).alias("order_date"),
        orders_raw["product_id"],
        dim["category"].alias("category"),
        orders_raw["quantity"],
        flag(orders_raw["quantity"] <= 0).alias("is_bad_quantity"),
        orders_raw["unit_price"],
        F.col("list_price"),
        flag(orders_raw["unit_price"] > F.lit(outlier_factor) * F.col("list_price")).alias(
            "is_price_outlier"
        ),
        orders_raw["discount_pct"],
        orders_raw["gross_revenue"],
        orders_raw["acquisition_channel"],
        *[orders_raw[c] for c in extra_columns],
    )


def clean_customers(customers_raw: DataFrame, suffix: str = DUPLICATE_SUFFIX) -> DataFrame:
    """The clean customers table, one row per signup row.

    ``is_duplicate_signup`` is 1 when the id ends with ``suffix`` in any
    letter case; nothing is merged. A blank channel becomes null.
    """
    return customers_raw.select(
        "customer_id",
        flag(F.upper("customer_id").endswith(F.lit(suffix.upper()))).alias("is_duplicate_signup"),
        blank_to_null("acquisition_channel").alias("acquisition_channel"),
        "city",
        "signup_date",
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders with a usable quantity; guests and price outliers stay."""
    return orders.where(F.col("is_bad_quantity") == 0)


def identified_valid_orders(orders: DataFrame) -> DataFrame:
    """Valid orders of known customers. Guests are dropped first, so the
    null id never becomes a hot key in a later shuffle by customer."""
    return orders.where((F.col("is_bad_quantity") == 0) & F.col("customer_id").isNotNull())


# DuckDB definitions of the two clean tables, used as a common table
# expression prefix by the SQL statements of every query built on them.
ORDERS_CLEAN_SQL = r"""
orders_clean AS (
  SELECT o.order_id,
         CASE WHEN o.customer_id IS NULL OR rtrim(o.customer_id, ' ') = '' THEN NULL
              ELSE o.customer_id END AS customer_id,
         CASE WHEN o.customer_id IS NULL OR rtrim(o.customer_id, ' ') = '' THEN 1 ELSE 0 END
           AS is_guest_checkout,
         CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND substr(o.order_date, 1, 4) <> '0000'
                THEN CAST(try_strptime(o.order_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(o.order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                   AND substr(o.order_date, 7, 4) <> '0000'
                THEN CAST(try_strptime(o.order_date, '%d-%m-%Y') AS DATE)
         END AS order_date,
         o.product_id,
         c.category,
         o.quantity,
         CASE WHEN o.quantity <= 0 THEN 1 ELSE 0 END AS is_bad_quantity,
         o.unit_price,
         p.price AS list_price,
         CASE WHEN o.unit_price > 5 * p.price THEN 1 ELSE 0 END AS is_price_outlier,
         o.discount_pct,
         o.gross_revenue,
         o.acquisition_channel
  FROM orders_raw o
  JOIN products_raw p ON o.product_id = p.product_id
  LEFT JOIN category_list c
    ON upper(replace(o.category, ' ', '')) = upper(replace(c.category, ' ', ''))
)"""

CUSTOMERS_CLEAN_SQL = r"""
customers_clean AS (
  SELECT customer_id,
         CASE WHEN ends_with(upper(customer_id), '_DUP') THEN 1 ELSE 0 END AS is_duplicate_signup,
         CASE WHEN acquisition_channel IS NULL OR rtrim(acquisition_channel, ' ') = '' THEN NULL
              ELSE acquisition_channel END AS acquisition_channel,
         city,
         signup_date
  FROM customers_raw
)"""


def with_clean_tables(body: str, customers: bool = False, orders: bool = True) -> str:
    """Prefix a DuckDB statement with the clean-table definitions it uses.

    ``body`` is either a SELECT or further common table expressions
    (``name AS (...), ...``) followed by the SELECT.
    """
    ctes = ([ORDERS_CLEAN_SQL] if orders else []) + ([CUSTOMERS_CLEAN_SQL] if customers else [])
    head = "WITH " + ",".join(ctes)
    sep = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return head + sep + body.lstrip()


BUILD_ORDERS_CLEAN_SQL = with_clean_tables("SELECT * FROM orders_clean")
BUILD_CUSTOMERS_CLEAN_SQL = with_clean_tables("SELECT * FROM customers_clean", customers=True, orders=False)

INGEST_RAW_ORDERS_SQL = "SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM orders_raw"
INGEST_RAW_CUSTOMERS_SQL = "SELECT * FROM customers_raw"
INGEST_RAW_PRODUCTS_SQL = "SELECT * FROM products_raw"
EXPORT_CLEAN_CSV_ROUND_TRIP_SQL = BUILD_ORDERS_CLEAN_SQL
