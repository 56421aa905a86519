"""Data-quality profiles of the raw tables and checks of the cleaning.

Profiles run on the raw tables, before anything is fixed, and count the
defects that cleaning flags: blank ids and channels, duplicate signups,
malformed dates, category spellings, bad quantities, price outliers and
order lines re-sent by the checkout export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import is_blank, month_string, round_half_up
from orderlens.functions.expressions import ISO_DATE_SHAPE
from orderlens.operators.cleaning import with_clean_tables

RAW_ORDER_VALUE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_revenue",
    "acquisition_channel",
]


def profile_missing_customer_ids(orders_raw: DataFrame) -> DataFrame:
    """Raw order rows and those with a blank customer id (guest checkouts)."""
    return orders_raw.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_blank("customer_id")).alias("missing_customer_id"),
    )


def profile_missing_channels(customers_raw: DataFrame) -> DataFrame:
    """Raw signup rows and those with a blank acquisition channel."""
    return customers_raw.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(is_blank("acquisition_channel")).alias("missing_channel"),
    )


def profile_duplicate_ids(customers_raw: DataFrame) -> DataFrame:
    """Customer ids on more than one signup row, compared byte for byte."""
    return (
        customers_raw.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .orderBy(F.col("cnt").desc(), "customer_id")
    )


def profile_duplicate_suffix(customers_raw: DataFrame) -> DataFrame:
    """Signups whose id ends in any character followed by DUP, any case.

    This is the loose test: ``XDUP`` counts too, unlike the duplicate flag of
    the clean table, which needs the literal ``_DUP``.
    """
    return customers_raw.agg(
        F.count_if(F.upper("customer_id").like("%_DUP")).alias("suffix_count")
    )


def profile_non_iso_dates(orders_raw: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` raw orders whose date text is not shaped dddd-dd-dd."""
    return (
        orders_raw.where(F.col("order_date").isNotNull() & ~F.col("order_date").rlike(ISO_DATE_SHAPE))
        .select("order_id", "order_date")
        .orderBy("order_id", "order_date")
        .limit(n)
    )


def profile_category_variants(orders_raw: DataFrame) -> DataFrame:
    """Every distinct raw category spelling, byte order, null first."""
    return orders_raw.select("category").distinct().orderBy(F.col("category").asc_nulls_first())


def profile_bad_quantities(orders_raw: DataFrame) -> DataFrame:
    """Raw rows with a zero or negative quantity, before product matching."""
    return orders_raw.agg(F.count_if(F.col("quantity") <= 0).alias("bad_quantity_count"))


def profile_order_anomalies(orders_raw: DataFrame, products_raw: DataFrame, factor: int = 5) -> DataFrame:
    """Defect counts over order lines matched to the catalogue."""
    products = products_raw.select("product_id", F.col("price").alias("_list_price"))
    matched = orders_raw.join(products, "product_id", "inner")
    return matched.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity_count"),
        F.count_if(F.col("unit_price") > F.lit(factor) * F.col("_list_price")).alias("price_outlier_count"),
        F.count_if(is_blank("customer_id")).alias("guest_checkout_count"),
    )


def profile_repeated_orders(orders_raw: DataFrame) -> DataFrame:
    """Order ids delivered more than once, exact repeats told from re-sends.

    A version is the row without ``ingested_at``; versions are compared as
    structs, so null fields compare equal. Most orders come once; they are
    dropped before versions are told apart.
    """
    version = F.struct(*[F.col(c) for c in RAW_ORDER_VALUE_COLUMNS])
    copies = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return (
        orders_raw.withColumn("_copies", copies)
        .where(F.col("_copies") >= 2)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(version).alias("distinct_versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def cleaning_sanity_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of clean row counts and flagged rows, from one aggregate per table."""
    o = orders.agg(
        F.count(F.lit(1)).alias("orders_clean_rows"),
        F.count_if(F.col("is_guest_checkout") == 1).alias("guest_orders"),
        F.count_if(F.col("is_bad_quantity") == 1).alias("bad_quantity_orders"),
        F.count_if(F.col("is_price_outlier") == 1).alias("price_outlier_orders"),
    )
    c = customers.agg(
        F.count(F.lit(1)).alias("customers_clean_rows"),
        F.count_if(F.col("is_duplicate_signup") == 1).alias("duplicate_signups"),
    )
    return o.crossJoin(c).select(
        "orders_clean_rows",
        "customers_clean_rows",
        "guest_orders",
        "bad_quantity_orders",
        "price_outlier_orders",
        "duplicate_signups",
    )


def reconcile_row_counts(
    orders_raw: DataFrame, orders: DataFrame, customers_raw: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rows lost or gained by cleaning, for orders and for customers."""

    def side(name: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
        r = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
        c = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
        return r.crossJoin(c).select(
            F.lit(name).alias("table_name"),
            "raw_rows",
            "clean_rows",
            (F.col("clean_rows") - F.col("raw_rows")).alias("row_delta"),
        )

    return side("orders", orders_raw, orders).unionByName(side("customers", customers_raw, customers))


def unmatched_orders(orders_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Raw order rows that cleaning drops for want of a catalogue entry.

    An anti join keeps every row whose product id is null or listed nowhere,
    with the reason. Together with the matched rows it gives back the whole
    raw table.
    """
    ids = products_raw.select("product_id")
    return orders_raw.join(ids, "product_id", "left_anti").select(
        *[F.col(c) for c in orders_raw.columns],
        F.when(F.col("product_id").isNull(), F.lit("null_product"))
        .otherwise(F.lit("unknown_product"))
        .alias("reason"),
    )


_BLANK = "({c} IS NULL OR rtrim({c}, ' ') = '')"

PROFILE_MISSING_CUSTOMER_IDS_SQL = f"""
SELECT count(*) AS total_orders, count_if({_BLANK.format(c='customer_id')}) AS missing_customer_id
FROM orders_raw"""

PROFILE_MISSING_CHANNELS_SQL = f"""
SELECT count(*) AS total_customers, count_if({_BLANK.format(c='acquisition_channel')}) AS missing_channel
FROM customers_raw"""

PROFILE_DUPLICATE_IDS_SQL = """
SELECT customer_id, count(*) AS cnt FROM customers_raw GROUP BY 1 HAVING count(*) > 1"""

PROFILE_DUPLICATE_SUFFIX_SQL = """
SELECT count_if(upper(customer_id) LIKE '%_DUP') AS suffix_count FROM customers_raw"""

PROFILE_NON_ISO_DATES_SQL = """
SELECT order_id, order_date FROM orders_raw
WHERE order_date IS NOT NULL AND NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
ORDER BY order_id, order_date LIMIT 20"""

PROFILE_CATEGORY_VARIANTS_SQL = """
SELECT DISTINCT category FROM orders_raw ORDER BY category NULLS FIRST"""

PROFILE_BAD_QUANTITIES_SQL = """
SELECT count_if(quantity <= 0) AS bad_quantity_count FROM orders_raw"""

PROFILE_ORDER_ANOMALIES_SQL = f"""
SELECT count(*) AS total_orders,
       count_if(o.quantity <= 0) AS bad_quantity_count,
       count_if(o.unit_price > 5 * p.price) AS price_outlier_count,
       count_if({_BLANK.format(c='o.customer_id')}) AS guest_checkout_count
FROM orders_raw o JOIN products_raw p ON o.product_id = p.product_id"""

PROFILE_REPEATED_ORDERS_SQL = f"""
SELECT order_id, count(*) AS copies,
       count(DISTINCT struct_pack({', '.join(RAW_ORDER_VALUE_COLUMNS)})) AS distinct_versions,
       timezone('UTC', min(ingested_at)) AS first_ingested_at,
       timezone('UTC', max(ingested_at)) AS last_ingested_at
FROM orders_raw GROUP BY 1 HAVING count(*) >= 2"""

CLEANING_SANITY_SUMMARY_SQL = with_clean_tables(
    """
SELECT (SELECT count(*) FROM orders_clean) AS orders_clean_rows,
       (SELECT count(*) FROM customers_clean) AS customers_clean_rows,
       (SELECT count_if(is_guest_checkout = 1) FROM orders_clean) AS guest_orders,
       (SELECT count_if(is_bad_quantity = 1) FROM orders_clean) AS bad_quantity_orders,
       (SELECT count_if(is_price_outlier = 1) FROM orders_clean) AS price_outlier_orders,
       (SELECT count_if(is_duplicate_signup = 1) FROM customers_clean) AS duplicate_signups""",
    customers=True,
)

RECONCILE_ROW_COUNTS_SQL = with_clean_tables(
    """
SELECT 'orders' AS table_name, (SELECT count(*) FROM orders_raw) AS raw_rows,
       (SELECT count(*) FROM orders_clean) AS clean_rows,
       (SELECT count(*) FROM orders_clean) - (SELECT count(*) FROM orders_raw) AS row_delta
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customers_raw), (SELECT count(*) FROM customers_clean),
       (SELECT count(*) FROM customers_clean) - (SELECT count(*) FROM customers_raw)""",
    customers=True,
)

QUARANTINE_UNMATCHED_ORDERS_SQL = """
SELECT o.* REPLACE (timezone('UTC', o.ingested_at) AS ingested_at),
       CASE WHEN o.product_id IS NULL THEN 'null_product' ELSE 'unknown_product' END AS reason
FROM orders_raw o
WHERE NOT EXISTS (SELECT 1 FROM products_raw p WHERE p.product_id = o.product_id)"""


def bad_quantity_rate_by_category(orders: DataFrame) -> DataFrame:
    """Zero or negative quantities per month and category of clean orders.

    Tracks returns and entry errors where they happen: every clean row
    counts, bad ones included, and the rate is rounded to one decimal. Null
    dates form one month and an unmatched category is its own group.
    """
    return (
        orders.groupBy(month_string("order_date").alias("order_month"), "category")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_if(F.col("is_bad_quantity") == 1).alias("bad_quantity_rows"),
        )
        .withColumn(
            "bad_quantity_pct", round_half_up("bad_quantity_rows", "order_rows", 1, scale=100)
        )
        .orderBy(F.col("order_month").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


BAD_QUANTITY_RATE_BY_CATEGORY_SQL = with_clean_tables(
    """
SELECT strftime(order_date, '%Y-%m') AS order_month, category, count(*) AS order_rows,
       count_if(is_bad_quantity = 1) AS bad_quantity_rows,
       round(CAST(count_if(is_bad_quantity = 1) * 1000 AS DOUBLE) / count(*), 0) / 10.0 AS bad_quantity_pct
FROM orders_clean GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
)
