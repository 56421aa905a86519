"""Declared schemas of the raw and clean tables.

Schemas are declared once and never inferred. Money is exact decimal so sums
do not depend on the order in which rows are added.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
PERCENT_POINTS = DecimalType(5, 2)
MONEY_SUM = DecimalType(28, 2)

ORDERS_RAW = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_date", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("discount_pct", PERCENT_POINTS),
        StructField("gross_revenue", MONEY),
        StructField("acquisition_channel", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

CUSTOMERS_RAW = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("acquisition_channel", StringType()),
        StructField("city", StringType()),
        StructField("signup_date", DateType()),
    ]
)

PRODUCTS_RAW = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("price", MONEY),
    ]
)

CATEGORY_LIST = StructType(
    [
        StructField("category", StringType()),
        StructField("display_order", IntegerType()),
    ]
)

ORDERS_CLEAN = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("is_guest_checkout", IntegerType()),
        StructField("order_date", DateType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("is_bad_quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("list_price", MONEY),
        StructField("is_price_outlier", IntegerType()),
        StructField("discount_pct", PERCENT_POINTS),
        StructField("gross_revenue", MONEY),
        StructField("acquisition_channel", StringType()),
    ]
)

CUSTOMERS_CLEAN = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("is_duplicate_signup", IntegerType()),
        StructField("acquisition_channel", StringType()),
        StructField("city", StringType()),
        StructField("signup_date", DateType()),
    ]
)

RFM_OUTPUT = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recency_days", IntegerType()),
        StructField("frequency", LongType()),
        StructField("monetary", MONEY_SUM),
        StructField("r_score", IntegerType()),
        StructField("f_score", IntegerType()),
        StructField("m_score", IntegerType()),
        StructField("rfm_score", StringType()),
        StructField("segment", StringType()),
        StructField("is_churned", BooleanType()),
    ]
)

RAW_SCHEMAS = {
    "orders_raw": ORDERS_RAW,
    "customers_raw": CUSTOMERS_RAW,
    "products_raw": PRODUCTS_RAW,
    "category_list": CATEGORY_LIST,
}
