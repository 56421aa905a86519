"""Clean inputs of a data folder, built lazily for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleaning import clean_customers, clean_orders
from orderlens.sources.tables import RawTables, read_table


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders of ``data_dir`` as a lazy plan over the raw tables."""
    raw = RawTables.read(spark, data_dir)
    return clean_orders(raw.orders_raw, raw.products_raw, raw.category_list)


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers of ``data_dir`` as a lazy plan over the raw table."""
    return clean_customers(read_table(spark, data_dir, "customers_raw"))
