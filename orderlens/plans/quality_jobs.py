"""Data-quality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import quality
from orderlens.plans.inputs import customers_clean, orders_clean
from orderlens.plans.workspace import run_dir
from orderlens.sources.tables import read_table


def profile_missing_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_missing_customer_ids(read_table(spark, data_dir, "orders_raw"))


def profile_missing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_missing_channels(read_table(spark, data_dir, "customers_raw"))


def profile_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_duplicate_ids(read_table(spark, data_dir, "customers_raw"))


def profile_duplicate_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_duplicate_suffix(read_table(spark, data_dir, "customers_raw"))


def profile_non_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_non_iso_dates(read_table(spark, data_dir, "orders_raw"))


def profile_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_category_variants(read_table(spark, data_dir, "orders_raw"))


def profile_bad_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_bad_quantities(read_table(spark, data_dir, "orders_raw"))


def profile_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_order_anomalies(
        read_table(spark, data_dir, "orders_raw"), read_table(spark, data_dir, "products_raw")
    )


def profile_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_repeated_orders(read_table(spark, data_dir, "orders_raw"))


def cleaning_sanity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_sanity_summary(orders_clean(spark, data_dir), customers_clean(spark, data_dir))


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_row_counts(
        read_table(spark, data_dir, "orders_raw"),
        orders_clean(spark, data_dir),
        read_table(spark, data_dir, "customers_raw"),
        customers_clean(spark, data_dir),
    )


def write_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the unmatched raw orders to ``out_dir`` and return the table."""
    rows = quality.unmatched_orders(
        read_table(spark, data_dir, "orders_raw"), read_table(spark, data_dir, "products_raw")
    )
    rows.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def quarantine_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_quarantine(spark, data_dir, run_dir(spark, "quarantine_unmatched_orders"))


def bad_quantity_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bad_quantity_rate_by_category(orders_clean(spark, data_dir))
