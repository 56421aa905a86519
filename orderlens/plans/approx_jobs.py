"""Approximate jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import approx, products, rfm
from orderlens.plans.inputs import customers_clean, orders_clean
from orderlens.sources.tables import RawTables


def approx_monthly_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_distinct_buyers(orders_clean(spark, data_dir))


def approx_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_cohort_activity(orders_clean(spark, data_dir), customers_clean(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.read(spark, data_dir)
    return approx.approx_top_products(products.product_totals(raw.orders_raw, raw.products_raw, raw.category_list))


def approx_reorder_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_reorder_gap_quantiles(orders_clean(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rfm_scores(rfm.rfm_metrics(orders_clean(spark, data_dir)))
