"""Revenue and seasonality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import changes, cube, products, restatement, revenue
from orderlens.plans.inputs import orders_clean
from orderlens.plans.workspace import table_dir
from orderlens.sources.replace import replace_table
from orderlens.sources.tables import RawTables


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(orders_clean(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_growth(orders_clean(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_monthly_growth(orders_clean(spark, data_dir))


def festive_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.festive_seasonality(orders_clean(spark, data_dir))


def festive_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.festive_uplift(orders_clean(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.read(spark, data_dir)
    return revenue.rank_products(products.product_totals(raw.orders_raw, raw.products_raw, raw.category_list))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.executive_kpis(orders_clean(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_category(orders_clean(spark, data_dir))


def peak_growth_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.peak_growth_month(orders_clean(spark, data_dir))


def revenue_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_channel_month(orders_clean(spark, data_dir))


def price_outlier_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.read(spark, data_dir)
    return revenue.price_outlier_rate_by_product(products.price_outliers(raw.orders_raw, raw.products_raw))


def guest_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.guest_share_by_month(orders_clean(spark, data_dir))


def discount_depth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.discount_depth_by_month(orders_clean(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(cube.revenue_cube(orders_clean(spark, data_dir)), table_dir(spark, "revenue_cube"))


def restate_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.read(spark, data_dir)
    months = restatement.restate_closed_months(raw.orders_raw, raw.products_raw, raw.category_list)
    return replace_table(months, table_dir(spark, "restated_months"))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.revenue_bridge(orders_clean(spark, data_dir))


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.revenue_anomaly_days(orders_clean(spark, data_dir))
