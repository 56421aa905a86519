"""Purchase-behaviour jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import baskets, behavior, journeys, lifecycle, signups
from orderlens.plans.inputs import customers_clean, orders_clean


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.order_sequence(orders_clean(spark, data_dir))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.repeat_customer_rate(orders_clean(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.order_gaps(orders_clean(spark, data_dir))


def reorder_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.reorder_gap_stats(orders_clean(spark, data_dir))


def churn_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.churn_threshold(orders_clean(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.new_vs_returning_revenue(orders_clean(spark, data_dir))


def time_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.time_to_second_order(orders_clean(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.monthly_active_customers(orders_clean(spark, data_dir))


def repeat_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.repeat_rate_by_channel(orders_clean(spark, data_dir), customers_clean(spark, data_dir))


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_affinity(orders_clean(spark, data_dir))


def customer_base_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.customer_base_movement(orders_clean(spark, data_dir))


def churn_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.churn_threshold_backtest(orders_clean(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.repurchase_curve(orders_clean(spark, data_dir))


def festive_buyer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.festive_buyer_quality(orders_clean(spark, data_dir))


def orders_with_signup_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.orders_with_signup_in_force(orders_clean(spark, data_dir), customers_clean(spark, data_dir))


def discount_effect_on_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.discount_effect_on_return(orders_clean(spark, data_dir))


def category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.category_sequences(orders_clean(spark, data_dir))
