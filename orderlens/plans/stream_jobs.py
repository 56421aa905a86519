"""Streaming jobs run to completion over a data folder.

Each job reads the folder's raw order table as a file stream, processes
everything available (``availableNow``) through its checkpoint under a fresh
folder of the shared checkpoint folder, and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.workspace import run_dir
from orderlens.sources.tables import read_table
from orderlens.streaming import orders as st


def raw_orders_source(data_dir: str) -> str:
    """A glob matching exactly the raw order table file of ``data_dir``.

    File streams read folders or globs; the bracket matches the final letter
    itself, so no other file of the folder is picked up.
    """
    return f"{data_dir.rstrip('/')}/orders_raw.parque[t]"


def _static(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "products_raw"), read_table(spark, data_dir, "category_list")


def stream_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_orders_clean")
    stream = st.order_stream(spark, raw_orders_source(data_dir))
    st.stream_orders_clean(stream, *_static(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def stream_price_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_price_outlier_alerts")
    stream = st.order_stream(spark, raw_orders_source(data_dir))
    st.stream_price_outlier_alerts(stream, *_static(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def stream_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_late_orders")
    stream = st.order_stream(spark, raw_orders_source(data_dir))
    st.stream_late_orders(stream, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_monthly_revenue")
    sink = st.KeyedUpdates(f"{base}/table", ["order_month"])
    stream = st.order_stream(spark, raw_orders_source(data_dir))
    st.stream_monthly_revenue(stream, *_static(spark, data_dir), sink, f"{base}/checkpoint")
    return sink.current(spark)


def stream_customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_customer_recency")
    sink = st.KeyedUpdates(f"{base}/table", ["customer_id"])
    stream = st.order_stream(spark, raw_orders_source(data_dir))
    st.stream_customer_recency(stream, *_static(spark, data_dir), sink, f"{base}/checkpoint")
    return sink.current(spark)


def stream_daily_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_daily_category_orders")
    sink = st.KeyedUpdates(f"{base}/table", ["counted_day", "order_date", "category"])
    stream = st.order_stream(spark, raw_orders_source(data_dir))
    st.stream_daily_category_orders(stream, *_static(spark, data_dir), sink, f"{base}/late", f"{base}/checkpoint")
    return st.daily_totals(spark, sink)


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_dedupe_orders")
    sink = st.FirstArrivals(spark, f"{base}/table")
    stream = st.order_stream(spark, raw_orders_source(data_dir))
    st.stream_dedupe_orders(stream, sink, f"{base}/checkpoint")
    return sink.current()
