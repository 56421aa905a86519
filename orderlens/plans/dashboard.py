"""Rebuild every table behind the four-page dashboard in one job.

The clean orders and customers are written once and every table is built
from the written copies; the RFM customer table is written once and feeds
the segment and churn pages, and the heatmap is laid out from the written
retention table. Each table lands in its own folder under the
output folder, and the job returns one row per table with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cohorts, revenue, rfm
from orderlens.plans.inputs import customers_clean, orders_clean
from orderlens.plans.workspace import run_dir
from orderlens.sources.export import write_csv_with_header
from orderlens.sources.schemas import CUSTOMERS_CLEAN, ORDERS_CLEAN


def refresh_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    out_dir = out_dir.rstrip("/")
    orders_clean(spark, data_dir).write.parquet(f"{out_dir}/orders_clean")
    customers_clean(spark, data_dir).write.parquet(f"{out_dir}/customers_clean")
    orders = spark.read.schema(ORDERS_CLEAN).parquet(f"{out_dir}/orders_clean")
    customers = spark.read.schema(CUSTOMERS_CLEAN).parquet(f"{out_dir}/customers_clean")

    rfm.rfm_table(orders).write.parquet(f"{out_dir}/rfm_customers")
    scored = spark.read.parquet(f"{out_dir}/rfm_customers")

    counts = []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        if name == "retention_heatmap":
            write_csv_with_header(df, path)
            written = spark.read.option("header", True).csv(path)
        else:
            df.write.parquet(path)
            written = spark.read.parquet(path)
        counts.append((name, path, written.count()))
        return written

    # Executive page
    save("executive_kpis", revenue.executive_kpis(orders))
    save("monthly_revenue", revenue.monthly_revenue(orders))
    save("monthly_growth", revenue.monthly_growth(orders))
    save("revenue_by_category", revenue.revenue_by_category(orders))
    # Customer page
    save("segment_distribution", rfm.segment_distribution(scored))
    save("churn_by_segment", rfm.churn_by_segment(scored))
    # Retention page
    retention = save("cohort_retention", cohorts.cohort_retention(orders, customers))
    save("retention_heatmap", cohorts.cohort_retention_matrix(orders, customers, retention))
    # Seasonality page
    save("festive_seasonality", revenue.festive_seasonality(orders))
    save("festive_uplift", revenue.festive_uplift(orders))
    save("top_products_per_category", revenue.top_products_per_category(orders))
    return spark.createDataFrame(counts, "table_name string, path string, rows long")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_dashboard(spark, data_dir, run_dir(spark, "dashboard"))
