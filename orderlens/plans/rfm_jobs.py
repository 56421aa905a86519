"""RFM, segment and churn jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import rfm
from orderlens.plans.inputs import orders_clean
from orderlens.plans.workspace import table_dir
from orderlens.sources.export import read_csv_with_header, write_csv_with_header
from orderlens.sources.replace import replace
from orderlens.sources.schemas import RFM_OUTPUT


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM customer table of ``data_dir``, checkpointed once so every
    report built on it reuses the same scores."""
    return rfm.rfm_table(orders_clean(spark, data_dir)).checkpoint(eager=True)


def export_rfm(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score customers and write them to ``out_dir`` as CSV with a header, in place of the export of an earlier run."""
    table = rfm.rfm_table(orders_clean(spark, data_dir))
    replace(spark, out_dir, lambda to: write_csv_with_header(table, to))
    return read_csv_with_header(spark, out_dir, RFM_OUTPUT)


def rfm_churn_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_rfm(spark, data_dir, table_dir(spark, "rfm_churn_export"))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_distribution(scored_customers(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.churn_by_segment(scored_customers(spark, data_dir))


def monetary_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.monetary_concentration(scored_customers(spark, data_dir))
