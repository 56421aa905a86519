"""Cohort jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orderlens.operators import cohorts
from orderlens.plans.inputs import customers_clean, orders_clean
from orderlens.plans.workspace import table_dir
from orderlens.sources.export import read_csv_with_header, write_csv_with_header
from orderlens.sources.replace import replace


def _both(spark: SparkSession, data_dir: str):
    return orders_clean(spark, data_dir), customers_clean(spark, data_dir)


def orders_with_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.orders_with_cohort(*_both(spark, data_dir)).drop("signup_channel")


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(*_both(spark, data_dir))


def cohort_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity_matrix(*_both(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(customers_clean(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(*_both(spark, data_dir))


def cohort_retention_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_preview(*_both(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_curve(*_both(spark, data_dir))


def weighted_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.weighted_retention_curve(*_both(spark, data_dir))


def retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_by_channel(*_both(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_revenue(*_both(spark, data_dir))


def signup_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.signup_to_first_order(*_both(spark, data_dir))


def export_retention_matrix(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the unrounded retention matrix to ``out_dir`` as CSV with a header, cohort
    first and missing cells empty, in place of an earlier export; then read it back."""
    matrix = cohorts.cohort_retention_matrix(*_both(spark, data_dir))
    replace(spark, out_dir, lambda to: write_csv_with_header(matrix, to))
    schema = StructType(
        [StructField("signup_month", StringType())]
        + [StructField(c, DoubleType()) for c in matrix.columns[1:]]
    )
    return read_csv_with_header(spark, out_dir, schema)


def cohort_retention_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_retention_matrix(spark, data_dir, table_dir(spark, "cohort_retention_export"))
