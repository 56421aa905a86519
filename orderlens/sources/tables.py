"""Readers for the raw tables of a data folder.

A data folder holds one Parquet table per raw input: ``orders_raw``,
``customers_raw``, ``products_raw`` and ``category_list``. Every reader
applies the declared schema, so nothing is inferred and a drifted file fails
loudly instead of changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of the shop, as lazy DataFrames."""

    orders_raw: DataFrame
    customers_raw: DataFrame
    products_raw: DataFrame
    category_list: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(
            orders_raw=read_table(spark, data_dir, "orders_raw"),
            customers_raw=read_table(spark, data_dir, "customers_raw"),
            products_raw=read_table(spark, data_dir, "products_raw"),
            category_list=read_table(spark, data_dir, "category_list"),
        )
