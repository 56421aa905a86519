"""Incremental upsert of raw order batches into the clean orders table.

Raw order lines arrive in batches by ``ingested_at``; a re-sent order must
replace its earlier version. Each batch's latest version per ``order_id`` is a
Parquet folder of its own, which appears when it is complete, so a restart neither
loses nor repeats a batch. ``merge`` cleans one version per order and
replaces the clean table; a stop before its end leaves the earlier table in place.
Because the latest version is chosen by ``ingested_at``, batch boundaries do not
matter, and two versions of one order never coexist.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import ORDERS_CLEAN_SQL, clean_orders
from orderlens.sources.replace import read_batches, replace_table
from orderlens.sources.schemas import ORDERS_RAW

log = logging.getLogger(__name__)


def latest_versions(raw: DataFrame) -> DataFrame:
    """Per order id, the raw row with the greatest ``ingested_at``.

    Exact repeats collapse to one row; differing rows sharing the greatest
    time are settled by the greatest remaining values, so the choice does
    not depend on arrival order. ``max`` is computed partially on the map
    side, so an id with very many copies costs one row per task.
    """
    others = [c for c in raw.columns if c not in ("order_id", "ingested_at")]
    best = F.max(F.struct("ingested_at", *others)).alias("_v")
    return raw.groupBy("order_id").agg(best).select(
        "order_id", *[F.col(f"_v.{c}").alias(c) for c in others], F.col("_v.ingested_at").alias("ingested_at")
    ).select(*raw.columns)


class OrdersUpsert:
    """Clean orders table under ``table_dir``, fed by numbered batches."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.batches = f"{self.table_dir}/batches"

    def last_batch(self) -> int | None:
        """Number of the last complete batch that has rows."""
        batches = read_batches(self.spark, self.batches)
        return None if batches is None else batches.agg(F.max("batch_id")).first()[0]

    def apply_batch(self, batch_id: int, raw_batch: DataFrame) -> bool:
        """Keep one batch; returns False when it or a later one was complete already."""
        last = self.last_batch()
        if last is not None and batch_id <= last:
            log.info("batch %s already committed; nothing to do", batch_id)
            return False
        replace_table(latest_versions(raw_batch), f"{self.batches}/batch_id={batch_id}")
        return True

    def latest_raw(self) -> DataFrame:
        """Latest raw version of every order over the complete batches."""
        batches = read_batches(self.spark, self.batches)
        if batches is None:
            return self.spark.createDataFrame([], ORDERS_RAW)
        return latest_versions(batches.select(*ORDERS_RAW.fieldNames()))

    def merge(self, products_raw: DataFrame, category_list: DataFrame) -> DataFrame:
        """Replace the clean table ``table_dir/orders_clean`` by one of all complete batches, and return it."""
        return replace_table(clean_orders(self.latest_raw(), products_raw, category_list), f"{self.table_dir}/orders_clean")


def half_year_batches(orders_raw: DataFrame) -> list[tuple[int, F.Column]]:
    """Batch filters by half-year of ``ingested_at``, in arrival order.

    The filters are ranges of the column itself, which Parquet readers use to
    skip data. Only the first and last arrival reach the driver. Rows without
    an arrival time are in the first batch.
    """
    half = F.year("ingested_at") * 2 + (F.month("ingested_at") > 6).cast("int")
    first, last = orders_raw.agg(F.min(half), F.max(half)).first()
    unknown = F.col("ingested_at").isNull()
    if first is None:
        return [] if orders_raw.isEmpty() else [(0, unknown)]

    def start(n: int) -> F.Column:
        return F.lit(f"{n // 2:04d}-{'07' if n % 2 else '01'}-01").cast("timestamp")

    batches = [(n, (F.col("ingested_at") >= start(n)) & (F.col("ingested_at") < start(n + 1))) for n in range(first, last + 1)]
    return [(first, batches[0][1] | unknown), *batches[1:]]


_VERSION_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["ingested_at", "customer_id", "order_date", "product_id", "category", "quantity",
              "unit_price", "discount_pct", "gross_revenue", "acquisition_channel"]
)

# DuckDB statement of the final table: the latest version of every order,
# cleaned like the batch clean table.
INCREMENTAL_ORDERS_CLEAN_UPSERT_SQL = (
    "WITH latest AS (SELECT * FROM orders_raw QUALIFY row_number() OVER "
    f"(PARTITION BY order_id ORDER BY {_VERSION_ORDER}) = 1),"
    + ORDERS_CLEAN_SQL.replace("FROM orders_raw o", "FROM latest o")
    + "\nSELECT * FROM orders_clean"
)
