"""Structured Streaming jobs over arriving raw order lines.

Raw order files land in a folder (or match a glob) and are read as a stream
with the declared schema; products and categories are static tables. Every
job writes through a checkpoint, so a stop and restart neither loses nor
repeats rows:

- append-only results (clean orders, late arrivals, price alerts) use the
  file sink, whose commit log makes each micro-batch exactly-once;
- keyed results (monthly revenue, customer recency, daily category orders)
  keep their state in Spark's state store and write each micro-batch's
  updated keys as a Parquet batch. A replayed batch takes the place of its first
  try, and the current table is the latest update of every key;
- de-duplication writes each batch's first versions in the same way and
  remembers emitted order ids by reading the output itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import month_string, parse_mixed_date, utc_date
from orderlens.operators.cleaning import (
    ORDERS_CLEAN_SQL,
    clean_orders,
    identified_valid_orders,
    valid_orders,
    with_clean_tables,
)
from orderlens.sources.replace import read_batches, replace_table
from orderlens.sources.schemas import ORDERS_RAW

CLOSE_AFTER_DAYS = 30
LATE_AFTER_DAYS = 7


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(ORDERS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _append_parquet(df: DataFrame, out: str, checkpoint: str, once: bool):
    return _run(df.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint, once)


class KeyedUpdates:
    """Sink of keyed results: the updated keys of each micro-batch, read back as the latest update per key."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        updates = read_batches(spark, self.path)
        values = [c for c in updates.columns if c not in self.keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        return updates.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_orders_clean(stream: DataFrame, products: DataFrame, categories: DataFrame, out: str, checkpoint: str, once=True):
    """Clean each arriving line exactly as the batch job and append it."""
    return _append_parquet(clean_orders(stream, products, categories), out, checkpoint, once)


def stream_price_outlier_alerts(
    stream: DataFrame, products: DataFrame, categories: DataFrame, out: str, checkpoint: str, once=True
):
    """One alert per clean line charged above five times its list price."""
    alerts = clean_orders(stream, products, categories).where(F.col("is_price_outlier") == 1).select(
        "order_id",
        "product_id",
        "unit_price",
        "list_price",
        (F.col("unit_price").cast("double") / F.col("list_price").cast("double")).alias("price_ratio"),
    )
    return _append_parquet(alerts, out, checkpoint, once)


def stream_late_orders(stream: DataFrame, out: str, checkpoint: str, max_days: int = LATE_AFTER_DAYS, once=True):
    """Lines reaching the landing zone more than ``max_days`` after their order date."""
    parsed = stream.select(
        "order_id", parse_mixed_date("order_date").alias("order_date"), "ingested_at"
    ).withColumn("lateness_days", F.datediff(utc_date("ingested_at"), F.col("order_date")))
    return _append_parquet(parsed.where(F.col("lateness_days") > max_days), out, checkpoint, once)


def stream_monthly_revenue(
    stream: DataFrame, products: DataFrame, categories: DataFrame, sink: KeyedUpdates, checkpoint: str, once=True
):
    """Monthly valid revenue kept current as lines land, late ones included.

    The state holds one row per month, so it stays bounded by the calendar.
    """
    monthly = (
        valid_orders(clean_orders(stream, products, categories))
        .groupBy(month_string("order_date").alias("order_month"))
        .agg(F.sum("gross_revenue").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
    )
    return _run(monthly.writeStream.outputMode("update").foreachBatch(sink.write_batch), checkpoint, once)


def stream_customer_recency(
    stream: DataFrame, products: DataFrame, categories: DataFrame, sink: KeyedUpdates, checkpoint: str, once=True
):
    """Latest valid order date, valid rows and spend per identified customer."""
    per_customer = (
        identified_valid_orders(clean_orders(stream, products, categories))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("valid_orders"),
            F.sum(F.coalesce(F.col("gross_revenue"), F.lit(0).cast("decimal(18,2)"))).alias("monetary"),
        )
    )
    return _run(per_customer.writeStream.outputMode("update").foreachBatch(sink.write_batch), checkpoint, once)


def stream_daily_category_orders(
    stream: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    sink: KeyedUpdates,
    late_out: str,
    checkpoint: str,
    close_after_days: int = CLOSE_AFTER_DAYS,
    once=True,
):
    """Daily valid orders and revenue per category, late rows diverted.

    A line is late when it arrives more than ``close_after_days`` after its
    order date; late lines go to ``late_out`` and are not counted. State is
    kept by the earlier of order date and arrival, so an order dated in the
    future does not close the days before it, and for as long again as a line
    may take, so files may arrive out of order. Read the table with
    ``daily_totals``. Returns the two streaming queries.
    """
    cleaned = clean_orders(stream, products, categories, extra_columns=("ingested_at",))
    dated = valid_orders(cleaned).where(F.col("order_date").isNotNull())
    arrival = utc_date("ingested_at")
    lateness = F.datediff(arrival, F.col("order_date"))
    late = dated.where(lateness > close_after_days)
    counted = dated.where(lateness <= close_after_days).withColumn("counted_day", F.least("order_date", arrival).cast("timestamp"))
    daily = (
        counted.withWatermark("counted_day", f"{2 * close_after_days} days")
        .groupBy("counted_day", "order_date", "category")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("gross_revenue").alias("total_revenue"))
    )
    late_query = _append_parquet(late, late_out, f"{checkpoint}/late", once)
    daily_query = _run(
        daily.writeStream.outputMode("update").foreachBatch(sink.write_batch), f"{checkpoint}/daily", once
    )
    return late_query, daily_query


def daily_totals(spark: SparkSession, sink: KeyedUpdates) -> DataFrame:
    """Orders and revenue per order date and category from the table that ``stream_daily_category_orders`` keeps."""
    parts = sink.current(spark)
    revenue = F.sum("total_revenue").cast(parts.schema["total_revenue"].dataType)
    return parts.groupBy("order_date", "category").agg(F.sum("order_count").alias("order_count"), revenue.alias("total_revenue"))


class FirstArrivals:
    """Output of de-duplication: one row per order id, at its first arrival."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the earliest version of each new order id in this batch.

        Ties on ``ingested_at`` are settled by the remaining columns in table
        order, nulls first. Ids already emitted by earlier batches are
        dropped; a replayed batch replaces only its own first try.
        """
        others = [c for c in ORDERS_RAW.fieldNames() if c not in ("order_id", "ingested_at")]
        # Structs compare field by field with nulls first; min is computed
        # partially on the map side, so a much-repeated id stays cheap.
        earliest = F.min(F.struct("ingested_at", *others)).alias("_v")
        first = batch.groupBy("order_id").agg(earliest).select(
            "order_id", *[F.col(f"_v.{c}").alias(c) for c in others], F.col("_v.ingested_at").alias("ingested_at")
        )
        emitted = read_batches(self.spark, self.path)
        if emitted is not None:
            first = first.join(emitted.where(F.col("batch_id") < batch_id).select("order_id"), "order_id", "left_anti")
        replace_table(first, f"{self.path}/batch_id={batch_id}")

    def current(self) -> DataFrame:
        return read_batches(self.spark, self.path).select(*ORDERS_RAW.fieldNames())


def stream_dedupe_orders(stream: DataFrame, sink: FirstArrivals, checkpoint: str, once=True):
    """Pass each order id once, at its first arrival."""
    return _run(stream.writeStream.foreachBatch(sink.write_batch), checkpoint, once)


_RAW_COLUMNS = ", ".join(ORDERS_RAW.fieldNames()).replace("ingested_at", "timezone('UTC', ingested_at) AS ingested_at")

# DuckDB statements of the final results after the whole table arrived.
STREAM_LATE_ORDERS_SQL = """
WITH p AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(order_date, 1, 4) <> '0000'
                THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND substr(order_date, 7, 4) <> '0000'
                THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) END AS order_date,
         timezone('UTC', ingested_at) AS ingested_at
  FROM orders_raw)
SELECT order_id, order_date, ingested_at,
       CAST(date_diff('day', order_date, CAST(ingested_at AS DATE)) AS INTEGER) AS lateness_days
FROM p WHERE date_diff('day', order_date, CAST(ingested_at AS DATE)) > 7"""

STREAM_DEDUPE_ORDERS_SQL = f"""
SELECT {_RAW_COLUMNS} FROM orders_raw
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS FIRST, customer_id NULLS FIRST,
  order_date NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST, quantity NULLS FIRST,
  unit_price NULLS FIRST, discount_pct NULLS FIRST, gross_revenue NULLS FIRST,
  acquisition_channel NULLS FIRST) = 1"""

STREAM_PRICE_OUTLIER_ALERTS_SQL = with_clean_tables(
    """
SELECT order_id, product_id, unit_price, list_price,
       CAST(unit_price AS DOUBLE) / CAST(list_price AS DOUBLE) AS price_ratio
FROM orders_clean WHERE is_price_outlier = 1"""
)

STREAM_CUSTOMER_RECENCY_SQL = with_clean_tables(
    """
SELECT customer_id, max(order_date) AS last_order_date, count(*) AS valid_orders,
       CAST(sum(coalesce(gross_revenue, 0)) AS DECIMAL(28,2)) AS monetary
FROM orders_clean WHERE is_bad_quantity = 0 AND customer_id IS NOT NULL GROUP BY 1"""
)

STREAM_DAILY_CATEGORY_ORDERS_SQL = (
    "WITH "
    + ORDERS_CLEAN_SQL.replace("o.acquisition_channel\n", "o.acquisition_channel, o.ingested_at\n")
    + """
SELECT order_date, category, count(*) AS order_count, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM orders_clean
WHERE is_bad_quantity = 0 AND order_date IS NOT NULL
  AND date_diff('day', order_date, CAST(timezone('UTC', ingested_at) AS DATE)) <= 30
GROUP BY 1, 2"""
)
