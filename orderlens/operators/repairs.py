"""Repair of order dates, categories and customer ids that cleaning leaves unused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import blank_to_null, category_key, parse_mixed_date
from orderlens.operators.cleaning import category_dimension

OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
TIME_OF_DAY = r"\p{IsWhite_Space}[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Shapes of dates, each with the places of year, month and day among its numbers.
LOOSE_DATES = (
    (r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", (1, 2, 3)),
    (r"\A([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z", (1, 2, 3)),
    (r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", (3, 2, 1)),
    (r"\A([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z", (3, 2, 1)),
    (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", (3, 1, 2)),
)


def trim_space(c: Column) -> Column:
    """Text without outer white space of any kind."""
    return F.regexp_replace(c, OUTER_SPACE, "")


def parse_loose_date(c: Column) -> Column:
    """Date of text in one of the loose shapes, a time of day ignored; null if impossible or of year 0."""
    text = F.regexp_replace(trim_space(c), TIME_OF_DAY, "")
    dates = []
    for shape, places in LOOSE_DATES:
        year, month, day = (F.regexp_extract(text, shape, place) for place in places)
        iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
        dates.append(F.when(text.rlike(shape) & (year != "0000"), F.try_to_date(iso, "yyyy-MM-dd")))
    return F.coalesce(*dates)


def loose_category_key(c: Column) -> Column:
    """Letters and digits of a category, upper case; null when there are none."""
    return F.nullif(F.upper(F.regexp_replace(c, r"[^\p{L}\p{Nd}]", "")), F.lit(""))


def _only_one(df: DataFrame, key: Column, value: str, name: str) -> DataFrame:
    """Keys that belong to exactly one distinct value, as ``<name>_key`` and ``<name>``."""
    ends = df.groupBy(key.alias(f"{name}_key")).agg(F.min(value).alias(name), F.max(value).alias("_other"))
    return ends.where(F.col(f"{name}_key").isNotNull() & (F.col(name) == F.col("_other"))).drop("_other")


def repair_order_lines(orders_raw: DataFrame, category_list: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Order lines with a date, category or customer id that could be repaired.

    Values are those of the clean orders table, without its product match, with
    repairs where cleaning found none: dates in further shapes, categories that
    agree in letters and digits, and customer ids that agree but for case and
    outer white space. An id or category that fits several entries is left alone.
    """
    known = category_dimension(category_list).withColumnRenamed("category", "_clean_category")
    spellings = _only_one(category_list, loose_category_key(F.col("category")), "category", "_found_category")
    owners = _only_one(customers_raw, F.upper(trim_space(F.col("customer_id"))), "customer_id", "_found_id")
    lines = (
        orders_raw.select("order_id", "order_date", "category", blank_to_null("customer_id").alias("customer_id"))
        .withColumn("_clean_date", parse_mixed_date("order_date"))
        .join(known, category_key("category") == F.col("_category_key"), "left")
        .join(spellings, loose_category_key(F.col("category")) == F.col("_found_category_key"), "left")
        .join(owners, F.upper(trim_space(F.col("customer_id"))) == F.col("_found_id_key"), "left")
    )
    date = F.when(F.col("_clean_date").isNull(), parse_loose_date(F.col("order_date")))
    category = F.when(F.col("_clean_category").isNull(), F.col("_found_category"))
    owner = F.when(F.col("_found_id") != F.col("customer_id"), F.col("_found_id"))
    return lines.where(date.isNotNull() | category.isNotNull() | owner.isNotNull()).select(
        "order_id",
        F.coalesce("_clean_date", date).alias("order_date"),
        F.coalesce("_clean_category", category).alias("category"),
        F.coalesce(owner, F.col("customer_id")).alias("customer_id"),
    )
