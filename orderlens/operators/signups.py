"""Orders matched to the signup record in force on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import with_clean_tables


def signup_periods(customers: DataFrame) -> DataFrame:
    """Original signup records with the dates between which each is in force.

    The earliest record also covers the time before it (``is_first``); a record
    without a date counts only where a customer has no other. Records of one date
    are settled by channel, then city, nulls last.
    """
    channel, city = F.col("acquisition_channel"), F.col("city")
    order = F.struct(channel.isNull(), channel.alias("signup_channel"), city.isNull(), city.alias("signup_city"))
    records = (
        customers.where((F.col("is_duplicate_signup") == 0) & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "signup_date")
        .agg(F.min(order).alias("_record"))
    )
    history = Window.partitionBy("customer_id").orderBy(F.col("signup_date").asc_nulls_last())
    return records.select(
        "customer_id",
        "signup_date",
        "_record.signup_channel",
        "_record.signup_city",
        F.lead("signup_date").over(history).alias("next_signup"),
        (F.row_number().over(history) == 1).alias("is_first"),
    ).where(F.col("is_first") | F.col("signup_date").isNotNull())


def orders_with_signup_in_force(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each identified clean order with the latest signup record on or before its date.

    Orders before the first signup, and those without a date, take the earliest
    record; unknown customers give nulls. The periods of one customer do not
    overlap, so no order is repeated.
    """
    identified = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date", "gross_revenue")
    periods = signup_periods(customers)
    date = F.col("order_date")
    begun = F.col("is_first") | (date >= F.col("signup_date"))
    current = F.col("next_signup").isNull() | (date < F.col("next_signup"))
    in_force = F.when(date.isNull(), F.col("is_first")).otherwise(begun & current)
    return identified.join(periods, (identified["customer_id"] == periods["customer_id"]) & in_force, "left").select(
        "order_id", identified["customer_id"], "order_date", "gross_revenue", "signup_date", "signup_channel", "signup_city"
    )


# Ranks every record for every order row.
ORDERS_WITH_SIGNUP_IN_FORCE_SQL = with_clean_tables(
    """
numbered AS (SELECT *, row_number() OVER () AS row_id FROM orders_clean WHERE customer_id IS NOT NULL)
SELECT order_id, o.customer_id, order_date, gross_revenue, signup_date, c.acquisition_channel, c.city
FROM numbered o LEFT JOIN customers_clean c ON o.customer_id = c.customer_id AND is_duplicate_signup = 0
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY
  coalesce(signup_date <= order_date, false) DESC,
  CASE WHEN signup_date <= order_date THEN signup_date END DESC NULLS LAST,
  signup_date NULLS LAST, c.acquisition_channel NULLS LAST, c.city NULLS LAST) = 1""",
    customers=True,
)
