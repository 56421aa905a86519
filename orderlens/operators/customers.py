"""Customer-level tables: folded signups and the customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import with_clean_tables
from orderlens.operators.rfm import RFM_SQL_CTES


def base_customer_id(suffix_len: int = 4):
    """Customer id without its duplicate-signup suffix."""
    cid = F.col("customer_id")
    return F.when(
        F.col("is_duplicate_signup") == 1, F.expr(f"substring(customer_id, 1, length(customer_id) - {suffix_len})")
    ).otherwise(cid)


def dedupe_customer_signups(customers: DataFrame) -> DataFrame:
    """Fold duplicate signups into their original id.

    One row per base id with its signup rows, duplicate rows, earliest
    signup date and whether an original (unsuffixed) row exists.
    """
    return customers.groupBy(base_customer_id().alias("base_id")).agg(
        F.count(F.lit(1)).alias("signup_rows"),
        F.count_if(F.col("is_duplicate_signup") == 1).alias("duplicate_rows"),
        F.min("signup_date").alias("first_signup_date"),
        F.max(F.col("is_duplicate_signup") == 0).alias("has_original"),
    )


def customer_360(customers: DataFrame, rfm: DataFrame) -> DataFrame:
    """One profile row per known customer id: signup facts joined with the
    RFM figures; customers who never bought validly get nulls."""
    signups = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("signup_rows"),
        F.min("signup_date").alias("first_signup_date"),
        F.max("is_duplicate_signup").alias("is_duplicate_signup"),
    )
    figures = rfm.select("customer_id", "frequency", "monetary", "recency_days", "segment", "is_churned")
    return signups.join(figures, "customer_id", "left").select(
        "customer_id",
        "signup_rows",
        "first_signup_date",
        "is_duplicate_signup",
        "frequency",
        "monetary",
        "recency_days",
        "segment",
        "is_churned",
    )


DEDUPE_CUSTOMER_SIGNUPS_SQL = with_clean_tables(
    """
SELECT CASE WHEN is_duplicate_signup = 1 THEN substr(customer_id, 1, length(customer_id) - 4)
            ELSE customer_id END AS base_id,
       count(*) AS signup_rows, count_if(is_duplicate_signup = 1) AS duplicate_rows,
       min(signup_date) AS first_signup_date, bool_or(is_duplicate_signup = 0) AS has_original
FROM customers_clean GROUP BY 1""",
    customers=True,
    orders=False,
)

CUSTOMER_360_SQL = with_clean_tables(
    RFM_SQL_CTES
    + """,
sg AS (SELECT customer_id, count(*) AS signup_rows, min(signup_date) AS first_signup_date,
              max(is_duplicate_signup) AS is_duplicate_signup FROM customers_clean GROUP BY 1)
SELECT sg.customer_id, sg.signup_rows, sg.first_signup_date, sg.is_duplicate_signup,
       rfm.frequency, rfm.monetary, rfm.recency_days, rfm.segment, rfm.is_churned
FROM sg LEFT JOIN rfm USING (customer_id)""",
    customers=True,
)
