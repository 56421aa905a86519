"""Identity resolution of signup records.

Signup records of one person can differ by a duplicate marker suffix
(``_DUP`` in any case), letter case and outer spaces of the id. Records are
grouped by a normalised id, never compared pair by pair, so a person with
many records costs one group. Within a group each record is graded by how
well it agrees with the group's earliest record on city and signup date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DUPLICATE_MARKER = r"_DUP$"
CLOSE_SIGNUP_DAYS = 7


def identity_key(customer_id="customer_id") -> F.Column:
    """Upper-cased id without outer spaces and without a duplicate marker."""
    return F.regexp_replace(F.upper(F.trim(F.col(customer_id))), DUPLICATE_MARKER, "")


def resolve_identities(customers_raw: DataFrame, close_days: int = CLOSE_SIGNUP_DAYS) -> DataFrame:
    """One row per signup record with its ``identity_id`` and link grade.

    ``link`` is 'anchor' for the group's earliest record (ties by raw id, then city and channel),
    'same_record' for an exact repeat of another record in the group,
    'strong' when city (case and outer spaces ignored) agrees with the
    anchor or is missing on either side and the signup came within
    ``close_days`` days of it, else 'weak'. Records with a null id stay
    unlinked with a null identity.
    """
    keyed = customers_raw.withColumns(
        {
            "identity_id": identity_key(),
            "_city": F.upper(F.trim(F.col("city"))),
            "_record": F.struct("city", "acquisition_channel"),
        }
    )
    # The anchor of each identity is found with a min over a struct, which
    # aggregates partially on the map side even for a very large group.
    anchors = (
        keyed.where(F.col("identity_id").isNotNull())
        .groupBy("identity_id")
        .agg(
            # Dated records first, then the earliest date, then the raw id and the rest of the record.
            F.min(
                F.struct(F.col("signup_date").isNull().alias("_undated"), "signup_date", "customer_id", "_city", "_record")
            ).alias("_a"),
            F.count(F.lit(1)).alias("identity_records"),
        )
        .select(
            "identity_id",
            "identity_records",
            F.col("_a.signup_date").alias("_anchor_date"),
            F.col("_a.customer_id").alias("_anchor_id"),
            F.col("_a._city").alias("_anchor_city"),
            F.col("_a._record").alias("_anchor_record"),
        )
    )
    joined = keyed.join(anchors, "identity_id", "left")
    repeat_w = Window.partitionBy("identity_id", "customer_id", "acquisition_channel", "city", "signup_date")
    same_city = F.col("_city").isNull() | F.col("_anchor_city").isNull() | (F.col("_city") == F.col("_anchor_city"))
    close = F.abs(F.datediff("signup_date", "_anchor_date")) <= close_days
    first_copy = F.row_number().over(repeat_w.orderBy(F.lit(1))) == 1
    is_anchor = (
        (F.col("customer_id") == F.col("_anchor_id"))
        & F.col("signup_date").eqNullSafe(F.col("_anchor_date"))
        & (F.col("_record") == F.col("_anchor_record"))
    )
    link = (
        F.when(F.col("identity_id").isNull(), F.lit(None))
        .when(~first_copy, F.lit("same_record"))
        .when(is_anchor, F.lit("anchor"))
        .when(same_city & close, F.lit("strong"))
        .otherwise(F.lit("weak"))
    )
    return joined.select(
        "customer_id",
        "acquisition_channel",
        "city",
        "signup_date",
        "identity_id",
        "identity_records",
        link.alias("link"),
    )


def identity_summary(resolved: DataFrame) -> DataFrame:
    """Per identity: records, distinct raw ids and the spread of signup dates."""
    return resolved.where(F.col("identity_id").isNotNull()).groupBy("identity_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("customer_id").alias("raw_ids"),
        F.min("signup_date").alias("first_signup_date"),
        F.max("signup_date").alias("last_signup_date"),
        F.count_if(F.col("link") == "weak").alias("weak_links"),
    )
