"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, so no
table of ring positions is kept, and adding a shard at the end moves only the
rows that the new shard takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one numbering task is meant to hold at most.
ROWS_PER_SPAN = 200_000


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key (Lamping and Veach's jump hash).

    The key jumps ahead to the next shard count at which it would move, with
    random numbers that depend on the key and the place it has reached, until
    it passes the last shard. Each jump moves it by one shard or more, so
    ``shards`` steps are enough. A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        random = (F.pmod(F.xxhash64(key, state["next"]), F.lit(1 << 31)) + 1) / F.lit(float(1 << 31))
        following = F.floor((state["next"] + 1) / random).cast("long")
        moved = F.struct(state["next"].alias("at"), following.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"].cast("int"))


def shard_rows(rows: DataFrame, key: str, shards: int, rows_per_span: int = ROWS_PER_SPAN) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    Slots count from 0 without gaps within a shard. ``grown_shard`` is the
    shard after one more is appended: the old one, or the new last one. Input
    columns of these names are replaced; all others stay. Rows with equal keys
    share a shard, and an empty table gives an empty result.

    No task numbers a whole shard: each is dealt into spans by a hash of the
    key, the spans are counted, and a slot is the row's number in its span
    after all rows of earlier spans. Keys should be close to unique, since
    rows with equal keys share a span.
    """
    spans = 8 * max(1, -(-rows.count() // (shards * rows_per_span)))
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot", "grown_shard")]).alias("row"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), F.lit("span")), F.lit(spans)).alias("span"),
    )
    in_order = Window.partitionBy("shard").orderBy("span")
    starts = (
        placed.groupBy("shard", "span")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "span", (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    )
    number = F.row_number().over(Window.partitionBy("shard", "span").orderBy(F.col(f"row.{key}")))
    return (
        placed.withColumn("number", number)
        .join(starts, ["shard", "span"])
        .select("row.*", "shard", (F.col("before") + F.col("number") - 1).alias("slot"), "grown_shard")
    )


def text_size(text: Column) -> Column:
    """Stored bytes of a text: its UTF-8 bytes and 8 for its length; a null text has no bytes of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")
