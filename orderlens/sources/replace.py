"""Results at a fixed path that a later run replaces.

A run writes beside the path first and takes its place when it is complete, so a
run that fails leaves the earlier result where it was. Nothing is deleted: the
earlier result stays beside the new one, under a name with a leading dot that
Spark's readers skip, until whoever owns the folder removes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_mark() -> str:
    """Name of a run that sorts by time and is used once."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, and put that in the place of ``path``."""
    hadoop, mark = spark._jvm.org.apache.hadoop.fs, run_mark()
    target = hadoop.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    fresh, earlier = (hadoop.Path(target.getParent(), f".{what}-{mark}-{target.getName().replace('=', '-')}") for what in ("new", "earlier"))
    write(fresh.toString())
    for source, place in ((target, earlier), (fresh, target)):
        if files.exists(source) and not files.rename(source, place):
            raise OSError(f"could not rename {source.toString()} to {place.toString()}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table in the place of ``path`` and return it as written."""
    spark = df.sparkSession
    replace(spark, path, lambda to: df.write.parquet(to))
    return spark.read.schema(df.schema).parquet(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of all numbered batches written as ``path/batch_id=N``, with that number; None before the first."""
    try:
        return spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    except AnalysisException:
        return None
