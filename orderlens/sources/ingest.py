"""Landing of delivered raw files with a declared schema and a quarantine.

Delivered files are read as they are (Parquet with its own column types, CSV
as text) and then conformed to the declared schema. A record is never altered:
if a field cannot take its declared type without a change of value, or a text
record has too few or too many fields, the record goes to a quarantine with its
source file and the reason, and is absent from the landed table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, NumericType, StringType, StructField, StructType, TimestampType

#: Stands for a null in delivered text, where an empty field is null and a quoted one empty. No text holds this character.
NULL_MARK = "\uffff"
#: Column with the text of a record that has another number of fields than the schema.
MISSHAPEN = "_misshapen_record"

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
UTC_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"
WIDE = DecimalType(38, 18)


@dataclass
class IngestResult:
    """Row counts of one landing run, and the records that it landed and set aside."""

    input_rows: int
    landed_rows: int
    quarantined_rows: int
    landed: DataFrame
    quarantine: DataFrame


def read_delivered(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read delivered files without inferring anything.

    CSV files have a header with the declared names and are read as text, so
    every field reaches the conformance check unchanged. Values may hold line
    breaks, so a file is read by one task; deliveries come as many files.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path).withColumn(MISSHAPEN, F.lit(None).cast("string"))
    elif fmt == "csv":
        text = StructType([StructField(name, StringType()) for name in [*schema.fieldNames(), MISSHAPEN]])
        df = (
            spark.read.schema(text)
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", MISSHAPEN)
            .option("columnPruning", False)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def _typed(value: Column, given: DataType, declared: DataType) -> tuple[Column, Column]:
    """A value in its declared type, and whether it keeps its meaning there.

    Text dates are ``yyyy-MM-dd``; text times are in UTC, to the microsecond at most.
    """
    cast = value.try_cast(declared)
    if not isinstance(given, StringType):
        return cast, cast.try_cast(given).eqNullSafe(value)
    if isinstance(declared, DateType):
        cast = F.when(value.rlike(DATE_TEXT), cast)
    elif isinstance(declared, TimestampType):
        cast = F.when(value.rlike(UTC_TIME_TEXT), F.concat(value, F.lit("Z")).try_cast(declared))
    same = cast.isNotNull()
    if isinstance(declared, NumericType):
        same = same & value.try_cast(WIDE).eqNullSafe(cast.try_cast(WIDE))
    return cast, value.isNull() | same


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Delivered records in their declared types, with the ``reason`` of those that do not fit.

    The reason is null for sound records, else ``number of fields`` or the names
    of the fields that cannot take their type, comma-joined.
    """
    typed, failures = [], []
    for field in schema.fields:
        cast, same = _typed(F.col(field.name), df.schema[field.name].dataType, field.dataType)
        typed.append(cast.alias(field.name))
        failures.append(F.when(~same, F.lit(field.name)))
    fields = F.to_json(F.struct(*[F.col(name).cast("string") for name in schema.fieldNames()]))
    return df.select(
        *typed,
        "source_file",
        F.when(F.col(MISSHAPEN).isNotNull(), F.lit("number of fields"))
        .otherwise(F.nullif(F.concat_ws(",", *failures), F.lit("")))
        .alias("reason"),
        F.coalesce(MISSHAPEN, fields).alias("raw_record"),
    )


def land(
    spark: SparkSession, path: str, schema: StructType, landing_dir: str, quarantine_dir: str, fmt: str = "parquet"
) -> IngestResult:
    """Land delivered files in the new folder ``landing_dir``, and records that do not fit in ``quarantine_dir``.

    Records are counted while they are written. The input is read a second time
    only if there is something to set aside.
    """
    conformed = conform(read_delivered(spark, path, schema, fmt), schema)
    sound = F.col("reason").isNull()
    counts = Observation()
    counted = conformed.observe(counts, F.count(F.lit(1)).alias("all"), F.count_if(sound).alias("sound"))
    counted.where(sound).select(*schema.fieldNames()).write.parquet(landing_dir)
    rows, landed = counts.get["all"], counts.get["sound"]
    set_aside = conformed.where(~sound).select("source_file", "reason", "raw_record")
    if rows > landed:
        set_aside.write.parquet(quarantine_dir)
        set_aside = spark.read.schema(set_aside.schema).parquet(quarantine_dir)
    else:
        set_aside = spark.createDataFrame([], set_aside.schema)
    return IngestResult(rows, landed, rows - landed, spark.read.schema(schema).parquet(landing_dir), set_aside)
