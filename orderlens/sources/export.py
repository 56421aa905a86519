"""CSV hand-off: result tables with a header, clean tables without one.

Clean tables are exported headerless and read back by position with their
declared schema, so no first record is ever taken for a header. Result
tables carry a header. Output is a folder of part files written by the
executors in parallel; nulls are written as empty fields and booleans as
``true`` / ``false``. Writers refuse a folder that already exists, so an
export never replaces data it did not make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Records in a part file. A file whose values may hold line breaks is read by one task.
RECORDS_PER_FILE = 1_000_000


def _keep_values(io):
    """Values are written and read byte for byte: outer spaces, quotes, backslashes and line feeds included."""
    exact = io.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return exact.option("escape", '"').option("lineSep", "\n")


def write_csv_with_header(df: DataFrame, path: str) -> None:
    _keep_values(df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("header", True)).csv(path)


def read_csv_with_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        _keep_values(spark.read.schema(schema))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("enforceSchema", False)
        .csv(path)
    )


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write a clean table as CSV part files with no header row.

    Empty strings are written quoted, so they stay distinct from nulls,
    which are written as empty fields.
    """
    _keep_values(df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("header", False)).csv(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV part files by position with a declared schema.

    Empty fields and the text ``NULL`` read as null; every record, the first
    included, is data.
    """
    return (
        _keep_values(spark.read.schema(schema))
        .option("header", False)
        .option("nullValue", "NULL")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .csv(path)
    )
