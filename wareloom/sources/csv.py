"""Delimited text exports with exact NULL / empty-string / quote handling.

The format: UTF-8, a header line, comma separators, fields quoted when they
hold a comma, quote or line break, quotes doubled inside quoted fields, NULL
as an empty unquoted field and the empty string as ``""``.  Timestamps are
``yyyy-MM-dd HH:mm:ss`` with optional microseconds.

Reading never infers types: the declared schema assigns columns by position,
and a malformed line fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_READ = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
TIMESTAMP_WRITE = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Marker that never occurs in data: NULL is only an empty unquoted field.
NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False) -> DataFrame:
    """Read exports in the format above.

    ``multi_line`` is for exports with line breaks inside fields: it reads each
    file in one task, while other files are split among tasks."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", ",")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("timestampFormat", TIMESTAMP_READ)
        .option("timestampNTZFormat", TIMESTAMP_READ)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in the export format above to a new ``path``."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", ",")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_WRITE)
        .option("timestampNTZFormat", TIMESTAMP_WRITE)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
