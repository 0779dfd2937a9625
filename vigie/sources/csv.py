"""Semicolon CSV exports and their reading back as text.

Spark's CSV defaults trim values and escape quotes with a backslash; the
options below keep values untouched and double quotes instead, and write NULL
as an empty unquoted field and empty text as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Reading back: an unused NULL marker keeps a quoted empty string apart from a
# NULL, and multi-line parsing allows line breaks inside quoted values.
READ_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as semicolon CSV with a header under the folder ``path``.

    Rows are unordered. Tasks write in parallel, one file each, unless
    ``single_file`` asks for one file, which funnels the final write through
    one task.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text, NULL and empty kept apart."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
