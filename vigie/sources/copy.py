"""Copies of staging snapshots and histories into the reporting store."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.sources.deliveries import read_csv_feed


class MissingSource(Exception):
    """Raised when neither a table nor its CSV feed can be found."""


def resolve_source(
    spark: SparkSession, table_path: str | None, csv_path: str | None, schema: T.StructType
) -> DataFrame:
    """The staged Parquet table, else its CSV feed read with the declared schema."""
    readers = ((table_path, lambda p: spark.read.schema(schema).parquet(p)), (csv_path, lambda p: read_csv_feed(spark, p, schema)))
    for path, reader in readers:
        if not path:
            continue
        try:
            return reader(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    raise MissingSource(f"neither {table_path} nor {csv_path} exists")


def copy_tables(sources: dict[str, DataFrame], store_path: str) -> DataFrame:
    """Write each source under its target name in the store, replacing earlier copies.

    Returns (target, rows) read back from the written copies, duplicates included.
    """
    spark = next(iter(sources.values())).sparkSession
    counts = None
    for target, df in sources.items():
        path = f"{store_path.rstrip('/')}/{target}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(target).alias("target"), "rows"
        )
        counts = written if counts is None else counts.unionByName(written)
    return counts
