"""Copies to and from a relational database over JDBC.

The reporting store can be a PostgreSQL database instead of files. Spark's
JDBC source reads a table in parallel ranges of a numeric or date column and
writes each partition in its own transaction batches; the JDBC driver jar must
be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table, split into ``num_partitions`` ranges of ``partition_column``
    when given (the bounds only set the stride; rows outside them are read too)."""
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def jdbc_copy(
    sources: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    write_partitions: int | None = None,
    batch_size: int = 10000,
) -> None:
    """Write each DataFrame to the table of its name, replacing its rows.

    ``write_partitions`` caps the number of concurrent connections the write
    opens; ``truncate`` keeps the table definition and its grants.
    """
    for table, df in sources.items():
        out = df.coalesce(write_partitions) if write_partitions else df
        (
            out.write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", str(batch_size))
            .jdbc(url, table, properties=properties)
        )
