"""Access to the feed, history and registry tables of a data folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.schemas import TABLE_SCHEMAS

TABLES = [
    "complaint_history",
    "incident_history",
    "mission_history",
    "decision_history",
    "file_ledger",
    "landing_files",
    "facility_registry",
    "feed_files",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, declared: bool = True) -> DataFrame:
    """One table of a folder of Parquet tables.

    By default the table is read with its declared schema: nothing is
    inferred, ids keep their leading zeros, and Spark skips the job that
    would read file footers to find the schema. ``declared=False`` reads the
    schema the files carry, to check it against the declaration.
    """
    reader = spark.read
    if declared and name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables and exports of one run.

    It lives under the shared folder the cluster names in ``spark.checkpoint.dir``
    so that every executor sees it and it outlives lost executors. Only a local
    session without that setting gets a folder of its own, which is then also
    registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="vigie-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/vigie-{uuid.uuid4().hex[:12]}/{name}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to ``path`` and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that the caller stored in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def source_files(df: DataFrame) -> DataFrame:
    """Distinct files a file-based DataFrame was read from (its lineage).

    Uses the hidden ``_metadata`` column of file sources, so no file is opened
    twice and nothing is listed on the driver.
    """
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name")).distinct()
