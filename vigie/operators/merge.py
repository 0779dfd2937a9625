"""Upserts into a current-state table kept as Parquet.

The table is divided by a hash of its key. A merge reads only the buckets its
batch touches, writes each of them once into a new folder and then adds one
small file that names the new folders. Readers follow the newest name of every
bucket, so they see a merge as a whole or not at all: one that stops halfway
leaves the table as it was, and earlier readers keep their files. Only one
merge may run on a table at a time.

Per key, the rows with the greatest version win and rows of equal version are
kept together (exact copies collapse). Merging the same batch twice therefore
changes nothing, which makes the merge safe to retry after a failure.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "bucket"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _folders(spark: SparkSession, table_path: str) -> tuple[dict[int, str], int]:
    """The newest folder of every bucket, and the number of the last merge."""
    try:
        named = spark.read.schema("bucket int, merge bigint, folder string").json(f"{table_path}/merges")
        rows = named.groupBy("bucket").agg(F.max(F.struct("merge", "folder")).alias("last")).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return {r.bucket: r.last.folder for r in rows}, max((r.last.merge for r in rows), default=0)


def merge_latest(batch: DataFrame, table_path: str, key: str, version: str, buckets: int = 16, seen_as: str | None = None) -> None:
    """Upsert ``batch`` into the table at ``table_path``, which always has the same number of ``buckets``.

    Rows with a NULL key are dropped. With ``seen_as``, a column of this name
    lists all versions in which batches held the key, replaced ones included.
    """
    spark = batch.sparkSession
    incoming = batch.where(F.col(key).isNotNull())
    if seen_as:
        incoming = incoming.withColumn(seen_as, F.array(version))
    known, last = _folders(spark, table_path)
    touched = [r[0] for r in incoming.select(bucket_of(key, buckets)).distinct().collect()]
    if not touched:
        return
    stored = [f"{table_path}/{known[b]}" for b in touched if b in known]
    rows = incoming.unionByName(spark.read.schema(incoming.schema).parquet(*stored)) if stored else incoming
    # Each bucket is one task from here to its file: rows move once, and a merge
    # writes one file per bucket however large the table is.
    rows = rows.withColumn(BUCKET, bucket_of(key, buckets)).repartitionById(buckets, F.col(BUCKET))
    same_key = Window.partitionBy(BUCKET, key)
    if seen_as:
        seen = F.flatten(F.collect_set(seen_as).over(same_key))
        rows = rows.withColumn(seen_as, F.array_sort(F.array_distinct(seen)))
    latest = rows.withColumn("__latest", F.max(version).over(same_key)).where(F.col(version) == F.col("__latest"))
    folder = f"data/{uuid.uuid4().hex}"
    latest.drop("__latest").distinct().write.partitionBy(BUCKET).parquet(f"{table_path}/{folder}")
    named = F.concat(F.lit(f"{folder}/{BUCKET}="), F.col(BUCKET).cast("string")).alias("folder")
    names = spark.range(buckets).withColumnRenamed("id", BUCKET).where(F.col(BUCKET).isin(touched))
    names.select(BUCKET, F.lit(last + 1).alias("merge"), named).coalesce(1).write.mode("append").json(f"{table_path}/merges")


def is_merged(spark: SparkSession, table_path: str) -> bool:
    """Whether a merge has completed on the table."""
    return bool(_folders(spark, table_path)[0])


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-state table as its last completed merge left it."""
    folders, _ = _folders(spark, table_path)
    return spark.read.parquet(*[f"{table_path}/{f}" for f in folders.values()])
