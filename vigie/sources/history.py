"""History tables: every weekly load kept, stamped with its load date, plus the
ledger of ingested files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.schemas import LEDGER_SCHEMA, LOAD_DATE


def stamp_load(batch: DataFrame, load_date) -> DataFrame:
    """The batch with its load date as the last column (replacing any present)."""
    cols = [c for c in batch.columns if c != LOAD_DATE]
    return batch.select(*cols, F.lit(load_date).cast("date").alias(LOAD_DATE))


def load_history_batch(batch: DataFrame, history_path: str, load_date) -> None:
    """Write one load into a history table partitioned by load date.

    Dynamic partition overwrite replaces only that day's partition, so loading
    a day again replaces it instead of adding rows, and other days are never
    rewritten.
    """
    (
        stamp_load(batch, load_date)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_DATE)
        .parquet(history_path)
    )


def append_ledger(
    spark: SparkSession, ledger_path: str, file_type: str, extracted_date, ingested_at: dt.datetime
) -> None:
    """Append one ledger row for an ingested file. A file ingested again gets a new row."""
    row = [(file_type, extracted_date, ingested_at)]
    spark.createDataFrame(row, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)


def load_feed_batch(
    spark: SparkSession,
    batch: DataFrame,
    history_path: str,
    ledger_path: str,
    file_type: str,
    load_date,
    ingested_at: dt.datetime,
) -> None:
    """Load a weekly feed batch into its history table and record it in the ledger."""
    load_history_batch(batch, history_path, load_date)
    append_ledger(spark, ledger_path, file_type, load_date, ingested_at)


def history_summary(history: DataFrame, number: str) -> DataFrame:
    """Rows and distinct non-NULL entity numbers per load date."""
    return history.groupBy(LOAD_DATE).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(number).alias("distinct_reports")
    )
