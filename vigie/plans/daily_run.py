"""The daily run from delivered CSV files to published reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.plans.publish import publish_reports
from vigie.schemas import HISTORY_SCHEMAS, LEDGER_SCHEMA, LOAD_DATE
from vigie.sources.deliveries import feed_columns, file_rows, read_files
from vigie.sources.landing import business_date_of, file_type_of

# History table of each feed, by the start of its file names.
FEEDS = {
    "complaint_history": "sirec_",
    "incident_history": "SIVSS_SCN_",
    "mission_history": "SIICEA_MISSIONSREAL_SCN_",
    "decision_history": "SIICEA_DECISIONS_SCN_",
}
# Feeds whose files a report is built from.
REPORT_FEEDS = {
    "complaints_report": ["complaint_history"],
    "inspections_report": ["mission_history", "decision_history"],
    "incidents_report": ["incident_history"],
}
FILE_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_on", T.DateType()),
    T.StructField("reason", T.StringType()),
])


@dataclass
class LoadStore:
    """Tables of loaded files under one folder, partitioned by file.

    A file_id stands for one delivered text. Loading it again replaces its rows
    in every table, so a run can be repeated after any failure.
    """

    spark: SparkSession
    path: str

    def replace(self, name: str, rows: DataFrame, *parts: str) -> None:
        """Write ``rows``, replacing those of the same partitions."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*parts).parquet(f"{self.path}/{name}")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of a table; none before its first load."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").select(*schema.names)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)


def load_files(files: DataFrame, store: LoadStore) -> DataFrame:
    """Load delivered files into their histories and the ledger; list every file with its outcome.

    ``files`` has file_id, file_name, delivered_on and content. Files of other
    names are ignored. Accepted rows go to the history of their feed under
    their delivery date, and each accepted file gets one ledger row. Returns
    (table, file_id, file_name, delivered_on, reason), also kept in the store
    as ``files``; ``reason`` is NULL for accepted files.
    """
    outcomes = None
    for table, prefix in FEEDS.items():
        columns = feed_columns(HISTORY_SCHEMAS[table])
        named = files.where(F.col("file_name").startswith(prefix)).select("file_id", "file_name", "delivered_on", "content")
        read = read_files(named, columns)
        rows = file_rows(read, columns, "file_id", "delivered_on").withColumnRenamed("delivered_on", LOAD_DATE)
        store.replace(table, rows, LOAD_DATE, "file_id")
        outcome = read.select(F.lit(table).alias("table"), *FILE_SCHEMA.names[1:])
        outcomes = outcome if outcomes is None else outcomes.unionByName(outcome)
    store.replace("files", outcomes, "file_id")
    outcomes = store.read("files", FILE_SCHEMA)
    name = F.col("file_name")
    ledger = outcomes.where("reason is null").select(
        "file_id",
        file_type_of(name).alias("file_type"),
        business_date_of(name).alias("extracted_date"),
        F.col("delivered_on").cast("timestamp_ntz").alias("ingestion_timestamp"),
    )
    store.replace("ledger", ledger, "file_id")
    return outcomes


RUN_SCHEMA = "report string, file_name string, row_count bigint, loaded_files bigint, rejected_files bigint"


def daily_file_run(
    spark: SparkSession,
    files: DataFrame,
    histories: dict[str, DataFrame],
    ledger: DataFrame,
    store_path: str,
    out_path: str,
    work_path: str,
    today: dt.date | None = None,
) -> DataFrame:
    """Load the delivered files, then publish the reports from all rows known.

    ``histories`` and ``ledger`` are the tables from before; what the files add
    is kept in ``store_path``, shared by all runs. Returns one row per report:
    its export, the rows in it, and how many files of its feeds were loaded or
    rejected. Stops before any export when all tables are empty or a column
    check fails.
    """
    store = LoadStore(spark, store_path)
    outcomes = load_files(files, store)
    extended = {t: df.unionByName(store.read(t, HISTORY_SCHEMAS[t])) for t, df in histories.items()}
    ledger = ledger.unionByName(store.read("ledger", LEDGER_SCHEMA))
    published = publish_reports(spark, extended, ledger, out_path, work_path, today).collect()

    counted = outcomes.join(files.select("file_id"), "file_id", "left_semi").groupBy("table")
    counted = {r["table"]: r for r in counted.agg(F.count_if(F.col("reason").isNull()).alias("loaded"), F.count("reason").alias("rejected")).collect()}
    total = lambda report, kind: sum(counted[t][kind] for t in REPORT_FEEDS[report] if t in counted)
    return spark.createDataFrame([(*r, total(r.report, "loaded"), total(r.report, "rejected")) for r in published], RUN_SCHEMA)
