"""The daily publication: guard the load, build the three exported reports,
check their contracts, and export them as dated CSV files."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.operators.quality import contract_checks, require_passed
from vigie.plans.complaints import complaints_report
from vigie.plans.incidents import incidents_report
from vigie.plans.inspections import inspections_report
from vigie.schemas import REPORT_CONTRACTS, REPORT_FORMAT_CHECKS
from vigie.sources.csv import write_csv
from vigie.sources.landing import dated_export

LOADED_TABLES = ["complaint_history", "incident_history", "mission_history", "decision_history"]


class EmptyLoad(Exception):
    """Raised when every loaded table is empty."""


def build_reports(histories: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    """The three exported reports, built from the current rows of the histories."""
    return {
        "complaints_report": complaints_report(histories["complaint_history"]),
        "inspections_report": inspections_report(histories["mission_history"], histories["decision_history"]),
        "incidents_report": incidents_report(histories["incident_history"], as_of),
    }


def report_contract_checks(reports: dict[str, DataFrame]) -> DataFrame:
    """All column tests of the exported reports: exists and type for every
    contract column, date and boolean formats where declared."""
    out = None
    for name, contract in REPORT_CONTRACTS.items():
        formats = [(c, k) for r, c, k in REPORT_FORMAT_CHECKS if r == name]
        checks = contract_checks(reports[name], name, contract, formats)
        out = checks if out is None else out.unionByName(checks)
    return out


def relation_counts(relations: dict[str, DataFrame], label: str = "relation") -> DataFrame:
    """Exact row count of each relation, one row each, computed in one job."""
    out = None
    for name, df in relations.items():
        counted = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


LOAD_SCHEMA = T.StructType([
    T.StructField("table", T.StringType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("passed", T.BooleanType(), True),
])


def check_load(spark: SparkSession, loaded: dict[str, DataFrame]) -> DataFrame:
    """Rows per loaded table and in all, failing with :class:`EmptyLoad` when all are empty.

    Only one count per table reaches the driver.
    """
    counts = {r["table"]: r["rows"] for r in relation_counts(loaded, "table").collect()}
    total = sum(counts.values())
    rows = [(t, counts[t], counts[t] > 0) for t in loaded] + [("all", total, total > 0)]
    if total == 0:
        raise EmptyLoad("every loaded table is empty: " + ", ".join(loaded))
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def _rename_single_part(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one CSV part file of ``folder`` to the file ``target``, replacing an earlier export."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    dest = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(dest.getParent())
    modes = jvm.org.apache.hadoop.fs.Options.Rename
    replacing = spark.sparkContext._gateway.new_array(modes, 1)
    replacing[0] = modes.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(dest.toUri(), conf).rename(fs.makeQualified(parts[0]), fs.makeQualified(dest), replacing)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("report", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("row_count", T.LongType(), True),
])


def publish_reports(
    spark: SparkSession,
    histories: dict[str, DataFrame],
    ledger: DataFrame,
    out_path: str,
    work_path: str,
    today: dt.date | None = None,
    warn_only: bool = False,
) -> DataFrame:
    """Run the daily publication and return its manifest (report, file_name, row_count).

    1. Refuse an empty load.
    2. Build each report once and stage it as Parquet on shared storage, so
       the checks and the export read the staged rows instead of recomputing
       the reports.
    3. Run all contract checks and stop before exporting if any fails
       (``warn_only`` reports without stopping).
    4. Write each report as one semicolon CSV named by :func:`dated_export`.
    """
    today = today or dt.date.today()
    check_load(spark, {t: histories[t] for t in LOADED_TABLES})

    def stage(name: str, report: DataFrame) -> tuple[DataFrame, int]:
        # Parquet column names cannot hold every character of the display
        # names, so the report is staged under positional names. Its row
        # count is observed while it is written.
        path = f"{work_path}/staged/{name}"
        positional = report.toDF(*[f"c{i}" for i in range(len(report.columns))])
        observed = Observation(f"rows_{name}")
        positional.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return spark.read.schema(positional.schema).parquet(path).toDF(*report.columns), observed.get["rows"]

    # The three reports are independent: their jobs are submitted together so
    # the cluster works on all of them at once.
    reports = build_reports(histories)
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        done = dict(zip(reports, pool.map(lambda item: stage(*item), reports.items())))
    staged = {name: df for name, (df, _) in done.items()}
    counts = {name: n for name, (_, n) in done.items()}

    require_passed(report_contract_checks(staged), warn_only=warn_only)

    names = {r["report"]: r["file_name"] for r in dated_export(ledger, today).collect()}

    def export(name: str) -> tuple[str, str, int]:
        folder = f"{work_path}/export/{name}"
        # The task that writes the file reads the compact staged columns, not shuffled rows.
        write_csv(staged[name].coalesce(1), folder)
        _rename_single_part(spark, folder, f"{out_path.rstrip('/')}/{names[name]}")
        return name, names[name], counts[name]

    with ThreadPoolExecutor(max_workers=len(staged)) as pool:
        rows = list(pool.map(export, staged))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
