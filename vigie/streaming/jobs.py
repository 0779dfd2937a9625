"""Streaming versions of the incremental jobs."""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.functions import pad_facility_id, parse_iso_date, valid_facility_length, year_prefix
from vigie.operators.merge import is_merged, merge_latest, read_current
from vigie.schemas import LOAD_DATE
from vigie.sources.landing import ledger_order, local_time, match_feeds


def read_landing_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing under ``path`` as a stream, oldest first.

    Subfolders named ``date_ingestion=...`` fill that column. With
    ``files_per_batch``, each micro-batch takes at most that many new files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# State partitions of the distinct counts. Every micro-batch commits each of
# them, however few rows it changed, so more than the cluster's cores can share
# only cost time. The first start fixes the number for good.
STATE_PARTITIONS = 24


@contextlib.contextmanager
def _state_settings(spark: SparkSession, partitions: int | None):
    """Settings a stateful query fixes in its checkpoint at first start.

    The state lives in RocksDB on each executor's local disk, with changes
    checkpointed to the query's checkpoint folder, so state larger than memory
    (every complaint number ever seen, for the running distinct counts) does
    not pressure the JVM heap. A commit stores the changes of its micro-batch,
    not the files that hold them. ``partitions`` sets the number of state
    partitions; None leaves the session's number of shuffle partitions.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def upsert_sink(result_path: str, keys: list[str]):
    """foreachBatch sink that upserts a streaming aggregate's updated groups.

    Each micro-batch in update mode carries the new values of the groups it
    changed; they replace the stored rows of those groups. Replaying a batch
    after a failure writes the same rows again, so the sink is idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("__key", F.struct(*keys)).withColumn("__batch", F.lit(batch_id).cast("long"))
        merge_latest(rows, result_path, "__key", "__batch")

    return write


def snapshot_sink(result_path: str):
    """foreachBatch sink that rewrites the whole result of a complete-mode aggregate.

    Complete mode emits every group after each micro-batch, so the result
    table is simply replaced; a replayed batch writes the same rows again.
    Suited to results bounded by the number of groups (facilities and years,
    weeks and families, feeds), not by the data.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return write


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The result table written by :func:`snapshot_sink` or :func:`upsert_sink`."""
    df = read_current(spark, result_path) if is_merged(spark, result_path) else spark.read.parquet(result_path)
    return df.drop("__key", "__batch")


def _aggregate_sink(aggregate: DataFrame, keys: list[str], result_path: str, output: str):
    """Start-ready writer of a streaming aggregate in ``complete`` or ``update`` mode."""
    if output == "complete":
        return aggregate.writeStream.outputMode("complete").foreachBatch(snapshot_sink(result_path))
    return aggregate.writeStream.outputMode("update").foreachBatch(upsert_sink(result_path, keys))


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- running distinct complaints per facility and year ---------------------


def facility_counts(complaints: DataFrame) -> DataFrame:
    """Running distinct complaints per padded facility id and reception year.

    The first (facility, year, number) seen is kept in the deduplication state
    and counted once; no watermark, so late rows of any age still count.
    """
    rows = complaints.where(valid_facility_length("n_finess_rpps")).select(
        pad_facility_id("n_finess_rpps").alias("facility_id"),
        year_prefix("date_de_reception_a_l_ars").alias("year"),
        F.col("numero_de_la_reclamation").alias("number"),
    ).where(F.col("year").isNotNull() & F.col("number").isNotNull())
    return rows.dropDuplicates(["facility_id", "year", "number"]).groupBy("facility_id", "year").agg(
        F.count(F.lit(1)).alias("complaints")
    )


def run_facility_counts(
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
    state_partitions: int | None = STATE_PARTITIONS,
    output: str = "complete",
) -> None:
    """Run :func:`facility_counts`; ``output="update"`` upserts only changed groups."""
    with _state_settings(stream.sparkSession, state_partitions):
        _run(_aggregate_sink(facility_counts(stream), ["facility_id", "year"], result_path, output), checkpoint)


# --- weekly incident windows ------------------------------------------------


def incident_weekly(incidents: DataFrame) -> DataFrame:
    """Distinct incident reports per Monday-to-Sunday week of reception and family.

    Event time is the reception date. Epoch weeks start on Thursdays, so the
    7-day windows are shifted by four days to start on Mondays. No watermark:
    a report received long ago still lands in its week.
    """
    received = parse_iso_date("date_reception")
    rows = incidents.select(
        received.cast("timestamp_ntz").alias("event_time"), "famille_principale", "numero_sivss"
    ).where(F.col("event_time").isNotNull() & F.col("numero_sivss").isNotNull())
    windowed = rows.select(
        F.window("event_time", "7 days", startTime="4 days").start.cast("date").alias("week_start"),
        "famille_principale",
        "numero_sivss",
    )
    return windowed.dropDuplicates(["week_start", "famille_principale", "numero_sivss"]).groupBy(
        "week_start", "famille_principale"
    ).agg(F.count(F.lit(1)).alias("reports"))


def run_incident_weekly(
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
    state_partitions: int | None = STATE_PARTITIONS,
    output: str = "complete",
) -> None:
    """Run :func:`incident_weekly`; ``output="update"`` upserts only changed groups."""
    keys = ["week_start", "famille_principale"]
    with _state_settings(stream.sparkSession, state_partitions):
        _run(_aggregate_sink(incident_weekly(stream), keys, result_path, output), checkpoint)


# --- current state of each incident report ------------------------------------

CURRENT_INCIDENT_COLUMNS = ["numero_sivss", "etat", "date_reception", "date_cloture", LOAD_DATE]


def run_current_incidents(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Upsert every micro-batch into the current-state table of incident reports.

    Per report number, rows of the latest load replace earlier ones. The merge
    keeps the greatest load date, so a replayed batch changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table_path, "numero_sivss", LOAD_DATE)

    # A batch always reads every column of its stream, so the columns are chosen before.
    _run(stream.select(*CURRENT_INCIDENT_COLUMNS).writeStream.foreachBatch(write), checkpoint)


# --- latest ledger date per file type ------------------------------------------


def ledger_latest(ledger: DataFrame) -> DataFrame:
    """Per file type, the most recently ingested row (NULL last) and the file count."""
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(ledger_order())], "extracted_date", "ingestion_timestamp"))
    return ledger.groupBy("file_type").agg(best.alias("best"), F.count(F.lit(1)).alias("files")).select(
        "file_type", "best.extracted_date", "best.ingestion_timestamp", "files"
    )


def run_ledger_latest(
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
    state_partitions: int | None = 1,
    output: str = "complete",
) -> None:
    """Run :func:`ledger_latest`; its state, one row per file type, fits one partition."""
    with _state_settings(stream.sparkSession, state_partitions):
        _run(_aggregate_sink(ledger_latest(stream), ["file_type"], result_path, output), checkpoint)


# --- landing folder watch ----------------------------------------------------------


def landing_pickup(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed target: matching files seen so far and the newest one.

    The stream of landed files is joined to the static, broadcast feed list.
    """
    matched = match_feeds(listing, feeds)
    best = F.max(F.struct("modified_at", "file_name"))
    return matched.groupBy("target").agg(F.count(F.lit(1)).alias("files_seen"), best.alias("best")).select(
        "target", "files_seen", F.col("best.file_name").alias("newest_file")
    )


def run_landing_pickup(
    stream: DataFrame,
    feeds: DataFrame,
    result_path: str,
    checkpoint: str,
    state_partitions: int | None = 1,
    output: str = "complete",
) -> None:
    """Run :func:`landing_pickup`; its state, one row per feed target, fits one partition."""
    with _state_settings(stream.sparkSession, state_partitions):
        _run(_aggregate_sink(landing_pickup(stream, feeds), ["target"], result_path, output), checkpoint)


# --- exactly-once ingestion into history ---------------------------------------------


def run_incremental_ingest(
    stream: DataFrame, history_path: str, ledger_path: str, checkpoint: str, file_type: str
) -> None:
    """Append newly landed rows to a history table partitioned by load date, once.

    The history is a file sink: its commit log makes each micro-batch visible
    exactly once, even when a batch is retried. A second query over the same
    files keeps one ledger row per load date, however many files and
    micro-batches the load comes in: a later part of a load, or a retried
    batch, replaces the row of its load date, whose time is then the last one.
    """
    _run(
        stream.writeStream.format("parquet").partitionBy(LOAD_DATE).option("path", history_path),
        f"{checkpoint}/history",
    )

    def ledger_rows(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(LOAD_DATE).distinct().coalesce(1).select(
            F.lit(file_type).alias("file_type"),
            F.col(LOAD_DATE).alias("extracted_date"),
            local_time(dt.datetime.now()).alias("ingestion_timestamp"),
        )
        replacing = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        replacing.partitionBy("extracted_date").parquet(ledger_path)

    _run(stream.writeStream.foreachBatch(ledger_rows), f"{checkpoint}/ledger")
