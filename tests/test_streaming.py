"""Streaming jobs over a few small made-up loads written as files: the final
result equals the batch answer, in complete and update output, and a restart
from the checkpoint adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from vigie.operators.merge import read_current
from vigie.schemas import COMPLAINT_HISTORY, INCIDENT_HISTORY, LEDGER_SCHEMA
from vigie.sources.landing import feed_table
from vigie.streaming import jobs as S


def load(spark, rows, day):
    names = [f.name for f in COMPLAINT_HISTORY.fields]
    data = []
    for num, fac, received in rows:
        values = dict.fromkeys(names)
        values.update(numero_de_la_reclamation=num, n_finess_rpps=fac, date_de_reception_a_l_ars=received, date_ingestion=day)
        data.append(tuple(values[n] for n in names))
    return spark.createDataFrame(data, COMPLAINT_HISTORY)


@pytest.mark.parametrize("output", ["complete", "update"])
def test_facility_counts_stream(spark, tmp_path, output):
    base = tmp_path / uuid.uuid4().hex
    landing, work = str(base / "landing"), str(base)
    d1, d2 = dt.date(2025, 7, 7), dt.date(2025, 7, 14)
    # Made-up complaints: a repeated number, an 8-character id, a practitioner id.
    first = load(spark, [("c1", "12345678", "2024-01-02"), ("c2", "012345678", "2024-03-04"), ("c3", "10000000001", "2024-01-01")], d1)
    second = load(spark, [("c1", "12345678", "2024-01-02"), ("c4", "750000001", "2023-05-06"), (None, "750000001", "2023-05-06")], d2)

    def run():
        stream = S.read_landing_stream(spark, landing, COMPLAINT_HISTORY, files_per_batch=1)
        S.run_facility_counts(stream, f"{work}/result", f"{work}/checkpoint", 2, output)

    first.coalesce(1).write.mode("append").parquet(landing)
    run()
    second.coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    got = S.read_result(spark, f"{work}/result").select("facility_id", "year", "complaints").collect()
    assert_same_rows(got, [("012345678", 2024, 2), ("750000001", 2023, 1)])


def test_incremental_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    base = tmp_path / uuid.uuid4().hex
    landing = str(base / "landing")
    d1, d2 = dt.date(2025, 7, 7), dt.date(2025, 7, 14)
    # Made-up complaints, including an exact copy within one load.
    first = load(spark, [("c1", "750000001", "2024-01-02"), ("c1", "750000001", "2024-01-02")], d1)
    late = load(spark, [("c3", "750000001", None)], d1)
    second = load(spark, [("c2", "750000002", "2024-03-04")], d2)

    def run():
        stream = S.read_landing_stream(spark, landing, COMPLAINT_HISTORY, files_per_batch=1)
        S.run_incremental_ingest(stream, str(base / "history"), str(base / "ledger"), str(base / "checkpoint"), "sirec")

    # The first load comes in three files, the last of them after a restart.
    first.repartition(2, "date_ingestion", F.monotonically_increasing_id()).write.mode("append").parquet(landing)
    run()
    late.coalesce(1).write.mode("append").parquet(landing)
    second.coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    history = spark.read.parquet(str(base / "history"))
    got = history.groupBy("date_ingestion").count().collect()
    assert_same_rows(got, [(d1, 3), (d2, 1)])
    ledger = spark.read.parquet(str(base / "ledger")).select("file_type", "extracted_date").collect()
    assert_same_rows(ledger, [("sirec", d1), ("sirec", d2)])


@pytest.fixture
def many_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def committed_partitions(checkpoint) -> int:
    """State partitions that every micro-batch of a query commits."""
    return sum(name.isdigit() for name in os.listdir(checkpoint / "state" / "0"))


def test_ledger_stream_keeps_its_few_rows_in_one_state_partition(spark, tmp_path, many_shuffle_partitions):
    day = dt.date(2025, 7, 7)
    rows = [("sirec", day, dt.datetime(2025, 7, 8)), ("sirec", None, None), ("sivss", day, None)]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.parquet(str(tmp_path / "landing"))
    stream = S.read_landing_stream(spark, str(tmp_path / "landing"), LEDGER_SCHEMA)
    S.run_ledger_latest(stream, str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    got = S.read_result(spark, str(tmp_path / "result")).collect()
    assert_same_rows(got, [("sirec", day, dt.datetime(2025, 7, 8), 2), ("sivss", day, None, 1)])
    assert committed_partitions(tmp_path / "checkpoint") == 1


def test_landing_stream_keeps_its_few_rows_in_one_state_partition(spark, tmp_path, many_shuffle_partitions):
    feeds = feed_table(spark, [("/in", "plainte", ".csv", "complaints")])
    rows = [("/in", "plainte_1.csv", dt.datetime(2025, 7, 8)), ("/in", "plainte_2.csv", dt.datetime(2025, 7, 7)), ("/in", "other.csv", dt.datetime(2025, 7, 9))]
    listing = spark.createDataFrame(rows, "directory string, file_name string, modified_at timestamp")
    listing.write.parquet(str(tmp_path / "landing"))
    stream = S.read_landing_stream(spark, str(tmp_path / "landing"), listing.schema)
    S.run_landing_pickup(stream, feeds, str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    assert_same_rows(S.read_result(spark, str(tmp_path / "result")).collect(), [("complaints", 2, "plainte_1.csv")])
    assert committed_partitions(tmp_path / "checkpoint") == 1


def test_facility_counts_commit_a_fixed_number_of_state_partitions(spark, tmp_path, many_shuffle_partitions):
    rows = load(spark, [("c1", "750000001", "2024-01-02"), ("c2", "750000001", "2024-01-03")], dt.date(2025, 7, 7))
    rows.write.parquet(str(tmp_path / "landing"))
    stream = S.read_landing_stream(spark, str(tmp_path / "landing"), COMPLAINT_HISTORY)
    S.run_facility_counts(stream, str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    assert_same_rows(S.read_result(spark, str(tmp_path / "result")).collect(), [("750000001", 2024, 2)])
    assert committed_partitions(tmp_path / "checkpoint") == 24


def incidents(spark, rows):
    """Made-up incident reports: number, family, reception, load date."""
    names = ["numero_sivss", "famille_principale", "date_reception", "date_ingestion"]
    data = [tuple(dict(zip(names, row)).get(f.name) for f in INCIDENT_HISTORY) for row in rows]
    return spark.createDataFrame(data, INCIDENT_HISTORY)


def test_incident_weeks_commit_a_fixed_number_of_state_partitions(spark, tmp_path, many_shuffle_partitions):
    day = dt.date(2025, 7, 7)
    incidents(spark, [("i1", "a", "2025-07-06", day), ("i2", "a", "2025-07-07", day)]).write.parquet(str(tmp_path / "landing"))
    stream = S.read_landing_stream(spark, str(tmp_path / "landing"), INCIDENT_HISTORY)
    S.run_incident_weekly(stream, str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    got = S.read_result(spark, str(tmp_path / "result")).collect()
    assert_same_rows(got, [(dt.date(2025, 6, 30), "a", 1), (day, "a", 1)])
    assert committed_partitions(tmp_path / "checkpoint") == 24


def test_current_incidents_write_one_file_per_bucket(spark, tmp_path):
    d1, d2 = dt.date(2025, 7, 7), dt.date(2025, 7, 14)
    rows = [(f"i{i}", "a", "2025-07-06", day) for i in range(200) for day in (d1, d2)]
    incidents(spark, rows).write.parquet(str(tmp_path / "landing"))
    stream = S.read_landing_stream(spark, str(tmp_path / "landing"), INCIDENT_HISTORY)
    S.run_current_incidents(stream, str(tmp_path / "current"), str(tmp_path / "checkpoint"))
    current = read_current(spark, str(tmp_path / "current"))
    assert_same_rows(current.select("numero_sivss", "date_ingestion").collect(), [(f"i{i}", d2) for i in range(200)])
    assert len(current.inputFiles()) == 16


def test_current_incidents_read_only_the_columns_they_keep(spark, tmp_path):
    day = dt.date(2025, 7, 7)
    rows = incidents(spark, [("i1", "1", "2025-07-06", day), ("i2", "2", "2025-07-06", day)])
    # Made-up files whose family is a number: reading that column as text fails.
    rows.withColumn("famille_principale", F.col("famille_principale").cast("int")).write.parquet(str(tmp_path / "landing"))
    stream = S.read_landing_stream(spark, str(tmp_path / "landing"), INCIDENT_HISTORY)
    S.run_current_incidents(stream, str(tmp_path / "current"), str(tmp_path / "checkpoint"))
    current = read_current(spark, str(tmp_path / "current")).select(*S.CURRENT_INCIDENT_COLUMNS)
    assert_same_rows(current.collect(), [(n, None, "2025-07-06", None, day) for n in ("i1", "i2")])
