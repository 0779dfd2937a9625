"""Exports, history loads, merges, ledgers, landing folders and headers."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from vigie.operators.merge import merge_latest, read_current
from vigie.schemas import LEDGER_SCHEMA
from vigie.sources.csv import read_csv_text, write_csv
from vigie.sources.headers import HeaderCollision, normalize_headers
from vigie.sources.history import history_summary, load_feed_batch
from vigie.sources.landing import (
    MissingFeed,
    daily_feed_pickup,
    dated_export,
    feed_table,
    file_date_ledger,
    ledger_latest_dates,
)


def fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def test_csv_round_trip_keeps_null_empty_quotes_and_lines(spark, tmp_path):
    # Made-up values covering the awkward cases of the export dialect.
    rows = [(None, "a"), ("", "b"), (" x ", "c"), ('q"u;o\nte', "d"), ("é ü ñ", None), ("a;b", "")]
    df = spark.createDataFrame(rows, "s string, t string")
    path = fresh(tmp_path, "csv")
    write_csv(df, path)
    assert_same_rows(read_csv_text(spark, path, ["s", "t"]).collect(), rows)


def test_csv_single_file(spark, tmp_path):
    import os

    df = spark.range(100).selectExpr("CAST(id AS STRING) AS s").repartition(7)
    path = fresh(tmp_path, "one")
    write_csv(df, path, single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert read_csv_text(spark, path, ["s"]).count() == 100


def test_reloading_a_day_replaces_it(spark, tmp_path):
    history, ledger = fresh(tmp_path, "h"), fresh(tmp_path, "l")
    day1, day2 = dt.date(2025, 7, 7), dt.date(2025, 7, 14)
    b1 = spark.createDataFrame([("s1",), ("s2",)], "numero_sivss string")
    b2 = spark.createDataFrame([("s1",), (None,), ("s3",)], "numero_sivss string")
    at = dt.datetime(2025, 7, 15, 6)
    load_feed_batch(spark, b1, history, ledger, "sivss", day1, at)
    load_feed_batch(spark, b2, history, ledger, "sivss", day2, at)
    load_feed_batch(spark, b2, history, ledger, "sivss", day2, at)
    got = history_summary(spark.read.parquet(history), "numero_sivss").collect()
    assert_same_rows(got, [(day1, 2, 2), (day2, 3, 2)])
    assert spark.read.parquet(ledger).count() == 3


def test_merge_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    table = fresh(tmp_path, "cur")
    schema = "k string, v string, d date"
    d1, d2 = dt.date(2025, 7, 7), dt.date(2025, 7, 14)
    first = spark.createDataFrame([("a", "x", d1), ("b", "y", d1), ("b", "y", d1), (None, "z", d1)], schema)
    second = spark.createDataFrame([("b", "y2", d2), ("b", "y3", d2), ("c", "w", d2)], schema)
    merge_latest(first, table, "k", "d", buckets=4, seen_as="seen")
    merge_latest(second, table, "k", "d", buckets=4, seen_as="seen")
    merge_latest(second, table, "k", "d", buckets=4, seen_as="seen")
    expected = [("a", "x", d1, (d1,)), ("b", "y2", d2, (d1, d2)), ("b", "y3", d2, (d1, d2)), ("c", "w", d2, (d2,))]
    assert_same_rows(read_current(spark, table).select("k", "v", "d", "seen").collect(), expected)


def test_a_merge_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    table, schema = fresh(tmp_path, "cur"), "k string, v int"
    merge_latest(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, "k", "v", buckets=2)
    newer = spark.createDataFrame([("a", 2), ("b", 2), ("c", 2)], schema)

    def lost(*args, **kwargs):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(type(newer.write), "json", lost)
        merge_latest(newer, table, "k", "v", buckets=2)
    before = read_current(spark, table)
    assert_same_rows(before.collect(), [("a", 1), ("b", 1)])
    merge_latest(newer, table, "k", "v", buckets=2)
    assert_same_rows(before.collect(), [("a", 1), ("b", 1)])
    assert_same_rows(read_current(spark, table).collect(), [("a", 2), ("b", 2), ("c", 2)])


def test_merge_moves_rows_once_and_writes_one_file_per_bucket(spark, tmp_path):
    table = str(tmp_path / "current")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merge_latest(spark.range(400).selectExpr("id % 200 as k", "id as v"), table, "k", "v", buckets=4)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    current = read_current(spark, table)
    assert_same_rows(current.select("k", "v").collect(), [(k, k + 200) for k in range(200)])
    assert len(current.inputFiles()) == 4


def test_ledger_latest_prefers_newest_ingestion(spark):
    rows = [
        ("sirec", dt.date(2025, 12, 1), dt.datetime(2025, 12, 2, 6)),
        ("sirec", dt.date(2025, 11, 1), dt.datetime(2025, 12, 3, 6)),
        ("sirec", dt.date(2025, 12, 9), None),
        ("sivss", None, dt.datetime(2025, 12, 3, 6)),
        ("sivss", dt.date(2025, 10, 1), dt.datetime(2025, 12, 3, 6)),
    ]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = ledger_latest_dates(ledger).collect()
    assert_same_rows(
        got,
        [
            ("sirec", dt.date(2025, 11, 1), dt.datetime(2025, 12, 3, 6), 3),
            ("sivss", dt.date(2025, 10, 1), dt.datetime(2025, 12, 3, 6), 2),
        ],
    )


def test_dated_export_falls_back_to_today(spark):
    rows = [("sivss", dt.date(2025, 10, 7), dt.datetime(2025, 10, 8, 6)), ("sirec", None, dt.datetime(2025, 10, 8, 6))]
    names = {r["report"]: r["file_name"] for r in dated_export(spark.createDataFrame(rows, LEDGER_SCHEMA), dt.date(2026, 1, 2)).collect()}
    assert names == {
        "incidents_report": "sivss_20251007.csv",
        "complaints_report": "sirec_20260102.csv",
        "inspections_report": "siicea_20260102.csv",
    }


LISTING = "directory string, file_name string, modified_at timestamp, size_bytes bigint"


def test_feed_pickup_and_missing_feed(spark, tmp_path):
    t = dt.datetime(2025, 10, 1)
    rows = [
        ("/depot/SIREC", "sirec_20251001_1.csv", t, 1),
        ("/depot/SIREC", "sirec_20251002_2.csv", t + dt.timedelta(days=1), 1),
        ("/depot/SIREC", "sirec_20251003_3.csv.tmp", t + dt.timedelta(days=2), 1),
        ("/depot/SIREC", "SIREC_20251004_4.csv", t + dt.timedelta(days=3), 1),
    ]
    listing = spark.createDataFrame(rows, LISTING)
    feeds = feed_table(spark, [("/depot/SIREC", "sirec_", ".csv", "sa_sirec")])
    got = daily_feed_pickup(listing, feeds, fresh(tmp_path, "manifest")).collect()
    assert [(r["target"], r["file_name"]) for r in got] == [("sa_sirec", "sirec_20251002_2.csv")]
    with pytest.raises(MissingFeed):
        daily_feed_pickup(listing, feed_table(spark))


def test_file_date_ledger(spark):
    t = dt.datetime(2025, 10, 1)
    rows = [
        ("/d", "SIVSS_SCN_20251007_1.csv.gpg", t, 1),
        ("/d", "sirec_20251399_2.csv", t, 1),
        ("/d", "sirec_20251001_3.csv.part", t, 1),
        ("/d", "export_20251001_4.csv", t, 1),
        ("/d", "sirec_nodate.csv", t, 1),
    ]
    at = dt.datetime(2025, 10, 8, 6, 30)
    got = file_date_ledger(spark.createDataFrame(rows, LISTING), at).collect()
    assert_same_rows(
        got,
        [
            ("SIVSS_SCN_20251007_1.csv.gpg", "sivss", dt.date(2025, 10, 7), at),
            ("sirec_20251399_2.csv", "sirec", None, at),
            ("sirec_nodate.csv", "sirec", None, at),
        ],
    )


def test_normalize_headers(spark):
    headers = ["N° FINESS/RPPS", "Date réelle Visite", "  Thème  IGAS  ", "Œuvre", "x" * 80]
    got = {r["header"]: r["name"] for r in normalize_headers(spark.createDataFrame([(h,) for h in headers], "header string")).collect()}
    assert got == {
        "N° FINESS/RPPS": "n_finess_rpps",
        "Date réelle Visite": "date_reelle_visite",
        "  Thème  IGAS  ": "theme_igas",
        "Œuvre": "oeuvre",
        "x" * 80: "x" * 63,
    }
    with pytest.raises(HeaderCollision):
        normalize_headers(spark.createDataFrame([("Thème",), ("theme",)], "header string"))
    with pytest.raises(HeaderCollision):
        normalize_headers(spark.createDataFrame([("Thème",), ("Thème",)], "header string"))


def test_copy_source_falls_back_to_csv_and_fails_without_either(spark, tmp_path):
    from vigie.sources.copy import MissingSource, resolve_source

    schema = "numero_sivss string, etat string"
    from pyspark.sql.types import StructType

    declared = StructType.fromDDL(schema)
    csv_dir = fresh(tmp_path, "feed")
    write_csv(spark.createDataFrame([("s1", "Nouveau"), ("s2", "")], schema), csv_dir)
    got = resolve_source(spark, fresh(tmp_path, "absent"), csv_dir, declared)
    assert_same_rows(got.collect(), [("s1", "Nouveau"), ("s2", "")])
    with pytest.raises(MissingSource):
        resolve_source(spark, fresh(tmp_path, "absent"), fresh(tmp_path, "absent-too"), declared)


def test_quarantine_splits_rows_and_keeps_clean_rows_unchanged(spark, sf001):
    from vigie.plans.complaint_analyses import split_quarantine
    from vigie.sources.tables import read_table

    history = read_table(spark, sf001, "complaint_history")
    clean, quarantined = split_quarantine(history)
    assert clean.columns == history.columns
    assert clean.count() + quarantined.count() == history.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0
