"""Delivered CSV files: matching by header, rejection, and the daily run over them."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_same_rows
from vigie import jobs
from vigie.plans.daily_run import FILE_SCHEMA, LoadStore
from vigie.schemas import HISTORY_SCHEMAS
from vigie.sources.deliveries import UnreadableFeed, read_csv_feed, read_records
from vigie.sources.headers import header_to_name, name_of
from vigie.sources.landing import file_date_ledger, record_files

COLUMNS = [("nom", "string"), ("date_de_reception", "string"), ("nombre", "int"), ("part", "float")]


def test_columns_are_matched_by_header():
    text = '\ufeffPart;"NOMBRE";Id MC;"Date de réception";nom\r\n0.5;7;x;"";"a;""b""\r\n\\c"\r\n\r\n;;;;\r\n'
    assert read_records(text, COLUMNS) == ([['a;"b"\r\n\\c', "", "7", "0.5"], [None, None, None, None]], None)
    assert read_records("nom;date_de_reception;nombre;part\n", COLUMNS) == ([], None)


@pytest.mark.parametrize(
    "text, reason",
    [
        (None, "no header"),
        ("nom;nombre;part\na;1;2\n", "missing columns: date_de_reception"),
        ("nom;Nom;date de reception;nombre;part\n", "columns given twice: nom"),
        ("nom;date_de_reception;nombre;part\na;b;1;2\na;b;1;2;3\n", "record 2 has 5 fields, not 4"),
        ("nom;date_de_reception;nombre;part\na;b;1;2\na;b;1;\n;;1O;\n", "record 3 has no readable int in nombre: 1O"),
        ("nom;date_de_reception;nombre;part\na;b;3000000000;2\n", "record 1 has no readable int in nombre: 3000000000"),
        ("nom;date_de_reception;nombre;part\na;b;1;2,5\n", "record 1 has no readable float in part: 2,5"),
        ('nom;date_de_reception;nombre;part\n"a;b;1;2\n', "no well-formed CSV: unexpected end of data"),
    ],
)
def test_faulty_files_are_rejected(text, reason):
    assert read_records(text, COLUMNS) == ([], reason)


def test_headers_have_one_name_in_and_out_of_spark(spark):
    headers = ["N° FINESS/RPPS", "Numéro  de l’œuvre", "_A_", "ÉTAT d'Été", "x" * 80, "", "Straße n°5"]
    rows = spark.createDataFrame([(h,) for h in headers], "h string")
    assert [r[0] for r in rows.select(header_to_name(rows.h)).collect()] == [name_of(h) for h in headers]


def test_csv_feeds_are_read_whole_or_not_at_all(spark, tmp_path):
    schema = "nom string, nombre int, jour date"
    schema = spark.createDataFrame([], schema).schema
    (tmp_path / "a.csv").write_text("jour;nombre;nom\n2025-01-31;1;x\n")
    (tmp_path / "b.csv").write_text('nom;jour;nombre\n"";;2\n')
    assert_same_rows(read_csv_feed(spark, str(tmp_path), schema).collect(), [("x", 1, dt.date(2025, 1, 31)), ("", 2, None)])
    (tmp_path / "c.csv").write_text("nom;jour;nombre\nx;2025-02-30;2\n")
    with pytest.raises(UnreadableFeed, match="c.csv: record 1 has no readable date in jour"):
        read_csv_feed(spark, str(tmp_path), schema)


def test_daily_run_over_files_is_repeatable(spark, sf0001, tmp_path):
    places = {"store_path": str(tmp_path / "store"), "out_path": str(tmp_path / "out")}
    run = lambda: jobs.daily_file_run(spark, sf0001, dt.date(2026, 1, 13), **places).collect()
    store = LoadStore(spark, places["store_path"])
    tables = {**HISTORY_SCHEMAS, "files": FILE_SCHEMA, "ledger": spark.read.parquet(f"{sf0001}/file_ledger.parquet").schema}
    first = run()
    sizes = {name: store.read(name, schema).count() for name, schema in tables.items()}
    assert run() == first and {name: store.read(name, schema).count() for name, schema in tables.items()} == sizes
    files = store.read("files", FILE_SCHEMA).collect()
    accepted = [f for f in files if f.reason is None]
    assert sizes["ledger"] == len(accepted) < len(files) == spark.read.parquet(f"{sf0001}/feed_files.parquet").count()
    assert sum(r.loaded_files for r in first) == len(accepted) and sum(r.rejected_files for r in first) == len(files) - len(accepted)
    exports = {p.name for p in (tmp_path / "out").glob("*.csv")}
    assert exports == {r.file_name for r in first} and len(first) == 3


def test_recorded_files_stay_in_the_ledger(spark, tmp_path):
    listing = "directory string, file_name string, modified_at timestamp, size_bytes bigint"
    path, one, two = str(tmp_path / "ledger"), dt.datetime(2026, 1, 5, 6), dt.datetime(2026, 1, 6, 6)
    for name, at in (("sirec_20260104_1.csv", one), ("SIVSS_SCN_20260105_1.csv.gpg", two), ("SIVSS_SCN_20260105_1.csv.gpg", two)):
        rows = file_date_ledger(spark.createDataFrame([("/d", name, one, 1)], listing), at)
        assert_same_rows(record_files(rows, path, at).select("file_name").collect(), [(name,)])
    ledger = spark.read.parquet(path).select("file_type", "extracted_date", "ingestion_timestamp").collect()
    assert_same_rows(ledger, [("sirec", dt.date(2026, 1, 4), one), ("sivss", dt.date(2026, 1, 5), two)])
