"""The export step of the daily publication, over a few made-up rows."""

from __future__ import annotations

import datetime as dt

from vigie.plans import publish
from vigie.schemas import HISTORY_SCHEMAS, LEDGER_SCHEMA


def test_exports_are_written_from_the_staged_columns_without_a_shuffle(spark, tmp_path, monkeypatch):
    values = {"numero_sivss": "i1", "date_reception": "2024-01-02", "date_ingestion": dt.date(2025, 7, 7)}
    schema = HISTORY_SCHEMAS["incident_history"]
    histories = {t: spark.createDataFrame([], s) for t, s in HISTORY_SCHEMAS.items()}
    histories["incident_history"] = spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema)
    exported = []

    def write_csv(df, folder, **options):
        exported.append((df, options))
        return written(df, folder, **options)

    written = publish.write_csv
    monkeypatch.setattr(publish, "write_csv", write_csv)
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    rows = publish.publish_reports(spark, histories, ledger, str(tmp_path / "out"), str(tmp_path / "work"), dt.date(2025, 7, 8)).collect()
    assert {r.file_name for r in rows} == {f.name for f in (tmp_path / "out").glob("*.csv")}
    assert len(exported) == 3
    for df, options in exported:
        assert not options and "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        assert df.rdd.getNumPartitions() == 1
