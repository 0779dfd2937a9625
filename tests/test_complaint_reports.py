"""Complaint reports on a small hand-built case, including odd rows.

The complaints below are made up for the test: ids, dates and reasons were
chosen to exercise padding, blank exit reasons, unknown statuses, empty
pieces, NULL reasons, NULL dates and practitioner ids.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from vigie.plans.complaints import complaints_audit_report, complaints_report, reconcile_reports
from vigie.schemas import COMPLAINT_COUNT_COLUMNS, COMPLAINT_HISTORY, COMPLAINTS_AUDIT_CONTRACT, COMPLAINTS_CONTRACT

LOAD = dt.date(2025, 7, 7)

# (number, facility, received, status, entry reasons, exit reasons)
GOLDEN = [
    ("c1", "12345678", "2024-01-10", "Traitement", "COVID-19 | Facturation et honoraires", ""),
    ("c2", "12345678", "2024-02-11", "Réponse", "COVID-19", "droits des usagers"),
    ("c3", "12345678", "2024-03-12", "Affectation", "COVID-19 vaccin", "  "),
    ("c4", "012345678", "2024-04-13", "Clôture", "droits des usagers et COVID-19", None),
    ("c5", "750000001", "2023-05-14", "Clôture", None, None),
    ("c6", "750000002", "2023-06-15", "Brouillon", "COVID-19", None),
    ("c7", "750000003", "2023-07-16", "Clôture", "Autre||", None),
    ("c8", "1234", "2024-01-01", "Clôture", "COVID-19", None),
    ("c9", "10000000001", "2024-01-01", "Clôture", "COVID-19", None),
    ("c10", "750000004", None, "Clôture", "COVID-19", None),
]


def complaints_frame(spark, rows, load=LOAD):
    names = [f.name for f in COMPLAINT_HISTORY.fields]
    data = []
    for num, fac, received, status, entry, exit_ in rows:
        values = dict.fromkeys(names)
        values.update(
            numero_de_la_reclamation=num,
            n_finess_rpps=fac,
            date_de_reception_a_l_ars=received,
            statut_de_la_reclamation=status,
            motifs_igas_entree=entry,
            motifs_igas_sortie=exit_,
            date_ingestion=load,
        )
        data.append(tuple(values[n] for n in names))
    return spark.createDataFrame(data, COMPLAINT_HISTORY)


def counts_by_key(df, key):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[d[key]] = {c: d[c] for c in COMPLAINT_COUNT_COLUMNS if d[c] is not None}
    return out


def test_published_report_golden_case(spark):
    report = complaints_report(complaints_frame(spark, GOLDEN))
    assert [(f.name, f.dataType) for f in report.schema.fields] == COMPLAINTS_CONTRACT
    got = counts_by_key(report, "IDENTIFIANT")
    assert got == {
        "123456782024": {
            "ENCOURS_NB_RECLA_TOTAL": 2,
            "ENCOURS_NB_RECLA_MOTIF_16": 1,
            "ENCOURS_NB_RECLA_MOTIF_17": 1,
            "ENCOURS_NB_RECLA_MOTIF_156": 2,
        },
        "0123456782024": {"CLOT_NB_RECLA_TOTAL": 1, "CLOT_NB_RECLA_MOTIF_16": 1},
        "7500000022023": {},
        "7500000032023": {"CLOT_NB_RECLA_TOTAL": 1},
        None: {"CLOT_NB_RECLA_TOTAL": 1, "CLOT_NB_RECLA_MOTIF_156": 1},
    }
    shown = {r["IDENTIFIANT"]: r["NDEG_FINESS_RPPS"] for r in report.collect()}
    assert shown["123456782024"] == "012345678" and shown["0123456782024"] == "012345678"


def test_audit_report_golden_case(spark):
    audit = complaints_audit_report(complaints_frame(spark, GOLDEN))
    assert [(f.name, f.dataType) for f in audit.schema.fields] == COMPLAINTS_AUDIT_CONTRACT
    got = counts_by_key(audit, "identifiant")
    assert got == {
        "123456782024": {
            "ENCOURS_NB_RECLA_TOTAL": 3,
            "ENCOURS_NB_RECLA_MOTIF_16": 1,
            "ENCOURS_NB_RECLA_MOTIF_17": 1,
            "ENCOURS_NB_RECLA_MOTIF_156": 1,
        },
        "0123456782024": {"CLOT_NB_RECLA_TOTAL": 1, "CLOT_NB_RECLA_MOTIF_16": 1, "CLOT_NB_RECLA_MOTIF_156": 1},
        "7500000012023": {"CLOT_NB_RECLA_TOTAL": 1},
        "7500000022023": {},
        "7500000032023": {"CLOT_NB_RECLA_TOTAL": 1},
        None: {"CLOT_NB_RECLA_TOTAL": 1},
    }


def test_only_latest_load_counts(spark):
    old = complaints_frame(spark, [("c1", "750000001", "2024-01-10", "Traitement", "COVID-19", None)], dt.date(2025, 7, 7))
    new = complaints_frame(spark, [("c1", "750000001", "2024-01-10", "Clôture", "COVID-19", None)], dt.date(2025, 7, 14))
    got = counts_by_key(complaints_report(old.unionByName(new)), "IDENTIFIANT")
    assert got == {"7500000012024": {"CLOT_NB_RECLA_TOTAL": 1, "CLOT_NB_RECLA_MOTIF_156": 1}}


def test_shared_number_shares_reasons_in_audit_only(spark):
    rows = [
        ("c1", "750000001", "2024-01-10", "Clôture", "COVID-19", None),
        ("c1", "750000002", "2024-01-10", "Clôture", "droits des usagers", None),
    ]
    history = complaints_frame(spark, rows)
    published = counts_by_key(complaints_report(history), "IDENTIFIANT")
    audit = counts_by_key(complaints_audit_report(history), "identifiant")
    assert published["7500000012024"] == {"CLOT_NB_RECLA_TOTAL": 1, "CLOT_NB_RECLA_MOTIF_156": 1}
    assert audit["7500000012024"] == {"CLOT_NB_RECLA_TOTAL": 1, "CLOT_NB_RECLA_MOTIF_16": 1, "CLOT_NB_RECLA_MOTIF_156": 1}


def test_duplicated_rows_change_nothing(spark):
    history = complaints_frame(spark, GOLDEN)
    once = complaints_report(history).collect()
    twice = complaints_report(history.unionByName(history)).collect()
    assert sorted(map(str, once)) == sorted(map(str, twice))


def test_published_total_never_exceeds_audit_total(spark, sf001):
    from vigie.sources.tables import read_table

    history = read_table(spark, sf001, "complaint_history")
    diffs = reconcile_reports(complaints_report(history), complaints_audit_report(history))
    totals = diffs.where(F.col("count_column").endswith("TOTAL") & F.col("published").isNotNull() & F.col("audit").isNotNull())
    assert totals.where(F.col("published") > F.col("audit")).count() == 0


def test_bad_year_text_raises(spark):
    history = complaints_frame(spark, [("c1", "750000001", "20x4-01-10", "Clôture", "COVID-19", None)])
    with pytest.raises(Exception):
        complaints_report(history).collect()


def test_reports_ignore_duplicated_loads(spark, sf001):
    from vigie.plans.inspections import inspections_report
    from vigie.sources.tables import read_table

    complaints = read_table(spark, sf001, "complaint_history")
    missions = read_table(spark, sf001, "mission_history")
    decisions = read_table(spark, sf001, "decision_history")
    pairs = [
        (complaints_audit_report(complaints), complaints_audit_report(complaints.unionByName(complaints))),
        (
            inspections_report(missions, decisions),
            inspections_report(missions.unionByName(missions), decisions.unionByName(decisions)),
        ),
    ]
    for once, twice in pairs:
        assert_same_rows(twice.collect(), once.collect())
