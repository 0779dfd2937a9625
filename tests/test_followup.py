"""Follow-up analyses on a few hand-worked rows."""

from __future__ import annotations

import datetime as dt

from helpers import assert_same_rows
from vigie.plans.followup import complaints_around_visits, incident_episodes, signals_since_inspection
from vigie.plans.reason_suggestions import suggest_missing_reasons
from vigie.schemas import COMPLAINT_HISTORY, INCIDENT_HISTORY, MISSION_HISTORY

DAY = dt.date(2025, 7, 7)


def rows_of(spark, schema, names, rows):
    """Made-up feed rows of one load with only the named columns set."""
    full = [{**dict.fromkeys(schema.names), "date_ingestion": DAY, **dict(zip(names, r))} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in full], schema)


def complaints_of(spark, rows):
    return rows_of(spark, COMPLAINT_HISTORY, ["numero_de_la_reclamation", "n_finess_rpps", "date_de_reception_a_l_ars"], rows)


def incidents_of(spark, rows):
    names = ["numero_sivss", "declarant_organisme_numero_finess", "famille_principale", "date_reception", "est_eigs"]
    return rows_of(spark, INCIDENT_HISTORY, names, rows)


def missions_of(spark, rows):
    return rows_of(spark, MISSION_HISTORY, ["identifiant_de_la_mission", "finess_geographique", "date_reelle_visite"], rows)


def test_signals_since_the_last_visit(spark):
    complaints = complaints_of(spark, [
        ("c1", "12345678", "2024-05-02"), ("c1", "012345678", "2024-04-01"), ("c2", "012345678", "2024-05-01 10:00:00"),
        ("c3", "750000001", "2020-01-01"), ("c3", "750000001", "2020-01-01"), ("c4", "750000001", "--"), (None, "750000001", "2021-01-01"),
    ])
    incidents = incidents_of(spark, [("i1", "012345678", "x", "2024-06-01", " TRUE"), ("i2", "012345678", "x", "2024-06-01", "oui")])
    missions = missions_of(spark, [("m1", "012345678", "01/05/2024 09:00"), ("m2", "012345678", "31/02/2025"), (None, "012345678", "01/01/2020")])
    registry = spark.createDataFrame([(2, "012345678", "B"), (1, "012345678", "A")], "column1 long, finess string, rs string")
    found = signals_since_inspection(complaints, incidents, missions, registry).collect()
    assert_same_rows(found, [("012345678", "A", dt.date(2024, 5, 1), 1, 1), ("750000001", None, None, 1, 0)])


def test_complaints_around_visits_count_once_per_period(spark):
    complaints = complaints_of(spark, [
        ("c1", "750000001", "2024-05-09"), ("c1", "750000001", "2024-05-01"), ("c1", "750000001", "2024-05-12"),
        ("c2", "750000001", "2024-05-10"), ("c3", "750000001", "2024-04-30"), ("c4", "750000001", "2024-04-29"), ("c5", "750000001", "2024-05-20"),
    ])
    missions = missions_of(spark, [("m", "750000001", "10/05/2024"), (None, "750000001", "10/05/2024"), ("n", "750000002", "10/05/2024")])
    found = complaints_around_visits(missions, complaints, days=10).collect()
    day = dt.date(2024, 5, 10)
    assert_same_rows(found, [("m", "750000001", day, 2, 2), (None, "750000001", day, 2, 2), ("n", "750000002", day, 0, 0)])


def test_episodes_run_on_while_reports_follow_closely(spark):
    long_run = [(f"a{i}", "750000001", "flu", str(dt.date(2024, 1, 1) + dt.timedelta(7 * i)), "false") for i in range(40)]
    others = [
        ("b1", "750000001", None, "2024-01-01", "true"), ("b1", "750000001", None, "2024-01-03", "false"), ("b2", "750000001", None, "2024-01-10", None),
        ("b3", "750000001", None, "2024-01-18", None), ("b4", "750000001", "flu", "--", None), ("a0", "750000001", "flu", "2024-01-01", "false"),
    ]
    found = incident_episodes(incidents_of(spark, long_run + others)).collect()
    first = dt.date(2024, 1, 1)
    expected = [("750000001", "flu", first, first + dt.timedelta(273), 40, 0), ("750000001", None, first, dt.date(2024, 1, 10), 2, 1)]
    assert_same_rows(found, expected)


def test_reasons_are_learnt_from_descriptions(spark, sf0001, tmp_path):
    history = spark.read.schema(COMPLAINT_HISTORY).parquet(f"{sf0001}/complaint_history.parquet")
    reasons = [r[0] for r in history.selectExpr("explode(split(motifs_igas_entree, '[|]')) r").groupBy("r").count().orderBy("r").collect() if r[0]]
    from vigie.plans.complaint_analyses import classify_first_match

    codes = {r.token: r.code for r in classify_first_match(history).collect() if r.code and r.code != "155"}
    one, other = sorted({c: t for t, c in codes.items() if t in reasons}.values())[:2]
    names = ["numero_de_la_reclamation", "description", "motifs_igas_entree"]
    rows = [(f"a{i}", f"Chute dans le couloir {i}", one) for i in range(60)] + [(f"b{i}", f"Repas froid, {i} fois", other) for i in range(80)]
    rows += [("m1", "une CHUTE", None), ("m1", "une CHUTE", None), ("m2", "le repas", "Autre chose"), ("m3", " \n ", None), ("m4", None, None), (None, "repas", None)]
    found, quality = suggest_missing_reasons(rows_of(spark, COMPLAINT_HISTORY, names, rows), str(tmp_path / "work"))
    found = {r[0]: r for r in found.collect()}
    assert {n: r.suggested_code for n, r in found.items()} == {"m1": codes[one], "m2": codes[other]}
    assert all(0.5 < r.confidence <= 1 for r in found.values())
    assert quality.from_text == 1 > quality.commonest and quality.examples > 0

    found, quality = suggest_missing_reasons(rows_of(spark, COMPLAINT_HISTORY, names, rows[-6:]), str(tmp_path / "none"))
    assert {tuple(r) for r in found.collect()} == {("m1", None, None), ("m2", None, None)} and not quality.examples
