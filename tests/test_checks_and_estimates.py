"""Contract checks on broken input, approximate results against exact ones,
and the review sample's properties."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows
from vigie import jobs
from vigie.operators.quality import CheckFailed, contract_checks, require_passed
from vigie.plans import publish as P
from vigie.schemas import INCIDENTS_CONTRACT, REPORT_FORMAT_CHECKS
from vigie.sources.tables import read_table


def test_report_contracts_pass_on_built_reports(spark, sf001):
    checks = jobs.check_report_contracts(spark, sf001).collect()
    assert len(checks) == 182
    assert all(r["passed"] for r in checks)
    kinds = collections.Counter(r["check"] for r in checks)
    assert kinds == {"exists": 88, "type": 88, "date_format": 4, "bool_format": 2}


def test_each_kind_of_check_fails_on_broken_input(spark, sf001):
    report = jobs.incidents_report(spark, sf001)
    broken = (
        report.drop("ETAT")
        .withColumn("MOTIF_CLOTURE", F.lit(1))
        .withColumn("DATE_CLOTURE", F.lit("2024-02-30"))
        .withColumn("EST_EIGS", F.lit("oui"))
    )
    formats = [(c, k) for r, c, k in REPORT_FORMAT_CHECKS if r == "incidents_report"]
    checks = contract_checks(broken, "incidents_report", INCIDENTS_CONTRACT, formats)
    failed = {(r["column"], r["check"]) for r in checks.collect() if not r["passed"]}
    assert ("ETAT", "exists") in failed and ("MOTIF_CLOTURE", "type") in failed
    assert ("DATE_CLOTURE", "date_format") in failed and ("EST_EIGS", "bool_format") in failed
    with pytest.raises(CheckFailed):
        require_passed(checks)
    assert require_passed(checks, warn_only=True).count() == len(checks.collect())


def test_empty_load_is_refused(spark, sf001):
    empty = {t: read_table(spark, sf001, t).limit(0) for t in P.LOADED_TABLES}
    with pytest.raises(P.EmptyLoad):
        P.check_load(spark, empty)


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    approx = {r["department"]: r["complaints_estimate"] for r in jobs.approx_complaints_by_department(spark, sf001).collect()}
    _, exact = duck_rows(
        "SELECT departement_de_la_reclamation, count(DISTINCT numero_de_la_reclamation) FROM complaint_history GROUP BY 1",
        sf001,
    )
    assert set(approx) == {d for d, _ in exact}
    for dept, n in exact:
        assert abs(approx[dept] - n) <= 0.05 * n


def test_approximate_quantiles_close_to_exact(spark, sf001):
    got = {r["famille_principale"]: r for r in jobs.approx_closure_delay_quantiles(spark, sf001).collect()}
    _, exact = duck_rows(
        """
        WITH cur AS (SELECT * FROM incident_history t WHERE numero_sivss IS NULL OR date_ingestion =
                     (SELECT max(date_ingestion) FROM incident_history u WHERE u.numero_sivss = t.numero_sivss)),
        d AS (SELECT famille_principale, date_diff('day', TRY_CAST(substr(date_reception, 1, 10) AS DATE),
                     TRY_CAST(substr(date_cloture, 1, 10) AS DATE)) AS delay FROM cur)
        SELECT famille_principale, count(*), list_sort(list(delay)) FROM d WHERE delay IS NOT NULL GROUP BY 1
        """,
        sf001,
    )
    for family, n, delays in exact:
        row = got[family]
        assert row["reports"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            value = row[col]
            # Rank within 1% of n of the exact rank.
            lo = delays[max(0, int(q * n - 0.01 * n) - 1)]
            hi = delays[min(n - 1, int(q * n + 0.01 * n) + 1)]
            assert lo <= value <= hi


def test_review_sample_is_bounded_reproducible_and_valid(spark, sf001):
    a = jobs.complaint_review_sample(spark, sf001, k=3, seed=7).collect()
    b = jobs.complaint_review_sample(spark, sf001, k=3, seed=7).collect()
    assert collections.Counter(map(tuple, a)) == collections.Counter(map(tuple, b))
    strata = collections.Counter((r["facility_id"], r["year"], r["statut"]) for r in a)
    assert max(strata.values()) <= 3
    assert len({tuple(r) for r in a}) == len(a)
    _, sizes = duck_rows(
        """
        WITH cur AS (SELECT * FROM complaint_history t WHERE numero_de_la_reclamation IS NULL OR date_ingestion =
                     (SELECT max(date_ingestion) FROM complaint_history u WHERE u.numero_de_la_reclamation = t.numero_de_la_reclamation))
        SELECT CASE WHEN length(n_finess_rpps) = 8 THEN '0' || n_finess_rpps ELSE n_finess_rpps END,
               CAST(substr(date_de_reception_a_l_ars, 1, 4) AS INTEGER),
               CASE WHEN statut_de_la_reclamation IN ('Affectation', 'Réponse', 'Traitement') THEN 'en cours' ELSE 'clot' END,
               count(DISTINCT numero_de_la_reclamation)
        FROM cur WHERE length(n_finess_rpps) BETWEEN 5 AND 9
          AND statut_de_la_reclamation IN ('Affectation', 'Réponse', 'Traitement', 'Clôture')
          AND numero_de_la_reclamation IS NOT NULL
        GROUP BY 1, 2, 3
        """,
        sf001,
    )
    assert {k[:3]: min(3, k[3]) for k in sizes} == dict(strata)
    other = jobs.complaint_review_sample(spark, sf001, k=3, seed=8).collect()
    assert collections.Counter(map(tuple, other)) != collections.Counter(map(tuple, a))


def test_feed_schema_declarations_match_tables(spark, sf001):
    checks = jobs.validate_feed_schema(spark, sf001).collect()
    assert checks and all(r["passed"] for r in checks)
    assert {r["table"] for r in checks} == {"complaint_history", "incident_history", "mission_history", "decision_history"}


def test_publish_writes_one_dated_file_per_report(spark, sf001):
    manifest = jobs.publish_reports(spark, sf001, today=dt.date(2030, 1, 1)).collect()
    assert {r["report"] for r in manifest} == {"complaints_report", "inspections_report", "incidents_report"}
    assert all(r["file_name"].endswith(".csv") for r in manifest)
    reports = P.build_reports({t: read_table(spark, sf001, t) for t in P.LOADED_TABLES})
    for r in manifest:
        assert r["row_count"] == reports[r["report"]].count()
