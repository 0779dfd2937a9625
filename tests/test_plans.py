"""Physical plans of the exported reports: JVM-only, pruned, no cartesian
products, and no more shuffles than the work needs."""

from __future__ import annotations

import re

import pytest

from vigie import jobs
from vigie.plans.complaint_analyses import feed_profile


def plan_text(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = ["complaints_report", "complaints_audit_report", "incidents_report", "inspections_report", "reconcile_reports"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    text = plan_text(spark, getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_complaint_report_reads_only_the_columns_it_uses(spark, sf001):
    text = plan_text(spark, jobs.complaints_report(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", text)
    assert len(schemas) == 1
    columns = sorted(part.split(":")[0] for part in schemas[0].split(","))
    assert columns == sorted(
        [
            "numero_de_la_reclamation",
            "statut_de_la_reclamation",
            "date_de_reception_a_l_ars",
            "n_finess_rpps",
            "motifs_igas_entree",
            "motifs_igas_sortie",
            "date_ingestion",
        ]
    )


def test_complaint_report_shuffles_three_times(spark, sf001):
    # Current versions by number, partial counts per key, the pivot per facility-year;
    # the distinct (key, number) pairs reuse the first partitioning.
    text = plan_text(spark, jobs.complaints_report(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 3


def test_inspection_report_never_reads_decisions(spark, sf001):
    text = plan_text(spark, jobs.inspections_report(spark, sf001))
    assert "decision_history" not in text
    assert "mission_history" in text


def test_review_sample_limits_groups_before_the_shuffle(spark, sf001):
    text = plan_text(spark, jobs.complaint_review_sample(spark, sf001))
    assert "WindowGroupLimit" in text


def test_missions_join_decisions_inside_window_partitions(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(spark, jobs.mission_decision_detail(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle per side, made by each current-version window; none for the join.
    assert "SortMergeJoin" in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2


def test_audit_report_counts_totals_and_cells_in_one_scan(spark, sf001):
    text = plan_text(spark, jobs.complaints_audit_report(spark, sf001))
    assert not re.findall(r"^\(\d+\) (\w*Join\w*)", text, re.M)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    # By complaint number, by key, by facility and year, by identifier.
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 4


def test_feed_profile_tells_long_values_apart_without_sending_them(spark):
    long = "x" * 40
    rows = [("a", long), ("b", long + "y"), ("a", " " * 50), (None, long), ("", None)]
    profile = feed_profile(spark.createDataFrame(rows, "code string, description string"))
    assert {tuple(r) for r in profile.collect()} == {("code", 1, 1, 3), ("description", 1, 1, 3)}


def test_reports_compose_with_wide_set_operations(spark, sf001):
    # A set difference over all 21 columns joins on every column; the plans
    # above it must stay small enough for the optimizer.
    once = jobs.inspections_report(spark, sf001)
    assert once.exceptAll(jobs.inspections_report(spark, sf001)).count() == 0
