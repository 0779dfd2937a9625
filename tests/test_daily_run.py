"""Runs that are repeated, feeds that change, and rows that lack keys."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vigie import jobs
from vigie.functions.dates import parse_iso_date
from vigie.plans.inspections import agent_workload, mission_decision_summary
from vigie.sources.landing import local_time
from vigie.sources.tables import read_table


def test_a_day_is_published_again_into_the_same_folder(spark, sf0001, tmp_path):
    today = dt.date(2026, 1, 5)
    for _ in range(2):
        manifest = jobs.publish_reports(spark, sf0001, today, str(tmp_path / "out")).collect()
    files = {f for f in os.listdir(tmp_path / "out") if f.endswith(".csv") and not f.startswith(".")}
    assert files == {r.file_name for r in manifest}
    for r in manifest:
        read = spark.read.options(header=True, sep=";", escape='"', multiLine=True).csv(str(tmp_path / "out" / r.file_name))
        assert read.count() == r.row_count


@pytest.mark.parametrize("text", ["2024", "2024-03"])
def test_incomplete_dates_stop_a_report(spark, text):
    df = spark.createDataFrame([(text,)], "d string").select(parse_iso_date("d"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        df.collect()


def test_absent_and_complete_dates(spark):
    df = spark.createDataFrame([("--",), (None,), ("2024-03-05 10:00:00",)], "d string").select(parse_iso_date("d"))
    assert [r[0] for r in df.collect()] == [None, None, dt.date(2024, 3, 5)]


def test_clock_time_survives_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(local_time(dt.datetime(2026, 1, 5, 6, 30))).first()[0] == dt.datetime(2026, 1, 5, 6, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_mission_copies_without_id_count_once(spark, sf0001):
    one = read_table(spark, sf0001, "mission_history").where("nom_agent_1 is not null").limit(1)
    one = one.withColumn("identifiant_de_la_mission", F.lit(None).cast("string"))
    alone = sorted(map(str, agent_workload(one).collect()))
    assert sorted(map(str, agent_workload(one.unionByName(one)).collect())) == alone


def test_decisions_without_a_type_are_counted(spark, sf0001):
    mission = read_table(spark, sf0001, "mission_history").limit(1).withColumn("identifiant_de_la_mission", F.lit("M1"))
    decision = read_table(spark, sf0001, "decision_history").limit(1)
    decision = decision.withColumns({
        "identifiant_de_la_mission": F.lit("M1"),
        "type_de_decision": F.lit(None).cast("string"),
        "nombre_de_decisions": F.lit(4),
    })
    row = mission_decision_summary(mission, decision).first()
    assert (row.missions, row.decision_rows, row.decisions) == (1, 1, 4)
