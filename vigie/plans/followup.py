"""What happens at facilities around and between inspection visits.

Every analysis first reduces the feeds to days: a facility has at most one row
per calendar day and kind of signal, so a facility holding a large share of all
rows is small before anything is joined or put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigie.functions.dates import try_parse_day_first_date, try_parse_iso_date
from vigie.functions.flags import parse_flag
from vigie.functions.ids import pad_facility_id, valid_facility_length
from vigie.plans.complaints import FACILITY, NUMBER, RECEIVED, current_complaints
from vigie.plans.incidents import current_incidents
from vigie.plans.inspections import current_missions

INCIDENT = "numero_sivss"
INCIDENT_FACILITY = "declarant_organisme_numero_finess"
FAMILY = "famille_principale"
MISSION = "identifiant_de_la_mission"


def _at_facility(rows: DataFrame, facility: str, *columns) -> DataFrame:
    """Rows with a valid facility id, under its displayed form."""
    return rows.where(valid_facility_length(facility)).select(pad_facility_id(facility).alias("facility_id"), *columns)


def _complaint_days(complaints: DataFrame) -> DataFrame:
    """(facility_id, number, day) of current complaints with all three."""
    rows = _at_facility(
        current_complaints(complaints, [FACILITY, RECEIVED]), FACILITY, F.col(NUMBER).alias("number"), try_parse_iso_date(RECEIVED).alias("day")
    )
    return rows.where("number is not null and day is not null")


def _incident_days(incidents: DataFrame) -> DataFrame:
    """(facility_id, family, number, day, serious) of current incident reports with a number and a day."""
    rows = _at_facility(
        current_incidents(incidents, [INCIDENT_FACILITY, FAMILY, "date_reception", "est_eigs"]),
        INCIDENT_FACILITY,
        F.col(FAMILY),
        F.col(INCIDENT).alias("number"),
        try_parse_iso_date("date_reception").alias("day"),
        F.coalesce(parse_flag("est_eigs"), F.lit(False)).alias("serious"),
    )
    return rows.where("number is not null and day is not null")


def _visits(missions: DataFrame) -> DataFrame:
    """(facility_id, mission id, visit_date) of current missions that took place."""
    rows = current_missions(missions, ["finess_geographique", "date_reelle_visite"])
    visit = try_parse_day_first_date("date_reelle_visite").alias("visit_date")
    return _at_facility(rows, "finess_geographique", F.col(MISSION), visit).where("visit_date is not null").distinct()


def signals_since_inspection(complaints: DataFrame, incidents: DataFrame, missions: DataFrame, registry: DataFrame) -> DataFrame:
    """Complaints and serious incidents of each facility since its last inspection visit.

    Everything counts where there was no visit. A complaint or report counts
    once, on the latest day it gives for the facility. Facilities without any
    signal are left out.
    """
    serious = _incident_days(incidents).where("serious").select("facility_id", "number", "day", F.lit("serious_incidents").alias("kind"))
    signals = _complaint_days(complaints).withColumn("kind", F.lit("complaints")).unionByName(serious)
    latest = signals.groupBy("facility_id", "kind", "number").agg(F.max("day").alias("day"))
    per_day = latest.groupBy("facility_id", "kind", "day").agg(F.count(F.lit(1)).alias("n"))

    last = _visits(missions).groupBy("facility_id").agg(F.max("visit_date").alias("last_visit"))
    since = per_day.join(last, "facility_id", "left").where(F.col("last_visit").isNull() | (F.col("day") > F.col("last_visit")))
    count = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(kind)
    counts = since.groupBy("facility_id", "last_visit").agg(count("complaints"), count("serious_incidents"))

    names = registry.groupBy(F.col("finess").alias("facility_id")).agg(F.min(F.struct("column1", "rs")).alias("first"))
    return counts.join(names, "facility_id", "left").select(
        "facility_id", F.col("first.rs").alias("name"), "last_visit", "complaints", "serious_incidents"
    )


def complaints_around_visits(missions: DataFrame, complaints: DataFrame, days: int = 180) -> DataFrame:
    """Distinct complaints about the inspected facility in the ``days`` before and after each visit.

    The visit day counts in neither. Visits meet complaints through spans of
    ``days`` days, three per visit, never all complaints of the facility.
    """
    # A complaint with several days counts once per period: on its last day inside it.
    of_number = Window.partitionBy("facility_id", "number").orderBy("day")
    received = _complaint_days(complaints).distinct().withColumn("next", F.lead("day").over(of_number))
    received = received.groupBy("facility_id", "day", "next").agg(F.count(F.lit(1)).alias("n"))
    number_of = lambda day: F.unix_date(day)
    received = received.withColumn("span", F.floor(number_of(F.col("day")) / days))

    visits = _visits(missions)
    visit = F.col("visit_date")
    first = F.floor(number_of(visit) / days)
    periods = visits.select("facility_id", "visit_date").distinct().withColumn("span", F.explode(F.sequence(first - 1, first + 1)))
    near = periods.join(received, ["facility_id", "span"])

    def within(start, end):
        inside = F.col("day").between(start, end) & (F.col("next").isNull() | (F.col("next") > end))
        return F.sum(F.when(inside, F.col("n")).otherwise(0))

    counts = near.groupBy("facility_id", "visit_date").agg(
        within(F.date_sub(visit, days), F.date_sub(visit, 1)).alias("before"), within(F.date_add(visit, 1), F.date_add(visit, days)).alias("after")
    )
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(f"complaints_{c}") for c in ("before", "after")]
    return visits.join(counts, ["facility_id", "visit_date"], "left").select(MISSION, "facility_id", "visit_date", *filled)


def incident_episodes(incidents: DataFrame, gap_days: int = 7) -> DataFrame:
    """Runs of incident reports of one family at one facility, each day at most ``gap_days`` after the one before.

    Episodes may have any length; those with a single report are left out.
    Only distinct days are put in order, and reports are then counted under
    the episode of their day.
    """
    reports = _incident_days(incidents)
    of_family = Window.partitionBy("facility_id", FAMILY).orderBy("day")
    days = reports.select("facility_id", FAMILY, "day").distinct()
    starts = days.withColumn("before", F.lag("day").over(of_family))
    starts = starts.withColumn("start", F.when(F.col("before").isNull() | (F.date_diff("day", "before") > gap_days), F.col("day")))
    episodes = starts.select("facility_id", FAMILY, "day", F.max("start").over(of_family).alias("first_day")).alias("e")

    r, same = reports.alias("r"), lambda c: F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}"))
    placed = r.join(episodes, same("facility_id") & same(FAMILY) & same("day")).select("r.*", "e.first_day")
    keys = ["facility_id", FAMILY, "first_day"]
    per_report = placed.groupBy(*keys, "number").agg(F.max("day").alias("last_day"), F.max("serious").alias("serious"))
    found = per_report.groupBy(*keys).agg(
        F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("reports"), F.count_if("serious").alias("serious")
    )
    return found.where("reports >= 2").select("facility_id", FAMILY, "first_day", "last_day", "reports", "serious")
