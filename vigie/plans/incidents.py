"""Incident-report plans: the exported report and the analyses built on the
current version of each report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.functions import parse_flag, parse_iso_date, try_parse_iso_date
from vigie.operators.tokens import explode_pieces
from vigie.operators.versions import current_rows
from vigie.schemas import INCIDENT_COLUMNS, INCIDENT_DATE_COLUMNS, INCIDENT_FLAGS, LOAD_DATE

NUMBER = "numero_sivss"
FAMILY = "famille_principale"
SPREAD = "__spread"


def latest_load(history: DataFrame) -> Column:
    """Greatest load date of a history, as a scalar subquery column."""
    return history.select(F.max(LOAD_DATE)).scalar()



def current_incidents(history: DataFrame, columns: list[str] | None = None, keep_spread: bool = False) -> DataFrame:
    """Current version of each incident report: the rows of its latest load.

    ``columns`` prunes the scan; rows without a number are all kept. With
    ``keep_spread`` the rows keep the window's extra partition value, so a
    following grouping by number and spread needs no shuffle.
    """
    if columns is not None:
        history = history.select(*dict.fromkeys([NUMBER, *columns, LOAD_DATE]))
    return current_rows(history, NUMBER, spread_column=SPREAD if keep_spread else None)


def completed_quarters(date: Column, as_of: Column) -> Column:
    """True for dates before the first day of the quarter holding ``as_of``."""
    return date < F.trunc(as_of, "quarter")


def incidents_report(history: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The exported incident report, one row per current input row.

    Rows are limited to reports received before the current quarter of
    ``as_of`` (by default the latest load date); reports without a reception
    date are dropped. Dates become ``date`` values, the four flags booleans, and
    every column is named after its source column in upper case, in feed order.
    """
    as_of = latest_load(history) if as_of is None else as_of
    cur = current_incidents(history.select(*INCIDENT_COLUMNS, LOAD_DATE))
    out = []
    for c in INCIDENT_COLUMNS:
        if c in INCIDENT_DATE_COLUMNS:
            expr = parse_iso_date(c)
        elif c in INCIDENT_FLAGS:
            expr = parse_flag(c)
        else:
            expr = F.col(c)
        out.append(expr.alias(c.upper()))
    report = cur.select(*out)
    return report.where(completed_quarters(F.col("DATE_RECEPTION"), as_of))


def filter_period_or_open(history: DataFrame, start: str = "2022-01-01", end: str = "2024-12-31") -> DataFrame:
    """Current reports closed between ``start`` and ``end`` (inclusive) or still open."""
    cur = current_incidents(history, ["date_cloture", "etat"])
    closed = parse_iso_date("date_cloture")
    kept = cur.select(NUMBER, closed.alias("date_cloture"), "etat")
    c = F.col("date_cloture")
    return kept.where(c.isNull() | c.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def incident_quarterly_counts(history: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Distinct current reports per completed quarter and family, with the serious ones.

    A report is serious when ``est_eigs`` reads true in one of its current rows.
    """
    as_of = latest_load(history) if as_of is None else as_of
    cur = current_incidents(history, ["date_reception", FAMILY, "est_eigs"], keep_spread=True)
    received = parse_iso_date("date_reception")
    rows = cur.select(
        F.trunc(received, "quarter").alias("quarter_start"),
        F.col(FAMILY),
        F.col(NUMBER),
        F.col(SPREAD),
        F.coalesce(parse_flag("est_eigs"), F.lit(False)).alias("serious"),
    ).where(F.col("quarter_start").isNotNull() & completed_quarters(F.col("quarter_start"), as_of))
    # Grouped by number and spread too, the first step stays inside the
    # current-version partitions; only per-key partial counts are shuffled.
    per_report = rows.groupBy("quarter_start", FAMILY, NUMBER, SPREAD).agg(F.max("serious").alias("serious"))
    return per_report.groupBy("quarter_start", FAMILY).agg(
        F.count(NUMBER).alias("reports"),
        F.count(F.when(F.col("serious") & F.col(NUMBER).isNotNull(), True)).alias("serious"),
    )


def approx_closure_delay_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of closure delays per family.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across tasks, so a family holding most reports is no hot spot.
    Its rank error is at most ``1 / accuracy`` of the group size.
    """
    cur = current_incidents(history, ["date_reception", "date_cloture", FAMILY])
    delays = cur.select(
        F.col(FAMILY),
        F.datediff(try_parse_iso_date("date_cloture"), try_parse_iso_date("date_reception")).alias("delay"),
    ).where(F.col("delay").isNotNull())
    q = F.percentile_approx(F.col("delay"), [0.5, 0.9], accuracy)
    return (
        delays.groupBy(FAMILY)
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
        .select(
            FAMILY,
            "reports",
            F.col("q")[0].cast("double").alias("p50_days"),
            F.col("q")[1].cast("double").alias("p90_days"),
        )
    )


def incident_flag_profile(history: DataFrame) -> DataFrame:
    """Every raw value of the four flags with how it reads as a boolean, and counts."""
    stack = ", ".join(f"'{f}', `{f}`" for f in INCIDENT_FLAGS)
    melted = history.selectExpr(f"stack({len(INCIDENT_FLAGS)}, {stack}) AS (flag, raw_value)")
    counts = melted.groupBy("flag", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("flag", "raw_value", parse_flag("raw_value").alias("parsed"), "rows")


def cited_incident_numbers(complaints: DataFrame) -> DataFrame:
    """Distinct incident numbers cited by any complaint row (comma lists, trimmed items)."""
    items = explode_pieces(
        complaints, "numeros_de_signalements_associes", ",", keep=[], piece=NUMBER, drop_empty=True
    )
    return items.distinct()


def incident_complaint_links(incidents: DataFrame, complaints: DataFrame) -> DataFrame:
    """Current incident reports by their complaint flag and whether a complaint cites them.

    The cited numbers are reduced to distinct values before the join, so the
    join side grows with distinct incidents, not with complaint rows. Incident
    rows are made distinct where the current-version window left them, which
    leaves few rows without a number to meet in one task of the join.
    """
    cur = current_incidents(incidents, ["reclamation"], keep_spread=True)
    cited = cited_incident_numbers(complaints).withColumn("cited", F.lit(True))
    flagged = cur.select(NUMBER, SPREAD, parse_flag("reclamation").alias("flag")).distinct().drop(SPREAD)
    joined = flagged.join(cited, NUMBER, "left").select(
        "flag", F.coalesce(F.col("cited"), F.lit(False)).alias("cited"), NUMBER
    )
    return joined.groupBy("flag", "cited").agg(F.countDistinct(NUMBER).alias("incidents"))
