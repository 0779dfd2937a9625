"""Facility ids across feeds: inventory, spellings, registry coverage and yearly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigie.functions import facility_kind, pad_facility_id, parse_day_first_date, parse_iso_date, valid_facility_length
from vigie.operators.aggregates import count_distinct
from vigie.plans.complaints import SPREAD, current_complaints
from vigie.plans.incidents import current_incidents
from vigie.plans.inspections import current_missions

# Feed label, facility column and entity number of the three facility feeds.
FACILITY_FEEDS = [
    ("complaints", "n_finess_rpps", "numero_de_la_reclamation"),
    ("incidents", "declarant_organisme_numero_finess", "numero_sivss"),
    ("missions", "finess_geographique", "identifiant_de_la_mission"),
]


def facility_id_normalization(complaints: DataFrame, incidents: DataFrame, missions: DataFrame) -> DataFrame:
    """Every distinct raw facility id with its padded form, its kind and rows per feed.

    Each feed is first reduced to (raw id, rows) with a partial aggregation, so
    a facility holding a large share of a feed becomes one row per task before
    anything is shuffled. The three counts are then merged by a union and a
    grouping rather than two full outer joins.
    """
    parts = []
    for (label, col, _), df in zip(FACILITY_FEEDS, (complaints, incidents, missions)):
        counted = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw_id")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.withColumn("feed", F.lit(label)))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    merged = union.groupBy("raw_id").agg(
        *[F.sum(F.when(F.col("feed") == label, F.col("n")).otherwise(0)).cast("bigint").alias(f"{label[:-1]}_rows") for label, _, _ in FACILITY_FEEDS]
    )
    return merged.select(
        "raw_id",
        pad_facility_id("raw_id").alias("padded_id"),
        facility_kind("raw_id").alias("kind"),
        F.col("complaint_rows"),
        F.col("incident_rows"),
        F.col("mission_rows"),
    )


def facility_id_variants(complaints: DataFrame) -> DataFrame:
    """Displayed (padded) ids reached from more than one raw spelling in complaints.

    A padded id has at most two spellings (with and without the leading zero),
    so the collected set per group is bounded whatever the data size.
    """
    rows = complaints.where(valid_facility_length("n_finess_rpps")).select(
        pad_facility_id("n_finess_rpps").alias("padded_id"), F.col("n_finess_rpps").alias("raw")
    )
    grouped = rows.groupBy("padded_id").agg(
        F.array_sort(F.collect_set("raw")).alias("raw_forms"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.where(F.size("raw_forms") >= 2)


def registry_match_rate(
    complaints: DataFrame, incidents: DataFrame, missions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Per feed, how many rows name a facility of the registry.

    Rows are first counted per padded id (a partial aggregation that absorbs
    hot facilities), and only those per-id counts are joined to the registry's
    distinct ids. The registry grows with the data, so the join is left to the
    planner: adaptive execution broadcasts it when its measured size is small.
    """
    known = registry.select(F.col("finess").alias("padded")).distinct().withColumn("known", F.lit(True))
    parts = []
    for (label, col, _), df in zip(FACILITY_FEEDS, (complaints, incidents, missions)):
        c = F.col(col)
        valid = c.isNotNull() & valid_facility_length(c)
        per_id = df.groupBy(F.when(valid, pad_facility_id(c)).alias("padded")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_id.withColumn("feed", F.lit(label)))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    matched = union.join(known, "padded", "left")
    return matched.groupBy("feed").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).cast("bigint").alias("matched_rows"),
        F.sum(F.when(F.col("padded").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("unmatched_rows"),
        F.sum(F.when(F.col("padded").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("invalid_rows"),
    )


def facility_year_activity(complaints: DataFrame, incidents: DataFrame, missions: DataFrame) -> DataFrame:
    """Distinct complaints, incident reports and visited missions per facility and year.

    Each feed is reduced to distinct (facility, year, number) by its own
    aggregation, then the three counts are merged with a union and a grouping.
    """
    c = current_complaints(complaints, ["n_finess_rpps", "date_de_reception_a_l_ars"]).select(
        F.col("n_finess_rpps").alias("raw"),
        F.substring("date_de_reception_a_l_ars", 1, 4).cast("int").alias("year"),
        F.col("numero_de_la_reclamation").alias("number"),
        F.lit("complaints").alias("feed"),
    )
    i = current_incidents(incidents, ["declarant_organisme_numero_finess", "date_reception"]).select(
        F.col("declarant_organisme_numero_finess").alias("raw"),
        F.year(parse_iso_date("date_reception")).alias("year"),
        F.col("numero_sivss").alias("number"),
        F.lit("incidents").alias("feed"),
    )
    m = current_missions(missions, ["finess_geographique", "date_reelle_visite"]).select(
        F.col("finess_geographique").alias("raw"),
        F.year(parse_day_first_date("date_reelle_visite")).alias("year"),
        F.col("identifiant_de_la_mission").alias("number"),
        F.lit("missions").alias("feed"),
    )
    rows = c.unionByName(i).unionByName(m).where(valid_facility_length("raw") & F.col("year").isNotNull())
    rows = rows.select(pad_facility_id("raw").alias("facility_id"), "year", "number", "feed")
    per_feed = rows.groupBy("facility_id", "year", "feed").agg(F.countDistinct("number").alias("n"))
    merged = per_feed.groupBy("facility_id", "year").agg(
        *[
            F.sum(F.when(F.col("feed") == label, F.col("n")).otherwise(0)).cast("bigint").alias(label)
            for label in ("complaints", "incidents", "missions")
        ]
    )
    return merged.where((F.col("complaints") + F.col("incidents") + F.col("missions")) > 0)


def top_facilities_by_complaints(complaints: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` facilities with the most distinct current complaints, ranked.

    The ranking is a top-k (``orderBy`` then ``limit``): every task keeps its
    own best ``n`` and only those meet, never the whole table.
    """
    cur = current_complaints(complaints, ["n_finess_rpps"], keep_spread=True)
    rows = cur.where(valid_facility_length("n_finess_rpps")).select(
        pad_facility_id("n_finess_rpps").alias("facility_id"), "numero_de_la_reclamation", SPREAD
    )
    per_facility = count_distinct(rows, ["facility_id"], "numero_de_la_reclamation", "complaints", partitioned_by=[SPREAD])
    top = per_facility.orderBy(F.col("complaints").desc(), F.col("facility_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("complaints").desc(), F.col("facility_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "facility_id", "complaints")
