"""Graph groupings: complaints and incident reports that cite each other, and
establishments linked through the legal entities of inspection decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.functions import pad_facility_id
from vigie.operators.graph import connected_components, with_component_sizes
from vigie.operators.tokens import explode_pieces


def citation_edges(complaints: DataFrame) -> DataFrame:
    """(complaint number, cited incident number) for every citation of every row."""
    numbered = complaints.where(F.col("numero_de_la_reclamation").isNotNull())
    items = explode_pieces(
        numbered,
        "numeros_de_signalements_associes",
        ",",
        keep=[F.col("numero_de_la_reclamation").alias("src")],
        piece="dst",
        drop_empty=True,
    )
    return items.select("src", "dst")


def complaint_incident_components(complaints: DataFrame, work_path: str) -> DataFrame:
    """Connected cases of complaints and incident reports linked by citations.

    Nodes are the ends of citation edges; a text found as a complaint number
    is a complaint, otherwise an incident. The component id is the smallest
    node text of the component.
    """
    edges = citation_edges(complaints)
    labels = with_component_sizes(connected_components(edges, work_path), work_path)
    complaint_nodes = edges.select(F.col("src").alias("node")).distinct().withColumn("is_complaint", F.lit(True))
    return labels.join(complaint_nodes, "node", "left").select(
        "node",
        F.when(F.col("is_complaint"), "complaint").otherwise("incident").alias("kind"),
        "component",
        F.col("size").cast("bigint").alias("size"),
    )


def facility_entity_groups(decisions: DataFrame, work_path: str) -> DataFrame:
    """Groups of establishments and legal entities linked by inspection decisions."""
    edges = decisions.where(
        F.col("finess_geographique").isNotNull() & F.col("finess_de_rattcahement").isNotNull()
    ).select(
        pad_facility_id("finess_geographique").alias("src"), pad_facility_id("finess_de_rattcahement").alias("dst")
    )
    labels = with_component_sizes(connected_components(edges, work_path), work_path)
    return labels.select("node", F.col("component").alias("group_id"), F.col("size").cast("bigint").alias("size"))
