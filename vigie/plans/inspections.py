"""Inspection missions and the decisions that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.functions import pad_facility_id, parse_day_first_date
from vigie.operators.relational import filter_nonempty, project_rename
from vigie.operators.versions import current_rows
from vigie.schemas import AGENT_SLOTS, INSPECTIONS_COLUMNS, LOAD_DATE, agent_column

MISSION = "identifiant_de_la_mission"
DECISION_DETAIL_COLUMNS = [
    "type_de_decision",
    "complement",
    "theme_decision",
    "sous_theme_decision",
    "nombre_de_decisions",
    "statut_de_decision",
    "finess_geographique",
    "finess_de_rattcahement",
    "date_de_realisation",
    "etat_d_avancement",
]


SPREAD = "__spread"


def current_missions(history: DataFrame, columns: list[str] | None = None, keep_spread: bool = False) -> DataFrame:
    """Current version of each mission: the rows of its latest load (pruned to ``columns``)."""
    if columns is not None:
        history = history.select(*dict.fromkeys([MISSION, *columns, LOAD_DATE]))
    return current_rows(history, MISSION, spread_column=SPREAD if keep_spread else None)


def current_decisions(history: DataFrame, columns: list[str] | None = None, keep_spread: bool = False) -> DataFrame:
    """Decisions of the latest load of each mission id; rows without an id all stay."""
    if columns is not None:
        history = history.select(*dict.fromkeys([MISSION, *columns, LOAD_DATE]))
    return current_rows(history, MISSION, spread_column=SPREAD if keep_spread else None)


def join_details(missions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Missions left-joined to their decisions on mission id, one row per pair.

    A mission without decisions keeps one row with NULL decision columns, the
    mark ``is_decision`` included; NULL ids never match. Decision facility ids are padded to 9 characters. When
    both sides carry the spread column of their current-version windows, the
    join also matches on it (always 0 for a non-NULL id), which lets it run
    inside the partitions both windows already made, with no shuffle.
    """
    keys = [MISSION, SPREAD] if SPREAD in missions.columns and SPREAD in decisions.columns else [MISSION]
    d = decisions.select(
        *[F.col(k) for k in keys],
        *[
            pad_facility_id(c).alias(c) if c in ("finess_geographique", "finess_de_rattcahement") else F.col(c)
            for c in DECISION_DETAIL_COLUMNS
        ],
        F.lit(True).alias("is_decision"),
    )
    return missions.join(d, keys, "left")


def mission_decision_detail(missions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Current missions with their current decisions, padded decision facility ids."""
    m = current_missions(missions, [], keep_spread=True)
    d = current_decisions(decisions, DECISION_DETAIL_COLUMNS, keep_spread=True)
    return join_details(m.select(MISSION, SPREAD), d).select(
        MISSION,
        "type_de_decision",
        "theme_decision",
        "nombre_de_decisions",
        "statut_de_decision",
        "finess_geographique",
        "finess_de_rattcahement",
    )


def inspections_report(missions: DataFrame, decisions: DataFrame) -> DataFrame:
    """The exported inspection report: distinct current missions with a facility id.

    The facility code is the mission's establishment id, padded; missions whose
    code is empty or NULL are left out. Visit and report dates are read day
    first. The decision join of the detail view is kept for its meaning, but no
    decision column reaches the output and the rows are distinct, so Catalyst
    removes the join and decisions are never read.
    """
    sources = [src for src, _, _ in INSPECTIONS_COLUMNS if src != "cd_finess"]
    m = current_missions(missions, ["finess_geographique", *sources]).withColumn(
        "cd_finess", pad_facility_id("finess_geographique")
    )
    d = current_decisions(decisions, DECISION_DETAIL_COLUMNS)
    detail = filter_nonempty(join_details(m, d), "cd_finess")
    mapping = [
        (parse_day_first_date(src) if src in ("date_reelle_visite", "date_reelle_rapport") else src, name)
        for src, name, _ in INSPECTIONS_COLUMNS
    ]
    return project_rename(detail, mapping).distinct()


def legal_entity_rollup(decisions: DataFrame) -> DataFrame:
    """Current decisions rolled up per legal entity (padded) and decision type."""
    cur = current_decisions(decisions, ["finess_de_rattcahement", "finess_geographique", "type_de_decision", "nombre_de_decisions"])
    rows = cur.select(
        pad_facility_id("finess_de_rattcahement").alias("entity_id"),
        "type_de_decision",
        "nombre_de_decisions",
        MISSION,
        pad_facility_id("finess_geographique").alias("establishment"),
    )
    return rows.groupBy("entity_id", "type_de_decision").agg(
        F.count(F.lit(1)).alias("decision_rows"),
        F.sum("nombre_de_decisions").cast("bigint").alias("decisions"),
        F.countDistinct(MISSION).alias("missions"),
        F.countDistinct("establishment").alias("establishments"),
    )


def _agent_time(slot: int):
    """Time of an inspector slot as a double; text slots parsed as decimals."""
    c = F.col(agent_column("temps_total", slot))
    if slot <= 5:
        return c.cast("double")
    return c.try_cast("decimal(38,10)").cast("double")


def agent_workload(missions: DataFrame) -> DataFrame:
    """Inspector slots of current missions totalled by profession and role.

    Exact copies of a current mission row count once. The ten slots are
    unfolded with one ``inline`` generator, so a mission row is read once.
    """
    # Without the spread value, copies lacking a mission id collapse too,
    # whichever input splits they come from.
    cur = current_missions(missions).distinct()
    slots = F.array(
        *[
            F.struct(
                F.col(agent_column("nom", n)).alias("nom"),
                F.col(agent_column("profession", n)).alias("profession"),
                F.col(agent_column("role_mission", n)).alias("role"),
                _agent_time(n).alias("time"),
            )
            for n in range(1, AGENT_SLOTS + 1)
        ]
    )
    used = cur.select(MISSION, F.inline(slots)).where(F.col("nom").isNotNull())
    return used.groupBy("profession", "role").agg(
        F.count(F.lit(1)).alias("slots"),
        F.countDistinct(MISSION).alias("missions"),
        F.coalesce(F.sum("time"), F.lit(0.0)).cast("double").alias("total_time"),
    )


def mission_followup_delay(missions: DataFrame) -> DataFrame:
    """Days from visit to report per inspection theme, from current missions."""
    cur = current_missions(missions, ["code_theme_igas", "date_reelle_visite", "date_reelle_rapport"])
    delays = cur.select(
        MISSION,
        "code_theme_igas",
        F.datediff(parse_day_first_date("date_reelle_rapport"), parse_day_first_date("date_reelle_visite")).alias("delay"),
    ).where(F.col("delay").isNotNull())
    per_mission = delays.groupBy("code_theme_igas", MISSION).agg(F.min("delay").alias("delay"))
    return per_mission.groupBy("code_theme_igas").agg(
        F.count(F.lit(1)).alias("missions"),
        F.avg("delay").cast("double").alias("avg_days"),
        F.max("delay").cast("int").alias("max_days"),
    )



def mission_decision_summary(missions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Follow-up of current missions by mission type and decision status.

    Per (type_de_mission, statut_de_decision), NULL a group: missions =
    distinct mission ids, decision_rows = joined decision rows, decisions =
    sum of nombre_de_decisions (NULL if none). Missions without decisions
    count under a NULL status. The join runs inside the partitions of the two
    current-version windows.
    """
    m = current_missions(missions, ["type_de_mission"], keep_spread=True)
    d = current_decisions(decisions, DECISION_DETAIL_COLUMNS, keep_spread=True)
    joined = join_details(m.select(MISSION, SPREAD, "type_de_mission"), d)
    return joined.groupBy("type_de_mission", "statut_de_decision").agg(
        F.countDistinct(MISSION).alias("missions"),
        F.count("is_decision").alias("decision_rows"),
        F.sum("nombre_de_decisions").cast("bigint").alias("decisions"),
    )
