"""Declared feed schemas, report contracts and the domain rules the reports use.

Everything here is plain data so that callers can pass other rules or contracts
to the same operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
BIGINT = T.LongType()
FLOAT = T.FloatType()
DATE = T.DateType()
BOOLEAN = T.BooleanType()


def _schema(names: list[str], types: dict[str, T.DataType]) -> T.StructType:
    """StructType of nullable columns; columns absent from ``types`` are strings."""
    return T.StructType([T.StructField(n, types.get(n, STRING), True) for n in names])


# ---------------------------------------------------------------------------
# Feed tables (raw columns in feed order, then the load date of the history).
# ---------------------------------------------------------------------------

COMPLAINT_COLUMNS = """
numero_de_la_reclamation ancien_numero_de_la_reclamation numero_demat_social service_gestionnaire
statut_de_la_reclamation services_en_lecture signalement date_de_la_demande_du_requerant date_de_reception_a_l_ars
service_de_premier_niveau date_de_reception_au_service_de_premier_niveau description
date_de_creation_de_la_reclamation domaine_fonctionnel mode_de_reception prioritaire_oui_non
precisions_sur_le_caractere_prioritaire departement_de_la_reclamation destinataires_de_la_reclamation
destinataire_primaire destinataire_secondaire saisine_du_procureur_par_requerant institutions_de_provenance
date_de_reception_a_l_institution_de_provenance reponse_attendue courrier_signale_oui_non le_requerant_est
le_requerant_est_anonyme le_requerant_souhaite_garder_l_anonymat statut_du_requerant
plus_de_2_reclamations_deposees usager_victime_non_identifiee sans_mis_en_cause n_finess_rpps autre_type
nom_structure adresse code_postal ville service_pour_les_etablissements_sanitaires observations_du_mis_en_cause
motifs_igas_entree motifs_igas_sortie niveau_de_competence_de_traitement_de_la_reclamation
institutions_partenaires precisions_sur_le_niveau_de_competence_de_traitement envoi_d_un_accuse_reception
date_d_envoi_de_l_ar precisions_sur_le_non_envoi_de_l_ar date_de_transfert_a_l_institution_competente
date_de_prise_en_charge_par_le_service_gestionnaire type_de_traitement precisions_sur_le_type_de_traitement
reclamation_en_lien_avec_un_ou_plusieurs_signalements numeros_de_signalements_associes
date_d_examen_en_commission type_d_action mesures_prises_par_le_mis_en_cause mesures_a_l_initiative_de
reponse_au_requerant_par_l_ars date_de_reponse_au_requerant precisions_sur_la_reponse_au_requerant
date_de_reponse_a_l_institution_de_provenance motif_de_cloture commentaire date_de_cloture siege_ars
motifs_declares
""".split()

INCIDENT_COLUMNS = """
structure_intitule numero_sivss date_reception famille_principale nature_principale autre_signal_libelle
famille_secondaire nature_secondaire autre_signal_secondaire_libelle est_eigs consequences_personne_exposee
reclamation declarant_est_anonyme declarant_qualite_fonction declarant_categorie declarant_organisme_type
declarant_etablissement_type declarant_organisme_numero_finess declarant_organisme_nom
declarant_organisme_region declarant_organisme_departement declarant_organisme_code_postal
declarant_organisme_commune declarant_organisme_code_insee survenue_cas_collectivite scc_organisme_type
scc_etablissement_type scc_organisme_nom scc_organisme_finess scc_organisme_region scc_organisme_departement
scc_organisme_code_postal scc_organisme_commune scc_organisme_code_insee etat support_signalement date_cloture
motif_cloture
""".split()

AGENT_SLOTS = 10
# The seven fields recorded for each inspector slot, in feed order.
AGENT_FIELDS = ["nom", "prenom", "role_mission", "profession", "statut", "departement", "temps_total"]


def agent_column(field: str, slot: int) -> str:
    return f"{field}_agent_{slot}"


MISSION_COLUMNS = (
    """
identifiant_de_la_mission mission_proposee_par secteur_d_intervention code_theme_igas theme_igas
code_theme_regional theme_regional type_d_orientation commanditaire_principal referent_thematique
references_reglementaires type_de_mission modalite_d_investigation type_de_planification modalite_de_la_mission
critere_de_ciblage_1 critere_de_ciblage_2 critere_de_ciblage_3 mission_conjointe_avec_1 mission_conjointe_avec_2
code_uai code_rpps code_siret departement commune adresse groupe_de_cibles cible service_cible
caractere_juridique type_de_cible finess_geographique
""".split()
    + [agent_column(f, n) for n in range(1, AGENT_SLOTS + 1) for f in AGENT_FIELDS]
    + """
commentaire periode_de_realisation date_provisoire_debut_mission date_reelle_debut_mission
etat_d_avancement_debut_mission date_provisoire_visite date_reelle_visite etat_d_avancement_visite
date_provisoire_rapport date_reelle_rapport etat_d_avancement_rapport date_provisoire_fin_mission
date_reelle_fin_mission etat_d_avancement_fin_mission commentaire_1 niveau_de_risque nombre_d_ecarts
nombre_de_remarques injonction complement prescription recommandation saisine_cng saisine_juridiction_ordinale
saisine_parquet autre_saisine commentaire_2 statut_de_la_mission
""".split()
)

# The nine integer follow-up counters of a mission, in feed order.
MISSION_COUNTERS = [
    "nombre_d_ecarts", "nombre_de_remarques", "injonction", "prescription", "recommandation",
    "saisine_cng", "saisine_juridiction_ordinale", "saisine_parquet", "autre_saisine",
]

# Time spent is an integer for slots 1-3, a float for slots 4-5 and text beyond.
_AGENT_TIME_TYPES = {agent_column("temps_total", n): INT for n in (1, 2, 3)} | {
    agent_column("temps_total", n): FLOAT for n in (4, 5)
}

DECISION_COLUMNS = """
type_de_decision complement theme_decision sous_theme_decision nombre_d_ecart commentaire nombre_de_decisions
statut_de_decision identifiant_de_la_mission date_realisation_visite_mission type_de_mission
modalite_d_investigation groupe_de_cibles nom_de_la_cible finess_geographique finess_de_rattcahement
identifiant_rpps identifiant_siret identifiant_uai code_ape type_d_etablissement departement commune
coordonnateur_mission date_previsionelle date_de_realisation etat_d_avancement action_type_action
commentaire_action date_echeance_previsionnelle_action date_realisation_action etat_avancement_action
""".split()

LOAD_DATE = "date_ingestion"

COMPLAINT_FEED = _schema(COMPLAINT_COLUMNS, {"code_postal": BIGINT})
INCIDENT_FEED = _schema(INCIDENT_COLUMNS, {})
MISSION_FEED = _schema(MISSION_COLUMNS, _AGENT_TIME_TYPES | {c: INT for c in MISSION_COUNTERS})
DECISION_FEED = _schema(DECISION_COLUMNS, {"nombre_de_decisions": INT})


def with_load_date(feed: T.StructType) -> T.StructType:
    """History schema: the feed columns followed by the load date."""
    return T.StructType(list(feed.fields) + [T.StructField(LOAD_DATE, DATE, True)])


COMPLAINT_HISTORY = with_load_date(COMPLAINT_FEED)
INCIDENT_HISTORY = with_load_date(INCIDENT_FEED)
MISSION_HISTORY = with_load_date(MISSION_FEED)
DECISION_HISTORY = with_load_date(DECISION_FEED)

HISTORY_SCHEMAS = {
    "complaint_history": COMPLAINT_HISTORY,
    "incident_history": INCIDENT_HISTORY,
    "mission_history": MISSION_HISTORY,
    "decision_history": DECISION_HISTORY,
}

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_type", STRING, True),
    T.StructField("extracted_date", DATE, True),
    T.StructField("ingestion_timestamp", T.TimestampNTZType(), True),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("directory", STRING, True),
    T.StructField("file_name", STRING, True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("size_bytes", BIGINT, True),
])

REGISTRY_SCHEMA = _schema(
    "column1 finess finess8 etat rs type ej_finess ej_rs categorie departement commune siret date_ouverture date_maj".split(),
    {"column1": BIGINT},
)

# Declared schema of every table a job reads.
FEED_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", BIGINT, True),
    T.StructField("file_name", STRING, True),
    T.StructField("delivered_on", DATE, True),
    T.StructField("content", STRING, True),
])

TABLE_SCHEMAS = {
    **HISTORY_SCHEMAS,
    "file_ledger": LEDGER_SCHEMA,
    "landing_files": LANDING_SCHEMA,
    "facility_registry": REGISTRY_SCHEMA,
    "feed_files": FEED_FILE_SCHEMA,
}

# Entity key of each feed: the number that identifies a record across loads.
ENTITY_KEYS = {
    "complaint_history": "numero_de_la_reclamation",
    "incident_history": "numero_sivss",
    "mission_history": "identifiant_de_la_mission",
    "decision_history": "identifiant_de_la_mission",
}

# Facility id column of each feed.
FACILITY_COLUMNS = {
    "complaint_history": "n_finess_rpps",
    "incident_history": "declarant_organisme_numero_finess",
    "mission_history": "finess_geographique",
}

# ---------------------------------------------------------------------------
# Domain rules.
# ---------------------------------------------------------------------------

# Characters stripped by trim_spaces: the space, the no-break space, the Ogham
# space mark, the en quad through the hair space, the narrow no-break space,
# the medium mathematical space and the ideographic space. Tabs are not spaces.
UNICODE_SPACES = "".join(
    chr(c) for c in [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]
)

# Complaint reason rules in priority order: (code, SQL LIKE pattern).
# Matching is case- and accent-sensitive; rule 14 has an inner wildcard that
# accepts either apostrophe.
REASON_RULES = [
    ("10", "%Hôtellerie-locaux-restauration%"),
    ("11", "%organisation ou de fonctionnement%"),
    ("12", "%qualité des soins médicaux%"),
    ("13", "%qualité des soins paramédicaux%"),
    ("14", "%établissement ou d%un professionnel%"),
    ("15", "%attitude des professionnels%"),
    ("16", "%droits des usagers%"),
    ("17", "%Facturation et honoraires%"),
    ("18", "%Santé-environnementale%"),
    ("19", "%esthétique réglementées%"),
    ("155", "%A renseigner%"),
    ("156", "%COVID-19%"),
]
REASON_CODES = [code for code, _ in REASON_RULES]

# Complaint statuses, exact text, and the two report groups they fall into.
OPEN_STATUSES = ["Affectation", "Réponse", "Traitement"]
CLOSED_STATUS = "Clôture"
OPEN_LABEL = "en cours"
CLOSED_LABEL = "clot"
# Column prefix of each status group in the complaint reports.
STATUS_PREFIXES = [(OPEN_LABEL, "ENCOURS"), (CLOSED_LABEL, "CLOT")]

# Incident flags held as text in the feed and as booleans in the report.
INCIDENT_FLAGS = ["est_eigs", "reclamation", "declarant_est_anonyme", "survenue_cas_collectivite"]

# Landing feeds picked up each day: (directory, keyword, suffix, target table).
PICKUP_FEEDS = [
    ("/depot/SIICEA/SIICEA", "SIICEA_GROUPECIBLES_SCN_", ".gpg", "sa_siicea_cibles"),
    ("/depot/SIICEA/SIICEA", "SIICEA_DECISIONS_SCN_", ".gpg", "sa_siicea_decisions"),
    ("/depot/SIREC", "sirec_", ".csv", "sa_sirec"),
    ("/depot/SIVSS", "SIVSS_SCN_", ".gpg", "sa_sivss"),
    ("/depot/SIICEA/SIICEA", "SIICEA_MISSIONSPREV_SCN_", ".gpg", "sa_siicea_missions_prog"),
    ("/depot/SIICEA/SIICEA", "SIICEA_MISSIONSREAL_SCN_", ".gpg", "sa_siicea_missions_real"),
]

# Ledger file type of each landed file name prefix (exact case).
FILE_TYPE_PREFIXES = [
    ("sirec_", "sirec"),
    ("SIVSS_SCN_", "sivss"),
    ("SIICEA_MISSIONSREAL_SCN_", "siicea_missions_real"),
    ("SIICEA_DECISIONS_SCN_", "siicea_decisions"),
    ("SIICEA_GROUPECIBLES_SCN_", "siicea_cibles"),
    ("SIICEA_MISSIONSPREV_SCN_", "siicea_missions_prog"),
]
LANDED_SUFFIXES = [".csv", ".csv.gpg"]

# Exported reports: (report, ledger file type dating it, export file prefix).
EXPORTS = [
    ("complaints_report", "sirec", "sirec"),
    ("inspections_report", "siicea_missions_real", "siicea"),
    ("incidents_report", "sivss", "sivss"),
]

# Reporting-store copies: target name, source history, whether only current rows.
COPY_TARGETS = [
    ("sa_sirec", "complaint_history", True),
    ("sa_sivss", "incident_history", True),
    ("sa_siicea_missions_real", "mission_history", True),
    ("sa_siicea_decisions", "decision_history", True),
    ("zsa_sirec", "complaint_history", False),
    ("zsa_sivss", "incident_history", False),
    ("zsa_siicea_missions_real", "mission_history", False),
    ("zsa_siicea_decisions", "decision_history", False),
]

# ---------------------------------------------------------------------------
# Report contracts: ordered (column, type).
# ---------------------------------------------------------------------------


def _complaint_count_columns() -> list[str]:
    cols = []
    for _, prefix in STATUS_PREFIXES:
        cols.append(f"{prefix}_NB_RECLA_TOTAL")
        cols.extend(f"{prefix}_NB_RECLA_MOTIF_{code}" for code in REASON_CODES)
    return cols


COMPLAINT_COUNT_COLUMNS = _complaint_count_columns()

COMPLAINTS_CONTRACT = [("IDENTIFIANT", STRING), ("NDEG_FINESS_RPPS", STRING), ("ANNEE_DE_RECEPTION", INT)] + [
    (c, INT) for c in COMPLAINT_COUNT_COLUMNS
]

COMPLAINTS_AUDIT_CONTRACT = [
    ("identifiant", STRING), ("NDEG_FINESS_RPPS", STRING), ("annee_de_reception", STRING),
] + [(c, BIGINT) for c in COMPLAINT_COUNT_COLUMNS]

# Inspection report: (source column, display name, type).
INSPECTIONS_COLUMNS = [
    ("identifiant_de_la_mission", "Identifiant de la mission", STRING),
    ("code_theme_igas", "Code thème IGAS", STRING),
    ("theme_igas", "Thème IGAS", STRING),
    ("code_theme_regional", "Code thème régional", STRING),
    ("theme_regional", "Thème régional", STRING),
    ("type_de_mission", "Type de mission", STRING),
    ("type_de_planification", "Type de planification", STRING),
    ("modalite_de_la_mission", "Modalité de la mission", STRING),
    ("cd_finess", "Code FINESS", STRING),
    ("date_reelle_visite", "Date réelle Visite", DATE),
    ("date_reelle_rapport", "Date réelle Rapport", DATE),
    ("nombre_d_ecarts", "Nombre d écarts", INT),
    ("nombre_de_remarques", "Nombre de remarques", INT),
    ("injonction", "Injonction", INT),
    ("prescription", "Prescription", INT),
    ("recommandation", "Recommandation", INT),
    ("saisine_cng", "Saisine CNG", INT),
    ("saisine_juridiction_ordinale", "Saisine juridiction/ordinale", INT),
    ("saisine_parquet", "Saisine parquet", INT),
    ("autre_saisine", "Autre saisine", INT),
    ("statut_de_la_mission", "Statut de la mission", STRING),
]
INSPECTIONS_CONTRACT = [(name, dtype) for _, name, dtype in INSPECTIONS_COLUMNS]

INCIDENT_DATE_COLUMNS = ["date_reception", "date_cloture"]
INCIDENTS_CONTRACT = [
    (c.upper(), DATE if c in INCIDENT_DATE_COLUMNS else BOOLEAN if c in INCIDENT_FLAGS else STRING)
    for c in INCIDENT_COLUMNS
]

# Format checks of the exported reports: (report, column, check).
REPORT_FORMAT_CHECKS = [
    ("inspections_report", "Date réelle Visite", "date_format"),
    ("inspections_report", "Date réelle Rapport", "date_format"),
    ("incidents_report", "DATE_RECEPTION", "date_format"),
    ("incidents_report", "DATE_CLOTURE", "date_format"),
    ("incidents_report", "EST_EIGS", "bool_format"),
    ("incidents_report", "RECLAMATION", "bool_format"),
]

REPORT_CONTRACTS = {
    "complaints_report": COMPLAINTS_CONTRACT,
    "inspections_report": INSPECTIONS_CONTRACT,
    "incidents_report": INCIDENTS_CONTRACT,
}
