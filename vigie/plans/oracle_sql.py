"""SQL (DuckDB dialect) stating what many jobs return.

Each constant is a query over the feed tables registered as views under their
table names. The tests run them next to the Spark jobs and compare results.
They are written independently of the DataFrame code so that a misreading in
one shows up as a difference.
"""

from __future__ import annotations

from vigie.schemas import CLOSED_STATUS, OPEN_STATUSES, REASON_RULES, STATUS_PREFIXES

# Unicode spaces as DuckDB characters, for trim(x, characters).
_SPACES = " || ".join(
    f"chr({c})" for c in [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]
)
_OPEN = ", ".join(f"'{s}'" for s in OPEN_STATUSES)
_FIRST_CODE = "CASE " + " ".join(f"WHEN piece LIKE '{p}' THEN '{c}'" for c, p in REASON_RULES) + " END"


def _current(table: str, key: str) -> str:
    return (
        f"(SELECT * FROM {table} t WHERE t.{key} IS NULL OR t.date_ingestion = "
        f"(SELECT max(u.date_ingestion) FROM {table} u WHERE u.{key} = t.{key}))"
    )


_BASE = f"""
base AS (
  SELECT numero_de_la_reclamation AS num, n_finess_rpps AS raw,
         substr(date_de_reception_a_l_ars, 1, 4) AS yt,
         CASE WHEN statut_de_la_reclamation IN ({_OPEN}) THEN 'en cours'
              WHEN statut_de_la_reclamation = '{CLOSED_STATUS}' THEN 'clot' END AS st,
         CASE WHEN trim(motifs_igas_sortie, {_SPACES}) <> '' THEN motifs_igas_sortie
              ELSE motifs_igas_entree END AS reasons
  FROM {_current('complaint_history', 'numero_de_la_reclamation')}
)"""

_REPORT_CELLS = ",\n  ".join(
    f"CAST(max(CASE WHEN st = '{label}' THEN n END) AS INTEGER) AS {prefix}_NB_RECLA_TOTAL, "
    + ", ".join(
        f"CAST(max(CASE WHEN st = '{label}' AND code = '{code}' THEN n END) AS INTEGER) AS {prefix}_NB_RECLA_MOTIF_{code}"
        for code, _ in REASON_RULES
    )
    for label, prefix in STATUS_PREFIXES
)

# Published complaint report.
COMPLAINTS_REPORT_SQL = f"""
WITH {_BASE.strip()},
exploded AS (
  SELECT num, raw, yt, st, unnest(string_split(reasons, '|')) AS p FROM base
  WHERE length(raw) BETWEEN 5 AND 9
),
coded AS (
  SELECT num, raw, yt, st, {_FIRST_CODE} AS code FROM (SELECT *, trim(p, {_SPACES}) AS piece FROM exploded)
),
counts AS (SELECT raw, yt, st, code, count(DISTINCT num) AS n FROM coded GROUP BY raw, yt, st, code)
SELECT raw || yt AS IDENTIFIANT,
  CASE WHEN length(raw) = 8 THEN '0' || raw ELSE raw END AS NDEG_FINESS_RPPS,
  CAST(yt AS INTEGER) AS ANNEE_DE_RECEPTION,
  {_REPORT_CELLS}
FROM counts GROUP BY raw, yt
"""

_AUDIT_TOTALS = ", ".join(
    f"max(CASE WHEN st = '{label}' THEN n END) AS {prefix}_NB_RECLA_TOTAL" for label, prefix in STATUS_PREFIXES
)
_AUDIT_CELLS = ", ".join(
    f"max(CASE WHEN st = '{label}' AND token LIKE '{pattern}' THEN n END) AS {prefix}_NB_RECLA_MOTIF_{code}"
    for label, prefix in STATUS_PREFIXES
    for code, pattern in REASON_RULES
)
_ANY_RULE = " OR ".join(f"token LIKE '{p}'" for _, p in REASON_RULES)
_AUDIT_SELECT = ", ".join(
    f"CAST({prefix}_NB_RECLA_TOTAL AS BIGINT) AS {prefix}_NB_RECLA_TOTAL, "
    + ", ".join(f"CAST({prefix}_NB_RECLA_MOTIF_{c} AS BIGINT) AS {prefix}_NB_RECLA_MOTIF_{c}" for c, _ in REASON_RULES)
    for _, prefix in STATUS_PREFIXES
)

# Audit twin of the complaint report.
COMPLAINTS_AUDIT_REPORT_SQL = f"""
WITH {_BASE.strip()},
totals AS (
  SELECT raw, yt, raw || yt AS identifiant, {_AUDIT_TOTALS}
  FROM (SELECT raw, yt, st, count(DISTINCT num) AS n FROM base GROUP BY raw, yt, st) GROUP BY raw, yt
),
tokens AS (
  SELECT DISTINCT num, token FROM (
    SELECT num, trim(unnest(string_split(reasons, '|')), {_SPACES}) AS token FROM base WHERE num IS NOT NULL
  ) WHERE token <> '' AND ({_ANY_RULE})
),
per_token AS (
  SELECT b.raw, b.yt, b.st, t.token, count(DISTINCT t.num) AS n
  FROM tokens t JOIN base b ON t.num = b.num GROUP BY b.raw, b.yt, b.st, t.token
),
cells AS (SELECT raw || yt AS identifiant, {_AUDIT_CELLS} FROM per_token GROUP BY raw, yt)
SELECT totals.identifiant,
  CASE WHEN length(raw) = 8 THEN '0' || raw ELSE raw END AS NDEG_FINESS_RPPS,
  yt AS annee_de_reception,
  {_AUDIT_SELECT}
FROM totals LEFT JOIN cells ON totals.identifiant = cells.identifiant
WHERE length(raw) BETWEEN 5 AND 9
"""


# ---------------------------------------------------------------------------
# Helpers for the SQL below.
# ---------------------------------------------------------------------------


def _trim(x: str) -> str:
    return f"trim({x}, {_SPACES})"


def _pad(x: str) -> str:
    return f"(CASE WHEN length({x}) = 8 THEN '0' || {x} ELSE {x} END)"


def _iso_strict(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = '--' THEN NULL ELSE CAST(substr({x}, 1, 10) AS DATE) END)"


def _iso_try(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(substr({x}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(substr({x}, 1, 10) AS DATE) END)"
    )


def _dmy(x: str) -> str:
    return _iso_strict(f"(substr({x}, 7, 4) || '-' || substr({x}, 4, 2) || '-' || substr({x}, 1, 2))")


def _flag(x: str) -> str:
    return f"(CASE lower({_trim(x)}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def _valid(x: str) -> str:
    return f"(length({x}) BETWEEN 5 AND 9)"


_REASONS = f"(CASE WHEN {_trim('motifs_igas_sortie')} <> '' THEN motifs_igas_sortie ELSE motifs_igas_entree END)"
_CUR_COMPLAINTS = _current("complaint_history", "numero_de_la_reclamation")
_CUR_INCIDENTS = _current("incident_history", "numero_sivss")
_CUR_MISSIONS = _current("mission_history", "identifiant_de_la_mission")
_CUR_DECISIONS = _current("decision_history", "identifiant_de_la_mission")
_OPEN_TEST = f"statut_de_la_reclamation IN ({_OPEN})"
_CLOSED_TEST = f"statut_de_la_reclamation = '{CLOSED_STATUS}'"


def _first_code(x: str) -> str:
    return "CASE " + " ".join(f"WHEN {x} LIKE '{p}' THEN '{c}'" for c, p in REASON_RULES) + " END"


_RULES_VALUES = ", ".join(f"('{c}', '{p}')" for c, p in REASON_RULES)

# ---------------------------------------------------------------------------
# Complaints.
# ---------------------------------------------------------------------------

# Long form of the published complaint report.
COMPLAINT_REASON_COUNTS_SQL = f"""
WITH {_BASE.strip()},
exploded AS (
  SELECT num, raw, yt, st, unnest(string_split(reasons, '|')) AS p FROM base WHERE length(raw) BETWEEN 5 AND 9
),
coded AS (SELECT num, raw, yt, st, {_first_code(_trim('p'))} AS code FROM exploded)
SELECT raw AS n_finess_rpps, CAST(yt AS INTEGER) AS annee_de_reception, st AS statut, code AS code_motif,
       count(DISTINCT num) AS nb_reclamations
FROM coded GROUP BY raw, yt, st, code
"""

_COUNT_COLUMNS = [
    name
    for _, prefix in STATUS_PREFIXES
    for name in [f"{prefix}_NB_RECLA_TOTAL"] + [f"{prefix}_NB_RECLA_MOTIF_{c}" for c, _ in REASON_RULES]
]

# First rows of the published report in the documented order.
PREVIEW_SQL = f"""
SELECT * FROM ({COMPLAINTS_REPORT_SQL}) r
ORDER BY IDENTIFIANT NULLS LAST, NDEG_FINESS_RPPS NULLS LAST, ANNEE_DE_RECEPTION NULLS LAST,
  {", ".join(f"{c} NULLS LAST" for c in _COUNT_COLUMNS)}
LIMIT 20
"""

_CASE_PUB = "CASE c.count_column " + " ".join(f"WHEN '{n}' THEN CAST(p.{n} AS BIGINT)" for n in _COUNT_COLUMNS) + " END"
_CASE_AUD = "CASE c.count_column " + " ".join(f"WHEN '{n}' THEN a.{n}" for n in _COUNT_COLUMNS) + " END"

# Count cells where the published report and the audit twin differ.
RECONCILE_REPORTS_SQL = f"""
WITH pub AS ({COMPLAINTS_REPORT_SQL}), aud AS ({COMPLAINTS_AUDIT_REPORT_SQL}),
keys AS (SELECT IDENTIFIANT AS identifiant FROM pub WHERE IDENTIFIANT IS NOT NULL
         UNION SELECT identifiant FROM aud WHERE identifiant IS NOT NULL),
cols AS (SELECT unnest([{", ".join(f"'{n}'" for n in _COUNT_COLUMNS)}]) AS count_column),
cells AS (
  SELECT k.identifiant, c.count_column, {_CASE_PUB} AS published, {_CASE_AUD} AS audit
  FROM keys k CROSS JOIN cols c
  LEFT JOIN pub p ON p.IDENTIFIANT = k.identifiant
  LEFT JOIN aud a ON a.identifiant = k.identifiant
)
SELECT * FROM cells WHERE published IS DISTINCT FROM audit
"""

# Exit reasons, raw and trimmed.
TRIM_SPACES_SQL = f"SELECT motifs_igas_sortie AS raw, {_trim('motifs_igas_sortie')} AS trimmed FROM complaint_history"

_TOKENS = f"""
parts AS (
  SELECT numero_de_la_reclamation, date_ingestion, string_split({_REASONS}, '|') AS l FROM complaint_history
),
indexed AS (
  SELECT numero_de_la_reclamation, date_ingestion, unnest(generate_series(1, len(l))) AS position, unnest(l) AS p
  FROM parts
),
tokens AS (
  SELECT numero_de_la_reclamation, date_ingestion, CAST(position AS INTEGER) AS position, {_trim('p')} AS token
  FROM indexed
)"""

# Every non-empty reason token of every row, with its position in the list.
REASON_TOKENS_SQL = f"WITH {_TOKENS.strip()} SELECT * FROM tokens WHERE token <> ''"

# Distinct tokens, their first-match code and occurrences.
CLASSIFY_FIRST_MATCH_SQL = f"""
WITH {_TOKENS.strip()}
SELECT token, {_first_code('token')} AS code, count(*) AS occurrences FROM tokens WHERE token <> '' GROUP BY token
"""

# Distinct tokens with every code they match.
CLASSIFY_ALL_MATCHES_SQL = f"""
WITH {_TOKENS.strip()}, rules(code, pattern) AS (VALUES {_RULES_VALUES})
SELECT DISTINCT t.token, r.code FROM tokens t JOIN rules r ON t.token LIKE r.pattern WHERE t.token <> ''
"""

# Distinct current complaints per reception month and first-match code.
COMPLAINT_REASON_MONTHLY_SQL = f"""
WITH cur AS {_CUR_COMPLAINTS},
b AS (SELECT numero_de_la_reclamation AS num, date_trunc('month', {_iso_try('date_de_reception_a_l_ars')}) AS month,
             {_REASONS} AS reasons FROM cur),
e AS (SELECT num, month, unnest(string_split(reasons, '|')) AS p FROM b WHERE month IS NOT NULL)
SELECT CAST(month AS DATE) AS month, {_first_code(_trim('p'))} AS code_motif, count(DISTINCT num) AS complaints
FROM e GROUP BY 1, 2
"""

# Distinct current complaints per department and year, open and closed.
DEPARTMENT_YEAR_SUMMARY_SQL = f"""
SELECT departement_de_la_reclamation AS department,
       CAST(substr(date_de_reception_a_l_ars, 1, 4) AS INTEGER) AS year,
       count(DISTINCT numero_de_la_reclamation) AS complaints,
       count(DISTINCT CASE WHEN {_OPEN_TEST} THEN numero_de_la_reclamation END) AS open,
       count(DISTINCT CASE WHEN {_CLOSED_TEST} THEN numero_de_la_reclamation END) AS closed
FROM {_CUR_COMPLAINTS} cur GROUP BY 1, 2
"""

# Late and unreadable reception dates per load.
LATE_ARRIVALS_BY_LOAD_SQL = f"""
SELECT date_ingestion, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', {_iso_try('date_de_reception_a_l_ars')}, date_ingestion) > 90) AS late_rows,
  count(*) FILTER (WHERE {_iso_try('date_de_reception_a_l_ars')} IS NULL) AS unknown_rows,
  count(DISTINCT numero_de_la_reclamation) AS complaints
FROM complaint_history GROUP BY date_ingestion
"""

_PER_LOAD = f"""
per AS (
  SELECT numero_de_la_reclamation AS num, date_ingestion AS di,
         coalesce(bool_or({_OPEN_TEST}), false) AS o, coalesce(bool_or({_CLOSED_TEST}), false) AS c
  FROM complaint_history WHERE numero_de_la_reclamation IS NOT NULL GROUP BY 1, 2
)"""

# Backlog at every load, by brute force over (load, number) pairs.
OPEN_BACKLOG_BY_LOAD_SQL = f"""
WITH {_PER_LOAD.strip()},
loads AS (SELECT DISTINCT date_ingestion AS d FROM complaint_history),
latest AS (SELECT l.d, p.num, max(p.di) AS di FROM loads l JOIN per p ON p.di <= l.d GROUP BY l.d, p.num)
SELECT l.d AS as_of,
  count(*) FILTER (WHERE p.o) AS open,
  count(*) FILTER (WHERE NOT p.o AND p.c) AS closed,
  count(*) FILTER (WHERE NOT p.o AND NOT p.c) AS other
FROM loads l LEFT JOIN latest t ON t.d = l.d LEFT JOIN per p ON p.num = t.num AND p.di = t.di
GROUP BY l.d
"""

# Status validity periods per complaint.
COMPLAINT_STATUS_HISTORY_SQL = f"""
WITH per AS (
  SELECT numero_de_la_reclamation AS num, date_ingestion AS di,
         coalesce(list_sort(list_distinct(list(statut_de_la_reclamation) FILTER (WHERE statut_de_la_reclamation IS NOT NULL))), []) AS statuses
  FROM complaint_history WHERE numero_de_la_reclamation IS NOT NULL GROUP BY 1, 2
)
SELECT num AS numero_de_la_reclamation, di AS valid_from, lead(di) OVER w AS valid_to, statuses,
       CASE WHEN lag(di) OVER w IS NULL THEN true ELSE statuses <> lag(statuses) OVER w END AS changed
FROM per WINDOW w AS (PARTITION BY num ORDER BY di)
"""

# Reception-to-closure delays per reason code, exact median.
CLOSURE_DELAY_BY_REASON_SQL = f"""
WITH c AS (
  SELECT numero_de_la_reclamation AS num,
         date_diff('day', {_iso_try('date_de_reception_a_l_ars')}, {_iso_try('date_de_cloture')}) AS delay,
         {_REASONS} AS reasons
  FROM {_CUR_COMPLAINTS} cur
  WHERE {_CLOSED_TEST} AND numero_de_la_reclamation IS NOT NULL
),
e AS (SELECT num, delay, unnest(string_split(reasons, '|')) AS p FROM c WHERE delay IS NOT NULL),
pc AS (SELECT {_first_code(_trim('p'))} AS code, num, min(delay) AS delay FROM e GROUP BY 1, 2),
ranked AS (
  SELECT code, delay, count(*) OVER (PARTITION BY code ORDER BY delay RANGE UNBOUNDED PRECEDING) AS le,
         count(*) OVER (PARTITION BY code) AS n
  FROM pc
)
SELECT s.code AS code_motif, s.complaints, m.median_days, s.avg_days
FROM (SELECT code, count(*) AS complaints, avg(delay) AS avg_days FROM pc GROUP BY code) s
JOIN (SELECT code, CAST(min(delay) AS INTEGER) AS median_days FROM ranked WHERE le * 2 >= n GROUP BY code) m
  ON m.code IS NOT DISTINCT FROM s.code
"""

_Q_CHECKS = {
    "no_number": "numero_de_la_reclamation IS NULL",
    "bad_facility": "n_finess_rpps IS NULL OR NOT (length(n_finess_rpps) BETWEEN 5 AND 9)",
    "bad_reception_date": "date_de_reception_a_l_ars IS NULL OR NOT coalesce(regexp_full_match(substr(date_de_reception_a_l_ars, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(date_de_reception_a_l_ars, 1, 10) AS DATE) IS NOT NULL, false)",
    "bad_status": f"NOT coalesce(statut_de_la_reclamation IN ({_OPEN}, '{CLOSED_STATUS}'), false)",
}

# Rows per quarantine reason and clean rows.
QUARANTINE_INVALID_COMPLAINTS_SQL = (
    " UNION ALL ".join(
        f"SELECT '{r}' AS reason, count(*) FILTER (WHERE {cond}) AS rows FROM complaint_history" for r, cond in _Q_CHECKS.items()
    )
    + " UNION ALL SELECT 'clean', count(*) FILTER (WHERE NOT ("
    + " OR ".join(f"({c})" for c in _Q_CHECKS.values())
    + ")) FROM complaint_history"
)


def feed_profile_sql(columns: list[str], text_columns: set[str]) -> str:
    """NULLs, blanks and distinct values of every column of complaint_history."""
    parts = []
    for c in columns:
        blanks = f"count(*) FILTER (WHERE {_trim(c)} = '')" if c in text_columns else "0"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls, {blanks} AS blanks, "
            f"count(DISTINCT {c}) AS distinct_values FROM complaint_history"
        )
    return " UNION ALL ".join(parts)


def date_text_profile_sql(columns: list[str]) -> str:
    """Rows per date_ column of complaint_history and text form."""
    parts = " UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS v FROM complaint_history" for c in columns)
    dmy = "(substr(v, 7, 4) || '-' || substr(v, 4, 2) || '-' || substr(v, 1, 2))"
    form = f"""CASE WHEN v IS NULL THEN 'null'
      WHEN {_trim('v')} = '' THEN 'empty'
      WHEN regexp_full_match(v, '(?s)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( .*)?') AND TRY_CAST(substr(v, 1, 10) AS DATE) IS NOT NULL THEN 'iso'
      WHEN regexp_full_match(v, '(?s)[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}( .*)?') AND TRY_CAST({dmy} AS DATE) IS NOT NULL THEN 'day_first'
      ELSE 'other' END"""
    return f'SELECT col AS "column", {form} AS form, count(*) AS rows FROM ({parts}) GROUP BY 1, 2'


# ---------------------------------------------------------------------------
# Facilities.
# ---------------------------------------------------------------------------

_FEED_IDS = """
SELECT 'c' AS f, n_finess_rpps AS raw FROM complaint_history
UNION ALL SELECT 'i', declarant_organisme_numero_finess FROM incident_history
UNION ALL SELECT 'm', finess_geographique FROM mission_history"""

# Inventory of raw facility ids.
FACILITY_ID_NORMALIZATION_SQL = f"""
SELECT raw AS raw_id, {_pad('raw')} AS padded_id,
  CASE WHEN length(raw) BETWEEN 5 AND 9 THEN 'finess' WHEN length(raw) > 9 THEN 'rpps' ELSE 'invalid' END AS kind,
  count(*) FILTER (WHERE f = 'c') AS complaint_rows, count(*) FILTER (WHERE f = 'i') AS incident_rows,
  count(*) FILTER (WHERE f = 'm') AS mission_rows
FROM ({_FEED_IDS}) WHERE raw IS NOT NULL GROUP BY raw
"""

# Padded ids with several raw spellings.
FACILITY_ID_VARIANTS_SQL = f"""
SELECT {_pad('n_finess_rpps')} AS padded_id, list_sort(list_distinct(list(n_finess_rpps))) AS raw_forms, count(*) AS rows
FROM complaint_history WHERE {_valid('n_finess_rpps')} GROUP BY 1 HAVING count(DISTINCT n_finess_rpps) >= 2
"""

# Registry coverage per feed.
REGISTRY_MATCH_RATE_SQL = f"""
WITH ids AS (SELECT CASE f WHEN 'c' THEN 'complaints' WHEN 'i' THEN 'incidents' ELSE 'missions' END AS feed, raw FROM ({_FEED_IDS})),
marked AS (
  SELECT feed, raw IS NOT NULL AND {_valid('raw')} AS valid,
         EXISTS (SELECT 1 FROM facility_registry r WHERE r.finess = {_pad('raw')}) AS known
  FROM ids
)
SELECT feed, count(*) AS rows, count(*) FILTER (WHERE valid AND known) AS matched_rows,
       count(*) FILTER (WHERE valid AND NOT known) AS unmatched_rows, count(*) FILTER (WHERE NOT coalesce(valid, false)) AS invalid_rows
FROM marked GROUP BY feed
"""

# Complaints, incidents and missions per facility and year.
FACILITY_YEAR_ACTIVITY_SQL = f"""
WITH u AS (
  SELECT 'c' AS f, n_finess_rpps AS raw, CAST(substr(date_de_reception_a_l_ars, 1, 4) AS INTEGER) AS yr,
         numero_de_la_reclamation AS num FROM {_CUR_COMPLAINTS} a
  UNION ALL SELECT 'i', declarant_organisme_numero_finess, CAST(year({_iso_strict('date_reception')}) AS INTEGER), numero_sivss
         FROM {_CUR_INCIDENTS} b
  UNION ALL SELECT 'm', finess_geographique, CAST(year({_dmy('date_reelle_visite')}) AS INTEGER), identifiant_de_la_mission
         FROM {_CUR_MISSIONS} c
)
SELECT {_pad('raw')} AS facility_id, yr AS year,
  count(DISTINCT num) FILTER (WHERE f = 'c') AS complaints, count(DISTINCT num) FILTER (WHERE f = 'i') AS incidents,
  count(DISTINCT num) FILTER (WHERE f = 'm') AS missions
FROM u WHERE {_valid('raw')} AND yr IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT num) > 0
"""

# The twenty facilities with the most current complaints.
TOP_FACILITIES_BY_COMPLAINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY complaints DESC, facility_id) AS INTEGER) AS rank, facility_id, complaints
FROM (SELECT {_pad('n_finess_rpps')} AS facility_id, count(DISTINCT numero_de_la_reclamation) AS complaints
      FROM {_CUR_COMPLAINTS} c WHERE {_valid('n_finess_rpps')} GROUP BY 1)
ORDER BY complaints DESC, facility_id LIMIT 20
"""

_CITATIONS = f"""
cit AS (
  SELECT numero_de_la_reclamation AS a, {_trim('x')} AS b
  FROM (SELECT numero_de_la_reclamation, unnest(string_split(numeros_de_signalements_associes, ',')) AS x
        FROM complaint_history WHERE numero_de_la_reclamation IS NOT NULL)
)"""


def _components(edges: str) -> str:
    """Brute-force connected components by recursive reachability over ``edges`` (a, b)."""
    return f"""
e2 AS (SELECT a, b FROM ({edges}) UNION SELECT b, a FROM ({edges})),
reach(node, r) AS (SELECT a, a FROM e2 UNION SELECT reach.node, e2.b FROM reach JOIN e2 ON reach.r = e2.a),
comp AS (SELECT node, min(r) AS component FROM reach GROUP BY node),
sized AS (SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM comp)"""


# Connected cases of complaints and cited incidents.
COMPLAINT_INCIDENT_COMPONENTS_SQL = f"""
WITH RECURSIVE {_CITATIONS.strip()},
{_components("SELECT a, b FROM cit WHERE b <> ''").strip()}
SELECT node, CASE WHEN node IN (SELECT a FROM cit WHERE b <> '') THEN 'complaint' ELSE 'incident' END AS kind,
       component, size
FROM sized
"""

# Establishments and entities linked by decisions.
FACILITY_ENTITY_GROUPS_SQL = f"""
WITH RECURSIVE d AS (
  SELECT {_pad('finess_geographique')} AS a, {_pad('finess_de_rattcahement')} AS b FROM decision_history
  WHERE finess_geographique IS NOT NULL AND finess_de_rattcahement IS NOT NULL
),
{_components("SELECT a, b FROM d").strip()}
SELECT node, component AS group_id, size FROM sized
"""

# ---------------------------------------------------------------------------
# Incidents.
# ---------------------------------------------------------------------------


def _incident_select() -> str:
    from vigie.schemas import INCIDENT_COLUMNS, INCIDENT_DATE_COLUMNS, INCIDENT_FLAGS

    out = []
    for c in INCIDENT_COLUMNS:
        expr = _iso_strict(c) if c in INCIDENT_DATE_COLUMNS else _flag(c) if c in INCIDENT_FLAGS else c
        out.append(f"{expr} AS {c.upper()}")
    return ", ".join(out)


_AS_OF = "(SELECT max(date_ingestion) FROM incident_history)"

# Incident report up to the last completed quarter.
INCIDENTS_REPORT_SQL = f"""
SELECT {_incident_select()} FROM {_CUR_INCIDENTS} cur
WHERE {_iso_strict('date_reception')} < date_trunc('quarter', {_AS_OF})
"""


def _as_text(sql: str) -> str:
    from vigie.schemas import INCIDENT_COLUMNS

    return "SELECT " + ", ".join(f"CAST({c.upper()} AS VARCHAR) AS {c.upper()}" for c in INCIDENT_COLUMNS) + f" FROM ({sql})"


# The incident report as the text its CSV export holds.
CSV_EXPORT_SQL = _as_text(INCIDENTS_REPORT_SQL)

# Closed within 2022-2024 or still open.
FILTER_PERIOD_OR_OPEN_SQL = f"""
SELECT numero_sivss, {_iso_strict('date_cloture')} AS date_cloture, etat FROM {_CUR_INCIDENTS} cur
WHERE {_iso_strict('date_cloture')} IS NULL OR {_iso_strict('date_cloture')} BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
"""

# Reports and serious reports per completed quarter and family.
INCIDENT_QUARTERLY_COUNTS_SQL = f"""
WITH r AS (
  SELECT date_trunc('quarter', {_iso_strict('date_reception')}) AS q, famille_principale, numero_sivss, {_flag('est_eigs')} AS f
  FROM {_CUR_INCIDENTS} cur
)
SELECT CAST(q AS DATE) AS quarter_start, famille_principale, count(DISTINCT numero_sivss) AS reports,
       count(DISTINCT numero_sivss) FILTER (WHERE f) AS serious
FROM r WHERE q IS NOT NULL AND q < date_trunc('quarter', {_AS_OF}) GROUP BY 1, 2
"""

# Raw flag values and how they read.
INCIDENT_FLAG_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS flag, {f} AS raw_value, {_flag(f)} AS parsed, count(*) AS rows FROM incident_history GROUP BY {f}"
    for f in ["est_eigs", "reclamation", "declarant_est_anonyme", "survenue_cas_collectivite"]
)

# Complaint flag of current incidents against actual citations.
INCIDENT_COMPLAINT_LINKS_SQL = f"""
WITH cited AS (
  SELECT {_trim('x')} AS b FROM (SELECT unnest(string_split(numeros_de_signalements_associes, ',')) AS x FROM complaint_history)
)
SELECT {_flag('reclamation')} AS flag,
       EXISTS (SELECT 1 FROM cited WHERE cited.b = cur.numero_sivss) AS cited,
       count(DISTINCT numero_sivss) AS incidents
FROM {_CUR_INCIDENTS} cur GROUP BY 1, 2
"""




# ---------------------------------------------------------------------------
# Inspections.
# ---------------------------------------------------------------------------


def _inspection_select() -> str:
    from vigie.schemas import INSPECTIONS_COLUMNS

    out = []
    for src, name, _ in INSPECTIONS_COLUMNS:
        if src == "cd_finess":
            expr = _pad("finess_geographique")
        elif src in ("date_reelle_visite", "date_reelle_rapport"):
            expr = _dmy(src)
        else:
            expr = src
        out.append(f'{expr} AS "{name}"')
    return ", ".join(out)


# Distinct current missions with a facility code.
INSPECTIONS_REPORT_SQL = f"""
SELECT DISTINCT {_inspection_select()} FROM {_CUR_MISSIONS} m WHERE {_pad('finess_geographique')} <> ''
"""

# Missions with their decisions.
MISSION_DECISION_DETAIL_SQL = f"""
SELECT m.identifiant_de_la_mission, d.type_de_decision, d.theme_decision, d.nombre_de_decisions, d.statut_de_decision,
       {_pad('d.finess_geographique')} AS finess_geographique, {_pad('d.finess_de_rattcahement')} AS finess_de_rattcahement
FROM {_CUR_MISSIONS} m LEFT JOIN {_CUR_DECISIONS} d ON m.identifiant_de_la_mission = d.identifiant_de_la_mission
"""

# Current missions and decisions per mission type and decision status.
MISSION_DECISION_SUMMARY_SQL = f"""
SELECT m.type_de_mission, d.statut_de_decision, count(DISTINCT m.identifiant_de_la_mission) AS missions,
       count(d.identifiant_de_la_mission) AS decision_rows, sum(d.nombre_de_decisions) AS decisions
FROM {_CUR_MISSIONS} m LEFT JOIN {_CUR_DECISIONS} d ON m.identifiant_de_la_mission = d.identifiant_de_la_mission
GROUP BY 1, 2
"""

# Decisions per legal entity and type.
LEGAL_ENTITY_ROLLUP_SQL = f"""
SELECT {_pad('finess_de_rattcahement')} AS entity_id, type_de_decision, count(*) AS decision_rows,
       sum(nombre_de_decisions) AS decisions, count(DISTINCT identifiant_de_la_mission) AS missions,
       count(DISTINCT {_pad('finess_geographique')}) AS establishments
FROM {_CUR_DECISIONS} d GROUP BY 1, 2
"""


def _slots() -> str:
    parts = []
    for n in range(1, 11):
        t = f"temps_total_agent_{n}"
        time = f"CAST({t} AS DOUBLE)" if n <= 5 else f"CAST(TRY_CAST({t} AS DECIMAL(38, 10)) AS DOUBLE)"
        parts.append(
            f"SELECT identifiant_de_la_mission AS id, nom_agent_{n} AS nom, profession_agent_{n} AS profession, "
            f"role_mission_agent_{n} AS role, {time} AS t FROM m"
        )
    return " UNION ALL ".join(parts)


# Inspector slots by profession and role.
AGENT_WORKLOAD_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM {_CUR_MISSIONS} c)
SELECT profession, role, count(*) AS slots, count(DISTINCT id) AS missions, coalesce(sum(t), 0) AS total_time
FROM ({_slots()}) WHERE nom IS NOT NULL GROUP BY 1, 2
"""

# Visit-to-report delay per theme.
MISSION_FOLLOWUP_DELAY_SQL = f"""
WITH d AS (
  SELECT code_theme_igas, identifiant_de_la_mission AS id,
         date_diff('day', {_dmy('date_reelle_visite')}, {_dmy('date_reelle_rapport')}) AS delay
  FROM {_CUR_MISSIONS} m
),
pm AS (SELECT code_theme_igas, id, min(delay) AS delay FROM d WHERE delay IS NOT NULL GROUP BY 1, 2)
SELECT code_theme_igas, count(*) AS missions, avg(delay) AS avg_days, CAST(max(delay) AS INTEGER) AS max_days
FROM pm GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Loads, ledger and landing files.
# ---------------------------------------------------------------------------

_HISTORIES = ["complaint_history", "incident_history", "mission_history", "decision_history"]

# Rows per loaded table and in all.
CHECK_LOAD_SQL = (
    " UNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*) AS rows, count(*) > 0 AS passed FROM {t}" for t in _HISTORIES)
    + " UNION ALL SELECT 'all', sum(n), sum(n) > 0 FROM ("
    + " UNION ALL ".join(f"SELECT count(*) AS n FROM {t}" for t in _HISTORIES)
    + ")"
)

# Rows of the histories and the exported reports.
ROW_COUNTS_SQL = (
    " UNION ALL ".join(f"SELECT '{t}' AS relation, count(*) AS rows FROM {t}" for t in _HISTORIES)
    + f" UNION ALL SELECT 'complaints_report', count(*) FROM ({COMPLAINTS_REPORT_SQL})"
    + f" UNION ALL SELECT 'inspections_report', count(*) FROM ({INSPECTIONS_REPORT_SQL})"
    + f" UNION ALL SELECT 'incidents_report', count(*) FROM ({INCIDENTS_REPORT_SQL})"
)

# Most recently ingested row per file type.
LEDGER_LATEST_DATES_SQL = """
SELECT file_type, extracted_date, ingestion_timestamp, files FROM (
  SELECT *, row_number() OVER (PARTITION BY file_type ORDER BY ingestion_timestamp DESC NULLS LAST,
                               extracted_date DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY file_type) AS files
  FROM file_ledger
) WHERE rn = 1
"""


def _feeds_values() -> str:
    from vigie.schemas import PICKUP_FEEDS

    return ", ".join(f"('{d}', '{k}', '{s}', '{t}')" for d, k, s, t in PICKUP_FEEDS)


_MATCHED = f"""
feeds(directory, keyword, suffix, target) AS (VALUES {_feeds_values()}),
m AS (
  SELECT f.target, l.file_name, l.modified_at FROM landing_files l JOIN feeds f
  ON l.directory = f.directory AND contains(l.file_name, f.keyword) AND ends_with(l.file_name, f.suffix)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY modified_at DESC, file_name DESC) AS rn,
         count(*) OVER (PARTITION BY target) AS files_seen
  FROM m
)"""

# Newest landing file per configured feed.
DAILY_FEED_PICKUP_SQL = f"WITH {_MATCHED.strip()} SELECT target, file_name, modified_at FROM ranked WHERE rn = 1"


# Export names dated by the newest ingested source file, else today.
DATED_EXPORT_SQL = f"""
WITH reports(report, file_type, prefix) AS (
  VALUES ('complaints_report', 'sirec', 'sirec'), ('inspections_report', 'siicea_missions_real', 'siicea'),
         ('incidents_report', 'sivss', 'sivss')
),
latest AS ({LEDGER_LATEST_DATES_SQL})
SELECT r.report, r.prefix || '_' || strftime(coalesce(l.extracted_date, current_date), '%Y%m%d') || '.csv' AS file_name,
       CAST(coalesce(l.extracted_date, current_date) AS DATE) AS source_date
FROM reports r LEFT JOIN latest l ON l.file_type = r.file_type
"""




# Rows copied to each reporting-store target.
COPY_TABLES_SQL = " UNION ALL ".join(
    [
        f"SELECT '{target}' AS target, count(*) AS rows FROM {_current(table, key)} x"
        for target, table, key in [
            ("sa_sirec", "complaint_history", "numero_de_la_reclamation"),
            ("sa_sivss", "incident_history", "numero_sivss"),
            ("sa_siicea_missions_real", "mission_history", "identifiant_de_la_mission"),
            ("sa_siicea_decisions", "decision_history", "identifiant_de_la_mission"),
        ]
    ]
    + [
        f"SELECT '{target}', count(*) FROM {table}"
        for target, table in [
            ("zsa_sirec", "complaint_history"),
            ("zsa_sivss", "incident_history"),
            ("zsa_siicea_missions_real", "mission_history"),
            ("zsa_siicea_decisions", "decision_history"),
        ]
    ]
)

# Manifest of the daily publication.
PUBLISH_REPORTS_SQL = f"""
WITH names AS ({DATED_EXPORT_SQL}), counts AS (
  SELECT 'complaints_report' AS report, count(*) AS row_count FROM ({COMPLAINTS_REPORT_SQL})
  UNION ALL SELECT 'inspections_report', count(*) FROM ({INSPECTIONS_REPORT_SQL})
  UNION ALL SELECT 'incidents_report', count(*) FROM ({INCIDENTS_REPORT_SQL})
)
SELECT names.report, names.file_name, counts.row_count FROM names JOIN counts USING (report)
"""


def _complaint_feed_columns() -> tuple[list[str], set[str]]:
    from vigie.schemas import COMPLAINT_HISTORY

    names = [f.name for f in COMPLAINT_HISTORY.fields]
    text = {f.name for f in COMPLAINT_HISTORY.fields if f.dataType.simpleString() == "string"}
    return names, text


# Profile of every complaint feed column.
FEED_PROFILE_SQL = feed_profile_sql(*_complaint_feed_columns())

# Date text forms of the complaint feed's date_ columns.
DATE_TEXT_PROFILE_SQL = date_text_profile_sql([c for c in _complaint_feed_columns()[0] if c.startswith("date_")])
