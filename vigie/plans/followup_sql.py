"""DuckDB SQL stating the results of :mod:`vigie.plans.followup` by plain pairing of rows."""

_ROWS = """
WITH complaints AS (
  SELECT DISTINCT CASE WHEN length(n_finess_rpps) = 8 THEN '0' || n_finess_rpps ELSE n_finess_rpps END AS facility_id,
         numero_de_la_reclamation AS number, try_cast(left(date_de_reception_a_l_ars, 10) AS date) AS day
  FROM complaint_history t
  WHERE length(n_finess_rpps) BETWEEN 5 AND 9 AND regexp_full_match(left(date_de_reception_a_l_ars, 10), '\\d{4}-\\d\\d-\\d\\d')
    AND date_ingestion = (SELECT max(u.date_ingestion) FROM complaint_history u WHERE u.numero_de_la_reclamation = t.numero_de_la_reclamation)
),
incidents AS (
  SELECT DISTINCT CASE WHEN length(declarant_organisme_numero_finess) = 8 THEN '0' ELSE '' END || declarant_organisme_numero_finess AS facility_id,
         famille_principale, numero_sivss AS number, try_cast(left(date_reception, 10) AS date) AS day,
         coalesce(lower(trim(est_eigs)) = 'true', false) AS serious
  FROM incident_history t
  WHERE length(declarant_organisme_numero_finess) BETWEEN 5 AND 9 AND regexp_full_match(left(date_reception, 10), '\\d{4}-\\d\\d-\\d\\d')
    AND date_ingestion = (SELECT max(u.date_ingestion) FROM incident_history u WHERE u.numero_sivss = t.numero_sivss)
),
visits AS (
  SELECT DISTINCT identifiant_de_la_mission,
         CASE WHEN length(finess_geographique) = 8 THEN '0' || finess_geographique ELSE finess_geographique END AS facility_id,
         try_strptime(left(date_reelle_visite, 10), '%d/%m/%Y')::date AS visit_date
  FROM mission_history t
  WHERE length(finess_geographique) BETWEEN 5 AND 9 AND try_strptime(left(date_reelle_visite, 10), '%d/%m/%Y') IS NOT NULL
    AND (identifiant_de_la_mission IS NULL OR date_ingestion =
      (SELECT max(u.date_ingestion) FROM mission_history u WHERE u.identifiant_de_la_mission = t.identifiant_de_la_mission))
)"""

SIGNALS_SINCE_INSPECTION_SQL = f"""{_ROWS},
last AS (SELECT facility_id, max(visit_date) AS last_visit FROM visits GROUP BY 1),
signals AS (
  SELECT facility_id, 'c' AS kind, number, day FROM complaints WHERE day IS NOT NULL
  UNION ALL SELECT facility_id, 'i', number, day FROM incidents WHERE serious AND day IS NOT NULL
)
SELECT facility_id, (SELECT arg_min(rs, column1) FROM facility_registry WHERE finess = s.facility_id) AS name, last_visit,
       count(DISTINCT number) FILTER (kind = 'c') AS complaints, count(DISTINCT number) FILTER (kind = 'i') AS serious_incidents
FROM signals s LEFT JOIN last USING (facility_id)
WHERE last_visit IS NULL OR day > last_visit
GROUP BY facility_id, last_visit
"""

COMPLAINTS_AROUND_VISITS_SQL = f"""{_ROWS}
SELECT v.identifiant_de_la_mission, v.facility_id, v.visit_date,
       count(DISTINCT number) FILTER (day BETWEEN visit_date - 180 AND visit_date - 1) AS complaints_before,
       count(DISTINCT number) FILTER (day BETWEEN visit_date + 1 AND visit_date + 180) AS complaints_after
FROM visits v LEFT JOIN complaints c ON c.facility_id = v.facility_id
GROUP BY 1, 2, 3
"""

# An episode starts on a day without a report in the seven days before, and ends before the next start.
INCIDENT_EPISODES_SQL = f"""{_ROWS},
r AS (SELECT *, coalesce(famille_principale, '\x01') AS family FROM incidents WHERE day IS NOT NULL),
starts AS (
  SELECT DISTINCT facility_id, family, day AS first_day FROM r a WHERE NOT EXISTS (
    SELECT 1 FROM r b WHERE b.facility_id = a.facility_id AND b.family = a.family AND b.day < a.day AND b.day >= a.day - 7)
),
placed AS (
  SELECT r.*, (SELECT max(first_day) FROM starts s WHERE s.facility_id = r.facility_id AND s.family = r.family AND s.first_day <= r.day) AS first_day
  FROM r
)
SELECT facility_id, famille_principale, first_day, max(day) AS last_day, count(DISTINCT number) AS reports,
       count(DISTINCT number) FILTER (serious) AS serious
FROM placed GROUP BY 1, 2, 3 HAVING count(DISTINCT number) >= 2
"""
