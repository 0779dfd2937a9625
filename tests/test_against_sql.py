"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL.

The SQL is written independently of the DataFrame code, so a misreading in
either shows up as a difference. Runs on the sf0.01 tables and on the tables
with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck_rows
from vigie import jobs
from vigie.plans import followup_sql
from vigie.plans import oracle_sql as sql

CASES = {
    "signals_since_inspection": followup_sql.SIGNALS_SINCE_INSPECTION_SQL,
    "complaints_around_visits": followup_sql.COMPLAINTS_AROUND_VISITS_SQL,
    "incident_episodes": followup_sql.INCIDENT_EPISODES_SQL,
    "complaints_report": sql.COMPLAINTS_REPORT_SQL,
    "complaints_audit_report": sql.COMPLAINTS_AUDIT_REPORT_SQL,
    "complaint_reason_counts": sql.COMPLAINT_REASON_COUNTS_SQL,
    "preview": sql.PREVIEW_SQL,
    "reconcile_reports": sql.RECONCILE_REPORTS_SQL,
    "trim_spaces": sql.TRIM_SPACES_SQL,
    "reason_tokens": sql.REASON_TOKENS_SQL,
    "classify_first_match": sql.CLASSIFY_FIRST_MATCH_SQL,
    "classify_all_matches": sql.CLASSIFY_ALL_MATCHES_SQL,
    "complaint_reason_monthly": sql.COMPLAINT_REASON_MONTHLY_SQL,
    "department_year_summary": sql.DEPARTMENT_YEAR_SUMMARY_SQL,
    "late_arrivals_by_load": sql.LATE_ARRIVALS_BY_LOAD_SQL,
    "open_backlog_by_load": sql.OPEN_BACKLOG_BY_LOAD_SQL,
    "complaint_status_history": sql.COMPLAINT_STATUS_HISTORY_SQL,
    "closure_delay_by_reason": sql.CLOSURE_DELAY_BY_REASON_SQL,
    "quarantine_invalid_complaints": sql.QUARANTINE_INVALID_COMPLAINTS_SQL,
    "feed_profile": sql.FEED_PROFILE_SQL,
    "date_text_profile": sql.DATE_TEXT_PROFILE_SQL,
    "facility_id_normalization": sql.FACILITY_ID_NORMALIZATION_SQL,
    "facility_id_variants": sql.FACILITY_ID_VARIANTS_SQL,
    "registry_match_rate": sql.REGISTRY_MATCH_RATE_SQL,
    "facility_year_activity": sql.FACILITY_YEAR_ACTIVITY_SQL,
    "top_facilities_by_complaints": sql.TOP_FACILITIES_BY_COMPLAINTS_SQL,
    "complaint_incident_components": sql.COMPLAINT_INCIDENT_COMPONENTS_SQL,
    "facility_entity_groups": sql.FACILITY_ENTITY_GROUPS_SQL,
    "incidents_report": sql.INCIDENTS_REPORT_SQL,
    "csv_export": sql.CSV_EXPORT_SQL,
    "filter_period_or_open": sql.FILTER_PERIOD_OR_OPEN_SQL,
    "incident_quarterly_counts": sql.INCIDENT_QUARTERLY_COUNTS_SQL,
    "incident_flag_profile": sql.INCIDENT_FLAG_PROFILE_SQL,
    "incident_complaint_links": sql.INCIDENT_COMPLAINT_LINKS_SQL,
    "inspections_report": sql.INSPECTIONS_REPORT_SQL,
    "mission_decision_detail": sql.MISSION_DECISION_DETAIL_SQL,
    "mission_decision_summary": sql.MISSION_DECISION_SUMMARY_SQL,
    "legal_entity_rollup": sql.LEGAL_ENTITY_ROLLUP_SQL,
    "agent_workload": sql.AGENT_WORKLOAD_SQL,
    "mission_followup_delay": sql.MISSION_FOLLOWUP_DELAY_SQL,
    "check_load": sql.CHECK_LOAD_SQL,
    "row_counts": sql.ROW_COUNTS_SQL,
    "ledger_latest_dates": sql.LEDGER_LATEST_DATES_SQL,
    "daily_feed_pickup": sql.DAILY_FEED_PICKUP_SQL,
    "dated_export": sql.DATED_EXPORT_SQL,
    "copy_tables": sql.COPY_TABLES_SQL,
    "publish_reports": sql.PUBLISH_REPORTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duck_rows(CASES[name], tables)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), expected)
