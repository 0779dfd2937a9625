"""One function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the feed tables as ``<name>.parquet``
(see :mod:`vigie.sources.tables`). Every function returns a lazy DataFrame
except where the job itself must act (write exports, stop on a failed check);
those write under a fresh folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from vigie.operators import quality
from vigie.plans import complaint_analyses as CA
from vigie.plans import complaints as C
from vigie.plans import facilities as FAC
from vigie.plans import followup
from vigie.plans import graphs as G
from vigie.plans import incidents as I
from vigie.plans import inspections as M
from vigie.plans import daily_run
from vigie.plans import publish as P
from vigie.plans import reason_suggestions
from vigie.schemas import (
    COMPLAINTS_CONTRACT,
    COPY_TARGETS,
    ENTITY_KEYS,
    HISTORY_SCHEMAS,
    INCIDENT_COLUMNS,
    INSPECTIONS_CONTRACT,
    REPORT_FORMAT_CHECKS,
)
from vigie.operators.versions import current_rows
from vigie.sources import copy as copy_source
from vigie.sources import landing
from vigie.sources.csv import read_csv_text, write_csv
from vigie.sources.tables import read_table, scratch_dir, table_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _histories(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, tables_dir, name) for name in HISTORY_SCHEMAS}


# --- complaint reports -------------------------------------------------------


def complaints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published complaint report per raw facility id and reception year."""
    return C.complaints_report(_t(spark, tables_dir, "complaint_history"))


def complaints_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit twin of the complaint report, with true distinct totals."""
    return C.complaints_audit_report(_t(spark, tables_dir, "complaint_history"))


def complaint_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the complaint report."""
    return C.complaint_reason_counts(_t(spark, tables_dir, "complaint_history"))


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First rows of the complaint report in a fixed order."""
    return C.preview(complaints_report(spark, tables_dir), n)


def reconcile_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cells where the published report and the audit twin disagree."""
    history = _t(spark, tables_dir, "complaint_history")
    return C.reconcile_reports(C.complaints_report(history), C.complaints_audit_report(history))


# --- reasons -------------------------------------------------------------------


def trim_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exit reasons with Unicode spaces trimmed from both ends."""
    return CA.exit_reason_trim(_t(spark, tables_dir, "complaint_history"))


def reason_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reason token of every complaint row."""
    return CA.reason_tokens(_t(spark, tables_dir, "complaint_history"))


def classify_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reason tokens with their first-match code."""
    return CA.classify_first_match(_t(spark, tables_dir, "complaint_history"))


def classify_all_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reason tokens with every code they match."""
    return CA.classify_all_matches(_t(spark, tables_dir, "complaint_history"))


# --- complaint analyses ----------------------------------------------------------


def complaint_reason_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current complaints per reception month and reason code, for trend charts."""
    return CA.complaint_reason_monthly(_t(spark, tables_dir, "complaint_history"))


def department_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current complaints per receiving department and year, with the open and closed ones."""
    return CA.department_year_summary(_t(spark, tables_dir, "complaint_history"))


def late_arrivals_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly load: rows, rows received over 90 days earlier, unreadable dates, complaints."""
    return CA.late_arrivals_by_load(_t(spark, tables_dir, "complaint_history"))


def open_backlog_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, closed and other complaints as they stood at each weekly load."""
    return CA.open_backlog_by_load(_t(spark, tables_dir, "complaint_history"))


def complaint_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of each complaint's statuses across loads."""
    return CA.complaint_status_history(_t(spark, tables_dir, "complaint_history"))


def closure_delay_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reception-to-closure days of closed complaints per reason code, exact median and mean."""
    return CA.closure_delay_by_reason(_t(spark, tables_dir, "complaint_history"))


def quarantine_invalid_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set apart the rows that would break or escape the complaint report, and count them by reason."""
    return CA.store_quarantine(_t(spark, tables_dir, "complaint_history"), scratch_dir(spark, "complaint_quarantine"))


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, blanks and distinct values of every complaint feed column, for load monitoring."""
    return CA.feed_profile(_t(spark, tables_dir, "complaint_history"))


def date_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per date column and text form, to find dates the reports cannot read."""
    return CA.date_text_profile(_t(spark, tables_dir, "complaint_history"))


def approx_complaints_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct complaints per receiving department (within about 2%)."""
    return CA.approx_complaints_by_department(_t(spark, tables_dir, "complaint_history"))


def complaint_review_sample(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Up to k complaints per facility, year and status, drawn reproducibly for manual review."""
    return CA.complaint_review_sample(_t(spark, tables_dir, "complaint_history"), k, seed)


# --- facilities ---------------------------------------------------------------------


def facility_id_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw facility id with its padded form, its kind and its rows in each feed."""
    return FAC.facility_id_normalization(
        _t(spark, tables_dir, "complaint_history"),
        _t(spark, tables_dir, "incident_history"),
        _t(spark, tables_dir, "mission_history"),
    )


def facility_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displayed facility ids reached from several raw spellings, which the report splits."""
    return FAC.facility_id_variants(_t(spark, tables_dir, "complaint_history"))


def registry_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, rows naming a registry facility, an unknown one, or an invalid id."""
    return FAC.registry_match_rate(
        _t(spark, tables_dir, "complaint_history"),
        _t(spark, tables_dir, "incident_history"),
        _t(spark, tables_dir, "mission_history"),
        _t(spark, tables_dir, "facility_registry"),
    )


def facility_year_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints, incident reports and visited missions per facility and year."""
    return FAC.facility_year_activity(
        _t(spark, tables_dir, "complaint_history"),
        _t(spark, tables_dir, "incident_history"),
        _t(spark, tables_dir, "mission_history"),
    )


def top_facilities_by_complaints(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n facilities with the most distinct current complaints, ranked."""
    return FAC.top_facilities_by_complaints(_t(spark, tables_dir, "complaint_history"), n)


def complaint_incident_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints and incident reports linked by citations, grouped into connected cases."""
    return G.complaint_incident_components(
        _t(spark, tables_dir, "complaint_history"), scratch_dir(spark, "complaint_incident_components")
    )


def facility_entity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments and legal entities linked through decisions, grouped into components."""
    return G.facility_entity_groups(_t(spark, tables_dir, "decision_history"), scratch_dir(spark, "facility_entity_groups"))


# --- incidents --------------------------------------------------------------------------


def incidents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident report up to the last completed quarter of the latest load."""
    return I.incidents_report(_t(spark, tables_dir, "incident_history"))


def filter_period_or_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current incident reports closed in 2022-2024 or still open."""
    return I.filter_period_or_open(_t(spark, tables_dir, "incident_history"))


def incident_quarterly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident reports and serious ones per completed quarter and family."""
    return I.incident_quarterly_counts(_t(spark, tables_dir, "incident_history"))


def approx_closure_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of closure delays per incident family."""
    return I.approx_closure_delay_quantiles(_t(spark, tables_dir, "incident_history"))


def incident_flag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw incident flag value, how it reads as a boolean, and its rows."""
    return I.incident_flag_profile(_t(spark, tables_dir, "incident_history"))


def incident_complaint_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident complaint flags against whether a complaint actually cites the report."""
    return I.incident_complaint_links(_t(spark, tables_dir, "incident_history"), _t(spark, tables_dir, "complaint_history"))


# --- inspections -----------------------------------------------------------------------


def inspections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current inspection missions with a facility code."""
    return M.inspections_report(_t(spark, tables_dir, "mission_history"), _t(spark, tables_dir, "decision_history"))


def mission_decision_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current missions with their current decisions, padded facility ids."""
    return M.mission_decision_detail(_t(spark, tables_dir, "mission_history"), _t(spark, tables_dir, "decision_history"))


def mission_decision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current missions and their decisions per mission type and decision status."""
    return M.mission_decision_summary(_t(spark, tables_dir, "mission_history"), _t(spark, tables_dir, "decision_history"))


def legal_entity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current decisions rolled up per legal entity and decision type."""
    return M.legal_entity_rollup(_t(spark, tables_dir, "decision_history"))


def agent_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspector slots of current missions totalled by profession and role."""
    return M.agent_workload(_t(spark, tables_dir, "mission_history"))


def mission_followup_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from visit to report per inspection theme."""
    return M.mission_followup_delay(_t(spark, tables_dir, "mission_history"))


# --- checks -----------------------------------------------------------------------------------


def _reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return P.build_reports(_histories(spark, tables_dir))


def check_report_contracts(spark: SparkSession, tables_dir: str, warn_only: bool = False) -> DataFrame:
    """All 182 column tests of the exported reports; stops when one fails unless ``warn_only``."""
    return quality.require_passed(P.report_contract_checks(_reports(spark, tables_dir)), warn_only=warn_only)


def check_columns_exist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of every contract column of the complaint report, built from the schema the files carry."""
    report = C.complaints_report(read_table(spark, tables_dir, "complaint_history", declared=False))
    return quality.check_columns_exist(report, "complaints_report", COMPLAINTS_CONTRACT)


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types of the inspection report's contract columns, built from the schema the files carry."""
    histories = [read_table(spark, tables_dir, name, declared=False) for name in ("mission_history", "decision_history")]
    report = M.inspections_report(*histories)
    return quality.check_column_types(report, "inspections_report", INSPECTIONS_CONTRACT)


def check_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the four report date columns that are not YYYY-MM-DD dates."""
    reports = {"inspections_report": inspections_report(spark, tables_dir), "incidents_report": incidents_report(spark, tables_dir)}
    out = None
    for name, df in reports.items():
        cols = [c for r, c, k in REPORT_FORMAT_CHECKS if r == name and k == "date_format"]
        checks = quality.check_date_format(df, name, cols)
        out = checks if out is None else out.unionByName(checks)
    return out


def check_bool_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the incident report flags that are not valid booleans."""
    cols = [c for r, c, k in REPORT_FORMAT_CHECKS if r == "incidents_report" and k == "bool_format"]
    return quality.check_bool_format(incidents_report(spark, tables_dir), "incidents_report", cols)


def check_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per loaded history; fails when all of them are empty."""
    histories = _histories(spark, tables_dir)
    return P.check_load(spark, {t: histories[t] for t in P.LOADED_TABLES})


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows of the four histories and the three exported reports."""
    histories = _histories(spark, tables_dir)
    return P.relation_counts({**histories, **P.build_reports(histories)})


def validate_feed_schema(spark: SparkSession, tables_dir: str, warn_only: bool = False) -> DataFrame:
    """Each history table against its declared schema; stops on a mismatch unless ``warn_only``."""
    out = None
    for name, declared in HISTORY_SCHEMAS.items():
        checks = quality.schema_checks(read_table(spark, tables_dir, name, declared=False), name, declared)
        out = checks if out is None else out.unionByName(checks)
    return quality.require_passed(out, warn_only=warn_only)


# --- exports and ledger --------------------------------------------------------------------


def csv_export(spark: SparkSession, tables_dir: str, out_path: str | None = None, single_file: bool = False) -> DataFrame:
    """Export the incident report as semicolon CSV and read it back as text.

    Without ``out_path`` the export goes to a fresh scratch folder.
    """
    folder = out_path or scratch_dir(spark, "csv_export")
    write_csv(incidents_report(spark, tables_dir), folder, single_file)
    return read_csv_text(spark, folder, [c.upper() for c in INCIDENT_COLUMNS])


def dated_export(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Export file name of each report, dated by its newest source file."""
    return landing.dated_export(_t(spark, tables_dir, "file_ledger"), today or dt.date.today())


def ledger_latest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file type, the business date of its most recently ingested file."""
    return landing.ledger_latest_dates(_t(spark, tables_dir, "file_ledger"))


def file_date_ledger(
    spark: SparkSession, tables_dir: str, ingested_at: dt.datetime | None = None, ledger_path: str | None = None
) -> DataFrame:
    """Record landed feed files, dated from their names, in a ledger and return their rows.

    Without ``ledger_path`` the ledger is a fresh one in a scratch folder.
    """
    ingested_at = ingested_at or dt.datetime.now()
    rows = landing.file_date_ledger(_t(spark, tables_dir, "landing_files"), ingested_at)
    return landing.record_files(rows, ledger_path or scratch_dir(spark, "file_date_ledger"), ingested_at)


def daily_feed_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landing file of each configured feed, with the source manifest written."""
    listing = _t(spark, tables_dir, "landing_files")
    return landing.daily_feed_pickup(listing, landing.feed_table(spark), scratch_dir(spark, "source_manifest"))


def copy_tables(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Copy current snapshots and full histories into a reporting store.

    Each history is the staged Parquet table, or else its CSV feed
    (``<name>.csv`` in the same folder) read with the declared schema.
    """
    histories = {
        name: copy_source.resolve_source(
            spark, table_path(tables_dir, name), f"{tables_dir.rstrip('/')}/{name}.csv", schema
        )
        for name, schema in HISTORY_SCHEMAS.items()
    }
    sources = {}
    for target, table, current_only in COPY_TARGETS:
        df = histories[table]
        sources[target] = current_rows(df, ENTITY_KEYS[table]) if current_only else df
    return copy_source.copy_tables(sources, out_path or scratch_dir(spark, "reporting_store"))


def publish_reports(
    spark: SparkSession, tables_dir: str, today: dt.date | None = None, out_path: str | None = None
) -> DataFrame:
    """Daily publication; returns the manifest.

    Stops before building anything when a feed lacks a declared column. Files
    of the same name in ``out_path`` are replaced, so a day can be run again;
    without it the exports go to a fresh scratch folder.
    """
    validate_feed_schema(spark, tables_dir)
    work = scratch_dir(spark, "publish")
    return P.publish_reports(
        spark, _histories(spark, tables_dir), _t(spark, tables_dir, "file_ledger"), out_path or f"{work}/out", f"{work}/work", today
    )



def daily_file_run(
    spark: SparkSession, tables_dir: str, today: dt.date | None = None, store_path: str | None = None, out_path: str | None = None
) -> DataFrame:
    """Load the delivered CSV files of all feeds, then publish the reports from the extended histories.

    Loaded rows, ledger rows and the outcome of every file are kept in
    ``store_path``; without it they go to a fresh scratch folder, like the exports.
    """
    work = scratch_dir(spark, "daily_file_run")
    return daily_run.daily_file_run(
        spark,
        _t(spark, tables_dir, "feed_files"),
        _histories(spark, tables_dir),
        _t(spark, tables_dir, "file_ledger"),
        store_path or f"{work}/store",
        out_path or f"{work}/out",
        f"{work}/work",
        today,
    )


# --- follow-up of complaints and inspections ----------------------------------


def signals_since_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints and serious incidents of each facility since its last visit, to choose inspection targets."""
    names = ("complaint_history", "incident_history", "mission_history", "facility_registry")
    return followup.signals_since_inspection(*[_t(spark, tables_dir, name) for name in names])


def complaints_around_visits(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Complaints about the inspected facility before and after each visit, to see whether inspections help."""
    return followup.complaints_around_visits(_t(spark, tables_dir, "mission_history"), _t(spark, tables_dir, "complaint_history"), days)


def incident_episodes(spark: SparkSession, tables_dir: str, gap_days: int = 7) -> DataFrame:
    """Runs of incident reports of one family at one facility, such as an outbreak."""
    return followup.incident_episodes(_t(spark, tables_dir, "incident_history"), gap_days)


def suggest_missing_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested reason codes for complaints without one; logs how well they do on held-back complaints."""
    history = _t(spark, tables_dir, "complaint_history")
    suggestions, quality = reason_suggestions.suggest_missing_reasons(history, scratch_dir(spark, "reason_suggestions"))
    logging.getLogger(__name__).info("suggested reasons: %s", quality)
    return suggestions
