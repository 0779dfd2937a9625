"""Column expressions shared by the reports.

All functions take and return :class:`pyspark.sql.Column` objects built from
``pyspark.sql.functions``, so they run inside whole-stage code generation and
never call back into Python.
"""

from vigie.functions.dates import (
    day_first_to_iso,
    is_iso_date_text,
    parse_day_first_date,
    parse_iso_date,
    try_parse_iso_date,
    year_prefix,
)
from vigie.functions.flags import parse_flag
from vigie.functions.ids import facility_kind, pad_facility_id, valid_facility_length
from vigie.functions.reasons import first_match_code, matching_codes, reasons_text, sql_text, status_group
from vigie.functions.text import split_list, split_pipe, trim_spaces

__all__ = [
    "day_first_to_iso",
    "facility_kind",
    "first_match_code",
    "is_iso_date_text",
    "matching_codes",
    "pad_facility_id",
    "parse_day_first_date",
    "parse_flag",
    "parse_iso_date",
    "reasons_text",
    "split_list",
    "split_pipe",
    "sql_text",
    "status_group",
    "trim_spaces",
    "try_parse_iso_date",
    "valid_facility_length",
    "year_prefix",
]
