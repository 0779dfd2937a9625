"""Facility identifiers: 9-character establishment ids and longer practitioner ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigie.functions.text import _col

FACILITY_MIN_LENGTH = 5
FACILITY_MAX_LENGTH = 9


def pad_facility_id(c: Column | str) -> Column:
    """Restore the leading zero lost by spreadsheets: prefix ``0`` only at length 8.

    ``lpad`` would truncate longer ids, so the length is tested explicitly.
    """
    c = _col(c)
    return F.when(F.length(c) == 8, F.concat(F.lit("0"), c)).otherwise(c)


def valid_facility_length(c: Column | str) -> Column:
    """True for ids of 5 to 9 characters, untrimmed; excludes practitioner ids."""
    return F.length(_col(c)).between(FACILITY_MIN_LENGTH, FACILITY_MAX_LENGTH)


def facility_kind(c: Column | str) -> Column:
    """``finess`` for 5-9 characters, ``rpps`` above 9, ``invalid`` otherwise."""
    n = F.length(_col(c))
    return (
        F.when(n.between(FACILITY_MIN_LENGTH, FACILITY_MAX_LENGTH), F.lit("finess"))
        .when(n > FACILITY_MAX_LENGTH, F.lit("rpps"))
        .otherwise(F.lit("invalid"))
    )
