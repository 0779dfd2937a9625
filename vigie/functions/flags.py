"""Textual yes/no flags of the incident feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigie.functions.text import _col, trim_spaces


def parse_flag(c: Column | str) -> Column:
    """Space-trimmed, case-insensitive ``true``/``false`` to a boolean; else NULL."""
    v = F.lower(trim_spaces(_col(c)))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False)).otherwise(F.lit(None).cast("boolean"))
