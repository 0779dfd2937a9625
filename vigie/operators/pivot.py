"""Conditional aggregation into fixed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_when(condition: Column, value: Column | str, dtype: str | None = None) -> Column:
    """``max(value)`` over the rows meeting ``condition``; NULL when none do.

    A list of these in one ``agg`` is a pivot into fixed columns planned as a
    single aggregation, unlike ``GroupedData.pivot`` which first needs the
    distinct pivot values.
    """
    value = F.col(value) if isinstance(value, str) else value
    out = F.max(F.when(condition, value))
    return out.cast(dtype) if dtype else out


def max_when_sql(condition: str, value: str, alias: str, dtype: str | None = None) -> Column:
    """:func:`max_when` from a SQL condition, built in one call."""
    expr = f"max(CASE WHEN {condition} THEN `{value}` END)"
    if dtype:
        expr = f"CAST({expr} AS {dtype.upper()})"
    return F.expr(f"{expr} AS `{alias}`")
