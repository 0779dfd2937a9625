"""Small relational building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: list[tuple[str | Column, str]]) -> DataFrame:
    """Select columns (or expressions) in a fixed order under display names."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for src, name in mapping])


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is NULL or the empty string; a value of spaces stays."""
    return df.where(F.col(column) != "")


def filter_length_range(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Keep rows whose text length lies in [low, high], untrimmed."""
    return df.where(F.length(F.col(column)).between(low, high))


def filter_in_list(df: DataFrame, column: str, values: list) -> DataFrame:
    """Keep rows whose value is one of ``values``."""
    return df.where(F.col(column).isin(*values))


def like_any(column: Column | str, patterns: list[str]) -> Column:
    """True when the value matches at least one SQL LIKE pattern."""
    c = F.col(column) if isinstance(column, str) else column
    out = None
    for pattern in patterns:
        cond = c.like(pattern)
        out = cond if out is None else out | cond
    return out


def filter_like_any(df: DataFrame, column: str, patterns: list[str]) -> DataFrame:
    """Keep rows matching at least one SQL LIKE pattern."""
    return df.where(like_any(column, patterns))


def register_views(reports: dict[str, DataFrame]) -> None:
    """Expose DataFrames as temporary views for ad-hoc SQL under their names."""
    for name, df in reports.items():
        df.createOrReplaceTempView(name)
