"""Column contracts and data checks.

Every check returns rows of ``(table, column, check, passed, failing_rows)``.
Shape checks (``exists``, ``type``) read only the schema; format checks count
failing values of all their columns in a single aggregation over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.functions import is_iso_date_text

CHECK_SCHEMA = T.StructType([
    T.StructField("table", T.StringType(), True),
    T.StructField("column", T.StringType(), True),
    T.StructField("check", T.StringType(), True),
    T.StructField("passed", T.BooleanType(), True),
    T.StructField("failing_rows", T.LongType(), True),
])


class CheckFailed(Exception):
    """Raised when a contract or data check does not pass."""


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def check_columns_exist(df: DataFrame, table: str, contract: list[tuple[str, T.DataType]]) -> DataFrame:
    """One ``exists`` row per contract column: present under exactly that name."""
    names = set(df.columns)
    rows = [(table, c, "exists", c in names, 0) for c, _ in contract]
    return _session(df).createDataFrame(rows, CHECK_SCHEMA)


def check_column_types(df: DataFrame, table: str, contract: list[tuple[str, T.DataType]]) -> DataFrame:
    """One ``type`` row per contract column: present with exactly the declared type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = [(table, c, "type", c in types and types[c] == dtype, 0) for c, dtype in contract]
    return _session(df).createDataFrame(rows, CHECK_SCHEMA)


def _failing(check: str):
    if check == "date_format":
        return lambda c: c.isNotNull() & ~is_iso_date_text(c.cast("string"))
    if check == "bool_format":
        return lambda c: c.isNotNull() & ~F.lower(c.cast("string")).isin("true", "false")
    raise ValueError(f"unknown format check {check}")


def format_checks(df: DataFrame, table: str, formats: list[tuple[str, str]]) -> DataFrame:
    """Failing values of every (column, check) pair, counted in one aggregation.

    ``date_format`` fails non-NULL values whose text is not a real
    ``YYYY-MM-DD`` date; ``bool_format`` fails non-NULL values whose lower-case
    text is neither ``true`` nor ``false``. NULL passes. A missing column fails.
    """
    present = [(c, k) for c, k in formats if c in df.columns]
    missing = [(c, k) for c, k in formats if c not in df.columns]
    parts = []
    if present:
        counts = df.agg(*[F.count_if(_failing(k)(F.col(c))).alias(f"n{i}") for i, (c, k) in enumerate(present)])
        stack = ", ".join(f"'{c}', '{k}', `n{i}`" for i, (c, k) in enumerate(present))
        melted = counts.selectExpr(f"stack({len(present)}, {stack}) AS (column, check, failing_rows)")
        parts.append(
            melted.select(
                F.lit(table).alias("table"),
                "column",
                "check",
                (F.col("failing_rows") == 0).alias("passed"),
                F.col("failing_rows").cast("bigint").alias("failing_rows"),
            )
        )
    if missing:
        parts.append(_session(df).createDataFrame([(table, c, k, False, 0) for c, k in missing], CHECK_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_date_format(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Count non-NULL values whose text is not a real ``YYYY-MM-DD`` date; NULL passes."""
    return format_checks(df, table, [(c, "date_format") for c in columns])


def check_bool_format(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Count non-NULL values whose lower-case text is neither ``true`` nor ``false``."""
    return format_checks(df, table, [(c, "bool_format") for c in columns])


def contract_checks(
    df: DataFrame,
    table: str,
    contract: list[tuple[str, T.DataType]],
    formats: list[tuple[str, str]] = (),
) -> DataFrame:
    """``exists`` and ``type`` for every contract column, then the format checks.

    ``formats`` lists (column, check) pairs with check ``date_format`` or
    ``bool_format``; they share one pass over the data.
    """
    out = check_columns_exist(df, table, contract).unionByName(check_column_types(df, table, contract))
    if formats:
        out = out.unionByName(format_checks(df, table, list(formats)))
    return out


def require_passed(checks: DataFrame, warn_only: bool = False) -> DataFrame:
    """Run the checks and raise :class:`CheckFailed` listing the failed ones, unless ``warn_only``.

    Check results have one row per check, a number fixed by the contracts and
    not by the data, so they are gathered on the driver once and returned as a
    small DataFrame; the checked data is not read again.
    """
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed and not warn_only:
        lines = ", ".join(f"{r['table']}.{r['column']} {r['check']} ({r['failing_rows']} rows)" for r in failed)
        raise CheckFailed(f"{len(failed)} checks failed: {lines}")
    return checks.sparkSession.createDataFrame(rows, checks.schema)


def schema_checks(df: DataFrame, table: str, declared: T.StructType) -> DataFrame:
    """``type`` rows comparing a table with its declared schema, column by column."""
    return check_column_types(df, table, [(f.name, f.dataType) for f in declared.fields])
