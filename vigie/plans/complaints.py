"""Complaint reports: the published per-facility report, its audit twin and the
long form they share.

Both reports count distinct complaints per raw facility id and reception year,
split by status group (open or closed) and by reason code. They differ on
purpose (see :func:`complaints_audit_report`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigie.functions import (
    first_match_code,
    pad_facility_id,
    reasons_text,
    split_pipe,
    status_group,
    sql_text,
    valid_facility_length,
)
from vigie.operators.aggregates import count_distinct
from vigie.operators.pivot import max_when_sql
from vigie.operators.relational import like_any
from vigie.operators.tokens import explode_pieces
from vigie.operators.versions import current_rows
from vigie.schemas import (
    COMPLAINT_COUNT_COLUMNS,
    LOAD_DATE,
    REASON_CODES,
    REASON_RULES,
    STATUS_PREFIXES,
)

NUMBER = "numero_de_la_reclamation"
FACILITY = "n_finess_rpps"
RECEIVED = "date_de_reception_a_l_ars"
STATUS = "statut_de_la_reclamation"
ENTRY_REASONS = "motifs_igas_entree"
EXIT_REASONS = "motifs_igas_sortie"


SPREAD = "__spread"


def current_complaints(history: DataFrame, columns: list[str], keep_spread: bool = False) -> DataFrame:
    """Current version of each complaint: the rows of its latest load.

    Only ``columns`` are read, so the scan prunes the other feed columns.
    Rows without a complaint number are all kept. With ``keep_spread`` the
    rows keep the partition value that spreads NULL numbers (see
    :func:`vigie.operators.versions.current_rows`).
    """
    cols = list(dict.fromkeys([NUMBER, *columns, LOAD_DATE]))
    return current_rows(history.select(*cols), NUMBER, spread_column=SPREAD if keep_spread else None)


def report_base(history: DataFrame) -> DataFrame:
    """Current complaints reduced to what the reports use.

    ``raw`` is the facility id as typed, ``year_text`` the first four characters
    of the reception date, ``statut`` the status group and ``reasons`` the
    exit reasons, or the entry reasons when the exit ones are blank.
    """
    cur = current_complaints(history, [FACILITY, RECEIVED, STATUS, ENTRY_REASONS, EXIT_REASONS], keep_spread=True)
    return cur.select(
        F.col(NUMBER),
        F.col(SPREAD),
        F.col(FACILITY).alias("raw"),
        F.substring(F.col(RECEIVED), 1, 4).alias("year_text"),
        status_group(STATUS).alias("statut"),
        reasons_text(EXIT_REASONS, ENTRY_REASONS).alias("reasons"),
    )


def coded_pieces(base: DataFrame, keep: list[str]) -> DataFrame:
    """One row per reason piece, empty pieces included, with its first-match code."""
    pieces = explode_pieces(base, "reasons", "|", keep=keep, piece="piece")
    return pieces.withColumn("code", first_match_code(F.col("piece"), REASON_RULES))


def reason_counts(history: DataFrame) -> DataFrame:
    """Distinct complaints per (raw id, year text, status group, code).

    Unknown statuses and unmatched pieces keep a NULL status or code. The
    distinct count is written in two steps: the distinct (keys, number) pairs
    are found inside the partitions the current-version window already made
    (hashed by number), with no shuffle; then only those pairs are counted per
    key, with a map-side combine, so a facility holding a large share of the
    rows costs no more than its number of distinct complaints.
    """
    base = report_base(history).where(valid_facility_length("raw"))
    coded = coded_pieces(base, keep=[NUMBER, SPREAD, "raw", "year_text", "statut"])
    return count_distinct(coded, ["raw", "year_text", "statut", "code"], NUMBER, "n", partitioned_by=[SPREAD])


def complaint_reason_counts(history: DataFrame) -> DataFrame:
    """Long form of the complaint report, before pivoting."""
    counts = reason_counts(history)
    return counts.select(
        F.col("raw").alias("n_finess_rpps"),
        F.col("year_text").cast("int").alias("annee_de_reception"),
        F.col("statut"),
        F.col("code").alias("code_motif"),
        F.col("n").alias("nb_reclamations"),
    )


def _pivot_columns(match, dtype: str | None) -> list:
    """The 26 count cells: per status group, the total then one cell per code.

    ``match(code, pattern)`` is the SQL condition selecting a code's rows.
    """
    cols = []
    for label, prefix in STATUS_PREFIXES:
        in_status = f"statut = '{label}'"
        cols.append(max_when_sql(in_status, "n", f"{prefix}_NB_RECLA_TOTAL", dtype))
        for code, pattern in REASON_RULES:
            cols.append(max_when_sql(f"{in_status} AND {match(code, pattern)}", "n", f"{prefix}_NB_RECLA_MOTIF_{code}", dtype))
    return cols


def complaints_report(history: DataFrame) -> DataFrame:
    """The published complaint report: one row per raw facility id and year.

    Each cell is the number of distinct current complaints of a status group
    whose reasons include a piece of that code. The total of a status group is
    the largest of its reason buckets, the bucket of unmatched pieces included:
    it is the published definition, not a distinct count. Complaints with no
    reasons at all give no piece and so no row. The displayed id is padded
    after grouping, so two spellings of one facility stay two rows.
    """
    counts = reason_counts(history)
    cells = _pivot_columns(lambda code, _: f"code = {sql_text(code)}", "int")
    pivoted = counts.groupBy("raw", "year_text").agg(*cells)
    return pivoted.select(
        F.concat(F.col("raw"), F.col("year_text")).alias("IDENTIFIANT"),
        pad_facility_id("raw").alias("NDEG_FINESS_RPPS"),
        F.col("year_text").cast("int").alias("ANNEE_DE_RECEPTION"),
        *COMPLAINT_COUNT_COLUMNS,
    )


def complaints_audit_report(history: DataFrame) -> DataFrame:
    """Audit twin of the complaint report, with true totals.

    - Totals are distinct complaints per status group, counted before any
      splitting, so complaints without reasons count too.
    - Reason tokens are the non-empty trimmed pieces of every current row of a
      complaint number, and they are shared by every current row with that
      number (a complaint listed at two facilities gives both its reasons).
    - A token feeds every code whose rule it matches; unmatched tokens vanish.
    - A cell counts distinct complaints per exact token text, and the largest
      token count of the code wins.
    - Cells attach to totals by identifiant (raw id followed by year text), so
      a NULL year gets totals only. Raw ids of 5-9 characters are kept last.

    Sharing tokens between the rows of a number is a window over the same
    partitions the current-version window made (number, spread). Each row also
    gives one NULL token, which stands for the complaint itself, so totals and
    cells come from one scan and one count. Only per-key partial counts and the
    pivoted rows are shuffled after that.
    """
    base = report_base(history)
    own = F.when(F.col(NUMBER).isNotNull(), F.filter(split_pipe("reasons"), lambda t: t != ""))
    shared = F.array_distinct(F.flatten(F.collect_list(own).over(Window.partitionBy(NUMBER, SPREAD))))
    coded = F.filter("shared", lambda t: like_any(t, [pattern for _, pattern in REASON_RULES]))
    itself = F.array(F.lit(None).cast("string"))
    keys = ["raw", "year_text", "statut"]
    tokens = base.select(NUMBER, SPREAD, *keys, shared.alias("shared")).select(
        NUMBER, SPREAD, *keys, F.explode(F.concat(itself, coded)).alias("token")
    )
    counts = count_distinct(tokens, [*keys, "token"], NUMBER, "n", partitioned_by=[SPREAD])

    totals = [
        max_when_sql(f"statut = '{label}' AND token IS NULL", "n", f"{prefix}_NB_RECLA_TOTAL") for label, prefix in STATUS_PREFIXES
    ]
    pivoted = counts.groupBy("raw", "year_text").agg(*totals, *_audit_cells(), F.count("token").alias("n_tokens"))
    pivoted = pivoted.withColumn("identifiant", F.concat("raw", "year_text"))

    # Two pairs of id and year can read the same when joined; each then gets the cells of both.
    names = [f"{prefix}_NB_RECLA_MOTIF_{code}" for _, prefix in STATUS_PREFIXES for code in REASON_CODES]
    cells = F.when(F.col("identifiant").isNotNull() & (F.col("n_tokens") > 0), F.struct(*names))
    apart = F.when(F.col("identifiant").isNull(), F.struct("raw", "year_text"))
    alike = F.collect_list(cells).over(Window.partitionBy("identifiant", apart))
    joined = pivoted.withColumn("alike", alike).where(valid_facility_length("raw")).drop(*names)
    joined = joined.select("*", F.explode_outer("alike").alias("cells")).select("*", "cells.*")
    return joined.select(
        F.col("identifiant"),
        pad_facility_id("raw").alias("NDEG_FINESS_RPPS"),
        F.col("year_text").alias("annee_de_reception"),
        *[F.col(c).cast("bigint").alias(c) for c in COMPLAINT_COUNT_COLUMNS],
    )


def _audit_cells() -> list:
    """Per status group and code: the largest token count among tokens matching the code."""
    return [
        max_when_sql(f"statut = '{label}' AND token LIKE {sql_text(pattern)}", "n", f"{prefix}_NB_RECLA_MOTIF_{code}")
        for label, prefix in STATUS_PREFIXES
        for code, pattern in REASON_RULES
    ]


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows of the complaint report in a fixed, repeatable order."""
    order = [F.col("IDENTIFIANT").asc_nulls_last(), F.col("NDEG_FINESS_RPPS").asc_nulls_last()]
    order += [F.col("ANNEE_DE_RECEPTION").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in COMPLAINT_COUNT_COLUMNS]
    return report.orderBy(*order).limit(n)


def reconcile_reports(published: DataFrame, audit: DataFrame) -> DataFrame:
    """Count cells where the published report and its audit twin disagree.

    Both reports are unpivoted to (identifiant, column, value) and merged with a
    union and a grouping rather than a full outer join, so each side is only
    shuffled once, already aggregated. NULL counts as a value; a row missing on
    one side reads as NULLs.
    """
    stack = ", ".join(f"'{c}', `{c}`" for c in COMPLAINT_COUNT_COLUMNS)
    n = len(COMPLAINT_COUNT_COLUMNS)

    def longform(df: DataFrame, key: str, side: str) -> DataFrame:
        melted = df.where(F.col(key).isNotNull()).selectExpr(
            f"`{key}` AS identifiant", f"stack({n}, {stack}) AS (count_column, value)"
        )
        other = "audit" if side == "published" else "published"
        return melted.select(
            "identifiant",
            "count_column",
            F.col("value").cast("bigint").alias(side),
            F.lit(None).cast("bigint").alias(other),
        )

    both = longform(published, "IDENTIFIANT", "published").unionByName(longform(audit, "identifiant", "audit"))
    merged = both.groupBy("identifiant", "count_column").agg(
        F.max("published").alias("published"), F.max("audit").alias("audit")
    )
    return merged.where(~F.col("published").eqNullSafe(F.col("audit")))
