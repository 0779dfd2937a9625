"""Analyses of the complaint feed: reason tokens, trends, backlog, delays,
status history, data quality and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigie.functions import (
    first_match_code,
    is_iso_date_text,
    matching_codes,
    pad_facility_id,
    reasons_text,
    status_group,
    trim_spaces,
    try_parse_iso_date,
    valid_facility_length,
    year_prefix,
)
from vigie.operators.tokens import explode_pieces
from vigie.plans.complaints import (
    ENTRY_REASONS,
    EXIT_REASONS,
    FACILITY,
    NUMBER,
    RECEIVED,
    STATUS,
    SPREAD,
    coded_pieces,
    current_complaints,
)
from vigie.operators.aggregates import count_distinct
from vigie.schemas import CLOSED_STATUS, LOAD_DATE, OPEN_STATUSES, REASON_RULES, UNICODE_SPACES
from vigie.sources.tables import store


def exit_reason_trim(history: DataFrame) -> DataFrame:
    """Exit-reason text of every row, raw and with Unicode spaces trimmed."""
    return history.select(F.col(EXIT_REASONS).alias("raw"), trim_spaces(EXIT_REASONS).alias("trimmed"))


def reason_tokens(history: DataFrame) -> DataFrame:
    """One row per non-empty trimmed reason token of every row, with its position."""
    rows = history.select(NUMBER, LOAD_DATE, reasons_text(EXIT_REASONS, ENTRY_REASONS).alias("reasons"))
    return explode_pieces(
        rows, "reasons", "|", keep=[NUMBER, LOAD_DATE], piece="token", position="position", drop_empty=True
    ).select(NUMBER, LOAD_DATE, "position", "token")


def classify_first_match(history: DataFrame) -> DataFrame:
    """Each distinct reason token with its first-match code and number of occurrences.

    Tokens are counted first, so the rules run once per distinct token.
    """
    counts = reason_tokens(history).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("token", first_match_code("token", REASON_RULES).alias("code"), "occurrences")


def classify_all_matches(history: DataFrame) -> DataFrame:
    """Each distinct reason token with every code whose rule it matches."""
    tokens = reason_tokens(history).select("token").distinct()
    return tokens.select("token", F.explode(matching_codes("token", REASON_RULES)).alias("code"))


def complaint_reason_monthly(history: DataFrame) -> DataFrame:
    """Distinct current complaints per reception month and first-match reason code."""
    cur = current_complaints(history, [RECEIVED, ENTRY_REASONS, EXIT_REASONS], keep_spread=True)
    base = cur.select(
        NUMBER,
        SPREAD,
        F.trunc(try_parse_iso_date(RECEIVED), "month").alias("month"),
        reasons_text(EXIT_REASONS, ENTRY_REASONS).alias("reasons"),
    ).where(F.col("month").isNotNull())
    coded = coded_pieces(base, keep=[NUMBER, SPREAD, "month"]).withColumnRenamed("code", "code_motif")
    return count_distinct(coded, ["month", "code_motif"], NUMBER, "complaints", partitioned_by=[SPREAD])


def _flags_per_number(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, number): whether some row is open and whether some row is closed.

    Grouping by the spread value as well (when present) keeps the grouping
    inside the partitions of the current-version window.
    """
    extra = [SPREAD] if SPREAD in rows.columns else []
    return rows.groupBy(*keys, NUMBER, *extra).agg(
        F.max(F.col(STATUS).isin(*OPEN_STATUSES)).alias("is_open"),
        F.max(F.col(STATUS) == CLOSED_STATUS).alias("is_closed"),
    )


def department_year_summary(history: DataFrame) -> DataFrame:
    """Distinct current complaints per department and year, with the open and closed ones.

    Complaints are first reduced to one row per (department, year, number)
    with open/closed flags, so the second grouping only counts rows: two
    aggregations with map-side combine instead of three distinct counts.
    """
    cur = current_complaints(history, ["departement_de_la_reclamation", RECEIVED, STATUS], keep_spread=True)
    rows = cur.select(
        F.col("departement_de_la_reclamation").alias("department"),
        year_prefix(RECEIVED).alias("year"),
        NUMBER,
        SPREAD,
        STATUS,
    )
    flags = _flags_per_number(rows, ["department", "year"])
    numbered = F.col(NUMBER).isNotNull()
    return flags.groupBy("department", "year").agg(
        F.count(NUMBER).alias("complaints"),
        F.count(F.when(numbered & F.col("is_open"), True)).alias("open"),
        F.count(F.when(numbered & F.col("is_closed"), True)).alias("closed"),
    )


def late_arrivals_by_load(history: DataFrame, late_days: int = 90) -> DataFrame:
    """Per load: rows, rows received more than ``late_days`` before the load,
    rows with no readable reception date, and distinct complaints."""
    received = try_parse_iso_date(RECEIVED)
    rows = history.select(LOAD_DATE, NUMBER, received.alias("received"))
    return rows.groupBy(LOAD_DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.datediff(F.col(LOAD_DATE), F.col("received")) > late_days, True)).alias("late_rows"),
        F.count(F.when(F.col("received").isNull(), True)).alias("unknown_rows"),
        F.countDistinct(NUMBER).alias("complaints"),
    )


def _load_states(history: DataFrame) -> DataFrame:
    """One row per (number, load) with its state (open, closed or other) and the
    next load of the same number, when the state stops holding."""
    # One shuffle by number serves both the per-load grouping and the window
    # over a number's loads; (number, load) pairs rarely repeat, so a
    # map-side combine before it would save little.
    rows = history.where(F.col(NUMBER).isNotNull()).select(NUMBER, LOAD_DATE, STATUS).repartition(NUMBER)
    flags = _flags_per_number(rows, [LOAD_DATE])
    state = F.when(F.col("is_open"), "open").when(F.col("is_closed"), "closed").otherwise("other")
    nxt = F.lead(LOAD_DATE).over(Window.partitionBy(NUMBER).orderBy(LOAD_DATE))
    return flags.select(NUMBER, LOAD_DATE, state.alias("state"), nxt.alias("until"))


def open_backlog_by_load(history: DataFrame) -> DataFrame:
    """Open, closed and other complaints as they stood at every load.

    Each (number, load) state holds from its load until the number's next
    load. Instead of pairing every number with every load, the states become
    +1/-1 events at those two dates; a running sum over the few distinct load
    dates gives the counts at each one.
    """
    states = _load_states(history)
    starts = states.select(F.col(LOAD_DATE).alias("at"), "state", F.lit(1).alias("delta"))
    ends = states.where(F.col("until").isNotNull()).select(F.col("until").alias("at"), "state", F.lit(-1).alias("delta"))
    events = starts.unionByName(ends)
    per_date = events.groupBy("at").agg(
        *[F.sum(F.when(F.col("state") == s, F.col("delta")).otherwise(0)).alias(s) for s in ("open", "closed", "other")]
    )
    loads = history.select(F.col(LOAD_DATE).alias("at")).distinct()
    # One row per distinct load date: small whatever the data size.
    running = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = loads.join(per_date, "at", "left").na.fill(0, ["open", "closed", "other"])
    return timeline.select(
        F.col("at").alias("as_of"),
        *[F.sum(s).over(running).cast("bigint").alias(s) for s in ("open", "closed", "other")],
    )


def complaint_status_history(history: DataFrame) -> DataFrame:
    """Validity periods of each complaint's statuses across loads.

    One row per (number, load): the sorted distinct statuses of that load,
    valid until the number's next load, and whether they changed since the
    previous one (always true on the first load). The rows are shuffled once,
    by number, for both the grouping and the window.
    """
    rows = history.where(F.col(NUMBER).isNotNull()).select(NUMBER, LOAD_DATE, STATUS).repartition(NUMBER)
    per_load = rows.groupBy(NUMBER, LOAD_DATE).agg(F.array_sort(F.collect_set(STATUS)).alias("statuses"))
    w = Window.partitionBy(NUMBER).orderBy(LOAD_DATE)
    previous = F.lag("statuses").over(w)
    first = F.lag(LOAD_DATE).over(w).isNull()
    return per_load.select(
        NUMBER,
        F.col(LOAD_DATE).alias("valid_from"),
        F.lead(LOAD_DATE).over(w).alias("valid_to"),
        "statuses",
        (first | (F.col("statuses") != previous)).alias("changed"),
    )


def closure_delay_by_reason(history: DataFrame) -> DataFrame:
    """Days from reception to closure of closed current complaints, per reason code.

    Per (number, code) the smallest delay counts. The median is exact: delays
    are whole days, so a histogram per code (bounded by the range of delays,
    not by the number of complaints) and a running sum find the smallest delay
    reaching half of the complaints.
    """
    cur = current_complaints(history, [RECEIVED, "date_de_cloture", STATUS, ENTRY_REASONS, EXIT_REASONS])
    closed = cur.where((F.col(STATUS) == CLOSED_STATUS) & F.col(NUMBER).isNotNull()).select(
        NUMBER,
        F.datediff(try_parse_iso_date("date_de_cloture"), try_parse_iso_date(RECEIVED)).alias("delay"),
        reasons_text(EXIT_REASONS, ENTRY_REASONS).alias("reasons"),
    ).where(F.col("delay").isNotNull())
    coded = coded_pieces(closed, keep=[NUMBER, "delay"])
    per_complaint = coded.groupBy(F.col("code").alias("code_motif"), NUMBER).agg(F.min("delay").alias("delay"))
    summary = per_complaint.groupBy("code_motif").agg(
        F.count(F.lit(1)).alias("complaints"), F.avg("delay").cast("double").alias("avg_days")
    )
    histogram = per_complaint.groupBy("code_motif", "delay").agg(F.count(F.lit(1)).alias("n"))
    cumulative = F.sum("n").over(
        Window.partitionBy("code_motif").orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Each code's total rides along the histogram as a window count, so the
    # NULL code (unmatched pieces) needs no join on a NULL key.
    total = F.sum("n").over(Window.partitionBy("code_motif"))
    ranked = histogram.select("code_motif", "delay", cumulative.alias("at_or_below"), total.alias("total"))
    median = (
        ranked.where(F.col("at_or_below") * 2 >= F.col("total"))
        .groupBy("code_motif")
        .agg(F.min("delay").cast("int").alias("median_days"))
    )
    joined = summary.join(median, summary["code_motif"].eqNullSafe(median["code_motif"]), "left")
    return joined.select(summary["code_motif"], "complaints", "median_days", "avg_days")


# Reasons a complaint row is set aside, in report order.
QUARANTINE_REASONS = ["no_number", "bad_facility", "bad_reception_date", "bad_status"]


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Adds ``reasons``: why each row would break or escape the complaint report."""
    checks = {
        "no_number": F.col(NUMBER).isNull(),
        "bad_facility": F.col(FACILITY).isNull() | ~valid_facility_length(FACILITY),
        "bad_reception_date": F.col(RECEIVED).isNull() | ~is_iso_date_text(F.substring(RECEIVED, 1, 10)),
        "bad_status": ~F.coalesce(F.col(STATUS).isin(*OPEN_STATUSES, CLOSED_STATUS), F.lit(False)),
    }
    reasons = F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS])
    return df.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, unchanged; quarantined rows with their list of reasons)."""
    flagged = quarantine_reasons(df)
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = flagged.where(F.size("reasons") > 0)
    return clean, quarantined


def store_quarantine(history: DataFrame, path: str) -> DataFrame:
    """Write usable rows, unchanged, to ``path``/clean and the others with their reasons to ``path``/quarantine.

    Returns the quarantine summary of the written tables: rows per reason (zero included) and clean rows.
    """
    clean, quarantined = split_quarantine(history)
    clean, quarantined = store(clean, f"{path}/clean"), store(quarantined, f"{path}/quarantine")
    return quarantine_summary(quarantined.select("reasons").unionByName(clean.select(F.array().cast("array<string>").alias("reasons"))))


def quarantine_summary(flagged: DataFrame) -> DataFrame:
    """Rows carrying each quarantine reason (zero included) and the clean rows.

    One pass with conditional counts, then an unpivot of the single result row.
    """
    counts = flagged.agg(
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in QUARANTINE_REASONS],
        F.count_if(F.size("reasons") == 0).alias("clean"),
    )
    names = [*QUARANTINE_REASONS, "clean"]
    stack = ", ".join(f"'{r}', `{r}`" for r in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) AS (reason, rows)")


def feed_profile(history: DataFrame, spaces: str = UNICODE_SPACES) -> DataFrame:
    """NULLs, blanks and distinct values of every column of a feed.

    The table is unpivoted to (column, value) and grouped by both, with a
    map-side combine, so each distinct value crosses the network once per task;
    a second grouping over those counts gives the profile. Values over 32 bytes
    are told apart by their SHA-256 (64 characters, so never equal to a short
    value), which keeps long descriptions out of the shuffle.
    """
    text_cols = [f.name for f in history.schema.fields if f.dataType.simpleString() == "string"]
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in history.columns)
    melted = history.selectExpr(f"stack({len(history.columns)}, {pairs}) AS (column, value)")
    blank = F.col("column").isin(*text_cols) & F.col("value").isNotNull() & (trim_spaces(F.col("value"), spaces) == "")
    short = F.when(F.octet_length("value") > 32, F.sha2("value", 256)).otherwise(F.col("value"))
    per_value = melted.groupBy("column", short.alias("value"), blank.alias("blank")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


# Regular expressions of the date forms found in feed text.
ISO_FORM = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$"
DAY_FIRST_FORM = r"(?s)^[0-9]{2}/[0-9]{2}/[0-9]{4}( .*)?$"


def date_text_profile(history: DataFrame) -> DataFrame:
    """Rows per date column and form: null, empty, iso, day_first or other."""
    cols = [c for c in history.columns if c.startswith("date_")]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    melted = history.selectExpr(f"stack({len(cols)}, {stack}) AS (column, value)")
    v = F.col("value")
    head = F.substring(v, 1, 10)
    day_first_iso = F.concat(F.substring(v, 7, 4), F.lit("-"), F.substring(v, 4, 2), F.lit("-"), F.substring(v, 1, 2))
    form = (
        F.when(v.isNull(), "null")
        .when(trim_spaces(v) == "", "empty")
        .when(v.rlike(ISO_FORM) & head.try_cast("date").isNotNull(), "iso")
        .when(v.rlike(DAY_FIRST_FORM) & day_first_iso.try_cast("date").isNotNull(), "day_first")
        .otherwise("other")
    )
    return melted.groupBy("column", form.alias("form")).agg(F.count(F.lit(1)).alias("rows"))


def approx_complaints_by_department(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct complaints per receiving department (HyperLogLog++).

    Each task keeps a fixed-size sketch per department, so the cost does not
    grow with the number of distinct complaints; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return history.groupBy(F.col("departement_de_la_reclamation").alias("department")).agg(
        F.approx_count_distinct(NUMBER, rsd).cast("double").alias("complaints_estimate")
    )


def complaint_review_sample(history: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct complaints per (facility, year, status group), reproducibly.

    Complaints are ordered within their stratum by a seeded hash of their
    number, which makes every number equally likely to come first and the
    draw repeatable. ``row_number() <= k`` is planned with a per-task group
    limit before the shuffle, so a large stratum sends only ``k`` rows per task.
    """
    cur = current_complaints(history, [FACILITY, RECEIVED, STATUS], keep_spread=True)
    strata = (
        cur.where(valid_facility_length(FACILITY) & F.col(NUMBER).isNotNull())
        .select(
            NUMBER,
            pad_facility_id(FACILITY).alias("facility_id"),
            year_prefix(RECEIVED).alias("year"),
            status_group(STATUS).alias("statut"),
            SPREAD,
        )
        .where(F.col("statut").isNotNull())
        .distinct()
        .drop(SPREAD)
    )
    order = F.xxhash64(F.col(NUMBER), F.lit(seed))
    w = Window.partitionBy("facility_id", "year", "statut").orderBy(order, F.col(NUMBER))
    picked = strata.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
    return picked.select(NUMBER, "facility_id", "year", "statut")
