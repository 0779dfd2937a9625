"""Complaint reasons and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigie.functions.text import _col, trim_spaces
from vigie.schemas import CLOSED_LABEL, CLOSED_STATUS, OPEN_LABEL, OPEN_STATUSES, REASON_RULES


def reasons_text(exit_reasons: Column | str, entry_reasons: Column | str) -> Column:
    """Exit reasons unless NULL or blank after space-trim, else entry reasons.

    The chosen text is returned untrimmed.
    """
    exit_reasons = _col(exit_reasons)
    return F.when(trim_spaces(exit_reasons) != "", exit_reasons).otherwise(_col(entry_reasons))


def status_group(c: Column | str) -> Column:
    """Exact status text to ``en cours`` or ``clot``; anything else is NULL."""
    c = _col(c)
    return F.when(c.isin(*OPEN_STATUSES), F.lit(OPEN_LABEL)).when(c == CLOSED_STATUS, F.lit(CLOSED_LABEL))


def sql_text(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_match_code(token: Column | str, rules: list[tuple[str, str]] = REASON_RULES) -> Column:
    """Code of the first rule whose LIKE pattern matches the whole token, else NULL.

    Written as one SQL ``CASE`` expression, which Catalyst compiles like the
    equivalent chain of ``when`` calls but builds in a single call.
    """
    if isinstance(token, str):
        cases = " ".join(f"WHEN `{token}` LIKE {sql_text(p)} THEN {sql_text(c)}" for c, p in rules)
        return F.expr(f"CASE {cases} END")
    token = _col(token)
    expr = None
    for code, pattern in rules:
        cond = token.like(pattern)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def matching_codes(token: Column | str, rules: list[tuple[str, str]] = REASON_RULES) -> Column:
    """Array of the codes of every rule the token matches, in rule order."""
    token = _col(token)
    candidates = F.array(*[F.when(token.like(pattern), F.lit(code)) for code, pattern in rules])
    return F.filter(candidates, lambda code: code.isNotNull())
