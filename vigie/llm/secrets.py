"""Credentials inside documents, found with the help of a trigram index.

Each rule is a regular expression. From its literal parts follows a Boolean
query over trigrams that every match must satisfy, such as "aki and kia" for
access keys. The inverted index lists, for each trigram some rule asks for,
the documents containing it; intersecting its postings leaves few candidates
per rule, and only those are searched with the expression itself. Rules
without a mandatory trigram, such as long hexadecimal numbers, search every
document.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.llm.text import once, parts


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds that every scan reports, in the order that breaks ties between spans.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
]
#: Further formats with a fixed marker.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z]{2,10}://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
]
RULES = BASE_RULES + MORE_RULES

#: A part of an expression that can match more different strings than this counts as unknown.
MOST_STRINGS = 64

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _strings(parsed) -> set[str] | None:
    """All strings, in lower case, that a parsed part can match; None when they are too many."""
    found = {""}
    for op, arg in parsed:
        part = _alternatives(str(op), arg)
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def _alternatives(op: str, arg) -> set[str] | None:
    if op == "LITERAL":
        return {chr(arg).lower()}
    if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if op == "SUBPATTERN":
        return _strings(arg[3])
    if op == "BRANCH":
        options = [_strings(o) for o in arg[1]]
        return None if None in options else set().union(*options)
    if op == "MAX_REPEAT" and arg[:2] == (0, 1):
        once = _strings(arg[2])
        return None if once is None else once | {""}
    if op == "MAX_REPEAT" and arg[0] == arg[1] and arg[0] <= MOST_STRINGS:
        return _strings(list(arg[2]) * arg[0])
    return None


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that the lower-cased text around every match of ``pattern`` contains.

    A list of clauses that all hold; in each, at least one of the trigram sets
    is complete. An empty list means that the rule has no mandatory trigram.
    """
    clauses, run = [], {""}

    def close():
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            clauses.append(sorted((s for s in sets if not any(other < s for other in sets)), key=sorted))

    for op, arg in _parser.parse(pattern):
        part = _alternatives(str(op), arg)
        if part is None or len(run) * len(part) > MOST_STRINGS:
            close()
            run = {""}
        run = {a + b for a, b in product(run, part or {""})}
    close()
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given trigrams, ignoring case."""
    low = docs.select("doc_id", F.lower(F.col("text").cast("string")).alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select(F.explode(present).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document satisfies."""
    every = lambda terms: reduce(lambda a, b: a & b, terms)
    some = lambda terms: reduce(lambda a, b: a | b, terms)
    has = lambda t: F.array_contains("present", t)
    holds = {k: every([some([every([has(t) for t in sorted(s)]) for s in clause]) for clause in q]) for k, q in queries.items()}
    kinds = F.array_compact(F.array(*[F.when(condition, F.lit(k)) for k, condition in holds.items()]))
    postings = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("present"))
    return postings.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches of a rule as (start, rank, kind, end) in code points."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"), measured.alias("measured"))
    step = lambda done, p: F.struct(
        (done["at"] + F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))).alias("at"),
        F.when(
            F.length(p["measured"]) >= rule.least,
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        (done["at"] + F.length(p["gap"])).alias("start"),
                        F.lit(rank).alias("rank"),
                        F.lit(rule.kind).alias("kind"),
                        (done["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("end"),
                    )
                ),
            ),
        )
        .otherwise(done["spans"])
        .alias("spans"),
    )
    # Spans are gathered part by part: appending each to one long list would copy the list every time.
    reached = lambda found: F.coalesce(F.get(found, F.size(found) - 1)["at"], F.lit(0))
    start = lambda found: F.struct(reached(found).alias("at"), F.array().cast(SPANS).alias("spans"))
    add = lambda found, part: F.concat(found, F.array(F.aggregate(part, start(found), step)))
    nothing = F.array().cast(f"array<struct<at:int,spans:{SPANS}>>")
    spans = once(pieces, lambda p: F.flatten(F.transform(F.aggregate(parts(p), nothing, add), lambda f: f["spans"])))
    return F.when(text.rlike(rule.pattern), spans)


def scan_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: spans (start, rank, kind, end) by start, then by rule.

    Positions count code points and ``end`` is exclusive. Spans of different
    rules may overlap. All rows and columns of ``docs`` are kept; a column
    named ``secrets`` is replaced. NULL and empty texts have no spans. Rows
    sharing a doc_id, or without one, are searched each by itself.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {k: q for k, q in queries.items() if q}
    docs = docs.drop("secrets")
    if indexed:
        trigrams = sorted({t for q in indexed.values() for clause in q for s in clause for t in s})
        found = candidates(trigram_index(docs, trigrams), indexed).select(
            F.col("doc_id").alias("__candidate"), F.col("kinds").alias("__kinds")
        )
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("__candidate")), "left").drop("__candidate")
    else:
        docs = docs.withColumn("__kinds", F.array().cast("array<string>"))
    text, spans = F.col("text").cast("string"), []
    for rank, rule in enumerate(rules):
        own = rule_spans(text, rule, rank)
        spans.append(F.when(F.array_contains("__kinds", rule.kind), own) if rule.kind in indexed else own)
    none = F.array().cast(SPANS)
    return docs.withColumn("secrets", F.sort_array(F.concat(*[F.coalesce(s, none) for s in spans]))).drop("__kinds")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans get one mark.

    ``spans`` are ordered by start. They are replaced part by part, each in its
    own stretch of the text, so the time grows little faster than the text.
    """
    reached = lambda done: F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))

    def replaced(part: Column, base: Column, stretch: Column) -> Column:
        step = lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(done["out"], F.substring(stretch, done["at"] - base + 1, s["start"] - done["at"]), F.lit(mark)),
            )
            .otherwise(done["out"])
            .alias("out"),
        )
        return F.aggregate(part, F.struct(base.alias("at"), F.lit("").alias("out")), step)

    def add(done: Column, part: Column) -> Column:
        base = reached(done)
        stretch = F.substring(text, base + 1, F.greatest(F.array_max(F.transform(part, lambda s: s["end"])) - base, F.lit(0)))
        return F.concat(done, F.array(once(stretch, lambda st: replaced(part, base, st))))

    nothing = F.array().cast("array<struct<at:int,out:string>>")
    join = lambda done: F.concat(F.array_join(F.transform(done, lambda d: d["out"]), ""), F.substring(text, reached(done) + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(parts(spans), nothing, add, join)).otherwise(text)
