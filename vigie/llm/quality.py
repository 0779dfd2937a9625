"""Weak supervision of document quality.

Hand-written rules look at simple signals of a text and vote for good or for
junk, or abstain. No rule is trusted outright: expectation-maximisation over
all documents estimates how often each rule votes which way on good documents
and on those with each kind of flaw, and every document gets the posterior
probability of being good. The vote patterns are counted first, so the estimation sees at most
3^rules distinct patterns however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.llm.text import words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
ROUNDS = 200
#: Share of good documents that a rule calls junk, as believed before any is seen.
FALSE_ALARMS = 0.01


def text_signals(docs: DataFrame) -> DataFrame:
    """Counts that describe each text, one row per row of ``docs``.

    n_words, word_chars (characters inside words), n_symbols (markup-like
    characters), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words inside five-word windows that occur more than once),
    n_distinct_words, n_capitals and n_lines. NULL and blank texts count 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    d = docs.select("doc_id", text.alias("text"), words(text).alias("w"))
    lines = F.filter(F.split("text", "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    w = F.col("w")
    window = F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    )
    d = d.select(
        "doc_id",
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        lines.alias("lines"),
        F.when(F.size(w) >= WINDOW, window).alias("windows"),
    )
    # Only texts with a repeated window pay for finding where they repeat.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    d = d.withColumn("placed", F.when(repeats, placed))
    placed = F.col("placed")
    again = F.filter(
        placed,
        lambda p, j: (p["h"] == F.get(placed, j - 1)["h"]) | F.coalesce(p["h"] == F.get(placed, j + 1)["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(again, lambda p: p["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"],
    )
    return d.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_distinct_words",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
    )


def _vote(junk: Column, good: Column) -> Column:
    return F.when(junk, -1).when(good, 1).otherwise(0)


def quality_votes() -> dict[str, Column]:
    """Votes over the columns of :func:`text_signals`: 1 good, -1 junk, 0 abstains."""
    n, chars = F.col("n_words"), F.col("word_chars")
    per_word, per_char = lambda c: F.col(c) / F.greatest(n, F.lit(1)), lambda c: F.col(c) / F.greatest(chars, F.lit(1))
    return {
        "length": _vote(n < 10, F.lit(False)),
        "symbols": _vote(per_word("n_symbols") > 0.1, per_word("n_symbols") < 0.02),
        "repeated_words": _vote(per_word("n_repeat_words") > 0.2, per_word("n_repeat_words") < 0.05),
        "repeated_lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), F.col("n_dup_lines") == 0),
        "capitals": _vote(per_char("n_capitals") > 0.3, per_char("n_capitals") < 0.1),
        "variety": _vote((n >= 50) & (per_word("n_distinct_words") < 0.2), F.lit(False)),
        "word_length": _vote((chars > 12 * n) | (chars < 2.5 * n), chars.between(3 * n, 10 * n)),
    }


def good_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Probability of being good for each vote pattern, by expectation-maximisation.

    ``patterns`` is (patterns, rules) with votes -1, 0 and 1, ``counts`` the
    documents showing each. A document is good or has a main flaw, and every
    rule sees one kind of flaw; good votes of other rules do not excuse it.
    Estimated are the share of each kind and how often every rule votes which
    way on it, so rules that repeat each other share one kind. On good
    documents a rule is believed to be wrong ``FALSE_ALARMS`` of the time; this
    belief weighs as much as the documents, so that no flaw, however common,
    becomes normal. A pattern without a junk vote is always good.
    """
    found, rules = patterns.shape
    if not found:
        return np.zeros(0)
    total, junk = counts.sum(), patterns < 0
    hot = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    belief = np.full((rules + 1, rules, 3), 1 / 3)
    belief[0] = (1 + total) * np.array([FALSE_ALARMS, (1 - FALSE_ALARMS) / 2, (1 - FALSE_ALARMS) / 2])
    kinds = np.vstack([np.where(junk.any(axis=1), 0.1, 1.0), junk.T])
    kinds /= kinds.sum(axis=0)
    for _ in range(rounds):
        weight = kinds * counts
        votes = np.einsum("kp,prv->krv", weight, hot) + belief
        logs = np.log(votes / votes.sum(axis=2, keepdims=True))
        for rule in range(rules):
            logs[rule + 1, rule] = 0, -np.inf, -np.inf
        share = np.log((weight.sum(axis=1) + 1) / (total + rules + 1))
        score = share[:, None] + np.stack([sum(k[r, patterns[:, r] + 1] for r in range(rules)) for k in logs])
        updated = np.exp(score - score.max(axis=0))
        updated /= updated.sum(axis=0)
        if np.abs(updated - kinds).max() < 1e-6:
            break
        kinds = updated
    return kinds[0]


def judge_quality(docs: DataFrame, work_path: str, threshold: float = 0.5) -> DataFrame:
    """Signals of every document with ``p_good`` and the verdict ``kept``.

    ``base_failed`` marks texts that are plainly unusable: under ten words, or
    over a fifth of the words inside repeated windows. They are never kept;
    the others are kept when the posterior probability of being good reaches
    ``threshold``. Each row of ``docs`` is judged by itself: repeated rows
    repeat, a NULL doc_id stays NULL, a NULL text counts as empty and fails.
    An empty table gives no rows. ``work_path`` is a fresh shared folder; the
    signals are written there so that texts are read once.
    """
    spark = docs.sparkSession
    signals = text_signals(docs)
    path = f"{work_path}/signals"
    signals.write.parquet(path)
    signals = spark.read.schema(signals.schema).parquet(path)

    rules = quality_votes()
    votes = F.concat_ws(",", *[v.cast("string") for v in rules.values()])
    signals = signals.withColumn("votes", votes)
    seen = signals.groupBy("votes").count().collect()
    patterns = np.array([r["votes"].split(",") for r in seen], dtype=int).reshape(-1, len(rules))
    chances = good_chances(patterns, np.array([r["count"] for r in seen], dtype=float))
    # At most 3^rules rows, however many documents there are.
    known = spark.createDataFrame([(r["votes"], float(c)) for r, c in zip(seen, chances)], "votes string, p_good double")

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        signals.join(F.broadcast(known), "votes")
        .drop("votes")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
    )
