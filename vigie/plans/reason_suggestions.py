"""Suggested reason codes for complaints that have none, learnt from the others' descriptions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.functions import reasons_text
from vigie.plans.complaints import ENTRY_REASONS, EXIT_REASONS, NUMBER, coded_pieces, current_complaints
from vigie.sources.tables import store

# The code of a reason that is still to be filled in.
TO_FILL_IN = "155"
#: Hashed words that tell descriptions apart.
FEATURES = 1 << 16
#: One in so many examples is held back to measure the suggestions.
HELD_BACK = 5


class Quality(NamedTuple):
    """Held-back complaints, and how often a suggestion is one of their codes."""

    examples: int
    from_text: float
    commonest: float


def described_complaints(history: DataFrame) -> DataFrame:
    """Per current complaint with a description: (number, words, codes).

    ``codes`` are those its reasons get in the complaint report, without the
    one that stands for a missing reason.
    """
    rows = current_complaints(history, ["description", ENTRY_REASONS, EXIT_REASONS]).where(F.col(NUMBER).isNotNull())
    rows = rows.select(NUMBER, "description", reasons_text(EXIT_REASONS, ENTRY_REASONS).alias("reasons"))
    coded = coded_pieces(rows.select(NUMBER, "reasons").distinct(), keep=[NUMBER]).where(F.col("code") != TO_FILL_IN)
    codes = coded.groupBy(NUMBER).agg(F.array_sort(F.collect_set("code")).alias("codes"))
    words = F.array_distinct(F.flatten(F.collect_set(F.split(F.lower("description"), r"[^\p{L}\p{N}]+"))))
    texts = rows.where(F.col("description").rlike(r"[^\s\p{Z}]")).groupBy(NUMBER).agg(F.array_sort(words).alias("words"))
    return texts.join(codes, NUMBER, "left").withColumn("codes", F.coalesce("codes", F.array().cast("array<string>")))


def _suggest(examples: DataFrame, rows: DataFrame, codes: list[str]) -> DataFrame:
    """Adds the likeliest code of each row and its probability, by a naive Bayes model of the examples."""
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    known = F.array(*[F.lit(c) for c in codes])
    labelled = examples.select("words", F.explode("codes").alias("code"))
    labelled = labelled.select("words", (F.array_position(known, F.col("code")) - 1).cast("double").alias("label"))
    model = NaiveBayes(featuresCol="features", labelCol="label").fit(hashed.transform(labelled))
    scored = model.transform(hashed.transform(rows))
    return scored.withColumns({
        "suggested_code": F.get(known, F.col("prediction").cast("int")),
        "confidence": F.array_max(vector_to_array("probability")),
    }).drop("features", "rawPrediction", "probability", "prediction")


def suggest_missing_reasons(history: DataFrame, work_path: str) -> tuple[DataFrame, Quality]:
    """(number, suggested_code, confidence) for every described complaint without a code, and the quality.

    The quality is measured on examples held back from learning. Where the
    descriptions tell less than the commonest code does, that code is
    suggested, with its share as confidence. Without examples both are NULL.
    ``work_path`` is a fresh folder on shared storage.
    """
    complaints = store(described_complaints(history), f"{work_path}/described")
    examples, missing = complaints.where(F.size("codes") > 0), complaints.where(F.size("codes") == 0)
    back = F.pmod(F.xxhash64(NUMBER), F.lit(HELD_BACK)) == 0
    learnt, held = examples.where(~back), examples.where(back)

    counts = learnt.select(F.explode("codes").alias("code")).groupBy("code").count().orderBy(F.desc("count"), "code").collect()
    hit = lambda code: F.avg(F.array_contains("codes", code).cast("double"))
    quality = Quality(0, 0.0, 0.0)
    if counts:
        tested = _suggest(learnt, held, [r.code for r in counts])
        n, text, common = tested.agg(F.count(F.lit(1)), hit(F.col("suggested_code")), hit(F.lit(counts[0].code))).first()
        quality = Quality(n, text or 0.0, common or 0.0)

    every = examples.select(F.explode("codes").alias("code")).groupBy("code").count().orderBy(F.desc("count"), "code").collect()
    if every and quality.from_text >= quality.commonest and quality.examples:
        found = _suggest(examples, missing, [r.code for r in every])
    else:
        code, share = (every[0].code, every[0]["count"] / examples.count()) if every else (None, None)
        found = missing.withColumns({"suggested_code": F.lit(code).cast("string"), "confidence": F.lit(share).cast("double")})
    return found.select(NUMBER, "suggested_code", "confidence"), quality
