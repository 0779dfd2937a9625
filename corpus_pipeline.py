"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with their columns; the last one returns packed token sequences. Stages
are written as Parquet and read back, so a lost executor repeats one stage at
most and each stage reads exactly what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.llm import jobs
from vigie.llm.decontamination import find_leaks
from vigie.llm.near_duplicates import near_duplicates
from vigie.llm.packing import pack_documents
from vigie.llm.secrets import redact, scan_secrets
from vigie.llm.toxicity import score_toxicity, train_toxicity
from vigie.sources.tables import read_table, scratch_dir, store


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all columns but the text in ``row``, where no column that a stage adds can replace them."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _whole(kept: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again."""
    return kept.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; those without a text stay, repeated rows stay repeated."""
    labels = read_table(spark, tables_dir, "labels").where(~jobs.held_out("doc_id"))
    return _whole(score_toxicity(_apart(docs), *train_toxicity(docs, labels)).where("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    groups = near_duplicates(docs, scratch_dir(spark, "near_duplicates"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage; those without a text stay, repeated rows stay or go together."""
    found = find_leaks(_apart(docs), read_table(spark, tables_dir, "benchmark"))
    return _whole(found.where(F.size("leaks") == 0), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars``, if they have it, to match."""
    clean = _whole(scan_secrets(_apart(docs)).withColumn("text", redact(F.col("text"), F.col("secrets"))), docs.columns)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096; an empty text is an end token."""
    return pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"), scratch_dir(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), scratch_dir(spark, name))
    return docs
