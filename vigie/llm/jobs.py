"""One function per job on document tables, each taking ``(spark, tables_dir)``.

They read whole tables, apply one operation of this package with its
production parameters and return its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.llm.collocations import mine_phrases
from vigie.llm.decontamination import find_leaks
from vigie.llm.fingerprints import compare_with_next
from vigie.llm.licenses import scan_licenses
from vigie.llm.manifest import fold, prove_rows, record_digest
from vigie.llm.near_duplicates import near_duplicates
from vigie.llm.packing import pack_documents
from vigie.llm.quality import judge_quality
from vigie.llm.repeated_text import find_repeated_text
from vigie.llm.secrets import BASE_RULES, listed, scan_secrets
from vigie.llm.token_counts import count_tokens
from vigie.llm.toxicity import score_toxicity, train_toxicity
from vigie.sources.tables import read_table, scratch_dir


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), scratch_dir(spark, "packing"), with_ids=False)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals of every document, its probability of being good and the verdict."""
    verdicts = judge_quality(read_table(spark, tables_dir, "documents"), scratch_dir(spark, "quality"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, "p_good")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document, with a digest of those of the base kinds."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.size(of_kind(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def license_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and edited license texts in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def held_out(doc_id: str) -> Column:
    """A fixed third of the documents whose labels are never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that saw two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(docs, *train_toxicity(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item that a document contains, with its place and edits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by three-word shingles and a similarity of 0.9."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, scratch_dir(spark, "near_duplicates"), width=3, threshold=0.9)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document covered by 100-byte strings that occur earlier."""
    found = find_repeated_text(read_table(spark, tables_dir, "documents"), scratch_dir(spark, "repeated_text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy of the dataset.

    The copy, made here to exercise the check, has lost the line breaks of half the documents.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    copy = F.when(F.col("text").contains("\n"), F.coalesce(damaged, "text")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", record_digest(*others, F.col("text")).alias("leaf"), record_digest(*others, copy).alias("copied"))
    proven = prove_rows(leaves, scratch_dir(spark, "manifest")).withColumn("folded_root", fold(F.col("copied"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and with the next document."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of every language, by how often their words stand together."""
    return mine_phrases(read_table(spark, tables_dir, "documents"), scratch_dir(spark, "collocations"))
