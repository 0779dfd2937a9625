"""The whole corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest

pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, score double, secrets string, leaks string, component string, row long, number long"


@pytest.fixture
def tables(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")

    def write(pairs):
        docs = spark.createDataFrame([(i, t, 0.5, "mine", None, "x", 7, i) for i, t in pairs], COLUMNS)
        docs.write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
        item = " ".join(f"leak{i}" for i in range(20))
        spark.createDataFrame([(1, item)], "item_id long, text string").write.mode("overwrite").parquet(str(tmp_path / "benchmark.parquet"))
        labels = spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int")
        labels.write.mode("overwrite").parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tables, odd_pairs):
    prose = " ".join(f"word{i}" for i in range(60))
    leaked = "before " + " ".join(f"leak{i}" for i in range(20)) + " after"
    pairs = odd_pairs + [(10, prose), (11, prose + " more"), (12, leaked), (13, 'the password = "madeupsecret123" here')]
    folder = tables(pairs)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == names, name
    rows = docs.collect()
    assert {r.doc_id for r in rows} == {i for i, _ in pairs} - {11, 12}
    assert all((r.score, r.secrets, r.component, r.row, r.number) == (0.5, "mine", "x", 7, r.doc_id) for r in rows)
    assert next(r.text for r in rows if r.doc_id == 13) == 'the [secret]" here'

    packed = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in rows}
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_no_documents(spark, tables):
    assert pipeline.run(spark, tables([])).count() == 0
