"""Rows that every operation on documents must cope with."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, score double, secrets string, leaks string, component string, bucket long, row long"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names operations use themselves."""

    def make(pairs):
        return spark.createDataFrame([(i, t, 0.5, "mine", None, "x", 7, None) for i, t in pairs], SCHEMA).repartition(3)

    return make


@pytest.fixture
def odd_pairs():
    """NULL, empty and blank texts, a repeated row, a row without an id, a very long text."""
    long_text = " ".join(f"w{i % 977}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one row twice"), (4, "one row twice"), (None, "no id here"), (5, long_text)]
