"""Relational helpers on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigie.operators.aggregates import count_distinct
from vigie.operators.relational import (
    filter_in_list,
    filter_length_range,
    filter_like_any,
    filter_nonempty,
    project_rename,
    register_views,
)
from vigie.operators.versions import current_rows
from vigie.sources.tables import read_table, source_files


def test_filters(spark):
    df = spark.createDataFrame([("",), (None,), (" ",), ("1234",), ("12345",), ("123456789",), ("1234567890",)], "v string")
    assert [r[0] for r in filter_nonempty(df, "v").collect()] == [" ", "1234", "12345", "123456789", "1234567890"]
    assert [r[0] for r in filter_length_range(df, "v", 5, 9).collect()] == ["12345", "123456789"]
    assert [r[0] for r in filter_in_list(df, "v", ["1234", "x"]).collect()] == ["1234"]
    assert [r[0] for r in filter_like_any(df, "v", ["%89%", "1234"]).collect()] == ["1234", "123456789", "1234567890"]


def test_project_rename_and_views(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    out = project_rename(df, [("y", "Libellé"), (F.col("x") + 1, "Nombre d écarts")])
    assert out.columns == ["Libellé", "Nombre d écarts"] and out.collect()[0][1] == 2
    register_views({"renamed_view": out})
    assert spark.sql("SELECT count(*) FROM renamed_view").collect()[0][0] == 1


def test_current_rows_keeps_null_keys_and_copies(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), (None, 1), (None, 3), ("b", 1)]
    df = spark.createDataFrame(rows, "k string, d int")
    got = sorted(current_rows(df, "k", "d").collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([("a", 2), ("a", 2), (None, 1), (None, 3), ("b", 1)], key=str)
    dropped = current_rows(df, "k", "d", keep_null_keys=False).collect()
    assert sorted(map(tuple, dropped)) == [("a", 2), ("a", 2), ("b", 1)]


def test_count_distinct_ignores_null_items(spark):
    df = spark.createDataFrame([("x", "1"), ("x", "1"), ("x", None), ("y", None)], "k string, n string")
    assert sorted(map(tuple, count_distinct(df, ["k"], "n", "c").collect())) == [("x", 1), ("y", 0)]


def test_source_files(spark, sf001):
    files = source_files(read_table(spark, sf001, "complaint_history")).collect()
    assert [r["file_name"] for r in files] == ["complaint_history.parquet"]
