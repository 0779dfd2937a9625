"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from vigie.functions import (
    facility_kind,
    first_match_code,
    is_iso_date_text,
    matching_codes,
    pad_facility_id,
    parse_day_first_date,
    parse_flag,
    parse_iso_date,
    reasons_text,
    split_pipe,
    status_group,
    trim_spaces,
    try_parse_iso_date,
)

NBSP = " "
NARROW_NBSP = " "
IDEOGRAPHIC = "　"


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_trim_spaces_strips_unicode_spaces_not_tabs(spark):
    values = [f"{NBSP}a{NARROW_NBSP}", "\ta\t", f" {IDEOGRAPHIC}a b ", f"{NBSP} ", None, "x\n"]
    got = [r[0] for r in one_column(spark, values).select(trim_spaces("v")).collect()]
    assert got == ["a", "\ta\t", "a b", "", None, "x\n"]
    twice = [r[0] for r in one_column(spark, values).select(trim_spaces(trim_spaces("v"))).collect()]
    assert twice == got


def test_pad_facility_id_only_at_length_eight(spark):
    got = [r[0] for r in one_column(spark, ["12345678", "1234567", "10000000001", None, "012345678"]).select(pad_facility_id("v")).collect()]
    assert got == ["012345678", "1234567", "10000000001", None, "012345678"]


def test_facility_kind(spark):
    got = [r[0] for r in one_column(spark, ["1234", "12345", "123456789", "1234567890", ""]).select(facility_kind("v")).collect()]
    assert got == ["invalid", "finess", "finess", "rpps", "invalid"]


def test_parse_iso_date(spark):
    got = [r[0] for r in one_column(spark, ["2024-03-05 10:00:00", "--", None, "2024-03-05"]).select(parse_iso_date("v")).collect()]
    assert got == [dt.date(2024, 3, 5), None, None, dt.date(2024, 3, 5)]
    with pytest.raises(Exception):
        one_column(spark, [""]).select(parse_iso_date("v")).collect()


def test_try_parse_iso_date(spark):
    values = ["2024-03-05 10:00", "2024-02-31", "05/03/2024", "", None, "2024-3-5"]
    got = [r[0] for r in one_column(spark, values).select(try_parse_iso_date("v")).collect()]
    assert got == [dt.date(2024, 3, 5), None, None, None, None, None]


def test_iso_date_text(spark):
    values = ["2024-03-05", "2024-02-30", "2024-03-05 ", "20240305", None]
    got = [r[0] for r in one_column(spark, values).select(is_iso_date_text("v")).collect()]
    assert got == [True, False, False, False, False]


def test_parse_day_first_date(spark):
    values = ["05/03/2024", "05.03.2024 10:00", "", None]
    got = [r[0] for r in one_column(spark, values).select(parse_day_first_date("v")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None]
    with pytest.raises(Exception):
        one_column(spark, ["31/02/2024"]).select(parse_day_first_date("v")).collect()


def test_parse_flag(spark):
    values = ["true", "FALSE", f"{NBSP}True ", "oui", "", None, "\ttrue"]
    got = [r[0] for r in one_column(spark, values).select(parse_flag("v")).collect()]
    assert got == [True, False, True, None, None, None, None]


def test_status_group(spark):
    values = ["Affectation", "Réponse", "Traitement", "Clôture", "Cloture", "clôture", "Brouillon", None]
    got = [r[0] for r in one_column(spark, values).select(status_group("v")).collect()]
    assert got == ["en cours", "en cours", "en cours", "clot", None, None, None, None]


def test_reasons_text_prefers_non_blank_exit(spark):
    df = spark.createDataFrame(
        [("a", "b"), ("a", ""), ("a", f"{NBSP} "), ("a", None), ("a", "\t")], "entry string, exit string"
    )
    got = [r[0] for r in df.select(reasons_text("exit", "entry")).collect()]
    assert got == ["b", "a", "a", "a", "\t"]


def test_split_pipe_keeps_empty_pieces(spark):
    got = one_column(spark, ["a | b||c", "", None]).select(split_pipe("v")).collect()
    assert [r[0] for r in got] == [["a", "b", "", "c"], [""], None]


def test_first_match_code_priority_and_apostrophes(spark):
    values = [
        "Mise en cause d'un établissement ou d'un professionnel",
        "Mise en cause d’un établissement ou d’un professionnel",
        "covid-19",
        "droits des usagers et COVID-19",
        "Hôtellerie-locaux-restauration",
        "Autre",
    ]
    got = [r[0] for r in one_column(spark, values).select(first_match_code("v")).collect()]
    assert got == ["14", "14", None, "16", "10", None]


def test_matching_codes_tests_every_rule(spark):
    got = one_column(spark, ["droits des usagers et COVID-19", "Autre"]).select(matching_codes("v")).collect()
    assert [r[0] for r in got] == [["16", "156"], []]
