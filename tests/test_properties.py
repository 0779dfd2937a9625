"""Property checks of the text functions against plain-Python statements of
the same rules, on generated values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigie.functions import pad_facility_id, split_pipe, trim_spaces
from vigie.schemas import UNICODE_SPACES

ALPHABET = st.sampled_from(list(UNICODE_SPACES) + ["\t", "\n", "a", "é", "|", "'", "’", "0"])
TEXT = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_trim_spaces_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(trim_spaces("v")).collect()]
    assert got == [None if v is None else v.strip(UNICODE_SPACES) for v in values]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_split_pipe_matches_python_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_pipe("v")).collect()]
    assert got == [None if v is None else [p.strip(UNICODE_SPACES) for p in v.split("|")] for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789X", max_size=12)), min_size=1, max_size=20))
def test_pad_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(pad_facility_id("v")).collect()]
    assert got == [None if v is None else ("0" + v if len(v) == 8 else v) for v in values]
