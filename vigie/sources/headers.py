"""Display-style feed headers to the snake-case column names of the raw tables."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 63

# Lower-case Latin letters with diacritics (Latin-1 Supplement and Latin
# Extended-A) and their base letters, derived from the Unicode decomposition.
ACCENTED = "".join(
    ch
    for ch in map(chr, range(0xE0, 0x180))
    if ch.islower() and unicodedata.normalize("NFD", ch)[0].isascii() and len(unicodedata.normalize("NFD", ch)) > 1
)
PLAIN = "".join(unicodedata.normalize("NFD", ch)[0] for ch in ACCENTED)
# Ligatures that unfold into two letters.
LIGATURES = [("œ", "oe"), ("æ", "ae"), ("ß", "ss"), ("ø", "o"), ("ł", "l"), ("đ", "d")]


class HeaderCollision(Exception):
    """Raised when two headers normalize to the same column name."""


def header_to_name(header: Column) -> Column:
    """Lower-case ASCII snake case, cut to 63 characters.

    Accents are removed (é to e; marks such as ° disappear with the other
    non-alphanumeric characters), every run of characters outside a-z and 0-9
    becomes one ``_`` and outer underscores are stripped.
    """
    s = F.lower(header)
    for lig, plain in LIGATURES:
        s = F.replace(s, F.lit(lig), F.lit(plain))
    s = F.translate(s, ACCENTED, PLAIN)
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.substring(s, 1, MAX_NAME_LENGTH)


def name_of(header: str) -> str:
    """The name :func:`header_to_name` gives a single header."""
    s = header.lower()
    for lig, plain in LIGATURES:
        s = s.replace(lig, plain)
    s = re.sub("[^a-z0-9]+", "_", s.translate(str.maketrans(ACCENTED, PLAIN)))
    return s.strip("_")[:MAX_NAME_LENGTH]


def normalize_headers(headers: DataFrame, column: str = "header") -> DataFrame:
    """(header, name) for every header; raises :class:`HeaderCollision` when two
    headers give one name, be they equal or not."""
    named = headers.select(F.col(column).alias("header"), header_to_name(F.col(column)).alias("name"))
    clashes = (
        named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("name").limit(10).collect()
    )
    if clashes:
        raise HeaderCollision("headers collide on " + ", ".join(r["name"] for r in clashes))
    return named
