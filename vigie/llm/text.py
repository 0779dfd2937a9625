"""Text expressions and row identity shared by the operations on documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a maximal run of characters other than ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words of a text in order; an empty array for NULL or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parts(values: Column, size: int = 512) -> Column:
    """An array cut into arrays of ``size`` values. ``values`` should be cheap to name again."""
    heads = F.filter(F.sequence(F.lit(0), F.size(values), F.lit(size)), lambda i: i < F.size(values))
    return F.transform(heads, lambda i: F.slice(values, i + 1, size))


def ordered_spans(columns: list[Column]) -> Column:
    """Concatenate arrays of span structs and sort them by their fields."""
    return F.sort_array(F.concat(*columns))


def only(df: DataFrame, *names: str) -> DataFrame:
    """The named columns of ``df`` and nothing else, so that further columns of
    the caller never clash with those an operation makes."""
    return df.select(*[F.col(f"`{n}`") for n in names])
