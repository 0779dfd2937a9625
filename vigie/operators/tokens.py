"""Exploding delimited lists into one row per piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.functions.text import split_list, trim_spaces


def explode_pieces(
    df: DataFrame,
    list_col: Column | str,
    separator: str,
    keep: list[str],
    piece: str = "piece",
    position: str | None = None,
    drop_empty: bool = False,
) -> DataFrame:
    """One row per space-trimmed piece of a delimited list.

    NULL lists give no rows. Empty pieces stay unless ``drop_empty``. With
    ``position``, the 1-based index of the piece in the list is kept, counted
    before empty pieces are dropped. This is a ``Generate`` node in the plan:
    no join, no shuffle, no recursion.
    """
    list_col = F.col(list_col) if isinstance(list_col, str) else list_col
    pieces = split_list(list_col, separator)
    if position:
        out = df.select(*keep, F.posexplode(pieces).alias("__pos", "__raw"))
        out = out.withColumn(position, (F.col("__pos") + 1).cast("int")).drop("__pos")
    else:
        out = df.select(*keep, F.explode(pieces).alias("__raw"))
    out = out.withColumn(piece, trim_spaces(F.col("__raw"))).drop("__raw")
    if drop_empty:
        out = out.where(F.col(piece) != "")
    return out
