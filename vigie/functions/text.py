"""Text clean-up: Unicode space trimming and list splitting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigie.schemas import UNICODE_SPACES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str, spaces: str = UNICODE_SPACES) -> Column:
    """Strip Unicode spaces from both ends; tabs, line breaks and inner spaces stay.

    Spark's ``trim`` only removes U+0020, which leaves the no-break spaces that
    are common in French text.
    """
    return F.btrim(_col(c), F.lit(spaces))


def split_list(c: Column | str, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty pieces.

    NULL gives NULL, so exploding it yields no rows.
    """
    return F.split(_col(c), re.escape(separator), -1)


def split_pipe(c: Column | str) -> Column:
    """Split a pipe-separated list and space-trim each piece (empty pieces stay)."""
    return F.transform(split_list(c, "|"), lambda piece: trim_spaces(piece))
