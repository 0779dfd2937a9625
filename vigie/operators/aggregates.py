"""Aggregation shapes that keep shuffles few and skew-proof."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_distinct(df: DataFrame, keys: list[str], item: str, alias: str, partitioned_by: list[str] = ()) -> DataFrame:
    """Distinct non-NULL ``item`` values per ``keys``, as two aggregations.

    First the distinct (keys, item) pairs, then a count per key. When ``df``
    is already hash-partitioned by ``partitioned_by`` (for instance by the
    item itself after a current-version window), listing those columns lets
    the first step run inside the existing partitions with no shuffle. The
    second step combines map-side, so one key holding a large share of the
    rows only sends one partial count per task.
    """
    cols = list(dict.fromkeys([*keys, item, *partitioned_by]))
    pairs = df.select(*cols).distinct()
    return pairs.groupBy(*keys).agg(F.count(item).alias(alias))
