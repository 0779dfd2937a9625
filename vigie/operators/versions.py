"""Version selection over history tables that append every weekly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigie.schemas import LOAD_DATE


def current_rows(
    df: DataFrame,
    key: str,
    version: str = LOAD_DATE,
    keep_null_keys: bool = True,
    spread_column: str | None = None,
) -> DataFrame:
    """Rows carrying the greatest ``version`` of their ``key``.

    All rows of that version stay, exact copies included. Rows with a NULL key
    have no versions to compare: they are all kept (``keep_null_keys``) or all
    dropped.

    The latest version is a window maximum partitioned by the key, which costs
    one shuffle on the key. Keys repeat only once per load, so no key is hot,
    except NULL: NULL-key rows get the number of the input partition they come
    from as an extra partition value, which spreads them over as many tasks as
    the input has splits without changing the result, since they never compare
    with each other. The value is stable when a task is retried (a split keeps
    its number), and unlike a hash of every column it does not tie the
    optimizer's constraint inference to every column of a wide table.

    With ``spread_column``, that extra partition value is kept under this name
    (0 for every non-NULL key). The output stays hash-partitioned by (key,
    spread), so a following aggregation grouped by both, plus anything else,
    or an equi-join on both with another table's current rows, needs no
    further shuffle.
    """
    k = F.col(key)
    if not keep_null_keys:
        df = df.where(k.isNotNull())
        spread = F.lit(0)
    else:
        spread = F.when(k.isNull(), F.spark_partition_id()).otherwise(F.lit(0))
    spread = spread.cast("long")
    name = spread_column or "__spread"
    df = df.withColumn(name, spread)
    latest = F.max(F.col(version)).over(Window.partitionBy(k, F.col(name)))
    keep = F.col(version) == F.col("__latest")
    if keep_null_keys:
        keep = k.isNull() | keep
    out = df.withColumn("__latest", latest).where(keep).drop("__latest")
    return out if spread_column else out.drop(name)
