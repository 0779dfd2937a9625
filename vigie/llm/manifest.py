"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, ordered inside it; every three
consecutive nodes of a level are hashed into one of the next. The group roots
form a last tree of the same kind, whose top is the digest of the dataset.

Only every ``KEPT_EVERY``-th level is stored. The nodes between two stored
levels belong to aligned subtrees of at most 3 ** KEPT_EVERY nodes each. A
proof regenerates them from the stored nodes below, takes the siblings it
needs and forgets them again, so the manifest stays small and no task ever
holds more than one such subtree, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.llm.text import only
from vigie.sources.tables import store

FAN_OUT = 3
KEPT_EVERY = 5
_SUBTREE = FAN_OUT**KEPT_EVERY


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its UTF-8 length, ``:`` and its text, or ``-`` for NULL."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def place_in_groups(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """Adds ``place``, the rank of each row in its group from 0, and ``height``, the levels above its leaves.

    Rows are sorted in ranges over all tasks, so a large group is spread; only
    one count per range and group is needed to number them.
    """
    keys = [group, *order]
    at = F.monotonically_increasing_id()
    ranged = store(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", at), path)
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    counts = ranged.groupBy(group, "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    total = f"sum(n) over (partition by `{group}`)"
    counts = counts.selectExpr(
        f"`{group}`", "range", f"sum(n) over (partition by `{group}` order by range) - n - first as shift", f"{total} as total"
    )
    powers = F.array(*[F.lit(FAN_OUT**i) for i in range(39)])
    height = F.size(F.filter(powers, lambda p: p < F.col("total")))
    return (
        ranged.join(counts, [group, "range"])
        .withColumn("place", F.col("at") + F.col("shift"))
        .withColumn("height", height)
        .drop("at", "range", "shift", "total")
    )


def _subtrees(nodes: DataFrame, level: int) -> DataFrame:
    """Aligned subtrees over the nodes of a stored level, with the levels inside them.

    ``l0`` holds the digests of the stored nodes and ``l1`` to the last one the
    levels regenerated from them. A group that ends inside the subtree stays at
    its root from there on.
    """
    trees = nodes.groupBy("group", "height", F.floor(F.col("place") / _SUBTREE).alias("place")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("children")
    )
    trees = trees.withColumn("l0", F.col("children.digest"))
    for i in range(KEPT_EVERY):
        below = F.col(f"l{i}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN_OUT).cast("int"))
        above = F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(below, FAN_OUT * r + 1, FAN_OUT), ""), 256))
        trees = trees.withColumn(f"l{i + 1}", F.when(F.col("height") > level + i, above).otherwise(below))
    return trees


def _siblings(level: int, child: Column) -> Column:
    """For the child at this position: the nodes beside it and beside its ancestors, up to the subtree's root."""
    steps = []
    for i in range(KEPT_EVERY):
        nodes, own = F.col(f"l{i}"), F.floor(child / FAN_OUT**i).cast("int")
        first = own - own % FAN_OUT
        before = F.array_join(F.slice(nodes, first + 1, own - first), "")
        after = F.array_join(F.slice(nodes, own + 2, first + FAN_OUT - 1 - own), "")
        steps.append(F.when(F.col("height") > level + i, F.struct(before.alias("before"), after.alias("after"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _grow(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The stored levels of all trees, from (group, height, place, digest, row) up to one node per group."""
    top = leaves.agg(F.max("height")).first()[0] or 0
    levels = [leaves]
    for level in range(0, top, KEPT_EVERY):
        trees = _subtrees(levels[-1].withColumn("row", F.lit(None).cast("int")), level)
        nodes = trees.select("group", "height", "place", F.col(f"l{KEPT_EVERY}")[0].alias("digest"))
        levels.append(store(nodes, f"{path}/level_{level + KEPT_EVERY}"))
    return levels


def _prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """(group, row, digest, path, ...) of every leaf, given the path above each group's root.

    ``above`` has one row per group: group, path and any columns to hand down.
    """
    handed = [c for c in above.columns if c not in ("group", "path")]
    known = above.withColumn("place", F.lit(0).cast("long"))
    for number in reversed(range(len(levels) - 1)):
        level = number * KEPT_EVERY
        nodes = levels[number] if number == 0 else levels[number].withColumn("row", F.lit(None).cast("int"))
        trees = _subtrees(nodes, level).join(known, ["group", "place"])
        one = F.transform(
            "children", lambda c, i: F.struct(c["place"].alias("place"), c["digest"].alias("digest"), c["row"].alias("row"),
                                              F.concat(_siblings(level, i), F.col("path")).alias("path"))
        )
        known = trees.select("group", *handed, F.explode(one).alias("node")).select("group", *handed, "node.*")
        if number:
            known = known.drop("digest", "row")
    if len(levels) == 1:
        known = levels[0].join(known, ["group", "place"])
    return known


def prove_rows(rows: DataFrame, work_path: str, digest: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows that carry a leaf digest.

    ``path`` lists, from the leaf to the root, the joined digests ``before``
    and ``after`` the node in its run; :func:`fold` follows it. Groups stand in
    byte order of their text with the NULL group first, rows in ascending
    ``order`` with NULL first; rows equal in it are ordered by digest. Repeated
    rows are leaves of their own. An empty table gives no rows. Columns of
    ``rows`` named ``subroot``, ``root`` or ``path`` are replaced.
    ``work_path`` is a fresh shared folder for the stored levels.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(
        name.alias("group"), F.col(f"`{order}`").alias("sorted"), F.col(f"`{digest}`").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
    )
    leaves = place_in_groups(leaves, "group", ["sorted", "digest"], f"{work_path}/leaves").drop("sorted")
    levels = _grow(leaves, f"{work_path}/groups")

    subroots = only(levels[-1], "group", "digest").select(
        F.lit("").alias("group"), F.col("group").alias("sorted"), "digest", F.struct("group", F.col("digest").alias("subroot")).alias("row")
    )
    subroots = place_in_groups(subroots, "group", ["sorted"], f"{work_path}/subroots").drop("sorted")
    tops = _grow(subroots, f"{work_path}/top")
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = only(tops[-1], "group", "digest").select("group", F.col("digest").alias("root"), nothing.alias("path"))
    above = _prove(tops, root).select("row.group", "row.subroot", "root", "path")
    return _prove(levels, above).select("row.*", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf digest and its path."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))
