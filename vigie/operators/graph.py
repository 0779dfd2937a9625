"""Connected components of an undirected graph held as an edge DataFrame.

Every node carries a label, at first the smallest node among itself and its
neighbours. A round improves the labels in three steps:

- propagation: a node learns the smallest label among its neighbours;
- hooking: the node that was its label so far learns it too, so that whole
  groups merge and not just their border;
- jumping: a node takes the label of its label.

Rounds grow with the logarithm of the longest chain. They go on until no node
has a neighbour with a smaller label; there is no limit on their number.

Each round is written to the run's shared scratch folder and read back, which
cuts the lineage (a lost executor costs one round) and lets adaptive execution
split the joins on a hub node or on the label of a giant component. Earlier
rounds are deleted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigie.sources.tables import discard, store


def symmetric_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without NULL ends or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, work_path: str) -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    ``edges`` has columns ``src`` and ``dst``; ids are compared as values
    (ordinal order for strings). ``work_path`` is a fresh folder on storage
    shared by the cluster.
    """
    spark = edges.sparkSession
    e = symmetric_edges(edges)
    # Each node also gets an edge to itself, so one aggregation over a node's
    # edges yields both its current label and the smallest label around it.
    nodes = e.select("src").distinct()
    e = store(e.unionByName(nodes.select("src", F.col("src").alias("dst"))), f"{work_path}/edges")
    labels = store(e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label")), f"{work_path}/labels_0")

    for round_no in count(1):
        near = (
            e.join(labels.select(F.col("node").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("label"), F.max(F.when(F.col("src") == F.col("dst"), F.col("label"))).alias("old"))
        )
        # The number of improved labels is observed while the round is written.
        observed = Observation(f"labels_{round_no}")
        improved = F.col("label") < F.col("old")
        near = store(near.observe(observed, F.count_if(improved).alias("improved")), f"{work_path}/near_{round_no}")
        if observed.get["improved"] == 0:
            return near.select("node", F.col("label").alias("component"))
        hooks = near.where(improved).select(F.col("old").alias("node"), "label")
        hooked = near.select("node", "label").unionByName(hooks).groupBy("node").agg(F.min("label").alias("label"))
        hooked = store(hooked, f"{work_path}/hooked_{round_no}")
        labels = store(jump(hooked), f"{work_path}/labels_{round_no}")
        for earlier in (f"labels_{round_no - 1}", f"near_{round_no}", f"hooked_{round_no}"):
            discard(spark, f"{work_path}/{earlier}")


def jump(labels: DataFrame) -> DataFrame:
    """Give every node the label of its label. ``labels`` is a stored table, so a common label can be split."""
    next_label = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
    return labels.join(next_label, "label", "left").select("node", F.least("label", "next").alias("label"))


def with_component_sizes(labels: DataFrame, work_path: str, component: str = "component") -> DataFrame:
    """Adds ``size``, the number of nodes sharing the node's component.

    Sizes are counted with a map-side combine and stored before they are
    joined, so that the rows of a giant component are spread over many tasks.
    """
    sizes = store(labels.groupBy(component).agg(F.count(F.lit(1)).alias("size")), f"{work_path}/sizes")
    return labels.join(sizes, component, "left")
