"""Connected components against a brute-force union-find on small graphs."""

from __future__ import annotations

import random
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from vigie.operators.graph import connected_components, jump, with_component_sizes
from vigie.sources.tables import store


def brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        for n in group:
            out[n] = (min(group), len(group))
    return out


def run(spark, edges, tmp_path):
    df = spark.createDataFrame(edges, "src string, dst string")
    work = str(tmp_path / uuid.uuid4().hex)
    labels = with_component_sizes(connected_components(df, work), work)
    return {r["node"]: (r["component"], r["size"]) for r in labels.collect()}


def test_chain_star_and_self_loop(spark, tmp_path):
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)]
    star = [("hub", f"leaf{i}") for i in range(15)]
    loop = [("solo", "solo")]
    edges = chain + star + loop
    assert run(spark, edges, tmp_path) == brute_force(edges)


def test_long_chains_converge(spark, tmp_path):
    against = [(f"a{i + 1:04d}", f"a{i:04d}") for i in range(200)]
    order = list(range(1000))
    random.Random(5).shuffle(order)
    shuffled = [(f"b{a:04d}", f"b{b:04d}") for a, b in zip(order, order[1:])]
    edges = against + shuffled
    assert run(spark, edges, tmp_path) == brute_force(edges)


def test_giant_component_is_split(spark, tmp_path):
    """One label shared by all nodes is no single task: its join partition is split."""
    n = 400_000
    labels = store(spark.range(n).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("label")), str(tmp_path / "giant"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        jumped = jump(labels)
        assert jumped.where("label = 0").count() == n
        jumped.collect()
        assert "skew=true" in jumped._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_random_graphs(spark, tmp_path, pairs):
    edges = [(f"v{a}", f"v{b}") for a, b in pairs]
    assert run(spark, edges, tmp_path) == brute_force(edges)
