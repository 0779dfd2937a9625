"""Merkle proofs against trees built by hand."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vigie.llm import jobs
from vigie.llm.manifest import fold, prove_rows, record_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_by_hand(leaves):
    """Root and, per leaf, the siblings of each level."""
    proofs, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, own in enumerate(at):
            run = own - own % 3
            proofs[i].append(("".join(level[run:own]), "".join(level[own + 1 : run + 3])))
            at[i] = own // 3
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], proofs


def manifest_by_hand(rows):
    """Sorted (leaf, subroot, root, path) of (group, order, leaf) rows."""
    groups = defaultdict(list)
    for group, order, leaf in rows:
        groups[group].append((order is not None, order or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree_by_hand([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree_by_hand([trees[g][0] for g in names])
    return sorted(
        (leaf, trees[g][0], root, tuple(path + up))
        for g, up in zip(names, above)
        for (*_, leaf), path in zip(sorted(groups[g]), trees[g][1])
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {"a": 730, None: 4, "é": 1, "z": 243, "": 3, "b": 244}])
def test_proofs_match_trees_built_by_hand(spark, tmp_path, sizes):
    rows = [(g, i, sha(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [(g, None, sha("no id")) for g in sizes] + [("a", 0, sha("a0"))]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("place", F.lit("x")).withColumn("root", F.lit(1))
    found = prove_rows(frame.repartition(5), str(tmp_path / "work")).withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == manifest_by_hand(rows)
    assert all(r.folded == r.root and r.place == "x" for r in found)


def test_no_rows_have_no_root(spark, tmp_path):
    assert prove_rows(spark.createDataFrame([], "source string, doc_id long, leaf string"), str(tmp_path / "work")).count() == 0


def test_record_digest(spark):
    row = spark.createDataFrame([(7, None, "é:1", "")], "a long, b string, c string, d string")
    assert row.select(record_digest(*map(F.col, "abcd"))).first()[0] == sha("1:7-4:é:10:")


def test_damaged_documents_are_found(spark, tmp_path):
    texts = {1: "one\ntwo", 2: "one\ntwo", 3: None, 4: "", 5: "plain", 6: "\n", 7: "a\nb"}
    rows = [(i, t, "en", "s" if i % 2 else None, i) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.dataset_manifest(spark, str(tmp_path)).collect()}
    damaged = {i for i, t in texts.items() if "\n" in (t or "") and zlib.crc32(str(i).encode()) % 2 == 0}
    assert damaged and {i for i, r in found.items() if not r.verified} == damaged
    assert all((r.folded_root == r.root) == r.verified for r in found.values())
    source = lambda r: f"1:{r[3]}" if r[3] else "-"
    record = lambda r: f"1:{r[0]}{source(r)}2:en1:{r[4]}" + ("-" if r[1] is None else f"{len(r[1].encode())}:{r[1]}")
    by_hand = manifest_by_hand([(r[3], r[0], sha(record(r))) for r in rows])
    proofs = {leaf: (subroot, root, sha("".join(b + a for b, a in path))) for leaf, subroot, root, path in by_hand}
    assert {r.leaf: (r.subroot, r.root, r.proof_sha256) for r in found.values()} == proofs
