"""Groups of documents whose sets of word shingles are nearly equal.

Equal sets are one point from the start. The rest are dealt into neighbourhoods
by bands of minimum hashes, chosen so that a pair at the threshold is missed
less than once in a million times. A neighbourhood is searched with an R-tree
of count vectors: shingles are hashed into groups, a set becomes the point of
its group counts, and the smaller count of each group, summed, bounds how many
shingles two sets, or all sets below two tree nodes, can share. Only pairs that
pass the bound are compared exactly.

Large neighbourhoods are cut into blocks, and each pair of blocks is one task,
so memory stays bounded and no pair is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.batches import by_bytes, mixed, word_codes
from vigie.operators.graph import connected_components
from vigie.sources.tables import store

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Share of pairs at the threshold that no band brings together.
MISSED = 1e-6
#: Coordinates of a count vector, and points in a leaf of the tree.
GROUPS, LEAF = 64, 32
#: Characters of text in one block of a neighbourhood.
BLOCK = 16_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order of their hash, and the bounds of each text.

    A text with fewer than ``width`` words has one shingle of all its words.
    """
    codes, bounds = word_codes(texts, WHITE_SPACE)
    sizes = np.diff(bounds)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(codes)) - bounds[:-1][rows]
    padded = np.append(codes, np.zeros(width, np.uint64))
    shingles = np.zeros(len(codes), np.uint64)
    for k in range(width):
        # A short text ends early: what follows belongs to the next one.
        shingles = mixed(shingles + np.where(inside + k < sizes[rows], padded[k : k + len(codes)], np.uint64(0)))
    full = inside < np.maximum(sizes[rows] - width + 1, 1)
    shingles, rows = shingles[full], rows[full]
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[new], np.searchsorted(rows[new], np.arange(len(sizes) + 1))


def band_sizes(threshold: float) -> tuple[int, int]:
    """Bands, and minimum hashes in each."""
    rows = 6 if threshold >= 0.85 else 4
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**rows)), rows


def _sketches(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands, n_chars); set_id is equal for equal sets, NULL for empty ones."""
    n_bands, n_rows = band_sizes(threshold)
    factors = np.random.default_rng(3).integers(1, 1 << 63, (n_bands, n_rows), np.uint64) | np.uint64(1)

    def sketch(batches):
        seen: set[int] = set()
        for batch in by_bytes(batches):
            shingles, bounds = shingle_sets(batch.column("text"), width)
            sizes = np.diff(bounds)
            filled, starts = sizes > 0, bounds[:-1][sizes > 0]
            ids = mixed(np.add.reduceat(mixed(shingles ^ np.uint64(5)), starts) + sizes[filled].astype(np.uint64)) if len(starts) else shingles
            bands = np.zeros((len(starts), n_bands), np.uint64)
            for band in range(n_bands if len(starts) else 0):
                for factor in factors[band]:
                    least = np.minimum.reduceat(shingles * factor, starts)
                    bands[:, band] = mixed(bands[:, band] + least + np.uint64(band))
            # Copies of a set met before in this task have nothing to add.
            set_ids, keys = np.zeros(len(sizes), np.int64), [None] * len(sizes)
            set_ids[filled] = ids.view(np.int64)
            for row, own, key in zip(np.flatnonzero(filled).tolist(), ids.tolist(), bands.view(np.int64)):
                if own not in seen:
                    seen.add(own)
                    keys[row] = key
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(set_ids, mask=~filled),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array([len(t or "") for t in batch.column("text").to_pylist()], pa.int64()),
                ],
                ["doc_id", "n_shingles", "set_id", "bands", "n_chars"],
            )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_id long, bands array<long>, n_chars long")


class CountTree:
    """An R-tree over the group counts of shingle sets."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray, blocks: np.ndarray):
        self.shingles, self.bounds, self.sizes = shingles, bounds, np.diff(bounds)
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        group = (shingles % np.uint64(GROUPS)).astype(np.int64)
        counts = np.bincount(rows * GROUPS + group, minlength=len(self.sizes) * GROUPS)
        self.counts = counts.reshape(-1, GROUPS).astype(np.int32)
        # Similar sets have similar sizes, so leaves are cut along the size.
        order = np.lexsort((self.sizes, blocks))
        cuts = np.flatnonzero(np.diff(blocks[order])) + 1
        self.leaves = [part[i : i + LEAF] for part in np.split(order, cuts) for i in range(0, len(part), LEAF)]
        self.leaf_block = np.array([blocks[leaf[0]] for leaf in self.leaves])
        self.upper = np.array([self.counts[leaf].max(axis=0) for leaf in self.leaves])
        self.least = np.array([self.sizes[leaf].min() for leaf in self.leaves])
        self.most = np.array([self.sizes[leaf].max() for leaf in self.leaves])

    def labels(self, threshold: float, across: bool) -> np.ndarray:
        """The smallest member each set is linked with; ``across`` compares different blocks only."""
        label = np.arange(len(self.sizes))
        share = threshold / (1 + threshold)  # of both sizes together, that a linked pair has in common
        for i, leaf in enumerate(self.leaves):
            near = np.minimum(self.upper[i], self.upper[i:]).sum(axis=1) >= share * (self.least[i] + self.least[i:]) - 1e-6
            near &= (self.most[i] >= threshold * self.least[i:] - 1e-6) & (self.most[i:] >= threshold * self.least[i] - 1e-6)
            if across:
                near &= self.leaf_block[i:] != self.leaf_block[i]
            for j in (np.flatnonzero(near) + i).tolist():
                other = self.leaves[j]
                apart = label[leaf][:, None] != label[other]
                if not apart.any():
                    continue
                common = np.minimum(self.counts[leaf][:, None], self.counts[other]).sum(axis=2)
                close = apart & (common >= share * (self.sizes[leaf][:, None] + self.sizes[other]) - 1e-6)
                for a, b in np.argwhere(close):
                    a, b = leaf[a], other[b]
                    if label[a] != label[b] and self.linked(a, b, threshold):
                        low, high = sorted((label[a], label[b]))
                        label[label == high] = low
        return label

    def linked(self, a: int, b: int, threshold: float) -> bool:
        one, two = (self.shingles[self.bounds[x] : self.bounds[x + 1]] for x in (a, b))
        at = np.searchsorted(one, two)
        common = int((one[np.minimum(at, len(one) - 1)] == two).sum())
        return common >= threshold * (len(one) + len(two) - common) - 1e-9


def near_duplicates(docs: DataFrame, work_path: str, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Words stand between white space, A-Z count as a-z, and a document's set
    holds its different runs of ``width`` words. Two documents are linked when
    the Jaccard similarity of their sets reaches ``threshold``; component_id is
    the smallest doc_id reachable by links. NULL, empty and blank texts have no
    shingles and are linked with nothing. Repeated rows get equal results, and
    other columns are ignored. ``work_path`` is a fresh shared folder.
    """
    sketches = store(_sketches(docs, width, threshold), f"{work_path}/sketches")
    sets = store(
        sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.max("n_chars").alias("n_chars")),
        f"{work_path}/sets",
    )

    # Sets that share a band are neighbours; a chain along each band joins them all.
    bands = sketches.where("bands is not null").select("set_id", F.explode("bands").alias("band"))
    before = F.expr("lag(set_id) over (partition by band order by set_id)")
    chain = bands.select(before.alias("src"), F.col("set_id").alias("dst")).where("src <> dst")
    hoods = connected_components(chain, f"{work_path}/hoods").withColumnRenamed("node", "set_id")
    members = store(hoods.join(sets, "set_id"), f"{work_path}/members")
    cuts = members.groupBy("component").agg(F.ceil(F.sum("n_chars") / BLOCK).alias("n_blocks"))
    cuts = store(cuts, f"{work_path}/cuts")
    block = F.pmod(F.xxhash64("set_id"), F.greatest("n_blocks", F.lit(1))).alias("block")
    members = members.join(cuts, "component").select(F.col("first").alias("doc_id"), "component", "n_blocks", block)

    # Every pair of blocks meets once, in the task named by both numbers.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(members, "doc_id")
    others = F.sequence(F.lit(0).cast("long"), F.greatest("n_blocks", F.lit(1)) - 1)
    units = texts.withColumn("other", F.explode(others)).select(
        "doc_id", "text", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def link(unit: pa.Table) -> pa.Table:
        unit = unit.combine_chunks()
        shingles, bounds = shingle_sets(unit["text"].chunk(0), width)
        across = unit["low"][0] != unit["high"][0]
        label = CountTree(shingles, bounds, unit["block"].to_numpy()).labels(threshold, across)
        ids = unit["doc_id"]
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"src": ids.take(pa.array(moved)), "dst": ids.take(pa.array(label[moved]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    links = units.groupBy("component", "low", "high").applyInArrow(link, f"src {kind}, dst {kind}")
    joined = connected_components(store(links, f"{work_path}/links"), f"{work_path}/groups").withColumnRenamed("node", "first")
    firsts = sets.join(joined, "first", "left").select("set_id", F.coalesce("component", "first").alias("component_id"))
    firsts = store(firsts, f"{work_path}/firsts")
    return sketches.join(firsts, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
