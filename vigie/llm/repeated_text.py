"""Removal of byte strings that occur earlier in the corpus.

A byte goes when some string of ``length`` bytes covers it that also starts
earlier: in a document with a smaller doc_id, or further up in the same one.
Sorting all suffixes would find these strings, but not for a corpus that fits
no machine. Three ideas of suffix sorting by bucket pointers remain:

- Strings are compared by bucket identifiers. The bucket of 2n bytes follows
  from the buckets of the n bytes at a place and of the n bytes after them, so
  identifiers of 1, 2, 4 ... 32 bytes are each derived from the ones before.
- Only one place per neighbourhood is sorted: the 32 bytes with the smallest
  identifier inside a string. Equal strings choose the same place, which stands
  for all strings around it. About one byte in 35 is such an anchor.
- Buckets that hold one entry are finished. Buckets whose entries agree in all
  bytes around the anchor are too. The rest is refined by the identifiers of the
  bytes further left and right, and at last string by string inside each bucket.

Identifiers have 64 bits and depend on content alone, so tasks agree on them
without exchanging anything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigie.llm.batches import _BASE, _VALUES, by_bytes, mixed, text_bytes
from vigie.sources.tables import store

#: Bytes of an anchor: a power of two.
ANCHOR = 32
_PLACE = np.uint64((1 << 24) - 1)
_CHUNK = 1 << 23


def bucket_ids(data: np.ndarray) -> np.ndarray:
    """Identifier of the ``ANCHOR`` bytes from each place on."""
    ids, known, factor = _VALUES[data], 1, _BASE
    while known < ANCHOR:
        ids = ids[:-known] * np.uint64(factor) + ids[known:]
        known, factor = 2 * known, factor * factor % (1 << 64)
    return mixed(ids)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Rows (text, first string, strings, anchor's bucket, bucket of all bytes around it, left, right).

    A run is a series of successive strings of one text with the same anchor.
    ``left`` and ``right`` are 8 bits of the buckets half a string's slack before
    and after the anchor, 0 where no string of the run reaches so far. Every
    string reaches one of them, so runs that share a string agree in one.
    """
    half = (length - ANCHOR) // 2
    for at in range(0, max(0, len(data) - length + 1), _CHUNK):
        ids = bucket_ids(data[at : at + _CHUNK + length - 1])
        marked = (ids & ~_PLACE) | np.arange(len(ids), dtype=np.uint64)
        anchor = (sliding_least(marked, length - ANCHOR + 1) & _PLACE).astype(np.int64)
        change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        inner = bounds[(bounds > at) & (bounds < at + len(anchor))] - at
        starts = np.unique(np.concatenate([[0], change, inner]))
        ends = np.append(starts[1:], len(anchor))
        text = np.searchsorted(bounds, starts + at, "right") - 1
        ends = np.minimum(ends, bounds[text + 1] - length + 1 - at)  # strings end with their text
        real = ends > starts
        starts, ends, text = starts[real], ends[real], text[real]
        place, last = anchor[starts], ends - 1 + length - ANCHOR
        around = (ends - starts).astype(np.uint64) * np.uint64(1 << 20) + (place - starts).astype(np.uint64)
        for k in range(-(-length // ANCHOR)):
            around = mixed(around + ids[np.minimum(starts + k * ANCHOR, last)])
            around = mixed(around + ids[np.maximum(last - k * ANCHOR, starts)])
        side = lambda places: (ids[np.clip(places, 0, len(ids) - 1)] % np.uint64(255)).astype(np.int64) + 1
        left = np.where(place - starts >= half, side(place - half), 0)
        right = np.where(place - (ends - 1) <= half, side(place + half), 0)
        yield np.stack([text, starts + at - bounds[text], ends - starts, ids[place].view(np.int64), around.view(np.int64), left, right])


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, first, extent, bucket, around): runs of all documents.

    ``extent`` packs what is small: minus the number of strings of a repeated
    run, else the number of strings, ``left`` and ``right``, 8 bits each.

    Of runs that agree in all bytes, each batch keeps the earliest; the others
    are marked as repeated at once, so a passage found everywhere is sent once
    per batch and not once per document. Runs at one place of rows that share a
    doc_id are the same occurrence, and none of them repeats another.
    """

    def find(batches):
        for batch in by_bytes(batches):
            data, bounds = text_bytes(batch.column("text"))
            parts = list(anchored_runs(data, bounds, length))
            if not parts:
                continue
            text, first, strings, bucket, around, left, right = np.concatenate(parts, axis=1)
            rank = pc.rank(batch.column("doc_id"), tiebreaker="dense").to_numpy().astype(np.int64)
            order = np.lexsort((first, rank[text], around))
            heads = np.flatnonzero(np.append(True, around[order[1:]] != around[order[:-1]]))
            earliest = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
            repeated = np.zeros(len(order), bool)
            repeated[order] = (rank[text[order]] != rank[text[earliest]]) | (first[order] != first[earliest])
            # Successive repeated runs of a text become one, in a bucket of its own.
            joined = np.flatnonzero(~(repeated & np.append(False, repeated[:-1] & (text[1:] == text[:-1]) & (first[1:] == first[:-1] + strings[:-1]))))
            if len(joined):
                strings = np.add.reduceat(strings, joined)
            text, first, repeated = text[joined], first[joined], repeated[joined]
            extent = np.where(repeated, -strings, strings | left[joined] << 8 | right[joined] << 16)
            own = mixed((rank[text] * 1_000_003 + first).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array(first.astype(np.int32)),
                    pa.array(extent.astype(np.int32)),
                    pa.array(np.where(repeated, own, bucket[joined])),
                    pa.array(np.where(repeated, 0, around[joined])),
                ],
                ["doc_id", "first", "extent", "bucket", "around"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, first int, extent int, bucket long, around long")


def _shared(runs: DataFrame) -> DataFrame:
    """(doc_id, first, strings, open, bucket): runs that repeat earlier ones, or may do so in part.

    A run repeats another one that starts earlier and agrees in all bytes. It
    stays ``open`` if a different run of its bucket has the same left or right side.
    """
    differ = lambda *by: f"min(around) over (partition by {', '.join(by)}) < max(around) over (partition by {', '.join(by)})"
    later = "extent < 0 or rank() over (partition by bucket, around order by doc_id, first) > 1"
    runs = runs.selectExpr("*", f"{differ('bucket')} as differ", f"{later} as later").where("later or differ")
    runs = runs.selectExpr("*", "if(extent < 0, -extent, extent & 255) as strings", "extent >> 8 & 255 as left", "extent >> 16 & 255 as right")
    sides = [f"{side} > 0 and {differ('bucket', side)}" for side in ("left", "right")]
    runs = runs.selectExpr("doc_id", "first", "strings", f"not later and ({' or '.join(sides)}) as open", "later", "bucket")
    return runs.where("later or open").drop("later")


def _refine(pieces: DataFrame, length: int) -> DataFrame:
    """(doc_id, first, strings): runs of strings inside the pieces that also start earlier.

    Pieces are dealt out by bucket once. Equal strings have equal buckets, so
    comparing single strings and joining them to runs again moves no more data.
    """
    at = F.explode(F.sequence(F.lit(0), F.col("strings") - 1))
    strings = pieces.repartition("bucket").select("bucket", "doc_id", "first", "bytes", at.alias("at"))
    strings = strings.select("bucket", "doc_id", "first", "at", F.xxhash64(F.substring("bytes", F.col("at") + 1, F.lit(length))).alias("string"))
    earlier = Window.partitionBy("bucket", "string").orderBy("doc_id", F.col("first") + F.col("at"))
    again = strings.withColumn("place", F.rank().over(earlier)).where("place > 1")
    found = again.groupBy("bucket", "doc_id", "first").agg(F.collect_set("at").alias("at"))
    edge = lambda step: F.sort_array(F.array_except("at", F.transform("at", lambda x: x + step)))
    runs = found.select("doc_id", "first", F.inline(F.arrays_zip(edge(1).alias("head"), edge(-1).alias("last"))))
    return runs.selectExpr("doc_id", "first + head as first", "last - head + 1 as strings")


def _merged(first: np.ndarray, strings: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte spans covered by runs of strings, merged and in order."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(first.tolist(), (first + strings + length - 1).tolist())):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _cut(rows: DataFrame, length: int) -> DataFrame:
    """Result of each text given its ``runs`` of repeated strings."""

    def cut(batches):
        for batch in by_bytes(batches):
            out = []
            for doc_id, text, runs in zip(*(batch.column(c) for c in ("doc_id", "text", "runs"))):
                data = (text.as_py() or "").encode()
                table = np.array([(r["first"], r["strings"]) for r in runs.as_py() or []], np.int64).reshape(-1, 2)
                spans, digest, at = _merged(table[:, 0], table[:, 1], length), hashlib.sha256(), 0
                for start, end in spans:
                    digest.update(data[at:start])
                    at = end
                digest.update(data[at:])
                out.append((doc_id.as_py(), len(data), [{"start": a, "end": b} for a, b in spans], digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ids = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    schema = pa.schema([("doc_id", ids), ("n_bytes", pa.int64()), ("spans", spans), ("kept_sha256", pa.string())])
    return rows.mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept_sha256 string")


def find_repeated_text(docs: DataFrame, work_path: str, length: int = 100) -> DataFrame:
    """What to cut from each document so that no string of ``length`` bytes stays twice.

    One row per row of ``docs``: doc_id, n_bytes, spans (start and exclusive
    end of every maximal run of removed bytes, in UTF-8 bytes) and kept_sha256
    (of the bytes that remain). Strings never cross documents and are judged on
    the input. NULL texts are empty, texts shorter than ``length`` stay whole.
    Rows without a doc_id stay whole too and are compared with no other row. Rows that share a doc_id count as one
    document and share their spans. Other columns are ignored.
    ``work_path`` is a fresh shared folder.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    runs = store(_shared(_runs(known, length)), f"{work_path}/runs")
    by_doc = lambda r, *columns: r.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("runs"))

    # Both joins deal the texts out by doc_id in the same way, so Spark moves them once.
    data = F.col("text").cast("binary")
    texts = known.join(by_doc(runs.where("open"), "first", "strings", "bucket"), "doc_id")
    pieces = texts.select("doc_id", data.alias("data"), F.inline("runs")).select(
        "doc_id", "first", "strings", "bucket", F.substring("data", F.col("first") + 1, F.col("strings") + length - 1).alias("bytes")
    )
    repeated = runs.where("not open").select("doc_id", "first", "strings").unionByName(_refine(pieces, length))
    found = known.join(by_doc(repeated, "first", "strings"), "doc_id", "left")
    return _cut(found.unionByName(docs.where("doc_id is null"), allowMissingColumns=True), length)
