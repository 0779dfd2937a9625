"""Fingerprints of texts from prefix polynomial hashes.

The hash of a text is a polynomial in its characters modulo a prime. With the
hashes of all its prefixes at hand, the hash of any span follows from two of
them, so spans are compared without looking at their characters, and the
longest common extension of two places is found by binary search.

A fingerprint is the hash of the whole text and a fixed number of the least
hashes among all its 16-character spans. Two fingerprints tell how much text
two documents share, wherever it stands in them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.batches import by_bytes

WINDOW = 16
#: Span hashes in a fingerprint; likeness is off by 0.06 on average.
KEPT = 64
#: Bytes of text that one task compares at most, about; tasks stream, so this bounds time and not memory.
SHARE_BYTES = 512 << 20

_PRIME = (1 << 31) - 1
_BASES = (1_000_003_987, 1_732_050_809)
_BLOCK = 1 << 15


def _mod(x: np.ndarray) -> np.ndarray:
    """Remainder of numbers below 2 ** 63 by the prime 2 ** 31 - 1."""
    x = (x & _PRIME) + (x >> 31)
    x = (x & _PRIME) + (x >> 31)
    x -= _PRIME * (x >= _PRIME)
    return x


def _powers(base: int) -> np.ndarray:
    """base ** 0 to base ** _BLOCK, by doubling."""
    known = np.ones(1, np.int64)
    while len(known) <= _BLOCK:
        known = np.concatenate([known, _mod(known * pow(base, len(known), _PRIME))])
    return known[: _BLOCK + 1]


_TABLES = [(_powers(b), _powers(pow(b, -1, _PRIME))) for b in _BASES]


class PrefixHashes:
    """Hashes of all prefixes of a text, under two bases, in 8 bytes a character."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.sums = [self._prefixes(*t) for t in _TABLES]

    def _prefixes(self, powers: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.codes) + 1, np.int32)
        for at in range(0, len(self.codes), _BLOCK):
            codes = self.codes[at : at + _BLOCK].astype(np.int64) + 1
            n = len(codes)
            inside = _mod(np.cumsum(_mod(codes * inverse[1 : n + 1])))
            out[at + 1 : at + n + 1] = _mod((inside + int(out[at])) * powers[1 : n + 1])
        return out

    def __len__(self) -> int:
        return len(self.codes)

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of the characters from ``start`` to before ``end``."""
        return tuple((int(s[end]) - int(s[start]) * pow(b, end - start, _PRIME)) % _PRIME for s, b in zip(self.sums, _BASES))

    def windows(self, width: int) -> Iterator[np.ndarray]:
        """Hashes of all spans of this width under the first base, block by block."""
        sums, factor = self.sums[0], pow(_BASES[0], width, _PRIME)
        for at in range(0, len(self) - width + 1, _BLOCK):
            ends = sums[at + width : at + width + _BLOCK].astype(np.int64)
            yield _mod(ends + _PRIME - _mod(sums[at : at + len(ends)] * np.int64(factor)))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` smallest distinct values, in order; all of them if there are fewer."""
    limit = (1 << 32) * 4 * n // max(len(values), 1)
    while True:
        found = np.unique(values[values < limit])
        if len(found) >= n or limit >= 1 << 32:
            return found[:n]
        limit *= 8


def fingerprint(hashes: PrefixHashes) -> bytes:
    """Hash of the whole text (8 bytes), then its least span hashes (4 bytes each).

    A text shorter than a span is one span; an empty text has none.
    """
    least = np.zeros(0, np.int64)
    for block in hashes.windows(min(WINDOW, len(hashes)) or 1):
        least = _least(np.concatenate([least, (block * 0x9E3779B1) & 0xFFFFFFFF]), KEPT)
    whole = hashes.span(0, len(hashes))
    return np.array(whole, ">u4").tobytes() + least.astype(">u4").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Share of text that two fingerprinted texts have in common, from 0 to 1.

    The least hashes of both together are a fair sample of all spans of both;
    the part of them found on both sides estimates the overlap of the span
    sets, here related to their mean size.
    """
    if one == other:
        return 1.0
    a, b = np.frombuffer(one, ">u4")[2:], np.frombuffer(other, ">u4")[2:]
    union = np.union1d(a, b)[:KEPT]
    both = len(np.intersect1d(np.intersect1d(a, b, True), union, True))
    return 2 * both / (len(union) + both) if both else 0.0


def beside_next(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents in descending ``doc_id``, dealt so that each task also holds the one after its last.

    Returns rows (doc_id, text, borrowed), sorted in their task, where only the
    borrowed ones come from the next task's range; the last range borrows the
    first document. Each text moves once. Rows that share a doc_id are ordered
    by text; those without one come last.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"))
    shares = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARE_BYTES + 1)
    ranges = ids.repartitionByRange(shares, F.desc("id")).groupBy(F.spark_partition_id()).agg(F.max("id"))
    tops = -np.sort([-int(r[1]) for r in ranges.collect()] or [0])

    @F.pandas_udf("array<int>")
    def homes(ids: pd.Series) -> pd.Series:
        rising = tops[::-1]
        home = len(tops) - 1 - np.searchsorted(rising, ids.to_numpy(), "left")
        first = tops[home] == ids.to_numpy()
        return pd.Series([[h, (h - 1) % len(tops)] if f else [h] for h, f in zip(home.tolist(), first)])

    low = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    dealt = docs.select("doc_id", "text", F.posexplode(homes(low)).alias("borrowed", "home"))
    dealt = dealt.repartitionById(len(tops), F.col("home")).sortWithinPartitions("borrowed", F.desc_nulls_last("doc_id"), "text")
    return dealt.select("doc_id", "text", (F.col("borrowed") > 0).alias("borrowed")), kind


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, edit=half_replaced) -> DataFrame:
    """Fingerprint of every document, of an edited version, and how alike they are.

    ``edit(text, next_text)`` makes the edited version. One row per row of
    ``docs``: doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint in hex, near_edited and near_next (likeness to the
    edited version and to the next document) and common_start, the characters
    up to the first edit. A NULL text counts as empty; an empty table gives no
    rows. A single document is its own next one. Other columns are ignored.
    """
    rows, kind = beside_next(docs)

    def describe(doc_id, text, hashes, own, following, next_own):
        changed = edit(text, following)
        edited = PrefixHashes(changed)
        print_ = fingerprint(edited)
        return (
            doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own.hex(), print_.hex(),
            likeness(own, print_), likeness(own, next_own), hashes.common_extension(0, edited, 0),
        )

    schema = (
        f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, common_start bigint"
    )
    names = [column.split()[0] for column in schema.split(", ")]

    def compare(batches):
        before = None
        for batch in by_bytes(batches):
            out = []
            for doc_id, text, borrowed in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = PrefixHashes(text)
                own = fingerprint(hashes)
                if before:
                    out.append(describe(*before, text, own))
                before = None if borrowed else (doc_id, text, hashes, own)
                if borrowed:
                    break
            if out:
                columns = [pa.array(c) for c in zip(*out)]
                columns[0] = columns[0].cast(batch.schema.field(0).type)
                yield pa.RecordBatch.from_arrays(columns, names)
            if before is None:
                break

    return rows.mapInArrow(compare, schema)
