"""Arrow batches of texts, cut so that memory follows bytes and not rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_ASCII_LOW = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``limit`` bytes of text each.

    A slice ends after the row that reaches the limit, so a single very long
    text makes a slice of its own. NULL texts count as no bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and the bounds of each; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(_BASE)
    return codes ^ (codes >> np.uint64(29))


def word_codes(texts: pa.Array, between: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, A-Z lower-cased, and the bounds of each text.

    Words are runs of bytes other than ``between``. The hash of a word is a
    polynomial in its bytes, taken from one running sum over the whole slice.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    word = np.ones(256, bool)
    word[list(between)] = False
    inside = word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[_ASCII_LOW[data]] * powers))
    back = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    return mixed((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, bounds)
