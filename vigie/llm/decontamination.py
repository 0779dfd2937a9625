"""Benchmark passages inside documents, found despite small edits.

Comparing every document window with every benchmark item by edit distance is
out of reach. The CGK embedding makes the comparison cheap: a random walk reads
a word sequence and, depending on the word and the step, stays or moves on;
walks over two sequences that differ by few edits soon read the same words
again, so a small edit distance becomes a small Hamming distance. Sampling a
few steps of the walk gives a hash that close sequences share with good
probability, and several samples of several walks make a miss unlikely.

Short walks start at every ``STRIDE``-th word of a document. Each item is hashed
from several runs of ``STRIDE`` successive words spread over its length, so one
word of each run lines up, and a long item is found as surely as a short one.
Every hit is verified by the exact edit distance between the item and the
passage. Items of a few words are searched for word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.llm.batches import by_bytes, word_codes

#: Share of an item's words that may be inserted, deleted or replaced.
EDITS = 0.2
#: Items with fewer words are found only without edits.
LEAST_WORDS = 12
STRIDE = 4
#: Steps of a walk, and the words it reads on average.
WALKED, WINDOW = 12, 7
#: Runs of words from which an item is hashed, at most.
RUNS = 8
#: Random walks, hashes taken from each, and steps sampled for a hash. So many that at least
#: 95 % of the passages with all allowed edits are found, whatever the length of the item.
WALKS, SAMPLES, STEPS = 2, 12, 6
#: Items that one pass over the documents searches for, and their characters.
BLOCK_ITEMS, BLOCK_CHARS = 10_000, 16_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


#: Bytes between words: all of ASCII but letters and digits.
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())


def text_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, whatever their case, and the bounds of each text."""
    return word_codes(pc.utf8_lower(texts), _BETWEEN)


class Plan:
    """The random choices, equal in every task: which steps each hash samples."""

    def __init__(self):
        draw = np.random.default_rng(20)
        self.tables = WALKS * SAMPLES
        self.sampled: dict[tuple[int, int], list[int]] = {}  # (walk, step) to the hashes that read there
        for table in range(self.tables):
            for step in draw.choice(WALKED, STEPS, replace=False):
                self.sampled.setdefault((table // SAMPLES, int(step)), []).append(table)

    def hashes(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(table, hash of the walk from each start). Past the end a walk reads zeros."""
        codes = np.append(codes, np.zeros(WALKED, np.uint64))
        for walk in range(WALKS):
            moves = (codes ^ np.uint64(walk + 1)) * _ODD
            at, keys = starts.copy(), {}
            for step in range(WALKED):
                tables = self.sampled.get((walk, step), ())
                read = codes[at] if tables else None
                for table in tables:
                    keys[table] = keys[table] * _ODD + read if table in keys else read
                at += ((moves[at] >> np.uint64(step + 16)) & np.uint64(1)).astype(at.dtype)
            for table, key in keys.items():
                yield table, key ^ (key >> np.uint64(31))


def hashed_places(length: int) -> np.ndarray:
    """Words of an item from which it is hashed: runs of ``STRIDE``, spread over the item."""
    last = length - WINDOW - STRIDE + 1
    runs = np.linspace(0, last, min(RUNS, last // STRIDE + 2)).astype(np.int64)
    return np.unique(runs[:, None] + np.arange(STRIDE))


def edit_distance_within(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Least edits between the item and any part of the region, and where that part ends.

    One column of the comparison is kept as the bits of two integers, so each
    word of the region costs a few operations.
    """
    places: dict[int, int] = {}
    for i, code in enumerate(item.tolist()):
        places[code] = places.get(code, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, best_end = distance, 0
    for end, code in enumerate(region.tolist(), 1):
        same = places.get(code, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(diagonal | more)), more & diagonal
        if distance < best:
            best, best_end = distance, end
    return best, best_end


class Phrases:
    """Short items, found word for word."""

    def __init__(self, codes: list[np.ndarray]):
        self.codes = codes
        self.tables = {}
        for length in sorted({len(c) for c in codes}):
            number = np.array([n for n, c in enumerate(codes) if len(c) == length])
            keys = self._keys(np.concatenate([codes[n] for n in number]), length)[::length]
            order = np.argsort(keys, kind="stable")
            self.tables[length] = keys[order], number[order]

    @staticmethod
    def _keys(codes: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each place on."""
        count = max(0, len(codes) - length + 1)
        keys = np.zeros(count, np.uint64)
        for word in range(length):
            keys = keys * _ODD + codes[word : word + count]
        return keys

    def first_places(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, phrase, word after it) where each phrase first stands in each text."""
        for length, (known, number) in self.tables.items():
            keys = self._keys(codes, length)
            first, last = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            start = np.flatnonzero(last > first)
            text = np.searchsorted(bounds, start, "right") - 1
            inside = start + length <= bounds[text + 1]
            start, text = start[inside], text[inside]
            # Of equal phrases in a text only the first is looked at.
            once = np.sort(np.unique(np.stack([text, first[start]]), axis=1, return_index=True)[1])
            for at, row in zip(start[once].tolist(), text[once].tolist()):
                for phrase in number[first[at] : last[at]].tolist():
                    if np.array_equal(self.codes[phrase], codes[at : at + length]):
                        yield row, phrase, int(at + length - bounds[row])


class Items:
    """Benchmark items of one block, hashed for lookup."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        short = [(i, codes) for i, codes in items if len(codes) < LEAST_WORDS]
        items = [(i, codes) for i, codes in items if len(codes) >= LEAST_WORDS]
        self.ids = [i for i, _ in items + short]
        self.phrases = Phrases([codes for _, codes in short])
        self.codes = [codes for _, codes in items]
        self.plan = Plan()
        if not items:
            return
        self.lengths = np.array([len(c) for c in self.codes])
        self.words = np.zeros((len(items), 1 << 10), bool)
        for number, codes in enumerate(self.codes):
            self.words[number, codes & np.uint64(self.words.shape[1] - 1)] = True
        # All items one after another, with room for the last walk of each.
        apart = np.zeros(WALKED, np.uint64)
        heads = np.cumsum(self.lengths + WALKED) - self.lengths - WALKED
        places = [hashed_places(n) for n in self.lengths.tolist()]
        number, shift = np.repeat(np.arange(len(items)), [len(p) for p in places]), np.concatenate(places)
        self.tables = [None] * self.plan.tables
        for table, keys in self.plan.hashes(np.concatenate([c for codes in self.codes for c in (codes, apart)]), heads[number] + shift):
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[keys & np.uint64(seen.size - 1)] = True
            self.tables[table] = (keys[order], number[order].astype(np.int32), shift[order].astype(np.int32), seen)

    def candidates(self, codes: np.ndarray, starts: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Distinct (item, start of the item in the text) pairs that share a hash and enough words, as rows in order.

        ``heads`` tells where the text of each start begins; no item starts before it.
        """
        if not self.codes:
            return np.zeros((0, 2), np.int64)
        found, n = [np.zeros(0, np.int64)], len(codes) + 1
        for table, keys in self.plan.hashes(codes, starts):
            known, number, shift, seen = self.tables[table]
            hit = np.flatnonzero(seen[keys & np.uint64(seen.size - 1)])
            first, last = np.searchsorted(known, keys[hit], "left"), np.searchsorted(known, keys[hit], "right")
            each = last - first
            which = np.repeat(first - (np.cumsum(each) - each), each) + np.arange(each.sum())
            place = np.maximum(np.repeat(starts[hit], each) - shift[which], np.repeat(heads[hit], each))
            found.append(np.unique(number[which].astype(np.int64) * n + place))
        pairs = np.unique(np.concatenate(found))
        items, starts = pairs // n, pairs % n
        # A passage with k edits, at most k words off, shares all but 2k words with the item.
        missing = 2 * (EDITS * self.lengths[items]).astype(np.int64)
        left, word = np.arange(len(pairs)), 0
        likely = [left[:0]]
        while len(left):
            at = np.minimum(starts[left] + word, len(codes) - 1)
            missing[left] -= ~self.words[items[left], codes[at] & np.uint64(self.words.shape[1] - 1)]
            word += 1
            left = left[missing[left] >= 0]
            ended = self.lengths[items[left]] == word
            likely.append(left[ended])
            left = left[~ended]
        chosen = np.sort(np.concatenate(likely))
        return np.column_stack([items[chosen], starts[chosen]])

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items it contains with place and edits, by item."""
        codes, bounds = text_codes(texts)
        starts = np.concatenate([np.arange(a, b, STRIDE) for a, b in zip(bounds, bounds[1:])] or [np.zeros(0)]).astype(np.int64)
        heads = bounds[np.searchsorted(bounds, starts, "right") - 1]
        pairs = self.candidates(codes, starts, heads)
        owners = np.searchsorted(bounds, pairs[:, 1], "right") - 1
        regions: list[list[int]] = []  # (text, item, first word, end), those that overlap joined
        for (number, start), row in zip(pairs.tolist(), owners.tolist()):
            around = int(EDITS * len(self.codes[number])) + STRIDE
            low, high = max(bounds[row], start - around), min(bounds[row + 1], start + len(self.codes[number]) + around)
            if regions and regions[-1][:2] == [row, number] and low <= regions[-1][3]:
                regions[-1][3] = high
            else:
                regions.append([row, number, low, high])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, number, low, high in regions:
            edits, end = edit_distance_within(self.codes[number], codes[low:high])
            if edits <= int(EDITS * len(self.codes[number])):
                place = (edits, int(low + end - bounds[row]))
                best[row, number] = min(best.get((row, number), place), place)
        for row, phrase, end in self.phrases.first_places(codes, bounds):
            best[row, len(self.codes) + phrase] = (0, end)
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        for (row, number), (edits, end) in sorted(best.items()):
            leaks[row].append({"item_id": self.ids[number], "end_word": end, "edits": edits})
        return leaks


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    block, size = [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("string")).toLocalIterator():
        codes, _ = text_codes(pa.array([text], pa.string()))
        if len(codes):
            block.append((item_id, codes))
            size += len(text)
        if len(block) >= BLOCK_ITEMS or size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items each text contains.

    ``items`` has item_id and text. A leak is (item_id, end_word: the word
    after the passage, edits: words inserted, deleted or replaced, at most a
    fifth of the item). Case and punctuation don't matter. Items are searched
    for in blocks of bounded size, each in one pass over all documents; items
    under ``LEAST_WORDS`` words are found without edits only, and those without
    a word, NULL ones included, are left out. Every row
    and column of ``docs`` is kept, a column named ``leaks`` is replaced, and
    NULL or empty texts have no leaks.
    """
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast("array<struct<item_id:bigint,end_word:bigint,edits:int>>"))
    schema = T.StructType([*docs.schema.fields])

    def search(block):
        ready = []

        def run(batches):
            for batch in by_bytes(batches):
                if not ready:
                    ready.append(Items(block))
                place = batch.schema.get_field_index("leaks")
                found = ready[0].leaks(batch.column("text").cast(pa.string()))
                leaks = [old + new for old, new in zip(batch.column("leaks").to_pylist(), found)]
                yield batch.set_column(place, batch.schema.field(place), pa.array(leaks, batch.schema.field(place).type))

        return run

    for block in _blocks(items):
        docs = docs.mapInArrow(search(block), schema)
    return docs
