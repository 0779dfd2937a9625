"""Packing of tokenized documents into training sequences of a fixed capacity.

Documents are tokenized, closed with an end token and cut only where they are
longer than a sequence. The pieces are then packed in parallel: each task gets
a bounded, mixed share of them, places them best fit first, and improves the
result by swap-based local search: it empties the least filled sequence by
moving a piece into another one, or exchanging it for one or two smaller
pieces there, each step raising the sum of squared fills. Sequences that stay
underfull are opened again and packed together in a next, much smaller pass,
until one share holds them all or their pieces turn out not to fit together.
"""

from __future__ import annotations

import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.llm.batches import by_bytes
from vigie.sources.tables import store

#: Words whose ids a Python worker remembers before it starts over, about 200 MB.
REMEMBERED = 1_000_000
#: Pieces that one task packs together.
SHARE = 32_768
#: A sequence at least this full is left as it is by the next pass.
FULL_ENOUGH = 15 / 16
#: A pass that leaves a larger share of the underfull sequences is the last.
STILL_LEFT = 3 / 4


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the remaining bytes
    take the characters from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + n for n, b in enumerate(others)}


class WordIds:
    """Token ids of texts under a vocabulary that drops white space and case.

    No token spans white space, so each different word of a batch is looked up
    once and its ids are copied to where it stands. A word of letters is one
    unit for the vocabulary, also before a final punctuation mark; such words
    go to the merge model directly and are remembered. All others pass through
    the whole tokenizer.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._marks = {m: self._whole(m) for m in ".,;:!?"}
        self._known: dict[str, bytes] = {}

    def _whole(self, word: str) -> bytes:
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        known = self._known
        plain = word.isascii()
        low = word.lower() if plain else unicodedata.normalize("NFC", word).lower()
        mark = self._marks.get(low[-1:], b"")
        core = low[:-1] if mark else low
        ids = known.get(core)
        if ids is None:
            # Python lowers a final sigma in its own way.
            if not core.isalpha() or "Σ" in word:
                return self._whole(word)
            spelled = core if plain else core.encode().decode("latin-1").translate(self._letters)
            ids = known[core] = b"".join([t.id.to_bytes(4, "little") for t in self._merge(spelled)])
        return ids + mark

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin, with the end."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        each = [self._word(w) for w in words.dictionary.to_pylist()]
        sizes = np.array([len(e) // 4 for e in each], np.int64)
        places = np.cumsum(sizes) - sizes
        which = words.indices.to_numpy()
        ends = np.cumsum(sizes[which])
        begins = ends - sizes[which]
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(places[which] - begins, sizes[which]) + np.arange(total)
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        return np.frombuffer(b"".join(each), "<u4")[at], np.append(0, ends)[offsets]


_ENCODERS: dict[str, WordIds] = {}


def _encoder(path: str) -> WordIds:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordIds(path)
    return _ENCODERS[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) for every document.

    A document is its token ids followed by ``end_id``; NULL and empty texts
    are the end token alone. ``ids`` holds little-endian unsigned 32-bit ids.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches):
        for batch in by_bytes(batches):
            ids, bounds = _encoder(tokenizer_path).ids(pc.fill_null(batch.column("text"), ""))
            rows, piece, start, pieces = [], [], [], []
            for row in range(batch.num_rows):
                whole = ids[bounds[row] : bounds[row + 1]].tobytes() + end
                for at in range(0, len(whole), step):
                    rows.append(row)
                    piece.append(at // step)
                    start.append(at // 4)
                    pieces.append(whole[at : at + step])
            columns = [
                batch.column("doc_id").take(pa.array(rows)),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array([len(i) // 4 for i in pieces], pa.int64()),
                pa.array(map(zlib.crc32, pieces), pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(pieces, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInArrow(cut, schema + (", ids binary" if with_ids else ""))


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item indices: longest item first, into the fullest bin with room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has r tokens of room
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        room -= length
        if room:
            with_room[room].append(at)
            rooms |= 1 << room
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges until none helps.

    The least filled bin gives its items away: each is moved into a bin with
    room, or swapped for a smaller item, or for two smaller ones, of another
    bin. Every step fills a fuller bin further, so the sum of squared fills
    rises and the search ends. It stops early at the least possible number of
    bins.
    """
    least = -(-int(lengths.sum()) // capacity)
    while len(bins) > least:
        bins = sorted(bins, key=lambda b: -int(lengths[b].sum()))
        fill = [int(lengths[b].sum()) for b in bins]
        source = bins[-1]
        changed = True
        while source and changed:
            changed = False
            for item in sorted(source, key=lambda i: -int(lengths[i])):
                length = int(lengths[item])
                target, given = _step(length, bins, fill, lengths, capacity)
                if target is None:
                    continue
                source.remove(item)
                for back in given:
                    bins[target].remove(back)
                    source.append(back)
                bins[target].append(item)
                gained = length - int(lengths[given].sum()) if given else length
                fill[target] += gained
                fill[-1] -= gained
                changed = True
                break
        if source:
            break
        bins.pop()
    return bins


def _step(length, bins, fill, lengths, capacity):
    """The bin that takes an item of this length and the items it gives back."""
    others = [b for b in range(len(bins) - 1) if fill[b] < capacity]
    roomy = [b for b in others if capacity - fill[b] >= length]
    if roomy:
        return max(roomy, key=lambda b: fill[b]), []
    if not others:
        return None, []
    items = np.concatenate([bins[b] for b in others]).astype(np.int64)
    owner = np.repeat(others, [len(bins[b]) for b in others])
    left = lengths[items] + capacity - np.array(fill)[owner] - length  # room left after the exchange
    fits = np.flatnonzero((left >= 0) & (lengths[items] < length))
    if len(fits):
        best = fits[np.argmin(left[fits])]
        return int(owner[best]), [int(items[best])]
    for b in others:
        own = sorted(bins[b], key=lambda i: int(lengths[i]))
        low, high, room = 0, len(own) - 1, capacity - fill[b]
        while low < high:
            pair = int(lengths[own[low]] + lengths[own[high]])
            if pair >= length:
                high -= 1
            elif pair + room < length:
                low += 1
            else:
                return b, [own[low], own[high]]
    return None, []


def _pack_share(capacity: int, pass_no: int, last: bool):
    """Packs all pieces of a task's share and adds their places."""

    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        share = pa.Table.from_batches(batches)
        lengths = share["length"].to_numpy()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset, full = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), np.empty(len(lengths), bool)
        first = (pass_no << 56) + (TaskContext.get().partitionId() << 24)
        for number, items in enumerate(bins):
            ends = np.cumsum(lengths[items])
            sequence[items] = first + number
            offset[items] = ends - lengths[items]
            full[items] = last or ends[-1] >= FULL_ENOUGH * capacity
        for name, column in (("sequence_id", sequence), ("offset", offset), ("closed", full)):
            share = share.append_column(name, pa.array(column))
        yield from share.to_batches()

    return pack


def pack_pieces(pieces: DataFrame, work_path: str, capacity: int = 4096, share: int = SHARE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` column; other columns pass through. Offsets
    run gapless from 0 within each sequence. ``work_path`` is a fresh folder
    on shared storage: each pass is written there and read back.
    """
    spark = pieces.sparkSession
    path = f"{work_path}/pieces"
    pieces.write.parquet(path)
    still_open = spark.read.schema(pieces.schema).parquet(path)
    schema = T.StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long").add("closed", "boolean")
    packed, pass_no, last, underfull = None, 0, False, None
    while not last:
        # Repartitioning without a key mixes short and long pieces evenly.
        shares = max(1, -(-still_open.count() // share))
        last = shares == 1
        path = f"{work_path}/pass_{pass_no}"
        still_open.repartition(shares).mapInArrow(_pack_share(capacity, pass_no, last), schema).write.parquet(path)
        done = spark.read.schema(schema).parquet(path)
        if not last:
            before, underfull = underfull, done.where("not closed and offset = 0").count()
            last = before is not None and underfull > STILL_LEFT * before
        closed = (done if last else done.where("closed")).drop("closed")
        packed = closed if packed is None else packed.unionByName(closed)
        still_open = done.where("not closed").select(*pieces.columns)
        pass_no += 1
    return packed


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    work_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = True,
    share: int = SHARE,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into as few sequences as the search finds.

    One row per piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids_crc32, ids unless ``with_ids`` is off,
    sequence_id and offset. Every row of ``docs`` is packed, repeated ones
    and those with a NULL doc_id or text included; an empty table gives no
    rows. Columns other than doc_id and text are ignored.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, with_ids)
    if not with_ids:
        return pack_pieces(pieces, work_path, capacity, share)
    # Packing tasks hold many pieces at a time, so the ids stay behind and join their places afterwards.
    pieces = store(pieces.withColumn("number", F.monotonically_increasing_id()), f"{work_path}/tokens")
    places = pack_pieces(pieces.select("number", "length"), work_path, capacity, share)
    return pieces.join(places.drop("length"), "number").drop("number")
