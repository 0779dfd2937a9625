"""Phrases whose words stand together more often than apart.

Counting every phrase of a corpus exactly needs very many counters, most of
them for phrases seen once. They are kept in counting quotient filters. Words
that are frequent enough get dense ids, a phrase is the number that its packed
ids form, and an invertible scrambling spreads these numbers evenly. The top
bits of a scrambled number, the quotient, are stored as positions in a sorted
bit vector, the remaining bits in full, so a counter takes a few bytes and
loses nothing: phrases are read back from their numbers.

Each task builds filters of its own text. They are sent out by ranges of the
scrambled number, which no frequent phrase can make uneven, and merged there
as sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.batches import by_bytes, mixed
from vigie.llm.manifest import place_in_groups
from vigie.sources.tables import store

LONGEST = 4
#: Words that are numbered and counted together, about 12 MB of text.
BLOCK_WORDS = 2_000_000
#: Counters that one merge holds, about, whatever the size of the corpus.
RANGE_COUNTERS = 1 << 21

#: Characters that end a piece of text; no phrase runs across them.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_LOWER = bytes(ord(",") if b in _ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))


class _LocalIds(dict):
    """Numbers the words of one language within a block, from 1; a piece's end is 0."""

    def __init__(self, lang: str, words: list):
        super().__init__({b",": 0})
        self.lang, self.words = lang, words

    def __missing__(self, word: bytes) -> int:
        self.words.append((self.lang, word))
        self[word] = len(self.words)
        return len(self.words)


def _number_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of text as word numbers, each with its own list of words and their counts."""
    schema = pa.schema([
        ("block", pa.int64()), ("words", pa.list_(pa.struct([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())]))),
        ("size", pa.int64()), ("numbers", pa.binary()),
    ])
    words, known, parts, total, block = [], {}, [], 0, TaskContext.get().partitionId() << 32

    def finished() -> pa.RecordBatch:
        numbers = np.concatenate(parts)
        counts = np.bincount(numbers, minlength=len(words) + 1)[1:]
        listed = [{"lang": lang, "word": word, "n": n} for (lang, word), n in zip(words, counts.tolist())]
        packed = pa.compress(numbers.tobytes(), "zstd", asbytes=True)
        return pa.RecordBatch.from_pylist([{"block": block, "words": listed, "size": numbers.nbytes, "numbers": packed}], schema)

    for batch in by_bytes(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if not text:
                continue
            if lang not in known:
                known[lang] = _LocalIds(lang, words)
            tokens = text.encode().translate(_LOWER).replace(b",", b" , ").split()
            tokens.append(b",")
            parts.append(np.fromiter(map(known[lang].__getitem__, tokens), np.int32, len(tokens)))
            total += len(tokens)
            if total >= BLOCK_WORDS:
                yield finished()
                words, known, parts, total, block = [], {}, [], 0, block + 1
    if parts:
        yield finished()


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


class PhraseCode:
    """Phrases of ``length`` words with ids of ``bits`` bits as scrambled numbers, and back.

    A number is held in ``top``, its first 64 bits at most, and ``low``, the
    ``low_bits`` that remain. Each half of the phrase is scrambled by the other
    half in turn, which can be undone in reverse order.
    """

    def __init__(self, length: int, bits: int):
        self.length, self.bits = length, bits
        self.left, self.right = length // 2 * bits, (length - length // 2) * bits
        self.low_bits = max(0, length * bits - 64)
        self.top_bits = length * bits - self.low_bits

    def _scramble(self, left: np.ndarray, right: np.ndarray, turns: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        for turn in turns:
            if turn % 2:
                left = left ^ (mixed(right + np.uint64(turn)) >> np.uint64(64 - self.left))
            else:
                right = right ^ (mixed(left + np.uint64(turn)) >> np.uint64(64 - self.right))
        return left, right

    def encode(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        halves = []
        for part in (ids[: self.length // 2], ids[self.length // 2 :]):
            packed = part[0].astype(np.uint64)
            for word in part[1:]:
                packed = packed << np.uint64(self.bits) | word.astype(np.uint64)
            halves.append(packed)
        left, right = self._scramble(*halves, range(4))
        low = np.uint64(self.low_bits)
        return left << np.uint64(self.right - self.low_bits) | right >> low, right & _mask(self.low_bits)

    def decode(self, top: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        kept = self.right - self.low_bits
        left, right = top >> np.uint64(kept), (top & _mask(kept)) << np.uint64(self.low_bits) | low
        ids = []
        for packed, n in zip(self._scramble(left, right, reversed(range(4))), (self.length // 2, self.length - self.length // 2)):
            ids += [(packed >> np.uint64(self.bits * (n - 1 - i)) & _mask(self.bits)).astype(np.int32) for i in range(n)]
        return ids


Counters = tuple[np.ndarray, np.ndarray, np.ndarray]


def merged(code: PhraseCode, parts: list[Counters]) -> Counters:
    """Sorted counters (top, low, count) of several lists, equal numbers added up."""
    top, low, counts = (np.concatenate(p) for p in zip(*parts))
    order = np.lexsort((low, top)) if code.low_bits else np.argsort(top, kind="stable")
    top, low = top[order], low[order]
    new = np.ones(len(top), bool)
    new[1:] = (top[1:] != top[:-1]) | (low[1:] != low[:-1])
    starts = np.flatnonzero(new)
    return top[starts], low[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


FILTER_SCHEMA = "length int, range bigint, size bigint, slots binary, remainders binary, lows binary, repeats binary, large binary"


def _low_bytes(numbers: np.ndarray, n: int) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n].tobytes()


def _from_low_bytes(data: bytes, n: int, size: int) -> np.ndarray:
    out = np.zeros((size, 8), np.uint8)
    out[:, :n] = np.frombuffer(data, np.uint8).reshape(size, n)
    return out.view("<u8").ravel().astype(np.uint64)


def _quotient_bits(rest: int, size: int) -> int:
    """Bits of the quotient: the remainder has whole bytes, and there are at most eight slots a counter or 128 in all."""
    bits = rest % 8
    while bits + 8 <= rest and 1 << bits + 8 <= 8 * size:
        bits += 8
    return bits


def write_filters(code: PhraseCode, counters: Counters, range_bits: int) -> Iterator[dict]:
    """Sorted counters as one quotient filter per range of the scrambled number."""
    top, low, counts = counters
    rest = code.top_bits - range_bits
    ranges = top >> np.uint64(rest) if rest < 64 else np.zeros(len(top), np.uint64)
    starts = np.flatnonzero(np.diff(ranges.astype(np.int64), prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(top)]):
        size = int(end - start)
        quotient = _quotient_bits(rest, size)
        inside = top[start:end] & _mask(rest)
        slots = np.zeros((1 << quotient) + size, bool)
        slots[(inside >> np.uint64(rest - quotient) if quotient else np.zeros(size)).astype(np.int64) + np.arange(size)] = True
        more = counts[start:end] - 1
        yield {
            "length": code.length, "range": int(ranges[start]), "size": size, "slots": np.packbits(slots).tobytes(),
            "remainders": _low_bytes(inside & _mask(rest - quotient), (rest - quotient) // 8),
            "lows": _low_bytes(low[start:end], -(-code.low_bits // 8)),
            "repeats": np.minimum(more, 255).astype(np.uint8).tobytes(), "large": more[more >= 255].astype("<i8").tobytes(),
        }


def read_filter(code: PhraseCode, row: dict, range_bits: int) -> Counters:
    """The sorted counters of a filter."""
    size, rest = row["size"], code.top_bits - range_bits
    quotient = _quotient_bits(rest, size)
    slots = np.flatnonzero(np.unpackbits(np.frombuffer(row["slots"], np.uint8)))[:size] - np.arange(size)
    top = _from_low_bytes(row["remainders"], (rest - quotient) // 8, size)
    if quotient:
        top |= slots.astype(np.uint64) << np.uint64(rest - quotient)
    if range_bits:
        top |= np.uint64(row["range"]) << np.uint64(rest)
    counts = np.frombuffer(row["repeats"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(row["large"], "<i8")
    return top, _from_low_bytes(row["lows"], -(-code.low_bits // 8), size), counts + 1


def count_phrases(blocks: DataFrame, bits: int, words: int, least: int) -> DataFrame:
    """(phrase, f): word ids and frequency of all phrases of 2 to 4 words seen ``least`` times.

    ``blocks`` has ``numbers`` with their ``size``, and ``ids`` listing the
    word ids behind the numbers; words without an id are in no such phrase.
    """
    codes = {n: PhraseCode(n, bits) for n in range(2, LONGEST + 1)}
    wanted = (words // RANGE_COUNTERS).bit_length()
    range_bits = {n: min(wanted, c.top_bits) for n, c in codes.items()}
    schema = pa.schema([("length", pa.int32()), ("range", pa.int64()), ("size", pa.int64()), *[
        (name, pa.binary()) for name in ("slots", "remainders", "lows", "repeats", "large")
    ]])

    def build(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                known = batch.column("ids")[i].values
                numbers = np.frombuffer(pa.decompress(batch.column("numbers")[i].as_py(), batch.column("size")[i].as_py(), "zstd"), np.int32)
                ids = np.zeros(numbers.max() + 1, np.int32)
                ids[known.field("at").to_numpy() + 1] = known.field("id").to_numpy()
                ids = ids[numbers]
                for n, code in codes.items():
                    whole = ids[: len(ids) - n + 1] > 0
                    for k in range(1, n):
                        whole &= ids[k : len(ids) - n + 1 + k] > 0
                    starts = np.flatnonzero(whole)
                    top, low = code.encode([ids[starts + k] for k in range(n)])
                    counters = merged(code, [(top, low, np.ones(len(top), np.int64))])
                    filters = list(write_filters(code, counters, range_bits[n]))
                    if filters:
                        yield pa.RecordBatch.from_pylist(filters, schema)

    def merge(batches):
        def frequent(n, parts):
            top, low, counts = merged(codes[n], parts)
            often = counts >= least
            phrases = np.stack(codes[n].decode(top[often], low[often]), axis=1) if often.any() else np.zeros((0, n), np.int32)
            offsets = np.arange(len(phrases) + 1, dtype=np.int32) * n
            columns = [pa.ListArray.from_arrays(offsets, phrases.ravel()), pa.array(counts[often])]
            return pa.RecordBatch.from_arrays(columns, ["phrase", "f"])

        current, parts, fresh = None, [], 0
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                key = row["length"], row["range"]
                if key != current:
                    if parts:
                        yield frequent(current[0], parts)
                    current, parts, fresh = key, [], 0
                parts.append(read_filter(codes[key[0]], row, range_bits[key[0]]))
                fresh += row["size"]
                # Merging only when as much is new as was merged before keeps the work in proportion.
                if fresh > max(len(parts[0][0]), RANGE_COUNTERS // 2):
                    parts, fresh = [merged(codes[key[0]], parts)], 0
        if parts:
            yield frequent(current[0], parts)

    filters = blocks.select("ids", "size", "numbers").mapInArrow(build, FILTER_SCHEMA)
    spread = filters.repartition("length", "range").sortWithinPartitions("length", "range")
    return spread.mapInArrow(merge, "phrase array<int>, f bigint")


def _best_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds the cut of each phrase into two with the lowest score: (score, k, l, r)."""
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    cuts = cuts.withColumns({"first": F.expr("slice(phrase, 1, k)"), "rest": F.expr(f"slice(phrase, k + 1, {LONGEST})")})
    cuts = cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")
    return cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _largest_around(candidates: DataFrame) -> DataFrame:
    """For every phrase inside a longer candidate, the greatest frequency of such a candidate."""
    inside = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))"
    )
    longer = candidates.where(F.size("phrase") > 2)
    return longer.select(F.explode(inside).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("around"))


def _first_per_lang(phrases: DataFrame, top: int) -> DataFrame:
    """The best ``top`` rows of each language with their rank; a large language is first reduced in parts."""
    order = "order by score desc, a desc, phrase"
    part = "pmod(xxhash64(phrase), 64)"
    parts = phrases.selectExpr("*", f"row_number() over (partition by lang, {part} {order}) as rank").where(F.col("rank") <= top)
    return parts.drop("rank").selectExpr("*", f"row_number() over (partition by lang {order}) as rank").where(F.col("rank") <= top)


def mine_phrases(docs: DataFrame, work_path: str, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of every language, best first.

    Words are runs of characters other than spaces and tabs, A-Z lower-cased;
    phrases stay between punctuation marks and line ends. Per language (``und``
    for NULL): rank, phrase, its frequency a, l and r of its two parts, the
    language's words n, and score = 2000000 a / (l + r) at the weakest cut.
    Phrases seen fewer than ``least`` times are left out, and those that stand
    in a longer one for at least 80 % of their occurrences. NULL and empty
    texts hold no words; repeated rows count again; an empty table gives no
    rows. Columns other than lang and text are ignored. ``work_path`` is a
    fresh shared folder.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    layout = "block bigint, words array<struct<lang:string,word:binary,n:bigint>>, size bigint, numbers binary"
    blocks = store(texts.mapInArrow(_number_words, layout), f"{work_path}/blocks")

    words = blocks.select("block", F.posexplode("words").alias("at", "word")).select("block", "at", "word.*")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least).withColumn("all", F.lit(0))
    vocabulary = place_in_groups(frequent, "all", ["lang", "word"], f"{work_path}/words")
    vocabulary = store(vocabulary.select("lang", "word", "f", (F.col("place") + 1).cast("int").alias("id")), f"{work_path}/vocabulary")

    size = vocabulary.agg(F.max("id"), F.sum("f")).first()
    bits = int(size[0] or 1).bit_length()
    ids = words.join(vocabulary, ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("at", "id")).alias("ids"))
    phrases = count_phrases(blocks.drop("words").join(ids, "block"), bits, size[1] or 0, least)
    phrases = store(phrases, f"{work_path}/phrases")

    counts = phrases.unionByName(vocabulary.select(F.array("id").alias("phrase"), "f"))
    candidates = phrases.withColumnRenamed("f", "a")
    scored = _best_cuts(candidates, counts).join(_largest_around(candidates), "phrase", "left")
    scored = scored.where(F.col("around").isNull() | (F.col("around") * 5 < F.col("a") * 4))
    spelled = (
        scored.select("phrase", "a", "cut", F.posexplode("phrase").alias("at", "id"))
        .join(vocabulary.select("id", "lang", "word"), "id")
        .groupBy("phrase", "a", "cut", "lang")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"].cast("string")), " ").alias("text"))
    )
    best = _first_per_lang(spelled.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"), top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
