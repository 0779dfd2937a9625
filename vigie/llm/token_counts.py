"""Exact token counts of whole texts under a byte-level BPE vocabulary.

Texts arrive in Arrow batches and only lengths leave. A text is split at safe
boundaries: a space between two characters that are not white space always
starts a new token under the splitting rule of byte-level BPE vocabularies, so
the pieces can be encoded apart and their lengths added. Pieces repeat a lot,
so each worker encodes the ones it has not met yet, in batches balanced by
bytes, and looks up the rest. A very long text is thereby many small pieces
and never one large call.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.batches import by_bytes

#: Pieces remembered by a Python worker before it starts over, about 150 MB.
REMEMBERED = 1_000_000
_ADJACENT_SPACE = re.compile(r"\s\s")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_safely(text: str) -> list[str]:
    """Pieces that, joined by single spaces, give the text back.

    Every piece but the first is encoded together with the space before it.
    """
    return _SAFE_SPACE.split(text) if _ADJACENT_SPACE.search(text) else text.split(" ")


class PieceLengths:
    """Token counts by way of the counts of remembered pieces."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._after_space: dict[str, int] = {}

    def _encode(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        split = [split_safely(t) for t in texts]
        known = self._after_space
        if len(known) > REMEMBERED:
            known.clear()
        unseen = list({p for pieces in split for p in pieces[1:] if p not in known})
        known.update(zip(unseen, self._encode([f" {p}" for p in unseen])))
        first = self._encode([pieces[0] for pieces in split])
        return [n + sum(map(known.__getitem__, pieces[1:])) for n, pieces in zip(first, split)]


_COUNTERS: dict[str, PieceLengths] = {}


def _counter(path: str) -> PieceLengths:
    if path not in _COUNTERS:
        _COUNTERS[path] = PieceLengths(path)
    return _COUNTERS[path]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``n_tokens`` is what the ``tokenizers`` library gives for the whole text
    without added special tokens. NULL and empty texts have 0 bytes and 0
    tokens. Rows are counted one by one: repeated rows give repeated results,
    a NULL doc_id stays NULL, other columns are ignored.
    """
    def lengths(batches):
        for batch in by_bytes(batches):
            texts = pc.fill_null(batch.column("text"), "")
            counts = _counter(tokenizer_path).count(texts.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return rows.mapInArrow(lengths, schema).withColumn("over_limit", F.col("n_tokens") > limit)
