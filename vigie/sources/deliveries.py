"""Delivered CSV feed files: read whole, matched by header, accepted or rejected as a whole.

A file is rejected with a reason when its text is no well-formed CSV, a column
of the feed is missing or a header comes twice, a record has another number of
fields than the header, or a number or date is unreadable. Columns the feed
does not declare are ignored, and columns may come in any order.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.schemas import LOAD_DATE
from vigie.sources.headers import name_of


class UnreadableFeed(Exception):
    """Raised when files of a feed cannot be read with its declared columns."""


def _whole(bits: int):
    limit = 1 << (bits - 1)
    return lambda v: re.fullmatch("[+-]?[0-9]+", v) and -limit <= int(v) < limit


def _decimal(value: str):
    return re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value)


def _day(value: str) -> bool:
    try:
        return len(value) == 10 and bool(dt.date.fromisoformat(value))
    except ValueError:
        return False


# Whether a value of each declared type can be read; text always can.
READABLE = {"int": _whole(32), "bigint": _whole(64), "float": _decimal, "double": _decimal, "date": _day}


def read_records(content: str | None, columns: list[tuple[str, str]]) -> tuple[list[list[str | None]], str | None]:
    """Records of a CSV text with the declared (name, type) columns in order, or none and the fault.

    An empty field is None without quotes and empty text with them. Blank
    lines are no records.
    """
    csv.field_size_limit(sys.maxsize)
    lines = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    reader = (r for r in csv.reader(lines, delimiter=";", quoting=csv.QUOTE_NOTNULL, strict=True) if r)
    try:
        names = [name_of(h or "") for h in next(reader, [])]
        if not names:
            return [], "no header"
        if missing := [c for c, _ in columns if c not in names]:
            return [], "missing columns: " + ", ".join(missing)
        if twice := [n for n, times in Counter(names).items() if times > 1]:
            return [], "columns given twice: " + ", ".join(twice)
        places = [names.index(c) for c, _ in columns]
        typed = [(p, c, kind) for p, (c, kind) in zip(places, columns) if kind in READABLE]
        records = []
        for number, record in enumerate(reader, 1):
            if len(record) != len(names):
                return [], f"record {number} has {len(record)} fields, not {len(names)}"
            for place, column, kind in typed:
                if record[place] is not None and not READABLE[kind](record[place]):
                    return [], f"record {number} has no readable {kind} in {column}: {record[place]}"
            records.append([record[p] for p in places])
        return records, None
    except csv.Error as err:
        return [], f"no well-formed CSV: {err}"


def read_files(files: DataFrame, columns: T.StructType) -> DataFrame:
    """Replaces the text of files in ``content`` by their ``records`` and the ``reason`` they are rejected for.

    ``reason`` is NULL for accepted files. A file is read by one task, as line
    breaks may stand inside quotes; other columns pass through.
    """
    kept = [f for f in files.schema if f.name != "content"]
    declared = [(c.name, c.dataType.simpleString()) for c in columns]

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):  # one file at a time, as files may be large
                records, reason = read_records(batch.column("content")[i].as_py(), declared)
                found = [pa.array([records], pa.list_(pa.list_(pa.string()))), pa.array([reason], pa.string())]
                same = [batch.column(f.name).slice(i, 1) for f in kept]
                yield pa.RecordBatch.from_arrays(same + found, [f.name for f in kept] + ["records", "reason"])

    records = T.ArrayType(T.ArrayType(T.StringType()))
    return files.mapInArrow(read, T.StructType([*kept]).add("records", records).add("reason", T.StringType()))


def file_rows(read: DataFrame, columns: T.StructType, *keep: str) -> DataFrame:
    """The records of all accepted files with the declared columns and types, after the columns to ``keep``."""
    records = read.where("reason is null").select(*keep, F.explode("records").alias("record"))
    return records.select(*keep, *[F.get("record", F.lit(i)).cast(c.dataType).alias(c.name) for i, c in enumerate(columns)])


def feed_columns(history: T.StructType) -> T.StructType:
    """The columns a feed file delivers: those of its history without the load date."""
    return T.StructType([c for c in history if c.name != LOAD_DATE])


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All CSV files under ``path`` with the declared columns, matched by header.

    Raises :class:`UnreadableFeed` when a file would be rejected.
    """
    texts = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    read = read_files(texts, schema)
    rejected = read.where("reason is not null").select("file_name", "reason").limit(10).collect()
    if rejected:
        raise UnreadableFeed("; ".join(f"{r.file_name}: {r.reason}" for r in rejected))
    return file_rows(read, schema)
