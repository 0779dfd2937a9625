"""Landing folders and the ingestion ledger: which file feeds each table, and
the business date each ingested file carries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.schemas import EXPORTS, FILE_TYPE_PREFIXES, LANDED_SUFFIXES, PICKUP_FEEDS


class MissingFeed(Exception):
    """Raised when a configured feed has no matching landing file."""


FEED_SCHEMA = T.StructType([
    T.StructField("directory", T.StringType(), False),
    T.StructField("keyword", T.StringType(), False),
    T.StructField("suffix", T.StringType(), False),
    T.StructField("target", T.StringType(), False),
])


def feed_table(spark: SparkSession, feeds: list[tuple[str, str, str, str]] = PICKUP_FEEDS) -> DataFrame:
    """The configured feeds as a DataFrame (directory, keyword, suffix, target)."""
    return spark.createDataFrame(feeds, FEED_SCHEMA)


def match_feeds(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landing files joined to the feeds they belong to.

    A file matches when its directory equals the feed's and its name contains
    the keyword and ends with the suffix, case-sensitively. The feed list is a
    configuration of a handful of rows, so it is broadcast and the listing is
    never shuffled for the join.
    """
    cond = (
        (listing["directory"] == feeds["directory"])
        & listing["file_name"].contains(feeds["keyword"])
        & listing["file_name"].endswith(feeds["suffix"])
    )
    return listing.join(F.broadcast(feeds), cond, "inner").select(
        feeds["target"], listing["file_name"], listing["modified_at"]
    )


def newest_file_per_feed(matched: DataFrame) -> DataFrame:
    """Per feed target: the file with the greatest modification time, ties to the greatest name."""
    best = F.max(F.struct(F.col("modified_at"), F.col("file_name")))
    return matched.groupBy("target").agg(best.alias("best"), F.count(F.lit(1)).alias("files_seen")).select(
        "target", "best.file_name", "best.modified_at", "files_seen"
    )


def daily_feed_pickup(listing: DataFrame, feeds: DataFrame, manifest_path: str | None = None) -> DataFrame:
    """Choose the newest landing file of every configured feed.

    Fails with :class:`MissingFeed` when a feed has no match. With
    ``manifest_path``, also writes the source manifest (target to original
    file name) there as JSON lines.
    """
    chosen = newest_file_per_feed(match_feeds(listing, feeds)).select("target", "file_name", "modified_at")
    missing = feeds.join(chosen, "target", "left_anti").select("target").collect()
    if missing:
        raise MissingFeed("no landing file for " + ", ".join(sorted(r["target"] for r in missing)))
    if manifest_path:
        chosen.select("target", F.col("file_name").alias("original_name")).write.mode("overwrite").json(manifest_path)
    return chosen


def file_type_of(name: Column, prefixes: list[tuple[str, str]] = FILE_TYPE_PREFIXES) -> Column:
    """Ledger file type from the exact-case name prefix, else NULL."""
    expr = None
    for prefix, file_type in prefixes:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(file_type)) if expr is None else expr.when(cond, F.lit(file_type))
    return expr


def business_date_of(name: Column) -> Column:
    """First run of eight digits in a file name read as ``yyyyMMdd``; NULL if absent or invalid."""
    digits = F.regexp_extract(name, r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def local_time(moment: dt.datetime) -> Column:
    """A timestamp without time zone showing the clock time of ``moment``, whatever the session's zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def file_date_ledger(listing: DataFrame, ingested_at) -> DataFrame:
    """Ledger rows for landed feed files: name, file type, business date, ingestion time.

    Only names starting with a known prefix and ending in ``.csv`` or
    ``.csv.gpg`` are feed files; ``.tmp``, ``.part`` and other names are skipped.
    """
    name = F.col("file_name")
    landed = None
    for suffix in LANDED_SUFFIXES:
        cond = name.endswith(suffix)
        landed = cond if landed is None else landed | cond
    rows = listing.select("file_name", file_type_of(name).alias("file_type")).where(
        F.col("file_type").isNotNull() & landed
    )
    return rows.select(
        "file_name",
        "file_type",
        business_date_of(name).alias("extracted_date"),
        local_time(ingested_at).alias("ingestion_timestamp"),
    )


def record_files(rows: DataFrame, ledger_path: str, ingested_at: dt.datetime) -> DataFrame:
    """Append the ledger rows of one ingestion to the ledger and read them back.

    Each ingestion has a folder of its own, named after its time: repeating it
    replaces its rows, and those of other ingestions stay.
    """
    path = f"{ledger_path.rstrip('/')}/ingestion={ingested_at:%Y%m%dT%H%M%S%f}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def latest_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str], count_as: str | None = None) -> DataFrame:
    """Per ``key``, the row that is greatest by ``order``, reduced to ``columns``.

    Written as a maximum of a struct, this is a single aggregation with a
    map-side combine: no sort of the whole group and no hot task for a large
    key. Put NULL-last ordering into ``order`` (for example ``c.isNotNull()``
    before ``c``).
    """
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns]))
    aggs = [best.alias("__best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"__best.{c}").alias(c) for c in columns], *([count_as] if count_as else []))


def ledger_order() -> list[Column]:
    """Newest ingestion first (NULL last), then greatest business date (NULL last)."""
    ts, d = F.col("ingestion_timestamp"), F.col("extracted_date")
    return [ts.isNotNull(), ts, d.isNotNull(), d]


def ledger_latest_dates(ledger: DataFrame) -> DataFrame:
    """Per file type: business date and time of its most recently ingested file, and its file count.

    The newest ingestion wins even when it carries an older business date.
    """
    return latest_per_key(
        ledger, "file_type", ledger_order(), ["extracted_date", "ingestion_timestamp"], count_as="files"
    )


def dated_export(ledger: DataFrame, today, exports: list[tuple[str, str, str]] = EXPORTS) -> DataFrame:
    """Export file name of each report: ``<prefix>_<yyyyMMdd>.csv``.

    The date is the business date of the newest ingested file of the report's
    source type, or ``today`` when the ledger has no such row or a NULL date.
    """
    spark = ledger.sparkSession
    types = sorted({t for _, t, _ in exports})
    latest = ledger_latest_dates(ledger.where(F.col("file_type").isin(*types)))
    reports = spark.createDataFrame(exports, "report string, file_type string, prefix string")
    dated = reports.join(latest, "file_type", "left").select(
        "report", "prefix", F.coalesce(F.col("extracted_date"), F.lit(today).cast("date")).alias("source_date")
    )
    return dated.select(
        "report",
        F.concat(F.col("prefix"), F.lit("_"), F.date_format("source_date", "yyyyMMdd"), F.lit(".csv")).alias("file_name"),
        "source_date",
    )
