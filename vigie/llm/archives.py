"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that says which fields its record
headers have; each record is a header line, as many bytes as it declares, and a
line break. Conversion derives for every record what WARC asks for and ARC
lacks: an identifier (a name-based UUID of the archive and position, so that a
repeated task writes the same one), an ISO timestamp, the record type and the
payload digest. A payload seen before can be stored as a revisit of one
response that keeps the bytes.

Archives travel as rows of (path, content), as Spark's binary file source
gives them, and are written by Spark's own writers; no task opens a file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields between the URL and the declared length, by version of the format.
ARC_FIELDS = {
    "1": ["ip", "date", "mime"],
    "2": ["ip", "date", "mime", "status", "checksum", "location", "offset", "filename"],
}
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISITED = 1000
#: Records per WARC file; a file is read back by one task.
RECORDS_PER_FILE = 10_000

RECORDS = "archive string, offset long, url string, date string, mime string, http string, payload binary, payload_bytes long, payload_digest string"
READ_BACK = "record_id string, record_type string, url string, date string, http string, payload binary, payload_digest string, refers_to string, payload_bytes long"


def unzipped(content: bytes) -> bytes:
    """The bytes of a file that may consist of gzip members."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def arc_records(content: bytes) -> Iterator[tuple[int, str, dict[str, str], bytes]]:
    """(offset, url, header fields, body) of each record after the version block."""
    if not content:
        return
    fields, at = ["ip", "date", "mime"], 0
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            raise ValueError(f"ARC record at {at} has no complete header line")
        line = content[at:end].decode("utf-8", "replace")
        url, *values, length = line.rsplit(" ", len(fields) + 1)
        if len(values) != len(fields) or not length.isdigit() or end + 1 + int(length) > len(content):
            raise ValueError(f"ARC record at {at} has a broken header line: {line[:200]}")
        body = content[end + 1 : end + 1 + int(length)]
        if at == 0:
            if not url.startswith("filedesc:"):
                raise ValueError("an ARC file starts with its version block")
            fields = ARC_FIELDS[body.split(b" ", 1)[0].decode()]
        else:
            yield at, url, dict(zip(fields, values)), body
        at = end + 1 + int(length)
        at += content[at : at + 1] == b"\n"


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as (path, content).

    ``http`` is the HTTP header block of a response, empty for other records,
    and ``payload`` what follows it. The digest is a SHA-1 in lower-case
    hexadecimal. Empty files have no records; a broken one stops the job.
    """

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for at, url, header, body in arc_records(unzipped(content.as_py() or b"")):
                    http, _, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                    digest = hashlib.sha1(payload).hexdigest()
                    rows.append((path, at, url, header["date"], header["mime"], http.decode("latin-1"), payload, len(payload), digest))
                if rows:
                    yield _batch(rows, schema)

    schema = pa.schema([
        ("archive", pa.string()), ("offset", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("mime", pa.string()),
        ("http", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ])
    return archives.select("path", "content").mapInArrow(parse, RECORDS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def http_field(http: Column, name: str) -> Column:
    """Value of a field of an HTTP header block; NULL when absent."""
    found = F.regexp_extract(http, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def record_id(archive: str, offset: int) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}"


def mark_revisits(records: DataFrame, rank: Column, work_path: str, least: int = LEAST_REVISITED) -> DataFrame:
    """Adds ``original``: archive and offset of the record whose payload a record repeats.

    Of equal payloads of at least ``least`` bytes the one with the greatest
    ``rank`` is the original and has NULL, as have all unrepeated records.
    """
    spark = records.sparkSession
    best = F.max(F.struct(rank.alias("rank"), "archive", "offset")).alias("best")
    repeated = (
        records.where(F.col("payload_bytes") >= least)
        .groupBy("payload_digest")
        .agg(best, F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("payload_digest", F.struct("best.archive", "best.offset").alias("original"))
    )
    # Stored first, so that the join below can be split where one payload is very common.
    path = f"{work_path}/repeated"
    repeated.write.parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path)
    own = F.struct("archive", "offset")
    return records.join(repeated, "payload_digest", "left").withColumn("original", F.when(F.col("original") != own, F.col("original")))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records of :func:`mark_revisits` as gzipped WARC files under ``path``."""

    def convert(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(_warc_record, batch.to_pylist()), pa.binary())], ["value"])

    # The text writer closes each record with the two line breaks that WARC asks for.
    lines = records.mapInArrow(convert, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _warc_record(r: dict) -> bytes:
    d = r["date"]
    digest = base64.b32encode(bytes.fromhex(r["payload_digest"])).decode()
    original = r["original"]
    kind = "revisit" if original else "response" if r["http"] else "resource"
    block = r["http"].encode("latin-1") + b"\r\n\r\n" if r["http"] else b""
    if not original:
        block += r["payload"]
    header = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_id(r['archive'], r['offset'])}>",
        f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        f"WARC-Target-URI: {r['url']}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Type: {'application/http; msgtype=response' if r['http'] else r['mime']}",
        f"Content-Length: {len(block)}",
    ]
    if original:
        header.insert(3, f"WARC-Refers-To: <{record_id(original['archive'], original['offset'])}>")
        header.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        yield fields, content[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the WARC files under ``path``; ``payloads=False`` leaves the bytes out."""

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for f, block in warc_records(unzipped(content.as_py())):
                    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in f["content-type"] else (b"", b"", block)
                    refers, size = f.get("warc-refers-to"), None
                    if f["warc-type"] == "revisit":  # has no payload of its own
                        digest = base64.b32decode(f["warc-payload-digest"].removeprefix("sha1:")).hex()
                    else:
                        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
                    kept = payload if payloads and f["warc-type"] != "revisit" else None
                    rows.append((f["warc-record-id"], f["warc-type"], f["warc-target-uri"], f["warc-date"], http.decode("latin-1"), kept, digest, refers, size))
                if rows:
                    yield _batch(rows, schema)

    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
        ("http", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()),
    ])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, READ_BACK)


def convert_pages(archives: DataFrame, work_path: str, id_field: str = "X-Page-Id") -> DataFrame:
    """Convert ARC files whose HTTP headers carry a page number, and list what the WARC files hold.

    One row per record: page_id, payload_bytes and payload_digest of the full
    payload, record_type and, for a revisit, refers_to: the page_id of its
    response, which is the largest one among equal payloads. Length and digest
    are taken from the payload as it was read back, for a revisit from that of
    its response.
    """
    spark = archives.sparkSession
    records = read_arc(archives)
    write_warc(mark_revisits(records, http_field(F.col("http"), id_field).cast("long"), work_path), f"{work_path}/warc")
    read = read_warc(spark, f"{work_path}/warc", payloads=False).select(
        http_field(F.col("http"), id_field).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "record_id",
        F.col("refers_to").alias("original"),
    )
    responses = read.where("record_type = 'response'").selectExpr(
        "record_id as original", "page_id as refers_to", "payload_bytes as original_bytes", "payload_digest as original_digest"
    )
    of_response = lambda own, original: F.when(F.col("record_type") == "revisit", F.col(original)).otherwise(F.col(own)).alias(own)
    return read.join(responses, "original", "left").select(
        "page_id", of_response("payload_bytes", "original_bytes"), of_response("payload_digest", "original_digest"), "record_type", "refers_to"
    )
