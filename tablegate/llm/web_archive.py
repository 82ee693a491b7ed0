"""Web pages as WARC archives, with a two-level capture index.

Archives are written by Spark's text writer, so they go to any store and commit
like other tables.  Each record is a gzip member of its own; the line separator is an
empty gzip member, so every file is one valid gzip stream and any record can be read
alone from its offset.

The index sorts captures by reversed host and path.  Some thousand captures at a
time are compressed into a block, and a sparse directory keeps each block's first
key.  A lookup searches the directory, then the block, then reads one byte range.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of at least so many bytes are stored once.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 4000
CAPTURES_PER_BLOCK = 3000
SPACE = r"\s"
_SEPARATOR = gzip.compress(b"", mtime=0)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def capture_key(url: str | None) -> str:
    """Sort key of an address: host labels from the right, then path and query; port, case and fragment don't count."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not an address
        return f"){url}"
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record; with ``first``, a revisit of that page's record."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split("\r")).replace("\n", ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if first is None else _REVISIT,
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page (page_id, url, html) below ``path``, which must not exist.

    Null html is an empty payload.  Of equal payloads of ``REVISIT_BYTES`` or more,
    the rows with the smallest page_id are stored and others revisit it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(repeated, "digest", "left").withColumn("first", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("page_id", "url", "payload", "digest", "first")
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = (part.column(c).to_pylist() for c in names)
                yield pa.RecordBatch.from_pydict({"record": [gzip.compress(_record(*row, date), 6, mtime=0) for row in zip(*columns, strict=True)]})

    members = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    separator = {"lineSep": _SEPARATOR.decode("latin-1"), "encoding": "ISO-8859-1"}
    members.write.options(**separator, maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Named fields and payload of a decompressed record."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def _members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each record in a file."""
    at = 0
    while at < len(content):
        inflate, parts, place = zlib.decompressobj(31), [], at
        while not inflate.eof:
            fed = content[place : place + (1 << 16)]
            if not fed:
                raise EOFError("a record ends early")
            parts.append(inflate.decompress(fed))
            place += len(fed)
        end = place - len(inflate.unused_data)
        if record := b"".join(parts):
            yield at, end - at, record
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``, with the file, offset and length where it lies; payloads are hashed anew."""

    def page(field: str | None) -> int | None:
        number = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows = []
                for offset, length, record in _members(content.as_py()):
                    fields, payload = parse_record(record)
                    kind, digest, size = fields["WARC-Type"], fields["WARC-Payload-Digest"].partition(":")[2], int(fields["Payload-Length"])
                    if kind == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                        raise ValueError(f"the payload at {file}:{offset} doesn't fit its digest")
                    url, first = fields.get("WARC-Target-URI"), page(fields.get("WARC-Refers-To"))
                    rows.append((page(fields["WARC-Record-ID"]), url, size, digest, kind, first, capture_key(url), file, offset, length))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names) if rows else empty

    text, number = pa.string(), pa.int64()
    types = [number, text, number, text, text, number, text, text, number, number]
    names = [c.split()[0] for c in _CAPTURE.split(", ")] + ["capture_key", "file", "offset", "length"]
    empty = pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names=names)
    # One file at a time is in a task's memory: files are small, and batches hold one row.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(captures, f"{_CAPTURE}, capture_key string, file string, offset long, length long")


def write_index(captures: DataFrame, path: str) -> None:
    """Write the compressed capture blocks and their sparse directory below ``path``."""
    fields = [c for c in captures.columns if c != "capture_key"]

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[str, str]] = []

        def block(lines: list[tuple[str, str]]) -> pa.RecordBatch:
            body = "\n".join(f"{key} {capture}" for key, capture in lines)
            return pa.RecordBatch.from_pydict(
                {"first_key": [lines[0][0]], "last_key": [lines[-1][0]], "captures": [len(lines)], "block": [zlib.compress(body.encode())]}
            )

        for batch in batches:
            waiting += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            while len(waiting) >= CAPTURES_PER_BLOCK:
                yield block(waiting[:CAPTURES_PER_BLOCK])
                del waiting[:CAPTURES_PER_BLOCK]
        if waiting:
            yield block(waiting)

    # White space would end a key early; equal keys are ordered by their captures.
    keyed = captures.select(F.regexp_replace("capture_key", SPACE, "%20").alias("key"), F.to_json(F.struct(*fields)).alias("capture"))
    laid = keyed.repartitionByRange("key", "capture").sortWithinPartitions("key", "capture")
    laid = laid.mapInArrow(blocks, "first_key string, last_key string, captures long, block binary")
    laid.withColumn("block_id", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")
    written = captures.sparkSession.read.parquet(f"{path}/blocks")
    written.select("first_key", "last_key", "captures", "block_id").write.parquet(f"{path}/directory")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index, from its blocks."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"capture": [line.split(" ", 1)[1] for line in zlib.decompress(block).decode().split("\n")]})

    captures = spark.read.parquet(f"{path}/blocks").select("block").mapInArrow(lines, "capture string")
    return captures.select(F.from_json("capture", f"{_CAPTURE}, file string, offset long, length long").alias("c")).select("c.*")


def look_up(spark: SparkSession, path: str, url: str) -> list[tuple[dict, dict[str, str], bytes]]:
    """Captures of one address, each with its record's fields and payload, by range reads alone."""
    key, found = re.sub(SPACE, "%20", capture_key(url), flags=re.ASCII), []
    directory = spark.read.parquet(f"{path}/directory").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    for entry in directory.orderBy("first_key").collect():
        block = spark.read.parquet(f"{path}/blocks").where(F.col("block_id") == entry["block_id"]).first()["block"]
        lines = zlib.decompress(block).decode().split("\n")
        at = bisect.bisect_left(lines, f"{key} ")
        while at < len(lines) and lines[at].startswith(f"{key} "):
            capture = json.loads(lines[at].split(" ", 1)[1])
            file = spark._jvm.org.apache.hadoop.fs.Path(capture["file"])
            stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
            try:
                stream.seek(capture["offset"])
                member = bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
            finally:
                stream.close()
            found.append((capture, *parse_record(gzip.decompress(member))))
            at += 1
    return found


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages to archives, read these back, index them, and return all captures from the index."""
    spark = pages.sparkSession
    write_archives(pages, f"{path}/archives")
    write_index(read_archives(spark, f"{path}/archives"), f"{path}/index")
    return read_index(spark, f"{path}/index")
