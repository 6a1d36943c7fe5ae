"""Web archives: write pages as WARC records in chunks and read them back.

An oversized payload becomes several records (the format's segments), so no
step needs a whole one as a single archive row. Spark's text writer and reader
move the records, which works on any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.common import stored

VERSION = b"WARC/1.1\r\n"
#: What stands between two records; no record of these archives holds it inside.
BETWEEN = b"\r\n\r\n" + VERSION

_CHUNK = "id string, segment int, type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as web archives write it."""
    tens = [F.substring(F.sha1(payload), 1 + 10 * i, 10) for i in range(4)]
    return F.concat(*[F.translate(F.lpad(F.conv(t, 16, 32), 8, "0"), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for t in tens])


def _cuts(block: memoryview, segment_bytes: int) -> Iterator[memoryview]:
    """Cut a block into segments between characters, and inside anything that would read as the start of a record."""
    start = 0
    while start < len(block) or start == 0:
        end = min(start + segment_bytes, len(block))
        while end < len(block) and block[end] & 0xC0 == 0x80:
            end -= 1
        found = (b"\r\n\r\n" + bytes(block[start:end]) + b"\r\n").find(BETWEEN)
        if found >= 0:
            end = start + found + 2
        yield block[start:end]
        start = end
        if start == len(block):
            return


def _records(key: str, url: str, payload: memoryview, sha1: str, first: str | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a response in one or more segments, or a revisit of page ``first``."""
    name = f"<urn:page:{quote(key, safe='')}>"
    shared = f"WARC-Date: {date}\r\nWARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') or 'about:blank'}\r\n"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    about = f"Content-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:{sha1}\r\n"
    if first is not None:
        about += f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:{quote(first, safe='')}>\r\n"
        yield f"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: {name}\r\n{shared}{about}Content-Length: {len(http)}\r\n\r\n".encode() + http
        return
    whole = len(http) + len(payload) <= segment_bytes and BETWEEN not in http + bytes(payload) + b"\r\n"
    blocks = iter([payload]) if whole else _cuts(payload, segment_bytes)
    for number, block in enumerate(blocks, 1):
        if number == 1:
            kind = f"WARC-Type: response\r\nWARC-Record-ID: {name}\r\n{shared}{about}"
        else:
            kind = f"WARC-Type: continuation\r\nWARC-Record-ID: {name[:-1]}:{number}>\r\nWARC-Segment-Origin-ID: {name}\r\n{shared}"
        head = http if number == 1 else b""
        segment = "" if whole else f"WARC-Segment-Number: {number}\r\n"
        yield f"WARC/1.1\r\n{kind}{segment}Content-Length: {len(head) + len(block)}\r\n\r\n".encode() + head + bytes(block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", segment_bytes: int = 1 << 20) -> None:
    """Write every page as a WARC record under ``path`` (a new folder).

    Of pages with equal payloads the one with the smallest key is a response
    and the others revisit it. A null payload is empty, a null URL is written
    as ``about:blank``. Repeated rows give repeated records.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).alias("key"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("sha1", digest(F.col("payload")))
    copied = rows.groupBy("sha1").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    copied = stored(copied, "copied-payloads")  # as a table of known size it can go to the payloads, not they to it
    rows = rows.join(copied, "sha1", "left").select(
        F.col("key").cast("string"), "url", "payload", "sha1", F.when(F.col("first") != F.col("key"), F.col("first").cast("string")).alias("first"))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for k, u, p, sha1, first in zip(*batch.columns):
                content = memoryview(p.as_buffer() or b"")
                for record in _records(k.as_py(), u.as_py(), content, sha1.as_py(), first.as_py(), date, segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size > 8 * segment_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                        held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    records = rows.mapInArrow(archived, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").text(path)


def _chunk(record: bytes) -> tuple:
    """Fields of one record as written by ``write_archives``."""
    head, _, rest = record.removeprefix(VERSION).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    length = int(fields["Content-Length"])
    if len(rest) < length:
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut off: {len(rest)} of {length} bytes")
    page = lambda value: unquote(value[len("<urn:page:") : -1]) if value else None
    kind, content, size = fields["WARC-Type"], rest[:length], None
    if kind != "continuation":
        http, _, content = content.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    origin = page(fields.get("WARC-Segment-Origin-ID") or fields["WARC-Record-ID"])
    return (origin, int(fields.get("WARC-Segment-Number", 0)), kind, page(fields.get("WARC-Refers-To")), size,
            fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, content)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Chunk rows of the archives under ``path``.

    ``id`` names the page, ``segment`` is 0 for a payload in one record and
    else its chunk's number from 1. Size and digest of the full payload stand
    on the first chunk. Files are split among tasks at record boundaries.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _CHUNK.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = [_chunk(r.as_py()) for r in batch.column(0).slice(start, 200)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    lines = spark.read.option("lineSep", BETWEEN.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parsed, _CHUNK)


def page_records(chunks: DataFrame) -> DataFrame:
    """One row per archived page: ``id``, ``type``, ``refers_to``, ``payload_bytes``, ``payload_digest``, ``intact``.

    Sizes and digests of responses are computed from the payloads read;
    ``intact`` tells whether they equal what the archive states. Chunks of one
    payload meet in order and feed one running digest, so none is put together.
    """
    names = ["id", "type", "refers_to", "payload_bytes", "payload_digest", "intact"]
    size, sha1 = F.length("payload").cast("long"), digest(F.col("payload"))
    revisit = F.col("type") == "revisit"
    single = chunks.filter("segment = 0").select(
        "id", "type", "refers_to", F.when(revisit, F.col("payload_bytes")).otherwise(size).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(sha1).alias("payload_digest"),
        (revisit | (size == F.col("payload_bytes")) & (sha1 == F.col("payload_digest"))).alias("intact"))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from base64 import b32encode

        page, running, size, stated = None, None, 0, None

        def done() -> pa.RecordBatch:
            found = (size, b32encode(running.digest()).decode())
            return pa.RecordBatch.from_pylist([dict(zip(names, (page, "response", None, *found, found == stated)))], schema)

        schema = pa.schema([("id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])
        for batch in batches:
            for key, segment, stated_bytes, stated_digest, payload in zip(*batch.columns):
                if segment.as_py() == 1:
                    if running:
                        yield done()
                    page, running, size, stated = key.as_py(), hashlib.sha1(), 0, (stated_bytes.as_py(), stated_digest.as_py())
                content = payload.as_buffer()
                running.update(content)
                size += len(content)
        if running:
            yield done()

    parts = chunks.filter("segment > 0").select("id", "segment", "payload_bytes", "payload_digest", "payload")
    ordered = parts.repartition("id").sortWithinPartitions("id", "segment")
    return single.union(ordered.mapInArrow(digested, "id string, type string, refers_to string, payload_bytes long, payload_digest string, intact boolean"))
