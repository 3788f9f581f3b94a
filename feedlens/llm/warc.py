"""Writes web pages to WARC archives and reads archives back.

Long records are cut into segments; reading gathers the continuations of a record by the
id of its first segment, orders them by number, checks the total length, and decodes
chunked transfer framing.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRLF = "\r\n"
#: Pages with equal payloads of at least so many bytes are stored once.
LEAST_REVISIT_BYTES = 100
#: Characters of a record's block before it goes on in another segment.
SEGMENT_CHARS = 1 << 15
RECORDS_PER_FILE = 2000

_HTTP = CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])
_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.string()), ("declared_digest", pa.string()), ("segment", pa.int32()),
                     ("origin_id", pa.string()), ("total_length", pa.int64()), ("payload", pa.binary()),
                     ("whole", pa.bool_())])
_RECORD_DDL = ("record_id string, record_type string, target_uri string, refers_to string, declared_digest string, "
               "segment int, origin_id string, total_length bigint, payload binary, whole boolean")


def page_uri(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line; nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", html: str = "html",
                   captured_at: Column | None = None, segment_chars: int = SEGMENT_CHARS) -> None:
    """Writes gzip-compressed archives with a record for each page to a new folder.

    Of equal payloads of at least 100 bytes, the page with the smallest key holds it and the
    others are revisits of that page.  A null html is an empty payload.
    """
    rows = pages.select(F.col(key).alias("id"), F.regexp_replace(uri, r"\s", "%20").alias("uri"),
                        F.coalesce(html, F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    repeated = rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(repeated, "digest", "left").withColumn("revisit", F.coalesce(F.col("first") < F.col("id"), F.lit(False)))
    size = F.lower(F.hex(F.octet_length("html")))
    chunk = F.when(F.col("html") == "", "").otherwise(F.concat(size, F.lit(CRLF), "html", F.lit(CRLF)))
    block = F.when(F.col("revisit"), "").otherwise(F.concat(F.lit(_HTTP), chunk, F.lit(f"0{CRLF}{CRLF}")))
    cut = rows.withColumn("block", block).withColumn("last", F.floor(
        F.greatest(F.length("block") - 1, F.lit(0)) / segment_chars).cast("int"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("n")).withColumn(
        "part", F.when(F.col("last") == 0, F.col("block")).otherwise(
            F.substr("block", F.col("n") * segment_chars + 1, F.lit(segment_chars))))
    first, several = F.col("n") == 0, F.col("last") > 0
    name = F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.when(first, "").otherwise(
        F.concat(F.lit(":"), F.col("n") + 1)), F.lit(">"))
    date = F.date_format(captured_at if captured_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", name), _field("WARC-Date", date), _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "digest"))),
        _field("WARC-Refers-To", F.when(F.col("revisit"), page_uri(F.col("first")))),
        _field("WARC-Segment-Number", F.when(several, F.col("n") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, page_uri(F.col("id")))),
        _field("WARC-Segment-Total-Length", F.when(several & (F.col("n") == F.col("last")), F.octet_length("block"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length("part")), F.lit(CRLF), "part", F.lit(CRLF))
    (cut.select(record.alias("value")).write.option("lineSep", CRLF).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def decode_http(block: bytes) -> tuple[bytes, bool]:
    """The payload of an HTTP response, and whether its chunked framing, if any, is complete."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return block, True
    if not any(line.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for line in head.split(b"\r\n")):
        return body, bool(found)
    chunks, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            break
        if size == 0:
            return b"".join(chunks), True
        chunks.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(chunks), False


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[bytes, str], bytes, bool]]:
    """Headers (names in lower case), block, and whether it is complete, of each record.

    Lines between records that begin none are skipped; a file may end within a record.
    """
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.partition(b":")
            headers[name.strip().lower()] = value.strip().decode("utf-8", "replace")
        size = int(headers.get(b"content-length", "0")) if headers.get(b"content-length", "0").isdigit() else 0
        block = file.read(size)
        yield headers, block, len(block) == size


class _Unpacked(io.RawIOBase):
    """What can be unpacked of a gzip file: it ends where the file is cut off or damaged."""

    def __init__(self, content: bytes):
        self.file = gzip.GzipFile(fileobj=io.BytesIO(content))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        try:
            data = self.file.read1(len(buffer))
        except (EOFError, OSError, zlib.error):
            return 0
        buffer[:len(data)] = data
        return len(data)


def _number(value: str | None) -> int | None:
    return int(value) if value and value.isascii() and value.isdigit() and len(value) < 10 else None


def _opened(content: bytes) -> io.BufferedIOBase:
    return io.BufferedReader(_Unpacked(content), 1 << 16) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _reader(segments: bool):
    """Reads whole files into records: those in segments, not yet decoded, or all others."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for headers, block, whole in parse_records(_opened(content.as_py())):
                    number = headers.get(b"warc-segment-number")
                    if (number is not None) != segments:
                        continue
                    payload, framed = (block, True) if segments else decode_http(block)
                    digest = headers.get(b"warc-payload-digest")
                    total = headers.get(b"warc-segment-total-length")
                    rows.append((headers.get(b"warc-record-id"), headers.get(b"warc-type"),
                                 headers.get(b"warc-target-uri"), headers.get(b"warc-refers-to"), digest,
                                 _number(number), headers.get(b"warc-segment-origin-id"),
                                 _number(total), payload, whole and framed))
                    size += len(payload)
                    if size > 4 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)
    return read


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_RECORD)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RECORD)], schema=_RECORD)


@F.arrow_udf(T.StructType().add("payload", T.BinaryType()).add("whole", T.BooleanType()))
def _assembled(records: pa.Array) -> pa.Array:
    """Joins the segments of each record, already in order, and decodes them."""
    found = []
    for parts in records.to_pylist():
        block = b"".join(p["payload"] for p in parts)
        whole = (all(p["whole"] for p in parts) and [p["segment"] for p in parts] == list(range(1, len(parts) + 1))
                 and parts[-1]["total_length"] == len(block))
        payload, framed = decode_http(block)
        found.append((payload, whole and framed))
    return pa.array([{"payload": p, "whole": w} for p, w in found], pa.struct([("payload", pa.binary()), ("whole", pa.bool_())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: record_id, record_type, target_uri, refers_to, declared_digest, payload, whole.

    Segments of a record are one row, with the headers of the first.  whole is false where a
    record is cut off, lacks a segment or has another length than stated; its payload is what
    is there.  Each file is read by one task, so archives should be of moderate size.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    columns = ["record_id", "record_type", "target_uri", "refers_to", "declared_digest"]
    alone = files.mapInArrow(_reader(False), _RECORD_DDL).select(*columns, "payload", "whole")
    parts = files.mapInArrow(_reader(True), _RECORD_DDL)
    joined = parts.groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns[1:]],
        F.array_sort(F.collect_list(F.struct("segment", "total_length", "whole", "payload"))).alias("parts"))
    return alone.unionByName(joined.withColumn("record", _assembled("parts")).select(*columns, "record.*"))
