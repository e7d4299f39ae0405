"""Web archives with an index that comes first: records are read by their byte ranges.

Pages are written as WARC/1.1 files, one gzip member per record. The index has file,
offset, length, URL and digest of every record, so a selection of records is read without
scanning archives: its ranges are sorted, neighbouring ones are joined into one read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.storage import archive_folder, stored, table

#: Payloads from this many bytes on are stored once.
LEAST_SHARED_BYTES = 1000
#: Ranges at most so far apart are read together, up to so many bytes.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
#: Tasks that read records at most.
MOST_TASKS = 20_000
INDEX = "page_id string, file string, offset bigint, length bigint, url string, digest string"


def _record(page: str, url: str, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header with the payload's length, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    refers = "" if original is None else (
        f"WARC-Refers-To: <urn:page:{original}>\r\n"
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if original is None else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:page:{page}>\r\nWARC-Date: {date}\r\nWARC-Target-URI: {url}\r\n"
            f"WARC-Payload-Digest: sha1:{digest}\r\n{refers}"
            f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Writes the records of `page_id`, `url`, `html`, `digest`, `refers_to` and returns their index.

    Every attempt of a task writes a file of its own, and only files of finished tasks are
    in the index. A null html has an empty payload.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            rows = []
            for page, url, html, digest, refers in zip(*(c.to_pylist() for c in batch.columns)):
                url = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
                record = _record(page or "", url, (html or "").encode(), digest, refers, date)
                out.write(record)
                rows.append((page, f"{folder}/{name}", offset, len(record), url, digest))
                offset += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (
                pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["page_id", "file", "offset", "length", "url", "digest"])
        if out:
            out.close()

    return stored(pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, INDEX), "warc-index")


def _parsed(member: bytes) -> tuple:
    record = zlib.decompress(member, 31)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = fields["WARC-Record-ID"][len("<urn:page:"):-1] or None
    refers = fields.get("WARC-Refers-To", "<urn:page:>")[len("<urn:page:"):-1] or None
    return (page, fields["WARC-Target-URI"], int(http.rpartition(b": ")[2]), digest, fields["WARC-Type"], refers,
            payload if fields["WARC-Type"] == "response" else None)


def read_records(index: DataFrame) -> DataFrame:
    """Reads the records of an index or of a selection from it.

    Returns `page_id`, `url`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`
    and `payload` (null for a revisit). A response whose payload doesn't have its digest
    fails the read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = list(zip(*(c.to_pylist() for c in batch.columns)))
            start = 0
            while start < len(ranges):
                file, first, length = ranges[start]
                stop, end = start + 1, first + length
                while (stop < len(ranges) and ranges[stop][0] == file and ranges[stop][1] - end <= GAP_BYTES
                       and ranges[stop][1] + ranges[stop][2] - first <= READ_BYTES):
                    end = ranges[stop][1] + ranges[stop][2]
                    stop += 1
                system, path = FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    data = source.read_at(end - first, first)
                rows = [_parsed(data[at - first:at - first + size]) for _, at, size in ranges[start:stop]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()))],
                    names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                start = stop

    # By the bytes to read: the index itself is so small that its partitions would be merged.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = min(size // READ_BYTES + 1, MOST_TASKS)
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, "page_id string, url string, payload_bytes bigint, payload_digest string, "
                                    "record_type string, refers_to string, payload binary")


def archived(pages: DataFrame, folder: str) -> DataFrame:
    """Archives `page_id`, `url`, `html`, storing equal payloads once, and returns the index.

    Of pages with equal payloads of LEAST_SHARED_BYTES bytes or more, the one with the
    largest id is the response and the others revisit it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    named = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("_bytes"))
    kept = stored(named.where(F.col("_bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
                  .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "shared-payloads")
    refers = F.when(F.col("page_id") != F.col("_kept"), F.col("_kept").cast("string"))
    return write_archives(named.join(kept, "digest", "left").withColumn("refers_to", refers)
                          .withColumn("page_id", F.col("page_id").cast("string")), folder)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads every record back through the index."""
    index = archived(table(spark, folder, "pages"), archive_folder(spark, "warc"))
    return read_records(index).select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                                      "record_type", F.col("refers_to").cast("long").alias("refers_to"))
