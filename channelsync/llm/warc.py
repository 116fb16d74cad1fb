"""Web archives: pages written as WARC records, and a splittable reader of such files.

Every record is a gzip member of its own, so an archive can be read from any record on. A
reading task takes a byte range of a file, looks for the gzip magic number and decodes what
follows: only where a WARC header comes out does a record begin. The task owns the records
that start in its range and reads the last one past the range's end.

Files are opened with ``pyarrow.fs``, which knows local, HDFS and object-store addresses.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.session import new_work_dir
from channelsync.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
FILE_BYTES = 256 << 20
RANGE_BYTES = 32 << 20
LEAST_PAYLOAD = 100  # shorter payloads are stored again each time
RECORD = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address such as Hadoop writes it (``file:/a``, ``hdfs://b/a``)."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def record(kind: str, page_id: int | None, url: str | None, first: int | None, digest: str, payload: bytes) -> bytes:
    """One WARC record as a gzip member. A revisit has the payload's HTTP header only."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if kind == "response":
        body += payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if kind == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{first}>")
    head.append(f"Content-Length: {len(body)}")
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def _writer(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        out, uri, size = None, "", 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"  # a repeated task writes new files
                    out, uri, size = store.open_output_stream(f"{base}/{name}", compression=None), f"{folder}/{name}", 0
                size += out.write(record(*row))
                if size >= FILE_BYTES:
                    out.close()
                    done.append((uri, size))
                    out = None
        if out is not None:
            out.close()
            done.append((uri, size))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["uri", "size"])

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files in ``folder``; returns ``uri`` and ``size``.

    A null page has an empty payload. Of pages with equal payloads of at least 100 bytes the one
    with the smallest id is stored, and the others are records that revisit it. Only files that
    finished tasks wrote are in the list, which is itself stored, so repeated tasks do no harm.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    often = (
        pages.where(F.length("payload") >= LEAST_PAYLOAD)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    kind = F.when(again, "revisit").otherwise("response")
    records = pages.join(often, "digest", "left").select(kind, "page_id", "url", "first", "digest", "payload")
    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    records.mapInArrow(_writer(folder), "uri string, size long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The unpacked WARC records whose gzip members start in [start, end)."""
    at, held = start, b""  # held: the bytes from ``at`` on that have been read
    file.seek(start)
    while True:
        found = held.find(MAGIC)
        if found < 0:
            keep = held[-2:]
            at += len(held) - len(keep)
            more = file.read(CHUNK)
            if not more or at >= end:
                return
            held = keep + more
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        if len(held) < 1024:
            held += file.read(CHUNK)
        unpack = zlib.decompressobj(31)
        try:
            head = unpack.decompress(held[:1024], 16)
        except zlib.error:
            head = b""
        if not head.startswith(b"WARC/"):
            at, held = at + 1, held[1:]
            continue
        unpack = zlib.decompressobj(31)
        parts, read = [unpack.decompress(held)], len(held)
        while not unpack.eof and (more := file.read(CHUNK)):
            parts.append(unpack.decompress(more))
            read += len(more)
        if not unpack.eof:
            raise EOFError(f"the record at byte {at} is cut off")
        held = unpack.unused_data
        at += read - len(held)
        yield b"".join(parts)


def parsed(data: bytes) -> tuple:
    """The columns of ``RECORD`` from an unpacked record."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode(errors="replace").split("\r\n")[1:])}
    body = body[: int(fields["content-length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = re.search(rb"\ncontent-length: *(\d+)", http, re.IGNORECASE)
    kind = fields.get("warc-type")
    whole = kind == "response"
    return (
        kind,
        fields.get("warc-record-id"),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        hashlib.sha256(payload).hexdigest() if whole else fields.get("warc-payload-digest", "").rpartition(":")[2],
        len(payload) if whole or not size else int(size[1]),
        payload if whole else None,
    )


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [part.split()[0] for part in RECORD.split(", ")]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    for batch in batches:
        for uri, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            store, path = open_store(uri)
            with store.open_input_file(path) as file:
                rows, size = [], 0
                for data in members(file, start, end):
                    rows.append(parsed(data))
                    size += len(data)
                    if size > 4 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of gzipped WARC files, given as ``uri`` and ``size``.

    Payloads of revisits are null; their size and digest are those that their headers state.
    Digests of other records are worked out from what was read.
    """
    # A fixed number of tasks: the ranges are tiny rows, which Spark would join into one task.
    tasks = files.agg(F.sum(F.ceil(F.col("size") / range_bytes))).first()[0] or 1
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.where("size > 0").select("uri", starts.alias("start"))
    ranges = ranges.withColumn("end", F.col("start") + range_bytes).repartition(int(tasks), "uri", "start")
    return ranges.mapInArrow(_reader, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, and list them as they are read back from the archives."""
    files = write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    number = lambda c: F.when(page(c) != "", page(c)).cast("long")
    return read_archives(files).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
