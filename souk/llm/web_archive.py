"""Web pages as WARC records inside ZIP packages, written and read by ranges.

A package is an uncompressed ZIP file with two members: ``archive/data.warc.gz``,
one gzip member for each record, and ``indexes/index.jsonl``, one line for each record
with its place.  A reader needs the ZIP directory (ZIP64 included), the index and
then only the bytes of the records it wants; nothing is extracted.

Packages are written by Spark's own committed file writer, so retried tasks leave
no halves behind and any file system that Spark writes to will do.  That writer
ends each file with a line break, which the package declares as its ZIP comment.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import stored
from souk.session import new_job_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 8 << 20
#: Payloads shorter than this are always stored whole.
LEAST_SHARED = 100
#: Level of gzip for records: higher ones cost much more time than they save in space.
LEVEL = 1


def _record(page_id: int, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit that keeps the HTTP header and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: urn:page:{page_id}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _package(records: list[bytes], index: list[dict]) -> bytes:
    """A ZIP file without its last byte, the line break that the file writer adds."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for name, data in ((RECORDS, b"".join(records)), (INDEX, "\n".join(map(json.dumps, index)).encode())):
            package.writestr(zipfile.ZipInfo(name), data)
        package.comment = b"\n"
    return out.getvalue()[:-1]


def _packages(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    records, index, size = [], [], 0
    for batch in batches:
        ids, urls, pages, copies = (batch.column(c) for c in ("page_id", "url", "html", "copies"))
        for page_id, url, html, own in zip(ids.to_pylist(), urls.to_pylist(), pages.cast(pa.binary()).to_pylist(), copies.to_pylist()):
            payload = html or b""
            digest = hashlib.sha256(payload)
            refers_to = next((c["first"] for c in own or () if c["digest"] == digest.digest()), None)
            data = gzip.compress(_record(page_id, payload, digest.hexdigest(), refers_to), LEVEL, mtime=0)
            index.append({"page_id": page_id, "url": url, "offset": size, "length": len(data)})
            records.append(data)
            size += len(data)
            if size >= limit:
                yield pa.record_batch({"package": pa.array([_package(records, index)], pa.binary())})
                records, index, size = [], [], 0
    if records:
        yield pa.record_batch({"package": pa.array([_package(records, index)], pa.binary())})


def write_packages(pages: DataFrame, folder: str, limit: int = PACKAGE_BYTES) -> None:
    """Write one record for each page into packages of about ``limit`` bytes below a new ``folder``.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    smallest ``page_id`` is stored and the others refer to it.  Payloads are UTF-8;
    null is empty.  Rows without a ``page_id`` have no name to be stored under and
    raise an error.  Repeated rows are each stored.  Other columns are ignored, and
    an empty table writes no package.
    """
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.raise_error(F.lit("a page without page_id")).cast("long")).alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    )
    # Payloads are hashed once and joined by page, so that a payload of very many pages gathers nowhere.
    digests = stored(
        rows.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", F.unhex(F.sha2("html", 256)).alias("digest")),
        new_job_dir(pages.sparkSession, "web_archive"),
        "digests",
    )
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    copies = (
        digests.join(shared, "digest")
        .where("page_id > first")
        .groupBy("page_id")
        .agg(F.collect_set(F.struct("digest", "first")).alias("copies"))
    )
    placed = rows.join(copies, "page_id", "left")
    packages = placed.mapInArrow(lambda b: _packages(b, limit), "package binary")
    packages.select(F.col("package").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _opened(path: str) -> pa.NativeFile:
    """A file of any file system that Arrow knows, for reading by ranges."""
    system, name = pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return system.open_input_file(name)


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index of each package, with every record's place in the package file."""
    kinds = pa.schema([("path", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with _opened(path) as file, zipfile.ZipFile(file) as package:
                entries = [json.loads(line) for line in package.read(INDEX).splitlines()]
                member = package.getinfo(RECORDS)
                if member.compress_type != zipfile.ZIP_STORED:
                    raise ValueError(f"{path}: {RECORDS} is compressed and can't be read by ranges")
                file.seek(member.header_offset)
                start = member.header_offset + 30 + sum(struct.unpack("<HH", file.read(30)[26:]))
            yield pa.RecordBatch.from_pylist([e | {"path": path, "offset": start + e["offset"]} for e in entries], schema=kinds)


def package_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below ``folder``: path, page_id, url, offset and length; reads no record."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path")
    return files.mapInArrow(_indexes, "path string, page_id long, url string, offset long, length long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, file = None, None
    for batch in batches:
        for start in range(0, len(batch), 256):
            part, rows = batch.slice(start, 256), []
            for path, offset, length in zip(*(part.column(c).to_pylist() for c in ("path", "offset", "length"))):
                if path != name:
                    name, file = path, _opened(path)
                file.seek(offset)
                rows.append(_parsed(gzip.decompress(file.read(length))))
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            names = ["record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
            yield pa.record_batch([part.column("page_id"), part.column("url"), *columns], names=["page_id", "url", *names])


def _parsed(record: bytes) -> tuple[str, str, int, int | None, bytes | None]:
    """Type, digest, size and reference of a record, and its payload, checked against the digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return "revisit", digest, size, int(fields["WARC-Refers-To"][10:-1]), None
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return "response", digest, size, None, payload


def read_records(index: DataFrame) -> DataFrame:
    """The records of (a selection of) an index: page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload.

    Each record is read by its range and checked against its digest.  Revisits have
    the size and digest of the payload they refer to, and a null ``payload``.
    """
    return index.mapInArrow(
        _read,
        "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ``pages`` into packages in shared storage and report each record as read back."""
    packages = new_job_dir(spark, "web_archive")
    write_packages(spark.read.parquet(f"{folder}/pages.parquet"), packages)
    return read_records(package_index(spark, packages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
