"""Web pages in WARC archives, written and read in chunks.

Writing splits a page's payload into chunks of ``CHUNK`` bytes, and reading
gives one row for each chunk: the record's id, the chunk's number, its bytes,
and the SHA-1 of the payload up to there. No step holds a whole record beside
the page it comes from, and the digest of a record's last row is that of the
whole payload.

Of pages with the same payload, the one with the smallest ``page_id`` is written
in full (``response``); the others refer to it (``revisit``). Archives are
written through Arrow's file systems, so local, HDFS and object-store folders
work alike. Each task names its files anew, and only files of finished tasks
are listed, so a repeated task leaves no half-written or double records behind.

A null page is an empty payload; a null url is left out. A page with a null
``page_id`` is never referred to. Rows with the same ``page_id`` are records of their own; if theirs is the smallest id of
a payload, each of them is written in full. Without pages there are no archives.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import read, stored
from goldleaf.session import run_folder

CHUNK = 1 << 20
#: Size after which a task begins a new archive, and bytes of rows that are returned together.
ARCHIVE_BYTES, ROWS_BYTES = 1 << 30, 8 << 20
#: Payloads with copies that are sent to every task, about 80 bytes each.
COMMON = 400_000
_DATE = "2026-01-01T00:00:00Z"
_RECORDS = (
    "archive string, record_id string, record_type string, target string, refers_to string, "
    "chunk int, last boolean, data binary, digest string, payload_bytes bigint"
)


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def with_originals(pages: DataFrame, least: int = 0) -> DataFrame:
    """``pages`` with ``digest`` (SHA-1 in hexadecimal) and ``original``, the page that a revisit refers to."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(payload))
    long_enough = pages.filter(F.octet_length(F.coalesce("html", F.lit(""))) >= least)
    copies = long_enough.groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("original")).filter("n > 1")
    copies = stored(copies, "copies")
    # The commonest payloads are looked up without moving pages. Only if there are more does the rest go by digest, of which
    # none is common then.
    common = F.broadcast(copies.orderBy(F.desc("n"), "digest").limit(COMMON).drop("n"))
    joined = pages.join(common, "digest", "left")
    if copies.count() > COMMON:
        rest = copies.drop("n").join(common.select("digest"), "digest", "left_anti")
        others = joined.filter("original IS NULL").drop("original").join(rest, "digest", "left")
        joined = joined.filter("original IS NOT NULL").unionByName(others)
    revisit = (F.octet_length(F.coalesce("html", F.lit(""))) >= least) & ~F.col("page_id").eqNullSafe(F.col("original"))
    return joined.withColumn("original", F.when(revisit, F.col("original")))


def _header(fields: list[tuple[str, object]]) -> bytes:
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields if value is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode()


def write_archives(pages: DataFrame, folder: str, least: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes all ``pages`` (page_id, url, html) to archives in ``folder``; returns their ``path``, ``records`` and ``bytes``.

    Payloads of fewer than ``least`` bytes are always written in full.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, path, records = None, "", 0
        for batch in batches:
            payloads = batch.column("html").cast(pa.large_binary()).fill_null(b"")
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "original")), strict=True)
            for payload, (page, url, digest, original) in zip(payloads, rows, strict=True):
                if out is None:
                    path = f"{uuid.uuid4().hex}.warc"
                    out, records = system.open_output_stream(f"{root}/{path}"), 0
                payload = memoryview(payload.as_buffer())
                kind = "response" if original is None else "revisit"
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                body = payload if original is None else payload[:0]
                out.write(_header([
                    ("WARC-Type", kind),
                    ("WARC-Record-ID", f"<urn:page:{page}>"),
                    ("WARC-Date", _DATE),
                    ("WARC-Target-URI", url),
                    ("WARC-Payload-Digest", "sha1:" + base32_sha1(bytes.fromhex(digest))),
                    ("WARC-Profile", None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", None if original is None else f"<urn:page:{original}>"),
                    ("Content-Type", "application/http; msgtype=response"),
                    ("Content-Length", len(http) + len(body)),
                ]))
                out.write(http)
                for at in range(0, len(body), CHUNK):
                    out.write(body[at : at + CHUNK])
                out.write(b"\r\n\r\n")
                records += 1
                if out.tell() >= archive_bytes:
                    yield _listed(path, records, out)
                    out = None
        if out is not None:
            yield _listed(path, records, out)

    written = with_originals(pages, least).select("page_id", "url", "html", "digest", "original")
    return stored(written.mapInArrow(run, "path string, records bigint, bytes bigint"), "archives")


def _listed(path: str, records: int, out: pa.NativeFile) -> pa.RecordBatch:
    size = out.tell()
    out.close()
    return pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])


def _fields(source: _Counted) -> dict[str, str]:
    fields = {}
    while line := source.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _records(source: _Counted, archive: str, payloads: bool, size: int) -> Iterator[dict]:
    """The chunk rows of one archive."""
    while source.readline():
        fields = _fields(source)
        left = int(fields["content-length"])
        before = source.tell()
        source.readline()
        http = _fields(source)
        left -= source.tell() - before
        row = {"archive": archive, "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"]}
        row |= {"target": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
        digest, total, chunk = hashlib.sha1(), 0, 0
        while True:
            data = source.read(min(left, size))
            left, total = left - len(data), total + len(data)
            digest.update(data)
            so_far = base32_sha1(digest.digest())
            if not left and row["record_type"] == "revisit":  # its payload is in the record that it refers to
                so_far, total = fields["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
            yield row | {"chunk": chunk, "last": not left, "data": data if payloads else None, "digest": so_far, "payload_bytes": total}
            chunk += 1
            if not left:
                break
        source.readline(), source.readline()


def read_archives(archives: DataFrame, folder: str, payloads: bool = True, chunk_bytes: int = CHUNK) -> DataFrame:
    """The records of ``archives``, which ``write_archives`` returned, in chunks.

    ``digest`` and ``payload_bytes`` cover the payload up to the chunk, so the
    row marked ``last`` has those of the whole. Without ``payloads`` the bytes
    are read and digested but not returned.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with io.BufferedReader(system.open_input_stream(f"{root}/{path}"), CHUNK) as source:
                    rows, held = [], 0
                    for row in _records(_Counted(source), path, payloads, chunk_bytes):
                        rows.append(row)
                        held += 500 + len(row["data"] or b"")
                        if held > ROWS_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(run, _RECORDS)


_SCHEMA = pa.schema([
    ("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("target", pa.string()), ("refers_to", pa.string()),
    ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()), ("digest", pa.string()), ("payload_bytes", pa.int64()),
])


class _Counted:
    """A reader that knows its position, also where the stream below does not."""

    def __init__(self, source: io.BufferedReader):
        self.source, self.at = source, 0

    def read(self, n: int) -> bytes:
        data = self.source.read(n)
        self.at += len(data)
        return data

    def readline(self) -> bytes:
        line = self.source.readline()
        self.at += len(line)
        return line

    def tell(self) -> int:
        return self.at


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages of ``folder`` and lists the records found in the archives."""
    target = run_folder(spark, "warc")
    archives = write_archives(read(spark, folder, "pages"), target)
    records = read_archives(archives, target, payloads=False).filter("last")
    page = lambda column: F.element_at(F.split(column, ":"), -1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    )
