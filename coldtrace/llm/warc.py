"""WARC archives: pages written as records, and a sequential reader.

Every record is a gzip member of its own.  Pages with equal payloads are stored
once, and the others are revisit records that name it.  The reader inflates an
archive piece by piece, so its memory is bounded by one record, and checks
each record's length, member end and digests.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 500_000_000
# Payloads below this size are always stored, since a revisit record saves nothing.
LEAST_REVISIT_BYTES = 100
# Repeated payloads are joined by broadcast up to this number, and by a shuffle beyond it.
BROADCAST_DIGESTS = 200_000
_READ_BYTES = 1 << 18
_ID = "urn:coldtrace:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record_bytes(page_id: str, url: str, payload: bytes, digest: str, date: str, refers_to: str | None = None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{quote(page_id, safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{_ID}{quote(refers_to, safe='')}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _Members:
    """Decompressed bytes of a file of gzip members, read in order."""

    def __init__(self, file: BinaryIO):
        self.file, self.raw, self.ready, self.inflate = file, b"", bytearray(), None

    def fill(self) -> bool:
        """Inflate some more of the current member; false at its end."""
        if self.inflate.eof:
            return False
        raw = self.raw or self.file.read(_READ_BYTES)
        if not raw:
            raise ValueError("the archive ends within a record")
        self.ready += self.inflate.decompress(raw, _READ_BYTES)
        self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def begin(self) -> bool:
        """Go to the next member; false at the end of the file."""
        self.raw = self.raw or self.file.read(_READ_BYTES)
        self.inflate = zlib.decompressobj(wbits=31)
        return bool(self.raw)

    def until(self, mark: bytes) -> bytes:
        while (at := self.ready.find(mark)) < 0:
            if not self.fill():
                raise ValueError("a record has no end of headers")
        return self.take(at + len(mark))[:at]

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.fill():
                raise ValueError("a record is shorter than its Content-Length")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken

    def finish(self) -> None:
        if self.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        while self.fill():
            pass
        if self.ready:
            raise ValueError("a gzip member holds more than one record")


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], int, bytes | None]]:
    """(headers, payload length, payload) per record; a revisit has no payload.  Raises ValueError on damage."""
    members = _Members(file)
    while members.begin():
        head = _headers(members.until(b"\r\n\r\n"))
        block = members.take(int(head["content-length"]))
        members.finish()
        if head["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"wrong block digest in {head['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_headers(http)["content-length"])
        if head["warc-type"] == "revisit":
            yield head, size, None
            continue
        if len(payload) != size or head["warc-payload-digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ValueError(f"wrong payload in {head['warc-record-id']}")
        yield head, size, payload


def _writer(folder: str, date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        name, file, size, records = "", None, 0, 0
        done = lambda: pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records], pa.int64())], ["path", "records"])
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if file is None:
                    # a repeated task writes a file of its own; only files of finished tasks are listed
                    name, size, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = system.open_output_stream(f"{base}/{name}", compression=None)
                page_id, url, html, digest, refers_to = row
                record = record_bytes(page_id or "", url or "", (html or "").encode("utf-8"), digest, date, refers_to)
                file.write(record)
                size, records = size + len(record), records + 1
                if size >= archive_bytes:
                    file.close()
                    file = None
                    yield done()
        if file is not None:
            file.close()
            yield done()

    return run


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write all pages as WARC files under ``folder``, which all executors share; returns (path, records) per file.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest key is a response and the others revisit it.  A null payload is
    empty.  Pages with a null key never serve as the response of others.
    """
    page = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    repeated = (
        page.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .select(F.col("digest").alias("again"), "first")
        .checkpoint()
    )
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    refers_to = F.when(F.expr("first is not null and not (id <=> first)"), F.col("first").cast("string"))
    rows = page.join(repeated, F.col("digest") == F.col("again"), "left").select(F.col("id").cast("string"), "url", "html", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return rows.mapInArrow(_writer(folder, date, archive_bytes), "path string, records long").checkpoint()


def read_archives(archives: DataFrame, key_type: str = "long", payloads: bool = True) -> DataFrame:
    """The records of the files named in column ``path``, each file read in sequence by one task.

    Columns: ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload, also in revisits), ``record_type``, ``refers_to`` and,
    unless left out, ``html`` (null in revisits).
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"][: 7 if payloads else 6]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()][: len(names)]

    def page(identity: str | None) -> str | None:
        return unquote(identity[len(_ID) + 1 : -1]) or None if identity else None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for found in batches for path in found.column(0).to_pylist()):
            system, name = _open(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as file:
                for head, size, payload in read_records(file):
                    digest = head["warc-payload-digest"].removeprefix("sha256:")
                    row = (page(head["warc-record-id"]), head["warc-target-uri"], size, digest, head["warc-type"], page(head.get("warc-refers-to")))
                    rows.append((*row, None if payload is None else payload.decode("utf-8")) if payloads else row)
                    held += size if payloads else 100
                    if held > 8_000_000:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string" + ", html string" * payloads
    found = archives.select("path").mapInArrow(run, schema)
    return found.withColumns({"page_id": F.col("page_id").cast(key_type), "refers_to": F.col("refers_to").cast(key_type)})
