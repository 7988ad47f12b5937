"""Web archives: export of pages, and a normaliser for archives compressed as one stream.

An archive whose whole file is a single gzip stream can only be read from its start. The
normaliser inflates such a file once, record by record, writes every record as a gzip member
of its own, and returns an index with the place of each member, so that later readers open
single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import urllib.parse
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.llm.shared_files import new_file, read_file
from devicelake.session import ship_package

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, record_id string, record_type string"
CONTENT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
LEVEL = 4
STEP = 1 << 20


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, refers_to``: of pages with equal payloads of at least
    ``least_bytes`` the one with the least ``page_id`` keeps its payload, the others refer to it.

    A null ``html`` is an empty payload. A page without an id refers to none and none refers to it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("_digest", F.sha1("payload"))
    first = rows.filter(F.length("payload") >= least_bytes).groupBy("_digest").agg(F.min("page_id").alias("_first"), F.max("page_id").alias("_last"))
    first = first.filter("_first < _last").drop("_last")
    return rows.join(first, "_digest", "left").select("page_id", "url", "payload", F.when(F.col("page_id") > F.col("_first"), F.col("_first")).alias("refers_to"))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record with the answer's head, and its payload unless it refers to another page."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=';/?:@&=+$,#%[]!()*~-._')}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`with_revisits` to archives in ``folder``, each one gzip stream;
    returns their names (``file``)."""
    ship_package(records.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = stream = None
        for batch in batches:
            if stream is None:
                path, out = new_file(f"{folder}/whole", ".warc.gz")
                stream = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)  # soon rewritten
            for k in range(batch.num_rows):
                page_id, url, payload, refers_to = (c[k].as_py() for c in batch.columns)
                stream.write(record(page_id, url, payload, refers_to, date))
        if stream is not None:
            stream.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path]})

    records.mapInArrow(run, "file string").write.parquet(f"{folder}/files")
    return records.sparkSession.read.schema("file string").parquet(f"{folder}/files")


def read_head(source: io.BufferedIOBase) -> tuple[bytes, dict[str, str]]:
    """The next record's header block and its fields, names in lower case; empty at the end."""
    lines = []
    while line := source.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            break
    fields = dict(x.decode().split(":", 1) for x in lines[1:])
    return b"".join([*lines, b"\r\n"]), {k.strip().lower(): v.strip() for k, v in fields.items()} if lines else {}


def normalise(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives named by ``file`` with a gzip member for each record; returns the
    index, stored as ``folder/index``. Long records pass through in pieces of a megabyte."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                path, out = new_file(f"{folder}/records", ".warc.gz")
                with gzip.GzipFile(fileobj=read_file(name)) as source:
                    while (head := read_head(source))[1]:
                        offset, left = out.tell(), int(head[1]["content-length"])
                        with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=LEVEL, mtime=0) as member:
                            member.write(head[0])
                            while left:
                                piece = source.read(min(left, STEP))
                                if not piece:
                                    raise EOFError(f"{name} ends inside a record")
                                member.write(piece)
                                left -= len(piece)
                            member.write(b"\r\n\r\n")
                        rows.append({"file": path, "offset": offset, "length": out.tell() - offset,
                                     "record_id": head[1].get("warc-record-id"), "record_type": head[1].get("warc-type")})
                out.close()
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    # A file is one stream, so one task; each gets a task of its own.
    files.repartition(max(1, files.count())).mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return files.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_pages(index: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` read from the members
    that an index names. A payload that doesn't fit its recorded digest raises."""
    ship_package(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = source = None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if r["file"] != path:
                    path, source = r["file"], read_file(r["file"])
                body = io.BytesIO(gzip.decompress(source.read_at(r["length"], r["offset"])))
                _, fields = read_head(body)
                _, answer = read_head(body)
                digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(answer["content-length"])
                if fields["warc-type"] == "response" and _digest(body.read(size)) != digest:
                    raise ValueError(f"damaged record {fields['warc-record-id']}")
                rows.append({"page_id": _page(fields["warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
                             "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to"))})
            yield pa.RecordBatch.from_pylist(rows, schema=_CONTENT)

    return index.select("file", "offset", "length").mapInArrow(run, CONTENT)


_CONTENT = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64())])
