"""Web pages in WARC archives: writing them, and reading single records by their place.

Every page becomes one record, compressed for itself, so that a record can be read without
the rest of its archive. Of pages with equal payloads only one keeps it; the others are
revisit records that refer to it. Archives are written by Spark's tasks, each to files of its
own. A task that runs again writes new files, and the list of captures names only those of
the task that finished.
"""

from __future__ import annotations

import string
import zlib
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.capture_index import url_key
from starmart.llm.scratch import stored
from starmart.llm.shared_files import open_store

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
TASK_BYTES = 1 << 27
PAGE = "urn:page"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
GZIP = 31  # zlib's number for the gzip format with its largest window


def page_name(page_id: object) -> str:
    """A page's id as it stands in archives and index; empty for null."""
    return "" if page_id is None else ":" + quote(str(page_id), safe="")


def index_entry(page_id: object, url: str | None) -> str:
    """How the index lists the captures of a page."""
    return f"{url_key(url)} {page_name(page_id)}"


def record(kind: str, date: str, fields: dict[str, str], block: bytes) -> bytes:
    """One compressed WARC record."""
    head = {"WARC-Type": kind, "WARC-Date": date, **fields, "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return zlib.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", wbits=GZIP)


def page_record(date: str, name: str, url: str | None, payload: bytes, digest: bytes, refers_to: str | None) -> bytes:
    """The record of one page: a response, or a revisit without payload if ``refers_to`` names another page."""
    fields = {"WARC-Record-ID": f"<{PAGE}{name}>", "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
              "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=string.punctuation)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return record("response", date, fields, http + payload)
    return record("revisit", date, fields | {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE}{refers_to}>"}, http)


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of a compressed page record."""
    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    head, _, rest = zlib.decompress(data, GZIP).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a record below ``folder``; return the captures (entry, archive, offset, length).

    Of rows with equal payloads of at least ``min_revisit`` bytes, the one with the largest
    id holds it and those with smaller or null ids refer to it. Smaller payloads are always
    written. A null html is an empty payload; a null url is left out of the record.
    Repeated rows become a record each. ``entry`` names a capture in the index: its URL key
    and page.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    held = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("html"),
                        F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    # Stored, so that Spark knows its size: a small table is sent to the pages, only a large one makes them move.
    repeated = stored(held.where(F.octet_length("html") >= min_revisit).groupBy("digest")
                      .agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    marked = held.join(repeated, "digest", "left").withColumn(
        "holder", F.when(F.col("id").isNull() | (F.col("id") < F.col("holder")), F.col("holder")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        out, archive, offset = None, "", 0
        for batch in batches:
            rows = []
            for id_, url, html, digest, holder in zip(*(batch.column(c) for c in ("id", "url", "html", "digest", "holder"))):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    archive = f"pages-{uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{archive}", compression=None)
                    first = record("warcinfo", date, {"WARC-Record-ID": f"<urn:uuid:{uuid4()}>",
                                                      "Content-Type": "application/warc-fields"},
                                   b"format: WARC File Format 1.0\r\n")
                    out.write(first)
                    offset = len(first)
                name, refers = page_name(id_.as_py()), holder.as_py()
                data = page_record(date, name, url.as_py(), html.as_py().encode(), digest.as_py(),
                                   None if refers is None else page_name(refers))
                out.write(data)
                rows.append((index_entry(id_.as_py(), url.as_py()), archive, offset, len(data)))
                offset += len(data)
            yield pa.record_batch([pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (
                pa.string(), pa.string(), pa.int64(), pa.int64())], names=["entry", "archive", "offset", "length"])
        if out is not None:
            out.close()

    return stored(marked.mapInArrow(write, "entry string, archive string, offset long, length long"), "captures")


def read_pages(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records at the given places (archive, offset, length) of the archives in ``folder``.

    One row for each: ``page`` and ``refers_to`` as :func:`page_name` writes them, ``url``,
    ``record_type``, ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``payload`` itself, null for revisits and without ``payloads``. A payload that does not
    have its digest raises ``ValueError``. Neighbouring records are read together.
    """
    schema = ("page string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")
    names = [f.split()[0] for f in schema.split(", ")]

    def page_row(data: bytes) -> tuple:
        warc, http, payload = read_record(data)
        digest = b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:"))
        full = warc["WARC-Type"] == "response"
        if full and sha1(payload).digest() != digest:
            raise ValueError(f"the payload of {warc['WARC-Record-ID']} is damaged")
        refers = warc.get("WARC-Refers-To")
        return (warc["WARC-Record-ID"][len(PAGE) + 1:-1], warc.get("WARC-Target-URI"), warc["WARC-Type"],
                refers and refers[len(PAGE) + 1:-1], int(http["Content-Length"]), b16encode(digest).decode().lower(),
                payload if full and payloads else None)

    def runs(batch: pa.RecordBatch) -> Iterator[list[tuple[str, int, int]]]:
        run: list[tuple[str, int, int]] = []
        for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
            if run and (archive != run[-1][0] or offset != sum(run[-1][1:]) or offset - run[0][1] > READ_BYTES):
                yield run
                run = []
            run.append((archive, offset, length))
        if run:
            yield run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        source, opened = None, ""
        for batch in batches:
            for run in runs(batch):
                archive, start, _ = run[0]
                if archive != opened:
                    source, opened = store.open_input_file(f"{base}/{archive}"), archive
                data = memoryview(source.read_at(sum(run[-1][1:]) - start, start))
                rows = [page_row(data[at - start:at - start + length]) for _, at, length in run]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()))], names=names)

    # The rows are tiny beside what they make a task read, so the number of tasks follows the archives' bytes.
    size = captures.agg(F.sum("length")).first()[0] or 0
    tasks = max(captures.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    stretch = F.floor(F.col("offset") / (4 * READ_BYTES))
    return (captures.select("archive", "offset", "length").repartition(tasks, "archive", stretch)
            .sortWithinPartitions("archive", "offset").mapInArrow(read, schema))


def index_entries(pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(entry): what to look for in the index to find the captures of ``pages``."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, urls = (batch.column(c).to_pylist() for c in ("id", "url"))
            yield pa.record_batch({"entry": pa.array([index_entry(*r) for r in zip(ids, urls)], pa.string())})

    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).mapInArrow(name, "entry string")


def page_id(name: str, id_type: T.DataType) -> Column:
    """The column ``name`` of :func:`read_pages` as a page id of its first type."""
    text = F.col(name)
    return F.when(text != "", F.url_decode(F.substring(text, 2, 1 << 30))).cast(id_type)
