"""A two-level index of web captures, searched before anything is read from the archives.

Captures are sorted by a URL key with the host reversed, so that a site's pages stand
together, and written as compressed blocks of lines. A sparse directory holds the first
entry of each block. A search finds the block by bisection in the directory, reads only that
range of the index file, and goes on by bisection in the block.
"""

from __future__ import annotations

import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored
from starmart.llm.shared_files import open_store

BLOCK_LINES = 3000
# The directory goes to every searching task. Blocks grow with the index, so that it has
# about this many entries at most, of at most KEY_LENGTH characters and a page id each.
MAX_BLOCKS = 100_000
KEY_LENGTH = 200
URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]+)?([^#]*)", re.IGNORECASE)


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``http://www.a.org/b?c#d`` becomes ``org,a,www)/b?c``.

    Scheme, user and fragment are dropped and the host is lower-cased. Blanks, control and
    non-ASCII characters are percent-encoded. The end of a key of over 200 characters is
    replaced by its hash. A null URL has an empty key.
    """
    if url is None:
        return ""
    host, port, path = URL_PARTS.match(quote(url, safe=string.punctuation)).groups()
    key = f"{','.join(reversed(host.lower().split('.')))}{port or ''}){path}"
    return key if len(key) <= KEY_LENGTH else key[:KEY_LENGTH - 40] + sha1(key.encode()).hexdigest()


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``captures`` (entry, archive, offset, length) below ``folder``; return its directory.

    The directory (first, file, offset, length) has one row for each compressed block.
    """
    lines = max(BLOCK_LINES, captures.count() // MAX_BLOCKS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        file, out, offset, held = f"captures-{uuid4().hex}.cdx.gz", None, 0, []

        def block(rows: list[str]) -> pa.RecordBatch:
            nonlocal out, offset
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{file}", compression=None)
            data, at = zlib.compress("\n".join(rows).encode(), wbits=31), offset
            out.write(data)
            offset += len(data)
            return pa.record_batch({"first": [" ".join(rows[0].split(" ")[:2])], "file": [file], "offset": [at],
                                    "length": [len(data)]})

        for batch in batches:
            held += [" ".join(map(str, r)) for r in zip(*(c.to_pylist() for c in batch.columns))]
            while len(held) >= lines:
                yield block(held[:lines])
                held = held[lines:]
        if held:
            yield block(held)
        if out is not None:
            out.close()

    ordered = captures.select("entry", "archive", "offset", "length").orderBy("entry", "archive", "offset")
    return stored(ordered.mapInArrow(write, "first string, file string, offset long, length long"), "directory")


def find_captures(wanted: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Places (entry, archive, offset, length) of all captures whose ``entry`` is in ``wanted``.

    An entry without captures gives no row, and one given twice counts once.
    """
    blocks = sorted(tuple(r) for r in directory.collect())  # one row for each block, see MAX_BLOCKS
    files = sorted({b[1] for b in blocks})
    firsts, numbers = [b[0] for b in blocks], {f: i for i, f in enumerate(files)}
    places = [(numbers[b[1]], b[2], b[3]) for b in blocks]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        opened, held, source, lines = -1, -1, None, []
        for batch in batches:
            found = []
            for entry in batch.column("entry").to_pylist():
                # Equal entries may begin in the block before the first that starts with them.
                at = max(bisect_left(firsts, entry) - 1, 0)
                while at < len(firsts) and firsts[at] <= entry:
                    if at != held:
                        file, offset, length = places[at]
                        if file != opened:
                            source, opened = store.open_input_file(f"{base}/{files[file]}"), file
                        lines, held = zlib.decompress(source.read_at(length, offset), 31).decode().split("\n"), at
                    line = bisect_left(lines, entry + " ")
                    while line < len(lines) and lines[line].startswith(entry + " "):
                        found.append(lines[line].rsplit(" ", 3))
                        line += 1
                    at += 1
            entries, archives, offsets, lengths = list(zip(*found)) or [()] * 4
            yield pa.record_batch({"entry": pa.array(entries, pa.string()), "archive": pa.array(archives, pa.string()),
                                   "offset": pa.array(map(int, offsets), pa.int64()),
                                   "length": pa.array(map(int, lengths), pa.int64())})

    # Sorted, so that a task needs each of its blocks once.
    return stored(wanted.select("entry").where(F.col("entry").isNotNull()).distinct().orderBy("entry")
                  .mapInArrow(search, "entry string, archive string, offset long, length long"), "found")
