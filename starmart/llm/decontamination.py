"""Finding benchmark passages in documents, lightly edited copies included.

Edit distance between word sequences is costly to search by, so windows as long as
each item go through a random walk (the CGK embedding) that turns few edits into
few differing places. Equal samples of those places propose an item for a window;
repeating walks and samples reaches the wanted recall, and every proposal is
settled by its exact edit distance. Windows with too few word pairs in common with
the items of about their length cannot be within the limit and are passed over before
any of this, which loses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import arrow_schema, running_hash

WORD = re.compile(r"[^\W_]+")
WALKS, SAMPLES, PLACES = 6, 8, 3
ITEMS_PER_PASS = 20_000
PAIR_BITS = 22
LENGTH_GROUPS = 32
# Documents that a task holds as words at a time.
DOCS_AT_ONCE = 1_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Places of adjacent word pairs in a table of 2 ** PAIR_BITS bits."""
    both = words[:-1].astype(np.uint64) << np.uint64(32) | words[1:].astype(np.uint64)
    return (_mix(both) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def signatures(windows: np.ndarray, seed: int = 5) -> np.ndarray:
    """LSH signatures of equally long word windows, one column per walk and sample.

    A walk copies the word it stands on and moves on or stays by a random bit of
    that word and step, so two windows fall back into step soon after an edit.
    """
    count, n = windows.shape
    steps = n + n // 2
    words = np.concatenate([windows, np.full((count, 1), -1, windows.dtype)], axis=1).astype(np.int64).ravel()
    first, at = np.arange(count) * (n + 1), np.zeros((WALKS, count), np.int64)
    seen = np.empty((steps, WALKS, count), np.uint64)
    salt = np.arange(steps * WALKS).reshape(steps, WALKS, 1)
    for step in range(steps):
        word = words[first + at]
        seen[step] = word
        at = np.minimum(at + (_mix(word * 8191 + salt[step]) >> np.uint64(63)).astype(np.int64), n)
    rng, out = np.random.default_rng([seed, n]), []
    for sample in range(SAMPLES):
        key = np.full((WALKS, count), sample, np.uint64) * np.uint64(WALKS) + np.arange(WALKS, dtype=np.uint64)[:, None]
        for place in rng.integers(0, steps, (PLACES, WALKS)):
            key = _mix(key ^ seen[place, np.arange(WALKS)])
        out.append(key)
    return np.concatenate(out).T


def passage_edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn some stretch of ``words`` into ``item``, and where it ends."""
    place = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        new = np.concatenate([[i], new])
        row = np.minimum.accumulate(new - place) + place
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """Benchmark items ready to be looked for; a few kilobytes each."""

    def __init__(self, items: list[tuple[object, str | None]], max_edit_share: float):
        self.vocabulary: dict[str, int] = {}
        self.items, self.ids = [], []
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if words:
                self.items.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                                            for w in words], np.int32))
                self.ids.append(item_id)
        self.share = max_edit_share
        by_length: dict[int, list[int]] = {}
        for k, item in enumerate(self.items):
            by_length.setdefault(len(item), []).append(k)
        # Each pair's place has one bit for every group of lengths with an item that holds it.
        self.pairs = np.zeros(1 << PAIR_BITS, np.uint32)
        self.group = {n: i * LENGTH_GROUPS // len(by_length) for i, n in enumerate(sorted(by_length))}
        for item in self.items:
            self.pairs[_pairs(item)] |= np.uint32(1 << self.group[len(item)])
        self.tables = {}
        for n, members in by_length.items():
            keys = signatures(np.stack([self.items[k] for k in members])).ravel()
            owner, order = np.repeat(members, WALKS * SAMPLES), np.argsort(keys)
            self.tables[n] = keys[order], owner[order]

    def limit(self, n: int) -> int:
        return int(self.share * n)

    def proposals(self, words: np.ndarray) -> np.ndarray:
        """(start, item) proposals over a long word sequence; unknown words are 0."""
        if not self.tables or not len(words):
            return np.empty((0, 2), np.int64)
        held_by = np.where((words[:-1] > 0) & (words[1:] > 0), self.pairs[_pairs(words)], 0)
        known = held_by > 0
        longest = max(self.tables)
        before = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        before = np.pad(before, (0, longest), mode="edge")
        # Each edit, and each word that it shifts out of the window, breaks few pairs.
        need = {n: n - 1 - 3 * self.limit(n) for n in self.tables}
        start = np.flatnonzero(before[longest - 1:][:len(words)] - before[:len(words)] >= min(need.values()))
        earlier = before[start]
        padded, found = np.concatenate([words, np.zeros(longest, words.dtype)]), []
        sums, factors = running_hash(_mix(padded.astype(np.int64) + 1))
        counted, in_group = -1, before
        for n, (keys, owner) in sorted(self.tables.items()):
            near = start[before[start + (n - 1)] - earlier >= need[n]]
            if len(near) and self.group[n] != counted:
                counted = self.group[n]
                in_group = np.concatenate([[0], np.cumsum(held_by >> np.uint32(counted) & 1, dtype=np.int32)])
                in_group = np.pad(in_group, (0, longest), mode="edge")
            # What counts are pairs that items of this length hold, not the benchmark as a whole.
            near = near[in_group[near + (n - 1)] - in_group[near] >= need[n]]
            if not len(near):
                continue
            # Common passages give the same window again and again: each is hashed once.
            _, sample, same = np.unique((sums[near + n] - sums[near]) * factors[near], return_index=True, return_inverse=True)
            order = np.argsort(same, kind="stable")
            copies, before_copies = np.bincount(same), np.concatenate([[0], np.cumsum(np.bincount(same))])
            for i in range(0, len(sample), 10_000):
                got = signatures(padded[near[sample[i:i + 10_000], None] + np.arange(n)])
                low = np.searchsorted(keys, got)
                window, which = np.nonzero(keys[np.minimum(low, len(keys) - 1)] == got)
                lows = low[window, which]
                times = np.searchsorted(keys, got[window, which], side="right") - lows
                pair = np.unique(np.stack([np.repeat(window + i, times), owner[
                    np.repeat(lows - np.cumsum(times) + times, times) + np.arange(times.sum())]], 1), axis=0)
                times = copies[pair[:, 0]]
                hit = np.repeat(pair[:, 1], times)
                at = near[order[np.repeat(before_copies[pair[:, 0]] - np.cumsum(times) + times, times)
                                + np.arange(times.sum())]]
                # Starts within half an item of each other lead to the same stretch.
                found.append(np.unique(np.stack([at // max(1, n // 2) * max(1, n // 2), hit], 1), axis=0))
        return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.2,
                            id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, edits, item_words): the items that documents hold.

    An item is found where at most ``max_edit_share`` of its words were changed,
    added or left out; case, punctuation and line breaks do not count. ``edits``
    is the least over the document. Items without words are never found; null
    texts hold none. Rows with equal ids are searched one by one and reported
    once per item. The benchmark is read in passes of 20,000 items, and the
    documents once for each pass.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("item_id", benchmark.schema[item_col].dataType),
                           T.StructField("edits", T.IntegerType()), T.StructField("item_words", T.IntegerType())])

    def search(items: list[tuple[object, str | None]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(items, max_edit_share))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in (b.slice(i, DOCS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCS_AT_ONCE)):
                texts = [WORD.findall((t or "").lower()) for t in batch.column("text").to_pylist()]
                ends = np.cumsum([len(t) for t in texts])
                words = np.fromiter(map(index.vocabulary.get, chain.from_iterable(texts), repeat(0)), np.int32)
                best: dict[tuple[int, int], int] = {}
                for start, k in index.proposals(words).tolist():
                    item = index.items[k]
                    n, limit = len(item), index.limit(len(item))
                    # A window may begin in one document and reach into the next.
                    first = int(np.searchsorted(ends, start, side="right"))
                    final = int(np.searchsorted(ends, min(start + 2 * n, len(words)) - 1, side="right"))
                    for row in range(first, final + 1):
                        low = max(start - n // 2, int(ends[row - 1]) if row else 0)
                        edits, _ = passage_edits(item, words[low:min(start + 2 * n + limit, int(ends[row]))])
                        if edits <= limit:
                            best[row, k] = min(edits, best.get((row, k), edits))
                rows = list(best)
                yield pa.record_batch([
                    batch.column("id").take(pa.array([r for r, _ in rows], pa.int64())),
                    pa.array([index.ids[k] for _, k in rows], arrow_schema(schema).field("item_id").type),
                    pa.array(best.values(), pa.int32()),
                    pa.array([len(index.items[k]) for _, k in rows], pa.int32())], schema=arrow_schema(schema))

        return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)

    items = (tuple(r) for r in benchmark.select(item_col, item_text_col).toLocalIterator())
    found = search(list(islice(items, ITEMS_PER_PASS)))
    while more := list(islice(items, ITEMS_PER_PASS)):
        found = found.union(search(more))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"),
                                                  F.first("item_words").alias("item_words"))
