"""Packing documents into training sequences by power-of-two decomposition.

A document's token count is written in binary: it is cut into as many pieces
of the longest length as fit, then one piece for every remaining binary digit.
Every piece is a whole sequence, so no sequence holds two documents and none
needs padding. Stored by length, every folder holds sequences of one length, from which a
trainer takes its batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import arrow_schema

# Distinct words whose ids a worker remembers, the first it meets: about 60 MB.
CACHED_WORDS = 500_000
PART_BYTES = 1 << 21  # text that a task encodes at once, if no single document is longer
LATIN_END = "\u0250"  # the first character after the Latin letters


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The vocabulary drops white space and never joins across it, so a text's
    ids are those of its words in order, and frequent words are encoded once.
    Sent to tasks as a broadcast value, an encoder and the words it met stay in a
    worker process from task to task, until the worker gets other work.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer_json = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        # The merges are written in an alphabet of bytes.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(ord(LATIN_END)) if chr(c).isalpha()}
        self.id_bytes = [pack("<I", i) for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.known: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return WordEncoder, (self.tokenizer_json,)

    def word_ids(self, word: str) -> bytes:
        """The ids of one word."""
        return self.known.get(word) or self.learn(word)

    def learn(self, word: str) -> bytes:
        """Find the ids of a new word and remember them.

        A run of Latin letters is a single unit to the vocabulary, so only the merges are
        applied to it; punctuation after it stands on its own. All other words take every
        step of the tokenizer.
        """
        stem = word.rstrip(punctuation)
        letters = stem.lower()
        if not letters.isalpha() or not letters.isascii() and max(letters) >= LATIN_END:
            found = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
            ids = b"".join([self.id_bytes[i] for i in found])
        elif len(stem) < len(word):
            ids = self.word_ids(stem) + self.word_ids(word[len(stem):])
        else:
            ids = b"".join([self.id_bytes[t.id] for t in self.merges.tokenize(letters.translate(self.spelling))])
        self.known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none.

        Once the worker remembers enough words, further ones are forgotten after these texts.
        """
        texts = texts.cast(pa.string()).fill_null("")
        # The vocabulary ignores case, except in the names of its special tokens.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.values.dictionary_encode()
        known, learn = self.known.get, self.learn
        ids = pa.array([known(w) or learn(w) for w in words.dictionary.to_numpy(zero_copy_only=False).tolist()],
                       pa.large_binary())
        while len(self.known) > CACHED_WORDS:
            self.known.popitem()
        by_text = pa.ListArray.from_arrays(split.offsets, ids.take(words.indices))
        return pc.binary_join(by_text, pa.scalar(b"", ids.type)).to_pylist()


def text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of a few megabytes of text, which keep the ids in flight small."""
    read = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
    ends = [*np.flatnonzero(np.diff(read // PART_BYTES)) + 1, batch.num_rows]
    for start, end in zip([0, *ends], ends):
        if start < end:
            yield batch.slice(start, end - start)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document, longest first; their sum is ``tokens``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in range(longest.bit_length() - 2, -1, -1)
                                if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the sequence's token ids as little-endian unsigned 32-bit
    integers; each document ends with ``end_id``. ``start`` counts the
    document's ids before the piece, ``doc_tokens`` all of them. ``longest``
    must be a power of two. A null or blank text gives one sequence that holds
    the end id alone; rows with equal or null ids are packed one by one;
    other columns are ignored. The tokenizer file is read here and sent to the
    tasks, so only this process needs it.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(f.read()))
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType())])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = shared.value, arrow_schema(schema)
        for batch in batches:
            for part in text_parts(batch):
                row, start, length, ids, total = [], [], [], [], []
                for i, tokens in enumerate(encoder.encode(part.column("text"))):
                    tokens += end
                    at = 0
                    for n in piece_lengths(len(tokens) // 4, longest):
                        row.append(i)
                        start.append(at)
                        length.append(n)
                        ids.append(tokens[4 * at:4 * (at + n)])
                        total.append(len(tokens) // 4)
                        at += n
                yield pa.record_batch([part.column("id").take(pa.array(row)), pa.array(start),
                                       pa.array(length), pa.array(ids), pa.array(total)], schema=out)

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)
    return (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
