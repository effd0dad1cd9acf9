"""Document likelihood under a subword lattice.

A word can be cut into vocabulary pieces in many ways. Its probability is the sum
over all of them, each the product of its pieces' probabilities, computed by the
forward recursion over the word's characters in log space. The vocabulary is an
existing one; its scores order the pieces and start the piece probabilities, and
expectation maximisation over the training words' lattices fits them to the corpus.

A word seen in training is one more way across its lattice, a single piece as long
as the word. Its weight is its training count less a discount, and the mass so saved
goes to the ways made of vocabulary pieces; these are fitted to distinct words, since
their task is words not seen before. All probabilities together sum to one.

Words seen in training also have a probability for each kind of document, such as its
language: the word's share of that kind's words, mixed with its share of all words as far
as the kind still meets words known from others. A text's kind is not told to the model:
the probability is summed over all kinds, weighted by how common they are.

A piece that begins a word carries the word mark, so pieces never span words and a
text's probability is the product of its words' and the end mark's. Every distinct
word of the corpus is therefore counted and scored once, whatever the number of
documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.scratch import stored
from starmart.llm.text import arrow_schema, column_bytes

WORD_MARK = "▁"
LN10 = math.log(10)
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
# Words making up at least this share of the training words are looked up in memory, so there
# are at most a million; all rarer ones are joined. The scores are the same either way.
FREQUENT_SHARE = 1e-6
PIECE_PRIOR = 0.01
KEY_BITS = 22
# Characters of a word whose lattice is held at once.
STRETCH = 10_000


class Pieces:
    """An existing subword vocabulary, with its pieces numbered by score, best first."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_path)
        usable = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        usable.sort(key=lambda i: (-model.get_score(i), i))
        self.size = len(usable)
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): n for n, i in enumerate(usable) if model.is_byte(i)}
        spelt = sorted((model.id_to_piece(i), n) for n, i in enumerate(usable) if not model.is_byte(i))
        self.longest = max(len(p) for p, _ in spelt)
        keys, numbers = [], []
        for size, same in groupby(sorted(spelt, key=lambda x: len(x[0])), key=lambda x: len(x[0])):
            same = list(same)
            *_, last = stretch_hashes([p for p, _ in same], size)
            keys.append(last[0])
            numbers += [n for _, n in same]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], np.array(numbers, np.int32)[order]
        self.maybe = np.zeros(1 << KEY_BITS, bool)
        self.maybe[keys >> np.uint64(64 - KEY_BITS)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers of hashed strings, -1 for those that are no pieces."""
        found = np.full(hashes.shape, -1, np.int32)
        likely = np.nonzero(self.maybe[hashes >> np.uint64(64 - KEY_BITS)])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == wanted, self.numbers[at], -1)
        return found

    def start(self) -> np.ndarray:
        """Log probabilities that fall with a piece's rank."""
        weight = 1 / np.arange(2.0, self.size + 2)
        return np.log(weight / weight.sum())


def stretch_hashes(words: list[str], longest: int) -> Iterator[np.ndarray]:
    """64-bit hashes of all stretches of 1, 2, ... ``longest`` characters of equally long words.

    Each array has a line per first character and a column per word.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.reshape(len(words), -1).T.astype(np.uint64)
    hashes = np.zeros_like(codes)
    for size in range(1, longest + 1):
        hashes = (hashes[:len(codes) - size + 1] + codes[size - 1:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        yield hashes * np.uint64(0xD6E8FEB86659FD93)


def word_lattices(words: list[str], pieces: Pieces, log_p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces and log probabilities by (first character, length - 1, word) for equally long words.

    A character without a piece of its own is spelt in bytes: its piece is -1.
    """
    n, count = len(words[0]), len(words)
    reach = min(pieces.longest, n)
    piece = np.full((n, reach, count), -1, np.int32)
    for k, hashes in enumerate(stretch_hashes(words, reach)):
        piece[:n - k, k] = pieces.find(hashes)
    logs = np.where(piece >= 0, log_p[piece], -np.inf)
    for i, w in zip(*np.nonzero(piece[:, 0] < 0)):
        logs[i, 0, w] = sum(log_p[pieces.bytes[b]] for b in words[w][i].encode("utf-8", "surrogatepass"))
    return piece, logs


def forward(logs: np.ndarray) -> np.ndarray:
    """Log probability of all segmentations of each word's first 0, 1, ... characters."""
    n, reach, count = logs.shape
    out = np.full((n + 1, count), -np.inf)
    out[0] = 0
    for end in range(1, n + 1):
        ways = np.arange(1, min(reach, end) + 1)
        out[end] = np.logaddexp.reduce(out[end - ways] + logs[end - ways, ways - 1], axis=0)
    return out


def word_log_p(words: list[str], pieces: Pieces, log_p: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """Log probability of all segmentations of equally long words, however long they are."""
    n = len(words[0])
    out = np.full((n + 1, len(words)), -np.inf)
    out[0] = 0
    for first in range(0, n, stretch):
        # Pieces that begin in this stretch may end in the next.
        logs = word_lattices([w[first:first + stretch + pieces.longest - 1] for w in words], pieces, log_p)[1]
        for i in range(min(stretch, n - first)):
            ends = out[first + i + 1:first + i + 1 + logs.shape[1]]
            np.logaddexp(ends, out[first + i] + logs[i, :len(ends)], out=ends)
    return out[-1]


def expected_pieces(piece: np.ndarray, logs: np.ndarray, size: int) -> np.ndarray:
    """How often each piece is used in the words, over all segmentations by their probability."""
    n, reach, _ = logs.shape
    ahead = forward(logs)
    # The rest of a word is its beginning read from the far end.
    back = np.full_like(ahead, -np.inf)
    back[n] = 0
    for start in range(n - 1, -1, -1):
        ways = np.arange(1, min(reach, n - start) + 1)
        back[start] = np.logaddexp.reduce(back[start + ways] + logs[start, ways - 1], axis=0)
    start, way, word = np.nonzero(piece >= 0)
    share = np.exp(ahead[start, word] + logs[start, way, word] + back[start + way + 1, word] - ahead[n, word])
    return np.bincount(piece[start, way, word], share, minlength=size)


def _by_length(words: list[str]) -> Iterator[list[int]]:
    """Positions of equally long words, at most about 100,000 characters at a time."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for n, same in groupby(order, key=lambda i: len(words[i])):
        same = list(same)
        step = max(1, 100_000 // n)
        yield from (same[i:i + step] for i in range(0, len(same), step))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, train_times, by_kind) of all words in rows (text, kind); A-Z are lower-cased.

    ``kind`` numbers the kinds of training documents and is null for the others, whose words
    are listed but not counted. ``by_kind`` lists the kinds that a word was seen in with its
    counts (kind, times).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(Counter), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for kind, counter in counts.items():
                yield pa.record_batch([pa.array(counter, pa.binary()).cast(pa.string()),
                                       pa.array([kind] * len(counter), pa.int32()),
                                       pa.array(counter.values(), pa.int64())], names=["word", "kind", "times"])
            counts.clear()

        for batch in batches:
            for text, kind in zip(column_bytes(batch, "text"), batch.column("kind").to_pylist()):
                counter = counts[kind]
                held -= len(counter)
                counter.update(text.lower().split())
                held += len(counter)
                if held > COUNTED_WORDS:
                    yield from rows()
                    held = 0
        yield from rows()

    counted = (docs.select("text", "kind").mapInArrow(count, "word string, kind int, times long")
               .groupBy("word", "kind").agg(F.sum("times").alias("times")))
    seen = F.col("kind").isNotNull()
    return counted.groupBy("word").agg(
        F.coalesce(F.sum(F.when(seen, F.col("times"))), F.lit(0)).alias("train_times"),
        F.collect_list(F.when(seen, F.struct("kind", "times"))).alias("by_kind"))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int) -> np.ndarray:
    """Piece log probabilities after ``rounds`` of expectation maximisation over distinct words.

    Each round sends one number per vocabulary piece to the driver.
    """
    shared = words.sparkSession.sparkContext.broadcast(pieces)
    log_p = pieces.start()
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], log_p: np.ndarray = log_p) -> Iterator[pa.RecordBatch]:
            pieces = shared.value
            found = np.zeros(pieces.size)
            for batch in batches:
                # A very long word is learnt from stretch by stretch.
                texts = [w[i:i + STRETCH] for w in (WORD_MARK + w for w in batch.column("word").to_pylist())
                         for i in range(0, len(w), STRETCH)]
                for same in _by_length(texts):
                    piece, logs = word_lattices([texts[i] for i in same], pieces, log_p)
                    found += expected_pieces(piece, logs, pieces.size)
            used = np.flatnonzero(found)
            yield pa.record_batch({"piece": used, "times": found[used]})

        sums = (words.where("train_times > 0").select("word")
                .mapInArrow(expect, "piece long, times double").groupBy("piece").agg(F.sum("times")).collect())
        times = np.full(pieces.size, PIECE_PRIOR)
        for piece, n in sums:
            times[piece] += n
        log_p = np.log(times / times.sum())
    return log_p


def score_documents(docs: DataFrame, train: Column, model_path: str, rounds: int = 2, id_col: str = "doc_id",
                    text_col: str = "text", kind_col: str = "lang") -> DataFrame:
    """Log10 probability of every text, learnt from the rows where ``train`` holds.

    Returns doc_id, held_out, n_tokens (words and one end mark), n_known (those
    seen in training), train_tokens, base_score (smoothed word frequencies, as a
    yardstick) and score (the lattice model). ``kind_col`` is read in training
    documents only; it should have few values, as languages do, since a number for each is
    kept with every document. A null text is an empty one and
    has just the end mark; a null ``train`` counts as held out. Rows with equal
    ids are scored one by one; other columns are ignored. ``model_path`` names
    a SentencePiece model with byte pieces; it is read here and sent to the tasks.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(kind_col).cast("string"), F.lit("")).alias("kind_name"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    kinds = rows.where("train").groupBy("kind_name").count().orderBy("kind_name").collect()
    ends = sum(r["count"] for r in kinds)
    number = F.array_position(F.array(*[F.lit(r.kind_name) for r in kinds] or [F.lit("")]), F.col("kind_name")) - 1
    words = stored(count_words(rows.withColumn("kind", F.when(F.col("train"), number).cast("int"))), "words")
    train_words, distinct, once, twice = words.agg(
        F.coalesce(F.sum("train_times"), F.lit(0)),
        *[F.count_if(c) for c in (F.col("train_times") > 0, F.col("train_times") == 1,
                                  F.col("train_times") == 2)]).first()
    train_tokens = train_words + ends
    base_total = math.log10(train_tokens + 0.1 * (distinct + (ends > 0) + 1))
    discount = (once + 1) / (once + 2 * twice + 2)
    # Shares of the probability: one word-count, and all words made of pieces.
    per_count = 1 / train_tokens if distinct else 0.0
    composed = math.log(discount * distinct * per_count) if distinct else 0.0

    pieces = Pieces(model_path)
    log_p = fit_pieces(words, pieces, rounds)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, log_p))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, log_p = shared.value
        for batch in batches:
            texts = [WORD_MARK + w for w in batch.column("word").to_pylist()]
            logs = np.zeros(len(texts))
            for same in _by_length(texts):
                logs[same] = word_log_p([texts[i] for i in same], pieces, log_p)
            whole = np.maximum(batch.column("train_times").to_numpy() - discount, 0) * per_count
            with np.errstate(divide="ignore"):
                logs = np.logaddexp(composed + logs, np.log(whole))
            yield pa.record_batch([*batch.columns, pa.array(logs / LN10)], names=[*batch.schema.names, "log_p"])

    scored = stored(words.mapInArrow(score, T.StructType([*words.schema, T.StructField("log_p", T.DoubleType())]))
                    .select("*", (F.col("train_times") > 0).cast("long").alias("known"),
                            (F.log10(F.col("train_times") + 0.1) - base_total).alias("base")), "word_scores")

    # What is known of each kind: its words, less the discount, and how many of them it had
    # once but other kinds too. That is how often it will meet further words of other kinds.
    seen = scored.where("known = 1")
    known_share = seen.agg(F.sum(F.pow(F.lit(10.0), "log_p"))).first()[0] or 0.0
    kept = 1 - discount / F.col("train_times")
    sizes, borrowed = np.zeros(max(1, len(kinds))), np.ones(max(1, len(kinds)))
    for r in (seen.select("train_times", kept.alias("kept"), F.inline("by_kind")).groupBy("kind")
              .agg(F.sum(F.col("times") * F.col("kept")).alias("size"),
                   F.count_if((F.col("times") == 1) & (F.col("train_times") > 1)).alias("borrowed")).collect()):
        sizes[r.kind] = r["size"]
        borrowed[r.kind] += r.borrowed
    # Log10 of each kind's weight, and of what a known word loses in a kind that never had it.
    weights = np.log10([r["count"] / ends for r in kinds] or [1.0])
    loss = np.log10(borrowed / (sizes + borrowed))
    gain = F.array(*[F.lit(float(known_share / b)) for b in borrowed])
    scored = scored.withColumn("more", F.transform("by_kind", lambda k: F.struct(
        k.kind.alias("kind"), F.log10(1 + k.times * kept * gain[k.kind] / F.pow(F.lit(10.0), "log_p")).alias("gain"))))

    # Chosen by training counts alone: no score may depend on other held-out texts.
    often = F.col("train_times") >= max(1, train_words * FREQUENT_SHARE)
    frequent = scored.where(often).select("word", "known", "base", "log_p", "more.kind", "more.gain").toArrow()
    lists = [frequent.column(c).combine_chunks() for c in ("kind", "gain")]
    lengths = pc.list_value_length(lists[0]).to_numpy(zero_copy_only=False).astype(np.int64)
    head = docs.sparkSession.sparkContext.broadcast((
        {w: i for i, w in enumerate(frequent.column("word").cast(pa.binary()).to_pylist())},
        # One more word that counts for nothing stands for all rare ones.
        np.pad(np.stack([frequent.column(c).to_numpy() for c in ("known", "base", "log_p")]), ((0, 0), (0, 1))),
        np.append(lengths, 0), np.append(np.cumsum(lengths) - lengths, 0),
        *[column.flatten().to_numpy(zero_copy_only=False) for column in lists]))

    part_schema = T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType), T.StructField("held_out", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("known", T.DoubleType()),
        T.StructField("base", T.DoubleType()), T.StructField("log_p", T.DoubleType()),
        T.StructField("gains", T.ArrayType(T.DoubleType())), T.StructField("rare", T.ArrayType(T.StringType()))])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values, lengths, starts, kind, gain = head.value
        for batch in batches:
            size, sums, gains, rare = [], [], [], []
            for text in column_bytes(batch, "text"):
                tokens = text.lower().split()
                at = np.fromiter(map(places.get, tokens, repeat(-1)), np.int64, len(tokens))
                size.append(len(tokens) + 1)
                sums.append(values[:, at].sum(axis=1))
                # The places of all gains of all tokens, one token after the other.
                many = lengths[at]
                each = np.arange(many.sum()) + np.repeat(starts[at] - np.cumsum(many) + many, many)
                gains.append(np.bincount(kind[each], gain[each], minlength=len(weights)))
                rare.append([tokens[i] for i in np.flatnonzero(at < 0)])
            sums = np.array(sums).reshape(len(size), 3)
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("held_out"), pa.array(size, pa.int64()),
                *map(pa.array, np.ascontiguousarray(sums.T)), pa.array(gains, pa.list_(pa.float64())),
                pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))], schema=arrow_schema(part_schema))

    parts = stored(rows.select("doc_id", (~F.col("train")).alias("held_out"), "text").mapInArrow(look_up, part_schema)
                   .withColumn("row", F.monotonically_increasing_id()), "partial_scores")
    rest = (parts.select("row", F.explode("rare").alias("word")).join(scored.where(~often), "word")
            .groupBy("row").agg(F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("log_p").alias("log_p"),
                                F.flatten(F.collect_list("more")).alias("more")))
    both = parts.drop("rare").alias("p").join(rest.alias("r"), "row", "left")

    def total(name: str, end: float) -> Column:
        return F.col(f"p.{name}") + F.coalesce(F.col(f"r.{name}"), F.lit(0)) + F.lit(end)

    sums = both.select("doc_id", "held_out", "n_tokens", total("known", 0.0).cast("long").alias("n_known"),
                       F.lit(train_tokens).cast("long").alias("train_tokens"),
                       total("base", math.log10(ends + 0.1) - base_total).alias("base_score"),
                       total("log_p", math.log10(ends / train_tokens) if ends else 0.0).alias("score"),
                       "gains", F.col("r.more.kind").alias("kind"), F.col("r.more.gain").alias("gain"))
    result_schema = T.StructType(sums.schema.fields[:7])

    def mix_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixed = []
            for known, gains, kind, gain in zip(*[batch.column(c) for c in ("n_known", "gains", "kind", "gain")]):
                by_kind = weights + known.as_py() * loss + gains.values.to_numpy()
                if kind.is_valid:
                    by_kind += np.bincount(kind.values.to_numpy(), gain.values.to_numpy(), minlength=len(weights))
                mixed.append(np.logaddexp.reduce(by_kind * LN10) / LN10)
            score = batch.column("score").to_numpy() + np.array(mixed, float)
            yield pa.record_batch([*batch.columns[:6], pa.array(score)], schema=arrow_schema(result_schema))

    # The end mark is a known token as well.
    return sums.mapInArrow(mix_kinds, result_schema).withColumn("n_known", F.col("n_known") + int(ends > 0))
