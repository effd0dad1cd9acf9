"""Spelling variants: words of a corpus that differ by one letter, and the common word each stands for.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
The beginnings of all words are the nodes of a trie, their ends the nodes of a trie of the
reversed words, and every cut through a word joins one node of each. A word enters a table of
such node pairs once for every letter it can leave out, and once for every place where it can
take one in. Near words meet there: at the same pair with a letter left out of both
(replaced), or left out of one where the other is whole (inserted or deleted). At most one
word for each letter of the alphabet, and one whole word, share a pair, so the groups stay
small however large the vocabulary is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored

# One byte for each code point up to U+00FF: A-Z in lower case, a-z and U+00C0 to U+00FF as
# they are, all others a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
PIECE = 1 << 20
WORDS_AT_ONCE = 100_000


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """The runs of letters in ``text`` as Latin-1, A-Z in lower case, a piece of a long text at a time."""
    letters, start = text.encode("latin-1", "replace").translate(LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + PIECE)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def count_words(docs: DataFrame, min_length: int, min_count: int, text_col: str = "text") -> DataFrame:
    """(word, n): every run of at least ``min_length`` letters that occurs ``min_count`` times or more."""

    def flush(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for runs in letter_runs(text.as_py() or ""):
                    counts.update(r for r in runs if len(r) >= min_length)
                    if len(counts) > WORDS_AT_ONCE:
                        yield flush(counts)
                        counts.clear()
        yield flush(counts)

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def trie_path(word: str) -> list[bytes]:
    """The numbers of the trie nodes that ``word`` passes, the root first.

    A node's number is the 128-bit hash of the letters that lead to it, so that all tasks
    number alike without sharing the trie.
    """
    from xxhash import xxh3_128
    state = xxh3_128()
    path = [state.digest()]
    for letter in word:
        state.update(letter.encode())
        path.append(state.digest())
    return path


def node_pairs(words: DataFrame) -> DataFrame:
    """(prefix, suffix, id, n, gap, drops) for every cut through every word.

    With ``gap`` one letter is missing between the two nodes. ``drops`` marks the gaps that
    stand for deleting that letter: of equal letters in a row only the first, because
    deleting any of them gives the same word.
    """

    def block(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               names=["prefix", "suffix", "id", "n", "gap", "drops"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for id_, word, n in zip(*(batch.column(c).to_pylist() for c in ("id", "word", "n"))):
                size, prefix, suffix = len(word), trie_path(word), trie_path(word[::-1])[::-1]
                drops = [i == 0 or word[i] != word[i - 1] for i in range(size)]
                rows.extend(zip(prefix, suffix, [id_] * (size + 1), [n] * (size + 1),
                                [False] * (size + 1), [False] * (size + 1)))
                rows.extend(zip(prefix, suffix[1:], [id_] * size, [n] * size, [True] * size, drops))
                if len(rows) > 20_000:
                    yield block(rows)
                    rows = []
        yield block(rows)

    return words.mapInArrow(cut, "prefix binary, suffix binary, id long, n long, gap boolean, drops boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for every word of ``words`` (id, word, n) with near words.

    ``best`` is the near word with the largest count, (n, -id); of equal counts the smallest id.
    """
    groups = (node_pairs(words).groupBy("prefix", "suffix")
              .agg(F.collect_list(F.struct("id", "n", "gap", "drops")).alias("members")).where(F.size("members") > 1))

    def others(word: F.Column) -> F.Column:
        near = F.filter("members", lambda o: (o["id"] != word["id"]) & (
            (o["gap"] & word["gap"]) | o["drops"] | word["drops"]))
        return F.transform(near, lambda o: F.struct(o["n"].alias("n"), (-o["id"]).alias("id")))

    met = (groups.select(F.explode("members").alias("word"), "members")
           .select("word.id", others(F.col("word")).alias("near")))
    return (met.where(F.size("near") > 0).groupBy("id")
            .agg(F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root) from links (id, form_id): where each chain of links ends.

    Every round doubles the length of chain that is followed. Links lead to much more
    frequent words, so a chain is no longer than the logarithm of the corpus size.
    """
    roots = stored(forms.select("id", F.col("form_id").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = roots.join(onward, "root", "left")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = stored(joined.select("id", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5,
                    text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the corpus.

    Words are unbroken runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at
    least ``min_length`` letters and ``min_count`` occurrences (``n``) in all texts. ``n_near``
    counts the words one letter away. ``form`` is the most frequent of them, the first in
    code-point order of equals, if it is at least ``times`` (2 or more) times as frequent as
    the word, else null; ``form_n`` is its count. ``root`` is the word that following forms
    ends at, the word itself if it has none.

    Null and empty texts have no words, repeated rows count each time, and other columns,
    ids included, are ignored. An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    # Numbered in code-point order, so that the smallest of equally frequent words has the smallest id.
    words = stored(count_words(docs, min_length, min_count, text_col).orderBy("word")
                   .withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(near_words(words), "near")
    linked = stored(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= times * F.col("n"), F.col("best")).alias("form")), "linked")
    forms = linked.where("form is not null").select("id", (-F.col("form.id")).alias("form_id"))
    names = words.select("id", "word")
    named = (forms.join(last_forms(forms), "id")
             .join(names.toDF("form_id", "form_word"), "form_id").join(names.toDF("root", "root_word"), "root")
             .select("id", "form_word", "root_word"))
    return linked.join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near",
        F.col("form.n").alias("form_n"))
