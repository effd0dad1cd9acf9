"""Quality rules whose limits follow each language and source.

Text measures are summed up in mergeable quantile sketches per language and
source. A document fails a rule when its measure lies outside the usual range of
both its source and its language, so that forums, code or legal text are held
against their own kind. The judged documents shape these ranges themselves, so a
source counts only as far as it has documents enough to tell its kind from an
outlier, and it can widen its language's range only so far: a source full of junk
does not make junk usual. What over a quarter of a language's documents have in
common is usual there. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Each adaptive rule's measure, and how far beyond the quartiles a value may lie
# even where documents hardly differ.
RULES: dict[str, tuple[str, float]] = {
    "chars_per_word": ("word_chars / n_words", 3.0),
    "symbols_per_word": ("n_symbols / n_words", 0.25),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.25),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
}
SPREAD = 3.0  # quartile distances beyond the quartiles
# A source's own quartiles weigh 1 - FEW_DOCUMENTS / (its documents), those of its
# language the rest; up to this many documents, the language's stand alone.
FEW_DOCUMENTS = 30


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text has none of anything.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier line) and n_repeat_words
    (words inside 8-word windows found at least twice in the text).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parted = docs.select(
        "*", F.filter(F.split(text, BLANK), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\r\x0b\x0c", "")) > 0)
        .alias("_lines"),
        F.length(F.translate(text, " \t\n\r\x0b\x0c", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    counted = parted.select(
        "*", F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= REPEAT_WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - (REPEAT_WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("_words", i, REPEAT_WINDOW)))).alias("_windows"))
    # Only texts that repeat a window at all pay for finding where.
    placed = counted.select("*", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
        .alias("_sorted"))

    def twice(x: Column, i: Column) -> Column:
        near = [F.coalesce(F.get("_sorted", i + d)["hash"] == x["hash"], F.lit(False)) for d in (-1, 1)]
        return near[0] | near[1]

    found = placed.select("*", F.sort_array(F.transform(F.filter("_sorted", twice), lambda x: x["at"]))
                          .alias("_starts"))
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(REPEAT_WINDOW))).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_words", "_lines", "_windows", "_sorted", "_starts")


def _quartiles(prefix: str) -> list[Column]:
    """Lower and upper quartile of each rule's measure from its sketch."""
    return [F.struct(*[F.kll_sketch_get_quantile_double(f"{prefix}_{name}", F.lit(q)).alias(end)
                       for end, q in (("low", 0.25), ("high", 0.75))]).alias(f"{prefix}_{name}") for name in RULES]


def _limits(name: str) -> Column:
    """Lowest and highest value that passes a rule in a source of ``n_docs`` documents."""
    slack, own = RULES[name][1], F.greatest(F.lit(0.0), 1 - FEW_DOCUMENTS / F.col("n_docs"))
    usual = {end: F.col(f"lang_{name}.{end}") for end in ("low", "high")}
    here = {end: own * F.col(f"source_{name}.{end}") + (1 - own) * usual[end] for end in usual}
    margin, margin_here = (SPREAD * (q["high"] - q["low"]) + slack for q in (usual, here))
    low, high = usual["low"] - margin, usual["high"] + margin
    # A source widens the range by no more than the language's own margin.
    return F.struct(F.least(low, F.greatest(here["low"] - margin_here, low - margin)).alias("low"),
                    F.greatest(high, F.least(here["high"] + margin_here, high + margin)).alias("high")).alias(name)


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    Returns doc_id, n_words, the counts of :func:`text_measures`, ``base_failed``
    (under 20 words, or over 30 % of the words repeated), ``kept`` and
    ``failed_rules``. A null language or source forms a group of its own. Only
    rows that pass the base rules shape the limits. Rows with equal ids are
    judged one by one; other columns are ignored.
    """
    rows = text_measures(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                                     F.col(source_col).alias("source"), F.col(text_col).alias("text"))).drop("text")
    rows = stored(rows.withColumn("base_failed", (F.col("n_words") < 20)
                                  | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "measures")
    measured = rows.where("not base_failed").select(
        "lang", "source", *[F.expr(m).cast("double").alias(name) for name, (m, _) in RULES.items()])
    by_source = stored(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n_docs"), *[F.kll_sketch_agg_double(name).alias(f"source_{name}") for name in RULES]), "sketches")
    by_lang = by_source.groupBy("lang").agg(
        *[F.kll_merge_agg_double(f"source_{name}").alias(f"lang_{name}") for name in RULES])
    of_source = by_source.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "n_docs",
                                 *_quartiles("source"))
    of_lang = by_lang.select(F.col("lang").alias("for_lang"), *_quartiles("lang"))
    limits = of_source.join(of_lang, F.col("of_lang").eqNullSafe(F.col("for_lang"))).select(
        "of_lang", "of_source", *[_limits(name) for name in RULES])
    judged = rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                       & F.col("source").eqNullSafe(F.col("of_source")), "left")
    failed = [F.when(~F.expr(m).between(F.col(f"{name}.low"), F.col(f"{name}.high")), F.lit(name))
              for name, (m, _) in RULES.items()]
    return (judged.withColumn("failed_rules", F.when(F.col("base_failed"), F.array().cast("array<string>"))
                              .otherwise(F.array_compact(F.array(*failed))))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_lines", "failed_rules"))
