"""Secrets in text: patterned candidates, then a random forest that drops false positives.

Candidates are whatever is assigned to a name that means a credential, and long runs of
key-like characters. Most of them are harmless: "secret" and a colon also stand in plain
prose, and long runs are card numbers, checksums or file names. The forest tells them apart by
length, changes between kinds of characters, how much of a value is made of the corpus's own
frequent words, whether it sits in a path, and the words around it. It learns from reviewed
findings or, without any, from made-up examples of secrets and look-alikes. Everything runs in
built-in functions and Spark's own machine learning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import free_name, stored

CONTEXT_CHARS = 60

# Words that name a credential beside its value.
CREDENTIAL_WORDS = "token|secret|password|passwd|apikey|api_key|access_key|private_key|credential|auth|bearer"
# Such a name and what stands between it and its value, but for an opening quote.
ASSIGNMENT = rf"(?i:{CREDENTIAL_WORDS})[\"'`\])]{{0,2}}\s{{0,3}}(?:={{1,3}}|:=|=>|:)\s{{0,3}}"
# An assigned value of any length: up to its closing quote, or up to the next blank
# without the punctuation before it. The short look back for a sign of assignment
# spares most words the search for a name.
ASSIGNED = (r"(?<=[=:>]\s{0,3}[\"'`]?)(?:"
            + "|".join(rf"(?<={ASSIGNMENT}{q})[^{q}\r\n]++(?={q})" for q in "\"'`")
            + rf"|(?<={ASSIGNMENT}[\"'`]?)(?![\"'`=>]|(?i:none|null|nil|true|false|undefined)\b)\S*[^\s\"'`,;.)\]}}])")
# A run of at least 16 key-like characters with a digit in it, unless it holds an assignment.
KEY_LIKE = (r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z0-9_+/=-]{16})(?=[A-Za-z_+/=-]{0,64}[0-9])"
            rf"(?![A-Za-z0-9_+/-]{{0,64}}(?i:{CREDENTIAL_WORDS})=)[A-Za-z0-9_+/=-]{{16,}}+")
CANDIDATE = f"{ASSIGNED}|{KEY_LIKE}"
# Keys that issuers mark as such: AWS, GitHub, GitLab, Slack, Google, Stripe, and "sk-" keys.
KEY_FORMATS = (r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_[0-9A-Za-z]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|"
               r"xox[abeprs]-[\w-]{10,}|AIza[\w-]{35}|[rs]k_(live|test)_[0-9A-Za-z]{16,}|sk-[\w-]{20,})$")

# Names whose value is a credential even when it is an ordinary word.
PASSWORD_WORDS = "password|passwd|apikey|api_key|access_key|private_key"
FEATURES = ["length", "transitions", "digits", "capitals", "letters_only", "dictionary", "in_path", "code", "quoted",
            "known_format", "equals_before", "colon_before", "password_before", "credential_before", "credential_near",
            "number_near"]
# A frequent word makes up at least one in so many of a corpus's words, so there are no more of them than that.
FREQUENT = 100_000


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, position, value, before, after) for every candidate of every text.

    ``position`` numbers a text's candidates from 0; ``before`` and ``after``
    hold up to 60 characters beside it. Null texts have no candidates.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0)).alias("values"))
    found = found.where(F.size("values") > 0).select("doc_id", "values",
                                                     F.split("text", CANDIDATE, -1).alias("between"))
    sides = F.transform("between", lambda t: F.struct(F.right(t, F.lit(CONTEXT_CHARS)).alias("before"),
                                                      F.left(t, F.lit(CONTEXT_CHARS)).alias("after")))
    return (found.select("doc_id", "values", sides.alias("sides"))
            .select("doc_id", F.explode(F.transform("values", lambda v, i: F.struct(
                i.alias("position"), v.alias("value"), F.get("sides", i)["before"].alias("before"),
                F.get("sides", i + 1)["after"].alias("after")))).alias("c"))
            .select("doc_id", "c.*"))


def frequent_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): the words of letters only that make up at least one in 100,000 of all such words."""
    tokens = F.split(F.lower(text_col), r"[.,;:!?]?\s+")
    words = docs.select(F.explode(tokens).alias("word")).where(~F.col("word").rlike(r"[^\p{L}]") & (F.col("word") != ""))
    counted = stored(words.groupBy("word").agg(F.count("*").alias("n")), "words")
    total = counted.agg(F.sum("n")).first()[0] or 0
    return counted.where(F.col("n") * FREQUENT >= total)


def made_up_findings(frequent: DataFrame, each: int = 300) -> DataFrame:
    """(value, before, after, label): examples of secrets (1) and of look-alikes (0), for corpora without reviewed ones.

    ``each`` examples of every kind are drawn by hash, so they are always the same. Words come
    from ``frequent`` where it has any, and from random letters as stand-ins for rare words.
    """
    spark = frequent.sparkSession
    known = [r.word for r in frequent.orderBy(F.desc("n"), "word").limit(each).collect()]

    def number(salt: int, low: int, high: int) -> Column:
        return (low + F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(high - low + 1))).cast("int")

    def pick(salt: int, options: list[str]) -> Column:
        return F.element_at(F.array(*map(F.lit, options)), number(salt, 1, len(options)))

    def digest(salt: int) -> Column:
        return F.concat(F.sha2(F.concat("id", F.lit(f"a{salt}")), 256), F.sha2(F.concat("id", F.lit(f"b{salt}")), 256))

    def word(salt: int) -> Column:
        rare = F.translate(F.substring(digest(salt), F.lit(1), number(salt, 3, 11)), "0123456789abcdef", "aeioulnrstdmpkhg")
        return F.when(number(salt + 50, 0, 1) == 0, pick(salt, known)).otherwise(rare) if known else rare

    def mixed(salt: int, low: int, high: int) -> Column:
        letters = F.regexp_replace(F.base64(F.unhex(digest(salt))), "[^0-9A-Za-z]", "")
        return F.substring(letters, F.lit(1), number(salt, low, high))

    def text(*parts: Column | str) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    def digits(salt: int) -> Column:
        return F.translate(digest(salt), "abcdef", "")

    names, loose = CREDENTIAL_WORDS.split("|"), ["secret", "token", "auth", "bearer", "credential"]
    passwords, signs, prose = PASSWORD_WORDS.split("|"), [" = ", "=", ": ", ":"], text(" ", word(1), " ", word(2))
    hexes = F.substring(digest(3), F.lit(1), number(3, 8, 64))
    capital = F.when(number(4, 0, 1) == 0, F.initcap(word(5))).otherwise(word(5))
    key_format = F.element_at(F.array(
        text(pick(6, ["AKIA", "ASIA"]), F.upper(F.substring(digest(6), 1, 16))), text("ghp_", mixed(6, 36, 40)),
        text("xoxb-", mixed(6, 24, 40)), text("sk_live_", mixed(6, 24, 30)), text("AIza", mixed(6, 35, 35))), number(7, 1, 5))
    kinds = [  # value, before, after, label
        (mixed(8, 8, 60), text(prose, " ", pick(9, names), pick(10, signs)), prose, 1),
        (hexes, text(prose, " ", pick(9, names), pick(10, signs)), prose, 1),
        (mixed(11, 8, 60), text(prose, " ", pick(9, names), pick(10, signs), '"'), text('"', prose), 1),
        (hexes, text(prose, " ", pick(9, names), pick(10, signs), '"'), text('"', prose), 1),
        (text(word(12), number(12, 0, 999)), text(prose, " ", pick(13, passwords), pick(14, signs)), prose, 1),
        (capital, text(prose, " ", pick(13, passwords), pick(14, signs)), prose, 1),
        (text(word(15), pick(15, [" ", "", "$", "(", "-"]), word(16)), text(prose, " ", pick(13, passwords), pick(14, signs), "'"),
         text("'", prose), 1),
        (mixed(17, 20, 60), text(prose, " "), prose, 1),
        (key_format, text(prose, pick(18, [" ", " token = ", ': "'])), prose, 1),
        (capital, text(prose, " ", pick(19, loose), ": "), prose, 0),
        (word(20), text(prose, " ", pick(19, loose), pick(20, [": ", ":", " : "])), text(pick(21, [".", ",", ""]), prose), 0),
        (F.substring(digits(22), F.lit(1), number(22, 16, 20)), text(prose, pick(22, [" ", " no. ", ": "])), prose, 0),
        (F.regexp_replace(F.substring(digits(23), 1, 16), "(.{4})(?=.)", "$1-"), text(prose, " "), prose, 0),
        (F.substring(digest(24), F.lit(1), F.element_at(F.array(*map(F.lit, (32, 40, 64))), number(24, 1, 3))),
         text(prose, pick(24, [" ", " commit ", " checksum "])), prose, 0),
        (F.regexp_replace(F.substring(digest(25), 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), text(prose, " "), prose, 0),
        (text(word(26), "/", word(27), pick(26, ["-", "_", "/"]), number(26, 1, 2030), "/", word(28)), text(prose, pick(27, [" ", " /", "."])),
         text(pick(28, [".html", ".png", ""]), prose), 0),
        (text(word(29), "-", word(30), "-", word(31), "-", number(29, 1, 2030)), text(prose, " "), prose, 0),
        (text(word(32), pick(32, [".", "(", "_", "["]), word(33), pick(33, ["(", "", ".get("])),
         text(prose, " ", pick(34, names), " = "), prose, 0)]
    # Rows given as values let Spark work out the examples while it plans, without a task.
    ids = spark.sql(f"SELECT * FROM VALUES {', '.join(f'({i}L)' for i in range(each))} AS ids(id)")
    return reduce(DataFrame.union, [
        ids.select(value.alias("value"), before.alias("before"), after.alias("after"), F.lit(float(label)).alias("label"))
        for value, before, after, label in kinds])


def _share(pattern: str) -> Column:
    """Share of the value's characters that match."""
    return 1 - F.length(F.regexp_replace("value", pattern, "")) / F.length("value")


def dictionary_share(values: DataFrame, frequent: DataFrame) -> DataFrame:
    """(value, dictionary): the share of each different value that frequent words of three letters or more cover."""
    spaced = F.lower(F.regexp_replace("value", r"(?<=\p{Ll})(?=\p{Lu})", " "))
    parts = values.select("value").distinct().select(
        "value", F.explode(F.regexp_extract_all(spaced, F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    return (parts.join(F.broadcast(frequent.select("word")), "word").groupBy("value")
            .agg((F.sum(F.length("word")) / F.first(F.length("value"))).alias("dictionary")))


def finding_features(findings: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add the forest's inputs to findings; they keep their other columns.

    ``frequent`` holds the frequent words, at most 100,000 (see :func:`frequent_words`).
    """
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "\u0001"), "[a-z]+", "\u0002"),
                             "[A-Z]+", "\u0003")
    around = F.concat("before", F.lit(" "), "after")
    quoted = F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")
    inputs = {
        "length": F.length("value"),
        "transitions": (F.length(kinds) - 1) / F.length("value"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "letters_only": ~F.col("value").rlike(r"[^\p{L}]"),
        "dictionary": F.coalesce("dictionary", F.lit(0.0)),
        "in_path": F.col("value").contains("/") | F.col("before").rlike(r"[/.@\\]$") | F.col("after").rlike(r"^[.@\\]\w"),
        "code": ~quoted & F.col("value").rlike(r"^[A-Za-z_]\w*[.(\[]|^[A-Za-z]+(_[A-Za-z]+)+$"),
        "quoted": quoted,
        "known_format": F.col("value").rlike(KEY_FORMATS),
        "equals_before": F.col("before").rlike("=\\W{0,3}$"),
        "colon_before": F.col("before").rlike(":\\W{0,3}$"),
        "password_before": F.lower("before").rlike(rf"({PASSWORD_WORDS})\W*$"),
        "credential_before": F.lower("before").rlike(rf"({CREDENTIAL_WORDS})\W*$"),
        "credential_near": F.lower(around).rlike(CREDENTIAL_WORDS),
        "number_near": around.rlike("[0-9]{4,}"),
    }
    others = [c for c in findings.columns]
    return findings.join(dictionary_share(findings, frequent), "value", "left").select(
        *others, *[inputs[name].cast("double").alias(name) for name in FEATURES])


def train_secret_filter(labelled: DataFrame, frequent: DataFrame, max_rows: int = 20_000, trees: int = 30,
                        depth: int = 8) -> PipelineModel | None:
    """Fit the forest on at most ``max_rows`` labelled findings, chosen evenly by hash.

    Returns None when the findings do not hold both labels: nothing can be
    learnt then, and no candidate is dropped.
    """
    columns = ["value", "before", "after"]
    rows = finding_features(labelled.orderBy(F.xxhash64(*columns), *columns).limit(max_rows), frequent).select(
        "label", *FEATURES).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, labelCol="label")]).fit(rows)
    finally:
        rows.unpersist()


def confirm_secrets(candidates: DataFrame, model: PipelineModel | None, frequent: DataFrame,
                    threshold: float = 0.5) -> DataFrame:
    """(doc_id, position, value, probability) of the candidates that the forest takes for secrets."""
    if model is None:
        return candidates.select("doc_id", "position", "value", F.lit(1.0).alias("probability"))
    return (model.transform(finding_features(candidates, frequent))
            .select("doc_id", "position", "value", vector_to_array("probability")[1].alias("probability"))
            .where(F.col("probability") >= threshold))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per secret: doc_id, position, value, probability.

    ``labelled`` holds reviewed findings (value, before, after, label); without it the forest
    learns from :func:`made_up_findings`. Null and empty texts have no secrets; rows with equal
    ids are searched one by one; other columns are ignored.
    """
    candidates = stored(secret_candidates(docs, id_col, text_col), "candidates")
    frequent = stored(frequent_words(docs, text_col), "frequent")
    model = train_secret_filter(made_up_findings(frequent) if labelled is None else labelled, frequent)
    return confirm_secrets(candidates, model, frequent, threshold)


def redact_secrets(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with every found secret of a document replaced by ``mark`` wherever it stands there.

    A short value that could be an ordinary word or number is replaced only
    where it is assigned to a credential's name. Rows with equal ids, null ones
    included, share their secrets. Columns and all other rows stay as they are.
    """
    owner, held = (free_name(docs, name) for name in ("secret_doc", "secrets"))
    per_doc = secrets.groupBy(F.col("doc_id").alias(owner)).agg(
        F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value").alias("n"), "value")))).alias(held))
    in_pattern = mark.replace("\\", r"\\").replace("$", r"\$")

    def masked(text: Column, s: Column) -> Column:
        telling = (s["n"] >= 16) | ((s["n"] >= 6) & s["value"].rlike("[A-Za-z]") & s["value"].rlike("[0-9]"))
        literal = F.concat(F.lit(rf"(?<={ASSIGNMENT}[\"'`]?)\Q"), F.replace(s["value"], F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                           F.lit(r"\E"))
        return F.when(telling, F.replace(text, s["value"], F.lit(mark))).otherwise(
            F.regexp_replace(text, literal, F.lit(in_pattern)))

    redacted = F.aggregate(held, F.col(text_col), masked)
    return (docs.join(per_doc, F.col(id_col).eqNullSafe(F.col(owner)), "left")
            .withColumn(text_col, F.when(F.col(held).isNull(), F.col(text_col)).otherwise(redacted))
            .select(*docs.columns))
