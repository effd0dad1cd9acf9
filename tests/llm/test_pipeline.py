"""The stages of the corpus pipeline and the run as a whole. All texts are made up."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from starmart.llm import decontamination

SCHEMA = "doc_id long, text string, lang string, source string, row string, _row int"
WORDS = ["stone", "river", "field", "light", "paper", "cloud", "window", "garden", "morning", "letter", "bridge", "winter"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "er", "ly"]) for _ in range(n))


def folder(spark, path, docs, labels, items):
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """400 documents: every fourth is junk, 100 to 119 hold a benchmark item, 120 to 139 a key, 140 to 159 copy 160 to 179."""
    rng, item = random.Random(6), prose(random.Random(1), 40)
    texts = [prose(rng, 80) for _ in range(400)]
    for i in range(20):
        texts[100 + i] += " " + item
        texts[120 + i] += f' password = "{rng.randbytes(12).hex()}"'
        texts[160 + i] = texts[140 + i]
    texts = ["!!! ".join(t.upper().split()) if i % 4 == 0 else t for i, t in enumerate(texts)]
    docs = [(i, t, "en", "web", "r", i) for i, t in enumerate(texts)] + [(None, None, None, None, None, None)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(400) if i % 3]
    return folder(spark, str(tmp_path_factory.mktemp("corpus")), docs, labels, [(1, item)])


def test_good_documents_stay(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, tables)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()} - {None}
    held_out = set(range(0, 400, 3))
    assert np.mean([(i in ids) == (i % 4 > 0) for i in held_out]) > 0.95


def test_run_keeps_what_is_clean_and_stores_it_by_length(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    gone = {i for i in range(400) if i % 4 == 0 or 100 <= i < 120 or 160 <= i < 180}
    assert len(ids & gone) <= 2 and len(set(range(400)) - gone - ids) <= 8
    folders = {}
    for path in packed.inputFiles():
        folders.setdefault(path.split("/")[-2], []).append(path)
    lengths = {f"length={r.length}" for r in packed.select("length").distinct().collect()}
    assert set(folders) == lengths and len(lengths) > 3
    assert packed.where("octet_length(ids) <> 4 * length").isEmpty()


def test_stages_keep_columns_named_like_their_own(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id between 101 and 130 or doc_id is null")
    for given in (docs, spark.createDataFrame(docs.collect(), docs.schema)):
        for _, stage in corpus_pipeline.STAGES[1:4]:
            after = stage(spark, given, tables)
            assert after.columns == docs.columns
            assert all(r._row == r.doc_id and r.row == (r.doc_id and "r") for r in after.collect())


def test_stages_on_an_empty_table(spark, scratch_dir):
    path = folder(spark, scratch_dir, [], [], [])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, path)
        assert after.count() == 0 and (name == "packing" or after.columns == docs.columns)


def plain_edits(item, words):
    """Fewest edits that turn a stretch of ``words`` into ``item``."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_items_equal_plain_edit_distance(spark):
    rng = random.Random(9)
    many = [f"w{i}" for i in range(400)]
    items = [(i, [rng.choice(many) for _ in range(rng.randint(10, 40))]) for i in range(12)]
    docs = []
    for i in range(90):
        part = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, len(part) // 3)):
            at = rng.randrange(len(part))
            part[at:at + 1] = rng.choice(([], ["new"], [part[at], rng.choice(many)]))
        docs.append((i, [rng.choice(many) for _ in range(rng.randint(0, 60))] + part + [rng.choice(many)] * 5))
    want = {(i, k): e for i, words in docs for k, item in items if (e := plain_edits(item, words)) <= int(0.2 * len(item))}
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_benchmark_passages(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string")).collect()}
    assert got.items() <= want.items() and len(got) >= 0.95 * len(want) > 30
