"""CSV files with line breaks in quoted fields are read in splits. All lines are made up."""

import os
import random
from contextlib import contextmanager

import pytest

from starmart.sources.csv_records import csv_records
from starmart.sources.tables import read_raw_csv

FIELDS = ["", "x", '""', '"a,b"', '"two\nlines"', '"""so"" he said\n\n"', '"\n,""\n"', 'Pipe 5" long', '"a"b"', " ",
          ' "c"', '"é\r\nü"', '"",""', '"one\ntwo\nthree, four\n"', "plain text"]


@contextmanager
def splits_of(spark, size):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.input.fileinputformat.split.maxsize", str(size))
    try:
        yield
    finally:
        conf.unset("mapreduce.input.fileinputformat.split.maxsize")


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def whole_files(spark, path):
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("size", [15, 400])
def test_splits_give_the_rows_of_whole_files(spark, scratch_dir, end, size):
    pick = random.Random(size)
    header = '\ufeffid,p,"q\nr",s' if end == "\n" else "\ufeffid,p,q,s"
    for name in ("a.csv", "b.csv"):
        rows = [",".join([str(i), *pick.choices(FIELDS, k=3)]) for i in range(30)]
        rows[9:9] = ["", "  "]
        write(os.path.join(scratch_dir, name), end.join([header, *rows]) + end * (name == "a.csv"))
    want = whole_files(spark, scratch_dir)
    with splits_of(spark, size):
        got = read_raw_csv(spark, scratch_dir, multi_line=True)
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_no_task_reads_a_whole_large_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.csv")
    write(path, "id,name\n" + "".join(f'{i},"two\nlines"\n' for i in range(500)))
    with splits_of(spark, 1000):
        parts = csv_records(spark.sparkContext, path).glom().map(len).collect()
        assert read_raw_csv(spark, path, multi_line=True).rdd.getNumPartitions() == len(parts)
    assert sum(parts) == 500 and max(parts) < 100


def test_columns_from_folder_names_are_kept(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "day=3"))
    write(os.path.join(scratch_dir, "day=3", "lines.csv"), 'id,name\n1,"two\nlines"\n')
    assert [tuple(r) for r in read_raw_csv(spark, scratch_dir, multi_line=True).collect()] == [("1", "two\nlines", 3)]
