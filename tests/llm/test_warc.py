"""Archives and their index: exact round trips. The pages are made up."""

import gzip
import random
from hashlib import sha1

import pytest

from starmart.llm import capture_index, warc


def page_rows():
    rng = random.Random(4)
    body = ["<p>" + "".join(rng.choice("abc é\r\n") for _ in range(n)) for n in (0, 10, 996, 997, 998, 5000, 200_000)]
    urls = ["http://www.Example.com/a?b=c#d", "https://user@b.example.org:8080/x y\n/é", None, "", "no scheme", "http://[::1",
            "http://a.example.com/" + "long/" * 500, "ftp://example.com"]
    rows = [(i, rng.choice(urls), rng.choice([*body, body[5], None, "", f"WARC/1.0\r\n\r\n{i}" * 90]), "x", 1)
            for i in rng.sample(range(10 ** 12), 300)]
    return [*rows, rows[0], rows[1], (None, urls[0], body[5], "x", 1), (None, None, body[6], "x", 1), (None, None, None, "x", 1)]


def expected(rows):
    out = []
    for i, _, html, *_ in rows:
        data = (html or "").encode()
        holder = max((k for k, _, h, *_ in rows if h == html and k is not None), default=None) if len(data) >= 1000 else i
        refers = holder if holder is not None and (i is None or i < holder) else None
        out.append((i, len(data), sha1(data).hexdigest(), "response" if refers is None else "revisit", refers,
                    html or "" if refers is None else None))
    return sorted(out, key=repr)


SCHEMA = "page_id long, url string, html string, entry string, offset int"


def test_pages_come_back_from_archives(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(capture_index, "BLOCK_LINES", 7)
    rows = page_rows()
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    captures = warc.write_archives(pages, scratch_dir)
    directory = capture_index.build_index(captures, scratch_dir)
    assert directory.count() > 20
    found = capture_index.find_captures(warc.index_entries(pages), directory, scratch_dir)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, captures.collect()))
    got = [(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.held,
            None if r.payload is None else r.payload.decode())
           for r in warc.read_pages(found, scratch_dir).select(
               "*", warc.page_id("page", pages.schema["page_id"].dataType).alias("id"),
               warc.page_id("refers_to", pages.schema["page_id"].dataType).alias("held")).collect()]
    assert sorted(got, key=repr) == expected(rows)
    assert {r[3] for r in got} == {"response", "revisit"}


def test_search_for_some_pages(spark, scratch_dir):
    pages = spark.createDataFrame(page_rows(), SCHEMA)
    directory = capture_index.build_index(warc.write_archives(pages, scratch_dir), scratch_dir)
    some = pages.limit(5)
    wanted = warc.index_entries(some).union(spark.createDataFrame([("com,missing)/ :1",), ("",), ("~",), (None,)], "entry string"))
    found = capture_index.find_captures(wanted, directory, scratch_dir)
    assert {r.entry for r in found.collect()} == {r.entry for r in warc.index_entries(some).collect()}


def test_archives_are_plain_gzip_and_damage_is_noticed(spark, scratch_dir):
    record = warc.page_record("2024-01-01T00:00:00Z", ":7", "http://a.example/é", b"<p>text", sha1(b"<p>text").digest(), None)
    text = gzip.decompress(record).decode()
    assert text.startswith("WARC/1.0\r\nWARC-Type: response\r\n") and text.endswith("\r\n\r\n<p>text\r\n\r\n")
    assert "WARC-Target-URI: http://a.example/%C3%A9\r\n" in text
    bad = warc.page_record("2024-01-01T00:00:00Z", ":7", None, b"<p>text", sha1(b"other").digest(), None)
    with open(f"{scratch_dir}/a.warc.gz", "wb") as f:
        f.write(bad)
    place = spark.createDataFrame([("a.warc.gz", 0, len(bad))], "archive string, offset long, length long")
    with pytest.raises(Exception, match="is damaged"):
        warc.read_pages(place, scratch_dir).collect()


def test_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], SCHEMA)
    directory = capture_index.build_index(warc.write_archives(pages, scratch_dir), scratch_dir)
    found = capture_index.find_captures(warc.index_entries(pages), directory, scratch_dir)
    assert not warc.read_pages(found, scratch_dir).collect()


@pytest.mark.parametrize("url,key", [
    ("http://www.a.org/b?c#d", "org,a,www)/b?c"), ("HTTPS://U:p@A.Org:8080/X Y", "org,a:8080)/X%20Y"),
    ("/path?u=http://x.org", ")/path?u=http://x.org"), ("", ")"), (None, "")])
def test_url_keys(url, key):
    assert capture_index.url_key(url) == key
