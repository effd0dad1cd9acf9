"""Spelling variants against a version that compares all words. The texts are made up."""

import random
import re
from collections import Counter

from starmart.llm import spelling


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(texts, min_length=6, min_count=5, times=5):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


def texts():
    rng = random.Random(8)
    base = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(6, 9))) for _ in range(25)] + ["aaaaaaa", "ÉÉÉaaaé×÷"]
    words = {w: 5 ** rng.randint(1, 4) for w in base}
    for _ in range(600):  # chains of variants, each rarer than the word it comes from or not
        w = rng.choice(sorted(words))
        i, letter = rng.randrange(len(w)), rng.choice("abcdeéÀ")
        w2 = rng.choice([w[:i] + w[i + 1:], w[:i] + letter + w[i + 1:], w[:i] + letter + w[i:]])
        words.setdefault(w2, max(1, words[w] // rng.choice([1, 4, 5, 6])))
    stream = [w.upper() if rng.random() < .1 and w.isascii() else w for w, n in words.items() for _ in range(n)]
    rng.shuffle(stream)
    long_word = "xyz" * 3000
    out, at = [None, "", " 12 ;", "Ābcdefg ’abcdefg", *[f"{long_word} {long_word}y"] * 6], 0
    while at < len(stream):
        size = rng.randint(1, 300)
        out.append("".join(w + rng.choice([" ", ", ", "\n", "1", "’", "_", "ā"]) for w in stream[at:at + size]))
        at += size
    return out


def test_variants_equal_plain_comparison(spark):
    rows = texts()
    docs = spark.createDataFrame([(t, "w", 1) for t in rows], "text string, word string, n int").repartition(5)
    got = sorted(tuple(r) for r in spelling.group_spellings(docs).collect())
    want = brute(rows)
    assert got == want
    assert len(want) > 100 and any(r[1] and r[1] != r[2] for r in want)


def test_long_text_is_read_in_pieces(monkeypatch):
    text = " ".join(texts()[10:30])
    whole = [r for runs in spelling.letter_runs(text) for r in runs]
    monkeypatch.setattr(spelling, "PIECE", 7)
    assert [r for runs in spelling.letter_runs(text) for r in runs] == whole


def test_no_words(spark):
    for rows in ([], [(None,), ("one two",)]):
        got = spelling.group_spellings(spark.createDataFrame(rows, "text string"))
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"] and not got.collect()
