"""Vector codes against a plain version that compares every part with every entry."""

import random
from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from starmart.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def brute(rows, n_parts, n_entries, rounds):
    kept = [(i, [floor(256 * x) for x in v], lab) for i, v, lab, *_ in rows
            if v is not None and all(x is not None and isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size = len(kept[0][1]) // n_parts
    books = [[v[p * size:(p + 1) * size] for _, v, _ in kept[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for step in range(rounds + 1):
        chosen = [[nearest(v[p * size:(p + 1) * size], books[p]) for p in range(n_parts)] for _, v, _ in kept]
        if step == rounds:
            break
        for p in range(n_parts):
            for k in range(len(books[p])):
                mine = [v[p * size:(p + 1) * size] for (_, v, _), c in zip(kept, chosen) if c[p][1] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    errors = [sum(d for d, _ in c) for c in chosen]
    total = {lab: sum(e for e, r in zip(errors, kept) if r[2] == lab) for lab in {r[2] for r in kept}}
    digest = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in c), e, total[lab])
            for (i, _, lab), c, e in zip(kept, chosen, errors)], digest


def by_text(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("n_parts,n_entries", [(4, 8), (2, 64), (8, 3)])
def test_codes_equal_plain_search(spark, n_parts, n_entries):
    rng = random.Random(n_parts)
    rows = [(i, [float(np.float32(rng.gauss(0, 0.02 if i % 2 else 0.4))) for _ in range(8)],
             rng.choice([None, 1, 2]), "x", "y") for i in rng.sample(range(10 ** 12), 150)]
    rows += [rows[3], rows[3], (rows[5][0], rows[6][1], 1, "x", "y"), (None, rows[7][1], None, "x", "y"),
             (1, None, 1, "x", "y"), (2, [0.0, None] * 4, 1, "x", "y"), (3, [float("nan")] * 8, 1, "x", "y"),
             (4, [float("-inf")] * 8, None, "x", "y"), (5, [-0.0] * 8, None, "x", "y")]
    got, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), n_parts, n_entries)
    want, digest = brute(rows, n_parts, n_entries, 2)
    assert by_text(got.collect()) == by_text(want)
    assert vector_codes.codebook_digest(books) == digest


def test_walk_over_many_blocks_equals_full_distances():
    rng = np.random.default_rng(5)
    leaves, _ = vector_codes.distinct_parts(rng.integers(-9, 9, (40_000, 4)))
    entries = rng.integers(-9, 9, (20, 4))
    full = ((leaves[:, None] - entries[None]) ** 2).sum(axis=2)
    choice, distance = vector_codes.nearest_entries(leaves, entries)
    assert (choice == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_vectors_without_use(spark):
    none = [(1, None, 1, "x", "y")]
    for rows in ([], none):
        got, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert got.columns == ["vec_id", "code", "error", "label_error"] and not got.collect() and not books.size
    mixed = [(1, [0.5] * 16, 1, "x", "y"), (2, [0.5] * 32, 1, "x", "y")]
    with pytest.raises(ValueError, match="16 to 32 components"):
        vector_codes.compress_vectors(spark.createDataFrame(mixed, SCHEMA))
    huge, _ = vector_codes.compress_vectors(spark.createDataFrame([(1, [3e38, -3e38] * 8, 1, "x", "y"),
                                                                   (2, [0.0] * 16, 1, "x", "y")], SCHEMA), n_entries=1)
    assert all(r.error >= 0 for r in huge.collect())
