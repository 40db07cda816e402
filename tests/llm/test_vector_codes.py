"""Vector codes against a plain computation with Python integers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tickframe.llm.vector_codes import codebooks_digest, encode_vectors, learn_codebooks, nearest


def plain_codes(rows, parts, entries, rounds, scale=1024):
    """({vec_id: [(entries of the parts, error)]}, codebooks) of (vec_id, vector) rows."""
    kept = [(key, [math.floor(x * scale) for x in v]) for key, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: tuple(v[p * width:(p + 1) * width])
    first = sorted(kept)[:entries]
    books = [[cut(v, p) for _, v in first] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = {}
            for _, v in kept:
                owned.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [tuple(sum(xs) // len(owned[i]) for xs in zip(*owned[i])) if i in owned else entry for i, entry in enumerate(book)]
    found = {}
    for key, v in kept:
        best = [near(cut(v, p), book) for p, book in enumerate(books)]
        found.setdefault(key, []).append(("".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best)))
    return found, books


def test_codes_equal_a_plain_computation(spark):
    rng = random.Random(2)
    rows = [(i, [round(rng.gauss(0, 0.02), 2) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(200)] + [(5, rows[9][1]), (5, rows[9][1])]
    rows += [(600, None), (601, [None] + [0.1] * 7), (602, [float("nan")] * 8), (603, [float("-inf")] + [0.0] * 7), (604, [-0.0] * 8), (605, [900.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("code", F.lit("mine")).withColumn("entry", F.lit(1)).repartition(5)
    books = learn_codebooks(vectors, parts=4, entries=16, rounds=3)
    coded = encode_vectors(vectors, books)
    expected, plain_books = plain_codes(rows, 4, 16, 3)
    assert [[tuple(entry) for entry in book.tolist()] for book in books] == plain_books
    assert coded.columns == ["vec_id", "embedding", "entry", "code", "error"]
    found = {}
    for row in coded.collect():
        found.setdefault(row.vec_id, []).append((row.code, row.error))
    assert {key: sorted(codes) for key, codes in found.items()} == {key: sorted(codes) for key, codes in expected.items()}


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5])], "vec_id long, embedding array<float>")
    books = learn_codebooks(one, parts=2)
    assert [book.tolist() for book in books] == [[[512]], [[-512]]]
    assert [(r.code, r.error) for r in encode_vectors(one, books).collect()] == [("0000", 0)]
    none = one.withColumn("embedding", F.lit(None).cast("array<float>"))
    assert learn_codebooks(none) == learn_codebooks(one.limit(0)) == []
    assert encode_vectors(none, []).count() == 0
    assert len(codebooks_digest([])) == 64


@pytest.mark.parametrize("scale", [10, 1 << 20])
def test_nearest_takes_the_first_of_equal_entries(scale):
    import numpy as np

    rng = np.random.default_rng(1)
    parts = np.unique(rng.integers(-3, 4, (700, 5)) * scale, axis=0)
    book = rng.integers(-3, 4, (40, 5)) * scale
    entry, error = nearest(parts, book)
    distances = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    assert (entry == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()
