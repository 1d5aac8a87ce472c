"""Vector codes against plain loops over all entries."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from spindle.llm.vector_codes import choose_pivots, compress_vectors, nearest_entries, restore_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """The same codes by trying every entry in Python integers."""
    rows = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p: int, part: tuple[int, ...]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(p, v[p])[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(x) for x in zip(*members[e])) if e in members else old for e, old in enumerate(books[p])]
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (bytes(e for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


@pytest.mark.parametrize(("count", "parts", "entries"), [(400, 4, 16), (9, 2, 64), (300, 16, 64)])
def test_codes_equal_plain_loops(spark, count, parts, entries):
    rng = np.random.default_rng(count)
    values = np.round(rng.normal(size=(count, 32)) * 0.2, 2).astype(np.float32)  # coarse values make ties
    values[count // 2 :: 3] = values[0]
    vectors = {i * 3: [float(x) for x in v] for i, v in enumerate(values)}
    codes, books = compress_vectors(spark.createDataFrame([(i, v, i % 5, "old") for i, v in vectors.items()], SCHEMA), parts, entries)
    expected, digest = plain_codes(vectors, parts, entries, 2)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected
    assert books.digest() == digest


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(4)
    entries = rng.integers(-1000, 1000, (64, 2))
    parts = entries[rng.integers(0, 64, 5000)] + rng.integers(-20, 20, (5000, 2))
    pivots = choose_pivots(entries[None])[0]
    away = np.sqrt(((parts[:, None] - pivots) ** 2).sum(2))
    code, best, evaluated = nearest_entries(parts, away, entries, pivots)
    all_pairs = ((parts[:, None] - entries) ** 2).sum(2)
    assert (code == all_pairs.argmin(1)).all() and (best == all_pairs.min(1)).all()
    assert evaluated < all_pairs.size / 10


def test_restored_vectors_are_off_by_the_error(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)], 0, "") for i in range(200)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=4)
    errors = {r.vec_id: r.error for r in codes.collect()}
    for row in restore_vectors(codes, books).collect():
        integers = np.floor(np.array(rows[row.vec_id][1], np.float32).astype(float) * 256)
        assert round(((np.array(row.embedding) * 256 - integers) ** 2).sum()) == errors[row.vec_id]


def test_unusable_and_repeated_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [1.0, nan]), (3, [inf, 0.0]), (4, [None, 0.0]), (5, [0.0, 0.0]), (6, [0.5, -0.5]), (6, [0.5, -0.5]), (None, [0.5, 0.25])]
    frame = spark.createDataFrame([(i, v, None, "") for i, v in rows], SCHEMA)
    codes, _ = compress_vectors(frame, parts=2)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (5, 0), (6, 0), (6, 0)]
    assert compress_vectors(frame.where("vec_id = 1"), parts=2)[0].collect() == []
    with pytest.raises(ValueError):
        compress_vectors(frame.where("vec_id = 5"), parts=3)
