"""Hard negatives against plain loops over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.llm import hard_negatives
from spindle.llm.hard_negatives import ScoreBounds, mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows: list[tuple[int, list[float], int]], anchors: set[int]) -> set[tuple]:
    vectors = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for anchor in anchors:
        own, label = vectors[anchor]
        scores = {i: sum(a * b for a, b in zip(own, v)) for i, (v, _) in vectors.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if i != anchor and vectors[i][1] == label][:5]:
            score = scores[positive]
            inside = [i for i in order if vectors[i][1] != label and 50 * score <= 100 * scores[i] <= 95 * score]
            found |= {(anchor, positive, rank, i, score, scores[i]) for rank, i in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("blocks", [(2048, 8192), (7, 50)])
def test_negatives_equal_plain_loops(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[1])
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 8)) * 0.3
    values = np.round(centres[rng.integers(0, 4, 400)] + rng.normal(size=(400, 8)) * 0.1, 1).astype(np.float32)
    values[::5] = values[0]  # a common vector, and a common label
    rows = [(i, [float(x) for x in v], 0 if i % 3 else i % 4) for i, v in enumerate(values)]
    found = mine_hard_negatives(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), F.col("id") % 9 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows, {i for i, *_ in rows if i % 9 == 0})


def test_a_spanning_tree_has_the_least_length():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (40, 3))
    order, parents, lengths = spanning_tree(vectors)
    assert sorted(order) == list(range(40)) and parents[order[0]] == -1
    place = np.argsort(order)
    assert all(place[parents[i]] < place[i] for i in order[1:])
    # The same length by joining the nearest two parts again and again.
    pairs = sorted((math.dist(vectors[a], vectors[b]), a, b) for a in range(40) for b in range(a))
    part, total = list(range(40)), 0.0
    for away, a, b in pairs:
        if part[a] != part[b]:
            total += away
            part = [part[a] if p == part[b] else p for p in part]
    assert lengths.sum() == pytest.approx(total)


def test_bounds_hold_and_spare_scores():
    rng = np.random.default_rng(3)
    rows = rng.integers(-20, 20, (500, 16))
    anchors = rng.integers(-20, 20, 16) * 4 + rng.integers(-2, 2, (30, 16))
    bounds = ScoreBounds(rows)
    for anchor, low, high in bounds.walk(anchors):
        exact = rows @ anchors[anchor]
        assert (low <= exact).all() and (exact <= high).all()
        bounds.rescore(anchors[anchor], low, high, high >= np.sort(low)[-10])
    assert bounds.evaluated < 0.5 * len(rows) * len(anchors)


def test_odd_rows_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2), (3, [0.9, nan], 2), (4, None, 2), (5, [0.9, 0.0], None), (None, [0.9, 0.0], 2)]
    frame = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(frame, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert mine_hard_negatives(frame, F.col("id") == 2).collect() == []  # no other row of its label
    assert mine_hard_negatives(frame.where("false"), F.col("id") == 0).collect() == []
