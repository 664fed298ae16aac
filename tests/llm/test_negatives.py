"""Hard negatives against a plain ranking of all rows, with ties, negative scores, nulls, short and very large vectors."""

import random

import numpy as np
import pytest

from zonewise.llm import negatives
from zonewise.session import Workspace

SCHEMA = "vec_id long, label int, embedding array<double>"


@pytest.mark.parametrize("size", [1, 100, 20_000, 10**7, 10**30])
def test_packed_scores_are_exact(size):
    draw = random.Random(size)
    anchors, rows = ([[float(draw.randint(-size, size)) for _ in range(9)] for _ in range(n)] for n in (4, 11))
    want = [[sum(int(a) * int(r) for a, r in zip(anchor, row)) for row in rows] for anchor in anchors]
    assert negatives.packed_scores(np.array(anchors), np.array(rows)).tolist() == want
    assert negatives.packed_scores(np.zeros((1, 3)), np.zeros((2, 3))).tolist() == [[0, 0]]


def made_up_vectors() -> list[tuple]:
    draw = random.Random(3)
    vectors = [[draw.gauss(0.2, 0.4) for _ in range(6)] for _ in range(60)]
    rows = [(i, draw.choice((0, 0, 0, 1, 2)), vectors[i % 60 if i % 3 else i % 7]) for i in range(300)]  # many ties
    rows[5] = (5, 1, vectors[5][:3])
    return rows + [(400, None, vectors[0]), (500, 1, None), (600, 1, [0.1, None]), (700, 1, [float("nan")]),
                   (800, 1, [float("inf")]), (900, 9, []), (None, 1, vectors[1]), rows[200]]


@pytest.mark.parametrize("low, high", [(30, 90), (0, 100)])
def test_negatives_equal_a_plain_ranking(spark, monkeypatch, low, high):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 12)
    monkeypatch.setattr(negatives, "BROADCAST", 24)
    monkeypatch.setattr(negatives, "ROW_BLOCK", 300)
    rows = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in made_up_vectors()
            if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector)}
    want = set()
    for anchor in (i for i in rows if i % 20 == 0):
        scores = {i: sum(a * b for a, b in zip(rows[anchor][1], rows[i][1])) for i in rows}
        order = sorted(rows, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if rows[i][0] == rows[anchor][0] and i != anchor][:5]:
            others = [i for i in order if rows[i][0] != rows[anchor][0]
                      and low * scores[positive] <= 100 * scores[i] <= high * scores[positive]]
            want |= {(anchor, positive, k, i, scores[positive], scores[i]) for k, i in enumerate(others[:10], 1)}
    vectors = spark.createDataFrame(made_up_vectors(), SCHEMA).selectExpr("vec_id id", "label", "embedding").select(
        "id", "label", negatives.quantized("embedding").alias("vector"))
    found = [tuple(r) for r in negatives.mine_hard_negatives(vectors, Workspace(spark), anchor_every=20, low=low, high=high).collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 100


def test_no_vectors_and_huge_ones(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert negatives.mine_hard_negatives(empty, Workspace(spark)).count() == 0
    huge = spark.createDataFrame([(0, 1, [3e30]), (1, 1, [2e30]), (2, 2, [1e-25]), (3, 2, [1.0])], SCHEMA)
    huge = huge.select(huge.vec_id.alias("id"), "label", negatives.quantized("embedding").alias("vector"))
    found = negatives.mine_hard_negatives(huge, Workspace(spark), low=0, high=100).orderBy("rank").collect()
    # The score with row 3 is beyond the largest one too, and counts as equal.
    assert [(r.positive_id, r.negative_id, r.negative_score) for r in found] == [(1, 3, 1 << 62), (1, 2, 0)]
