"""Hard negatives against all scores, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_marts.llm import hard_negatives
from commerce_marts.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def _brute_force(rows):
    valid = {i: (label, vector) for i, label, vector in rows}
    found = []
    for a, (label, vector) in valid.items():
        if a % 5:
            continue
        score = {i: int(sum(x * y for x, y in zip(vector, v))) for i, (_, v) in valid.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if valid[i][0] == label][:5]:
            fits = [i for i in ranked if valid[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, r, n, score[p], score[n]) for r, n in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread, block", [(3, 8192), (40, 7)])
def test_results_equal_all_scores(spark, monkeypatch, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(spread)
    centers = rng.normal(size=(4, 6)) * spread
    rows = [(i, i % 3, [float(math.floor(x)) for x in centers[i % 4] + rng.normal(size=6) * spread / 4]) for i in range(400)]
    rows += [(500, 1, [0.0] * 6), (505, 1, [0.0] * 6), (510, 0, [1.0, 2.0]), (511, 2, rows[0][2]), (512, 2, rows[0][2])]
    # Rows that take no part, and one that repeats.
    odd = [(600, None, rows[0][2]), (605, 1, None), (None, 1, rows[1][2]), (610, 1, [1.0, None]), (615, 1, [math.inf]), (620, 1, [math.nan]),
           (625, 1, []), rows[7]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows)


def test_coordinate_ranges_prune_and_lose_nothing():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 4))
    vectors = np.floor(1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    bucket = hard_negatives.Bucket(np.arange(3000), np.zeros(3000, int), vectors, np.argsort(unit.T, axis=1))
    pruned = 0
    for anchor in vectors[:200]:
        scores = vectors @ anchor
        least = float(np.sort(scores)[-20])
        rows, found = bucket.reaching(anchor, least)
        assert sorted(rows) == sorted(np.flatnonzero(scores >= least)) and (scores[rows] == found).all()
        candidates = bucket._candidates(anchor / np.linalg.norm(anchor), least / (np.linalg.norm(anchor) * bucket.longest))
        pruned += candidates is not None and len(candidates) < 1500
    assert pruned > 100


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
