"""Mined negatives against all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from goldleaf.llm import hard_negatives as module
from goldleaf.llm.hard_negatives import hard_negatives


def brute_force(rows):
    good = [(i, c, [math.floor(256 * x) for x in v]) for i, c, v in rows if None not in (i, c) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, own in good:
        if anchor % 10:
            continue
        scores = {}
        for i, c, v in good:
            if i != anchor and len(v) == len(own):
                scores[i] = max(scores.get(i, (-math.inf,)), (sum(x * y for x, y in zip(own, v)), c))
        ranked = sorted((-s, i, c) for i, (s, c) in scores.items())
        for score, positive, _ in [x for x in ranked if x[2] == label][:5]:
            near = [x for x in ranked if x[2] != label and -50 * score <= -100 * x[0] <= -95 * score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near[:3], 1)}
    return out


@pytest.mark.parametrize("block, tile", [(16_384, 4_096), (30, 37)])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, block, tile):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "ANCHORS", tile)
    monkeypatch.setattr(module, "VECTORS", tile)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(3)]
    rows = [(i, i % 4, [x + rng.gauss(0, 0.5) for x in centres[i % 3]]) for i in range(500)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(40)]  # ties
    rows += [(7, 7 % 4, rows[7][2]), (20, 20 % 4, rows[20][2])]  # repeated rows
    rows += [(2000, 1, None), (2010, 1, []), (2020, 1, [None] * 20), (2030, 1, [math.nan] + [0.0] * 19), (2040, 1, [math.inf] * 20)]
    rows += [(2050, None, rows[0][2]), (None, 1, rows[0][2]), (3000, 1, [1.0, 2.0]), (3001, 1, [3.0, 1.0]), (3002, 2, [2.0, 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, embedding array<double>, rank string").repartition(4)
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_force(rows)


def test_large_components_stay_exact(spark):
    rows = [(0, 1, [2.0**20, 1.0]), (1, 1, [2.0**20, 1.0]), (2, 2, [2.0**19 + 2**-8, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    assert {tuple(r) for r in hard_negatives(frame, F.col("vec_id") == 0).collect()} == {(0, 1, 1, 2, 2**56 + 2**16, 2**55 + 2**28 + 2**16)}


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives(frame, F.col("vec_id") % 10 == 0).isEmpty()
