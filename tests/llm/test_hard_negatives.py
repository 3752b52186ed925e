"""Hard negatives against all pairs, on made-up vectors with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives as H

KINDS = "vec_id long, embedding array<double>, label string, id int, v string, part int, asks int"


def expected(rows, anchors):
    """All scores of each anchor, as Python integers."""
    usable = {}
    for key, vector, label, *_ in rows:
        if key is not None and vector is not None and label is not None and None not in vector and np.isfinite(vector).all():
            if sum(256 * x * 256 * x for x in vector) < H.LONGEST:
                least = min(usable.get(key, (label, vector)), (label, vector))
                usable[key] = least
    whole = {k: [int(256 * x // 1) for x in v] for k, (_, v) in usable.items()}
    want = set()
    for a in (k for k in usable if k in anchors):
        score = {k: sum(x * y for x, y in zip(whole[a], v)) for k, v in whole.items() if k != a}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if usable[k][0] == usable[a][0]][:5]:
            near = [k for k in order if usable[k][0] != usable[a][0] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            want |= {(a, p, r, k, score[p], score[k]) for r, k in enumerate(near[:5], 1)}
    return want


@pytest.mark.parametrize("part_rows, block_anchors, size", [(H.PART_ROWS, H.BLOCK_ANCHORS, 1.0), (37, 5, 1.0), (37, 5, 90_000.0)])
def test_matches_all_pairs(spark, monkeypatch, part_rows, block_anchors, size):
    monkeypatch.setattr(H, "PART_ROWS", part_rows)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", block_anchors)
    pick = random.Random(8)
    centres = [[pick.gauss(0, size) for _ in range(7)] for _ in range(3)]
    rows = [(k, [x + pick.gauss(0, size / 4) for x in pick.choice(centres)], pick.choice("aaaabc")) for k in range(260)]
    rows += [(300 + k, rows[5][1], "b") for k in range(8)]  # ties
    rows += [rows[3], (3, rows[9][1], "c"), (10, None, "a"), (20, [1.0, None], "a"), (30, [float("nan")] * 7, "a"), (40, [float("inf")], "a")]
    rows += [(50, [1e300] * 7, "b"), (60, [], "a"), (61, [0.5, 0.5], "b"), (70, rows[7][1], None), (None, rows[7][1], "a"), (-10, rows[8][1], "a")]
    pick.shuffle(rows)
    table = spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], KINDS)
    got = {tuple(r) for r in H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    want = expected(rows, set(range(-10, 400, 10)))
    assert got == want and len(want) > 100


@pytest.mark.parametrize("most", [1, 100, 2**15, 2**26])
def test_packed_products_are_exact(most):
    random = np.random.default_rng(3)
    a, r = random.integers(-most, most + 1, (9, 11)), random.integers(-most, most + 1, (50, 11))
    assert (H.packed_products(a, r) == a @ r.T).all()


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], KINDS), F.col("vec_id") % 10 == 0).count() == 0
