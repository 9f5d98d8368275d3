"""Hard negatives against a comparison of every anchor with every vector. The vectors are made up."""

import math

import numpy as np
import pytest

from liquida.llm import hard_negatives
from liquida.llm.hard_negatives import MultiIndex, fit_codebook, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, part int"


def brute_force(rows, asked, k=5):
    good = {i: (np.array([math.floor(256 * float(np.float32(x))) for x in v]), l) for i, v, l in rows
            if l is not None and v and None not in v and np.isfinite(v).all()}
    out = set()
    for a in asked:
        if a not in good:
            continue
        own, label = good[a]
        scored = sorted((-int(own @ v), i, l) for i, (v, l) in good.items() if i != a and len(v) == len(own))
        for p, positive in [(-s, i) for s, i, l in scored if l == label][:k]:
            fits = [(-s, i) for s, i, l in scored if l != label and 80 * p <= -100 * s <= 100 * p][:k]
            out |= {(a, positive, rank + 1, i, p, s) for rank, (s, i) in enumerate(fits)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("spread,parts", [(1.0, 20_000), (0.2, 300)])
def test_equals_brute_force(spark, monkeypatch, spread, parts):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", parts)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 15)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    values = centres[draw.integers(0, 12, 1500)] + spread * draw.normal(size=(1500, 16))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    rows = [(i, v.astype(np.float32).tolist(), int(i * 7 % 4)) for i, v in enumerate(values)]
    df = table(spark, rows)
    got = [tuple(r) for r in mine_hard_negatives(df, df.where("vec_id % 25 = 0")).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, range(0, 1500, 25)) and got


def test_copies_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [0.5, 0.25, 0.0], i % 3) for i in range(60)] + [(100 + i, [0.5, -0.25, 0.1 * i], i % 2) for i in range(20)]
    rows += [(200, None, 1), (201, [nan, 1.0, 1.0], 1), (202, [inf, 1.0, 1.0], 1), (203, [None, 1.0, 1.0], 1), (204, [1.0, 1.0, 1.0], None), (205, [], 1),
             (206, [0.0, 0.0, 0.0], 1), (207, [9.0], 1), (208, [9.0], 2), (209, [9.0], 1), (210, [-1.0, -1.0, -1.0], 5)]
    df = table(spark, rows)
    got = [tuple(r) for r in mine_hard_negatives(df.union(df.limit(5)), df).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, [r[0] for r in rows])
    assert mine_hard_negatives(df.limit(0), df.limit(0)).count() == 0


def test_cells_come_by_falling_bounds_that_hold():
    draw = np.random.default_rng(2)
    vectors, anchors = draw.normal(size=(800, 10)), draw.normal(size=(3, 10))
    index = MultiIndex(vectors, [fit_codebook(vectors[:, :5], 6), fit_codebook(vectors[:, 5:], 6)])
    visits = list(index.walk(anchors))
    assert sorted(np.concatenate([m for _, m in visits])) == list(range(800))
    bounds = [b for b, _ in visits]
    assert bounds == sorted(bounds, reverse=True)
    assert all((anchors @ vectors[m].T).max() <= b + 1e-9 for b, m in visits)
