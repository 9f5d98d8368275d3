"""Neighbours against a comparison of every query with every vector."""

import numpy as np

from liquida.llm.neighbours import nearest, rotated

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, asked, k):
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in asked:
        if q in good:
            near = sorted((-(v @ good[q]) / np.linalg.norm(v) / np.linalg.norm(good[q]), i)
                          for i, v in good.items() if i != q and len(v) == len(good[q]))
            out[q] = [i for _, i in near[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_recall_in_split_buckets(spark):
    values = np.random.default_rng(5).normal(size=(3000, 24)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = found(nearest(df, df.where("vec_id % 50 = 0"), bucket_rows=40))
    want = brute_force(rows, range(0, 3000, 50), 5)
    assert set(got) == set(want)
    assert sum(len({*got[q]} & {*want[q]}) for q in want) >= 0.9 * 5 * len(want)


def test_odd_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [nan, 1.0, 0.0]), (5, [inf, 0.0, 0.0]), (6, [None, 1.0, 0.0]),
            (7, [2.0, 0.0, 0.0]), (8, [1.0, 1.0, 0.0]), (9, [-1.0, 0.0, 0.0]), (10, [5.0]), *((i, [0.0, 1.0, 0.0]) for i in range(20, 60))]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = found(nearest(df, df, k=5))
    assert got[59] == [20, 21, 22, 23, 24] and got[20] == [21, 22, 23, 24, 25]
    assert got[0] == [7, 8, 20, 21, 22] and 10 not in got and not {1, 2, 3, 4, 5, 6} & set(got)
    few = df.where("vec_id in (0, 7, 9)")
    assert found(nearest(few, few)) == {0: [7, 9], 7: [0, 9], 9: [0, 7]}
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_rotation_keeps_lengths():
    x = np.random.default_rng(1).normal(size=(5, 11))
    assert np.allclose(np.linalg.norm(rotated(x, 3), axis=1), np.linalg.norm(x, axis=1))
