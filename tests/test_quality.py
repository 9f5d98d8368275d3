from collections import Counter

import pytest

from liquida.operators.quality import check_max_length, check_not_null, check_primary_key, insert_or_reject

SCHEMA = "k bigint, p string, t int, v bigint"


def test_insert_or_reject_laws_with_copies_and_nulls(spark):
    rows = [(1, "a", 5, 10), (1, "a", 5, 10), (1, "a", 3, None), (2, None, 1, 7), (2, None, 1, 7),
            (None, "b", 2, 1), (None, "b", 4, 1), (3, "c", 9, 9)]
    df = spark.createDataFrame(rows, SCHEMA)
    accepted, rejected = insert_or_reject(df, ["k", "p"], ["t", "v"])
    acc, rej = accepted.collect(), rejected.collect()
    assert len(acc) == df.select("k", "p").distinct().count()
    assert Counter(map(tuple, acc)) + Counter(map(tuple, rej)) == Counter(rows)
    assert {tuple(r) for r in acc} == {(1, "a", 3, None), (2, None, 1, 7), (None, "b", 2, 1), (3, "c", 9, 9)}


def test_keys_already_stored_are_all_rejected(spark):
    df = spark.createDataFrame([(1, "a", 1, 1), (4, "d", 1, 1)], SCHEMA)
    target = spark.createDataFrame([(1, "a", 0, 0)], SCHEMA)
    accepted, rejected = insert_or_reject(df, ["k", "p"], ["t"], target)
    assert [r.k for r in accepted.collect()] == [4] and [r.k for r in rejected.collect()] == [1]


def test_not_null_and_length_checks(spark):
    # made-up member rows; the second name has a two-byte letter
    df = spark.createDataFrame([("1-9", None, "ab"), ("2-7", "ñandú", None)], "id string, a string, b string")
    nulls = sorted((r.id, r.columna) for r in check_not_null(df, ["a", "b"], ["id"]).collect())
    assert nulls == [("1-9", "a"), ("2-7", "b")]
    long = [(r.id, r.columna, r.bytes, r.limite) for r in check_max_length(df, {"a": 5, "b": 5}, ["id"]).collect()]
    assert long == [("2-7", "a", 7, 5)]


def test_primary_key_check_prefers_null_key(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (2, "z")], "k bigint, p string")
    got = {(r.k, r.p): (r.filas, r.motivo) for r in check_primary_key(df, ["k", "p"]).collect()}
    assert got == {(1, "x"): (2, "DUPLICATE"), (None, "y"): (1, "NULL_KEY")}


@pytest.mark.parametrize("stored", [False, True])
def test_winners_are_not_broadcast(spark, stored):
    # there are about as many winners as rows, so they are never small where the rows are many
    rows = spark.createDataFrame([(k % 7, k) for k in range(20)], "k bigint, v bigint")
    accepted, rejected = insert_or_reject(rows, ["k"], ["v"], rows.where("k = 3") if stored else None)
    for part in accepted, rejected:
        plan = part._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert (accepted.count(), rejected.count()) == ((6, 14) if stored else (7, 13))
