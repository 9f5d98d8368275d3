from decimal import Decimal

from pyspark.sql import functions as F

from liquida.operators.changes import accumulate_totals, change_images, clamp_below, update_where

ROWS = "k string, amount decimal(18,2)"


def test_totals_do_not_depend_on_batches(spark):
    rows = [("a", Decimal(1)), ("a", Decimal(2)), ("b", Decimal(5)), ("c", None), ("c", Decimal(1)), ("a", Decimal(4))]
    at_once = accumulate_totals(spark.createDataFrame(rows, ROWS), "k", "amount", "total")
    totals = None
    for i in range(0, len(rows), 2):
        totals = accumulate_totals(spark.createDataFrame(rows[i:i + 2], ROWS), "k", "amount", "total", totals)
    assert sorted(map(tuple, at_once.collect())) == sorted(map(tuple, totals.collect()))
    assert dict(map(tuple, at_once.collect())) == {"a": Decimal(7), "b": Decimal(5), "c": None}


def test_update_only_totals_stay_empty(spark):
    rows = spark.createDataFrame([("a", Decimal(1))], ROWS)
    empty = spark.createDataFrame([], "k string, total decimal(18,2)")
    assert accumulate_totals(rows, "k", "amount", "total", empty, insert_missing=False).count() == 0


def test_floor_keeps_null(spark):
    df = spark.createDataFrame([(Decimal(999),), (Decimal(1000),), (None,)], "x decimal(18,2)")
    assert [r[0] for r in df.select(clamp_below("x", Decimal(1000))).collect()] == [Decimal(1000), Decimal(1000), None]


def test_snapshot_diff_compares_nulls_as_values(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", Decimal(1)), (3, "c", Decimal(1))],
                                   "id bigint, name string, lim decimal(18,2)")
    after = spark.createDataFrame([(1, "a", None), (2, "b", Decimal(2)), (4, "d", None)],
                                  "id bigint, name string, lim decimal(18,2)")
    got = {r.id: r.op for r in change_images(before, after, ["id"], ["name", "lim"]).collect()}
    assert got == {2: "U", 3: "D", 4: "I"}


def test_update_where_ignores_null_condition(spark):
    df = spark.createDataFrame([(1, 5), (None, 6)], "k bigint, v int")
    out = update_where(df, F.col("k") == 1, {"v": F.lit(0)}).collect()
    assert sorted(map(tuple, out), key=str) == sorted([(1, 0), (None, 6)], key=str)
