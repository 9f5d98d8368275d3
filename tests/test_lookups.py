from decimal import Decimal

import pytest

from liquida.operators import lookups
from liquida.operators.lookups import band_lookup, key_lookup, match_code
from pyspark.sql import functions as F

BANDS = "minimo decimal(18,2), maximo decimal(18,2), etiqueta string"


def test_key_lookup_counts_matches_and_keeps_single_null_value(spark):
    dim = spark.createDataFrame([(1, None), (2, "x"), (2, "y")], "k bigint, v string")
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k bigint")
    out = key_lookup(df, dim, "k", "k", {"val": F.first("v")}, "n").select("k", "n", match_code("n").alias("c"), "val")
    rows = {r.k: r for r in out.collect()}
    assert (rows[1].n, rows[1].c, rows[1].val) == (1, None, None)
    assert (rows[2].n, rows[2].c) == (2, "TOO_MANY_ROWS")
    assert (rows[3].n, rows[3].c) == (0, "NO_DATA_FOUND")
    assert (rows[None].n, rows[None].c) == (0, "NO_DATA_FOUND")
    assert out.count() == df.count()


def _boat_case(spark):
    # made-up size classes: two of them share 20, and nothing covers 31 to 49
    bands = spark.createDataFrame([(Decimal(11), Decimal(20), "small"), (Decimal(20), Decimal(30), "large"),
                                   (Decimal(50), Decimal(70), "huge")], BANDS)
    df = spark.createDataFrame([(1, 12), (2, 20), (3, 40), (4, None)], "id int, x bigint")
    out = band_lookup(df, "x", bands, ["etiqueta"], "n")
    return {r.id: (r.n, r.etiqueta, r.c) for r in out.select("id", "n", "etiqueta", match_code("n").alias("c")).collect()}


def test_band_lookup_overlap_gap_and_null(spark):
    assert _boat_case(spark) == {1: (1, "small", None), 2: (2, None, "TOO_MANY_ROWS"),
                                 3: (0, None, "NO_DATA_FOUND"), 4: (0, None, "NO_DATA_FOUND")}


def test_large_band_tables_take_the_bucketed_join_with_equal_results(spark, monkeypatch):
    expected = _boat_case(spark)
    monkeypatch.setattr(lookups, "INLINE_BANDS", 0)
    assert _boat_case(spark) == expected


def test_wide_bands_in_a_large_table(spark, monkeypatch):
    bands = spark.createDataFrame([(Decimal(0), Decimal(1), "a"), (Decimal(2), Decimal(3), "b"), (Decimal(4), Decimal(10) ** 12, "c")], BANDS)
    df = spark.createDataFrame([(Decimal(x),) for x in (1, 3, 4, 5000, 10 ** 12, -1)], "x decimal(18,2)")
    monkeypatch.setattr(lookups, "INLINE_BANDS", 0)
    got = {int(r.x): (r.n, r.etiqueta) for r in band_lookup(df, "x", bands, ["etiqueta"], "n").collect()}
    assert got == {1: (1, "a"), 3: (1, "b"), 4: (1, "c"), 5000: (1, "c"), 10 ** 12: (1, "c"), -1: (0, None)}


@pytest.mark.parametrize("weight,matches", [(Decimal("2.25"), 0), (Decimal("9.01"), 0), (Decimal("2.2"), 1), (Decimal("2.3"), 1)])
def test_a_fraction_between_bands_matches_nothing(spark, weight, matches):
    bands = spark.createDataFrame([(Decimal("0.5"), Decimal("2.2"), "letter"), (Decimal("2.3"), Decimal(9), "parcel")], BANDS)
    df = spark.createDataFrame([(weight,)], "x decimal(18,2)")
    assert band_lookup(df, "x", bands, ["etiqueta"], "n").first().n == matches
