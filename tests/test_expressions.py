import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from liquida.functions.expressions import (apply_rate, concat_text, number_to_text, parse_period,
                                           round_units, tenure_years)


def test_money_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("50.00"), Decimal("0.290000"), Decimal("-2.50"))],
                               "a decimal(18,2), r decimal(9,6), n decimal(18,2)")
    row = df.select(apply_rate("a", "r").alias("x"), round_units("n").alias("y")).first()
    assert row.x == Decimal("15") and row.y == Decimal("-3")


def test_concat_keeps_separators_of_null_parts(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(concat_text("x", "y", "z")).first()[0] == "a  c"


def test_number_to_text_drops_trailing_zeros(spark):
    df = spark.createDataFrame([(Decimal("1300515.00"),), (Decimal("700000.50"),), (Decimal("12.30"),)],
                               "t decimal(18,2)")
    assert [r[0] for r in df.select(number_to_text("t")).collect()] == ["1300515", "700000.5", "12.3"]


def test_tenure_truncates_toward_zero(spark):
    df = spark.createDataFrame([(dt.date(2000, 10, 12),), (None,), (dt.date(2024, 12, 1),)], "d date")
    got = [r[0] for r in df.select(tenure_years(dt.date(2024, 7, 1), "d")).collect()]
    assert got == [23, None, 0]


def test_periods_parse_in_each_format():
    assert parse_period("062024", "MMYYYY").start == dt.date(2024, 6, 1)
    assert parse_period("02-2024", "MM-YYYY").end == dt.date(2024, 3, 1)
    assert parse_period("12/2023", "MM/YYYY").end == dt.date(2024, 1, 1)
    with pytest.raises(ValueError):
        parse_period("13-2024", "MM-YYYY")


def test_period_filter_is_a_date_range(spark):
    p = parse_period("08/2023", "MM/YYYY")
    df = spark.createDataFrame([(dt.date(2023, 7, 31),), (dt.date(2023, 8, 1),), (dt.date(2023, 8, 31),),
                                (dt.date(2023, 9, 1),)], "d date")
    assert df.where(p.contains(F.col("d"))).count() == 2
