"""Dimension joins give the plain join's result on both the broadcast and the salted path."""

from __future__ import annotations

import pytest

from liquida.operators import joins
from liquida.operators.joins import join_dimension
from liquida.plans import ingest, payroll, sales
from liquida.sources.tables import SCHEMAS, Tables
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, monkeypatch, how):
    # one hot key holding most fact rows, exact copies included, and a key without dimension row
    fact = spark.createDataFrame([(1, "x")] * 500 + [(1, f"y{i}") for i in range(300)] + [(2, "z"), (3, "w")],
                                 "k bigint, v string").repartition(4)
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k bigint, name string")
    expected = sorted(map(tuple, fact.join(dim, ["k"], how).collect()), key=str)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    salted = join_dimension(fact, dim, ["k"], how, salts=8)
    assert sorted(map(tuple, salted.select(*fact.join(dim, ["k"], how).columns).collect()), key=str) == expected


@pytest.mark.parametrize("query,sql", [(sales.seller_settlement, sales.SELLER_SETTLEMENT_SQL),
                                       (ingest.readings_ingest, ingest.READINGS_INGEST_SQL),
                                       (ingest.receipts_ingest, ingest.RECEIPTS_INGEST_SQL),
                                       (payroll.payroll, payroll.PAYROLL_SQL),
                                       (sales.seller_store_address, sales.SELLER_STORE_ADDRESS_SQL)])
def test_queries_on_the_salted_path(spark, sf001, monkeypatch, query, sql):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_same_rows(query(spark, sf001).collect(), duckdb_rows(sf001, sql))


def test_large_dimension_is_not_broadcast(spark, monkeypatch):
    # Spark itself would broadcast this small table: its files say that it is small
    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 49)
    joined = join_dimension(fact, dim, ["k"], "left_semi")
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert joined.count() == 50


def test_readings_load_broadcasts_no_large_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    kept, _ = ingest.ingest_readings(Tables(spark, sf001))
    assert "Broadcast" not in kept._jdf.queryExecution().sparkPlan().toString()


def test_readings_meet_only_the_keys_not_found(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    row = lambda berth, member, water=1, period="01-2024": (berth, member, period, water, 1, None)
    readings = [row(1, "m1"), row(1, "m9"), row(9, "m1"), row(None, "m1"), row(2, None), row(9, "m9"), row(9, "m9", None), row(2, "m2", 1, "13-2024")]

    class Loaded:
        consumo = spark.createDataFrame(readings, SCHEMAS["consumo"])
        amarre = spark.range(1, 9).withColumnRenamed("id", "numero_amarre")
        socio = spark.range(1, 9).selectExpr("concat('m', id) AS rut_socio")

    checked = ingest.reading_checks(Loaded)
    assert "SortMergeJoin" not in checked._jdf.queryExecution().sparkPlan().toString()
    found = sorted(((r.numero_amarre, r.rut_socio, r.motivo) for r in checked.collect()), key=str)
    assert found == sorted([(1, "m1", None), (1, "m9", "UNKNOWN_MEMBER"), (9, "m1", "UNKNOWN_BERTH"), (None, "m1", "UNKNOWN_BERTH"), (2, None, "UNKNOWN_MEMBER"),
                            (9, "m9", "UNKNOWN_BERTH"), (9, "m9", "NULL_VALUE"), (2, "m2", "BAD_PERIOD")], key=str)
