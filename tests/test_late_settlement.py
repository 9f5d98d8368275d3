"""The late run completes stored settlements once."""

from liquida.operators import joins
from liquida.plans import late_settlement, sales
from liquida.session import cut_lineage
from liquida.sources.commits import CommittedTables
from liquida.sources.tables import Tables
from tests.oracle import assert_same_rows


def test_a_second_late_run_finds_nothing(spark, odd, scratch):
    t, tables = Tables(spark, odd), CommittedTables(spark, scratch)
    late_settlement.settle_on_time(t, tables)
    first = tables.read("seller_settlement", late_settlement.SETTLED).count()
    late = late_settlement.settle_late(t, tables).count()
    totals = sales.stored_seller_totals(tables).collect()
    assert late and late_settlement.settle_late(t, tables).isEmpty()
    stored = tables.read("seller_settlement", late_settlement.SETTLED)
    assert stored.count() == stored.select("id_orden").distinct().count() == first + late
    assert_same_rows(sales.stored_seller_totals(tables).collect(), totals)

    every = t.vendedor.unionByName(t.vendedor_alta.join(t.vendedor.select("numvendedor"), "numvendedor", "left_anti"))
    whole = cut_lineage(sales.settle(t, None, sales.seller_terms(t, every).where("_n_status >= 1")))
    columns = ["id_orden", "runvendedor", "tienda", "total"]
    assert_same_rows(stored.select(columns).collect(), whole.select(columns).collect())
    unknown = spark.read.parquet(*[f"{scratch}/{folder}" for name, _, folder in tables.listed()[1] if name == "ordenes_sin_vendedor"])
    assert unknown.count() == t.orden.join(every, "numvendedor", "left_anti").select("id_orden").distinct().count()


def test_stored_orders_are_neither_broadcast_nor_repeated(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    joined = []
    monkeypatch.setattr(late_settlement, "join_dimension", lambda *a, **k: joined.append(joins.join_dimension(*a, **k)) or joined[-1])
    t, tables = Tables(spark, odd), CommittedTables(spark, scratch)
    late_settlement.settle_on_time(t, tables)
    assert not late_settlement.settle_late(t, tables).isEmpty()
    plan = joined[0]._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "explode([0,1" not in plan
