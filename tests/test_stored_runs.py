"""Stored outputs: reruns replace or skip, never duplicate; other periods stay untouched."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liquida.plans import credit, errors, ingest, payroll, sales, views
from liquida.operators.changes import guarded_sum
from liquida.session import run_dir
from liquida.sources.commits import CommittedTables
from liquida.sources.tables import Tables
from tests.oracle import assert_same_rows


def snapshot(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)


def test_seller_run_is_idempotent_and_totals_upsert(spark, sf001):
    t = Tables(spark, sf001)
    out = run_dir(spark, "sales_test")
    sales.run_seller_settlement(t, out, "062024")
    first = snapshot(spark, f"{out}/detalle"), snapshot(spark, f"{out}/errores")
    sales.run_seller_settlement(t, out, "062024")
    sales.run_seller_settlement(t, out, "052024")
    detail = spark.read.parquet(f"{out}/detalle")
    assert sorted(map(tuple, detail.where("mes = 6").collect()), key=str) == first[0]
    assert detail.where("mes = 5").count() == sales.seller_settlement(spark, sf001, "052024").count()
    lines = spark.read.text(f"{out}/lineas/periodo=062024").count()
    assert lines == len(first[0])

    totals = CommittedTables(spark, f"{out}/vendedores")
    by_month = sales.seller_totals_by_month(spark, sf001).where("anno = 2024 AND mes IN (5, 6)").groupBy("runvendedor").agg(
        guarded_sum("total_asignaciones").alias("t"))
    assert_same_rows(sales.stored_seller_totals(totals).collect(), by_month.collect())


def test_seller_totals_take_back_what_a_replayed_batch_added(spark, sf001, scratch):
    tables, settled = CommittedTables(spark, scratch), sales.settle(Tables(spark, sf001), "062024")
    half = lambda rest: settled.where(F.col("id_orden") % 2 == rest)
    for rows, batch in ((half(0), "a"), (settled, "b"), (half(0), "a"), (half(1), "b")):
        change = tables.change()
        sales.change_seller_totals(change, rows, batch)
        change.commit()
    assert_same_rows(sales.stored_seller_totals(tables).collect(), sales.seller_totals(spark, sf001).collect())
    change = tables.change()
    sales.change_seller_totals(change, settled.limit(0), "b")
    change.commit()
    sellers = {r.runvendedor for r in half(0).collect()}
    assert {r.runvendedor for r in sales.stored_seller_totals(tables).collect()} == sellers


def test_payroll_rerun_replaces_only_its_month(spark, sf001):
    t = Tables(spark, sf001)
    out = run_dir(spark, "payroll_test")
    payroll.run_payroll(t, out, "052024")
    may = snapshot(spark, f"{out}/haberes")
    payroll.run_payroll(t, out, "062024")
    payroll.run_payroll(t, out, "062024")
    stored = spark.read.parquet(f"{out}/haberes")
    assert sorted(map(tuple, stored.where("mes = 5").collect()), key=str) == may
    assert stored.where("mes = 6").count() == payroll.payroll(spark, sf001).count()
    lines = spark.read.text(f"{out}/lineas/periodo=062024").collect()
    assert len(lines) == stored.where("mes = 6").count()


def test_reading_and_receipt_loads_are_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    out = run_dir(spark, "load_test")
    ingest.store_readings(t, out)
    ingest.store_receipts(t, out)
    first = snapshot(spark, f"{out}/consumo"), snapshot(spark, f"{out}/boleta")
    ingest.store_readings(t, out)
    ingest.store_receipts(t, out)
    assert (snapshot(spark, f"{out}/consumo"), snapshot(spark, f"{out}/boleta")) == first
    kept = spark.read.parquet(f"{out}/consumo").count()
    quarantined = spark.read.parquet(f"{out}/consumo_rechazos").count()
    assert kept + quarantined == t.consumo.count()


def test_appends_skip_stored_keys(spark, sf001):
    t = Tables(spark, sf001)
    out = run_dir(spark, "append_test")
    changes = credit.unique_changes(t.cambio_credito)
    credit.archive_deleted(changes, f"{out}/archivo")
    credit.archive_deleted(changes, f"{out}/archivo")
    archived = spark.read.parquet(f"{out}/archivo")
    assert archived.count() == archived.select("seq").distinct().count() == changes.where("op = 'D'").count()
    views.store_view_rows(views.wide_member_boats(t), out)
    views.store_view_rows(views.wide_member_boats(t), out)
    assert spark.read.parquet(f"{out}/socio").count() == views.member_boat_view_split(spark, sf001).count()


def test_view_split_stores_both_tables(spark, test_data_dir, monkeypatch):
    for size in ("sf0.01", "odd"):
        data, out = f"{test_data_dir}/{size}", run_dir(spark, "view_test")
        monkeypatch.setattr(views, "run_dir", lambda *_, out=out: out)
        routed = views.member_boat_view_split(spark, data)
        parent, child = views.split_view_rows(views.wide_member_boats(Tables(spark, data)))
        assert sorted(map(tuple, routed.collect()), key=str) == sorted(map(tuple, parent.select(routed.columns).collect()), key=str)
        assert spark.read.parquet(f"{out}/embarcacion").count() == child.count()


def test_error_log_appends_continue_ids(spark, sf001):
    t = Tables(spark, sf001)
    path = run_dir(spark, "error_log_test")
    faults = errors.merged_faults(t)
    errors.append_error_log(faults, path)
    errors.append_error_log(faults, path)
    ids = sorted(r.id_error for r in spark.read.parquet(path).collect())
    assert ids == list(range(1, 2 * faults.count() + 1))


def test_one_row_refresh_tables(spark, sf001):
    changes = credit.unique_changes(Tables(spark, sf001).cambio_credito)
    out = run_dir(spark, "refresh_test")
    credit.refresh_credit_total(changes, f"{out}/total")
    credit.refresh_headcount(changes, f"{out}/clientes")
    credit.refresh_headcount(changes, f"{out}/clientes")
    assert spark.read.parquet(f"{out}/clientes").collect()[0].clientes == credit.current_state(changes).count()
    assert spark.read.parquet(f"{out}/total").count() == 1


def test_backfill_replaces_only_the_periods_it_computes(spark, sf001):
    from liquida.plans import marina
    t = Tables(spark, sf001)
    path = run_dir(spark, "backfill_test")
    everything = marina.member_summary_all_periods(t)
    marina.write_summaries_by_period(everything, path)
    before = spark.read.parquet(path)
    others = sorted(map(tuple, before.where("periodo_consulta <> '02-2024'").collect()), key=str)
    early = t.consumo.where("registrado < timestamp'2024-03-10 00:00:00'")
    marina.write_summaries_by_period(marina.member_summary(t, "02-2024", consumo=early), path)
    after = spark.read.parquet(path)
    assert sorted(map(tuple, after.where("periodo_consulta <> '02-2024'").collect()), key=str) == others
    assert after.where("periodo_consulta = '02-2024'").count() == t.socio.count()


def test_a_rerun_leaves_nothing_of_the_replaced_period(spark, scratch):
    from liquida.sources.sinks import replace_partitions, replace_period
    rows = spark.createDataFrame([(1, "05-2024"), (2, "06-2024")], "id long, periodo string")
    replace_partitions(rows, scratch, ["periodo"])
    replace_period(rows.limit(0), scratch, {"periodo": "05-2024"})
    assert [tuple(r) for r in spark.read.parquet(scratch).collect()] == [(2, "06-2024")]
    replace_partitions(rows.where("id = 1"), scratch, ["periodo"])
    assert [tuple(r) for r in spark.read.parquet(scratch).collect()] == [(1, "05-2024")]


def test_error_ids_go_on_over_batches(spark, sf001, scratch):
    from liquida.plans.ingest import store_reading_batch
    batch = Tables(spark, sf001).consumo.limit(50)
    for _ in range(2):
        store_reading_batch(batch, scratch)
    ids = sorted(r.id_error for r in spark.read.parquet(f"{scratch}/errores").collect())
    assert len(ids) >= 50 and ids == list(range(1, len(ids) + 1))


def test_a_strict_report_that_misses_a_grade_stores_nothing(spark, sf001, scratch):
    from pyspark.errors import PySparkException

    from liquida.plans import marina
    t = Tables(spark, sf001)
    outcome = marina.run_strict_reports(t, f"{scratch}/all").collect()
    stopped = next(r.periodo_consulta for r in outcome if r.resultado == "STOPPED")
    store = marina.ReportStore(spark, f"{scratch}/one")
    with pytest.raises(PySparkException):
        marina.run_member_report(t, store, stopped, on_error="raise")
    assert store.load().summary.isEmpty() and store.load().grades.isEmpty() and store.load().errors.isEmpty()
    completed = {r.periodo_consulta: r.resumenes for r in outcome if r.resultado == "COMPLETED"}
    stored = spark.read.schema(marina.SUMMARY_SCHEMA).parquet(f"{scratch}/all/summary")
    assert {r.periodo_consulta: r["count"] for r in stored.groupBy("periodo_consulta").count().collect()} == completed
