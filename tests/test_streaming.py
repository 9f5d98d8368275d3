"""Each stream equals its batch twin, however the input is split into files and batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from liquida.plans import credit, ingest, marina, payroll
from liquida.session import run_dir
from liquida.sources.tables import Tables
from liquida.streaming import jobs
from liquida.streaming.sources import table_stream
from liquida.plans.credit import CREDIT_AUDIT_STREAM_SQL
from liquida.plans.sales import SELLER_MONTH_ORDER_TOTALS_SQL
from tests.oracle import assert_same_rows, duckdb_rows


def split_table(src: str, dst: str, name: str, parts: int, only: list[int] | None = None) -> None:
    """Write table ``name`` as ``parts`` files (rows dealt round-robin), last part first."""
    table = pq.read_table(f"{src}/{name}.parquet")
    folder = f"{dst}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i in reversed(range(parts)):
        if only is not None and i not in only:
            continue
        mask = [j % parts == i for j in range(table.num_rows)]
        pq.write_table(table.filter(mask), f"{folder}/part-{i}.parquet")


def run(query) -> None:
    for q in query if isinstance(query, list) else [query]:
        q.awaitTermination()


@pytest.fixture()
def base(spark):
    return run_dir(spark, "stream_test")


def test_member_usage(spark, sf001, scratch, base):
    split_table(sf001, scratch, "consumo", 4)
    run(jobs.start_member_usage(table_stream(spark, scratch, "consumo", 1), f"{base}/o", f"{base}/c"))
    batch = marina.member_period_usage(marina.counted_readings(Tables(spark, sf001).consumo)).drop("lecturas")
    assert_same_rows(jobs.member_usage_result(spark, f"{base}/o").collect(), batch.collect())


def test_reading_accept(spark, sf001, scratch, base):
    split_table(sf001, scratch, "consumo", 3)
    run(jobs.start_reading_accept(table_stream(spark, scratch, "consumo", 1), f"{base}/o", f"{base}/c"))
    accepted = jobs.reading_accept_result(spark, f"{base}/o").collect()
    assert_same_rows(accepted, duckdb_rows(sf001, ingest.FIRST_READING_PER_KEY_SQL))
    rejects = jobs.reading_reject_log(spark, f"{base}/o").count()
    assert len(accepted) + rejects == Tables(spark, sf001).consumo.count()


def test_credit_state_survives_a_restart(spark, sf001, scratch, base):
    split_table(sf001, scratch, "cambio_credito", 4, only=[2, 3])
    run(jobs.start_credit_state(table_stream(spark, scratch, "cambio_credito", 1), f"{base}/o", f"{base}/c"))
    split_table(sf001, scratch, "cambio_credito", 4, only=[0, 1])
    run(jobs.start_credit_state(table_stream(spark, scratch, "cambio_credito", 1), f"{base}/o", f"{base}/c"))
    assert_same_rows(jobs.credit_state_result(spark, f"{base}/o").collect(),
                     duckdb_rows(sf001, credit.CREDIT_STATE_SQL))


def test_credit_audit(spark, sf001, scratch, base):
    split_table(sf001, scratch, "cambio_credito", 3)
    run(jobs.start_credit_audit(table_stream(spark, scratch, "cambio_credito", 1), f"{base}/o", f"{base}/c"))
    assert_same_rows(jobs.credit_audit_result(spark, f"{base}/o").collect(),
                     duckdb_rows(sf001, CREDIT_AUDIT_STREAM_SQL))


def test_employee_sales(spark, sf001, scratch, base):
    split_table(sf001, scratch, "boleta", 3)
    run(jobs.start_employee_sales(table_stream(spark, scratch, "boleta", 1), f"{base}/o", f"{base}/c"))
    assert_same_rows(jobs.employee_sales_result(spark, f"{base}/o").collect(),
                     duckdb_rows(sf001, payroll.EMPLOYEE_MONTHLY_SALES_SQL))


def test_seller_month_totals(spark, sf001, scratch, base):
    split_table(sf001, scratch, "orden", 3)
    run(jobs.start_seller_month_totals(table_stream(spark, scratch, "orden", 1), f"{base}/o", f"{base}/c"))
    assert_same_rows(jobs.seller_month_totals_result(spark, f"{base}/o").collect(),
                     duckdb_rows(sf001, SELLER_MONTH_ORDER_TOTALS_SQL))


def test_receipts_ingest(spark, sf001, scratch, base):
    split_table(sf001, scratch, "boleta", 3)
    employees = Tables(spark, sf001).empleado
    run(jobs.start_receipts_ingest(table_stream(spark, scratch, "boleta", 1), employees, f"{base}/o", f"{base}/c"))
    assert_same_rows(jobs.receipts_ingest_result(spark, f"{base}/o").collect(),
                     duckdb_rows(sf001, ingest.RECEIPTS_INGEST_SQL))


def test_reading_accept_survives_a_restart(spark, sf001, scratch, base):
    split_table(sf001, scratch, "consumo", 4, only=[1, 3])
    run(jobs.start_reading_accept(table_stream(spark, scratch, "consumo", 1), f"{base}/o", f"{base}/c"))
    split_table(sf001, scratch, "consumo", 4, only=[0, 2])
    run(jobs.start_reading_accept(table_stream(spark, scratch, "consumo", 1), f"{base}/o", f"{base}/c"))
    accepted = jobs.reading_accept_result(spark, f"{base}/o").collect()
    assert_same_rows(accepted, duckdb_rows(sf001, ingest.FIRST_READING_PER_KEY_SQL))
    assert len(accepted) + jobs.reading_reject_log(spark, f"{base}/o").count() == Tables(spark, sf001).consumo.count()


def test_member_usage_survives_a_restart(spark, sf001, scratch, base):
    split_table(sf001, scratch, "consumo", 4, only=[0, 3])
    run(jobs.start_member_usage(table_stream(spark, scratch, "consumo", 1), f"{base}/o", f"{base}/c"))
    split_table(sf001, scratch, "consumo", 4, only=[1, 2])
    run(jobs.start_member_usage(table_stream(spark, scratch, "consumo", 1), f"{base}/o", f"{base}/c"))
    batch = marina.member_period_usage(marina.counted_readings(Tables(spark, sf001).consumo)).drop("lecturas")
    assert_same_rows(jobs.member_usage_result(spark, f"{base}/o").collect(), batch.collect())


def test_compacted_streams_equal_batch(spark, sf001, scratch, base):
    split_table(sf001, scratch, "consumo", 5)
    run(jobs.start_reading_accept(table_stream(spark, scratch, "consumo", 1), f"{base}/a", f"{base}/ca",
                                  compact_every=2))
    run(jobs.start_member_usage(table_stream(spark, scratch, "consumo", 1), f"{base}/u", f"{base}/cu",
                                compact_every=2))
    assert_same_rows(jobs.reading_accept_result(spark, f"{base}/a").collect(),
                     duckdb_rows(sf001, ingest.FIRST_READING_PER_KEY_SQL))
    batch = marina.member_period_usage(marina.counted_readings(Tables(spark, sf001).consumo)).drop("lecturas")
    assert_same_rows(jobs.member_usage_result(spark, f"{base}/u").collect(), batch.collect())
    assert spark.read.parquet(f"{base}/a/aceptadas_snapshots_index").count() == 2


def test_credit_total_follows_late_changes_and_a_restart(spark, odd, scratch, base):
    split_table(odd, scratch, "cambio_credito", 5, only=[2, 3, 4])
    start = lambda: run(jobs.start_credit_total(table_stream(spark, scratch, "cambio_credito", 1), f"{base}/o", f"{base}/c", compact_every=2))
    assert [tuple(r) for r in jobs.credit_total_result(spark, f"{base}/o").collect()] == [(0, 0)]
    start()
    split_table(odd, scratch, "cambio_credito", 5, only=[0, 1])
    start()
    assert_same_rows(jobs.credit_total_result(spark, f"{base}/o").collect(), duckdb_rows(odd, credit.CREDIT_TOTAL_SQL))


def test_a_late_reading_changes_a_stored_grade(spark, odd, scratch, base):
    bands = Tables(spark, odd).band_set(marina.USAGE_BANDS)
    stored = []
    for only in ([1, 2], [0]):
        split_table(odd, scratch, "consumo", 3, only=only)
        run(jobs.start_member_usage(table_stream(spark, scratch, "consumo", 1), f"{base}/u", f"{base}/cu"))
        run(jobs.start_usage_grades(f"{base}/u", bands, f"{base}/g", f"{base}/cg"))
        stored.append({(r.rut_socio, r.periodo): tuple(r)[2:] for r in jobs.usage_grades_result(spark, f"{base}/g").collect()})
    assert any(stored[0][key] != stored[1][key] for key in stored[0])
    assert_same_rows(jobs.usage_grades_result(spark, f"{base}/g").collect(), duckdb_rows(odd, marina.PERIOD_USAGE_GRADES_SQL))
