"""Plan shape: month filters reach the Parquet scan, scans read only needed columns, and no
query runs row-at-a-time Python."""

from __future__ import annotations

import re

import pytest

from liquida.plans import credit, ingest, marina, payroll, quality, sales
from liquida.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filters_are_pushed_to_the_scan(spark, sf001):
    assert "GreaterThanOrEqual(fec_orden" in plan(sales.settle(Tables(spark, sf001)))
    assert "GreaterThanOrEqual(fecha" in plan(payroll.pay(Tables(spark, sf001)))
    assert "EqualTo(periodo,02-2024)" in plan(marina.member_summary(Tables(spark, sf001)))


def test_scans_read_only_the_columns_used(spark, sf001):
    text = plan(marina.member_summary(Tables(spark, sf001)))
    assert "ReadSchema: struct<rut_socio:string>" in text
    assert "direccion_socio" not in text


def test_kind_of_change_is_pushed_to_the_scan(spark, sf001):
    assert "EqualTo(op,U)" in plan(credit.credit_limit_audit(spark, sf001))


@pytest.mark.parametrize("rows", [marina.member_summary, sales.settle, payroll.pay,
                                  lambda t: credit.current_state(t.cambio_credito), lambda t: ingest.ingest_readings(t)[0],
                                  lambda t: quality.constraint_summary(t.spark, t.base_dir)])
def test_no_python_evaluation(spark, sf001, rows):
    text = plan(rows(Tables(spark, sf001)))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_members_by_period_are_not_broadcast(spark, sf001):
    # with usage required, Spark may pick either side of the join to broadcast
    used = marina.member_summary_all_periods(Tables(spark, sf001)).where("total_consumo_agua_luz > 0")
    assert re.search(r"SortMergeJoin \[rut_socio#\d+, periodo", plan(used))
