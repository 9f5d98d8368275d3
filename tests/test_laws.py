"""Laws that relate queries to each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from liquida.plans import marina, payroll, sales
from liquida.sources.tables import Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_paying_everyone_restricted_to_sellers_of_the_month_is_the_payroll(spark, sf001):
    everyone = payroll.payroll_all_employees(spark, sf001)
    with_sales = payroll.payroll(spark, sf001)
    restricted = everyone.join(with_sales.select("run_empleado"), "run_empleado", "left_semi")
    assert rows(restricted.select(everyone.columns)) == rows(with_sales)
    assert everyone.count() >= with_sales.count()


def test_monthly_totals_restricted_to_one_month_are_that_month(spark, sf001):
    by_month = sales.seller_totals_by_month(spark, sf001).where((F.col("anno") == 2024) & (F.col("mes") == 6))
    assert rows(by_month.select("runvendedor", "total_asignaciones")) == rows(sales.seller_totals(spark, sf001))


def test_stored_and_rejected_readings_account_for_the_input(spark, sf001):
    from liquida.plans import ingest
    kept, rejects = ingest.ingest_readings(Tables(spark, sf001))
    assert kept.count() + rejects.count() == Tables(spark, sf001).consumo.count()


def test_member_usage_adds_up_to_the_period_sums(spark, sf001):
    readings = marina.counted_readings(Tables(spark, sf001).consumo)
    per_member = marina.member_period_usage(readings).groupBy("periodo").agg(F.sum("consumo_total").alias("s"))
    per_period = marina.period_usage_average(readings).select("periodo", F.col("suma").alias("s"))
    assert rows(per_member) == rows(per_period)
