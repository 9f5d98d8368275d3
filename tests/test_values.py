"""Values of small runs, worked out by hand or by plain Python. All rows are made up."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pandas as pd

from liquida.functions import sql_functions
from liquida.plans import credit, errors, marina, payroll, quality, sales
from tests.oracle import assert_same_rows
from tests.tables import write_tables


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_receipts_of_one_employee_and_month(spark, scratch):
    day, loaded = dt.date, dt.datetime(2024, 7, 1)
    receipts = [(1, "7-K", day(2024, 6, 1), Decimal(10), loaded), (1, "7-K", day(2024, 6, 1), Decimal(10), loaded), (2, "7-K", day(2024, 6, 30), None, loaded),
                (3, "7-K", day(2024, 7, 1), Decimal(30), loaded), (4, "8-1", day(2024, 6, 2), Decimal(40), loaded)]
    write_tables(spark, scratch, {"boleta": receipts})
    found = payroll.employee_period_receipts(spark, scratch).collect()
    assert {tuple(r) for r in found} == {(1, day(2024, 6, 1), Decimal(10)), (2, day(2024, 6, 30), None)} and len(found) == 2
    assert rows(payroll.employee_period_receipts(spark, scratch, "8-1")) == [(4, day(2024, 6, 2), Decimal(40))]


def test_report_lines_print_the_stored_rows(spark, odd):
    text = lambda r: " ".join("" if v is None else str(v) for v in r)
    settled = sales.seller_settlement(spark, odd).collect()
    assert Counter(r.linea for r in sales.seller_report_lines(spark, odd).collect()) == Counter(map(text, settled))
    paid = sorted(payroll.payroll(spark, odd).collect(), key=lambda r: r.run_empleado)
    assert rows(payroll.payroll_report_lines(spark, odd)) == [(i + 1, text(r)) for i, r in enumerate(paid)]


def test_overriding_a_limit_changes_one_customer(spark, odd):
    state = rows(credit.credit_state_merge(spark, odd), "id_cliente", "nombre", "limite_credito")
    first = min(r[0] for r in state)
    expected = [(i, n, Decimal(12000) if i == first else v) for i, n, v in state]
    assert_same_rows(credit.credit_limit_override(spark, odd).collect(), expected)


def test_rounded_tenure_pays_the_next_band(spark, scratch):
    hired = dt.date(2019, 9, 1)  # 4 years and 10 months before the pay date
    write_tables(spark, scratch, {
        "empleado": [("7-K", "Ana", "Paz", None, Decimal(1000), 1, hired)],
        "boleta": [(1, "7-K", dt.date(2024, 6, 5), Decimal(200), dt.datetime(2024, 6, 6))],
        "tramo": [("antiguedad", 1, Decimal(0), Decimal(4), Decimal(10), None), ("antiguedad", 2, Decimal(5), Decimal(9), Decimal(20), None),
                  ("comision_venta", 1, Decimal(0), Decimal(999), Decimal(5), None)],
        "catalogo": [("escolaridad", 1, "made up", Decimal(3), None)]})
    columns = ["asig_antiguedad", "asig_escolaridad", "comision", "total_haberes"]
    assert rows(payroll.payroll(spark, scratch), *columns) == [(20, 30, 10, 1000 + 60000 + 75000 + 60)]
    assert rows(payroll.payroll_rounded_tenure(spark, scratch), *columns) == [(40, 30, 10, 1000 + 60000 + 75000 + 80)]


def test_sql_functions_give_the_values_of_the_jobs(spark, odd):
    seniority, education = payroll.employee_seniority_rate(spark, odd), payroll.employee_education_rate(spark, odd)
    expected = education.select("run_empleado", "tasa").join(seniority.select("run_empleado", "tasa"), "run_empleado").collect()
    assert_same_rows(sql_functions.employee_rates_sql(spark, odd).collect(), expected)
    reported = marina.member_report(spark, odd).select("rut_socio", "periodo_consulta", "total_amarres", "total_consumo_agua_luz").collect()
    looked_up = sql_functions.sql_functions(spark, odd)
    assert_same_rows(looked_up.drop("promedio_periodo").collect(), reported)
    mean = marina.period_usage_average_query(spark, odd).where("periodo = '02-2024'").first().promedio
    assert {round(float(r.promedio_periodo), 6) for r in looked_up.collect()} == {round(mean, 6)}


def test_merged_errors_keep_origin_key_and_code(spark, odd):
    found = errors.error_log_merge(spark, odd)
    expected = Counter(("seller_settlement", r.rutina, str(r.clave), r.codigo) for r in sales.seller_settlement_errors(spark, odd).collect())
    expected += Counter(("payroll", r.rutina, r.run_empleado, r.codigo) for r in payroll.payroll_errors(spark, odd).collect())
    got = Counter(tuple(r) for r in found.where("origen <> 'member_report'").select("origen", "rutina", "clave", "codigo").collect())
    assert got == expected


def test_constraint_summary_counts_each_rule(spark, odd):
    found = {(r.tabla, r.regla): r.filas for r in quality.constraint_summary(spark, odd).collect()}
    table = lambda name: pd.read_parquet(f"{odd}/{name}.parquet")
    members, boats, receipts = table("socio"), table("embarcacion"), table("boleta")
    assert found["embarcacion", "foreign_key"] == (boats.rut_socio.notna() & ~boats.rut_socio.isin(members.rut_socio)).sum() > 0
    assert found["boleta", "foreign_key"] == (~receipts.run_empleado.isin(table("empleado").run_empleado)).sum() > 0
