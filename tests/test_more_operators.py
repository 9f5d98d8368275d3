import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from liquida.functions.expressions import parse_day_month_year, stamp_context
from liquida.operators.changes import delete_where
from liquida.operators.lookups import band_lookup, split_strict, strict_value
from liquida.sources.tables import load_typed

BANDS = "minimo decimal(18,2), maximo decimal(18,2), etiqueta string"


def test_strict_lookup_stops_on_a_miss_or_rejects(spark):
    bands = spark.createDataFrame([(Decimal(0), Decimal(300), "NORMAL")], BANDS)
    ok = band_lookup(spark.createDataFrame([(100,)], "x bigint"), "x", bands, ["etiqueta"], "n")
    assert ok.select(strict_value("etiqueta", "n", "usage grade")).first()[0] == "NORMAL"
    miss = band_lookup(spark.createDataFrame([(100,), (1501,)], "x bigint"), "x", bands, ["etiqueta"], "n")
    with pytest.raises(PySparkException):
        miss.select(strict_value("etiqueta", "n", "usage grade")).collect()
    kept, rejected = split_strict(miss, "n")
    assert [r.x for r in kept.collect()] == [100] and [(r.x, r.codigo) for r in rejected.collect()] == [
        (1501, "NO_DATA_FOUND")]


def test_day_month_year_text(spark):
    df = spark.createDataFrame([("5-3-2021",), ("05-03-2021",), ("31-02-2021",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_day_month_year("t")).collect()]
    assert got == [dt.date(2021, 3, 5), dt.date(2021, 3, 5), None, None]


def test_stamp_context(spark):
    at = dt.datetime(2024, 7, 1, 12)
    row = stamp_context(spark.range(1), "monthly_run", "ana", at).first()
    assert (row.registrado_en, row.usuario, row.rutina) == (at, "ana", "monthly_run")


def test_load_typed_converts_text(spark):
    # Invented members and a reading, given as text.
    rows = [("X-7", "Ana", "Soto", "Calle 1", "", "03-02-2011"), ("Y-8", "Luis", "Paz", "Calle 2", None, "x")]
    df = load_typed(spark, rows, ["rut_socio", "nombre_socio", "apellido_socio", "direccion_socio",
                                  "telefono_socio", "fecha_ingreso"], "socio")
    got = [(r.rut_socio, r.telefono_socio, r.fecha_ingreso) for r in df.collect()]
    assert got == [("X-7", None, dt.date(2011, 2, 3)), ("Y-8", None, None)]
    readings = load_typed(spark, [("3", "X-7", "05-2024", "21", "64")],
                          ["numero_amarre", "rut_socio", "periodo", "consumo_agua", "consumo_luz"], "consumo")
    assert readings.first().consumo_luz == 64 and readings.first().registrado is None


def test_delete_where_keeps_null_conditions(spark):
    df = spark.createDataFrame([(Decimal(0),), (Decimal(5),), (None,)], "s decimal(18,2)")
    assert [r.s for r in delete_where(df, F.col("s") <= 0).collect()] == [Decimal(5), None]
    assert delete_where(df).count() == 0


def test_tenure_rounding_options(spark):
    from liquida.functions.expressions import tenure_years
    df = spark.createDataFrame([(dt.date(2011, 9, 3),)], "d date")
    row = df.select(tenure_years(dt.date(2024, 7, 1), "d"), tenure_years(dt.date(2024, 7, 1), "d", "round")).first()
    assert tuple(row) == (12, 13)


def test_strict_member_report_stops_on_a_grade_miss(spark, sf001):
    from liquida.plans import marina
    from liquida.sources.tables import Tables
    t = Tables(spark, sf001)
    run = marina.report_run(marina.member_summary(t), t.band_set(marina.USAGE_BANDS), None, on_error="raise")
    with pytest.raises(PySparkException):
        run.grades.collect()


def test_salary_grade_boundaries(spark):
    from liquida.plans.payroll import grades
    totals = ["399999", "400000", "700000.50", "900000", "900000.50"]
    df = spark.createDataFrame([(6, 2024, f"r{i}", Decimal(t)) for i, t in enumerate(totals)],
                               "mes int, anno int, run_empleado string, total_haberes decimal(18,2)")
    got = {r.run_empleado: r.calificacion for r in grades(df).collect()}
    assert got == {"r1": "Total haberes: 400000. Califica como empleado con salario bajo.",
                   "r3": "Total haberes: 900000. Califica como empleado con salario medio.",
                   "r4": "Total haberes: 900000.5. Califica como empleado con salario alto."}


def test_loyalty_points_round_half_up(spark):
    from liquida.plans.hotel import points
    df = spark.createDataFrame([(1, "a", Decimal("250000")), (2, "b", Decimal("1000"))],
                               "id_huesped bigint, nombre string, total decimal(18,2)")
    assert {r.id_huesped: r.puntos for r in points(df).collect()} == {1: 375, 2: 2}


def test_checkout_counts_in_the_month_it_falls(spark):
    from liquida.plans.hotel import checked_out
    stays = spark.createDataFrame([(1, 1, dt.date(2023, 7, 30), 3), (2, 1, dt.date(2023, 7, 28), 3)],
                                  "id_reserva bigint, id_huesped bigint, ingreso date, estadia int")
    assert [r.id_reserva for r in checked_out(stays, "08/2023").collect()] == [1]


def test_literal_education_lookup_counts_staff_sharing_a_level(spark):
    from liquida.plans.payroll import with_education
    staff = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "run_empleado string, cod_escolaridad bigint")
    levels = spark.createDataFrame([(1, Decimal("2.5")), (2, Decimal("3.5"))], "codigo bigint, tasa decimal(9,6)")
    plain = {r.run_empleado: r._n_edu for r in with_education(staff, levels).collect()}
    literal = {r.run_empleado: r._n_edu for r in with_education(staff, levels, staff=staff).collect()}
    assert plain == {"a": 1, "b": 1, "c": 1} and literal == {"a": 2, "b": 2, "c": 1}
