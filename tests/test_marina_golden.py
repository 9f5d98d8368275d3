"""The marina report on a five-member seed whose expected figures are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from liquida.plans import marina
from liquida.session import run_dir
from liquida.sources.tables import Tables
from tests.tables import write_tables

D = dt.date
# Invented members (id, joined), each with one boat.
MEMBERS = [("A1", D(2010, 3, 15)), ("B2", D(2015, 12, 31)), ("C3", D(1999, 7, 1)), ("D4", D(2024, 1, 20)), ("E5", D(2007, 7, 2))]
# Invented readings: berth -> owner, and water + power in January, February and March. February's mean is 120.
BERTHS = {1: ("A1", [(9, 61), (12, 33), (8, 8)]), 2: ("B2", [(2, 3), (20, 80), (25, 75)]), 3: ("C3", [(6, 6), (5, 15), (0, 1)]),
          4: ("B2", [(33, 44), (31, 119), (1, 2)]), 5: ("D4", [(55, 66), (50, 235), (3, 4)]), 6: ("E5", [(7, 8), (40, 80), (5, 6)])}
USAGE_BANDS = [(0, 99, "BAJO"), (100, 249, "MEDIO"), (250, 999, "ALTO")]

# Years on 1 July 2024, boats, berths, February's usage, its relation to the mean, and the band.
EXPECTED = {"A1": (14, 1, 1, 45, "Menor al promedio", "BAJO"), "B2": (8, 1, 2, 250, "Mayor al promedio", "ALTO"),
            "C3": (25, 1, 1, 20, "Menor al promedio", "BAJO"), "D4": (0, 1, 1, 285, "Mayor al promedio", "ALTO"),
            "E5": (16, 1, 1, 120, "Igual al promedio", "MEDIO")}


def seed(spark, folder):
    readings = [(berth, owner, f"{m:02d}-2024", w, p, dt.datetime(2024, m + 1, 5))
                for berth, (owner, months) in BERTHS.items() for m, (w, p) in enumerate(months, start=1)]
    return write_tables(spark, folder, {
        "socio": [(r, "Nombre", "Apellido", "Dirección", None, j) for r, j in MEMBERS],
        "embarcacion": [(f"E{i:06d}", "Barco", "VELERO", 10, r) for i, (r, _) in enumerate(MEMBERS)],
        "amarre": [(b, 0, 0, "SI", D(2020, 1, 1), None, "A", owner, None) for b, (owner, _) in BERTHS.items()],
        "consumo": readings,
        "tramo": [("consumo_socio", i, Decimal(lo), Decimal(hi), None, label)
                  for i, (lo, hi, label) in enumerate(USAGE_BANDS, start=1)],
    })


def test_report_for_february(spark, scratch):
    t = Tables(spark, seed(spark, scratch))
    report = {r.rut_socio: (r.antiguedad, r.total_embarcaciones, r.total_amarres, r.total_consumo_agua_luz,
                            r.relacion_consumo_promedio) for r in marina.member_summary(t, "02-2024").collect()}
    grades = {r.rut_socio: r.calificacion for r in marina.member_usage_grades(spark, scratch).collect()}
    assert {k: v + (grades[k],) for k, v in report.items()} == EXPECTED


def test_rerun_adds_only_duplicate_errors(spark, scratch):
    t = Tables(spark, seed(spark, scratch))
    store = marina.ReportStore(spark, run_dir(spark, "golden"))
    marina.run_member_report(t, store, "02-2024")
    first = store.load()
    counts = (first.summary.count(), first.grades.count(), first.errors.count())
    marina.run_member_report(t, store, "02-2024")
    after = store.load()
    assert (after.summary.count(), after.grades.count()) == counts[:2] == (5, 5)
    errors = after.errors.where("codigo = 'DUPLICATE_KEY'").orderBy("id_error").collect()
    assert [e.id_error for e in errors] == [counts[2] + i for i in range(1, 6)]
    assert errors[0].mensaje == "Resumen socio A1 en el periodo 02-2024 ya ha sido emitido"


def test_period_without_readings_is_equal_to_a_zero_mean(spark, scratch):
    t = Tables(spark, seed(spark, scratch))
    rows = marina.member_summary(t, "07-2024").collect()
    assert {(r.total_consumo_agua_luz, r.relacion_consumo_promedio) for r in rows} == {(0, "Igual al promedio")}


def test_backfill_restricted_to_one_period_is_that_report(spark, sf001):
    t = Tables(spark, sf001)
    every = marina.member_summary_all_periods(t).where("periodo_consulta = '02-2024'").collect()
    assert sorted(map(tuple, every)) == sorted(map(tuple, marina.member_summary(t, "02-2024").collect()))


def test_late_readings_do_not_change_stored_summaries(spark, sf001):
    t = Tables(spark, sf001)
    early = t.consumo.where("registrado < timestamp'2024-03-10 00:00:00'")
    stored = marina.member_report_after_late_readings(spark, sf001).collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, marina.member_summary(t, "02-2024", consumo=early).collect()))
