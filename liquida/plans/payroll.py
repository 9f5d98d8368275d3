"""Monthly payroll: base pay plus meal, transport, seniority, education and sales commission.

For a month (``MMYYYY``) each employee with receipts in the month is paid

* ``asig_antiguedad = round(sales * seniority rate)``: rate from the single ``antiguedad``
  band holding the whole years of service, else 0 and an error;
* ``asig_escolaridad = round(base * education rate)``: rate of the single ``escolaridad``
  catalogue row of the employee's level, else 0 and an error;
* ``comision = round(sales * commission rate)``: rate of the single ``comision_venta`` band
  holding the month's sales; an employee without one is rejected and logged;

plus the fixed meal and transport amounts. Rates in the tables are whole percents.
Pay rows totalling within fixed ranges also get a salary grade row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.functions.expressions import (apply_rate, as_rate, concat_text, following_month_day, money, number_to_text,
                                           parse_period, percent_to_rate, start_of_day, tenure_years)
from liquida.operators.changes import delete_where
from liquida.operators.errors import number_errors
from liquida.operators.joins import join_dimension
from liquida.operators.lookups import band_lookup, key_lookup, match_code, split_strict
from liquida.operators.sequence import assign_sequence
from liquida.session import cut_lineage, run_dir
from liquida.sources.sinks import read_stored, replace_partitions, replace_period, write_lines
from liquida.sources.tables import Tables

DEFAULT_PERIOD = "062024"
DEFAULT_TRANSPORT = 60000
DEFAULT_MEAL = 75000
DEFAULT_AS_OF = dt.date(2024, 7, 1)

PAY_COLUMNS = ["mes", "anno", "run_empleado", "nombre", "sueldo_base", "colacion", "movilizacion",
               "asig_antiguedad", "asig_escolaridad", "comision", "total_haberes"]

# Salary grades: inclusive ranges of the pay total and their names; anything else gets no row.
GRADE_RANGES = [(400000, 700000, "bajo"), (700001, 900000, "medio"), (Decimal("900000.01"), None, "alto")]


def unique_receipts(boleta: DataFrame) -> DataFrame:
    """Receipts repeated as exact copies share ``nro_boleta``: keep one."""
    return boleta.dropDuplicates(["nro_boleta"])


def monthly_sales(boleta: DataFrame) -> DataFrame:
    """Sales and receipt count per (employee, year, month); NULL amounts add nothing."""
    return (unique_receipts(boleta.select("nro_boleta", "run_empleado", "fecha", "monto_total_boleta"))
            .groupBy("run_empleado", F.year("fecha").alias("anno"), F.month("fecha").alias("mes"))
            .agg(money(F.coalesce(F.sum("monto_total_boleta"), F.lit(0))).alias("ventas"),
                 F.count(F.lit(1)).alias("boletas")))


def with_seniority(employees: DataFrame, bands: DataFrame, as_of: dt.date,
                   rounding: str = "trunc") -> DataFrame:
    """Attach ``anios`` (whole years of service), ``_n_sen`` and the exact rate ``_sen_rate``."""
    aged = employees.withColumn("anios", tenure_years(as_of, "fecha_contrato", rounding))
    banded = band_lookup(aged, "anios", bands, ["valor"], "_n_sen", prefix="_sen_")
    return banded.withColumn("_sen_rate", F.when(F.col("_n_sen") == 1, percent_to_rate("_sen_valor"))
                             .otherwise(F.lit(0)))


def with_education(employees: DataFrame, levels: DataFrame, staff: DataFrame | None = None) -> DataFrame:
    """Attach ``_n_edu`` and the exact rate ``_edu_rate`` of the employee's education level.

    With ``staff`` the candidates are the rate rows joined with every staff member of that
    level (the literal form of the original lookup): a level shared by two employees then
    has several candidates and pays 0."""
    if staff is not None:
        per_level = staff.groupBy("cod_escolaridad").agg(F.count(F.lit(1)).alias("_staff"))
        levels = levels.join(per_level, levels["codigo"] == per_level["cod_escolaridad"]).select(
            "codigo", "tasa", F.explode(F.array_repeat(F.lit(1), F.col("_staff").cast("int"))).alias("_copy"))
    found = key_lookup(employees, levels, "cod_escolaridad", "codigo", {"_edu_tasa": F.first("tasa")},
                       "_n_edu")
    return found.withColumn("_edu_rate", F.when(F.col("_n_edu") == 1, percent_to_rate("_edu_tasa"))
                            .otherwise(F.lit(0)))


def full_name() -> Column:
    return concat_text("nombre", "paterno", "materno")


def pay(t: Tables, period: str = DEFAULT_PERIOD, transport: int = DEFAULT_TRANSPORT,
        meal: int = DEFAULT_MEAL, as_of: dt.date = DEFAULT_AS_OF, include_idle: bool = False,
        boleta: DataFrame | None = None, tenure_rounding: str = "trunc") -> DataFrame:
    """Pay rows of the month before rejection, lookup counts kept for the error log.

    ``include_idle`` pays every employee (no receipts: sales 0); ``boleta`` overrides the
    receipts table; ``tenure_rounding="round"`` rounds years of service instead of truncating."""
    p = parse_period(period, "MMYYYY")
    receipts = (t.boleta if boleta is None else boleta).where(p.contains("fecha"))
    sales = (unique_receipts(receipts.select("nro_boleta", "run_empleado", "monto_total_boleta"))
             .groupBy("run_empleado")
             .agg(money(F.coalesce(F.sum("monto_total_boleta"), F.lit(0))).alias("ventas")))
    employees = t.empleado.join(sales, "run_empleado", "left" if include_idle else "inner")
    employees = employees.withColumn("ventas", F.coalesce(F.col("ventas"), money(F.lit(0))))
    rated = with_education(with_seniority(employees, t.band_set("antiguedad"), as_of, tenure_rounding),
                           t.catalog("escolaridad"))
    rated = band_lookup(rated, "ventas", t.band_set("comision_venta"), ["valor"], "_n_com", prefix="_com_")
    return rated.select(F.lit(p.month).alias("mes"), F.lit(p.year).alias("anno"), *_amounts(transport, meal))


def _amounts(transport: int, meal: int) -> list[str | Column]:
    """The columns of a pay row that follow from an employee's rates and sales."""
    return ["run_empleado", full_name().alias("nombre"), "sueldo_base",
            money(F.lit(meal)).alias("colacion"), money(F.lit(transport)).alias("movilizacion"),
            apply_rate("ventas", "_sen_rate").alias("asig_antiguedad"),
            apply_rate("sueldo_base", "_edu_rate").alias("asig_escolaridad"),
            apply_rate("ventas", percent_to_rate("_com_valor")).alias("comision"),
            "_n_sen", "_n_edu", "_n_com"]


def pay_history(t: Tables, sales: DataFrame, *keep: str, transport: int = DEFAULT_TRANSPORT, meal: int = DEFAULT_MEAL,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pay rows before rejection for all of ``sales`` (run_empleado, anno, mes, ventas and the columns to
    ``keep``), whatever their months: an employee's own rates are looked up once."""
    rated = with_education(with_seniority(t.empleado, t.band_set("antiguedad"), as_of), t.catalog("escolaridad"))
    rows = join_dimension(sales, rated, ["run_empleado"])
    rows = band_lookup(rows, "ventas", t.band_set("comision_venta"), ["valor"], "_n_com", prefix="_com_")
    return rows.select("mes", "anno", *_amounts(transport, meal), *keep)


def paid(rows: DataFrame, *keep: str) -> DataFrame:
    """Accepted pay rows (a single commission band), with the total."""
    total = (F.col("sueldo_base") + F.col("colacion") + F.col("movilizacion") + F.col("asig_antiguedad")
             + F.col("asig_escolaridad") + F.col("comision"))
    return rows.where(F.col("_n_com") == 1).withColumn("total_haberes", money(total)).select(*PAY_COLUMNS, *keep)


def pay_faults(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per (employee, routine) fault: rutina, run_empleado, codigo, mensaje, and the columns to ``keep``."""
    faults = F.array(
        F.struct(F.lit("education_rate").alias("rutina"), match_code("_n_edu").alias("codigo")),
        F.struct(F.lit("sales_commission").alias("rutina"), match_code("_n_com").alias("codigo")),
        F.struct(F.lit("seniority_rate").alias("rutina"), match_code("_n_sen").alias("codigo")))
    errors = (rows.select("run_empleado", *keep, F.explode(F.filter(faults, lambda f: f["codigo"].isNotNull()))
                          .alias("f"))
              .select("f.rutina", "run_empleado", "f.codigo", *keep))
    errors = errors.withColumn("mensaje", concat_text(F.lit("Empleado "), F.col("run_empleado"),
                                                      F.lit(": "), F.col("rutina"),
                                                      F.lit(" sin fila única"), sep=""))
    return errors


def pay_errors(rows: DataFrame) -> DataFrame:
    """Payroll faults numbered by employee then routine."""
    return number_errors(pay_faults(rows), ["run_empleado", "rutina"])


def grades(pay_rows: DataFrame, ranges: list[tuple] = GRADE_RANGES) -> DataFrame:
    """Salary grade rows for totals inside the ``ranges`` (inclusive low, high or None, name);
    other totals get none."""
    t = F.col("total_haberes")
    grade = F.lit(None).cast("string")
    for low, high, name in reversed(ranges):
        inside = (t >= F.lit(low)) if high is None else t.between(F.lit(low), F.lit(high))
        grade = F.when(inside, F.lit(name)).otherwise(grade)
    text = concat_text(F.lit("Total haberes: "), number_to_text(t),
                       F.lit(". Califica como empleado con salario "), F.col("_grade"), F.lit("."), sep="")
    return (pay_rows.withColumn("_grade", grade).where(F.col("_grade").isNotNull())
            .select("mes", "anno", "run_empleado", "total_haberes", text.alias("calificacion")))


# Day of the following month on which a month's pay is worked out.
PAY_DAY = 10


def sales_on_pay_day(boleta: DataFrame, pay_day: int = PAY_DAY) -> DataFrame:
    """Monthly sales as they were on pay day (``_on_time``) and as they are now: a row for each of the
    two where they differ. A month without receipts on pay day has no row for it."""
    early = F.coalesce(F.col("registrado") < following_month_day("fecha", pay_day), F.lit(False))
    sums = (unique_receipts(boleta).groupBy("run_empleado", F.year("fecha").alias("anno"), F.month("fecha").alias("mes"))
            .agg(F.count_if(early).alias("_n"), *[money(F.coalesce(F.sum(amount), F.lit(0))).alias(name) for name, amount in (
                ("_early", F.when(early, F.col("monto_total_boleta"))), ("_all", F.col("monto_total_boleta")))]))
    versions = F.array(F.struct(F.lit(True).alias("_on_time"), F.col("_early").alias("ventas")),
                       F.struct(F.lit(False).alias("_on_time"), F.col("_all").alias("ventas")))
    versions = F.filter(versions, lambda v: ~v["_on_time"] | (F.col("_n") > 0))
    return (sums.where("_n = 0 OR _early <> _all").select("run_empleado", "anno", "mes", F.explode(versions).alias("v"))
            .select("run_empleado", "anno", "mes", "v.*"))


def back_pay(t: Tables, pay_day: int = PAY_DAY) -> DataFrame:
    """What late receipts changed: the total paid, the total due and the difference, for every employee and
    month in which they differ. No pay row counts as 0."""
    rows = paid(pay_history(t, sales_on_pay_day(t.boleta, pay_day), "_on_time"), "_on_time")
    total = lambda on_time: F.max(F.when(F.col("_on_time") == on_time, F.struct("total_haberes")))
    both = rows.groupBy("run_empleado", "anno", "mes").agg(total(True).alias("_paid"), total(False).alias("_due"))
    known = lambda c: F.when(F.col(c).isNull(), money(F.lit(0))).otherwise(F.col(f"{c}.total_haberes"))
    return (both.select("run_empleado", "anno", "mes", known("_paid").alias("pagado"), known("_due").alias("debido"))
            .where(~F.col("pagado").eqNullSafe(F.col("debido"))).withColumn("diferencia", money(F.col("debido") - F.col("pagado"))))


def run_strict_payrolls(t: Tables, out_dir: str) -> DataFrame:
    """Pay every month in which each receipt names a known employee; an unknown one stops its month, as the
    lookup of the employee has no fallback. Returns a row per month with the outcome, the rows paid, the
    unknown employees and the first of them."""
    known = key_lookup(monthly_sales(t.boleta), t.empleado, "run_empleado", "run_empleado", {}, "_n_employee")
    found, unknown = split_strict(cut_lineage(known), "_n_employee")
    month = ["anno", "mes"]
    missed = unknown.groupBy(*month).agg(F.count(F.lit(1)).alias("faltas"), F.min("run_empleado").alias("empleado_falta"))
    stopped = cut_lineage(missed)
    rows = paid(pay_history(t, join_dimension(found, stopped, month, "left_anti")))
    replace_partitions(rows, f"{out_dir}/haberes", month)
    counts = read_stored(t.spark, f"{out_dir}/haberes", rows).groupBy(*month).agg(F.count(F.lit(1)).alias("pagos"))
    return (t.boleta.select(F.year("fecha").alias("anno"), F.month("fecha").alias("mes")).distinct()
            .join(stopped, month, "left").join(counts, month, "left")
            .select(*month, F.when(F.col("faltas") > 0, F.lit("STOPPED")).otherwise(F.lit("COMPLETED")).alias("resultado"),
                    F.coalesce("pagos", F.lit(0)).alias("pagos"), F.coalesce("faltas", F.lit(0)).alias("faltas"), "empleado_falta"))


def report_lines(pay_rows: DataFrame) -> DataFrame:
    """Printable pay lines numbered in ascending employee order."""
    lines = pay_rows.select("run_empleado", concat_text(*PAY_COLUMNS).alias("linea"))
    return assign_sequence(lines, ["run_empleado"], "posicion").select("posicion", "linea")


def run_payroll(t: Tables, out_dir: str, period: str = DEFAULT_PERIOD,
                transport: int = DEFAULT_TRANSPORT, meal: int = DEFAULT_MEAL,
                as_of: dt.date = DEFAULT_AS_OF, boleta: DataFrame | None = None) -> None:
    """Store the month's pay, grade and error rows, replacing only that month."""
    rows = pay(t, period, transport, meal, as_of, boleta=boleta).cache()
    pay_rows = paid(rows)
    p = parse_period(period, "MMYYYY")
    for name, stored in (("haberes", pay_rows), ("calificaciones", grades(pay_rows)), ("errores", pay_errors(rows))):
        replace_period(stored, f"{out_dir}/{name}", {"anno": p.year, "mes": p.month})
    write_lines(report_lines(pay_rows), f"{out_dir}/lineas/periodo={period}", "posicion", "linea")
    rows.unpersist()


# ---------------------------------------------------------------- queries over a table folder

def payroll(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
            transport: int = DEFAULT_TRANSPORT, meal: int = DEFAULT_MEAL,
            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored pay row per employee with receipts in the month."""
    out = run_dir(spark, "payroll")
    run_payroll(Tables(spark, data_dir), out, period, transport, meal, as_of)
    return spark.read.parquet(f"{out}/haberes").select(PAY_COLUMNS)


def payroll_all_employees(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                          transport: int = DEFAULT_TRANSPORT, meal: int = DEFAULT_MEAL,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pay row per employee, those without receipts paid with zero sales."""
    return paid(pay(Tables(spark, data_dir), period, transport, meal, as_of, include_idle=True))


def payroll_rounded_tenure(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Pay rows of the month with years of service rounded instead of truncated (the reading of
    the first version of the routine); everything else as in ``payroll``."""
    return paid(pay(Tables(spark, data_dir), period, tenure_rounding="round"))


def payroll_errors(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Lookup faults of the month's payroll, one per routine and employee."""
    return pay_errors(pay(Tables(spark, data_dir), period))


def payroll_grades(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Salary grade rows of the month's payroll."""
    return grades(paid(pay(Tables(spark, data_dir), period)))


def payroll_report_lines(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Printable pay lines in ascending employee order."""
    return report_lines(payroll(spark, data_dir, period))


def payroll_rerun_after_late_receipts(spark: SparkSession, data_dir: str,
                                      period: str = DEFAULT_PERIOD,
                                      cutoff: dt.date = dt.date(2024, 7, 10)) -> DataFrame:
    """Pay the month with receipts loaded before ``cutoff``, rerun it with all receipts, and
    return the stored pay rows of the month: the rerun replaced the first run's rows."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "payroll_rerun")
    early = t.boleta.where(F.col("registrado") < start_of_day(cutoff))
    run_payroll(t, out, period, boleta=early)
    run_payroll(t, out, period)
    p = parse_period(period, "MMYYYY")
    stored = spark.read.parquet(f"{out}/haberes")
    return (stored.where((F.col("anno") == p.year) & (F.col("mes") == p.month))
            .select(*[F.col(c).cast("int") if c in ("mes", "anno") else F.col(c) for c in PAY_COLUMNS]))


def payroll_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of a payroll run that an unknown employee stops, for every month."""
    return run_strict_payrolls(Tables(spark, data_dir), run_dir(spark, "payroll_strict"))


def payroll_back_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back pay owed for every month because receipts arrived after its pay day."""
    return back_pay(Tables(spark, data_dir))


def employee_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per employee per month over the whole receipt history."""
    return monthly_sales(Tables(spark, data_dir).boleta)


def employee_seniority_rate(spark: SparkSession, data_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whole years of service and seniority rate of every employee, with the band outcome."""
    t = Tables(spark, data_dir)
    rated = with_seniority(t.empleado, t.band_set("antiguedad"), as_of)
    return rated.select("run_empleado", "anios", as_rate("_sen_rate").alias("tasa"),
                        match_code("_n_sen").alias("codigo"))


def employee_education_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education allowance rate of every employee, with the catalogue lookup outcome."""
    t = Tables(spark, data_dir)
    rated = with_education(t.empleado, t.catalog("escolaridad"))
    return rated.select("run_empleado", as_rate("_edu_rate").alias("tasa"),
                        match_code("_n_edu").alias("codigo"))


def employee_education_rate_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education rate per employee with the literal lookup that joins the rate rows with the
    staff: a level shared by several employees has several candidates and pays 0."""
    t = Tables(spark, data_dir)
    rated = with_education(t.empleado, t.catalog("escolaridad"), staff=t.empleado)
    return rated.select("run_empleado", as_rate("_edu_rate").alias("tasa"),
                        match_code("_n_edu").alias("codigo"))


def employee_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee codes 100, 110, 120, ... in ascending national-id order."""
    empleado = Tables(spark, data_dir).empleado.select("run_empleado")
    return assign_sequence(empleado, ["run_empleado"], "codigo_empleado", start=100, step=10)


def receipt_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free running numbers over all receipts in sale order (date, then number)."""
    receipts = unique_receipts(Tables(spark, data_dir).boleta.select("nro_boleta", "fecha"))
    return assign_sequence(receipts, ["fecha", "nro_boleta"], "correlativo")


def busiest_employee(boleta: DataFrame) -> str | None:
    """The employee id holding the most receipt rows (ties: smallest id)."""
    top = (boleta.groupBy("run_empleado").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("run_empleado")).limit(1).collect())
    return top[0]["run_empleado"] if top else None


PERIOD_RECEIPTS_SQL = """
SELECT DISTINCT nro_boleta, fecha, monto_total_boleta
FROM {boleta}
WHERE run_empleado = :run AND fecha >= :start AND fecha < :end
"""


def employee_period_receipts(spark: SparkSession, data_dir: str, run: str | None = None,
                             period: str = "062024") -> DataFrame:
    """Receipts of one employee in one month, selected with bound parameter values."""
    boleta = Tables(spark, data_dir).boleta
    run = busiest_employee(boleta) if run is None else run
    p = parse_period(period, "MMYYYY")
    return spark.sql(PERIOD_RECEIPTS_SQL, args={"run": run, "start": p.start, "end": p.end}, boleta=boleta)


def purge_headcount(empleado: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove employees without a positive base salary; return (remaining rows, head count)."""
    keep = F.coalesce(F.col("sueldo_base") > 0, F.lit(False))
    remaining = delete_where(empleado, ~keep)
    counts = empleado.agg(F.count_if(keep).alias("empleados"), F.count_if(~keep).alias("eliminados"))
    return remaining, counts


def store_headcount_purge(t: Tables, out_dir: str) -> None:
    """Store the remaining employees and the refreshed head count (new snapshot folders)."""
    remaining, counts = purge_headcount(t.empleado)
    remaining.write.mode("overwrite").parquet(f"{out_dir}/empleado")
    counts.write.mode("overwrite").parquet(f"{out_dir}/dotacion")


def employee_headcount_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored head count after removing employees without a positive base salary."""
    out = run_dir(spark, "headcount_purge")
    store_headcount_purge(Tables(spark, data_dir), out)
    return spark.read.parquet(f"{out}/dotacion")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations at the default parameters, used by the tests as an oracle.

_YEARS_OF_SERVICE = ("CAST(trunc(((2024 - year(fecha_contrato)) * 12 + (7 - month(fecha_contrato))"
                     " + (1 - day(fecha_contrato)) / 31.0) / 12) AS BIGINT)")

PAYROLL_SQL = f"""
WITH rec AS (SELECT DISTINCT nro_boleta, run_empleado, monto_total_boleta FROM boleta
             WHERE fecha >= DATE '2024-06-01' AND fecha < DATE '2024-07-01'),
sales AS (SELECT run_empleado, coalesce(sum(monto_total_boleta), 0) AS ventas FROM rec GROUP BY run_empleado),
e AS (SELECT e.*, s.ventas, {_YEARS_OF_SERVICE} AS y FROM empleado e JOIN sales s USING (run_empleado)),
sen AS (SELECT e.run_empleado, count(t.id_tramo) AS n, min(t.valor) AS v FROM e
        LEFT JOIN tramo t ON t.tabla = 'antiguedad' AND e.y BETWEEN t.minimo AND t.maximo GROUP BY e.run_empleado),
edu AS (SELECT e.run_empleado, count(c.codigo) AS n, min(c.tasa) AS v FROM e
        LEFT JOIN catalogo c ON c.tabla = 'escolaridad' AND c.codigo = e.cod_escolaridad GROUP BY e.run_empleado),
com AS (SELECT e.run_empleado, count(t.id_tramo) AS n, min(t.valor) AS v FROM e
        LEFT JOIN tramo t ON t.tabla = 'comision_venta' AND e.ventas BETWEEN t.minimo AND t.maximo
        GROUP BY e.run_empleado),
p AS (SELECT e.run_empleado,
             concat_ws(' ', coalesce(e.nombre, ''), coalesce(e.paterno, ''), coalesce(e.materno, '')) AS nombre,
             e.sueldo_base,
             CAST(round(e.ventas * CASE WHEN sen.n = 1 THEN sen.v * 0.01 ELSE 0 END) AS DECIMAL(18,2)) AS aa,
             CAST(round(e.sueldo_base * CASE WHEN edu.n = 1 THEN edu.v * 0.01 ELSE 0 END) AS DECIMAL(18,2)) AS ae,
             CAST(round(e.ventas * com.v * 0.01) AS DECIMAL(18,2)) AS cm
      FROM e JOIN sen USING (run_empleado) JOIN edu USING (run_empleado) JOIN com USING (run_empleado)
      WHERE com.n = 1)
SELECT 6 AS mes, 2024 AS anno, run_empleado, nombre, sueldo_base, 75000 AS colacion, 60000 AS movilizacion,
       aa AS asig_antiguedad, ae AS asig_escolaridad, cm AS comision,
       sueldo_base + 75000 + 60000 + aa + ae + cm AS total_haberes
FROM p
"""

EMPLOYEE_MONTHLY_SALES_SQL = """
SELECT run_empleado, year(fecha) AS anno, month(fecha) AS mes,
       CAST(coalesce(sum(monto_total_boleta), 0) AS DECIMAL(18,2)) AS ventas, count(*) AS boletas
FROM (SELECT DISTINCT nro_boleta, run_empleado, fecha, monto_total_boleta FROM boleta) GROUP BY ALL
"""

EMPLOYEE_SENIORITY_RATE_SQL = f"""
WITH e AS (SELECT run_empleado, {_YEARS_OF_SERVICE} AS y FROM empleado),
g AS (SELECT e.run_empleado, e.y, count(t.id_tramo) AS n, min(t.valor) AS v FROM e
      LEFT JOIN tramo t ON t.tabla = 'antiguedad' AND e.y BETWEEN t.minimo AND t.maximo GROUP BY e.run_empleado, e.y)
SELECT run_empleado, y AS anios, CAST(CASE WHEN n = 1 THEN v * 0.01 ELSE 0 END AS DECIMAL(9,6)) AS tasa,
       CASE WHEN n = 0 THEN 'NO_DATA_FOUND' WHEN n > 1 THEN 'TOO_MANY_ROWS' END AS codigo
FROM g
"""

EMPLOYEE_EDUCATION_RATE_SQL = """
SELECT e.run_empleado,
       CAST(CASE WHEN count(c.codigo) = 1 THEN min(c.tasa) * 0.01 ELSE 0 END AS DECIMAL(9,6)) AS tasa,
       CASE WHEN count(c.codigo) = 0 THEN 'NO_DATA_FOUND' WHEN count(c.codigo) > 1 THEN 'TOO_MANY_ROWS' END AS codigo
FROM empleado e LEFT JOIN catalogo c ON c.tabla = 'escolaridad' AND c.codigo = e.cod_escolaridad
GROUP BY e.run_empleado
"""

EMPLOYEE_CODES_SQL = """
SELECT run_empleado, 100 + 10 * (row_number() OVER (ORDER BY run_empleado) - 1) AS codigo_empleado FROM empleado
"""

RECEIPT_SEQUENCE_SQL = """
SELECT nro_boleta, fecha, row_number() OVER (ORDER BY fecha, nro_boleta) AS correlativo
FROM (SELECT DISTINCT nro_boleta, fecha FROM boleta)
"""

EMPLOYEE_HEADCOUNT_PURGE_SQL = """
SELECT count(*) FILTER (WHERE sueldo_base > 0) AS empleados,
       count(*) FILTER (WHERE sueldo_base IS NULL OR sueldo_base <= 0) AS eliminados
FROM empleado
"""

PAYROLL_BACK_PAY_SQL = f"""
WITH r AS (SELECT DISTINCT *, date_trunc('month', fecha) AS m FROM boleta),
v AS (SELECT run_empleado, m, 'due' AS v, coalesce(sum(monto_total_boleta), 0) AS ventas FROM r GROUP BY ALL
      UNION ALL SELECT run_empleado, m, 'paid', coalesce(sum(monto_total_boleta), 0) FROM r
      WHERE registrado < m + INTERVAL 1 MONTH + INTERVAL 9 DAY GROUP BY ALL),
p AS (SELECT v.*, e.sueldo_base, (SELECT CASE WHEN count(*) = 1 THEN min(valor) * 0.01 ELSE 0 END FROM tramo
             WHERE tabla = 'antiguedad' AND {_YEARS_OF_SERVICE} BETWEEN minimo AND maximo) AS sen,
             (SELECT CASE WHEN count(*) = 1 THEN min(tasa) * 0.01 ELSE 0 END FROM catalogo
              WHERE tabla = 'escolaridad' AND codigo = e.cod_escolaridad) AS edu,
             (SELECT min(valor) * 0.01 FROM tramo WHERE tabla = 'comision_venta' AND v.ventas BETWEEN minimo AND maximo) AS com
      FROM v JOIN empleado e USING (run_empleado)
      WHERE (SELECT count(*) FROM tramo WHERE tabla = 'comision_venta' AND v.ventas BETWEEN minimo AND maximo) = 1),
t AS (SELECT run_empleado, m, v, sueldo_base + 135000 + round(ventas * sen) + round(sueldo_base * edu) + round(ventas * com) AS total FROM p),
b AS (SELECT run_empleado, m, CASE WHEN count(*) FILTER (v = 'paid') = 0 THEN 0 ELSE max(total) FILTER (v = 'paid') END AS pagado,
             CASE WHEN count(*) FILTER (v = 'due') = 0 THEN 0 ELSE max(total) FILTER (v = 'due') END AS debido
      FROM t GROUP BY ALL)
SELECT run_empleado, year(m) AS anno, month(m) AS mes, pagado, debido, debido - pagado AS diferencia
FROM b WHERE pagado IS DISTINCT FROM debido
"""

PAYROLL_GRADES_SQL = f"""
SELECT mes, anno, run_empleado, total_haberes,
       'Total haberes: ' || rtrim(rtrim(CAST(total_haberes AS VARCHAR), '0'), '.')
       || '. Califica como empleado con salario '
       || CASE WHEN total_haberes BETWEEN 400000 AND 700000 THEN 'bajo'
               WHEN total_haberes BETWEEN 700001 AND 900000 THEN 'medio' ELSE 'alto' END || '.' AS calificacion
FROM ({PAYROLL_SQL})
WHERE total_haberes BETWEEN 400000 AND 700000 OR total_haberes BETWEEN 700001 AND 900000 OR total_haberes > 900000
"""

PAYROLL_ERRORS_SQL = f"""
WITH rec AS (SELECT DISTINCT nro_boleta, run_empleado, monto_total_boleta FROM boleta
             WHERE fecha >= DATE '2024-06-01' AND fecha < DATE '2024-07-01'),
sales AS (SELECT run_empleado, coalesce(sum(monto_total_boleta), 0) AS ventas FROM rec GROUP BY run_empleado),
e AS (SELECT e.*, s.ventas, {_YEARS_OF_SERVICE} AS y FROM empleado e JOIN sales s USING (run_empleado)),
f AS (SELECT 'seniority_rate' AS rutina, e.run_empleado, count(t.id_tramo) AS n FROM e
        LEFT JOIN tramo t ON t.tabla = 'antiguedad' AND e.y BETWEEN t.minimo AND t.maximo GROUP BY e.run_empleado
      UNION ALL SELECT 'education_rate', e.run_empleado, count(c.codigo) FROM e
        LEFT JOIN catalogo c ON c.tabla = 'escolaridad' AND c.codigo = e.cod_escolaridad GROUP BY e.run_empleado
      UNION ALL SELECT 'sales_commission', e.run_empleado, count(t.id_tramo) FROM e
        LEFT JOIN tramo t ON t.tabla = 'comision_venta' AND e.ventas BETWEEN t.minimo AND t.maximo
        GROUP BY e.run_empleado)
SELECT row_number() OVER (ORDER BY run_empleado, rutina) AS id_error, rutina, run_empleado,
       CASE WHEN n = 0 THEN 'NO_DATA_FOUND' ELSE 'TOO_MANY_ROWS' END AS codigo
FROM f WHERE n <> 1
"""

PAYROLL_STRICT_SQL = """
WITH v AS (SELECT run_empleado, year(fecha) AS anno, month(fecha) AS mes, coalesce(sum(monto_total_boleta), 0) AS ventas,
                  run_empleado IN (SELECT run_empleado FROM empleado) AS conocido
           FROM (SELECT DISTINCT * FROM boleta) GROUP BY ALL),
g AS (SELECT anno, mes, count(*) FILTER (NOT conocido) AS faltas, min(run_empleado) FILTER (NOT conocido) AS empleado_falta,
             count(*) FILTER ((SELECT count(*) FROM tramo WHERE tabla = 'comision_venta' AND ventas BETWEEN minimo AND maximo) = 1) AS pagables
      FROM v GROUP BY ALL)
SELECT anno, mes, CASE WHEN faltas > 0 THEN 'STOPPED' ELSE 'COMPLETED' END AS resultado, CASE WHEN faltas > 0 THEN 0 ELSE pagables END AS pagos,
       faltas, empleado_falta
FROM g
"""
