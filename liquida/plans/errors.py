"""Error logs over the seller, payroll and marina runs, with gap-free ids.

``error_log_merge`` numbers the faults of one run each. The journal goes on from run to run: each
run's errors get the range of ids after the last one, and a run that is already in it is not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.functions.expressions import PERIOD_LABEL_PATTERN, stamp_context
from liquida.operators.errors import max_id, number_errors
from liquida.operators.joins import join_dimension
from liquida.operators.lookups import band_lookup
from liquida.plans import marina, payroll, sales
from liquida.session import run_dir
from liquida.sources.commits import CommittedTables
from liquida.sources.sinks import read_stored
from liquida.sources.tables import Tables

LOG_COLUMNS = ["origen", "rutina", "clave", "codigo"]


def merged_faults(t: Tables) -> DataFrame:
    """Faults of the three runs at their default parameters, unnumbered."""
    seller = sales.settlement_faults(sales.settle(t)).select(
        F.lit("seller_settlement").alias("origen"), "rutina", F.col("clave").cast("string").alias("clave"), "codigo")
    pay = payroll.pay_faults(payroll.pay(t)).select(
        F.lit("payroll").alias("origen"), "rutina", F.col("run_empleado").alias("clave"), "codigo")
    member = marina.first_run_faults(t).select(
        F.lit("member_report").alias("origen"), "rutina", F.col("rut_socio").alias("clave"), "codigo")
    return seller.unionByName(pay).unionByName(member)


def append_error_log(faults: DataFrame, path: str) -> None:
    """Append faults to the shared log, numbering them after the highest stored id."""
    shape = faults.select(F.lit(None).cast("bigint").alias("id_error"), *faults.columns)
    stored = read_stored(faults.sparkSession, path, shape)
    number_errors(faults, ["origen", "clave", "rutina"], after=max_id(stored)).write.mode("append").parquet(path)


def error_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three runs' errors in one stored log, ids by origin, key, then routine."""
    path = run_dir(spark, "error_log")
    append_error_log(merged_faults(Tables(spark, data_dir)), path)
    return spark.read.parquet(path)


JOURNAL = ("id_error bigint, proceso string, periodo string, rutina string, clave string, codigo string, usuario string, "
           "registrado timestamp, mensaje string")
RUN = ["proceso", "periodo"]


def faults_of_all_months(t: Tables) -> DataFrame:
    """Faults of the three settlements for every month that their tables have, unnumbered, in one pass each."""
    month = F.format_string("%02d-%04d", "mes", "anno").alias("periodo")
    shape = lambda process, period, key: [F.lit(process).alias("proceso"), period, "rutina", F.col(key).cast("string").alias("clave"), "codigo", "mensaje"]
    seller = sales.settlement_faults(sales.settle(t, None), "anno", "mes").select(*shape("seller_settlement", month, "clave"))
    pay = payroll.pay_faults(payroll.pay_history(t, payroll.monthly_sales(t.boleta)), "anno", "mes").select(*shape("payroll", month, "run_empleado"))
    summaries = marina.member_summary_all_periods(t).where(F.col("periodo_consulta").rlike(PERIOD_LABEL_PATTERN))
    graded = band_lookup(summaries, "total_consumo_agua_luz", t.band_set(marina.USAGE_BANDS), ["etiqueta"], "_n")
    member = marina.grade_faults(graded).select(*shape("member_report", F.col("periodo_consulta").alias("periodo"), "rut_socio"))
    return seller.unionByName(pay).unionByName(member)


def journal_errors(faults: DataFrame, journal: CommittedTables, user: str | None = None) -> None:
    """Add the errors of new runs to the journal, in order of year, month, process, key and routine, each with
    who ran the job and when. The journal changes as a whole, so a run that stops midway can be repeated."""
    stored = journal.read("errores", JOURNAL)
    fresh = join_dimension(faults, stored.select(RUN).distinct(), RUN, "left_anti")
    order = [F.substring("periodo", 4, 4), F.substring("periodo", 1, 2), "proceso", "clave", "rutina"]
    numbered = stamp_context(number_errors(fresh, order, after=max_id(stored)), user=user)
    change = journal.change()
    change.append("errores", numbered.withColumnRenamed("registrado_en", "registrado").selectExpr(*[c.split()[0] for c in JOURNAL.split(", ")]))
    change.commit()


def error_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored journal after the settlement runs of all months."""
    journal = CommittedTables(spark, run_dir(spark, "error_journal"))
    journal_errors(faults_of_all_months(Tables(spark, data_dir)), journal)
    return journal.read("errores", JOURNAL)


# Independent formulation (DuckDB) without who, when and message, used by the tests as an oracle.
ERROR_JOURNAL_SQL = f"""
WITH o AS (SELECT DISTINCT id_orden, numvendedor, subtotal, strftime(fec_orden, '%m-%Y') AS periodo FROM orden),
s AS (SELECT o.*, (SELECT count(*) FROM catalogo WHERE tabla = 'estado_vendedor' AND codigo = v.id_status) AS status_commission,
             (SELECT count(*) FROM catalogo WHERE tabla = 'tienda' AND codigo = v.id_tienda) AS store_address,
             (SELECT count(*) FROM tramo WHERE tabla = 'asignacion_orden' AND coalesce(o.subtotal, 0) BETWEEN minimo AND maximo) AS order_allowance
      FROM o JOIN vendedor v USING (numvendedor)),
p AS (SELECT e.*, v.periodo, v.ventas FROM empleado e JOIN (
        SELECT run_empleado, strftime(fecha, '%m-%Y') AS periodo, coalesce(sum(monto_total_boleta), 0) AS ventas
        FROM (SELECT DISTINCT * FROM boleta) GROUP BY ALL) v USING (run_empleado)),
q AS (SELECT *, (SELECT count(*) FROM tramo WHERE tabla = 'antiguedad' AND {payroll._YEARS_OF_SERVICE} BETWEEN minimo AND maximo) AS seniority_rate,
             (SELECT count(*) FROM catalogo WHERE tabla = 'escolaridad' AND codigo = cod_escolaridad) AS education_rate,
             (SELECT count(*) FROM tramo WHERE tabla = 'comision_venta' AND ventas BETWEEN minimo AND maximo) AS sales_commission FROM p),
u AS (SELECT rut_socio, periodo, coalesce(sum(consumo_agua + consumo_luz), 0) AS uso FROM ({marina.COUNTED_READINGS_SQL}) GROUP BY ALL),
m AS (SELECT c.periodo, s.rut_socio, coalesce(u.uso, 0) AS uso
      FROM (SELECT DISTINCT periodo FROM consumo WHERE regexp_full_match(periodo, '(0[1-9]|1[0-2])-[0-9]{{4}}')) c CROSS JOIN socio s
      LEFT JOIN u ON u.rut_socio = s.rut_socio AND u.periodo = c.periodo),
f AS (SELECT 'seller_settlement' AS proceso, periodo, rutina, CAST(id_orden AS VARCHAR) AS clave, n
      FROM (SELECT * FROM s WHERE status_commission > 0) UNPIVOT (n FOR rutina IN (status_commission, store_address, order_allowance))
      UNION ALL SELECT 'payroll', periodo, rutina, run_empleado, n FROM q UNPIVOT (n FOR rutina IN (seniority_rate, education_rate, sales_commission))
      UNION ALL SELECT 'member_report', periodo, 'usage_grade', rut_socio,
                       (SELECT count(*) FROM tramo WHERE tabla = 'consumo_socio' AND uso BETWEEN minimo AND maximo) FROM m)
SELECT row_number() OVER (ORDER BY periodo[4:], periodo[:2], proceso, clave, rutina) AS id_error, proceso, periodo, rutina, clave,
       CASE WHEN n = 0 THEN 'NO_DATA_FOUND' ELSE 'TOO_MANY_ROWS' END AS codigo
FROM f WHERE n <> 1
"""
