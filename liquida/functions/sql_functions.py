"""Business lookups as SQL functions.

``register_functions`` makes the settlement lookups callable from SQL: berth count and usage
of a member, the mean reading of a period, and the seniority, education and commission rates.
They are SQL functions whose bodies are scalar subqueries over the tables, so Catalyst
decorrelates a call per row into one aggregation plus a join instead of a query per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liquida.plans.marina import counted_readings
from liquida.sources.tables import Tables

TABLES = ["socio", "amarre", "consumo", "empleado", "tramo", "catalogo"]

FUNCTIONS_SQL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION berth_count(rut STRING) RETURNS BIGINT
       RETURN (SELECT count(*) FROM amarre a WHERE a.rut_socio = rut)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION member_usage(rut STRING, per STRING) RETURNS BIGINT
       RETURN (SELECT coalesce(sum(l.consumo_agua + l.consumo_luz), 0) FROM lectura_contada l
               WHERE l.rut_socio = rut AND l.periodo = per)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION period_mean(per STRING) RETURNS DOUBLE
       RETURN (SELECT coalesce(avg(l.consumo_agua + l.consumo_luz), 0D) FROM lectura_contada l
               WHERE l.periodo = per)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION education_rate(level BIGINT) RETURNS DECIMAL(9,6)
       RETURN (SELECT CASE WHEN count(*) = 1 THEN max(c.tasa) * 0.01 ELSE 0 END FROM catalogo c
               WHERE c.tabla = 'escolaridad' AND c.codigo = level)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION seniority_rate(years BIGINT) RETURNS DECIMAL(9,6)
       RETURN (SELECT CASE WHEN count(*) = 1 THEN max(b.valor) * 0.01 ELSE 0 END FROM tramo b
               WHERE b.tabla = 'antiguedad' AND years BETWEEN b.minimo AND b.maximo)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION commission_rate(amount DECIMAL(18,2)) RETURNS DECIMAL(9,6)
       RETURN (SELECT CASE WHEN count(*) = 1 THEN max(b.valor) * 0.01 ELSE 0 END FROM tramo b
               WHERE b.tabla = 'comision_venta' AND amount BETWEEN b.minimo AND b.maximo)""",
]


def register_functions(spark: SparkSession, data_dir: str) -> None:
    """Register the tables of ``data_dir`` as temporary views and the lookups as SQL functions."""
    t = Tables(spark, data_dir)
    for name in TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    counted_readings(t.consumo).createOrReplaceTempView("lectura_contada")
    for statement in FUNCTIONS_SQL:
        spark.sql(statement)


MEMBER_LOOKUPS_SQL = """
SELECT s.rut_socio,
       :period AS periodo,
       berth_count(s.rut_socio) AS total_amarres,
       member_usage(s.rut_socio, :period) AS consumo,
       period_mean(:period) AS promedio_periodo
FROM socio s
"""

EMPLOYEE_RATES_SQL = """
SELECT e.run_empleado,
       education_rate(e.cod_escolaridad) AS tasa_escolaridad,
       seniority_rate(CAST(months_between(DATE'2024-07-01', e.fecha_contrato, false) / 12 AS BIGINT))
         AS tasa_antiguedad
FROM empleado e
"""


def sql_functions(spark: SparkSession, data_dir: str, period: str = "02-2024") -> DataFrame:
    """Member berth count, usage and the period mean, computed through the SQL functions."""
    register_functions(spark, data_dir)
    return spark.sql(MEMBER_LOOKUPS_SQL, args={"period": period})


def employee_rates_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education and seniority rates of every employee, computed through the SQL functions."""
    register_functions(spark, data_dir)
    return spark.sql(EMPLOYEE_RATES_SQL)
