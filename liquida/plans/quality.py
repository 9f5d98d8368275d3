"""Data-quality checks over the settlement tables.

Each check returns the rows a keyed database would have refused: missing required values,
text over its declared byte length, duplicate or NULL keys and orphaned references.
``constraint_summary`` counts all of them per table and rule for a nightly report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.operators.quality import (check_foreign_key, check_max_length, check_not_null,
                                       check_primary_key)
from liquida.sources.tables import Tables

READING_KEY = ["numero_amarre", "rut_socio", "periodo"]
READING_REQUIRED = ["numero_amarre", "rut_socio", "periodo", "consumo_agua", "consumo_luz"]
# Declared byte limits of the member text columns.
MEMBER_TEXT_LIMITS = {"rut_socio": 12, "nombre_socio": 50, "apellido_socio": 50,
                      "direccion_socio": 50, "telefono_socio": 10}


def check_reading_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings missing a required value, one row per missing column."""
    consumo = Tables(spark, data_dir).consumo
    return check_not_null(consumo, READING_REQUIRED, READING_KEY + ["registrado"])


def check_member_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member text values longer than their declared byte limits."""
    return check_max_length(Tables(spark, data_dir).socio, MEMBER_TEXT_LIMITS, ["rut_socio"])


def check_reading_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys (berth, member, period) that are NULL in part or repeated."""
    return check_primary_key(Tables(spark, data_dir).consumo, READING_KEY)


def check_order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered more than once, and whether all their rows are exact copies."""
    orden = Tables(spark, data_dir).orden
    row = F.struct(*[F.col(c) for c in orden.columns])
    return (orden.groupBy("id_orden")
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.min(row).eqNullSafe(F.max(row)).alias("copias_exactas"))
            .where(F.col("filas") > 1))


def check_boat_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boats whose owner is not a member; a boat without owner passes."""
    t = Tables(spark, data_dir)
    orphans = check_foreign_key(t.embarcacion, t.socio, [("rut_socio", "rut_socio")])
    return orphans.select("matricula_embarcacion", "rut_socio")


def check_receipt_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt employee ids naming no employee, with their receipt counts.

    Receipts are counted per employee id first (combined map-side), so only one row per id
    reaches the anti-join, however many receipts the busiest employee holds."""
    t = Tables(spark, data_dir)
    per_id = (t.boleta.where(F.col("run_empleado").isNotNull())
              .groupBy("run_empleado").agg(F.count(F.lit(1)).alias("filas")))
    return check_foreign_key(per_id, t.empleado, [("run_empleado", "run_empleado")])


def _pk_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    return check_primary_key(df, keys).agg(F.coalesce(F.sum("filas"), F.lit(0)).alias("filas"))


def _orphan_rows(child: DataFrame, refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows of ``child`` with at least one non-NULL reference naming no parent (counted once).
    The child is first reduced to its distinct reference tuples with their row counts."""
    cols = [c for c, _, _ in refs]
    grouped = child.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    bad = F.lit(False)
    for i, (c, parent, pcol) in enumerate(refs):
        keys = parent.select(F.col(pcol).alias(c)).distinct().withColumn(f"_ok{i}", F.lit(True))
        grouped = grouped.join(keys, c, "left")
        bad = bad | (F.col(c).isNotNull() & F.col(f"_ok{i}").isNull())
    return grouped.agg(F.coalesce(F.sum(F.when(bad, F.col("_rows"))), F.lit(0)).alias("filas"))


def constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per table and rule (primary_key, foreign_key, not_null), zeros included."""
    t = Tables(spark, data_dir)
    socio, amarre = t.socio, t.amarre
    parts = [
        ("socio", "primary_key", _pk_violations(socio, ["rut_socio"])),
        ("embarcacion", "primary_key", _pk_violations(t.embarcacion, ["matricula_embarcacion"])),
        ("embarcacion", "foreign_key", _orphan_rows(t.embarcacion, [("rut_socio", socio, "rut_socio")])),
        ("amarre", "primary_key", _pk_violations(amarre, ["numero_amarre"])),
        ("amarre", "foreign_key", _orphan_rows(amarre, [("rut_socio", socio, "rut_socio")])),
        ("consumo", "primary_key", _pk_violations(t.consumo, READING_KEY)),
        ("consumo", "foreign_key", _orphan_rows(t.consumo, [("rut_socio", socio, "rut_socio"),
                                                            ("numero_amarre", amarre, "numero_amarre")])),
        ("consumo", "not_null", t.consumo.agg(F.count_if(F.col("consumo_agua").isNull()
                                                         | F.col("consumo_luz").isNull()).alias("filas"))),
        ("vendedor", "primary_key", _pk_violations(t.vendedor, ["numvendedor"])),
        ("orden", "primary_key", _pk_violations(t.orden, ["id_orden"])),
        ("orden", "foreign_key", _orphan_rows(t.orden, [("numvendedor", t.vendedor, "numvendedor")])),
        ("empleado", "primary_key", _pk_violations(t.empleado, ["run_empleado"])),
        ("boleta", "primary_key", _pk_violations(t.boleta, ["nro_boleta"])),
        ("boleta", "foreign_key", _orphan_rows(t.boleta, [("run_empleado", t.empleado, "run_empleado")])),
    ]
    frames = [df.select(F.lit(tabla).alias("tabla"), F.lit(regla).alias("regla"),
                        F.col("filas").cast("bigint").alias("filas")) for tabla, regla, df in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations, used by the tests as an oracle.

READING_KEY_CHECK_SQL = """
SELECT numero_amarre, rut_socio, periodo, count(*) AS filas,
       CASE WHEN numero_amarre IS NULL OR rut_socio IS NULL OR periodo IS NULL THEN 'NULL_KEY' ELSE 'DUPLICATE' END
         AS motivo
FROM consumo GROUP BY numero_amarre, rut_socio, periodo
HAVING count(*) > 1 OR numero_amarre IS NULL OR rut_socio IS NULL OR periodo IS NULL
"""

READING_NOT_NULL_CHECK_SQL = """
SELECT numero_amarre, rut_socio, periodo, registrado, columna FROM (
  SELECT *, 'numero_amarre' AS columna FROM consumo WHERE numero_amarre IS NULL UNION ALL
  SELECT *, 'rut_socio' FROM consumo WHERE rut_socio IS NULL UNION ALL
  SELECT *, 'periodo' FROM consumo WHERE periodo IS NULL UNION ALL
  SELECT *, 'consumo_agua' FROM consumo WHERE consumo_agua IS NULL UNION ALL
  SELECT *, 'consumo_luz' FROM consumo WHERE consumo_luz IS NULL)
"""

MEMBER_TEXT_LENGTH_CHECK_SQL = """
SELECT rut_socio, columna, CAST(bytes AS BIGINT) AS bytes, CAST(limite AS BIGINT) AS limite FROM (
  SELECT rut_socio, 'rut_socio' AS columna, strlen(rut_socio) AS bytes, 12 AS limite FROM socio UNION ALL
  SELECT rut_socio, 'nombre_socio', strlen(nombre_socio), 50 FROM socio UNION ALL
  SELECT rut_socio, 'apellido_socio', strlen(apellido_socio), 50 FROM socio UNION ALL
  SELECT rut_socio, 'direccion_socio', strlen(direccion_socio), 50 FROM socio UNION ALL
  SELECT rut_socio, 'telefono_socio', strlen(telefono_socio), 10 FROM socio)
WHERE bytes > limite
"""

ORDER_KEY_CHECK_SQL = """
SELECT id_orden, count(*) AS filas,
       count(DISTINCT (numvendedor, fec_orden, subtotal, registrado)) = 1 AS copias_exactas
FROM orden GROUP BY id_orden HAVING count(*) > 1
"""

BOAT_OWNER_CHECK_SQL = """
SELECT matricula_embarcacion, rut_socio FROM embarcacion e
WHERE rut_socio IS NOT NULL AND NOT EXISTS (SELECT 1 FROM socio s WHERE s.rut_socio = e.rut_socio)
"""

RECEIPT_EMPLOYEE_CHECK_SQL = """
SELECT run_empleado, count(*) AS filas FROM boleta b
WHERE run_empleado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM empleado e WHERE e.run_empleado = b.run_empleado)
GROUP BY run_empleado
"""
