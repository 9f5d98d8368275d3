"""Loading the raw feeds: validate, quarantine, keep one row per key, store by period.

Readings and receipts arrive with exact repeats, late corrections and rows naming unknown
berths, members or employees. Loads keep the good rows (one per key), quarantine the rest
with a reason, and store both partitioned by period. Partitions are replaced as a whole, so a
rerun or a restart after a failure neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.functions.expressions import PERIOD_LABEL_PATTERN
from liquida.operators.dedup import latest_per_key, repeat_rows, row_copies
from liquida.operators.errors import number_errors
from liquida.operators.joins import by_sorting, join_dimension
from liquida.operators.lookups import DUPLICATE_KEY
from liquida.operators.quality import insert_or_reject, mark_winners
from liquida.session import cut_lineage, run_dir
from liquida.sources.sinks import read_stored, replace_partitions, replace_table
from liquida.sources.tables import Tables, read_text_rows

READING_KEY = ["numero_amarre", "rut_socio", "periodo"]
READING_ORDER = ["registrado", "consumo_agua", "consumo_luz"]


def _known(keys: DataFrame, column: str, flag: str) -> DataFrame:
    return keys.select(column).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _mark_unknown(rows: DataFrame, known: DataFrame, column: str, flag: str) -> DataFrame:
    """``rows`` with boolean ``flag``: whether ``column`` is NULL or no value of it in ``known``.

    Every value is looked up once, however many rows have it, and rows meet only the values not found."""
    used = rows.select(column).where(F.col(column).isNotNull()).distinct()
    missing = cut_lineage(used.join(by_sorting(known.select(column)), [column], "left_anti"))
    absent = F.col(column).isNull()
    if missing.isEmpty():
        return rows.withColumn(flag, absent)
    marked = join_dimension(rows, missing.withColumn("_missing", F.lit(True)), [column], "left")
    return marked.select(*rows.columns, (absent | F.col("_missing").isNotNull()).alias(flag))


def reading_checks(t: Tables) -> DataFrame:
    """Raw readings with ``motivo``: the first failing check, NULL when the row passes."""
    consumo = t.consumo
    checked = _mark_unknown(consumo, t.amarre, "numero_amarre", "_no_berth")
    checked = _mark_unknown(checked, t.socio, "rut_socio", "_no_member")
    reason = (F.when(F.col("consumo_agua").isNull() | F.col("consumo_luz").isNull(), F.lit("NULL_VALUE"))
              .when(~F.coalesce(F.col("periodo").rlike(PERIOD_LABEL_PATTERN), F.lit(False)), F.lit("BAD_PERIOD"))
              .when(F.col("_no_berth"), F.lit("UNKNOWN_BERTH"))
              .when(F.col("_no_member"), F.lit("UNKNOWN_MEMBER")))
    return checked.select(*consumo.columns, reason.alias("motivo"))


def _passing(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("motivo").isNull()).drop("motivo")


def kept_readings(checked: DataFrame) -> DataFrame:
    """The latest passing row of every key."""
    return latest_per_key(_passing(checked), READING_KEY, READING_ORDER)


def rejected_readings(checked: DataFrame, kept: DataFrame) -> DataFrame:
    """Every checked row that is not in ``kept``, with the reason."""
    marked = mark_winners(row_copies(_passing(checked), "_copies"), kept, READING_KEY, "_kept")
    extra = marked.withColumn("_times", F.col("_copies") - F.when(F.col("_kept"), 1).otherwise(0))
    superseded = repeat_rows(extra, "_times").select(
        *kept.columns, F.when(F.col("_kept"), F.lit("DUPLICATE")).otherwise(F.lit("SUPERSEDED")).alias("motivo"))
    return checked.where(F.col("motivo").isNotNull()).unionByName(superseded)


def ingest_readings(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(kept readings, one per key: the latest passing row; every other raw row with a reason)."""
    checked = reading_checks(t)
    kept = kept_readings(checked)
    return kept, rejected_readings(checked, kept)


def store_readings(t: Tables, out_dir: str) -> None:
    """Store kept readings by period and the quarantine by period, replacing all that was stored."""
    checked = reading_checks(t)
    replace_partitions(kept_readings(checked), f"{out_dir}/consumo", ["periodo"])
    # Read back, so that the rows to keep are chosen once.
    kept = read_stored(t.spark, f"{out_dir}/consumo", t.consumo).select(t.consumo.columns)
    rejects = rejected_readings(checked, kept)
    replace_partitions(rejects.withColumn("periodo_carga", F.coalesce("periodo", F.lit("sin_periodo"))),
                         f"{out_dir}/consumo_rechazos", ["periodo_carga"])


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored validated readings, one per berth, member and period."""
    t, out = Tables(spark, data_dir), run_dir(spark, "readings_ingest")
    store_readings(t, out)
    return read_stored(spark, f"{out}/consumo", t.consumo).select(t.consumo.columns)


def reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw reading not kept by the load, with the reason."""
    return ingest_readings(Tables(spark, data_dir))[1]


def store_reading_batch(consumo: DataFrame, out_dir: str, target: DataFrame | None = None) -> None:
    """Append accepted readings to the keyed table and rejects to the error log, whose ids go on without gaps.

    ``target`` defaults to the keyed table as stored so far."""
    spark = consumo.sparkSession
    if target is None:
        target = read_stored(spark, f"{out_dir}/consumo", consumo)
    # Stored first: the tables they read are appended to below.
    accepted, rejected = map(cut_lineage, insert_or_reject(consumo, READING_KEY, READING_ORDER, target))
    accepted.write.mode("append").parquet(f"{out_dir}/consumo")
    errors = rejected.select(*READING_KEY, "registrado", "consumo_agua", F.lit(DUPLICATE_KEY).alias("codigo"))
    log = read_stored(spark, f"{out_dir}/errores", errors.withColumn("id_error", F.lit(0).cast("bigint")))
    last = log.agg(F.max("id_error")).first()[0] or 0
    number_errors(errors, READING_KEY + ["registrado"], last).write.mode("append").parquet(f"{out_dir}/errores")


def reading_insert_or_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all readings into an empty keyed table in one batch: per key the first by load time (ties:
    smaller water) is stored, every other one logged. One row per reading with its outcome."""
    consumo, out = Tables(spark, data_dir).consumo, run_dir(spark, "reading_insert")
    store_reading_batch(consumo, out)
    cols = READING_KEY + ["registrado", "consumo_agua"]
    return (spark.read.parquet(f"{out}/consumo").select(*cols, F.lit("ACCEPTED").alias("resultado"))
            .unionByName(spark.read.parquet(f"{out}/errores").select(*cols, F.col("codigo").alias("resultado"))))


def receipt_checks(t: Tables) -> DataFrame:
    """Raw receipts with ``motivo``: NULL_AMOUNT or UNKNOWN_EMPLOYEE, NULL when the row passes."""
    boleta = t.boleta
    checked = join_dimension(boleta, _known(t.empleado, "run_empleado", "_known"), ["run_empleado"], "left")
    reason = (F.when(F.col("monto_total_boleta").isNull(), F.lit("NULL_AMOUNT"))
              .when(F.col("_known").isNull(), F.lit("UNKNOWN_EMPLOYEE")))
    return checked.select(*boleta.columns, reason.alias("motivo"))


def ingest_receipts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(accepted receipts, one per number; quarantined rows with their reason)."""
    checked = receipt_checks(t)
    cols = [c for c in checked.columns if c != "motivo"]
    accepted = checked.where(F.col("motivo").isNull()).select(*cols).dropDuplicates(["nro_boleta"])
    return accepted, checked.where(F.col("motivo").isNotNull())


def store_receipts(t: Tables, out_dir: str) -> None:
    """Store receipts by month of sale and the quarantine, replacing all that was stored."""
    accepted, quarantine = ingest_receipts(t)
    month = F.date_format("fecha", "yyyy-MM")
    replace_partitions(accepted.withColumn("mes", month), f"{out_dir}/boleta", ["mes"])
    replace_partitions(quarantine.withColumn("mes", F.coalesce(month, F.lit("sin_fecha"))),
                         f"{out_dir}/boleta_rechazos", ["mes"])


def receipts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored valid receipts of known employees, one per receipt number."""
    t, out = Tables(spark, data_dir), run_dir(spark, "receipts_ingest")
    store_receipts(t, out)
    return read_stored(spark, f"{out}/boleta", t.boleta).select(t.boleta.columns)


TEXT_RECEIPT = ["nro_boleta", "run_empleado", "fecha", "monto_total_boleta"]


def load_receipts_text(spark: SparkSession, path: str, out_dir: str) -> None:
    """Load a text export of receipts (number;employee;day-month-year;amount): lines whose values convert are
    stored as typed receipts, the others in quarantine with their text and the first fault."""
    rows = read_text_rows(spark, path, "boleta", TEXT_RECEIPT)
    reason = F.when(F.array_contains("fallas", "fecha"), "BAD_DATE").when(F.size("fallas") > 0, "BAD_NUMBER")
    rows = rows.withColumn("motivo", reason)
    replace_table(rows.where("motivo IS NULL").select(TEXT_RECEIPT), f"{out_dir}/boleta")
    replace_table(rows.where("motivo IS NOT NULL").drop("fallas"), f"{out_dir}/boleta_rechazos")


def loaded_receipts_text(spark: SparkSession, out_dir: str) -> DataFrame:
    """A row per line of the last load, faulty ones with their reason."""
    good = spark.read.parquet(f"{out_dir}/boleta").withColumn("motivo", F.lit(None).cast("string"))
    return good.unionByName(spark.read.parquet(f"{out_dir}/boleta_rechazos").drop("linea"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations, used by the tests as an oracle.

READINGS_INGEST_SQL = """
WITH ok AS (SELECT DISTINCT c.* FROM consumo c
            WHERE consumo_agua IS NOT NULL AND consumo_luz IS NOT NULL
              AND coalesce(regexp_full_match(periodo, '(0[1-9]|1[0-2])-[0-9]{4}'), false)
              AND numero_amarre IN (SELECT numero_amarre FROM amarre)
              AND rut_socio IN (SELECT rut_socio FROM socio))
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY numero_amarre, rut_socio, periodo
                               ORDER BY registrado DESC, consumo_agua DESC, consumo_luz DESC) AS rn FROM ok)
WHERE rn = 1
"""

FIRST_READING_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY numero_amarre, rut_socio, periodo
                               ORDER BY registrado, consumo_agua, consumo_luz NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM consumo))
WHERE rn = 1
"""

RECEIPTS_INGEST_SQL = """
SELECT DISTINCT b.* FROM boleta b
WHERE b.monto_total_boleta IS NOT NULL AND b.run_empleado IN (SELECT run_empleado FROM empleado)
"""

READING_INSERT_OR_REJECT_SQL = """
SELECT numero_amarre, rut_socio, periodo, registrado, consumo_agua,
       CASE WHEN row_number() OVER (PARTITION BY numero_amarre, rut_socio, periodo
                                    ORDER BY registrado, consumo_agua, consumo_luz NULLS FIRST) = 1
            THEN 'ACCEPTED' ELSE 'DUPLICATE_KEY' END AS resultado
FROM consumo
"""

READING_REJECTS_SQL = """
WITH chk AS (
  SELECT c.*, CASE
      WHEN consumo_agua IS NULL OR consumo_luz IS NULL THEN 'NULL_VALUE'
      WHEN NOT coalesce(regexp_full_match(periodo, '(0[1-9]|1[0-2])-[0-9]{4}'), false) THEN 'BAD_PERIOD'
      WHEN NOT EXISTS (SELECT 1 FROM amarre a WHERE a.numero_amarre = c.numero_amarre) THEN 'UNKNOWN_BERTH'
      WHEN NOT EXISTS (SELECT 1 FROM socio s WHERE s.rut_socio = c.rut_socio) THEN 'UNKNOWN_MEMBER'
    END AS motivo
  FROM consumo c),
ranked AS (
  SELECT *, row_number() OVER w AS rn,
         first_value((consumo_agua, consumo_luz, registrado)) OVER w AS kept
  FROM chk WHERE motivo IS NULL
  WINDOW w AS (PARTITION BY numero_amarre, rut_socio, periodo
               ORDER BY registrado DESC, consumo_agua DESC, consumo_luz DESC))
SELECT numero_amarre, rut_socio, periodo, consumo_agua, consumo_luz, registrado, motivo FROM chk
WHERE motivo IS NOT NULL
UNION ALL
SELECT numero_amarre, rut_socio, periodo, consumo_agua, consumo_luz, registrado,
       CASE WHEN (consumo_agua, consumo_luz, registrado) = kept THEN 'DUPLICATE' ELSE 'SUPERSEDED' END
FROM ranked WHERE rn > 1
"""
