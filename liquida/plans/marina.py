"""Marina member report: tenure, boats, berths and monthly water plus power usage.

For a period (``MM-YYYY``) every member gets one summary row: years since joining, number of
boats and berths registered to them, their water + power usage in the month, and whether
that usage is above, below or equal to the period's mean reading. Each newly stored summary
also gets a usage grade from the ``consumo_socio`` bands; a member whose usage matches no
band or several is logged as an error instead. A member already summarised for the period is
not stored again and gets a ``DUPLICATE_KEY`` error, so rerunning a period never changes it.

Readings (``consumo``) arrive dirty: exact repeats count once, and among readings of the same
berth, member and period only the latest loaded (ties: larger water) counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liquida.functions.expressions import (PERIOD_LABEL_PATTERN, concat_text, following_month_day, stamp_context, start_of_day,
                                           tenure_years)
from liquida.operators.dedup import latest_per_key
from liquida.operators.errors import number_errors
from liquida.operators.joins import by_sorting, join_dimension
from liquida.operators.lookups import DUPLICATE_KEY, band_lookup, match_code, strict_value
from liquida.operators.quality import insert_or_reject
from liquida.operators.runs import missing_stretches
from liquida.session import cut_lineage, run_dir
from liquida.sources.commits import Change, CommittedTables
from liquida.sources.tables import Tables

DEFAULT_PERIOD = "02-2024"
DEFAULT_AS_OF = dt.date(2024, 7, 1)
READING_KEY = ["numero_amarre", "rut_socio", "periodo"]
USAGE_BANDS = "consumo_socio"
BOAT_BANDS = "embarcaciones_socio"

# Relation of a member's usage to the period mean.
ABOVE, BELOW, EQUAL = "Mayor al promedio", "Menor al promedio", "Igual al promedio"

SUMMARY_COLUMNS = ["rut_socio", "periodo_consulta", "antiguedad", "total_embarcaciones",
                   "total_amarres", "total_consumo_agua_luz", "relacion_consumo_promedio"]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("rut_socio", T.StringType()), T.StructField("periodo_consulta", T.StringType()),
    T.StructField("antiguedad", T.LongType()), T.StructField("total_embarcaciones", T.LongType()),
    T.StructField("total_amarres", T.LongType()), T.StructField("total_consumo_agua_luz", T.LongType()),
    T.StructField("relacion_consumo_promedio", T.StringType())])
GRADE_SCHEMA = T.StructType([
    T.StructField("rut_socio", T.StringType()), T.StructField("periodo_consulta", T.StringType()),
    T.StructField("total_consumo", T.LongType()), T.StructField("calificacion", T.StringType())])
ERROR_SCHEMA = T.StructType([
    T.StructField("id_error", T.LongType()), T.StructField("rutina", T.StringType()),
    T.StructField("rut_socio", T.StringType()), T.StructField("periodo_consulta", T.StringType()),
    T.StructField("codigo", T.StringType()), T.StructField("mensaje", T.StringType())])


# ---------------------------------------------------------------- readings

def counted_readings(consumo: DataFrame) -> DataFrame:
    """One reading per (berth, member, period): the latest loaded, ties to larger water."""
    return latest_per_key(consumo, READING_KEY, ["registrado", "consumo_agua", "consumo_luz"])


def reading_total() -> Column:
    """Water + power of one reading; NULL when either part is missing."""
    return F.col("consumo_agua") + F.col("consumo_luz")


def member_period_usage(readings: DataFrame) -> DataFrame:
    """Per (member, period): usage (a reading with a NULL part adds nothing) and reading count."""
    return readings.groupBy("rut_socio", "periodo").agg(
        F.coalesce(F.sum(reading_total()), F.lit(0)).cast("bigint").alias("consumo_total"),
        F.count(F.lit(1)).alias("lecturas"))


def period_usage_average(readings: DataFrame) -> DataFrame:
    """Per period: complete readings, their summed usage and the mean per reading (0 if none)."""
    stats = readings.groupBy("periodo").agg(
        F.count(reading_total()).alias("lecturas"),
        F.coalesce(F.sum(reading_total()), F.lit(0)).cast("bigint").alias("suma"))
    return stats.withColumn("promedio", F.when(F.col("lecturas") > 0,
                                               F.col("suma") / F.col("lecturas")).otherwise(F.lit(0.0)))


def relation_to_mean(usage: Column, readings: Column, total: Column) -> Column:
    """Compare ``usage`` with ``total / readings`` exactly, as ``usage * readings`` vs ``total``."""
    lhs = F.when(readings > 0, usage.cast("decimal(38,0)") * readings).otherwise(usage)
    rhs = F.when(readings > 0, total).otherwise(F.lit(0))
    return F.when(lhs > rhs, F.lit(ABOVE)).when(lhs < rhs, F.lit(BELOW)).otherwise(F.lit(EQUAL))


# ---------------------------------------------------------------- summaries

def _members(t: Tables, as_of: dt.date) -> DataFrame:
    return t.socio.select("rut_socio", tenure_years(as_of, "fecha_ingreso").alias("antiguedad"))


def _counts(t: Tables) -> tuple[DataFrame, DataFrame]:
    boats = t.embarcacion.groupBy("rut_socio").agg(F.count(F.lit(1)).alias("total_embarcaciones"))
    berths = t.amarre.groupBy("rut_socio").agg(F.count(F.lit(1)).alias("total_amarres"))
    return boats, berths


def member_summary(t: Tables, period: str = DEFAULT_PERIOD, as_of: dt.date = DEFAULT_AS_OF,
                   consumo: DataFrame | None = None) -> DataFrame:
    """One summary row per member for ``period`` (``consumo`` overrides the readings table)."""
    raw = t.consumo if consumo is None else consumo
    readings = counted_readings(raw.where(F.col("periodo") == F.lit(period)))
    usage = readings.groupBy("rut_socio").agg(
        F.coalesce(F.sum(reading_total()), F.lit(0)).cast("bigint").alias("total_consumo_agua_luz"))
    stats = readings.agg(F.struct(F.count(reading_total()).alias("n"),
                                  F.coalesce(F.sum(reading_total()), F.lit(0)).alias("s")).alias("st"))
    mean = stats.select("st").scalar()
    boats, berths = _counts(t)
    summary = (_members(t, as_of)
               .join(boats, "rut_socio", "left")
               .join(berths, "rut_socio", "left")
               .join(usage, "rut_socio", "left"))
    used = F.coalesce(F.col("total_consumo_agua_luz"), F.lit(0)).cast("bigint")
    return summary.select(
        "rut_socio", F.lit(period).alias("periodo_consulta"), "antiguedad",
        F.coalesce("total_embarcaciones", F.lit(0)).alias("total_embarcaciones"),
        F.coalesce("total_amarres", F.lit(0)).alias("total_amarres"),
        used.alias("total_consumo_agua_luz"),
        relation_to_mean(used, mean["n"], mean["s"]).alias("relacion_consumo_promedio"))


def member_summary_all_periods(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Backfill: one summary per (member, period present in the readings), each period with its
    own mean. The period list is bounded by the calendar span, so it travels as one array."""
    readings = counted_readings(t.consumo)
    periods = readings.agg(F.sort_array(F.collect_set("periodo"))).scalar()
    usage = member_period_usage(readings).select(
        "rut_socio", F.col("periodo").alias("periodo_consulta"),
        F.col("consumo_total").alias("total_consumo_agua_luz"))
    means = period_usage_average(readings).select(
        F.col("periodo").alias("periodo_consulta"), F.col("lecturas").alias("_n"), F.col("suma").alias("_s"))
    boats, berths = _counts(t)
    members = (_members(t, as_of)
               .join(boats, "rut_socio", "left")
               .join(berths, "rut_socio", "left")
               .withColumn("periodo_consulta", F.explode(periods)))
    # Every member in every period: many rows of a table that looks small.
    summary = join_dimension(by_sorting(members).join(usage, ["rut_socio", "periodo_consulta"], "left"),
                             means, ["periodo_consulta"], "left")
    used = F.coalesce(F.col("total_consumo_agua_luz"), F.lit(0)).cast("bigint")
    return summary.select(
        "rut_socio", "periodo_consulta", "antiguedad",
        F.coalesce("total_embarcaciones", F.lit(0)).alias("total_embarcaciones"),
        F.coalesce("total_amarres", F.lit(0)).alias("total_amarres"),
        used.alias("total_consumo_agua_luz"),
        relation_to_mean(used, F.coalesce("_n", F.lit(0)), F.coalesce("_s", F.lit(0)))
        .alias("relacion_consumo_promedio"))


# Day of the following month on which a period's summaries are issued.
REPORT_DAY = 10


def report_corrections(t: Tables, report_day: int = REPORT_DAY) -> DataFrame:
    """Summaries that readings loaded after ``report_day`` have made wrong: usage, relation and grade of a member
    and period as issued and as they are now. One pass over the readings yields both, as the counted reading
    of a berth may be another one now. A member whose own usage is the same can still change sides of the mean."""
    readings = t.consumo.where(F.col("periodo").rlike(PERIOD_LABEL_PATTERN))
    early = F.col("registrado") < following_month_day(F.to_date(F.concat(F.lit("01-"), "periodo"), "dd-MM-yyyy"), report_day)
    latest = F.struct("registrado", "consumo_agua", "consumo_luz")
    counted = readings.groupBy(READING_KEY).agg(F.max(F.when(early, latest)).alias("_issued"), F.max(latest).alias("_now"))
    total = lambda v: F.col(f"{v}.consumo_agua") + F.col(f"{v}.consumo_luz")
    versions = ["_issued", "_now"]
    # The sums of a member and of its period come from one grouped table.
    usage = cut_lineage(counted.groupBy("rut_socio", "periodo").agg(*[a for v in versions for a in (
        F.coalesce(F.sum(total(v)), F.lit(0)).cast("bigint").alias(f"{v}_use"), F.count(total(v)).alias(f"{v}_n"))]))
    means = cut_lineage(usage.groupBy("periodo").agg(*[a for v in versions for a in (
        F.sum(f"{v}_use").alias(f"{v}_sum"), F.sum(f"{v}_n").alias(f"{v}_readings"))]))
    periods = means.agg(F.sort_array(F.collect_set("periodo"))).scalar()  # at most one for each month of the calendar
    rows = t.socio.select("rut_socio", F.explode(periods).alias("periodo")).join(usage, ["rut_socio", "periodo"], "left")
    rows = join_dimension(rows, means, ["periodo"])
    for v in versions:
        used = F.coalesce(f"{v}_use", F.lit(0))
        rows = rows.withColumn(f"{v}_use", used).withColumn(f"{v}_side", relation_to_mean(F.col(f"{v}_use"), F.col(f"{v}_readings"), F.col(f"{v}_sum")))
    rows = rows.where((F.col("_issued_use") != F.col("_now_use")) | (F.col("_issued_side") != F.col("_now_side")))
    for v in versions:
        rows = band_lookup(rows, f"{v}_use", t.band_set(USAGE_BANDS), ["etiqueta"], f"{v}_bands", prefix=v)
    return rows.select("rut_socio", F.col("periodo").alias("periodo_consulta"), *[F.col(f"{v}{c}").alias(f"{name}_{when}") for c, name in (
        ("_use", "consumo"), ("_side", "relacion"), ("etiqueta", "calificacion")) for v, when in zip(
            versions, ("emitido" if name == "consumo" else "emitida", "actual"))])


def boat_class(t: Tables) -> DataFrame:
    """Boat-count class per member from the ``embarcaciones_socio`` bands, with the outcome."""
    boats, _ = _counts(t)
    members = (t.socio.select("rut_socio").join(boats, "rut_socio", "left")
               .select("rut_socio", F.coalesce("total_embarcaciones", F.lit(0)).alias("embarcaciones")))
    graded = band_lookup(members, "embarcaciones", t.band_set(BOAT_BANDS), ["etiqueta"], "_n")
    return graded.select("rut_socio", "embarcaciones", F.col("etiqueta").alias("clase"),
                         match_code("_n").alias("codigo"))


# ---------------------------------------------------------------- runs against stored tables

@dataclass
class ReportState:
    """The stored report tables: summaries, grades and the error log."""

    summary: DataFrame
    grades: DataFrame
    errors: DataFrame

    @staticmethod
    def empty(spark: SparkSession) -> "ReportState":
        return ReportState(spark.createDataFrame([], SUMMARY_SCHEMA),
                           spark.createDataFrame([], GRADE_SCHEMA),
                           spark.createDataFrame([], ERROR_SCHEMA))


@dataclass
class ReportRun:
    """What one run adds to the stored tables; ``faults`` are its error rows before numbering."""

    summary: DataFrame
    grades: DataFrame
    faults: DataFrame

    def errors(self, after: int | Column = 0) -> DataFrame:
        """The faults numbered after id ``after``, in ascending member order."""
        return number_errors(self.faults, ["rut_socio", "periodo_consulta", "rutina"], after=after)


def duplicate_message(rut: Column, period: Column) -> Column:
    return concat_text(F.lit("Resumen socio "), rut, F.lit(" en el periodo "), period,
                       F.lit(" ya ha sido emitido"), sep="")


def grade_faults(graded: DataFrame) -> DataFrame:
    """Summaries whose usage matches no grade band or several, as unnumbered error rows."""
    return graded.where(F.col("_n") != 1).select(
        F.lit("usage_grade").alias("rutina"), "rut_socio", "periodo_consulta",
        match_code("_n").alias("codigo"),
        concat_text(F.lit("Consumo "), F.col("total_consumo_agua_luz"),
                    F.lit(" sin tramo de calificación único"), sep="").alias("mensaje"))


def report_run(summary: DataFrame, bands: DataFrame, prior: ReportState | None,
               on_error: str = "log") -> ReportRun:
    """Insert ``summary`` rows into ``prior`` (``None``: nothing stored yet): new (member,
    period) keys are stored and graded, keys already stored (or repeated in the batch) become
    ``DUPLICATE_KEY`` errors. A usage matching no grade band or several is logged as an error
    (``on_error="log"``) or stops the run (``on_error="raise"``)."""
    key = ["rut_socio", "periodo_consulta"]
    stored = None if prior is None else prior.summary
    accepted, rejected = insert_or_reject(summary, key, ["total_consumo_agua_luz"], stored)
    graded = band_lookup(accepted, "total_consumo_agua_luz", bands, ["etiqueta"], "_n")
    if on_error not in ("log", "raise"):
        raise ValueError(f"on_error must be 'log' or 'raise', not {on_error!r}")
    if on_error == "raise":
        # every accepted row carries the guarded grade, so a miss anywhere stops the run
        graded = graded.withColumn("etiqueta", strict_value("etiqueta", "_n", "usage grade")).withColumn(
            "_n", F.lit(1).cast("bigint"))
    grades = graded.where(F.col("_n") == 1).select(
        "rut_socio", "periodo_consulta", F.col("total_consumo_agua_luz").alias("total_consumo"),
        F.col("etiqueta").alias("calificacion"))
    duplicates = rejected.select(
        F.lit("member_report").alias("rutina"), "rut_socio", "periodo_consulta",
        F.lit(DUPLICATE_KEY).alias("codigo"),
        duplicate_message(F.col("rut_socio"), F.col("periodo_consulta")).alias("mensaje"))
    return ReportRun(accepted.select(SUMMARY_COLUMNS), grades, grade_faults(graded).unionByName(duplicates))


class ReportStore:
    """The stored tables of the member report below ``root``; a run adds to all of them at once."""

    TABLES = {"summary": "member_report", "grades": "member_usage_grades", "errors": "member_report_errors"}

    def __init__(self, spark: SparkSession, root: str):
        self.tables = CommittedTables(spark, root)

    def load(self) -> ReportState:
        empty = ReportState.empty(self.tables.spark)
        return ReportState(**{name: self.tables.read(table, getattr(empty, name).schema) for name, table in self.TABLES.items()})

    @staticmethod
    def append(change: Change, added: ReportState, period: str) -> None:
        """Write what a run adds, the errors with who ran it and when."""
        for name, table in ReportStore.TABLES.items():
            rows = getattr(added, name)
            change.append(table, stamp_context(rows) if name == "errors" else rows, period)


def report_additions(t: Tables, prior: ReportState, period: str = DEFAULT_PERIOD, as_of: dt.date = DEFAULT_AS_OF,
                     consumo: DataFrame | None = None, on_error: str = "log") -> ReportState:
    """What a run for ``period`` adds to the ``prior`` state. With ``on_error="raise"`` a member without a
    single usage grade fails the run."""
    summary = cut_lineage(member_summary(t, period, as_of, consumo))
    run = report_run(summary, t.band_set(USAGE_BANDS), prior, on_error)
    last_id = prior.errors.agg(F.coalesce(F.max("id_error"), F.lit(0))).first()[0]
    return ReportState(cut_lineage(run.summary), cut_lineage(run.grades), run.errors(after=last_id))


def run_member_report(t: Tables, store: ReportStore, period: str = DEFAULT_PERIOD,
                      as_of: dt.date = DEFAULT_AS_OF, consumo: DataFrame | None = None,
                      on_error: str = "log") -> ReportState:
    """Run the report for ``period`` against ``store``, commit what it adds and return it. A run that
    fails or stops before its commit leaves the store as it was."""
    change = store.tables.change()
    added = report_additions(t, store.load(), period, as_of, consumo, on_error)
    store.append(change, added, period)
    change.commit()
    return added


def run_strict_reports(t: Tables, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Report every period in one pass, storing only those in which each member has a single usage grade.
    Returns a row per period with the outcome, the rows stored and the members without a grade."""
    graded = cut_lineage(band_lookup(member_summary_all_periods(t, as_of), "total_consumo_agua_luz",
                                     t.band_set(USAGE_BANDS), ["etiqueta"], "_n"))
    missed = F.col("_n") != 1
    found = graded.groupBy("periodo_consulta").agg(
        F.count(F.lit(1)).alias("_members"), F.count_if(missed).alias("faltas"),
        F.min(F.when(missed, F.col("rut_socio"))).alias("socio_falta"))
    periods = t.consumo.select(F.col("periodo").alias("periodo_consulta")).where("periodo_consulta IS NOT NULL").distinct()
    stopped = F.coalesce(F.col("faltas") > 0, F.lit(False))
    outcome = cut_lineage(periods.join(found, "periodo_consulta", "left").select(
        "periodo_consulta", F.when(stopped, F.lit("STOPPED")).otherwise(F.lit("COMPLETED")).alias("resultado"),
        F.when(stopped, F.lit(0)).otherwise(F.coalesce("_members", F.lit(0))).cast("bigint").alias("resumenes"),
        F.coalesce("faltas", F.lit(0)).alias("faltas"), "socio_falta"))
    completed = outcome.where(F.col("resultado") == "COMPLETED").select("periodo_consulta")
    stored = join_dimension(graded, completed, ["periodo_consulta"], "left_semi")
    write_summaries_by_period(stored.select(SUMMARY_COLUMNS), f"{out_dir}/summary")
    write_summaries_by_period(stored.select("rut_socio", "periodo_consulta", F.col("total_consumo_agua_luz").alias("total_consumo"),
                                            F.col("etiqueta").alias("calificacion")), f"{out_dir}/grades")
    return outcome


# ---------------------------------------------------------------- queries over a table folder

def member_report(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored monthly summary row per member for ``period``."""
    return _stored_report(spark, data_dir, period, as_of).summary


def _stored_report(spark: SparkSession, data_dir: str, period: str, as_of: dt.date) -> ReportState:
    """What is stored after a run of ``period`` on empty outputs."""
    store = ReportStore(spark, run_dir(spark, "member_report"))
    run_member_report(Tables(spark, data_dir), store, period, as_of)
    return store.load()


def _first_run(spark, data_dir, period, as_of) -> ReportRun:
    """A run on empty outputs; the summary (one row per member) is stored once, so the
    several reads of the insert and grading steps do not recompute it from the readings."""
    t = Tables(spark, data_dir)
    return report_run(cut_lineage(member_summary(t, period, as_of)), t.band_set(USAGE_BANDS), None)


def member_usage_grades(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored usage grade of every member summarised by a first run of ``period``."""
    return _stored_report(spark, data_dir, period, as_of).grades


def member_report_errors(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Errors of a first run: members whose usage matches no grade band or several."""
    return _first_run(spark, data_dir, period, as_of).errors()


def first_run_faults(t: Tables, period: str = DEFAULT_PERIOD, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unnumbered errors of a first run of ``period`` (every member is new)."""
    graded = band_lookup(member_summary(t, period, as_of), "total_consumo_agua_luz",
                         t.band_set(USAGE_BANDS), ["etiqueta"], "_n")
    return grade_faults(graded)


def member_report_rerun(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Errors added by a second run of an already reported period (one duplicate per member)."""
    t = Tables(spark, data_dir)
    store = ReportStore(spark, run_dir(spark, "member_report_rerun"))
    run_member_report(t, store, period, as_of)
    return run_member_report(t, store, period, as_of).errors


def member_report_after_late_readings(spark: SparkSession, data_dir: str,
                                      period: str = DEFAULT_PERIOD,
                                      cutoff: dt.date = dt.date(2024, 3, 10),
                                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Report ``period`` with the readings loaded before ``cutoff``, rerun it with all readings,
    and return the stored summaries: the rerun keeps the first values."""
    t = Tables(spark, data_dir)
    store = ReportStore(spark, run_dir(spark, "member_report_late"))
    early = t.consumo.where(F.col("registrado") < start_of_day(cutoff))
    run_member_report(t, store, period, as_of, consumo=early)
    run_member_report(t, store, period, as_of)
    return store.load().summary.where(F.col("periodo_consulta") == F.lit(period))


def member_report_all_periods(spark: SparkSession, data_dir: str,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored member summaries for every period present in the readings."""
    path = run_dir(spark, "member_report_all_periods")
    write_summaries_by_period(member_summary_all_periods(Tables(spark, data_dir), as_of), path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(SUMMARY_COLUMNS)


def member_report_strict(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Outcome of a strict report run for every period present in the readings."""
    return run_strict_reports(Tables(spark, data_dir), run_dir(spark, "member_report_strict"), as_of)


def write_summaries_by_period(summary: DataFrame, path: str) -> None:
    """Store summaries partitioned by period, replacing only the periods present in ``summary``."""
    (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("periodo_consulta").parquet(path))


def period_usage_average_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean water + power per complete reading for every period."""
    return period_usage_average(counted_readings(Tables(spark, data_dir).consumo))


def member_period_usage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water + power per member and period over all periods."""
    return member_period_usage(counted_readings(Tables(spark, data_dir).consumo))


def member_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued member summaries that late or corrected readings have made wrong, over all periods."""
    return report_corrections(Tables(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without a reading between two months with one, per berth: the report counts them as no usage."""
    readings = Tables(spark, data_dir).consumo.where(F.col("numero_amarre").isNotNull() & F.col("periodo").rlike(PERIOD_LABEL_PATTERN))
    part = lambda start, length: F.substring("periodo", start, length).cast("int")
    gaps = missing_stretches(readings, "numero_amarre", part(4, 4) * 12 + part(1, 2) - 1)
    label = lambda c: F.format_string("%02d-%04d", F.col(c) % 12 + 1, F.floor(F.col(c) / 12))
    return gaps.select("numero_amarre", label("first").alias("desde"), label("last").alias("hasta"),
                       (F.col("last") - F.col("first") + 1).alias("meses"))


def member_boat_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boat-count class per member, with the band lookup outcome."""
    return boat_class(Tables(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations at the default parameters, used by the tests as an oracle.

COUNTED_READINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY numero_amarre, rut_socio, periodo
                               ORDER BY registrado DESC, consumo_agua DESC, consumo_luz DESC NULLS LAST) AS rn
  FROM consumo) WHERE rn = 1
"""

MEMBER_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({COUNTED_READINGS_SQL}) WHERE periodo = '02-2024'),
u AS (SELECT rut_socio, coalesce(sum(consumo_agua + consumo_luz), 0) AS uso FROM r GROUP BY rut_socio),
m AS (SELECT count(consumo_agua + consumo_luz) AS n, coalesce(sum(consumo_agua + consumo_luz), 0) AS s FROM r),
b AS (SELECT rut_socio, count(*) AS c FROM embarcacion GROUP BY rut_socio),
a AS (SELECT rut_socio, count(*) AS c FROM amarre GROUP BY rut_socio)
SELECT s.rut_socio, '02-2024' AS periodo_consulta,
       CAST(trunc(((2024 - year(s.fecha_ingreso)) * 12 + (7 - month(s.fecha_ingreso))
                   + (1 - day(s.fecha_ingreso)) / 31.0) / 12) AS BIGINT) AS antiguedad,
       coalesce(b.c, 0) AS total_embarcaciones, coalesce(a.c, 0) AS total_amarres,
       CAST(coalesce(u.uso, 0) AS BIGINT) AS total_consumo_agua_luz,
       CASE WHEN coalesce(u.uso, 0) * m.n > m.s THEN 'Mayor al promedio'
            WHEN coalesce(u.uso, 0) * m.n < m.s THEN 'Menor al promedio'
            ELSE 'Igual al promedio' END AS relacion_consumo_promedio
FROM socio s LEFT JOIN b USING (rut_socio) LEFT JOIN a USING (rut_socio) LEFT JOIN u USING (rut_socio), m
"""

MEMBER_USAGE_GRADES_SQL = f"""
WITH rep AS ({MEMBER_REPORT_SQL}),
g AS (SELECT rep.rut_socio, rep.total_consumo_agua_luz AS uso, count(t.id_tramo) AS n, min(t.etiqueta) AS etiqueta
      FROM rep LEFT JOIN tramo t ON t.tabla = 'consumo_socio'
           AND rep.total_consumo_agua_luz BETWEEN t.minimo AND t.maximo
      GROUP BY rep.rut_socio, rep.total_consumo_agua_luz)
SELECT rut_socio, '02-2024' AS periodo_consulta, uso AS total_consumo, etiqueta AS calificacion FROM g WHERE n = 1
"""

PERIOD_USAGE_AVERAGE_SQL = f"""
SELECT periodo, count(consumo_agua + consumo_luz) AS lecturas,
       CAST(coalesce(sum(consumo_agua + consumo_luz), 0) AS BIGINT) AS suma,
       CASE WHEN count(consumo_agua + consumo_luz) > 0
            THEN sum(consumo_agua + consumo_luz) / count(consumo_agua + consumo_luz) ELSE 0.0 END AS promedio
FROM ({COUNTED_READINGS_SQL}) GROUP BY periodo
"""

MEMBER_PERIOD_USAGE_SQL = f"""
SELECT rut_socio, periodo, CAST(coalesce(sum(consumo_agua + consumo_luz), 0) AS BIGINT) AS consumo_total,
       count(*) AS lecturas
FROM ({COUNTED_READINGS_SQL}) GROUP BY rut_socio, periodo
"""

MEMBER_BOAT_CLASS_SQL = """
WITH b AS (SELECT s.rut_socio, count(e.matricula_embarcacion) AS embarcaciones
           FROM socio s LEFT JOIN embarcacion e ON e.rut_socio = s.rut_socio GROUP BY s.rut_socio),
g AS (SELECT b.rut_socio, b.embarcaciones, count(t.id_tramo) AS n, min(t.etiqueta) AS etiqueta
      FROM b LEFT JOIN tramo t ON t.tabla = 'embarcaciones_socio' AND b.embarcaciones BETWEEN t.minimo AND t.maximo
      GROUP BY b.rut_socio, b.embarcaciones)
SELECT rut_socio, embarcaciones, CASE WHEN n = 1 THEN etiqueta END AS clase,
       CASE WHEN n = 0 THEN 'NO_DATA_FOUND' WHEN n > 1 THEN 'TOO_MANY_ROWS' END AS codigo
FROM g
"""

MEMBER_REPORT_ERRORS_SQL = f"""
WITH rep AS ({MEMBER_REPORT_SQL}),
g AS (SELECT rep.rut_socio, count(t.id_tramo) AS n FROM rep
      LEFT JOIN tramo t ON t.tabla = 'consumo_socio' AND rep.total_consumo_agua_luz BETWEEN t.minimo AND t.maximo
      GROUP BY rep.rut_socio)
SELECT row_number() OVER (ORDER BY rut_socio) AS id_error, 'usage_grade' AS rutina, rut_socio,
       '02-2024' AS periodo_consulta, CASE WHEN n = 0 THEN 'NO_DATA_FOUND' ELSE 'TOO_MANY_ROWS' END AS codigo
FROM g WHERE n <> 1
"""

MEMBER_REPORT_STRICT_SQL = f"""
WITH u AS (SELECT rut_socio, periodo, coalesce(sum(consumo_agua + consumo_luz), 0) AS uso
           FROM ({COUNTED_READINGS_SQL}) GROUP BY ALL),
p AS (SELECT DISTINCT periodo FROM consumo WHERE periodo IS NOT NULL),
s AS (SELECT p.periodo, s.rut_socio, coalesce(u.uso, 0) AS uso FROM p CROSS JOIN socio s
      LEFT JOIN u ON u.rut_socio = s.rut_socio AND u.periodo = p.periodo),
g AS (SELECT s.*, (SELECT count(*) FROM tramo t WHERE t.tabla = 'consumo_socio' AND s.uso BETWEEN t.minimo AND t.maximo) AS n
      FROM s)
SELECT periodo AS periodo_consulta, CASE WHEN count(*) FILTER (n <> 1) > 0 THEN 'STOPPED' ELSE 'COMPLETED' END AS resultado,
       CASE WHEN count(*) FILTER (n <> 1) > 0 THEN 0 ELSE count(*) END AS resumenes,
       count(*) FILTER (n <> 1) AS faltas, min(rut_socio) FILTER (n <> 1) AS socio_falta
FROM g GROUP BY periodo
"""

MEMBER_PERIOD_TOTALS_SQL = f"""
SELECT rut_socio, periodo, consumo_total FROM ({MEMBER_PERIOD_USAGE_SQL})
"""

READING_GAPS_SQL = """
WITH m AS (SELECT DISTINCT numero_amarre, CAST(periodo[4:] AS INT) * 12 + CAST(periodo[:2] AS INT) - 1 AS n FROM consumo
           WHERE regexp_full_match(periodo, '(0[1-9]|1[0-2])-[0-9]{4}')),
g AS (SELECT *, lead(n) OVER (PARTITION BY numero_amarre ORDER BY n) AS siguiente FROM m)
SELECT numero_amarre, printf('%02d-%04d', (n + 1) % 12 + 1, (n + 1) // 12) AS desde,
       printf('%02d-%04d', (siguiente - 1) % 12 + 1, (siguiente - 1) // 12) AS hasta, siguiente - n - 1 AS meses
FROM g WHERE siguiente > n + 1
"""

PERIOD_USAGE_GRADES_SQL = f"""
SELECT u.rut_socio, u.periodo, u.consumo_total, CASE WHEN count(t.id_tramo) = 1 THEN min(t.etiqueta) END AS calificacion,
       CASE WHEN count(t.id_tramo) = 0 THEN 'NO_DATA_FOUND' WHEN count(t.id_tramo) > 1 THEN 'TOO_MANY_ROWS' END AS codigo
FROM ({MEMBER_PERIOD_TOTALS_SQL}) u LEFT JOIN tramo t ON t.tabla = 'consumo_socio' AND u.consumo_total BETWEEN t.minimo AND t.maximo
GROUP BY u.rut_socio, u.periodo, u.consumo_total
"""

MEMBER_REPORT_CORRECTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT periodo, strptime('01-' || periodo, '%d-%m-%Y') + INTERVAL 1 MONTH + INTERVAL 9 DAY AS corte FROM consumo
           WHERE regexp_full_match(periodo, '(0[1-9]|1[0-2])-[0-9]{{4}}')),
c AS (SELECT true AS hoy, * FROM ({COUNTED_READINGS_SQL}) UNION ALL
      SELECT false, * FROM ({COUNTED_READINGS_SQL.replace("FROM consumo", "FROM consumo JOIN p USING (periodo) WHERE registrado < corte").replace("SELECT *,", "SELECT consumo.*,")})),
u AS (SELECT hoy, rut_socio, periodo, sum(consumo_agua + consumo_luz) AS uso FROM c GROUP BY ALL),
m AS (SELECT hoy, periodo, count(consumo_agua + consumo_luz) AS n, coalesce(sum(consumo_agua + consumo_luz), 0) AS s FROM c GROUP BY ALL),
r AS (SELECT h.hoy, s.rut_socio, p.periodo, coalesce(u.uso, 0) AS uso, coalesce(m.n, 0) AS n, coalesce(m.s, 0) AS s
      FROM socio s CROSS JOIN p CROSS JOIN (VALUES (true), (false)) h(hoy)
      LEFT JOIN u ON u.hoy = h.hoy AND u.rut_socio = s.rut_socio AND u.periodo = p.periodo LEFT JOIN m ON m.hoy = h.hoy AND m.periodo = p.periodo),
g AS (SELECT *, CASE WHEN uso * greatest(n, 1) > s THEN 'Mayor al promedio' WHEN uso * greatest(n, 1) < s THEN 'Menor al promedio' ELSE 'Igual al promedio' END AS lado,
             (SELECT CASE WHEN count(*) = 1 THEN min(etiqueta) END FROM tramo WHERE tabla = 'consumo_socio' AND uso BETWEEN minimo AND maximo) AS nota FROM r)
SELECT a.rut_socio, a.periodo, a.uso, b.uso, a.lado, b.lado, a.nota, b.nota
FROM g a JOIN g b USING (rut_socio, periodo) WHERE NOT a.hoy AND b.hoy AND (a.uso <> b.uso OR a.lado <> b.lado)
"""
