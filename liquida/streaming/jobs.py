"""Streaming settlement jobs.

Each job has a ``start_*`` function that starts the streaming query (any trigger, restartable
from its checkpoint) and a ``*_result`` function that reads the stored output. The final
result never depends on how the input is split into micro-batches or on file arrival order:

* running totals and current state use Structured Streaming stateful aggregations (state
  kept in the checkpoint), emitted in update mode and stored per batch;
* audit rows and receipts use streaming de-duplication on their ids and an exactly-once
  Parquet file sink;
* reading acceptance must be able to revise a key when an earlier reading arrives late, so
  it merges each micro-batch against the batches stored before it.

The query functions at the end run a job over a table folder until the input is exhausted
(``availableNow``) in a fresh folder below the shared work folder, and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liquida.functions.expressions import money
from liquida.operators.dedup import first_per_key, latest_per_key, repeat_rows, row_copies
from liquida.operators.joins import join_dimension
from liquida.operators.lookups import DUPLICATE_KEY, band_lookup, match_code
from liquida.operators.quality import mark_winners
from liquida.plans.credit import STATE_COLUMNS
from liquida.plans.marina import USAGE_BANDS
from liquida.session import cut_lineage, run_dir
from liquida.sources.tables import CREDIT_IMAGE, SCHEMAS, Tables
from liquida.streaming.sources import BatchTable, table_stream

READING_KEY = ["numero_amarre", "rut_socio", "periodo"]
AVAILABLE_NOW = {"availableNow": True}
# Stored batches merged into a snapshot every this many micro-batches.
COMPACT_EVERY = 50


def _start(df: DataFrame, checkpoint: str, trigger: dict, mode: str = "update", sink=None,
           path: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format("parquet").option("path", path).start()


def start_sink(df: DataFrame, checkpoint: str, trigger: dict, sink) -> StreamingQuery:
    """Call ``sink(rows, batch id)`` with what each micro-batch changes in ``df``."""
    return _start(df, checkpoint, trigger, sink=sink)


# ---------------------------------------------------------------- credit state

CREDIT_LAST = T.StructType([T.StructField("id_cliente", T.LongType()), T.StructField("seq", T.LongType()),
                            T.StructField("op", T.StringType()), T.StructField("cambiado", T.TimestampNTZType()),
                            T.StructField("despues", CREDIT_IMAGE)])


def start_credit_state(changes: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Keep the highest-seq change per customer (state store) and upsert it per batch."""
    last = changes.groupBy("id_cliente").agg(F.max(F.struct("seq", "op", "cambiado", "despues")).alias("last"))
    table = BatchTable(changes.sparkSession, out, CREDIT_LAST)
    return _start(last, checkpoint, trigger,
                  sink=lambda df, batch_id: table.write(df.select("id_cliente", "last.*"), batch_id))


def credit_state_result(spark: SparkSession, out: str) -> DataFrame:
    last = latest_per_key(BatchTable(spark, out, CREDIT_LAST).read().drop("batch"), ["id_cliente"], ["seq"])
    return last.where(F.col("op") != "D").select(
        "id_cliente", F.col("despues.nombre").alias("nombre"),
        F.col("despues.limite_credito").alias("limite_credito"),
        F.col("seq").alias("ultimo_seq"), F.col("cambiado").alias("ultimo_cambio")).select(STATE_COLUMNS)


CREDIT_TOTAL = T.StructType([T.StructField("total_limites", T.DecimalType(28, 2)), T.StructField("clientes", T.LongType())])


def start_credit_total(changes: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                       compact_every: int = COMPACT_EVERY):
    """Keep the sum of all current limits, and the number of customers, in a one-row summary.

    A micro-batch takes back what its customers added before and adds what they have after their latest change, so
    a change that arrives after a later one of its customer adds nothing. Every ``compact_every`` batches the
    stored customers are compacted (0: never)."""
    spark = changes.sparkSession
    last = changes.groupBy("id_cliente").agg(F.max(F.struct("seq", "op", "cambiado", "despues")).alias("last"))
    customers = BatchTable(spark, f"{out}/clientes", CREDIT_LAST)
    totals = BatchTable(spark, f"{out}/total", CREDIT_TOTAL)

    def share(rows: DataFrame, sign: int) -> DataFrame:
        return rows.where(F.col("op") != "D").select((F.col("despues.limite_credito") * sign).alias("total_limites"), F.lit(sign).alias("clientes"))

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(df.select("id_cliente", "last.*"))
        stored = customers.read(before=batch_id).drop("batch").join(rows.select("id_cliente"), "id_cliente", "left_semi")
        parts = (_last_total(totals, batch_id).unionByName(share(rows, 1))
                 .unionByName(share(latest_per_key(stored, ["id_cliente"], ["seq"]), -1)))
        totals.write(parts.agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in CREDIT_TOTAL.fields]), batch_id)
        customers.write(rows, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            customers.compact(batch_id, lambda df: latest_per_key(df, ["id_cliente"], ["seq"]))

    return _start(last, checkpoint, trigger, sink=sink)


def _last_total(totals: BatchTable, before: int | None = None) -> DataFrame:
    last = totals.read(before=before).agg(F.max_by(F.struct("total_limites", "clientes"), "batch").alias("t"))
    return last.select(F.coalesce("t.total_limites", F.lit(0)).alias("total_limites"), F.coalesce("t.clientes", F.lit(0)).alias("clientes"))


def credit_total_result(spark: SparkSession, out: str) -> DataFrame:
    """The summary row after the last micro-batch; zeros before the first."""
    return _last_total(BatchTable(spark, f"{out}/total", CREDIT_TOTAL)).select(money("total_limites").alias("total_limites"), "clientes")


# ---------------------------------------------------------------- per-row derivations

def start_derive(stream: DataFrame, transform, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Apply a per-row derivation (a DataFrame to DataFrame function without aggregation, such
    as audit rows, points or grades) to arriving rows and append the result exactly once."""
    return _start(transform(stream), checkpoint, trigger, mode="append", path=out, partition_by=partition_by)


def credit_audit_rows(changes: DataFrame) -> DataFrame:
    """One audit row per distinct change (inserts, updates and deletes)."""
    return changes.dropDuplicates(["seq"]).select(
        "op", "seq", "id_cliente",
        F.when(F.col("op") == "D", F.col("antes.nombre")).otherwise(F.col("despues.nombre")).alias("nombre"),
        F.col("antes.limite_credito").alias("limite_anterior"),
        F.col("despues.limite_credito").alias("limite_nuevo"), "cambiado")


def start_credit_audit(changes: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Append one audit row per distinct change as the feed streams in."""
    return start_derive(changes, credit_audit_rows, out, checkpoint, trigger)


def credit_audit_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


# ---------------------------------------------------------------- running totals

SALES_TOTALS = T.StructType([T.StructField("run_empleado", T.StringType()), T.StructField("anno", T.IntegerType()),
                             T.StructField("mes", T.IntegerType()), T.StructField("ventas", T.DecimalType(28, 2)),
                             T.StructField("boletas", T.LongType())])
ORDER_TOTALS = T.StructType([T.StructField("numvendedor", T.LongType()), T.StructField("anno", T.IntegerType()),
                             T.StructField("mes", T.IntegerType()), T.StructField("ordenes", T.LongType()),
                             T.StructField("subtotal_total", T.DecimalType(28, 2))])


def start_employee_sales(receipts: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Monthly sales per employee; a receipt counts once however late its copy arrives."""
    totals = (receipts.dropDuplicates(["nro_boleta"])
              .groupBy("run_empleado", F.year("fecha").alias("anno"), F.month("fecha").alias("mes"))
              .agg(F.sum("monto_total_boleta").alias("ventas"), F.count(F.lit(1)).alias("boletas")))
    table = BatchTable(receipts.sparkSession, out, SALES_TOTALS)
    return _start(totals, checkpoint, trigger, sink=lambda df, batch_id: table.write(df, batch_id))


def employee_sales_result(spark: SparkSession, out: str) -> DataFrame:
    keys = ["run_empleado", "anno", "mes"]
    latest = latest_per_key(BatchTable(spark, out, SALES_TOTALS).read(), keys, ["batch"])
    return latest.select(*keys, money(F.coalesce("ventas", F.lit(0))).alias("ventas"), "boletas")


def start_seller_month_totals(orders: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Order count and subtotal per seller and month; resent orders count once."""
    totals = (orders.dropDuplicates(["id_orden"])
              .groupBy("numvendedor", F.year("fec_orden").alias("anno"), F.month("fec_orden").alias("mes"))
              .agg(F.count(F.lit(1)).alias("ordenes"), F.sum("subtotal").alias("subtotal_total")))
    table = BatchTable(orders.sparkSession, out, ORDER_TOTALS)
    return _start(totals, checkpoint, trigger, sink=lambda df, batch_id: table.write(df, batch_id))


def seller_month_totals_result(spark: SparkSession, out: str) -> DataFrame:
    keys = ["numvendedor", "anno", "mes"]
    latest = latest_per_key(BatchTable(spark, out, ORDER_TOTALS).read(), keys, ["batch"])
    return latest.select(*keys, "ordenes", money(F.coalesce("subtotal_total", F.lit(0))).alias("subtotal_total"))


# ---------------------------------------------------------------- member usage

READING = T.StructType([T.StructField(f.name, f.dataType) for f in SCHEMAS["consumo"].fields])


def touched_periods(batch: DataFrame) -> list[str]:
    """The periods present in one micro-batch: at most one per month of the calendar span."""
    return [r[0] for r in batch.select("periodo").where(F.col("periodo").isNotNull()).distinct().collect()]


USAGE = T.StructType([T.StructField("rut_socio", T.StringType()), T.StructField("periodo", T.StringType()),
                      T.StructField("consumo_total", T.LongType())])


def start_member_usage(readings: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                       compact_every: int = COMPACT_EVERY):
    """Latest reading per (berth, member, period) in the state store; per batch, the totals of
    the (member, period) pairs it touched are recomputed from the stored latest readings.
    Every ``compact_every`` batches the stored readings are compacted (0: never)."""
    spark = readings.sparkSession
    latest = readings.groupBy(*READING_KEY).agg(
        F.max(F.struct("registrado", "consumo_agua", "consumo_luz")).alias("r"))
    stored = BatchTable(spark, f"{out}/lecturas", READING, partition_by=["periodo"])
    totals = BatchTable(spark, f"{out}/totales", USAGE)

    def sink(df: DataFrame, batch_id: int) -> None:
        df = cut_lineage(df)  # read several times: the stateful plan behind it runs once
        stored.write(df.select(*READING_KEY, "r.consumo_agua", "r.consumo_luz", "r.registrado"), batch_id)
        touched = df.select("rut_socio", "periodo").distinct()
        periods = touched_periods(df)
        current = latest_per_key(stored.read(before=batch_id + 1, where=F.col("periodo").isin(periods))
                                 .drop("batch"), READING_KEY, ["registrado", "consumo_agua", "consumo_luz"])
        usage = (current.join(touched, ["rut_socio", "periodo"], "left_semi")
                 .groupBy("rut_socio", "periodo")
                 .agg(F.coalesce(F.sum(F.col("consumo_agua") + F.col("consumo_luz")), F.lit(0))
                      .cast("bigint").alias("consumo_total")))
        totals.write(usage, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            stored.compact(batch_id, lambda df: latest_per_key(df, READING_KEY, ["registrado", "consumo_agua",
                                                                                 "consumo_luz"]))

    return _start(latest, checkpoint, trigger, sink=sink)


def member_usage_result(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(BatchTable(spark, f"{out}/totales", USAGE).read(), ["rut_socio", "periodo"], ["batch"])
    return latest.drop("batch")


GRADE = T.StructType([*USAGE.fields, T.StructField("calificacion", T.StringType()), T.StructField("codigo", T.StringType()),
                      T.StructField("origen", T.LongType())])


def start_usage_grades(usage_out: str, bands: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Grade the totals that the member usage stream stores below ``usage_out``, as they are stored.

    A late reading or correction makes that stream store a new total, whose grade takes the place of the old one.
    ``bands`` are read once, at the start."""
    spark = bands.sparkSession
    usage = BatchTable(spark, f"{usage_out}/totales", USAGE)
    usage.write(spark.createDataFrame([], USAGE), -1)  # the folder must exist before it can be followed
    totals = spark.readStream.schema(usage.stored_schema).parquet(usage.root)
    graded = band_lookup(totals, "consumo_total", bands, ["etiqueta"], "_n").select(
        "rut_socio", "periodo", "consumo_total", F.col("etiqueta").alias("calificacion"), match_code("_n").alias("codigo"), F.col("batch").alias("origen"))
    table = BatchTable(spark, out, GRADE)
    return _start(graded, checkpoint, trigger, mode="append", sink=table.write)


def usage_grades_result(spark: SparkSession, out: str) -> DataFrame:
    """The grade of the latest total of every member and period."""
    graded = BatchTable(spark, out, GRADE).read().drop("batch")
    return latest_per_key(graded, ["rut_socio", "periodo"], ["origen"]).drop("origen")


# ---------------------------------------------------------------- reading acceptance

REJECT = T.StructType([*READING.fields, T.StructField("codigo", T.StringType()),
                       T.StructField("lote", T.LongType())])
ACCEPT_ORDER = ["registrado", "consumo_agua", "consumo_luz"]


def start_reading_accept(readings: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                         compact_every: int = COMPACT_EVERY):
    """Accept the first reading per key by load time; log every later one as a reject.
    Every ``compact_every`` batches the accepted readings are compacted (0: never).

    Each batch is merged against the batches stored before it, so a replayed batch writes
    the same rows again, and an earlier reading arriving late takes over its key (the
    reading it displaces is logged as a reject in that batch)."""
    spark = readings.sparkSession
    accepted = BatchTable(spark, f"{out}/aceptadas", READING, partition_by=["periodo"])
    rejects = BatchTable(spark, f"{out}/rechazos", REJECT)
    cols = [f.name for f in READING.fields]

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(df.select(*cols))
        stored = accepted.read(before=batch_id, where=F.col("periodo").isin(touched_periods(rows)))
        prior = first_per_key(stored.drop("batch"), READING_KEY, ACCEPT_ORDER)
        prior = prior.join(rows.select(*READING_KEY).distinct(), READING_KEY, "left_semi").cache()
        winners = first_per_key(prior.unionByName(first_per_key(rows, READING_KEY, ACCEPT_ORDER)),
                                READING_KEY, ACCEPT_ORDER).cache()
        was_winner = mark_winners(prior, winners, READING_KEY, "_still")
        marked = mark_winners(row_copies(rows, "_copies"), winners, READING_KEY, "_won")
        # a batch row equal to a prior winner is a repeat of an accepted row
        marked = mark_winners(marked, prior, READING_KEY, "_old")
        new_winner = F.col("_won") & ~F.col("_old")
        accepted.write(marked.where(new_winner).select(*cols), batch_id)
        extra = marked.withColumn("_times", F.col("_copies") - F.when(new_winner, 1).otherwise(0))
        lost = repeat_rows(extra, "_times").select(*cols).unionByName(
            was_winner.where(~F.col("_still")).select(*cols))
        rejects.write(lost.withColumn("codigo", F.lit(DUPLICATE_KEY)).withColumn("lote", F.lit(batch_id)), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            accepted.compact(batch_id, lambda df: first_per_key(df, READING_KEY, ACCEPT_ORDER))
        prior.unpersist()
        winners.unpersist()

    return _start(readings, checkpoint, trigger, mode="append", sink=sink)


def reading_accept_result(spark: SparkSession, out: str) -> DataFrame:
    stored = BatchTable(spark, f"{out}/aceptadas", READING).read().drop("batch")
    return first_per_key(stored, READING_KEY, ACCEPT_ORDER)


def reading_reject_log(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(spark, f"{out}/rechazos", REJECT).read().drop("batch")


# ---------------------------------------------------------------- receipt load

def start_receipts_ingest(receipts: DataFrame, employees: DataFrame, out: str, checkpoint: str,
                          trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Two queries over the same stream: accepted receipts (known employee, amount present,
    one per number) by month of sale, and the quarantine with a reason."""
    known = employees.select("run_empleado").distinct().withColumn("_known", F.lit(True))
    checked = join_dimension(receipts, known, ["run_empleado"], "left").withColumn(
        "motivo", F.when(F.col("monto_total_boleta").isNull(), F.lit("NULL_AMOUNT"))
        .when(F.col("_known").isNull(), F.lit("UNKNOWN_EMPLOYEE")))
    cols = [f.name for f in SCHEMAS["boleta"].fields]
    good = (checked.where(F.col("motivo").isNull()).select(*cols).dropDuplicates(["nro_boleta"])
            .withColumn("mes", F.date_format("fecha", "yyyy-MM")))
    bad = checked.where(F.col("motivo").isNotNull()).select(*cols, "motivo")
    return [_start(good, f"{checkpoint}/aceptadas", trigger, mode="append", path=f"{out}/boleta",
                   partition_by=["mes"]),
            _start(bad, f"{checkpoint}/rechazos", trigger, mode="append", path=f"{out}/rechazos")]


def receipts_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/boleta").drop("mes")


# ---------------------------------------------------------------- queries over a table folder

def _run(queries: StreamingQuery | list[StreamingQuery]) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_credit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current credit state, merged from the change feed as it streams in."""
    base = run_dir(spark, "stream_credit_state")
    _run(start_credit_state(table_stream(spark, data_dir, "cambio_credito"), f"{base}/out", f"{base}/chk"))
    return credit_state_result(spark, f"{base}/out")


def stream_credit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all current credit limits, kept current as the change feed streams in."""
    base = run_dir(spark, "stream_credit_total")
    _run(start_credit_total(table_stream(spark, data_dir, "cambio_credito"), f"{base}/out", f"{base}/chk"))
    return credit_total_result(spark, f"{base}/out")


def stream_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of every distinct credit change, written as the feed streams in."""
    base = run_dir(spark, "stream_credit_audit")
    _run(start_credit_audit(table_stream(spark, data_dir, "cambio_credito"), f"{base}/out", f"{base}/chk"))
    return credit_audit_result(spark, f"{base}/out")


def stream_employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per employee, kept current as receipts stream in."""
    base = run_dir(spark, "stream_employee_sales")
    _run(start_employee_sales(table_stream(spark, data_dir, "boleta"), f"{base}/out", f"{base}/chk"))
    return employee_sales_result(spark, f"{base}/out")


def stream_seller_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and subtotal per seller and month, kept current as orders stream in."""
    base = run_dir(spark, "stream_seller_month_totals")
    _run(start_seller_month_totals(table_stream(spark, data_dir, "orden"), f"{base}/out", f"{base}/chk"))
    return seller_month_totals_result(spark, f"{base}/out")


def stream_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water + power per member and period, kept current as readings and corrections arrive."""
    base = run_dir(spark, "stream_member_usage")
    _run(start_member_usage(table_stream(spark, data_dir, "consumo"), f"{base}/out", f"{base}/chk"))
    return member_usage_result(spark, f"{base}/out")


def stream_usage_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage grade per member and period, corrected as readings arrive."""
    base = run_dir(spark, "stream_usage_grades")
    _run(start_member_usage(table_stream(spark, data_dir, "consumo"), f"{base}/usage", f"{base}/chk/usage"))
    _run(start_usage_grades(f"{base}/usage", Tables(spark, data_dir).band_set(USAGE_BANDS), f"{base}/grades", f"{base}/chk/grades"))
    return usage_grades_result(spark, f"{base}/grades")


def stream_reading_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reading per berth, member and period, accepted as readings stream in."""
    base = run_dir(spark, "stream_reading_accept")
    _run(start_reading_accept(table_stream(spark, data_dir, "consumo"), f"{base}/out", f"{base}/chk"))
    return reading_accept_result(spark, f"{base}/out")


def stream_receipts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts accepted by the continuous load."""
    base = run_dir(spark, "stream_receipts_ingest")
    employees = Tables(spark, data_dir).empleado
    _run(start_receipts_ingest(table_stream(spark, data_dir, "boleta"), employees, f"{base}/out", f"{base}/chk"))
    return receipts_ingest_result(spark, f"{base}/out")
