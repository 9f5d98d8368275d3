"""Customer credit limits maintained from a change feed.

``cambio_credito`` holds one row per change (``I`` insert, ``U`` update, ``D`` delete) with the
old and new row images; redelivered changes repeat as exact copies and changes may arrive out
of order. The current state applies, per customer, the change with the highest ``seq``.

The stored state keeps deleted customers as tombstones together with the ``seq`` of their last
change. Merging a batch of changes is "keep the row with the highest seq per customer", which
is idempotent and order-free: replaying a batch after a restart applies nothing twice, and a
late change never overwrites a newer one.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liquida.functions.expressions import money, start_of_day
from liquida.operators.changes import clamp_below, update_where
from liquida.operators.dedup import latest_per_key
from liquida.operators.intervals import interval_min
from liquida.operators.joins import join_dimension
from liquida.operators.runs import PIECE, value_runs
from liquida.session import cut_lineage, run_dir
from liquida.sources.commits import CommittedTables
from liquida.sources.sinks import append_new, replace_table
from liquida.sources.tables import Tables

log = logging.getLogger(__name__)

STATE_COLUMNS = ["id_cliente", "nombre", "limite_credito", "ultimo_seq", "ultimo_cambio"]
UPDATE_NOTE = "Se actualizó información de empleado"
CREDIT_FLOOR = Decimal("1000")
CAP_FACTOR = 5


def unique_changes(cambio: DataFrame) -> DataFrame:
    """One row per ``seq`` (redelivered copies once)."""
    return cambio.dropDuplicates(["seq"])


def as_state_rows(changes: DataFrame) -> DataFrame:
    """Changes in the shape of stored state rows; a delete becomes a tombstone."""
    return changes.select(
        "id_cliente", F.col("despues.nombre").alias("nombre"),
        F.col("despues.limite_credito").alias("limite_credito"),
        F.col("seq").alias("ultimo_seq"), F.col("cambiado").alias("ultimo_cambio"),
        (F.col("op") == F.lit("D")).alias("eliminado"))


def merge_state(state_rows: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Upsert: per customer keep the row with the highest seq among stored rows and changes."""
    rows = state_rows if changes is None else state_rows.unionByName(as_state_rows(changes))
    return latest_per_key(rows, ["id_cliente"], ["ultimo_seq"])


def present(state_rows: DataFrame) -> DataFrame:
    """Customers present in a merged state (tombstones dropped)."""
    return state_rows.where(~F.col("eliminado")).select(STATE_COLUMNS)


def current_state(changes: DataFrame) -> DataFrame:
    """Current customer state after applying ``changes`` (already one row per seq)."""
    return present(merge_state(as_state_rows(changes)))


class CreditStateTable:
    """Keyed current-state table stored as batches of merged rows below ``root``.

    Each merge writes the rows it changes as ``batch=<id>`` (rewritten, never appended, when
    the same batch is replayed); reading merges all batches by highest seq. The highest seq
    already stored tells a restarted loader where to resume."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def rows(self, before: int | None = None) -> DataFrame:
        """Merged stored rows, tombstones included (only batches below ``before`` if given)."""
        try:
            stored = self.spark.read.parquet(self.root)
        except AnalysisException:  # nothing stored yet
            return self.spark.createDataFrame(
                [], "id_cliente bigint, nombre string, limite_credito decimal(18,2), "
                    "ultimo_seq bigint, ultimo_cambio timestamp_ntz, eliminado boolean")
        if before is not None:
            stored = stored.where(F.col("batch") < F.lit(before))
        return merge_state(stored.drop("batch"))

    def current(self) -> DataFrame:
        return present(self.rows())

    def last_seq(self) -> int:
        return self.rows().agg(F.coalesce(F.max("ultimo_seq"), F.lit(0))).first()[0]

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes; only customers the batch changes are written. The batch is
        merged with the batches stored before it, so replaying it rewrites the same rows."""
        batch = latest_per_key(as_state_rows(unique_changes(changes)), ["id_cliente"], ["ultimo_seq"])
        stored = self.rows(before=batch_id).join(batch.select("id_cliente"), "id_cliente", "left_semi")
        merged = merge_state(stored.unionByName(batch))
        changed = merged.join(stored.select("id_cliente", F.col("ultimo_seq").alias("_stored_seq")),
                              "id_cliente", "left")
        changed = changed.where(F.col("_stored_seq").isNull() | (F.col("ultimo_seq") > F.col("_stored_seq")))
        changed = changed.drop("_stored_seq")
        changed.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")


def _changes(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    """The feed's changes of one kind, one row per ``seq``: for queries that emit a row per change.
    Copies are identical, so the filter comes first and reaches the scan."""
    return unique_changes(Tables(spark, data_dir).cambio_credito.where(F.col("op") == op))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as delivered: for queries that keep the highest-seq change per customer or
    day, which redelivered copies (identical rows) cannot change, so no de-duplicating
    shuffle is needed."""
    return Tables(spark, data_dir).cambio_credito


def _before(day: dt.date) -> F.Column:
    return F.col("cambiado") < start_of_day(day)


# ---------------------------------------------------------------- queries over a table folder

def credit_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current credit state per customer, stored by merging the whole change feed."""
    table = CreditStateTable(spark, run_dir(spark, "credit_state"))
    table.merge(_feed(spark, data_dir), 0)
    return table.current()


def states_at(changes: DataFrame, cutoffs: dict[str, dt.date]) -> DataFrame:
    """Per customer, its last change before each cutoff, in one grouped pass over the feed:
    one struct column (seq, op, image) per cutoff name, NULL when it had no change yet."""
    packed = F.struct("seq", "op", "despues")
    return changes.groupBy("id_cliente").agg(
        *[F.max(F.when(_before(day), packed)).alias(name) for name, day in cutoffs.items()])


def _image_at(name: str) -> F.Column:
    """The customer's row as of a cutoff, NULL when absent (no change yet, or deleted)."""
    last = F.col(name)
    return F.when(last.isNotNull() & (last["op"] != "D"),
                  F.struct(F.col("id_cliente"), last["despues"]["nombre"].alias("nombre"),
                           last["despues"]["limite_credito"].alias("limite_credito")))


def credit_snapshot_changes(spark: SparkSession, data_dir: str,
                            first: dt.date = dt.date(2024, 1, 1),
                            second: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Change images between the states before ``first`` and before ``second``, as a diff of
    the two snapshots would build them (``change_images``), computed without a join: one
    grouped pass over the feed yields both snapshots of each customer side by side."""
    states = states_at(_feed(spark, data_dir), {"_b": first, "_c": second})
    images = states.select("id_cliente", _image_at("_b").alias("antes"), _image_at("_c").alias("despues"))
    same = (F.col("antes")["nombre"].eqNullSafe(F.col("despues")["nombre"])
            & F.col("antes")["limite_credito"].eqNullSafe(F.col("despues")["limite_credito"]))
    op = (F.when(F.col("antes").isNull(), F.lit("I")).when(F.col("despues").isNull(), F.lit("D"))
          .otherwise(F.lit("U")))
    changed = (F.col("antes").isNull() != F.col("despues").isNull()) | (
        F.col("antes").isNotNull() & F.col("despues").isNotNull() & ~same)
    return images.where(changed).select(op.alias("op"), "id_cliente", "antes", "despues")


def credit_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row per update: old and new limit."""
    return (_changes(spark, data_dir, "U")
            .select("seq", "id_cliente", F.col("despues.nombre").alias("nombre"),
                    F.col("antes.limite_credito").alias("limite_anterior"),
                    F.col("despues.limite_credito").alias("limite_nuevo"), "cambiado"))


def limit_history(changes: DataFrame, piece: int = PIECE) -> DataFrame:
    """Every limit a customer had, with the time span in which it was in force."""
    here = F.col("op") != "D"
    value = F.struct(here.alias("present"), F.when(here, F.col("despues.limite_credito")).alias("limit"))
    runs = value_runs(changes, "id_cliente", "seq", "cambiado", value, piece)
    return runs.where("value.present").select("id_cliente", F.col("first").alias("seq_desde"), F.col("value.limit").alias("limite_credito"),
                                              F.col("since").alias("desde"), F.col("until").alias("hasta"), F.col("rows").alias("cambios"))


def credit_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of every customer's credit limit."""
    return limit_history(_feed(spark, data_dir))


def customer_insert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row per insert: name and time."""
    return (_changes(spark, data_dir, "I")
            .select("seq", "id_cliente", F.col("despues.nombre").alias("nombre"), "cambiado"))


def customer_delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row per delete: name and time."""
    return (_changes(spark, data_dir, "D")
            .select("seq", "id_cliente", F.col("antes.nombre").alias("nombre"), "cambiado"))


def customer_update_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row per update with the old id and a fixed note."""
    return (_changes(spark, data_dir, "U")
            .select("seq", F.col("antes.id_cliente").alias("id_anterior"), "cambiado",
                    F.lit(UPDATE_NOTE).alias("cambios_realizados")))


def deleted_rows(changes: DataFrame) -> DataFrame:
    return (changes.where(F.col("op") == "D")
            .select("seq", F.col("antes.id_cliente").alias("id_cliente"), F.col("antes.nombre").alias("nombre"),
                    F.col("antes.limite_credito").alias("limite_credito"), F.col("cambiado").alias("eliminado")))


def archive_deleted(changes: DataFrame, path: str) -> None:
    """Append deleted rows to the archive; a rerun adds no row twice (keyed by seq)."""
    append_new(deleted_rows(changes), path, ["seq"])


def deleted_customer_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored archive copy of every deleted customer row as it was before deletion."""
    path = run_dir(spark, "deleted_customers")
    archive_deleted(_changes(spark, data_dir, "D"), path)
    return spark.read.parquet(path)


def credit_floor_on_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted limits below 1000 raised to 1000; NULL stays NULL."""
    return (_changes(spark, data_dir, "I")
            .select("seq", "id_cliente",
                    money(clamp_below(F.col("despues.limite_credito"), CREDIT_FLOOR)).alias("limite_credito")))


def credit_totals(state: DataFrame) -> DataFrame:
    return state.agg(money(F.coalesce(F.sum("limite_credito"), F.lit(0))).alias("total_limites"),
                     F.count(F.lit(1)).alias("clientes"))


def refresh_credit_total(changes: DataFrame, path: str) -> None:
    """Overwrite the one-row summary table with the total of current limits."""
    replace_table(credit_totals(current_state(changes)), path)


def credit_total_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored total of all current credit limits and the number of customers."""
    path = run_dir(spark, "credit_total")
    refresh_credit_total(_feed(spark, data_dir), path)
    return spark.read.parquet(path)


def refresh_headcount(changes: DataFrame, path: str) -> None:
    """Overwrite the one-row head-count table with the number of current customers."""
    replace_table(current_state(changes).agg(F.count(F.lit(1)).alias("clientes")), path)


def customer_headcount_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored number of current customers."""
    path = run_dir(spark, "customer_headcount")
    refresh_headcount(_feed(spark, data_dir), path)
    return spark.read.parquet(path)


def credit_limit_override(spark: SparkSession, data_dir: str, customer: int | None = None,
                          value: Decimal = Decimal("12000")) -> DataFrame:
    """Set one customer's limit in the current state (default: the smallest id)."""
    state = current_state(_feed(spark, data_dir))
    target = state.agg(F.min("id_cliente")).scalar() if customer is None else F.lit(customer)
    updated = update_where(state, F.col("id_cliente") == target,
                           {"limite_credito": money(F.lit(value))})
    return updated.select("id_cliente", "nombre", "limite_credito")


def credit_cap_batch(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Cap the limits of customers inserted or updated on ``day`` (default: the latest day of
    the feed) at five times the smallest positive limit after that day's changes."""
    changes = _feed(spark, data_dir)
    if day is None:
        day = changes.agg(F.to_date(F.max("cambiado"))).first()[0] or dt.date(1970, 1, 1)  # any day of an empty feed
    next_day = day + dt.timedelta(days=1)
    prior = merge_state(as_state_rows(changes.where(_before(day))))
    on_day = changes.where(~_before(day) & _before(next_day))
    today = merge_state(as_state_rows(on_day))
    after = present(prior.join(today.select("id_cliente"), "id_cliente", "left_anti").unionByName(today))
    smallest = after.where(F.col("limite_credito") > 0).agg(F.min("limite_credito")).scalar()
    cap = smallest * F.lit(CAP_FACTOR)
    touched = on_day.where(F.col("op").isin("I", "U")).select("id_cliente").distinct()
    over = F.coalesce(cap.isNotNull() & (F.col("limite_credito") > cap), F.lit(False))
    return (after.join(touched, "id_cliente", "left_semi")
            .select("id_cliente", money(F.when(over, cap).otherwise(F.col("limite_credito")))
                    .alias("limite_credito"), over.alias("recortado")))


def _daily_last(changes: DataFrame, base: dt.date) -> DataFrame:
    """Per (customer, day): the day's last change, which alone decides the end-of-day state."""
    daily = changes.select("id_cliente", F.datediff(F.to_date("cambiado"), F.lit(base)).alias("dia"),
                           "seq", "op", F.col("despues.nombre").alias("nombre"),
                           F.col("despues.limite_credito").alias("limite"))
    return latest_per_key(daily, ["id_cliente", "dia"], ["seq"])


@dataclass
class CapReplay:
    """Every customer's last change of each day (``dia`` counts from ``first_day``), with its limit as asked for
    (``limite``) and the day's cap (``tope``)."""

    days: DataFrame
    first_day: dt.date


def replay_caps(changes: DataFrame) -> CapReplay | None:
    """Replay the feed day by day: after each day's changes, customers inserted or updated that
    day and still present with a limit above five times the smallest positive limit get that
    cap; capped values carry into later days. None for an empty feed.

    A customer's value only changes on days it is touched, so the state is a set of segments
    ``[day set, next own change)`` whose value is the raw limit, capped with the smallest
    positive limit ``m`` of its start day. ``m`` per day is the minimum over the segments
    active that day (the cap never lowers the day's own minimum), so the series is the unique
    fixpoint of "minimum over segments capped with the series". Starting from the uncapped
    minimum, each round is one distributed aggregation and fixes at least the earliest wrong
    day; the series is bounded by the day span and lives on the driver."""
    first_day, last_day = changes.agg(F.to_date(F.min("cambiado")), F.to_date(F.max("cambiado"))).first()
    if first_day is None:
        return None
    days = (last_day - first_day).days + 1
    following = Window.partitionBy("id_cliente").orderBy("dia")
    segments = cut_lineage(_daily_last(changes, first_day).withColumn("fin", F.coalesce(F.lead("dia").over(following), F.lit(days))))
    positive = segments.where((F.col("op") != "D") & (F.col("limite") > 0))

    def cap(series: list) -> F.Column:
        literal = F.array(*[F.lit(v).cast("decimal(18,2)") for v in series])
        return money(F.element_at(literal, F.col("dia") + 1) * F.lit(CAP_FACTOR))

    series: list = [None] * days
    for rounds in range(days + 1):
        intervals = (positive.select(F.col("dia").alias("a"), (F.col("dia") + 1).alias("b"),
                                     F.col("limite").alias("v"))
                     .unionByName(positive.select((F.col("dia") + 1).alias("a"), F.col("fin").alias("b"),
                                                  F.least("limite", cap(series)).alias("v"))))
        updated = interval_min(intervals, "a", "b", "v", days)
        if updated == series:
            break
        series = updated
    log.info("credit cap replay converged after %d rounds over %d days", rounds + 1, days)
    return CapReplay(segments.withColumn("tope", cap(series)), first_day)


def after_cap() -> F.Column:
    """The limit after the day's cut; a NULL limit or cap cuts nothing."""
    return money(F.when(F.col("limite") > F.col("tope"), F.col("tope")).otherwise(F.col("limite")))


def credit_cap_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final customer state after capping the touched limits of each day of the whole feed."""
    replay = replay_caps(_feed(spark, data_dir))
    if replay is None:
        return spark.createDataFrame([], "id_cliente bigint, nombre string, limite_credito decimal(18,2)")
    last = latest_per_key(replay.days.drop("fin"), ["id_cliente"], ["dia"])
    return last.where(F.col("op") != "D").select("id_cliente", "nombre", after_cap().alias("limite_credito"))


# ---------------------------------------------------------------- daily cap run on stored state

CAP_STATE = "id_cliente bigint, dia date, nombre string, limite_credito decimal(18,2), eliminado boolean"
LIMIT_COUNTS = "limite_credito decimal(18,2), clientes bigint"
LIMIT_CUTS = "dia date, id_cliente bigint, limite_pedido decimal(18,2), limite_credito decimal(18,2)"


class DailyCaps:
    """Credit cap runs that each start from the state stored the day before.

    ``estado`` gets a row for every customer that a day touches, so it holds the state after each day.
    ``conteos`` has the number of customers for every limit: from it the smallest positive limit follows
    without reading the customers, also after updates and deletions. ``cortes`` are the limits that were cut. A day
    changes all three at once or not at all."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = CommittedTables(spark, root)

    def last_day(self) -> dt.date | None:
        """The latest day that has been run."""
        return max((dt.date.fromisoformat(period) for table, period, _ in self.tables.listed()[1] if table == "cortes"), default=None)

    def state(self, day: dt.date | None = None, of: DataFrame | None = None) -> DataFrame:
        """The customers (only those ``of`` the given ids) as stored after ``day`` (default: the last one)."""
        rows = self.tables.read("estado", CAP_STATE)
        rows = rows if day is None else rows.where(F.col("dia") <= F.lit(day))
        rows = rows if of is None else join_dimension(rows, of, ["id_cliente"], "left_semi")
        return latest_per_key(rows, ["id_cliente"], ["dia"]).where(~F.col("eliminado")).drop("eliminado")

    def cuts(self) -> DataFrame:
        return self.tables.read("cortes", LIMIT_CUTS)

    def _store(self, touched: DataFrame, counts: DataFrame, day: dt.date) -> None:
        """``touched``: customer, day, name, limit asked for (``limite``), ``op`` and ``tope``."""
        change = self.tables.change()
        gone = F.col("op") == "D"
        change.append("estado", touched.select("id_cliente", "dia", "nombre", after_cap().alias("limite_credito"), gone.alias("eliminado")), day.isoformat())
        change.replace("conteos", counts)
        change.append("cortes", touched.where(~gone & (F.col("limite") > F.col("tope"))).select(
            "dia", "id_cliente", F.col("limite").alias("limite_pedido"), after_cap().alias("limite_credito")), day.isoformat())
        change.commit()

    def backfill(self, changes: DataFrame) -> None:
        """Start from a past feed: run all its days in one pass."""
        replay = replay_caps(changes)
        if replay is None:
            return
        touched = replay.days.withColumn("dia", F.date_add(F.lit(replay.first_day), F.col("dia")))
        final = latest_per_key(touched.drop("fin"), ["id_cliente"], ["dia"]).where(F.col("op") != "D")
        counts = final.groupBy(after_cap().alias("limite_credito")).agg(F.count(F.lit(1)).alias("clientes"))
        self._store(touched, counts, touched.agg(F.max("dia")).first()[0])

    def run_day(self, changes: DataFrame, day: dt.date) -> None:
        """Apply the changes of ``day`` to the stored state and cut what exceeds the cap. A day that was run
        already, or lies before one that was, changes nothing."""
        last = self.last_day()
        if last is not None and day <= last:
            return
        today = _daily_last(changes.where(~_before(day) & _before(day + dt.timedelta(days=1))), day)
        today = cut_lineage(today.withColumn("dia", F.lit(day)))
        known = self.state(of=today.select("id_cliente"))
        counted = lambda df, limit, n: df.select(limit.alias("limite_credito"), F.lit(n).cast("bigint").alias("clientes"))
        total = lambda df: df.groupBy("limite_credito").agg(F.sum("clientes").cast("bigint").alias("clientes")).where("clientes > 0")
        rest = cut_lineage(self.tables.read("conteos", LIMIT_COUNTS).unionByName(counted(known, F.col("limite_credito"), -1)))
        here = today.where(F.col("op") != "D")
        smallest = total(rest.unionByName(counted(here, F.col("limite"), 1))).where("limite_credito > 0").agg(F.min("limite_credito")).first()[0]
        touched = today.withColumn("tope", money(F.lit(None if smallest is None else smallest * CAP_FACTOR)))
        after = counted(touched.where(F.col("op") != "D"), after_cap(), 1)
        self._store(touched, total(rest.unionByName(after)), day)


def credit_cap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every limit that a daily run cut: the past in one pass, then the feed's last day from the stored state."""
    changes = _feed(spark, data_dir)
    caps = DailyCaps(spark, run_dir(spark, "credit_cap_daily"))
    day = changes.agg(F.to_date(F.max("cambiado"))).first()[0]
    if day is not None:
        caps.backfill(changes.where(_before(day)))
        caps.run_day(changes, day)
    return caps.cuts()


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations, used by the tests as an oracle.

CREDIT_STATE_SQL = """
SELECT id_cliente, despues.nombre AS nombre, despues.limite_credito AS limite_credito,
       seq AS ultimo_seq, cambiado AS ultimo_cambio
FROM (SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM cambio_credito))
WHERE rn = 1 AND op <> 'D'
"""

CREDIT_LIMIT_AUDIT_SQL = """
SELECT DISTINCT seq, id_cliente, despues.nombre AS nombre, antes.limite_credito AS limite_anterior,
       despues.limite_credito AS limite_nuevo, cambiado
FROM cambio_credito WHERE op = 'U'
"""

CUSTOMER_INSERT_AUDIT_SQL = """
SELECT DISTINCT seq, id_cliente, despues.nombre AS nombre, cambiado FROM cambio_credito WHERE op = 'I'
"""

CUSTOMER_DELETE_AUDIT_SQL = """
SELECT DISTINCT seq, id_cliente, antes.nombre AS nombre, cambiado FROM cambio_credito WHERE op = 'D'
"""

CREDIT_FLOOR_SQL = """
SELECT DISTINCT seq, id_cliente,
       CASE WHEN despues.limite_credito < 1000 THEN 1000.00 ELSE despues.limite_credito END AS limite_credito
FROM cambio_credito WHERE op = 'I'
"""

CREDIT_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(limite_credito), 0) AS DECIMAL(18,2)) AS total_limites, count(*) AS clientes
FROM ({CREDIT_STATE_SQL})
"""

CREDIT_AUDIT_STREAM_SQL = """
SELECT DISTINCT op, seq, id_cliente, CASE WHEN op = 'D' THEN antes.nombre ELSE despues.nombre END AS nombre,
       antes.limite_credito AS limite_anterior, despues.limite_credito AS limite_nuevo, cambiado
FROM cambio_credito
"""

CUSTOMER_HEADCOUNT_SQL = f"SELECT count(*) AS clientes FROM ({CREDIT_STATE_SQL})"

CUSTOMER_UPDATE_NOTE_SQL = """
SELECT DISTINCT seq, antes.id_cliente AS id_anterior, cambiado,
       'Se actualizó información de empleado' AS cambios_realizados
FROM cambio_credito WHERE op = 'U'
"""

DELETED_CUSTOMER_ARCHIVE_SQL = """
SELECT DISTINCT seq, antes.id_cliente AS id_cliente, antes.nombre AS nombre, antes.limite_credito AS limite_credito,
       cambiado AS eliminado
FROM cambio_credito WHERE op = 'D'
"""

_STATE_BEFORE_SQL = """
SELECT id_cliente, despues.nombre AS nombre, despues.limite_credito AS limite_credito
FROM (SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM cambio_credito WHERE cambiado < TIMESTAMP '{day}'))
WHERE rn = 1 AND op <> 'D'
"""

CREDIT_SNAPSHOT_CHANGES_SQL = f"""
WITH b AS ({_STATE_BEFORE_SQL.format(day="2024-01-01")}), c AS ({_STATE_BEFORE_SQL.format(day="2024-07-01")})
SELECT CASE WHEN b.id_cliente IS NULL THEN 'I' WHEN c.id_cliente IS NULL THEN 'D' ELSE 'U' END AS op,
       coalesce(b.id_cliente, c.id_cliente) AS id_cliente,
       CASE WHEN b.id_cliente IS NOT NULL THEN
         {{'id_cliente': b.id_cliente, 'nombre': b.nombre, 'limite_credito': b.limite_credito}} END AS antes,
       CASE WHEN c.id_cliente IS NOT NULL THEN
         {{'id_cliente': c.id_cliente, 'nombre': c.nombre, 'limite_credito': c.limite_credito}} END AS despues
FROM b FULL OUTER JOIN c ON b.id_cliente = c.id_cliente
WHERE b.id_cliente IS NULL OR c.id_cliente IS NULL
   OR b.nombre IS DISTINCT FROM c.nombre OR b.limite_credito IS DISTINCT FROM c.limite_credito
"""

CREDIT_LIMIT_HISTORY_SQL = """
WITH c AS (SELECT id_cliente, seq, cambiado, op <> 'D' AS aqui, CASE WHEN op <> 'D' THEN despues.limite_credito END AS limite
           FROM (SELECT DISTINCT * FROM cambio_credito)),
b AS (SELECT *, lag(seq) OVER w IS NULL OR aqui <> lag(aqui) OVER w OR limite IS DISTINCT FROM lag(limite) OVER w AS nuevo
      FROM c WINDOW w AS (PARTITION BY id_cliente ORDER BY seq)),
r AS (SELECT *, sum(nuevo::INT) OVER (PARTITION BY id_cliente ORDER BY seq) AS n FROM b),
g AS (SELECT id_cliente, n, min(seq) AS seq_desde, any_value(aqui) AS aqui, min(limite) AS limite_credito, arg_min(cambiado, seq) AS desde,
             count(*) AS cambios FROM r GROUP BY ALL)
SELECT id_cliente, seq_desde, limite_credito, desde, hasta, cambios
FROM (SELECT *, lead(desde) OVER (PARTITION BY id_cliente ORDER BY n) AS hasta FROM g) WHERE aqui
"""
