"""Seller settlement: monthly order allowances, status commissions and seller totals.

For a month (``MMYYYY``) every order of a known seller with a known status gets:

* an allowance ``round(s * rate)`` from the single ``asignacion_orden`` band holding the
  subtotal ``s`` (NULL counts as 0), else 0 and an error;
* a commission ``round(subtotal * rate)`` at the seller's status rate; a status listed
  several times pays the 0.03 fallback and logs an error;
* the store address, or a fixed text and an error when the store is missing or repeated.

Seller totals add up the order totals; a NULL total makes the seller's total NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.functions.expressions import (apply_rate, as_rate, concat_text, money, parse_period)
from liquida.operators.changes import SHARE, SHARE_TOTAL, exchange_share, guarded_sum, shares
from liquida.operators.errors import number_errors
from liquida.operators.joins import join_dimension
from liquida.operators.lookups import band_lookup, key_lookup, match_code
from liquida.session import cut_lineage, run_dir
from liquida.sources.commits import Change, CommittedTables
from liquida.sources.sinks import read_stored, replace_partitions, replace_period
from liquida.sources.tables import Tables

DEFAULT_PERIOD = "062024"
STORE_FALLBACK = "NO HAY TIENDA REGISTRADA"
FALLBACK_COMMISSION = Decimal("0.03")
ALLOWANCE_BANDS = "asignacion_orden"

SETTLEMENT_COLUMNS = ["mes", "anno", "id_orden", "fec_orden", "runvendedor", "nombrevendedor",
                      "estado", "tienda", "asignacion", "comision", "total"]


# ---------------------------------------------------------------- seller lookups

def with_status(sellers: DataFrame, statuses: DataFrame) -> DataFrame:
    """Attach the seller status: ``_n_status`` matches, smallest name, rate of a single match."""
    return key_lookup(sellers, statuses, "id_status", "codigo",
                      {"_status_name": F.min("nombre"), "_status_rate": F.first("tasa")}, "_n_status")


def commission_rate() -> Column:
    """Rate of the single status row (even NULL), else the 0.03 fallback."""
    return F.when(F.col("_n_status") == 1, as_rate("_status_rate")).otherwise(
        F.lit(FALLBACK_COMMISSION).cast("decimal(9,6)"))


def with_store(sellers: DataFrame, stores: DataFrame, fallback: str = STORE_FALLBACK) -> DataFrame:
    """Attach the store address of a single match, else the ``fallback`` text."""
    found = key_lookup(sellers, stores, "id_tienda", "codigo", {"_store_addr": F.first("direccion")},
                       "_n_store")
    return found.withColumn("tienda", F.when(F.col("_n_store") == 1, F.col("_store_addr"))
                            .otherwise(F.lit(fallback)))


def unique_orders(orden: DataFrame) -> DataFrame:
    """Resent orders are exact copies sharing ``id_orden``: keep one."""
    return orden.dropDuplicates(["id_orden"])


# ---------------------------------------------------------------- settlement

def seller_terms(t: Tables, sellers: DataFrame, *keep: str) -> DataFrame:
    """What a seller's settlement rows have in common: name, store, status and commission rate."""
    found = with_store(with_status(sellers, t.catalog("estado_vendedor")), t.catalog("tienda"))
    return found.select("numvendedor", "runvendedor", "nombrevendedor", "tienda", "_n_status", "_n_store",
                        F.col("_status_name").alias("estado"), commission_rate().alias("_rate"), *keep)


def settle(t: Tables, period: str | None = DEFAULT_PERIOD, terms: DataFrame | None = None,
           orders: DataFrame | None = None) -> DataFrame:
    """Settlement rows for ``period`` (``None``: every month), with lookup counts kept as
    ``_n_band``, ``_n_status`` and ``_n_store`` for the error log. ``terms`` of the sellers to settle
    default to those of all registered sellers with a known status, ``orders`` to the stored ones."""
    orders = t.orden if orders is None else orders
    if period is not None:
        orders = orders.where(parse_period(period, "MMYYYY").contains("fec_orden"))
    orders = unique_orders(orders.select("id_orden", "numvendedor", "fec_orden", "subtotal"))
    if terms is None:
        terms = seller_terms(t, t.vendedor).where(F.col("_n_status") >= 1)
    rows = join_dimension(orders, terms, ["numvendedor"])
    rows = band_lookup(rows, F.coalesce(F.col("subtotal"), F.lit(0)), t.band_set(ALLOWANCE_BANDS),
                       ["valor"], "_n_band")
    if period is not None:
        p = parse_period(period, "MMYYYY")
        rows = rows.withColumn("mes", F.lit(p.month)).withColumn("anno", F.lit(p.year))
    else:
        rows = rows.withColumn("mes", F.month("fec_orden")).withColumn("anno", F.year("fec_orden"))
    allowance = F.when(F.col("_n_band") == 1,
                       apply_rate(F.coalesce(F.col("subtotal"), F.lit(0)).cast("decimal(18,2)"), "valor")
                       ).otherwise(money(F.lit(0)))
    return (rows.withColumn("asignacion", allowance)
            .withColumn("comision", apply_rate("subtotal", "_rate"))
            .withColumn("total", money(F.col("asignacion") + F.col("comision"))))


def settle_all_sellers(t: Tables, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Settlement rows of every seller, also those registered late or without a known status. A seller
    without orders in the month has one row without an order and with zero amounts."""
    late = t.vendedor_alta.join(t.vendedor.select("numvendedor"), "numvendedor", "left_anti")
    terms = cut_lineage(seller_terms(t, t.vendedor.unionByName(late)))
    p = parse_period(period, "MMYYYY")
    active = t.orden.where(p.contains("fec_orden")).select("numvendedor").distinct()
    zero = money(F.lit(0))
    idle = terms.join(active, "numvendedor", "left_anti").select(
        "*", F.lit(p.month).alias("mes"), F.lit(p.year).alias("anno"), F.lit(1).cast("bigint").alias("_n_band"),
        zero.alias("asignacion"), zero.alias("comision"), zero.alias("total"))
    return settle(t, period, terms).unionByName(idle, allowMissingColumns=True)


def settlement_faults(settled: DataFrame, *keep: str) -> DataFrame:
    """One row per (order, routine) fault: rutina, clave (order id), codigo, mensaje, and the columns to ``keep``."""
    faults = F.array(
        F.struct(F.lit("order_allowance").alias("rutina"), match_code("_n_band").alias("codigo")),
        F.struct(F.lit("status_commission").alias("rutina"),
                 match_code("_n_status").alias("codigo")),
        F.struct(F.lit("store_address").alias("rutina"), match_code("_n_store").alias("codigo")))
    subject = F.when(F.col("id_orden").isNull(), concat_text(F.lit("Vendedor"), "numvendedor")).otherwise(
        concat_text(F.lit("Orden"), "id_orden"))
    errors = (settled.select(F.col("id_orden").alias("clave"), subject.alias("_subject"), *keep,
                             F.explode(F.filter(faults, lambda f: f["codigo"].isNotNull())).alias("f"))
              .select("f.rutina", "clave", "f.codigo", "_subject", *keep))
    return errors.withColumn("mensaje", concat_text(F.col("_subject"), F.lit(": "), F.col("rutina"),
                                                    F.lit(" sin fila única"), sep="")).drop("_subject")


def settlement_errors(settled: DataFrame) -> DataFrame:
    """Settlement faults numbered by order id then routine."""
    return number_errors(settlement_faults(settled), ["clave", "rutina"])


SELLER_SHARE = f"runvendedor string, {SHARE}"


def change_seller_totals(change: Change, settled: DataFrame, batch: str) -> None:
    """Add the order totals of newly stored detail rows to the stored seller totals.

    What each ``batch`` (a month) added is kept next to the totals, and a batch that runs again first takes
    its old share back, so a replay changes nothing."""
    new = change.replace("aportes", shares(settled, "runvendedor", "total"), batch)
    old = change.tables.read("aportes", SELLER_SHARE, batch)
    totals = change.tables.read("totales", SELLER_SHARE)
    change.replace("totales", exchange_share(totals, old, new, "runvendedor"))


def stored_seller_totals(tables: CommittedTables) -> DataFrame:
    """The total of every seller over all months stored so far."""
    return tables.read("totales", SELLER_SHARE).select("runvendedor", money(F.expr(SHARE_TOTAL)).alias("total_asignaciones"))


def report_lines(settled: DataFrame) -> DataFrame:
    """One printable line per settlement row; NULL prints as empty text."""
    return settled.select(concat_text(*SETTLEMENT_COLUMNS).alias("linea"))


def run_seller_settlement(t: Tables, out_dir: str, period: str = DEFAULT_PERIOD, all_sellers: bool = False) -> None:
    """Store the month's detail rows (replacing that month), its errors and printable lines, and add them to
    the seller totals of all months. ``all_sellers`` settles idle sellers too, with zero amounts."""
    settled = cut_lineage(settle_all_sellers(t, period) if all_sellers else settle(t, period))
    p = parse_period(period, "MMYYYY")
    replace_period(settled.select("numvendedor", *SETTLEMENT_COLUMNS), f"{out_dir}/detalle", {"anno": p.year, "mes": p.month})
    replace_period(settlement_errors(settled), f"{out_dir}/errores", {"periodo": period})
    report_lines(settled).write.mode("overwrite").text(f"{out_dir}/lineas/periodo={period}")
    change = CommittedTables(t.spark, f"{out_dir}/vendedores").change()
    change_seller_totals(change, settled, period)
    change.commit()


# ---------------------------------------------------------------- queries over a table folder

def _settled_folder(spark: SparkSession, data_dir: str, period: str, all_sellers: bool = False) -> str:
    """Run the month's settlement and return the folder that holds all it stored."""
    out = run_dir(spark, "seller_settlement")
    run_seller_settlement(Tables(spark, data_dir), out, period, all_sellers)
    return out


def seller_settlement(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Stored settlement row per kept order of the month."""
    return spark.read.parquet(f"{_settled_folder(spark, data_dir, period)}/detalle").select(SETTLEMENT_COLUMNS)


def seller_settlement_all_sellers(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Stored settlement rows of the month with every seller, those without orders at zero."""
    out = _settled_folder(spark, data_dir, period, all_sellers=True)
    return spark.read.parquet(f"{out}/detalle").select("numvendedor", *SETTLEMENT_COLUMNS)


def seller_settlement_errors(spark: SparkSession, data_dir: str,
                             period: str = DEFAULT_PERIOD) -> DataFrame:
    """Lookup faults of the month's settlement, one per routine and order."""
    return settlement_errors(settle(Tables(spark, data_dir), period))


def seller_totals(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Stored allowance totals per seller after the month's settlement on empty tables."""
    return stored_seller_totals(CommittedTables(spark, f"{_settled_folder(spark, data_dir, period)}/vendedores"))


def seller_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller totals for every month with orders, in one pass."""
    settled = settle(Tables(spark, data_dir), None)
    return settled.groupBy("runvendedor", "anno", "mes").agg(
        money(guarded_sum("total")).alias("total_asignaciones"), F.count(F.lit(1)).alias("ordenes"))


def seller_report_lines(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Stored text line per settlement row."""
    lines = spark.read.text(f"{_settled_folder(spark, data_dir, period)}/lineas/periodo={period}")
    return lines.select(F.col("value").alias("linea"))


def order_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowance rate and amount of every order of every month, with the band outcome."""
    t = Tables(spark, data_dir)
    orders = unique_orders(t.orden.select("id_orden", "subtotal"))
    s = F.coalesce(F.col("subtotal"), F.lit(0)).cast("decimal(18,2)")
    banded = band_lookup(orders, s, t.band_set(ALLOWANCE_BANDS), ["valor"], "_n")
    rate = F.when(F.col("_n") == 1, F.col("valor")).otherwise(F.lit(0)).cast("decimal(9,6)")
    return banded.select("id_orden", "subtotal", rate.alias("tasa"),
                         apply_rate(s, rate).alias("asignacion"), match_code("_n").alias("codigo"))


def seller_store_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store address of every seller, with the fallback text and the lookup outcome."""
    t = Tables(spark, data_dir)
    return with_store(t.vendedor, t.catalog("tienda")).select(
        "numvendedor", "tienda", match_code("_n_store").alias("codigo"))


def seller_commission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission rate of every seller by status, with the 0.03 fallback and the outcome."""
    t = Tables(spark, data_dir)
    return with_status(t.vendedor, t.catalog("estado_vendedor")).select(
        "numvendedor", commission_rate().alias("tasa"), match_code("_n_status").alias("codigo"))


def ingest_orders(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Split the raw order feed into (orders of known sellers, one per id; quarantined rows)."""
    orden = t.orden
    sellers = t.vendedor.select("numvendedor").distinct().withColumn("_known", F.lit(True))
    tagged = join_dimension(orden, sellers, ["numvendedor"], "left")
    known = tagged.where(F.col("_known").isNotNull()).select(orden.columns)
    quarantine = (tagged.where(F.col("_known").isNull()).select(orden.columns)
                  .withColumn("motivo", F.lit("UNKNOWN_SELLER")))
    return unique_orders(known), quarantine


def store_orders(t: Tables, out_dir: str) -> None:
    """Load the order feed: accepted orders by month of ``fec_orden``, rejects to quarantine.
    The stored tables are replaced as a whole, so a rerun or restart neither loses nor repeats orders."""
    accepted, quarantine = ingest_orders(t)
    replace_partitions(accepted.withColumn("mes", F.date_format("fec_orden", "yyyy-MM")),
                         f"{out_dir}/orden", ["mes"])
    replace_partitions(quarantine.withColumn("mes", F.date_format("fec_orden", "yyyy-MM")),
                         f"{out_dir}/orden_rechazos", ["mes"])


def orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders of known sellers, one row per order id, values unchanged."""
    t, out = Tables(spark, data_dir), run_dir(spark, "orders_ingest")
    store_orders(t, out)
    return read_stored(spark, f"{out}/orden", t.orden).select(t.orden.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations at the default parameters, used by the tests as an oracle.

SELLER_SETTLEMENT_SQL = """
WITH o AS (SELECT DISTINCT id_orden, numvendedor, fec_orden, subtotal FROM orden
           WHERE fec_orden >= DATE '2024-06-01' AND fec_orden < DATE '2024-07-01'),
st AS (SELECT codigo, count(*) AS n, min(nombre) AS nombre, min(tasa) AS tasa
       FROM catalogo WHERE tabla = 'estado_vendedor' GROUP BY codigo),
ti AS (SELECT codigo, count(*) AS n, min(direccion) AS direccion FROM catalogo WHERE tabla = 'tienda' GROUP BY codigo),
base AS (SELECT o.*, v.runvendedor, v.nombrevendedor, st.n AS n_st, st.nombre AS estado, st.tasa,
                ti.n AS n_ti, ti.direccion
         FROM o JOIN vendedor v USING (numvendedor) JOIN st ON st.codigo = v.id_status
         LEFT JOIN ti ON ti.codigo = v.id_tienda),
band AS (SELECT b.id_orden, count(t.id_tramo) AS n, min(t.valor) AS valor FROM base b
         LEFT JOIN tramo t ON t.tabla = 'asignacion_orden' AND coalesce(b.subtotal, 0) BETWEEN t.minimo AND t.maximo
         GROUP BY b.id_orden),
calc AS (SELECT base.*,
           CAST(CASE WHEN band.n = 1 THEN round(coalesce(subtotal, 0) * band.valor) ELSE 0 END AS DECIMAL(18,2)) AS asignacion,
           CAST(round(subtotal * CASE WHEN n_st = 1 THEN tasa ELSE 0.03 END) AS DECIMAL(18,2)) AS comision
         FROM base JOIN band USING (id_orden))
SELECT 6 AS mes, 2024 AS anno, id_orden, fec_orden, runvendedor, nombrevendedor, estado,
       CASE WHEN n_ti = 1 THEN direccion ELSE 'NO HAY TIENDA REGISTRADA' END AS tienda,
       asignacion, comision, asignacion + comision AS total
FROM calc
"""

SELLER_SETTLEMENT_ALL_SELLERS_SQL = """
WITH v AS (SELECT numvendedor, runvendedor, nombrevendedor, id_status, id_tienda FROM vendedor
           UNION ALL SELECT numvendedor, runvendedor, nombrevendedor, id_status, id_tienda FROM vendedor_alta
           WHERE numvendedor NOT IN (SELECT numvendedor FROM vendedor)),
o AS (SELECT DISTINCT id_orden, numvendedor, fec_orden, subtotal FROM orden
      WHERE fec_orden >= DATE '2024-06-01' AND fec_orden < DATE '2024-07-01'),
r AS (SELECT v.*, o.id_orden, o.fec_orden, o.subtotal,
        (SELECT count(*) FROM catalogo c WHERE c.tabla = 'estado_vendedor' AND c.codigo = v.id_status) AS n_st,
        (SELECT min(c.nombre) FROM catalogo c WHERE c.tabla = 'estado_vendedor' AND c.codigo = v.id_status) AS estado,
        (SELECT min(c.tasa) FROM catalogo c WHERE c.tabla = 'estado_vendedor' AND c.codigo = v.id_status) AS tasa,
        (SELECT count(*) FROM catalogo c WHERE c.tabla = 'tienda' AND c.codigo = v.id_tienda) AS n_ti,
        (SELECT min(c.direccion) FROM catalogo c WHERE c.tabla = 'tienda' AND c.codigo = v.id_tienda) AS direccion
      FROM v LEFT JOIN o USING (numvendedor)),
b AS (SELECT o.id_orden, count(t.id_tramo) AS n, min(t.valor) AS valor FROM o
      LEFT JOIN tramo t ON t.tabla = 'asignacion_orden' AND coalesce(o.subtotal, 0) BETWEEN t.minimo AND t.maximo
      GROUP BY o.id_orden),
a AS (SELECT r.*, CAST(CASE WHEN b.n = 1 THEN round(coalesce(subtotal, 0) * b.valor) ELSE 0 END AS DECIMAL(18,2)) AS asignacion,
        CAST(CASE WHEN r.id_orden IS NULL THEN 0
                  ELSE round(subtotal * CASE WHEN n_st = 1 THEN tasa ELSE 0.03 END) END AS DECIMAL(18,2)) AS comision
      FROM r LEFT JOIN b USING (id_orden))
SELECT numvendedor, 6 AS mes, 2024 AS anno, id_orden, fec_orden, runvendedor, nombrevendedor, estado,
       CASE WHEN n_ti = 1 THEN direccion ELSE 'NO HAY TIENDA REGISTRADA' END AS tienda,
       asignacion, comision, asignacion + comision AS total
FROM a
"""

SELLER_TOTALS_SQL = f"""
SELECT runvendedor, CASE WHEN count(*) = count(total) THEN sum(total) END AS total_asignaciones
FROM ({SELLER_SETTLEMENT_SQL}) GROUP BY runvendedor
"""

ORDER_ALLOWANCE_SQL = """
WITH o AS (SELECT DISTINCT id_orden, subtotal FROM orden),
band AS (SELECT o.id_orden, o.subtotal, count(t.id_tramo) AS n, min(t.valor) AS valor FROM o
         LEFT JOIN tramo t ON t.tabla = 'asignacion_orden' AND coalesce(o.subtotal, 0) BETWEEN t.minimo AND t.maximo
         GROUP BY o.id_orden, o.subtotal)
SELECT id_orden, subtotal, CAST(CASE WHEN n = 1 THEN valor ELSE 0 END AS DECIMAL(9,6)) AS tasa,
       CAST(round(coalesce(subtotal, 0) * CASE WHEN n = 1 THEN valor ELSE 0 END) AS DECIMAL(18,2)) AS asignacion,
       CASE WHEN n = 0 THEN 'NO_DATA_FOUND' WHEN n > 1 THEN 'TOO_MANY_ROWS' END AS codigo
FROM band
"""

SELLER_STORE_ADDRESS_SQL = """
SELECT v.numvendedor,
       CASE WHEN count(c.codigo) = 1 THEN min(c.direccion) ELSE 'NO HAY TIENDA REGISTRADA' END AS tienda,
       CASE WHEN count(c.codigo) = 0 THEN 'NO_DATA_FOUND' WHEN count(c.codigo) > 1 THEN 'TOO_MANY_ROWS' END AS codigo
FROM vendedor v LEFT JOIN catalogo c ON c.tabla = 'tienda' AND c.codigo = v.id_tienda
GROUP BY v.numvendedor
"""

SELLER_COMMISSION_RATE_SQL = """
SELECT v.numvendedor,
       CAST(CASE WHEN count(c.codigo) = 1 THEN min(c.tasa) ELSE 0.03 END AS DECIMAL(9,6)) AS tasa,
       CASE WHEN count(c.codigo) = 0 THEN 'NO_DATA_FOUND' WHEN count(c.codigo) > 1 THEN 'TOO_MANY_ROWS' END AS codigo
FROM vendedor v LEFT JOIN catalogo c ON c.tabla = 'estado_vendedor' AND c.codigo = v.id_status
GROUP BY v.numvendedor
"""

ORDERS_INGEST_SQL = """
SELECT DISTINCT o.* FROM orden o WHERE o.numvendedor IN (SELECT numvendedor FROM vendedor)
"""

SELLER_MONTH_ORDER_TOTALS_SQL = """
SELECT numvendedor, year(fec_orden) AS anno, month(fec_orden) AS mes, count(*) AS ordenes,
       CAST(coalesce(sum(subtotal), 0) AS DECIMAL(18,2)) AS subtotal_total
FROM (SELECT DISTINCT * FROM orden) GROUP BY ALL
"""

SELLER_SETTLEMENT_ERRORS_SQL = """
WITH o AS (SELECT DISTINCT id_orden, numvendedor, subtotal FROM orden
           WHERE fec_orden >= DATE '2024-06-01' AND fec_orden < DATE '2024-07-01'),
st AS (SELECT codigo, count(*) AS n FROM catalogo WHERE tabla = 'estado_vendedor' GROUP BY codigo),
ti AS (SELECT codigo, count(*) AS n FROM catalogo WHERE tabla = 'tienda' GROUP BY codigo),
base AS (SELECT o.id_orden, o.subtotal, st.n AS n_st, coalesce(ti.n, 0) AS n_ti
         FROM o JOIN vendedor v USING (numvendedor) JOIN st ON st.codigo = v.id_status
         LEFT JOIN ti ON ti.codigo = v.id_tienda),
band AS (SELECT b.id_orden, count(t.id_tramo) AS n FROM base b
         LEFT JOIN tramo t ON t.tabla = 'asignacion_orden' AND coalesce(b.subtotal, 0) BETWEEN t.minimo AND t.maximo
         GROUP BY b.id_orden),
f AS (SELECT 'order_allowance' AS rutina, id_orden AS clave, n FROM band
      UNION ALL SELECT 'status_commission', id_orden, CASE WHEN n_st > 1 THEN n_st ELSE 1 END FROM base
      UNION ALL SELECT 'store_address', id_orden, n_ti FROM base)
SELECT row_number() OVER (ORDER BY clave, rutina) AS id_error, rutina, clave,
       CASE WHEN n = 0 THEN 'NO_DATA_FOUND' ELSE 'TOO_MANY_ROWS' END AS codigo
FROM f WHERE n <> 1
"""

SELLER_TOTALS_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT id_orden, numvendedor, fec_orden, subtotal FROM orden),
st AS (SELECT codigo, count(*) AS n, min(tasa) AS tasa FROM catalogo WHERE tabla = 'estado_vendedor' GROUP BY codigo),
base AS (SELECT o.*, v.runvendedor, st.n AS n_st, st.tasa FROM o JOIN vendedor v USING (numvendedor)
         JOIN st ON st.codigo = v.id_status),
band AS (SELECT b.id_orden, count(t.id_tramo) AS n, min(t.valor) AS valor FROM base b
         LEFT JOIN tramo t ON t.tabla = 'asignacion_orden' AND coalesce(b.subtotal, 0) BETWEEN t.minimo AND t.maximo
         GROUP BY b.id_orden),
calc AS (SELECT base.runvendedor, year(fec_orden) AS anno, month(fec_orden) AS mes,
           CAST(CASE WHEN band.n = 1 THEN round(coalesce(subtotal, 0) * band.valor) ELSE 0 END AS DECIMAL(18,2))
           + CAST(round(subtotal * CASE WHEN n_st = 1 THEN tasa ELSE 0.03 END) AS DECIMAL(18,2)) AS total
         FROM base JOIN band USING (id_orden))
SELECT runvendedor, anno, mes, CASE WHEN count(*) = count(total) THEN sum(total) END AS total_asignaciones,
       count(*) AS ordenes
FROM calc GROUP BY ALL
"""
