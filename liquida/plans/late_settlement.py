"""Settling orders that a month's run missed: loaded too late, or of a seller registered too late.

The late run settles whatever known sellers' orders are not stored yet, appends them to the stored settlement
and adds them to the seller totals. Run again, it finds nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.functions.expressions import following_month_day
from liquida.operators.joins import join_dimension
from liquida.plans import sales
from liquida.session import cut_lineage, run_dir
from liquida.sources.commits import CommittedTables
from liquida.sources.tables import Tables

# Day of the following month on which a month's orders are settled.
SETTLEMENT_DAY = 10
SETTLED = ("id_orden bigint, anno int, mes int, numvendedor bigint, runvendedor string, nombrevendedor string, estado string, tienda string, "
           "fec_orden date, asignacion decimal(18,2), comision decimal(18,2), total decimal(18,2), motivo string")


def _store(tables: CommittedTables, settled: DataFrame, batch: str, unknown: DataFrame | None = None) -> DataFrame:
    """Append ``settled`` and add it to the seller totals as one change; returns the rows as stored."""
    change = tables.change()
    rows = change.append("seller_settlement", settled.selectExpr(*[c.strip().split()[0] for c in SETTLED.split(", ")]), batch)
    sales.change_seller_totals(change, rows, batch)
    if unknown is not None:
        change.replace("ordenes_sin_vendedor", unknown)
    change.commit()
    return rows


def settle_on_time(t: Tables, tables: CommittedTables, day: int = SETTLEMENT_DAY) -> None:
    """The settlements of all months as they were run on ``day`` of the following month."""
    due = t.orden.where(F.col("registrado") < following_month_day("fec_orden", day))
    _store(tables, sales.settle(t, None, orders=due).withColumn("motivo", F.lit(None).cast("string")), "on time")


def settle_late(t: Tables, tables: CommittedTables) -> DataFrame:
    """Settle the orders that are not stored yet, with the sellers registered late, and return them. Orders
    of sellers that are still unknown are kept in quarantine."""
    late_sellers = t.vendedor_alta.join(t.vendedor.select("numvendedor"), "numvendedor", "left_anti").withColumn("motivo", F.lit("LATE_SELLER"))
    sellers = t.vendedor.withColumn("motivo", F.lit("LATE_ORDER")).unionByName(late_sellers)
    settled = tables.read("seller_settlement", SETTLED).select("id_orden")
    missed = join_dimension(t.orden, settled, ["id_orden"], "left_anti", salts=1)  # an order has few rows, so none is hot
    unknown = join_dimension(sales.unique_orders(missed), sellers.select("numvendedor"), ["numvendedor"], "left_anti")
    terms = cut_lineage(sales.seller_terms(t, sellers, "motivo").where("_n_status >= 1"))
    return _store(tables, sales.settle(t, None, terms, missed), f"late {tables.listed()[0]}", unknown)


def seller_late_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order that the late run adds to the settlements of all months."""
    t, tables = Tables(spark, data_dir), CommittedTables(spark, run_dir(spark, "seller_late_settlement"))
    settle_on_time(t, tables)
    return settle_late(t, tables).select("id_orden", "anno", "mes", "numvendedor", "runvendedor", "motivo", "asignacion", "comision", "total")


# Independent formulation (DuckDB), used by the tests as an oracle.
SELLER_LATE_SETTLEMENT_SQL = """
WITH v AS (SELECT *, false AS alta FROM vendedor UNION ALL
           SELECT *, true FROM vendedor_alta WHERE numvendedor NOT IN (SELECT numvendedor FROM vendedor)),
o AS (SELECT DISTINCT * FROM orden),
s AS (SELECT o.*, v.runvendedor, v.alta,
             (SELECT count(*) FROM catalogo WHERE tabla = 'estado_vendedor' AND codigo = v.id_status) AS n,
             (SELECT min(tasa) FROM catalogo WHERE tabla = 'estado_vendedor' AND codigo = v.id_status) AS tasa,
             (SELECT CASE WHEN count(*) = 1 THEN min(valor) ELSE 0 END FROM tramo
              WHERE tabla = 'asignacion_orden' AND coalesce(o.subtotal, 0) BETWEEN minimo AND maximo) AS valor
      FROM o JOIN v USING (numvendedor)
      WHERE v.alta OR o.registrado >= date_trunc('month', o.fec_orden) + INTERVAL 1 MONTH + INTERVAL 9 DAY),
c AS (SELECT *, round(coalesce(subtotal, 0) * valor) AS asignacion, round(subtotal * CASE WHEN n = 1 THEN tasa ELSE 0.03 END) AS comision
      FROM s WHERE n > 0)
SELECT id_orden, year(fec_orden) AS anno, month(fec_orden) AS mes, numvendedor, runvendedor,
       CASE WHEN alta THEN 'LATE_SELLER' ELSE 'LATE_ORDER' END AS motivo, asignacion, comision, asignacion + comision AS total
FROM c
"""
