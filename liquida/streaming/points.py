"""Hotel loyalty points that follow a guest's purchases and tours as they stream in."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liquida.functions.expressions import money
from liquida.operators.dedup import latest_per_key
from liquida.operators.joins import join_dimension
from liquida.plans import hotel
from liquida.session import cut_lineage
from liquida.streaming.jobs import AVAILABLE_NOW, start_sink
from liquida.streaming.sources import BatchTable

POINTS = T.StructType([T.StructField("id_huesped", T.LongType()), T.StructField("nombre", T.StringType()),
                       T.StructField("total", T.DecimalType(18, 2)), T.StructField("puntos", T.LongType())])
BEFORE_ALL = -1  # the batch of bills without any purchase or tour


def start_guest_points(h: hotel.HotelInputs, out: str, checkpoint: str, period: str = hotel.DEFAULT_PERIOD, rate: int = hotel.DEFAULT_RATE,
                       agency_rates: dict[str, Decimal] | None = None, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep total and points of every guest billed in ``period`` current; ``h.purchases`` and ``h.tours_taken`` are
    streams, the other inputs static. The sums of a guest are kept in the state store, and each micro-batch bills
    the guests it touches anew, so one that moves into another discount band gets its new total."""
    spark = h.guests.sparkSession
    stays = cut_lineage(hotel.checked_out(h.stays, period).drop("salida"))
    month = replace(h, stays=stays, stay_rooms=cut_lineage(h.stay_rooms.join(stays, "id_reserva", "left_semi")),
                    guests=cut_lineage(h.guests.join(stays, "id_huesped", "left_semi")))
    table = BatchTable(spark, out, POINTS)

    def store(sums: DataFrame, batch_id: int) -> None:
        sums = cut_lineage(sums)  # read several times: the stateful plan behind it runs once
        # A guest's sums stand for one purchase and one tour.
        billed = replace(month, guests=month.guests if batch_id == BEFORE_ALL else month.guests.join(sums, "id_huesped", "left_semi"),
                         purchases=sums.select("id_huesped", F.col("compras").alias("monto")),
                         tours=sums.select(F.col("id_huesped").alias("id_tour"), F.col("tours").alias("valor_tour")),
                         tours_taken=sums.select("id_huesped", F.col("id_huesped").alias("id_tour"), F.lit(1).alias("num_personas")))
        table.write(hotel.points(hotel.bill(billed, period, rate, agency_rates)), batch_id)

    store(spark.createDataFrame([], "id_huesped bigint, compras decimal(28,2), tours decimal(28,2)"), BEFORE_ALL)
    bought = h.purchases.select("id_huesped", money("monto").alias("compra"), money(F.lit(None)).alias("tour"))
    toured = join_dimension(h.tours_taken, h.tours, ["id_tour"]).select(
        "id_huesped", money(F.lit(None)).alias("compra"), money(F.col("valor_tour") * F.col("num_personas")).alias("tour"))
    sums = bought.unionByName(toured).groupBy("id_huesped").agg(F.sum("compra").alias("compras"), F.sum("tour").alias("tours"))
    return start_sink(sums, checkpoint, trigger, store)


def guest_points_result(spark: SparkSession, out: str) -> DataFrame:
    """The last stored row of every guest."""
    return latest_per_key(BatchTable(spark, out, POINTS).read(), ["id_huesped"], ["batch"]).drop("batch")
