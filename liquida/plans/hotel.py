"""Hotel billing: a monthly bill per guest with lodging, tours and consumption, discounts, and
conversion at an exchange rate; plus loyalty points and a lookup error log.

A stay is billed in the month of its check-out (``ingreso + estadia`` days). Per guest:

* ``alojamiento`` = sum over the guest's billed stays and their rooms of
  ``(room rate + minibar) * nights``;
* ``tours`` = tour price times people over all the guest's tours, 0 without tours;
* ``consumos`` = the guest's purchases; ``dcto_consumo`` = ``round(consumos * band rate)``;
* ``dcto_agencia`` = ``round(subtotal * agency rate)`` for the agencies with a discount;
* ``total = alojamiento + tours + consumos - dcto_consumo - dcto_agencia``.

Discounts round to whole units; then all seven amounts are converted at the exchange rate
without further rounding. Points are 150 per 100000 of the converted total, pro rata.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liquida.functions.expressions import apply_rate, concat_text, money, parse_period
from liquida.operators.errors import number_errors
from liquida.operators.joins import join_dimension
from liquida.operators.lookups import NO_DATA_FOUND, band_lookup, key_lookup
from liquida.sources.sinks import replace_period

DEFAULT_PERIOD = "08/2023"
DEFAULT_RATE = 840
AGENCY_FALLBACK = "NO POSEE AGENCIA"
# Agency discount rates by agency name; other agencies get none.
AGENCY_RATES = {"VIAJES ALBERTI": Decimal("0.1"), "VIAJES ENIGMA": Decimal("0.2")}
# 150 points per 100000 of the converted total.
POINTS_RATE = Decimal("0.0015")

BILL_COLUMNS = ["id_huesped", "nombre", "agencia", "alojamiento", "consumos", "tours", "subtotal",
                "dcto_consumo", "dcto_agencia", "total"]
CONVERTED = ["alojamiento", "consumos", "tours", "subtotal", "dcto_consumo", "dcto_agencia", "total"]


@dataclass
class HotelInputs:
    """The hotel tables a billing run reads.

    guests(id_huesped, nombre, id_agencia); stays(id_reserva, id_huesped, ingreso, estadia);
    stay_rooms(id_reserva, id_habitacion), one row per room booked; rooms(id_habitacion,
    valor_habitacion, valor_minibar); tours_taken(id_huesped, id_tour, num_personas);
    tours(id_tour, valor_tour); agencies(id_agencia, nom_agencia); purchases(id_huesped, monto);
    discount_bands(minimo, maximo, valor)."""

    guests: DataFrame
    stays: DataFrame
    stay_rooms: DataFrame
    rooms: DataFrame
    tours_taken: DataFrame
    tours: DataFrame
    agencies: DataFrame
    purchases: DataFrame
    discount_bands: DataFrame


def checked_out(stays: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Stays whose check-out date (``ingreso + estadia`` days) falls in ``period`` (MM/YYYY)."""
    p = parse_period(period, "MM/YYYY")
    out = stays.withColumn("salida", F.date_add("ingreso", F.col("estadia")))
    return out.where(p.contains("salida"))


def tour_amount(h: HotelInputs) -> DataFrame:
    """Tour charges per guest over all dates; 0 without tours."""
    priced = join_dimension(h.tours_taken, h.tours, ["id_tour"])
    per_guest = priced.groupBy("id_huesped").agg(
        F.sum(F.col("valor_tour") * F.col("num_personas")).alias("_tours"))
    return (h.guests.select("id_huesped").join(per_guest, "id_huesped", "left")
            .select("id_huesped", money(F.coalesce("_tours", F.lit(0))).alias("tours")))


def consumption_discount(h: HotelInputs) -> DataFrame:
    """Purchases per guest (0 without any), the band rate and the rounded discount, plus
    ``_purchases`` (rows found) and ``_n_band`` (bands matched) for the error log."""
    per_guest = h.purchases.groupBy("id_huesped").agg(
        F.sum(money("monto")).alias("_sum"), F.count(F.lit(1)).alias("_purchases"))
    rows = (h.guests.select("id_huesped").join(per_guest, "id_huesped", "left")
            .select("id_huesped", money(F.coalesce("_sum", F.lit(0))).alias("consumos"),
                    F.coalesce("_purchases", F.lit(0)).alias("_purchases")))
    banded = band_lookup(rows, "consumos", h.discount_bands, ["valor"], "_n_band")
    return banded.select("id_huesped", "consumos", F.col("valor").alias("tasa"),
                         apply_rate("consumos", "valor").alias("dcto_consumo"), "_purchases", "_n_band")


def agency_name(h: HotelInputs) -> DataFrame:
    """Agency name per guest, the fallback text when it has none, and the lookup outcome."""
    found = key_lookup(h.guests, h.agencies, "id_agencia", "id_agencia", {"_name": F.first("nom_agencia")},
                       "_n_agency")
    one = F.col("_n_agency") == 1
    return found.select("id_huesped", F.when(one, F.col("_name")).otherwise(F.lit(AGENCY_FALLBACK)).alias("agencia"),
                        F.when(one, F.lit(None)).otherwise(F.lit(NO_DATA_FOUND)).alias("codigo"))


def bill(h: HotelInputs, period: str = DEFAULT_PERIOD, rate: int | Decimal = DEFAULT_RATE,
         agency_rates: dict[str, Decimal] | None = None, grain: str = "guest") -> DataFrame:
    """Bills of the guests with a stay checked out in ``period``, with lookup outcomes kept.

    ``grain="guest"`` bills each guest once; ``grain="guest_stay"`` bills each (guest, stay
    length) separately, each such bill carrying the guest's tours and consumption (the
    original grouping, which charges those twice for a guest with two stay lengths)."""
    if grain not in ("guest", "guest_stay"):
        raise ValueError(f"grain must be 'guest' or 'guest_stay', not {grain!r}")
    keys = ["id_huesped"] if grain == "guest" else ["id_huesped", "estadia"]
    rates = AGENCY_RATES if agency_rates is None else agency_rates
    stays = checked_out(h.stays, period).select("id_reserva", "id_huesped", "estadia")
    lodging = (stays.join(h.stay_rooms, "id_reserva").join(h.rooms, "id_habitacion")
               .groupBy(*keys)
               .agg(F.sum((F.col("valor_habitacion") + F.col("valor_minibar")) * F.col("estadia")).alias("_lodging")))
    billed = (stays.select(*keys).distinct()
              .join(h.guests.select("id_huesped", "nombre"), "id_huesped")
              .join(lodging, keys, "left")
              .join(tour_amount(h), "id_huesped", "left")
              .join(consumption_discount(h), "id_huesped", "left")
              .join(agency_name(h).withColumnRenamed("codigo", "_agency_code"), "id_huesped", "left"))
    agency_rate = F.lit(0)
    for name, r in rates.items():
        agency_rate = F.when(F.col("agencia") == F.lit(name), F.lit(r)).otherwise(agency_rate)
    subtotal = money(F.coalesce("_lodging", F.lit(0)) + F.col("tours") + F.col("consumos"))
    billed = (billed.withColumn("alojamiento", money(F.coalesce("_lodging", F.lit(0))))
              .withColumn("subtotal", subtotal)
              .withColumn("dcto_agencia", apply_rate("subtotal", agency_rate.cast("decimal(9,6)")))
              .withColumn("total", money(F.col("subtotal") - F.col("dcto_consumo") - F.col("dcto_agencia"))))
    converted = {c: money(F.col(c) * F.lit(rate)) for c in CONVERTED}
    return billed.withColumns(converted)


def bills(billed: DataFrame) -> DataFrame:
    return billed.select(BILL_COLUMNS)


def points(billed: DataFrame) -> DataFrame:
    """Loyalty points per bill: ``round(total / 100000 * 150)``, exact, halves away from zero."""
    return billed.select("id_huesped", "nombre", "total",
                         F.round(F.col("total") * F.lit(POINTS_RATE), 0).cast("bigint").alias("puntos"))


def billing_errors(billed: DataFrame) -> DataFrame:
    """One error per (guest, routine) fault, numbered by guest then routine."""
    faults = F.array(
        F.struct(F.lit("agency_name").alias("rutina"), F.col("_agency_code").alias("codigo")),
        F.struct(F.lit("consumption_discount").alias("rutina"),
                 F.when(F.col("_n_band") == 0, F.lit(NO_DATA_FOUND)).alias("codigo")),
        F.struct(F.lit("guest_consumption").alias("rutina"),
                 F.when(F.col("_purchases") == 0, F.lit(NO_DATA_FOUND)).alias("codigo")))
    errors = (billed.select(F.col("id_huesped").alias("clave"),
                            F.explode(F.filter(faults, lambda f: f["codigo"].isNotNull())).alias("f"))
              .select("f.rutina", "clave", "f.codigo"))
    errors = errors.withColumn("mensaje", concat_text(F.lit("Huésped "), F.col("clave"), F.lit(": "),
                                                      F.col("rutina"), F.lit(" sin datos"), sep=""))
    return number_errors(errors, ["clave", "rutina"])


def run_guest_billing(h: HotelInputs, out_dir: str, period: str = DEFAULT_PERIOD,
                      rate: int | Decimal = DEFAULT_RATE,
                      agency_rates: dict[str, Decimal] | None = None) -> None:
    """Store the month's bills, points and errors, replacing that month only."""
    billed = bill(h, period, rate, agency_rates).cache()
    for name, rows in (("detalle", bills(billed)), ("puntos", points(billed)), ("errores", billing_errors(billed))):
        replace_period(rows, f"{out_dir}/{name}", {"periodo": period})
    billed.unpersist()
