"""Writable wide rows: routing member-and-boat rows into the parent and child tables.

A wide row carries a member's columns and one of their boats' columns side by side. Routing
writes the boat columns to the child table and the member columns to the parent table, a
member once however many boats it has; the parent is reduced with an aggregate, so a member
with very many boats is combined map-side rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.session import run_dir
from liquida.sources.sinks import append_new
from liquida.sources.tables import Tables

MEMBER_COLUMNS = ["rut_socio", "nombre_socio", "apellido_socio", "direccion_socio", "telefono_socio",
                  "fecha_ingreso"]
BOAT_COLUMNS = ["matricula_embarcacion", "nombre_embarcacion", "tipo_embarcacion",
                "dimensiones_embarcacion", "rut_socio"]


def wide_member_boats(t: Tables) -> DataFrame:
    """The wide view: every boat joined to its member."""
    socio = t.socio
    return t.embarcacion.join(socio, "rut_socio").select(
        *MEMBER_COLUMNS, *[c for c in BOAT_COLUMNS if c != "rut_socio"])


def split_view_rows(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parent member rows, one per member with its routed boat count; child boat rows)."""
    child = wide.select(*BOAT_COLUMNS)
    others = [c for c in MEMBER_COLUMNS if c != "rut_socio"]
    parent = wide.groupBy("rut_socio").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("boats"))
    return parent, child


def store_view_rows(wide: DataFrame, out_dir: str) -> None:
    """Write child boat rows and parent member rows, never storing a key twice."""
    parent, child = split_view_rows(wide)
    append_new(child, f"{out_dir}/embarcacion", ["matricula_embarcacion"])
    append_new(parent.drop("boats"), f"{out_dir}/socio", ["rut_socio"])


def member_boat_view_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide member-and-boat rows in both tables; the stored members with their stored boats' count."""
    out = run_dir(spark, "member_boats")
    store_view_rows(wide_member_boats(Tables(spark, data_dir)), out)
    boats = spark.read.parquet(f"{out}/embarcacion").groupBy("rut_socio").agg(F.count(F.lit(1)).alias("boats"))
    return spark.read.parquet(f"{out}/socio").join(boats, "rut_socio").select("rut_socio", "nombre_socio", "apellido_socio", "boats")
