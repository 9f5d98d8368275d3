"""Loading members, boats, berths and readings under the constraints that the marina's schema declares.

Tables load in that order, so a row whose parent was refused is refused too. Loaded rows and refused ones, with
the reason, are stored side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liquida.functions.expressions import concat_text
from liquida.operators.joins import join_dimension
from liquida.operators.lookups import DUPLICATE_KEY
from liquida.operators.quality import insert_or_reject
from liquida.session import cut_lineage, run_dir
from liquida.sources.sinks import replace_table
from liquida.sources.tables import Tables

# Longest text in UTF-8 bytes by column.
MAX_BYTES = {"rut_socio": 12, "telefono_socio": 10, "matricula_embarcacion": 7, "periodo": 7, "letra_zona": 2, "mantenimiento": 2}
OTHER_BYTES = 50


@dataclass(frozen=True)
class Constraints:
    """A table's key, other required columns, columns that name a parent table, and the order of loading."""

    key: list[str]
    required: list[str] = field(default_factory=list)
    parents: dict[str, str] = field(default_factory=dict)
    order: list[str] = field(default_factory=list)


MARINA = {
    "socio": Constraints(["rut_socio"]),
    "embarcacion": Constraints(["matricula_embarcacion"], parents={"rut_socio": "socio"}),
    "amarre": Constraints(["numero_amarre"], parents={"rut_socio": "socio", "matricula_embarcacion": "embarcacion"}),
    "consumo": Constraints(["numero_amarre", "rut_socio", "periodo"], ["consumo_agua", "consumo_luz"],
                           {"numero_amarre": "amarre", "rut_socio": "socio"}, ["registrado", "consumo_agua", "consumo_luz"]),
}


def load_table(rows: DataFrame, rules: Constraints, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, refused rows with ``motivo``, the first rule that they break). Of rows with one key the first
    in the rules' order is loaded. ``parents`` has the loaded keys by column."""
    columns = rows.columns
    text = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    rows = rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})
    any_of = lambda tests: F.coalesce(F.exists(F.array(F.lit(False), *tests), lambda x: x), F.lit(False))
    too_long = any_of([F.octet_length(c) > MAX_BYTES.get(c, OTHER_BYTES) for c in text])
    missing = any_of([F.col(c).isNull() for c in rules.key + rules.required])
    for column, keys in parents.items():
        rows = join_dimension(rows, keys.select(column).distinct().withColumn(f"_{column}", F.lit(True)), [column], "left")
    orphan = any_of([F.col(c).isNotNull() & F.col(f"_{c}").isNull() for c in parents])
    reason = F.when(too_long, "TOO_LONG").when(missing, "NULL_VALUE").when(orphan, "NO_PARENT")
    checked = cut_lineage(rows.select(*columns, reason.alias("motivo")))
    loaded, repeated = insert_or_reject(checked.where("motivo IS NULL").drop("motivo"), rules.key, rules.order)
    return loaded, checked.where("motivo IS NOT NULL").unionByName(repeated.withColumn("motivo", F.lit(DUPLICATE_KEY)))


def load_marina(t: Tables, out_dir: str) -> None:
    """Store each table's loaded rows, and the refused ones in a folder with ``_rechazos`` in its name."""
    for name, rules in MARINA.items():
        parents = {column: t.spark.read.parquet(f"{out_dir}/{parent}") for column, parent in rules.parents.items()}
        loaded, refused = load_table(getattr(t, name), rules, parents)
        replace_table(loaded, f"{out_dir}/{name}")
        replace_table(refused, f"{out_dir}/{name}_rechazos")


def marina_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused row of the load: table, key and reason."""
    out, found = run_dir(spark, "marina_load"), None
    load_marina(Tables(spark, data_dir), out)
    for name, rules in MARINA.items():
        refused = spark.read.parquet(f"{out}/{name}_rechazos").select(F.lit(name).alias("tabla"), concat_text(*rules.key, sep="|").alias("clave"), "motivo")
        found = refused if found is None else found.unionByName(refused)
    return found


# Independent formulation (DuckDB), used by the tests as an oracle.
MARINA_LOAD_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY rut_socio) AS rn, CASE
             WHEN greatest(strlen(nombre_socio), strlen(apellido_socio), strlen(direccion_socio)) > 50 OR strlen(rut_socio) > 12 OR strlen(telefono_socio) > 10
             THEN 'TOO_LONG' WHEN coalesce(rut_socio, '') = '' THEN 'NULL_VALUE' END AS m FROM socio),
s1 AS (SELECT rut_socio FROM s WHERE m IS NULL),
e AS (SELECT *, CASE WHEN strlen(matricula_embarcacion) > 7 OR strlen(rut_socio) > 12 OR greatest(strlen(nombre_embarcacion), strlen(tipo_embarcacion)) > 50
                THEN 'TOO_LONG' WHEN coalesce(matricula_embarcacion, '') = '' THEN 'NULL_VALUE'
                WHEN rut_socio <> '' AND rut_socio NOT IN (FROM s1) THEN 'NO_PARENT' END AS m FROM embarcacion),
e1 AS (SELECT matricula_embarcacion FROM e WHERE m IS NULL),
a AS (SELECT *, CASE WHEN strlen(matricula_embarcacion) > 7 OR strlen(rut_socio) > 12 OR greatest(strlen(letra_zona), strlen(mantenimiento)) > 2 THEN 'TOO_LONG'
                WHEN numero_amarre IS NULL THEN 'NULL_VALUE'
                WHEN (rut_socio <> '' AND rut_socio NOT IN (FROM s1)) OR (matricula_embarcacion <> '' AND matricula_embarcacion NOT IN (FROM e1))
                THEN 'NO_PARENT' END AS m FROM amarre),
a1 AS (SELECT numero_amarre FROM a WHERE m IS NULL),
c AS (SELECT *, CASE WHEN strlen(rut_socio) > 12 OR strlen(periodo) > 7 THEN 'TOO_LONG'
                WHEN numero_amarre IS NULL OR coalesce(rut_socio, '') = '' OR coalesce(periodo, '') = '' OR consumo_agua IS NULL OR consumo_luz IS NULL
                THEN 'NULL_VALUE' WHEN rut_socio NOT IN (FROM s1) OR numero_amarre NOT IN (FROM a1) THEN 'NO_PARENT' END AS m FROM consumo),
d AS (SELECT *, row_number() OVER (PARTITION BY numero_amarre, rut_socio, periodo, m ORDER BY registrado, consumo_agua, consumo_luz) AS rn FROM c)
SELECT 'socio' AS tabla, coalesce(rut_socio, '') AS clave, m AS motivo FROM s WHERE m IS NOT NULL
UNION ALL SELECT 'embarcacion', coalesce(matricula_embarcacion, ''), m FROM e WHERE m IS NOT NULL
UNION ALL SELECT 'amarre', coalesce(CAST(numero_amarre AS VARCHAR), ''), m FROM a WHERE m IS NOT NULL
UNION ALL SELECT 'consumo', concat_ws('|', coalesce(CAST(numero_amarre AS VARCHAR), ''), coalesce(rut_socio, ''), coalesce(periodo, '')),
                 coalesce(m, 'DUPLICATE_KEY') FROM d WHERE m IS NOT NULL OR rn > 1
"""
