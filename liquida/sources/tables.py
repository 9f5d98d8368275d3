"""Declared schemas of the settlement tables and a typed reader.

Tables are read with their declared schema, so a file with drifted types fails early and
Parquet column pruning and filter push-down still apply. Money is ``decimal(18,2)`` and
rates ``decimal(9,6)``; load times are wall-clock timestamps (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Load and change times are stored as wall-clock times (no zone); reading them as such keeps
# their calendar day and every cutoff independent of the session time zone.
S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()

CREDIT_IMAGE = _schema(("id_cliente", L), ("nombre", S), ("limite_credito", MONEY))

SCHEMAS: dict[str, T.StructType] = {
    # marina
    "socio": _schema(("rut_socio", S), ("nombre_socio", S), ("apellido_socio", S),
                     ("direccion_socio", S), ("telefono_socio", S), ("fecha_ingreso", D)),
    "embarcacion": _schema(("matricula_embarcacion", S), ("nombre_embarcacion", S),
                           ("tipo_embarcacion", S), ("dimensiones_embarcacion", L), ("rut_socio", S)),
    "amarre": _schema(("numero_amarre", L), ("lectura_agua", L), ("lectura_luz", L),
                      ("mantenimiento", S), ("fecha_asignacion", D), ("fecha_compra", D),
                      ("letra_zona", S), ("rut_socio", S), ("matricula_embarcacion", S)),
    "consumo": _schema(("numero_amarre", L), ("rut_socio", S), ("periodo", S),
                       ("consumo_agua", L), ("consumo_luz", L), ("registrado", TS)),
    # sales
    "vendedor": _schema(("numvendedor", L), ("runvendedor", S), ("nombrevendedor", S),
                        ("sueldobase", MONEY), ("id_tienda", L), ("id_status", L)),
    "orden": _schema(("id_orden", L), ("numvendedor", L), ("fec_orden", D),
                     ("subtotal", MONEY), ("registrado", TS)),
    # payroll
    "empleado": _schema(("run_empleado", S), ("nombre", S), ("paterno", S), ("materno", S),
                        ("sueldo_base", MONEY), ("cod_escolaridad", L), ("fecha_contrato", D)),
    "boleta": _schema(("nro_boleta", L), ("run_empleado", S), ("fecha", D),
                      ("monto_total_boleta", MONEY), ("registrado", TS)),
    # change feed of customer credit limits
    "cambio_credito": _schema(("seq", L), ("op", S), ("id_cliente", L), ("cambiado", TS),
                              ("recibido", TS), ("antes", CREDIT_IMAGE), ("despues", CREDIT_IMAGE)),
    # lookups
    "tramo": _schema(("tabla", S), ("id_tramo", L), ("minimo", MONEY), ("maximo", MONEY),
                     ("valor", RATE), ("etiqueta", S)),
    "catalogo": _schema(("tabla", S), ("codigo", L), ("nombre", S), ("tasa", RATE), ("direccion", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its declared schema (other tables: file schema)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables in one folder: ``Tables(spark, d).consumo``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def band_set(self, tabla: str) -> DataFrame:
        """The bands of one set in ``tramo``: minimo, maximo, valor, etiqueta."""
        return (self.tramo.where(F.col("tabla") == F.lit(tabla))
                .select("id_tramo", "minimo", "maximo", "valor", "etiqueta"))

    def catalog(self, tabla: str) -> DataFrame:
        """The rows of one code set in ``catalogo``: codigo, nombre, tasa, direccion."""
        return (self.catalogo.where(F.col("tabla") == F.lit(tabla))
                .select("codigo", "nombre", "tasa", "direccion"))


def load_typed(spark: SparkSession, rows: list[tuple], columns: list[str], name: str) -> DataFrame:
    """Load text rows into table ``name``'s declared schema.

    Values arrive as text (as in seed scripts); each is converted to its declared type with
    the ``try_`` casts, so a value that does not convert becomes NULL rather than failing the
    load, and empty text counts as NULL. Columns not given are NULL."""
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    out = []
    for field in SCHEMAS[name].fields:
        if field.name not in columns:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.nullif(F.trim(F.col(field.name)), F.lit(""))
        if isinstance(field.dataType, T.DateType):
            value = F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "d-M-yyyy"),
                               F.try_to_date(text, "d/M/yyyy"))
        elif isinstance(field.dataType, T.StringType):
            value = F.nullif(F.col(field.name), F.lit(""))
        else:
            value = text.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return raw.select(out)


def read_text_rows(spark: SparkSession, path: str, name: str, columns: list[str], sep: str = ";",
                   date_format: str = "d-M-yyyy") -> DataFrame:
    """The lines of a text export as typed ``columns`` of table ``name``, with ``linea`` (the original line) and
    ``fallas`` (the columns whose text does not convert, which are NULL). Empty text is NULL and no fault."""
    fields = [SCHEMAS[name][c] for c in columns]
    lines = spark.read.text(path).select(F.col("value").alias("linea"), F.from_csv(
        "value", ", ".join(f"`{c}` string" for c in columns), {"sep": sep, "nullValue": ""}).alias("t"))

    def value(field: T.StructField) -> F.Column:
        text = F.col("t")[field.name]
        if isinstance(field.dataType, T.StringType):
            return text
        return F.try_to_date(text, date_format) if isinstance(field.dataType, T.DateType) else text.try_cast(field.dataType)

    failed = F.array(*[F.when(F.col("t")[f.name].isNotNull() & value(f).isNull(), F.lit(f.name)) for f in fields])
    return lines.select(*[value(f).alias(f.name) for f in fields], "linea", F.filter(failed, lambda c: c.isNotNull()).alias("fallas"))
