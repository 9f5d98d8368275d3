"""Writing small made-up tables with the declared schemas into a scratch folder."""

from __future__ import annotations

from liquida.sources.tables import SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
