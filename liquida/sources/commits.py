"""Stored tables that change together or not at all.

A run writes its rows to new folders and then, last of all, a small list of the folders that now make up
each table. Readers follow the latest complete list, so a run that stops anywhere before leaves the old state
readable, and its rows are never seen. One run at a time may change the tables below a folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIST = "tabla string, periodo string, carpeta string, version bigint"


class CommittedTables:
    """The tables stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def listed(self) -> tuple[int, list[tuple[str, str, str]]]:
        """The latest version (0: nothing stored) and its folders as (table, period, folder)."""
        try:
            rows = self.spark.read.schema(LIST).parquet(f"{self.root}/listas").collect()  # a row for each folder in use
        except AnalysisException:
            return 0, []
        latest = max((r.version for r in rows), default=0)
        return latest, [(r.tabla, r.periodo, r.carpeta) for r in rows if r.version == latest]

    def read(self, table: str, schema: T.StructType | str, period: str | None = None) -> DataFrame:
        """The committed rows of ``table``, of one ``period`` if given."""
        folders = [folder for name, label, folder in self.listed()[1] if name == table and period in (None, label)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def change(self) -> "Change":
        return Change(self)


class Change:
    """What one run does to the tables; readers see nothing of it before ``commit``."""

    def __init__(self, tables: CommittedTables):
        self.tables = tables
        self.version, self.folders = tables.listed()
        self.run, self.written = uuid.uuid4().hex[:12], 0

    def append(self, table: str, rows: DataFrame, period: str = "") -> DataFrame:
        """Add ``rows`` to what the table has; returns them as stored."""
        self.written += 1
        folder = f"datos/{self.run}/{self.written}-{table}"
        rows.write.parquet(f"{self.tables.root}/{folder}")
        self.folders.append((table, period, folder))
        return self.tables.spark.read.schema(rows.schema).parquet(f"{self.tables.root}/{folder}")

    def replace(self, table: str, rows: DataFrame, period: str = "") -> DataFrame:
        """Put ``rows`` in the place of all that the table has for ``period``; returns them as stored."""
        self.folders = [entry for entry in self.folders if entry[:2] != (table, period)]
        return self.append(table, rows, period)

    def commit(self) -> None:
        """Make the changes visible, all at once."""
        listed = self.tables.spark.createDataFrame(self.folders, "tabla string, periodo string, carpeta string")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.tables.root}/listas/version={self.version + 1}")
