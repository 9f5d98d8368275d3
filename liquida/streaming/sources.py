"""Streaming reads of the settlement tables and a batch-keyed output table.

``BatchTable`` stores what each micro-batch produces under ``batch=<id>``. A replayed batch
(after a failure, Structured Streaming re-runs the same batch id with the same input)
rewrites its own folder, so outputs are exactly-once; readers merge the batches by key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liquida.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir`` with its declared schema (other tables: file schema).

    A table stored as a folder of files streams file by file; a table stored as one file is
    picked out of its folder by name."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name] if name in SCHEMAS else spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


class BatchTable:
    """Per-micro-batch output folders below ``root``, read back with a ``batch`` column.

    With ``partition_by`` each batch is further split into partition folders, so a reader
    that filters on those columns (for example the periods a batch touches) lists and reads
    only the matching folders.

    ``compact`` writes the merged content of all batches up to one id as a snapshot (the merge
    keeps one row per key, as the readers would) and records it in a small index once it is
    complete. Readers then take the latest snapshot older than the batch they are merging
    plus the batches after it, so reads stop growing with the age of the stream; older batch
    folders are skipped by partition pruning and left in place."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: list[str] | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.partition_by = partition_by or []
        self.stored_schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            df = df.sortWithinPartitions(*self.partition_by)
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df.select([f.name for f in self.schema.fields]), f"{self.root}/batch={batch_id}")

    def _snapshot_before(self, before: int | None) -> int | None:
        try:
            index = self.spark.read.schema("upto bigint").parquet(f"{self.root}_snapshots_index")
        except AnalysisException:  # never compacted
            return None
        if before is not None:
            index = index.where(F.col("upto") < F.lit(before))
        return index.agg(F.max("upto")).first()[0]

    def read(self, before: int | None = None, where: F.Column | None = None) -> DataFrame:
        """Stored rows of the batches below ``before`` (all if None) matching ``where``."""
        names = [f.name for f in self.stored_schema.fields]
        try:
            df = self.spark.read.schema(self.stored_schema).parquet(self.root).select(names)
        except AnalysisException:  # no batch written yet
            return self.spark.createDataFrame([], self.stored_schema)
        if before is not None:
            df = df.where(F.col("batch") < F.lit(before))
        upto = self._snapshot_before(before)
        if upto is not None:
            snapshot = self.spark.read.schema(self.stored_schema).parquet(
                f"{self.root}_snapshots/upto={upto}").select(names)
            df = snapshot.unionByName(df.where(F.col("batch") > F.lit(upto)))
        return df if where is None else df.where(where)

    def compact(self, upto: int, merge) -> None:
        """Store ``merge`` of the batches up to ``upto`` (keeping the ``batch`` column) as a snapshot."""
        merged = merge(self.read(before=upto + 1))
        self._write(merged.select([f.name for f in self.stored_schema.fields]), f"{self.root}_snapshots/upto={upto}")
        self.spark.createDataFrame([(upto,)], "upto bigint").write.mode("append").parquet(
            f"{self.root}_snapshots_index")
