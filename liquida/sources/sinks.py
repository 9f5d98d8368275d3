"""Idempotent table writers.

Settlement outputs are replaced per period, so a rerun of a month leaves nothing of the last run
and other months untouched. Append-only logs skip rows
whose key is already stored, so replaying a batch adds nothing twice.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the whole table: partitions that ``df`` no longer has rows for go as well."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def replace_period(df: DataFrame, path: str, period: dict[str, object]) -> None:
    """Replace the partition whose columns have the values of ``period``, also if ``df`` has no rows.

    All rows of ``df`` belong to that period. Other partitions stay as stored."""
    folder = "/".join(f"{column}={quote(str(value), safe='')}" for column, value in period.items())
    df.drop(*period).write.mode("overwrite").parquet(f"{path}/{folder}")


def replace_table(df: DataFrame, path: str) -> None:
    """Overwrite a whole (small) table, such as a one-row summary."""
    df.write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table at ``path``, or an empty one shaped like ``like`` if none exists yet."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], like.schema)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose key is not stored yet."""
    stored = read_stored(df.sparkSession, path, df).select(*keys).distinct()
    fresh = df.join(stored, keys, "left_anti")
    fresh.write.mode("append").parquet(path)


def write_lines(lines: DataFrame, path: str, order_by: str, text_col: str) -> None:
    """Write report lines as text files, globally in ``order_by`` order."""
    lines.orderBy(order_by).select(text_col).write.mode("overwrite").text(path)
