"""Choosing one row per key with an aggregate instead of a window.

``max``/``min`` over a struct compare field by field, so the winner of each key is found
with a hash aggregate that combines partially on the map side. A key holding a large share
of the rows therefore never lands whole in one task, unlike ``row_number()`` over a
window partitioned by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[str], largest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col("_pick")[c].alias(c) for c in order + rest]).select(df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple (remaining columns break ties)."""
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple (remaining columns break ties)."""
    return _pick(df, keys, order, largest=False)


def row_copies(df: DataFrame, name: str = "copias") -> DataFrame:
    """Distinct rows with the number of exact copies of each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


# Copies of one row re-created by a single task at most; larger groups are split into chunks.
REPEAT_CHUNK = 100_000


def repeat_rows(df: DataFrame, times: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Emit each row ``times`` times (0 drops it); the inverse of ``row_copies``.

    A row repeated more than ``chunk`` times is first cut into chunks of at most ``chunk``
    copies, the chunks are spread over partitions, and each is expanded by its own task, so a
    group of copies holding a large share of the data is never rebuilt by one task."""
    n = F.col(times).cast("long")
    small = df.where((n > 0) & (n <= chunk))
    small = small.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), n.cast("int")))).drop("_rep")
    large = (df.where(n > chunk)
             .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))))
             .withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
             .repartition(F.col("_chunk"))
             .withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_size").cast("int"))))
             .drop("_rep", "_chunk", "_size"))
    return small.unionByName(large)
