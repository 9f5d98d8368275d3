"""Joining fact rows to a dimension without letting a hot key stall one task.

A dimension small enough (checked) is broadcast, which has no skew at all. A larger one is
joined with a salt: every fact row gets a salt in ``0 .. salts-1`` and the dimension is
replicated once per salt, so the rows of a key holding a large share of the facts are spread
over ``salts`` tasks instead of one. The salt is derived from the row's input partition and
its content, so it is the same if a task is retried, and exact copies sitting in different
input splits are spread as well. Each fact row still meets every dimension row of its key
exactly once, so the result is that of the plain join.

Spark guesses a table's size from its compressed files, and so would broadcast large ones too,
salts and all, which the driver has no memory for. Tables that may be large are therefore joined
by sorting (``by_sorting``), whatever that guess is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions and lookup tables at or below this many rows are broadcast; larger ones are joined
# with salts.
BROADCAST_ROWS = 200_000
SALTS = 16


def is_bounded(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows, checked without counting past the bound."""
    bound = BROADCAST_ROWS if max_rows is None else max_rows
    return df.limit(bound + 1).count() <= bound


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows (checked)."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def by_sorting(df: DataFrame) -> DataFrame:
    """Mark ``df`` to be joined by shuffling and sorting, never by broadcast."""
    return df.hint("merge")


def join_dimension(fact: DataFrame, dim: DataFrame, keys: list[str], how: str = "inner",
                   salts: int = SALTS) -> DataFrame:
    """``fact.join(dim, keys, how)`` for a dimension with at most one row per key (``inner``,
    ``left``, ``left_semi`` or ``left_anti``), broadcast when small, salted otherwise."""
    if is_bounded(dim):
        return fact.join(F.broadcast(dim), keys, how)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in fact.columns]), F.lit(salts))
    salted_fact = fact.withColumn("_salt", salt)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted_fact.join(by_sorting(salted_dim), [*keys, "_salt"], how).drop("_salt")
