"""Constraint checks as queries that return the offending rows.

Parquet tables enforce no keys, lengths or NOT NULL rules, so these operators find the rows
that a keyed database would have refused. Each is a single pass or one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liquida.operators.dedup import first_per_key, repeat_rows, row_copies
from liquida.operators.joins import by_sorting


def _failed_names(tests: dict[str, Column]) -> Column:
    """Array of the names whose test is true (one pass, no union of scans)."""
    names = F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()])
    return F.filter(names, lambda n: n.isNotNull())


def check_not_null(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, NULL required column): the ``keep`` columns and ``columna``."""
    failed = _failed_names({c: F.col(c).isNull() for c in columns})
    return df.select(*keep, F.explode(failed).alias("columna"))


def check_max_length(df: DataFrame, limits: dict[str, int], keep: list[str]) -> DataFrame:
    """One row per (row, text column longer than its limit in UTF-8 bytes)."""
    tests = {c: F.octet_length(F.col(c)) > F.lit(n) for c, n in limits.items()}
    lengths = F.create_map(*[x for c in limits for x in (F.lit(c), F.octet_length(F.col(c)))])
    limit_map = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
    return (df.select(*keep, lengths.alias("_len"), F.explode(_failed_names(tests)).alias("columna"))
            .select(*keep, "columna", F.col("_len")[F.col("columna")].cast("bigint").alias("bytes"),
                    limit_map[F.col("columna")].cast("bigint").alias("limite")))


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key value that has a NULL part or occurs more than once:
    the key, ``filas`` and ``motivo`` (``NULL_KEY`` wins over ``DUPLICATE``)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("filas"))
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return (counted.where(null_part | (F.col("filas") > 1))
            .withColumn("motivo", F.when(null_part, F.lit("NULL_KEY")).otherwise(F.lit("DUPLICATE"))))


def check_foreign_key(child: DataFrame, parent: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row (a NULL reference passes)."""
    present = child
    for c, _ in on:
        present = present.where(F.col(c).isNotNull())
    keys = parent.select(*[F.col(p).alias(c) for c, p in on]).distinct()
    return present.join(keys, [c for c, _ in on], "left_anti")


def mark_winners(rows: DataFrame, winners: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row equals its key's winner in every column (NULL-safe,
    NULL keys included). ``winners`` holds at most one row per key."""
    w = winners.select(*[F.col(c).alias(f"_w_{c}") for c in winners.columns], F.lit(True).alias("_w_found"))
    on = [rows[k].eqNullSafe(w[f"_w_{k}"]) for k in keys]
    joined = rows.join(by_sorting(w), on, "left")
    same = F.coalesce(joined["_w_found"], F.lit(False))
    for c in winners.columns:
        same = same & joined[c].eqNullSafe(joined[f"_w_{c}"])
    return joined.withColumn(flag, same).drop("_w_found", *[f"_w_{c}" for c in winners.columns])


def insert_or_reject(rows: DataFrame, keys: list[str], order: list[str],
                     target: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` into a table keyed by ``keys``: per key the first row in ``order`` is
    accepted unless ``target`` already holds the key; every other row, exact copies included,
    is rejected. Returns ``(accepted, rejected)``; accepted + rejected equals the input.

    Rows are reduced to distinct rows with copy counts before anything is compared, so a
    key or row repeated many times costs one aggregate row, never a task of its own."""
    cols = rows.columns
    stored = None if target is None else by_sorting(target.select(*keys).distinct())
    fresh = rows if stored is None else rows.join(stored, keys, "left_anti")
    winners = first_per_key(fresh, keys, order)
    marked = mark_winners(row_copies(fresh, "_copies"), winners, keys, "_won")
    accepted = marked.where(F.col("_won")).select(*cols)
    rest = marked.withColumn("_times", F.col("_copies") - F.when(F.col("_won"), 1).otherwise(0))
    rejected = repeat_rows(rest, "_times").select(*cols)
    if stored is not None:
        rejected = rejected.unionByName(rows.join(stored, keys, "left_semi"))
    return accepted, rejected
