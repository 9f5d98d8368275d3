"""Change-driven operators: what row-level triggers did, as set-based transforms.

A change feed has one row per change: ``op`` (``I``, ``U``, ``D``), a key, and the old and
new row images. The operators below derive audit rows, archives, floors, caps and running
totals from such a feed in one pass, instead of reacting to rows one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def guarded_sum(c: str | Column) -> Column:
    """Sum that is NULL as soon as one input is NULL (a running total that met a NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count_if(c.isNull()) > 0, F.lit(None)).otherwise(F.sum(c))


def accumulate_totals(rows: DataFrame, key: str, amount: str, total: str,
                      totals: DataFrame | None = None, insert_missing: bool = True) -> DataFrame:
    """Add the ``amount`` of new detail ``rows`` to per-key ``totals``.

    Keys already in ``totals`` get their batch sum added (a NULL on either side makes the
    total NULL); new keys are inserted when ``insert_missing``. The result does not depend
    on how the detail rows are split into batches.
    """
    batch = rows.groupBy(key).agg(guarded_sum(amount).alias("_add")).withColumn("_in_batch", F.lit(True))
    if totals is None:
        fresh = batch.select(key, F.col("_add").alias(total))
        return fresh if insert_missing else fresh.where(F.lit(False))
    stored = totals.select(key, total).withColumn("_stored", F.lit(True))
    merged = stored.join(batch, key, "full" if insert_missing else "left")
    return merged.select(
        key,
        F.when(F.col("_stored").isNull(), F.col("_add"))
        .when(F.col("_in_batch").isNull(), F.col(total))
        .otherwise(F.col(total) + F.col("_add")).cast(totals.schema[total].dataType).alias(total))


SHARE = "suma decimal(28,2), nulos bigint, filas bigint"
# The total that a share stands for: NULL as soon as one amount was.
SHARE_TOTAL = "CASE WHEN nulos = 0 THEN suma END"


def shares(rows: DataFrame, key: str, amount: str) -> DataFrame:
    """What ``rows`` add to each key's total, in a form that can be taken back: sum, NULL amounts and rows."""
    c = F.col(amount)
    return rows.groupBy(key).agg(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias("suma"),
                                 F.count_if(c.isNull()).alias("nulos"), F.count(F.lit(1)).alias("filas"))


def exchange_share(totals: DataFrame, old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``totals`` (in the form of ``shares``) after a batch's ``old`` share is taken back and its ``new`` one
    added. A batch that runs again thus counts once; a key that has no rows left goes."""
    parts = ["suma", "nulos", "filas"]
    back = old.select(key, *[(-F.col(c)).alias(c) for c in parts])
    merged = totals.unionByName(back).unionByName(new).groupBy(key).agg(*[F.sum(c).alias(c) for c in parts])
    return merged.where("filas > 0").select(key, F.col("suma").cast("decimal(28,2)").alias("suma"), "nulos", "filas")


def clamp_below(c: str | Column, floor: object) -> Column:
    """Raise values below ``floor`` to ``floor``; NULL stays NULL (``greatest`` would not)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def change_images(before: DataFrame, after: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Diff two snapshots into a change feed: ``op`` (I, U, D), the key and the old and new
    images as structs. Values are compared NULL-safely; identical rows give no change."""
    image = [*keys, *columns]
    b = before.select(*keys, F.struct(*image).alias("antes"))
    a = after.select(*keys, F.struct(*image).alias("despues"))
    joined = b.join(a, keys, "full")
    same = F.lit(True)
    for c in columns:
        same = same & F.col("antes")[c].eqNullSafe(F.col("despues")[c])
    op = (F.when(F.col("antes").isNull(), F.lit("I")).when(F.col("despues").isNull(), F.lit("D"))
          .otherwise(F.lit("U")))
    return (joined.where(F.col("antes").isNull() | F.col("despues").isNull() | ~same)
            .select(op.alias("op"), *keys, "antes", "despues"))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rewrite the given columns of the rows matching ``cond`` (a NULL condition matches none)."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column | None = None) -> DataFrame:
    """Remove the rows matching ``cond`` (all rows when it is None); a NULL condition keeps the row."""
    if cond is None:
        return df.where(F.lit(False))
    return df.where(~F.coalesce(cond, F.lit(False)))
