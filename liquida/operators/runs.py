"""Runs of equal values in ordered histories, and missing stretches in calendar sequences.

The history of one busy key is split into pieces by ranges of its order number, each piece is worked out by
itself, and only the runs at the pieces' borders meet again. So no task ever sorts more than one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquida.session import cut_lineage

# Order numbers of a piece: one key has at most so many rows in it.
PIECE = 1_000_000


def value_runs(rows: DataFrame, key: str, order: str, at: str, value: Column, piece: int = PIECE) -> DataFrame:
    """The longest runs of successive rows of a key with the same ``value`` (NULL equals NULL).

    Rows follow the whole number ``order``, of which copies count once. Returns the key, ``value``, ``first`` (the order
    number of the first row), ``since`` and ``until`` (``at`` of the first row and of the row that ends the run, NULL if
    none does) and ``rows``."""
    pieces = rows.select(key, order, F.col(at).alias("_at"), F.struct(value.alias("v")).alias("_value"),
                         F.floor(F.col(order) / piece).alias("_piece")).repartition(key, "_piece")
    ordered = Window.partitionBy(key, "_piece").orderBy(order)
    pieces = pieces.withColumn("_before", F.lag(order).over(ordered)).where(F.col("_before").isNull() | (F.col("_before") != F.col(order)))
    begins = F.lag("_value").over(ordered).eqNullSafe(F.col("_value"))
    pieces = pieces.withColumn("_begins", (~begins).cast("int")).withColumn("_run", F.sum("_begins").over(ordered))
    runs = pieces.groupBy(key, "_piece", "_run").agg(F.min(F.struct(order, "_at")).alias("_start"), F.min("_value").alias("_value"), F.count(F.lit(1)).alias("rows"))
    within = Window.partitionBy(key, "_piece").orderBy("_run")
    runs = cut_lineage(runs.withColumn("until", F.lead("_start._at").over(within)).withColumn("_last", F.lead("_run").over(within).isNull()))

    out = [key, F.col("_value.v").alias("value"), F.col(f"_start.{order}").alias("first"), F.col("_start._at").alias("since"), "until", "rows"]
    inner = runs.where((F.col("_run") > 1) & ~F.col("_last")).select(out)
    # At most two runs of each piece: few, however busy the key.
    along = Window.partitionBy(key).orderBy("_start")
    goes_on = (F.col("_run") == 1) & F.coalesce(F.lag("_value").over(along).eqNullSafe(F.col("_value")), F.lit(False))
    border = runs.where((F.col("_run") == 1) | F.col("_last")).withColumn("_fresh", (~goes_on).cast("int")).withColumn("_whole", F.sum("_fresh").over(along))
    joined = border.groupBy(key, "_whole").agg(F.min("_start").alias("_start"), F.min("_value").alias("_value"), F.sum("rows").alias("rows"),
                                               F.max(F.struct("_start", "_last", "until")).alias("_end"))
    following = F.lead("_start._at").over(Window.partitionBy(key).orderBy("_whole"))
    joined = joined.withColumn("until", F.when(F.col("_end._last"), following).otherwise(F.col("_end.until")))
    return inner.unionByName(joined.select(out))


def missing_stretches(rows: DataFrame, key: str, number: Column) -> DataFrame:
    """For each key the longest stretches of whole numbers that it lacks between two that it has: ``first``,
    ``last``. A key's numbers are gathered as a set, so they must come from a bounded range, as months do."""
    seen = rows.select(key, number.alias("_n")).where("_n IS NOT NULL").groupBy(key).agg(F.sort_array(F.collect_set("_n")).alias("_all"))
    pairs = F.zip_with(F.expr("slice(_all, 1, size(_all) - 1)"), F.expr("slice(_all, 2, size(_all) - 1)"),
                       lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    return seen.select(key, F.explode(F.filter(pairs, lambda p: p["first"] <= p["last"])).alias("p")).select(key, "p.*")
