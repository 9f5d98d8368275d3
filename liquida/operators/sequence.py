"""Gap-free numbering of rows in a given order, without funnelling rows into one task.

A global ``row_number()`` window moves every row into a single partition. Instead the rows
are range-partitioned and sorted on the order keys, each row gets its position inside its
partition, and a tiny table of per-partition counts (one row per partition) turns those
positions into global ones. The tagged rows are checkpointed first, so both the counts and
the rows see exactly the same partitioning even if tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquida.session import cut_lineage


def assign_sequence(df: DataFrame, order_by: list[str | Column], name: str,
                    start: int | Column = 1, step: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + step, ... following ``order_by`` (ascending by default).

    The order keys should identify rows uniquely; equal keys get consecutive numbers in an
    unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_seq_part", F.spark_partition_id())
              .withColumn("_seq_row", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_seq_part")
               .agg(F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_row").alias("_seq_first"))
               .select("_seq_part", "_seq_first",
                       F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset")))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_seq_offset") + F.col("_seq_row") - F.col("_seq_first")
    out = (tagged.join(F.broadcast(offsets), "_seq_part")
           .withColumn(name, (start_col + position * F.lit(step)).cast("bigint")))
    return out.drop("_seq_part", "_seq_row", "_seq_first", "_seq_offset")
