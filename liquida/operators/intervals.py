"""Minimum over day intervals without exploding intervals into days.

Every interval ``[start, end)`` of day numbers is split into its maximal aligned blocks
(``[b * 2^L, (b + 1) * 2^L)``), at most two per level, so about ``2 * log2(days)`` rows per
interval. The minimum value per block is an ordinary aggregation that combines map-side,
and its result has at most ``2 * 2^levels`` rows: bounded by the day span, not by the data.
The minimum covering a day is then the smallest block minimum over the day's blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def levels_for(days: int) -> int:
    return max(1, int(days).bit_length())


def dyadic_blocks(start: Column, end: Column, levels: int) -> Column:
    """Array of ``(level, block)`` structs that tile ``[start, end)`` exactly."""
    found = []
    for level in range(levels + 1):
        size = 1 << level
        lo = F.shiftright(start + F.lit(size - 1), level)
        hi = F.shiftright(end, level) - F.lit(1)
        for block in (lo, hi):
            ok = lo <= hi
            if level < levels:
                parent = F.shiftright(block, 1)
                parent_lo = F.shiftright(start + F.lit(2 * size - 1), level + 1)
                parent_hi = F.shiftright(end, level + 1) - F.lit(1)
                ok = ok & ~((parent_lo <= parent) & (parent <= parent_hi))
            found.append(F.when(ok, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_distinct(F.filter(F.array(*found), lambda b: b.isNotNull()))


def interval_min(intervals: DataFrame, start: str, end: str, value: str, days: int) -> list:
    """Per day ``0 .. days-1``: the smallest ``value`` among intervals covering it, or None."""
    levels = levels_for(days)
    blocks = (intervals.where(F.col(start) < F.col(end))
              .select(F.explode(dyadic_blocks(F.col(start), F.col(end), levels)).alias("b"), value)
              .groupBy(F.col("b.level").alias("level"), F.col("b.block").alias("block"))
              .agg(F.min(value).alias("v")))
    best = {(r["level"], r["block"]): r["v"] for r in blocks.collect()}
    out = []
    for day in range(days):
        vals = [best[(lv, day >> lv)] for lv in range(levels + 1) if (lv, day >> lv) in best]
        out.append(min(vals) if vals else None)
    return out
