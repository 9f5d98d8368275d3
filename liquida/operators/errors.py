"""Error rows of the settlement runs and their gap-free ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liquida.operators.sequence import assign_sequence


def number_errors(errors: DataFrame, order_by: list[str | Column], after: int | Column = 0,
                  name: str = "id_error") -> DataFrame:
    """Number error rows ``after + 1``, ``after + 2``, ... in ``order_by`` order, first column."""
    start = (after + F.lit(1)) if isinstance(after, Column) else after + 1
    numbered = assign_sequence(errors, order_by, name, start=start)
    return numbered.select(name, *[c for c in errors.columns])


def max_id(errors: DataFrame, name: str = "id_error") -> Column:
    """The highest id already used (0 for an empty log), as a scalar subquery column."""
    return errors.select(F.coalesce(F.max(name), F.lit(0)).cast("bigint")).scalar()
