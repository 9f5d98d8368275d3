"""Lookups that must match exactly one row.

A settlement lookup succeeds only when exactly one row matches: no match and several matches
are both faults (``NO_DATA_FOUND``, ``TOO_MANY_ROWS``) that fall back to a default value and
log an error. A single match whose value is NULL is a success. So instead of a plain join,
which would multiply rows on duplicates, every lookup carries the number of matches.

* ``key_lookup``  - equality on a key; the lookup side is first reduced to one row per key.
* ``band_lookup`` - ``minimo <= x <= maximo`` against a band table. Band tables are small
  (checked); they are inlined as one literal array, so the range test needs no join at all.
  Larger band tables take an exact bucketed equi-join over the distinct ``x`` values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liquida.functions.expressions import col
from liquida.operators.joins import join_dimension

NO_DATA_FOUND = "NO_DATA_FOUND"
TOO_MANY_ROWS = "TOO_MANY_ROWS"
DUPLICATE_KEY = "DUPLICATE_KEY"

# Band tables at or below this many rows are inlined into the plan as a literal array.
INLINE_BANDS = 5_000


def match_code(n: str | Column) -> Column:
    """NULL for exactly one match, else the fault code."""
    n = F.coalesce(col(n), F.lit(0))
    return F.when(n == 0, F.lit(NO_DATA_FOUND)).when(n > 1, F.lit(TOO_MANY_ROWS))


def key_lookup(df: DataFrame, dim: DataFrame, left_key: str | Column, dim_key: str,
               values: dict[str, Column], n_col: str) -> DataFrame:
    """Attach ``n_col`` (matches of ``left_key`` in ``dim``) and the aggregated ``values``.

    ``values`` maps output names to aggregates over the matching rows, e.g.
    ``{"tasa": F.first("tasa")}``; callers keep them only when ``n_col == 1``. A NULL key
    matches nothing. Rows of ``df`` are never multiplied.
    """
    reduced = dim.groupBy(F.col(dim_key).alias("_lookup_key")).agg(
        F.count(F.lit(1)).alias(n_col), *[agg.alias(name) for name, agg in values.items()])
    keyed = df.withColumn("_lookup_key", col(left_key))
    joined = join_dimension(keyed, reduced, ["_lookup_key"], "left")
    return joined.drop("_lookup_key").withColumn(n_col, F.coalesce(F.col(n_col), F.lit(0)))


def band_lookup(df: DataFrame, x: str | Column, bands: DataFrame, values: list[str],
                n_col: str, prefix: str = "") -> DataFrame:
    """Attach ``n_col`` (bands with ``minimo <= x <= maximo``) and the band ``values``.

    The values are those of the single matching band, NULL when none or several match.
    A NULL ``x`` matches no band.
    """
    rows = bands.select("minimo", "maximo", *values).limit(INLINE_BANDS + 1).collect()
    if len(rows) <= INLINE_BANDS:
        return _inline_band_lookup(df, col(x), bands, rows, values, n_col, prefix)
    return _bucketed_band_lookup(df, col(x), bands, values, n_col, prefix)


def _inline_band_lookup(df, x, bands, rows, values, n_col, prefix):
    types = {f.name: f.dataType for f in bands.schema.fields}
    if not rows:
        out = df.withColumn(n_col, F.lit(0).cast("bigint"))
        for v in values:
            out = out.withColumn(prefix + v, F.lit(None).cast(types[v]))
        return out
    literal = F.array(*[
        F.struct(F.lit(r["minimo"]).cast(types["minimo"]).alias("lo"),
                 F.lit(r["maximo"]).cast(types["maximo"]).alias("hi"),
                 *[F.lit(r[v]).cast(types[v]).alias(v) for v in values])
        for r in rows])
    hits = F.filter(literal, lambda b: (b["lo"] <= x) & (x <= b["hi"]))
    out = df.withColumn("_band_hits", hits).withColumn(n_col, F.size("_band_hits").cast("bigint"))
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col(n_col) == 1, F.col("_band_hits")[0][v]))
    return out.drop("_band_hits")


def _bucketed_band_lookup(df, x, bands, values, n_col, prefix):
    """Exact range lookup for large band tables: equi-join on value buckets, then ``between``.

    A band lies in buckets of the first power of two that is at least its width, so in two or
    three however wide it is. The distinct values look into one bucket of each width in use."""
    bands = bands.where("minimo <= maximo").withColumn(
        "_level", F.ceil(F.log2((F.col("maximo") - F.col("minimo")).cast("double") + 1)).cast("int"))
    levels = [r[0] for r in bands.select("_level").distinct().collect()]  # at most one per binary digit

    def bucket(c: Column) -> Column:
        return F.floor(c.cast("double") / F.pow(F.lit(2.0), F.col("_level"))).cast("bigint")

    exploded = bands.select(
        "_level", F.explode(F.sequence(bucket(F.col("minimo")), bucket(F.col("maximo")))).alias("_bucket"),
        "minimo", "maximo", *values)
    keys = (df.select(x.alias("_band_x")).where(F.col("_band_x").isNotNull()).distinct()
            .withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
            .withColumn("_bucket", bucket(F.col("_band_x"))))
    matched = (keys.join(exploded, ["_level", "_bucket"])
               .where((F.col("minimo") <= F.col("_band_x")) & (F.col("_band_x") <= F.col("maximo")))
               .groupBy("_band_x")
               .agg(F.count(F.lit(1)).alias(n_col), *[F.first(v).alias(prefix + v) for v in values]))
    out = df.join(matched, x == matched["_band_x"], "left").drop("_band_x")
    out = out.withColumn(n_col, F.coalesce(F.col(n_col), F.lit(0)).cast("bigint"))
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col(n_col) == 1, F.col(prefix + v)))
    return out


def strict_value(value: str | Column, n_col: str, message: str) -> Column:
    """The looked-up value, or a job failure when the lookup did not match exactly one row.

    For lookups whose miss must stop the run (there is no fallback). The guard is part of the
    value itself, so it cannot be pruned away while the value is used."""
    n = F.coalesce(col(n_col), F.lit(0))
    return F.when(n == 1, col(value)).otherwise(
        F.raise_error(F.concat(F.lit(message + ": "), match_code(n_col))))


def split_strict(df: DataFrame, n_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose lookup matched exactly one row, and the rejected rest (``on_error='reject'``)."""
    one = F.coalesce(F.col(n_col) == 1, F.lit(False))
    return df.where(one), df.where(~one).withColumn("codigo", match_code(n_col))
