"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times) turns the unit
vectors; a vector's bucket is the signed axis nearest to it. Each table has its own signs. A
query also probes the next nearest axes, and every vector in its buckets is scored exactly, in
matrix products inside the bucket's task, so pairs never leave it: only the best few do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liquida.operators.joins import bounded_broadcast
from liquida.session import cut_lineage

TABLES = 8
PROBES = 8
NEIGHBOURS = 5
# Vectors of one bucket that one task scores at most; larger buckets are split.
BUCKET_ROWS = 20_000


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The vectors, padded to a power of two, after three rounds of random signs and Hadamard transform."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, size)):
        out *= signs
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, seed: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each vector, nearest first; axis i + size points the other way."""
    turned = rotated(vectors, seed)
    both = np.hstack([turned, -turned])
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def usable(vector: str | Column) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _with_buckets(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each vector, table and probed bucket. The bucket names the vector's length too."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                flat = rows.column("vector").flatten().to_numpy().reshape(-1, length)
                flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # the direction counts, not the length
                axes = np.stack([nearest_axes(flat, table, probes) for table in range(tables)], 1)
                axes += 2 * (1 << max(1, int(length - 1).bit_length())) * int(length)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(axes.reshape(len(flat), -1)), pa.list_(pa.int64()))],
                                                 ["id", "vector", "buckets"])

    found = vectors.mapInArrow(hashed, "id long, vector array<double>, buckets array<long>")
    per_table = F.size("buckets") / tables
    return (found.select("id", "vector", per_table.cast("int").alias("n"), F.posexplode("buckets").alias("at", "bucket"))
            .select("id", "vector", F.floor(F.col("at") / F.col("n")).cast("int").alias("table"), "bucket"))


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS,
            tables: int = TABLES, probes: int = PROBES, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each query, other than the query's own.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do pairs
    of different lengths. A query that finds fewer than ``k`` is compared with every vector."""
    ready = lambda df: df.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = cut_lineage(ready(queries))
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    order = Window.partitionBy("vector").orderBy("id")
    index = ready(vectors).withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1).drop("copy")
    index = cut_lineage(_with_buckets(index, tables, 1))
    found = cut_lineage(_search(index, _with_buckets(asked, tables, probes), k, bucket_rows))
    few = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    rest = cut_lineage(asked.join(few, "id", "left_anti"))
    if not rest.isEmpty():  # every bucket of one table holds every vector once
        everywhere = _with_buckets(rest, 1, 1 << 30)
        more = _search(index.where(F.col("table") == 0), everywhere, k, bucket_rows)
        found = found.join(rest.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(more)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _search(index: DataFrame, probes: DataFrame, k: int, bucket_rows: int) -> DataFrame:
    """The best ``k`` of the vectors that share a bucket with each query."""
    sizes = bounded_broadcast(index.groupBy("table", "bucket").agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    rows = index.join(sizes, ["table", "bucket"]).select("table", "bucket", part.alias("part"), "id", "vector", F.lit(False).alias("asks"))
    asks = (probes.join(sizes, ["table", "bucket"])
            .select("table", "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "vector", F.lit(True).alias("asks")))

    def score(group: pa.Table) -> pa.Table:
        asking = group["asks"].to_numpy()
        ids = group["id"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        own, others = np.flatnonzero(asking), np.flatnonzero(~asking)
        best = []
        if len(own) and len(others):
            for start in range(0, len(own), 256):
                q = own[start:start + 256]
                close = (vectors[q] @ vectors[others].T) / norms[others] / norms[q, None]
                close[ids[q, None] == ids[others]] = -np.inf
                least = np.partition(close, max(0, len(others) - k), axis=1)[:, max(0, len(others) - k)]
                a, b = np.nonzero((close >= least[:, None] - 1e-9) & (close > -np.inf))
                a, b = q[a], others[b]
                # The same sum for a pair in every bucket, so that equal cosines stay equal.
                exact = (vectors[a] * vectors[b]).sum(axis=1) / (norms[a] * norms[b])
                order = np.lexsort((ids[b], -exact, ids[a]))
                a, b, exact = a[order], b[order], exact[order]
                place = np.arange(len(a)) - np.searchsorted(ids[a], ids[a])
                best.append(np.stack([ids[a], ids[b], exact.view(np.int64)])[:, place < k])
        best = np.hstack(best) if best else np.zeros((3, 0), np.int64)
        return pa.table({"query_id": best[0], "id": best[1], "score": best[2].copy().view(np.float64)})

    pairs = rows.unionByName(asks).groupBy("table", "bucket", "part").applyInArrow(score, "query_id long, id long, score double")
    ranked = pairs.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
