"""Exact duplicates by a stored index of text digests.

The index is a table with one row per distinct text: its digest and the id of the document that
stays. It is bucketed and sorted by digest, so new documents meet it in a sort-merge anti-join
that reads the index in place, without moving it, and only digests it lacks are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.operators.joins import join_dimension
from liquida.session import cut_lineage, run_dir

BUCKETS = 64


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the text in UTF-8, each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def open_index(spark: SparkSession, name: str, path: str, buckets: int = BUCKETS) -> str:
    """Register the index stored at ``path`` as table ``name``, creating it if there is none. Returns ``name``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def deduplicate(documents: DataFrame, index: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Look every document up in ``index``, append the texts it lacks, and say which documents stay.

    Returns one row per row of ``documents``: ``key``, ``keep_id``, ``group_size`` (rows of this
    batch with that text), ``kept`` and ``text_sha256``. Of equal texts the smallest id stays, or
    the one that the index already holds. Running a batch again gives the same result. Null and
    blank texts form groups like any other; ids should be unique, as all rows of the kept id stay."""
    spark = documents.sparkSession
    digests = cut_lineage(documents.select(F.col(key).cast("bigint").alias("id"), text_digest(text).alias("digest")))
    groups = cut_lineage(digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("group_size")))
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first().data_type)
    # One file for each bucket. Stored first, as a table can't be read while it is appended to.
    fresh = cut_lineage(fresh.repartition(buckets, "digest"))
    (fresh.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    # Most texts are alone and already have their answer; only the others need the index again.
    shared = (groups.join(spark.table(index).hint("merge"), "digest")
              .where((F.col("group_size") > 1) | (F.col("keep_id") != F.col("first_id"))).select("digest", "keep_id", "group_size"))
    return join_dimension(digests, cut_lineage(shared), ["digest"], "left").select(
        F.col("id").alias(key), F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"), F.col("digest").alias("text_sha256"))


def new_index(spark: SparkSession) -> str:
    """An empty index in a folder of this run's own."""
    return open_index(spark, f"text_digests_{uuid.uuid4().hex[:12]}", run_dir(spark, "digests"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents stay when all are loaded into an empty index."""
    return deduplicate(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_index(spark))


# What loading all documents into an empty index gives.
DOCUMENT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS h FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY h), count(*) OVER (PARTITION BY h), doc_id = min(doc_id) OVER (PARTITION BY h), h FROM d
"""
