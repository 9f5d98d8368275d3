"""From raw documents to packed training sequences, in five stages.

Documents without a letter go and the others get a language, then go exact copies, then near copies, then long
passages that repeat across documents; what is left is tokenised and packed. Every stage is stored
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.llm.batches import bound_batches
from liquida.llm.digest_index import deduplicate, new_index, text_digest
from liquida.llm.language_id import UNDETERMINED, fit_languages, identify
from liquida.llm.near_copies import connect_near_copies
from liquida.llm.packing import pack, token_pieces
from liquida.llm.repeats import remove_repeats
from liquida.operators.joins import join_dimension
from liquida.session import cut_lineage

# Bytes of a passage that goes if it occurs more than once: some 40 words of prose, so that one of over 50 is not missed.
PASSAGE_BYTES = 240


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` but for those whose ``key`` is in ``rejected``."""
    return join_dimension(docs, cut_lineage(rejected.select(key).distinct()), [key], "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language; where ``lang`` is null, it becomes the predicted one. Those without a letter go.

    Where no document is labelled no language is known, and texts with letters stay without one."""
    bound_batches(spark)
    names = ("_predicted", "_share")
    told = identify(docs, fit_languages(docs), docs.columns, names=names)
    predicted = F.nullif(F.col(names[0]), F.lit(UNDETERMINED))
    return (told.where(predicted.isNotNull() | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns))


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per ``doc_id``, as later stages tell documents apart by it.

    Rows equal in id and text are one document. A row without an id, or whose id also has another text,
    gets one made from its text, above 2 ** 62; of the texts of one id, one keeps it."""
    digest = text_digest("text")
    made = F.shiftrightunsigned(F.xxhash64(digest, "doc_id"), 2) + F.lit(1 << 62)
    rows = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), made))
    repeated = cut_lineage(rows.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return rows
    again = join_dimension(rows, repeated, ["doc_id"])
    first = again.groupBy("doc_id").agg(F.min(digest).alias("_first"))
    again = join_dimension(again, cut_lineage(first), ["doc_id"]).withColumn("doc_id", F.when(digest == F.col("_first"), F.col("doc_id")).otherwise(made))
    return without(rows, repeated).unionByName(again.select(docs.columns).dropDuplicates(["doc_id"]))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row of it."""
    docs = with_own_ids(docs)
    return without(docs, deduplicate(docs, new_index(spark)).where(~F.col("kept")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return without(docs, connect_near_copies(docs).where(F.col("component_id") != F.col("doc_id")))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that occur more than once."""
    bound_batches(spark)
    kept = remove_repeats(docs, length=PASSAGE_BYTES, whole_characters=True).withColumn("text", F.col("text").cast("string"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    bound_batches(spark)
    return pack(token_pieces(docs))


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", exact_copies),
    ("near_dedup", near_copies),
    ("passage_dedup", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
