"""Removing long passages that occur more than once anywhere in a collection.

A passage of ``length`` bytes is anchored at the piece of half that length with the smallest hash in
it, so equal passages have equal anchors. Anchors that occur once, most of them, need no more work,
and stretches that are equal as a whole are repeated as a whole. The stretches that share only an
anchor are brought together and sorted as suffixes of a collection are: column by column from their
right ends, one symbol of every stretch per round, with the common prefix of neighbours updated each
time. Where it reaches ``length``, the passage that starts in that column is repeated.

A passage shared by very many documents gives its anchor a different stretch in each of them, more
than one task should hold. Of such anchors every passage is hashed, and equal hashes are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liquida.llm.batches import bound_batches, slices
from liquida.operators.joins import is_bounded, join_dimension
from liquida.session import cut_lineage

LENGTH = 400
# Bytes of text that are hashed at once, and stretches that are sorted at once, about.
HASHED_BYTES = 1 << 18
SORTED_STRETCHES = 5_000
# Distinct stretches of one anchor that are compared in one task at most; passages of more are counted.
ANCHOR_STRETCHES = 1_000
# Equal stretches that are matched by a shuffle on them at most; more are found where they are stored.
EQUAL_STRETCHES = 10_000
# Places in texts that are sent to all tasks at most; more are joined by document.
SENT_PLACES = 500_000

BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SYMBOLS = np.random.default_rng(400).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
# Marks a stretch's end; no byte of UTF-8 text has this value.
END = 255


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * BASE
    return value ^ (value >> np.uint64(29))


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after another, and where each begins."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return raw, offsets - offsets[0]


def _sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the bytes' symbols before each place, and what makes the sums of equal strings equal anywhere."""
    return (np.concatenate([[np.uint64(0)], np.cumsum(SYMBOLS[raw] * np.cumprod(np.full(len(raw), BASE)))]),
            np.cumprod(np.full(len(raw), INVERSE)))


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def stretches(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The passages of all texts, those with one anchor together: the text's place, the first passage's start
    in it, the anchor's distance from there, the number of passages, and hashes of the anchor and of it all."""
    if len(raw) < length:
        return (np.zeros(0, np.int64),) * 6
    piece = length // 2
    sums, inverse = _sums(raw)
    anchors = _mixed((sums[piece:] - sums[:-piece]) * inverse[:len(raw) - piece + 1])
    # Places in the low bits: of equal hashes the first counts.
    bits = np.uint64(int(len(raw)).bit_length())
    least = _least_within((anchors >> bits << bits) | np.arange(len(anchors), dtype=np.uint64), length - piece + 1)
    inside = np.zeros(len(raw) + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:len(least)]))
    anchor = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(start) else start
    count = np.diff(first, append=len(start))
    start, anchor = start[first], anchor[first]
    whole = (sums[start + count - 1 + length] - sums[start]) * inverse[start]
    whole = _mixed(whole + _mixed(((anchor - start) * (1 << 32) + count).astype(np.uint64)))
    text = np.searchsorted(offsets, start, "right") - 1
    return text, start - offsets[text], anchor - start, count, anchors[anchor].view(np.int64), whole.view(np.int64)


def repeated_columns(texts: list[bytes], anchor: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Which passages of each stretch occur in another one: a row per stretch, a column per distance of the
    passage's start from the anchor. A stretch has ``count`` passages, and its anchor at ``anchor``."""
    reach = length - length // 2
    # Columns stand for places relative to the anchor, from reach before it to the end of a passage there.
    table = np.full((len(texts), reach + length), END, np.uint8)
    for row, (content, start) in enumerate(zip(texts, (reach - anchor).tolist(), strict=True)):
        table[row, start:start + len(content)] = np.frombuffer(content, np.uint8)
    table = np.ascontiguousarray(table.T)
    repeated = np.zeros((len(texts), reach + 1), bool)
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, np.int64)
    for place in range(reach + length - 1, -1, -1):
        symbol = table[place, order]
        by_symbol = np.argsort(symbol, kind="stable")
        symbol = symbol[by_symbol]
        alike = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] != END)) + 1
        # What two neighbours have in common is the least between them in the last order, and this symbol.
        between = np.stack([by_symbol[alike - 1] + 1, by_symbol[alike] + 1], 1).ravel()
        shared = np.zeros(len(texts) + 1, np.int64)
        if len(alike):
            shared[alike] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[by_symbol], shared
        if place <= reach:
            far = common >= length
            repeated[order, reach - place] = far[:-1] | far[1:]
    distance = anchor[:, None] - np.arange(reach + 1)
    return repeated & (distance >= 0) & (distance < count[:, None])


def _counted(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``id``, ``start`` and ``starts`` from the first to the last repeated passage in each of the ``wanted`` distinct
    stretches, found by counting. Both hold the anchor, so they overlap and every byte between them is repeated.

    Equal passages have their anchor at the same distance, so no stretch has a passage twice."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", HASHED_BYTES):
            raw, offsets = _text_bytes(batch.column("text"))
            (sums, inverse), asked = _sums(raw), batch.column("stretches")
            row, fields = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy()), asked.flatten()
            start, count = fields.field("start").to_numpy(), fields.field("count").to_numpy().astype(np.int64)
            ends = np.append(0, np.cumsum(count))
            at = np.repeat(offsets[row] + start - ends[:-1], count) + np.arange(ends[-1])
            passages = _mixed((sums[at + length] - sums[at]) * inverse[at]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), fields.field("piece"), fields.field("start"),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(passages))],
                                             ["id", "piece", "start", "passages"])

    asked = _with_places(documents.withColumnRenamed("id", "_id"), wanted.withColumnRenamed("id", "_id"), "stretches")
    hashed = cut_lineage(asked.select(F.col("_id").alias("id"), "text", "stretches").mapInArrow(
        read, "id long, piece long, start int, passages array<long>"))
    passages = hashed.select("id", "piece", "start", F.posexplode("passages").alias("place", "passage"))
    often = cut_lineage(passages.groupBy("piece", "passage").agg(F.count("*").alias("n")).where("n > 1").select("piece", "passage"))
    return (join_dimension(passages, often, ["piece", "passage"], "left_semi")
            .groupBy("id", "start").agg(F.min("place").alias("first"), F.max("place").alias("last"))
            .select("id", (F.col("start") + F.col("first")).alias("start"), (F.col("last") - F.col("first") + 1).alias("starts")))


def _with_places(documents: DataFrame, places: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """``documents`` with the array ``column`` of ``places`` for their ``_id``, one row per id."""
    total = places.agg(F.sum(F.size(column))).first()[0] or 0
    if total <= SENT_PLACES:
        return documents.join(F.broadcast(places), "_id", how)
    if how == "inner" and is_bounded(places):  # texts without places are not shuffled
        documents = documents.join(F.broadcast(places.select("_id")), "_id", "left_semi")
    return documents.join(places, "_id", how)


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``id`` and ``runs`` of the documents with repeated passages: arrays of the first start, in bytes of the
    UTF-8 text, and the number of starts in a row. Every byte of the passages that start there is repeated."""
    documents = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", HASHED_BYTES):
            row, *values = stretches(*_text_bytes(batch.column("text")), length)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), *map(pa.array, values)],
                                             ["id", "start", "anchor", "count", "piece", "whole"])

    found = cut_lineage(documents.mapInArrow(find, "id long, start long, anchor long, count long, piece long, whole long")
                        .select("id", F.col("start").cast("int"), F.col("anchor").cast("int"), F.col("count").cast("int"), "piece", "whole"))
    # One row per distinct stretch; those that occur once are still to be compared with the others of their anchor.
    distinct = cut_lineage(found.groupBy("piece", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "anchor", "count")).alias("one")))
    anchors = distinct.groupBy("piece").agg(F.count("*").alias("stretches"), F.min("n").alias("least"), F.max("n").alias("most")).where("stretches > 1 OR most > 1")
    equal = _equal_stretches(found, distinct.where("n > 1").select("piece", "whole", "n")).select("id", "start", F.col("count").alias("starts"))
    anchors = cut_lineage(anchors.where("stretches > 1 AND least = 1").select("piece", "stretches"))
    many = anchors.where(F.col("stretches") > ANCHOR_STRETCHES).select("piece")
    any_many = not many.isEmpty()
    apart = distinct.join(anchors.where(F.col("stretches") <= ANCHOR_STRETCHES).select("piece"), "piece").withColumn("counted", F.lit(False))
    if any_many:
        apart = apart.unionByName(join_dimension(distinct, many, ["piece"]).withColumn("counted", F.lit(True)))
    by_document = cut_lineage(apart.select("piece", "one.*", "counted").groupBy("id", "counted")
                              .agg(F.collect_list(F.struct("piece", "start", "anchor", "count")).alias("stretches")))
    wanted = by_document.where(~F.col("counted")).drop("counted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", HASHED_BYTES):
            raw, offsets = _text_bytes(batch.column("text"))
            raw, asked = raw.tobytes(), batch.column("stretches")
            fields = asked.flatten()
            row = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy())
            start, count = fields.field("start").to_numpy(), fields.field("count").to_numpy()
            begin = offsets[row] + start
            texts = [raw[a:b] for a, b in zip(begin.tolist(), (begin + count - 1 + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), *fields.flatten(), pa.array(texts, pa.binary())],
                                             ["id", "piece", "start", "anchor", "count", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "piece", SORTED_STRETCHES):
            anchor, start = table["anchor"].to_numpy(), table["start"].to_numpy()
            hits = repeated_columns(table["bytes"].to_pylist(), anchor, table["count"].to_numpy(), length)[:, ::-1]
            edges = np.diff(np.pad(hits, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            first = start[row] + anchor[row] - (hits.shape[1] - 1) + begin
            yield pa.RecordBatch.from_arrays([table["id"].combine_chunks().take(pa.array(row)), pa.array(first, pa.int32()), pa.array(end - begin, pa.int32())],
                                             ["id", "start", "starts"])

    asked = _with_places(documents.withColumnRenamed("id", "_id"), wanted.withColumnRenamed("id", "_id"), "stretches")
    texts = asked.select(F.col("_id").alias("id"), "text", "stretches").mapInArrow(
        cut, "id long, piece long, start int, anchor int, count int, bytes binary")
    shared = texts.repartition("piece").sortWithinPartitions("piece").mapInArrow(compare, "id long, start int, starts int")
    if any_many:
        shared = shared.unionByName(_counted(documents, by_document.where("counted").drop("counted"), length))
    return _joined_runs(equal.unionByName(shared))


def _joined_runs(runs: DataFrame) -> DataFrame:
    """``id`` and its ``runs``, those that touch or overlap as one: a copied text has a run for each of its anchors."""
    along = Window.partitionBy("id").orderBy("start")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("id", "start", (F.col("start") + F.col("starts")).alias("end"))
    runs = runs.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(along))
    return (runs.groupBy("id", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("starts"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "starts"))).alias("runs")))


def _equal_stretches(found: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of ``found`` whose stretch is in ``repeated``, where ``n`` is the number of such rows.

    Stretches that very many rows share are few, and are taken out before the others are shuffled."""
    keys, often = ["piece", "whole"], F.col("n") > EQUAL_STRETCHES
    frequent = cut_lineage(repeated.where(often).select(keys))
    rare = repeated.where(~often).select(keys)
    if frequent.isEmpty():
        return found.join(rare, keys)
    return (join_dimension(found, frequent, keys, "left_semi")
            .unionByName(join_dimension(found, frequent, keys, "left_anti").join(rare, keys).select(found.columns)))


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that end where ``column``, by which the rows are sorted, changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(b.num_rows for b in held) >= rows:
            last = held[-1].column(column)[-1].as_py()
            value = batch.column(column).to_numpy()
            same = int(np.searchsorted(value != last, True)) if (value != last).any() else len(value)
            held.append(batch.slice(0, same))
            batch = batch.slice(same)
            if batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _row_id(documents: DataFrame, key: str, text: str) -> Column:
    """What tells the texts of ``documents`` apart: their ids, or hashes of id and text if an id is null or repeated.

    Rows equal in both share it, which is right: all their passages occur more than once."""
    unique = documents.groupBy(key).agg(F.count("*").alias("n")).where(F.col(key).isNull() | (F.col("n") > 1)).isEmpty()
    return F.col(key).cast("bigint") if unique else F.xxhash64(key, text)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings are judged on the input, overlaps count, and no string crosses documents. Returns all
    columns, ``text`` replaced by the remaining bytes (binary), with ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs) added; columns of these names are replaced. Null texts count as empty.
    Ids are integers; every row counts as a document of its own, also where its id is null or repeated.
    With ``whole_characters``, a character that loses a byte goes as a whole, so that the rest stays
    valid text."""
    added = ["n_bytes", "n_removed", "n_spans"]
    rows = documents.drop(*added).withColumn("_id", _row_id(documents, key, text))
    runs = cut_lineage(repeated_passages(rows, "_id", text, length)).withColumnRenamed("id", "_id").withColumnRenamed("runs", "_runs")
    joined = _with_places(rows, runs, "_runs", "left").select(*[c for c in documents.columns if c not in added], "_runs")
    schema = T.StructType([*[T.StructField(f.name, T.BinaryType()) if f.name == text else f for f in joined.schema if f.name != "_runs"],
                           *[T.StructField(c, T.LongType()) for c in added]])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, HASHED_BYTES):
            raw, offsets = _text_bytes(batch.column(text))
            runs = batch.column("_runs")
            row = np.repeat(np.arange(batch.num_rows), pc.fill_null(runs.value_lengths(), 0).to_numpy(zero_copy_only=False))
            start = offsets[row] + runs.flatten().field("start").to_numpy()
            covered = np.zeros(len(raw) + 1, np.int64)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + runs.flatten().field("starts").to_numpy() - 1 + length, -1)
            gone = np.cumsum(covered)[:-1] > 0
            if whole_characters and len(raw):
                first = (raw & 0xC0) != 0x80
                gone = np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]
            begins = gone & ~np.append(False, gone[:-1])
            begins[offsets[:-1][offsets[:-1] < len(raw)]] = gone[offsets[:-1][offsets[:-1] < len(raw)]]
            total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
            removed = total(gone)
            kept, ends = raw[~gone].tobytes(), np.append(0, np.cumsum(np.diff(offsets) - removed)).astype(np.int32)
            left = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(kept)])
            columns = [left if name == text else batch.column(name) for name in batch.schema.names if name != "_runs"]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x) for x in (np.diff(offsets), removed, total(begins)))], schema.fieldNames())

    return joined.mapInArrow(keep, schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes that occur more than once."""
    bound_batches(spark)
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
