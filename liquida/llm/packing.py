"""Packing tokenised documents into training sequences of a fixed capacity.

Best fit in a tree: every task packs its own pieces best-fit, largest first, and lets go of the
sequences that are nearly full. The others, each with all its pieces, become the items of the next
round, where fewer tasks merge them the same way. A sequence never holds more pieces than its
capacity, so neither a row nor a task grows with the data.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liquida.llm.batches import slices, split_words
from liquida.llm.word_bpe import WordBpe, read_tokenizer, word_bpe
from liquida.session import cut_lineage

CAPACITY = 4096
END_OF_TEXT = 1
# Bytes of text that are tokenised at once.
TOKENISED_BYTES = 1 << 20
# Room that a sequence may leave and still be let go before the last round.
NEARLY_FULL = 8
# Items that one task packs in a round, about.
TASK_ITEMS = 100_000


def token_pieces(documents: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 end: int = END_OF_TEXT, tokenizer: str | None = None) -> DataFrame:
    """Tokenise every text, close it with the id ``end`` and cut it after every ``capacity`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids_crc32``.
    Null and blank texts give one piece of one id."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer or read_tokenizer())
    key_type = documents.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, word_bpe(shared.value), key, text, capacity, end)

    return documents.select(key, text).mapInArrow(
        cut, f"{key} {key_type}, piece int, start long, length long, ids_crc32 long")


def cut_texts(batches: Iterator[pa.RecordBatch], bpe: WordBpe, key: str, text: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    """The pieces of all texts of ``batches``, as ``token_pieces`` returns them."""
    for batch in slices(batches, text, TOKENISED_BYTES):
        words = split_words(batch.column(text))
        ids = bpe.encode(words.distinct).take(words.codes)
        ends = np.append(0, np.cumsum(ids.lengths))[words.offsets].tolist()
        close, flat = np.array([end], "<u4").tobytes(), memoryview(ids.flat.astype("<u4")).cast("B")
        rows = []
        for row, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            for piece, start in enumerate(range(a, b + 1, capacity)):
                stop = min(start + capacity, b)
                crc, last = zlib.crc32(flat[4 * start:4 * stop]), start + capacity > b
                rows.append((row, piece, start - a, stop - start + last, zlib.crc32(close, crc) if last else crc))
        row, *values = (pa.array(x) for x in zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays([batch.column(key).take(row), values[0].cast(pa.int32()), *values[1:]],
                                         [key, "piece", "start", "length", "ids_crc32"])


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of the items in each bin: largest item first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []  # the rooms that some bin has, in order
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        at = bisect.bisect_left(rooms, size)
        if at == len(rooms):
            bins.append([item])
            place, room = len(bins) - 1, capacity - size
        else:
            place, room = by_room[rooms[at]].pop(), rooms[at] - size
            bins[place].append(item)
            if not by_room[rooms[at]]:
                rooms.pop(at)
        if room:
            if not by_room[room]:
                bisect.insort(rooms, room)
            by_room[room].append(place)
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY, nearly_full: int = NEARLY_FULL,
         task_items: int = TASK_ITEMS) -> DataFrame:
    """Pack ``pieces`` (with a ``length`` from 1 to ``capacity``) into as few sequences as best fit finds.

    Adds ``sequence_id`` (any distinct numbers) and ``offset`` (the ids before the piece in its
    sequence, without gaps). No row is dropped; equal rows are separate pieces."""
    pieces = cut_lineage(pieces)
    columns = pieces.columns
    kind = f"array<{pieces.schema.simpleString()}>"

    def round_(items: DataFrame) -> DataFrame:
        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            bins = best_fit(table["used"].to_pylist(), capacity)
            members = table["members"].chunk(0)
            order = members.take(pa.array([i for b in bins for i in b]))
            ends = np.append(0, np.cumsum([*map(len, bins)]))
            rows = order.offsets.to_numpy()[ends]
            used = np.add.reduceat(table["used"].to_numpy()[[i for b in bins for i in b]], ends[:-1])
            made = pa.RecordBatch.from_arrays(
                [pa.array(used), pa.ListArray.from_arrays(pa.array(rows - rows[0], pa.int32()), order.flatten())], ["used", "members"])
            for start in range(0, made.num_rows, 5000):
                yield made.slice(start, 5000)

        return cut_lineage(items.mapInArrow(merge, f"used long, members {kind}"))

    items = pieces.select(F.col("length").cast("long").alias("used"), F.array(F.struct(*columns)).alias("members"))
    full = F.col("used") >= capacity - nearly_full
    done, left = [], pieces.count()
    while True:
        tasks = -(-left // task_items)
        packed = round_(items.repartition(tasks) if left else items)
        open_ = packed.where(~full)
        before, left = left, open_.count()
        # The last round ends the tree: one task has seen all that was left, or merging no longer helps.
        if tasks <= 1 or left > 0.9 * before:
            done.append(packed)
            break
        done.append(packed.where(full))
        items = open_
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            pieces, counts = members.flatten(), np.diff(members.offsets.to_numpy())
            lengths = pieces.field("length").to_numpy().astype(np.int64)
            before = np.append(0, np.cumsum(lengths))
            starts = np.repeat(before[np.append(0, np.cumsum(counts))[:-1]], counts)
            yield pa.RecordBatch.from_arrays(
                [*pieces.flatten(), pa.array(np.repeat(batch.column("sequence_id").to_numpy(), counts)), pa.array(before[:-1] - starts)],
                [*columns, "sequence_id", "offset"])

    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return numbered.mapInArrow(place, T.StructType(
        [*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in the packed sequences."""
    return pack(token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet")))
