"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets have a similarity of at least the threshold. The search
is exact. Ordered from rare to common shingles, linked sets must share one of their first few, so
documents meet in blocks by those. Inside a block a signature tree finds what may link: each node
holds a bitmap of all shingles below it and the range of their sets' sizes, and two nodes are compared
further only if the shingles that both may hold could suffice for a link. Only documents that pass
this test, on small bitmaps, are compared by their sets.

Groups of copies don't grow into pairs. Equal sets are one member. Each document first meets those of its
largest block, which connects most copies; then only blocks whose documents are still apart are searched, for
links between what is apart. A block too large for a task is split into a grid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.llm.batches import slices, split_words
from liquida.llm.components import connect
from liquida.operators.joins import join_dimension
from liquida.session import cut_lineage

WORDS = 5
# The similarity that links, in hundredths.
PERCENT = 80
# Shingles known to be common, at most, and the times a shingle must occur in a slice to be counted.
COMMON = 200_000
OFTEN = 4
# Sets that a task compares at most; larger blocks are split into a grid of such tasks.
BLOCK_SETS = 4000
# Bytes of text whose shingles are counted at once, and those that are made into sets at once.
SHINGLED_BYTES = 4 << 20
SET_BYTES = 1 << 20
# Children of a node of the tree, and bytes of bitmaps that are compared at once.
FAN = 4
COMPARED_BYTES = 4 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' shingles, repeats included, and where each text's begin.

    Words are cut at ASCII white space after A-Z became a-z. A text of fewer words has one shingle,
    all of them; one without words has none."""
    found = split_words(pc.ascii_lower(texts))
    word = pd.util.hash_array(found.distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)[found.codes]
    counts = np.diff(found.offsets)
    value = np.full(max(0, len(word) - words + 1), words, np.uint64)
    for i in range(words):
        value = (value ^ word[i:i + len(value)]) * MIX
        value ^= value >> np.uint64(32)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    offsets = np.append(0, np.cumsum(sizes))
    at = np.arange(offsets[-1]) + np.repeat(found.offsets[:-1] - offsets[:-1], sizes)
    short = np.flatnonzero((counts > 0) & (counts < words))
    at[offsets[short]] = 0
    out = value[at] if len(value) else np.zeros(len(at), np.uint64)
    for text in short.tolist():
        own = word[found.offsets[text]:found.offsets[text + 1]]
        out[offsets[text]] = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little")
    return out, offsets


def common_shingles(documents: DataFrame, text: str, words: int, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``most`` most common shingles of all documents, in order, and the power of two of their counts.

    A shingle counts in each slice of documents where it occurs ``OFTEN`` times. This only orders
    shingles, so that common ones bring few documents together; any order gives the same links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SHINGLED_BYTES):
            value = np.sort(shingle_hashes(batch.column(text), words)[0])
            starts = np.flatnonzero(np.append(True, value[1:] != value[:-1])) if len(value) else np.zeros(0, int)
            n = np.diff(starts, append=len(value))
            yield pa.RecordBatch.from_arrays([pa.array(value[starts[n >= OFTEN]].view(np.int64)), pa.array(n[n >= OFTEN])], ["shingle", "n"])

    rows = (documents.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(most).toPandas())
    rows = rows.assign(value=rows.shingle.to_numpy(np.int64).view(np.uint64)).sort_values("value")
    return rows.value.to_numpy(np.uint64), np.minimum(15, np.log2(np.maximum(1, rows.n.to_numpy(np.int64)))).astype(np.uint64)


def ordered_sets(texts: pa.Array, words: int, common: tuple[np.ndarray, np.ndarray]) -> Iterator[np.ndarray]:
    """Each text's set of shingles, rare ones first: how common they are is in the top four bits."""
    value, offsets = shingle_hashes(texts, words)
    hashes, powers = common
    tier = np.zeros(len(value), np.uint64)
    if len(hashes):
        maybe = np.zeros(1 << 22, bool)  # most shingles are ruled out by their first bits
        maybe[hashes >> np.uint64(42)] = True
        rows = np.flatnonzero(maybe[value >> np.uint64(42)])
        at = np.minimum(np.searchsorted(hashes, value[rows]), len(hashes) - 1)
        tier[rows] = np.where(hashes[at] == value[rows], powers[at], np.uint64(0))
    value = (value >> np.uint64(4)) | (tier << np.uint64(60))
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        own = np.sort(value[start:stop])
        yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The shingles that sets of sizes ``a`` and ``b`` must share to link."""
    return -(-percent * (a + b) // (100 + percent))


def describe(documents: DataFrame, key: str, text: str, words: int, percent: int, common) -> DataFrame:
    """By document: ``id``, ``size`` and ``digest`` of its set, and ``first``, the shingles that a linked set of
    the same size or smaller may share first; among them ``own``, those for one of the same size or larger;
    and ``bits``, the set's bitmap."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SET_BYTES):
            sets = list(ordered_sets(batch.column(text), words, shared.value))
            size = np.fromiter(map(len, sets), np.int64, len(sets))
            reach = np.where(size > 0, size + 1 - -(-percent * size // 100), 0)
            first = np.concatenate([np.zeros(0, np.uint64), *(s[:n] for s, n in zip(sets, reach.tolist(), strict=True))]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), pa.array(size), pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(reach)), pa.int32()), pa.array(first)),
                 pa.array(size + 1 - needed(size, size, percent), pa.int32()), pa.array([bitmap(s) for s in sets], pa.binary())],
                ["id", "size", "digest", "first", "own", "bits"])

    return documents.select(key, text).mapInArrow(read, "id long, size long, digest binary, first array<long>, own int, bits binary")


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle's lowest digits, in a width from two to four times the set's size."""
    width = 1 << max(6, int(2 * len(shingles)).bit_length())
    bits = np.zeros(width, bool)
    bits[shingles & np.asarray(width - 1, shingles.dtype)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class SignatureTree:
    """Levels of nodes over sets, the sets themselves first and one root last. Best built in order of size.

    A node has the bits of all its shingles, the smallest and largest size of its sets, and the most
    shingles that one of them has beyond its number of bits."""

    def __init__(self, bitmaps: list[bytes], sizes: np.ndarray):
        width = min(map(len, bitmaps))  # wider bitmaps are folded
        marks = np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8), axis=0) for b in bitmaps])
        self.levels = [(marks, sizes, sizes, sizes - np.bitwise_count(marks).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            marks, low, high, extra = self.levels[-1]
            starts = np.arange(0, len(marks), FAN)
            self.levels.append((np.bitwise_or.reduceat(marks, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(extra, starts)))

    def candidates(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may link, from a traversal of the tree against itself."""
        at_once = max(1, COMPARED_BYTES // self.levels[0][0][0].nbytes)
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            marks, low, high, extra = self.levels[level]
            able = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
            a, b = a[able], b[able]
            most = np.bitwise_count(marks[a] & marks[b]).sum(axis=1, dtype=np.int64) + np.minimum(extra[a], extra[b])
            able = most >= needed(low[a], low[b], percent)
            a, b = a[able], b[able]
            if level == 0:
                yield a[a < b], b[a < b]
                continue
            below = len(self.levels[level - 1][0])
            i, j = np.divmod(np.arange(FAN * FAN), FAN)
            a, b = (FAN * a[:, None] + i).ravel(), (FAN * b[:, None] + j).ravel()
            there = (a < below) & (b < below) & (a <= b)
            a, b = a[there], b[there]
            stack += [(level - 1, a[i:i + at_once], b[i:i + at_once]) for i in range(0, len(a), at_once)]


def may_link(bitmaps: list[bytes], sizes: np.ndarray, percent: int, group: np.ndarray | None = None) -> np.ndarray:
    """Which sets may link to another one, of another ``group`` if given, by their bitmaps."""
    found = np.zeros(len(sizes), bool)
    width = np.array([*map(len, bitmaps)])
    for narrow in np.unique(width):  # linked sets differ too little in size for more than the next width
        rows = np.flatnonzero((width == narrow) | (width == 2 * narrow))
        rows = rows[np.argsort(sizes[rows], kind="stable")]
        if len(rows) > 1:
            for a, b in SignatureTree([bitmaps[i] for i in rows], sizes[rows]).candidates(percent):
                a, b = rows[a], rows[b]
                apart = slice(None) if group is None else group[a] != group[b]
                found[a[apart]] = found[b[apart]] = True
    return found


def links_within(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough links between the sets to connect all that are connected; those of one ``group`` are already."""
    if len(set(group.tolist())) < 2:
        return []
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, group, links = [sets[i] for i in order], group[order].copy(), []
    for a, b in SignatureTree([bitmap(s) for s in sets], np.array([*map(len, sets)])).candidates(percent):
        while len(a):
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
            for i, j in zip(a[:64].tolist(), b[:64].tolist(), strict=True):
                if group[i] != group[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        links.append((int(order[i]), int(order[j])))
                        group[group == group[j]] = group[i]
            a, b = a[64:], b[64:]
    return links


def _cells(members: DataFrame, block_sets: int) -> DataFrame:
    """``members`` (``block``, ``n`` in the block, ``id``) with the ``cell`` where they are compared. A block of
    more than ``block_sets`` is dealt into parts, and each two parts share a cell."""
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return (members.withColumn("parts", F.ceil(F.col("n") / block_sets).cast("int")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("cell", F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other"))).drop("parts", "own", "other"))


def _by_cell(rows: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on the columns of each cell's rows, ``cell`` first and left out, one cell after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = [], None
        for batch in batches:
            for this, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if this != cell and held:
                    yield work(*zip(*held, strict=True))
                    held = []
                cell = this
                held.append(row)
        if held:
            yield work(*zip(*held, strict=True))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def _possible(members: DataFrame, bitmaps: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """The members of blocks that may link there to one of another component."""

    def work(block, n, ids, group, sizes, bits) -> pa.RecordBatch:
        group = np.array(group)
        rows = np.flatnonzero(may_link(bits, np.array(sizes), percent, group)) if (group != group[0]).any() else []
        return pa.RecordBatch.from_arrays([pa.array([c[i] for i in rows], pa.int64()) for c in (block, n, ids, group.tolist())], names)

    names = ["block", "n", "id", "component_id"]
    rows = _cells(members, block_sets).join(bitmaps, "id").select("cell", *names, "size", "bits")
    return _by_cell(rows, work, "block long, n long, id long, component_id long").distinct()


def _links(members: DataFrame, sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Links found in blocks. ``members``: ``block``, ``n``, ``id`` and the ``component_id`` known so far."""

    def work(ids, group, shingles) -> pa.RecordBatch:
        pairs = links_within([np.frombuffer(s, np.uint64) for s in shingles], np.array(group), percent)
        pairs = np.array(ids)[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    rows = _cells(members, block_sets).join(sets, "id").select("cell", "id", "component_id", "shingles")
    return _by_cell(rows, work, "a long, b long")


def connect_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                        percent: int = PERCENT, block_sets: int = BLOCK_SETS) -> DataFrame:
    """One row per row of ``documents``: ``key``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    A null or blank text has no shingles and stays alone. Ids are integers and should be unique."""
    common = common_shingles(documents, text, words)
    described = cut_lineage(describe(documents, key, text, words, percent, common))
    # Documents with equal sets are one member of the search, under their smallest id.
    equal = described.where("size > 0").groupBy("digest").agg(F.min("id").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    copies = cut_lineage(join_dimension(described.select("id", "digest"), equal.select("digest", "component_id"), ["digest"]).where("id <> component_id").select("id", "component_id"))
    blocks = cut_lineage(_shared_first(join_dimension(described.select("id", "own", "first"), copies.select("id"), ["id"], "left_anti")))

    def search(members: DataFrame) -> DataFrame:
        """Links between members of one block that aren't connected yet."""
        possible = _put_together(cut_lineage(_possible(members, described.select("id", "size", "bits"), percent, block_sets)), block_sets)
        sets = _sets(documents, possible.select("id").distinct(), key, text, words, common)
        return cut_lineage(_links(possible, sets, percent, block_sets))

    links = search(blocks.groupBy("id").agg(F.max(F.struct("n", "block")).alias("b")).select("b.block", "b.n", "id", F.col("id").alias("component_id")))
    members = cut_lineage(join_dimension(blocks, connect(links), ["id"], "left").withColumn("component_id", F.coalesce("component_id", "id")))
    apart = members.groupBy("block").agg(F.min("component_id").alias("a"), F.max("component_id").alias("b")).where("a <> b").select("block")
    near = connect(links.union(search(members.join(apart, "block"))).union(copies))
    return (join_dimension(described.select("id", "size"), near, ["id"], "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def _put_together(members: DataFrame, block_sets: int) -> DataFrame:
    """Blocks that share documents as one block where a task can hold it, so that each document's set is sent once
    and not once for each of its blocks. Larger ones stay as they are."""
    ties = members.join(members.groupBy("block").agg(F.min("id").alias("b")), "block").select(F.col("id").alias("a"), "b")
    whole = connect(ties).withColumnRenamed("component_id", "whole")
    members = cut_lineage(join_dimension(members, whole, ["id"], "left").withColumn("whole", F.coalesce("whole", "id")))
    sizes = members.select("whole", "id").distinct().groupBy("whole").agg(F.count("*").alias("documents"))
    members = join_dimension(members, sizes, ["whole"])
    held = F.col("documents") <= block_sets
    return cut_lineage(members.select(F.when(held, F.col("whole")).otherwise(F.col("block")).alias("block"),
                                      F.when(held, F.col("documents")).otherwise(F.col("n")).alias("n"), "id", "component_id").distinct())


def _shared_first(described: DataFrame) -> DataFrame:
    """``block``, ``n`` and ``id``: documents that share one of their first shingles, each group of documents once."""
    rows = (described.select("id", "own", F.posexplode("first").alias("place", "shingle"))
            .select("shingle", "id", (F.col("place") < F.col("own")).alias("own")).repartition("shingle"))
    blocks = (rows.groupBy("shingle").agg(F.count("*").alias("n"), F.max("own").alias("own"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
              .where("n > 1 AND own").groupBy("n", "members").agg(F.min("shingle").alias("shingle")))
    return rows.join(blocks, "shingle").select(F.col("shingle").alias("block"), "n", "id")


def _sets(documents: DataFrame, ids: DataFrame, key: str, text: str, words: int, common) -> DataFrame:
    """The shingle sets of some documents, as sorted 64-bit hashes in bytes: ``id`` and ``shingles``."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SET_BYTES):
            sets = [s.tobytes() for s in ordered_sets(batch.column("text"), words, shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    return join_dimension(rows, ids, ["id"], "left_semi").mapInArrow(read, "id long, shingles binary")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The size of every document's shingle set and the component it belongs to."""
    return connect_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
