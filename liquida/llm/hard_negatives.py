"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Vectors are split into halves, and each half is assigned to the nearest entry of its own codebook; the two
codes name a cell (an inverted multi-index). No member of a cell can score more than the sum, over the
halves, of the anchor's product with the entry plus its length times the cell's radius. A heap visits the cells of a
part by that bound, best first, without listing all pairs of codes, and stops as soon as no further cell can
change any window. So the results are exact, and the index only decides how much is left out.

Vectors are dealt evenly over parts, and anchors over blocks; a task searches one part for one block.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquida.operators.joins import join_dimension
from liquida.session import cut_lineage

CODES = 16
# Vectors that the codebooks are fitted on at most. All vectors are indexed.
SAMPLE = 4096
# Vectors of a part, anchors of a block, and anchors that share a walk over the cells.
PART_ROWS, BLOCK_ROWS, WALK_ROWS = 20_000, 8_192, 64


def fit_codebook(points: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """``codes`` centres of ``points``, or fewer if there aren't as many different points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = assign(points, centres)
        for code in np.unique(nearest):
            centres[code] = points[nearest == code].mean(axis=0)
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """The vectors of one part by cell."""

    def __init__(self, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.half = vectors.shape[1] // 2
        self.codebooks, self.radii, codes = codebooks, [], []
        for points, centres in zip(self.halves(vectors), codebooks):
            code = assign(points, centres)
            radii = np.full(len(centres), -np.inf)  # of an empty cell nothing is expected
            np.maximum.at(radii, code, np.sqrt(((points - centres[code]) ** 2).sum(axis=1)))
            self.radii.append(radii)
            codes.append(code)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def walk(self, anchors: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Cells with members, by the most that any anchor's product with a member can be."""
        best = []
        for points, centres, radii in zip(self.halves(anchors), self.codebooks, self.radii):
            length = np.sqrt((points * points).sum(axis=1))
            with np.errstate(invalid="ignore"):
                bound = np.where(radii > -np.inf, points @ centres.T + length[:, None] * np.where(radii > -np.inf, radii, 0), -np.inf).max(axis=0)
            best.append((np.argsort(-bound, kind="stable"), np.sort(bound)[::-1]))
        (first, a), (second, b) = best
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                return
            cell = first[i] * len(second) + second[j]
            members = self.order[self.starts[cell]:self.starts[cell + 1]]
            if len(members):
                yield -bound, members
            if j + 1 < len(second):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


def search(index: MultiIndex, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, asks: np.ndarray, ask_ids: np.ndarray,
           ask_labels: np.ndarray, windows: list[list[tuple[float, float]]], same: bool, k: int) -> list[list[list[tuple[int, int]]]]:
    """For each anchor and each of its score ``windows`` (low, high) the best ``k`` of the vectors with the
    anchor's label (``same``) or another one, as (minus score, id). An anchor is never its own result."""
    found = [[[] for _ in own] for own in windows]
    for start in range(0, len(asks), WALK_ROWS):
        rows = np.arange(start, min(start + WALK_ROWS, len(asks)))
        # What a score must reach to matter for some window of an anchor.
        least = np.array([min((low for low, _ in windows[r]), default=np.inf) for r in rows])
        most = np.array([max((high for _, high in windows[r]), default=-np.inf) for r in rows])
        for bound, members in index.walk(asks[rows]):
            # The bound is a rounded sum; scores are whole numbers, so a margin below 1 is safe.
            open_ = np.flatnonzero(least <= bound * (1 + 1e-9) + 0.5)
            if not len(open_):
                break
            scores = asks[rows[open_]] @ vectors[members].T
            fits = (scores >= least[open_, None]) & (scores <= most[open_, None]) & ((labels[members] == ask_labels[rows[open_], None]) == same)
            for o, m in zip(*np.nonzero(fits)):
                at, other, score = open_[o], int(ids[members[m]]), int(scores[o, m])
                r = rows[at]
                if other == ask_ids[r]:
                    continue
                for (low, high), best in zip(windows[r], found[r]):
                    if low <= score <= high and (len(best) < k or (-score, other) < best[-1]):
                        insort(best, (-score, other))
                        del best[k:]
                least[at] = min(max(low, -best[-1][0]) if len(best) == k else low for (low, _), best in zip(windows[r], found[r]))
    return found


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _search_parts(vectors: DataFrame, anchors: DataFrame, codebooks: dict[int, list[np.ndarray]], same: bool, k: int, low: int, high: int) -> DataFrame:
    """The best ``k`` of every part for every anchor and each of its positives: ``anchor``, ``positive_score``,
    ``id``, ``score``. Without positives there is one window without limits."""
    parts, blocks = (max(1, -(-df.count() // rows)) for df, rows in ((vectors, PART_ROWS), (anchors, BLOCK_ROWS)))
    share = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    members = vectors.select("*", share(parts).alias("part"), every(blocks).alias("block"), F.lit(None).cast("array<long>").alias("positives"))
    asking = anchors.select("*", every(parts).alias("part"), share(blocks).alias("block"))

    def best(group: pa.Table) -> pa.Table:
        asks = group["positives"].is_valid().to_numpy()
        members, asking = group.filter(pa.array(~asks)), group.filter(pa.array(asks))
        out = []
        if len(members) and len(asking):
            known = _matrix(members["vector"], len(members))
            index = MultiIndex(known, codebooks[known.shape[1]])
            positives = asking["positives"].to_pylist()
            # 80 * positive <= 100 * score <= 100 * positive, with whole numbers
            windows = [[(-(-low * p // 100), high * p // 100) for p in own] if not same else [(-np.inf, np.inf)] for own in positives]
            ids = asking["id"].to_numpy()
            found = search(index, known, members["id"].to_numpy(), members["label"].to_numpy(), _matrix(asking["vector"], len(asking)), ids,
                           asking["label"].to_numpy(), windows, same, k)
            for anchor, own, per_window in zip(ids.tolist(), positives, found):
                for positive, best in zip(own if not same else [None], per_window):
                    out += [(anchor, positive, other, -score) for score, other in best]
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive_score", "id", "score"])

    return (members.unionByName(asking).groupBy("part", "block", "size")
            .applyInArrow(best, "anchor long, positive_score long, id long, score long"))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For every anchor and each of its ``positives`` nearest rows of the same label, the ``negatives`` nearest rows of
    another label that score ``low`` to ``high`` percent of the positive.

    Scores are products of the vectors with components ``floor(scale * x)``, exact while below 2 ** 53; ties go to the
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null label or id, or a null vector or one with a null or non-finite component, take no
    part; vectors of different lengths are never compared. Of rows that repeat an id, one counts."""
    v = F.col(vector)
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))

    def ready(df: DataFrame) -> DataFrame:
        whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        rows = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(v) > 0) & usable)
        return rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
                           F.size(v).alias("size")).dropDuplicates(["id"])

    # Equal vectors of one label have equal scores, so only the smallest ids can be among the best of any anchor.
    order = Window.partitionBy("vector", "label").orderBy("id")
    index = cut_lineage(ready(vectors).withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy"))
    asked = cut_lineage(ready(anchors))
    codebooks = {}
    for size, in index.select("size").distinct().collect():
        sample = np.array([r[0] for r in index.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()])
        codebooks[size] = [fit_codebook(sample[:, :size // 2]), fit_codebook(sample[:, size // 2:])]

    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    near = _search_parts(index, asked.withColumn("positives", F.array().cast("array<long>")), codebooks, True, positives, low, high)
    near = cut_lineage(near.withColumn("rank", best("anchor")).where(F.col("rank") <= positives).select("anchor", F.col("id").alias("positive"), "score"))
    scores = near.groupBy("anchor").agg(F.sort_array(F.collect_set("score")).alias("positives"))  # at most one for each positive
    windows = cut_lineage(join_dimension(asked, scores.withColumnRenamed("anchor", "id"), ["id"]))
    hard = _search_parts(index, windows, codebooks, False, negatives, low, high)
    hard = hard.withColumn("rank", best("anchor", "positive_score")).where(F.col("rank") <= negatives)
    return hard.join(near.withColumnRenamed("score", "positive_score"), ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
