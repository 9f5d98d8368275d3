"""Cheapest repairs that turn damaged conversations into alternating ones.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Edits keep a turn (K), give it another role (R), delete it (D) or insert an empty one (I). Of the cheapest ways,
the one whose letters come first in ASCII order is taken, so the result never depends on chance.

Turns stream through in order. For each of the four places in the grammar only the best edits so far are held, as
the last node of a list whose beginning other places share. Each node has a rolling hash of its letters and a jump
to an ancestor (binary lifting with one pointer a node), so two lists of equal cost are compared by a search
for their longest common prefix. Equal hashes are checked. What all lists share is moved out now and then,
and a digest of the repaired text goes along with each list: no text is held, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from liquida.operators.joins import join_dimension

START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = [USER, USER, ASSISTANT, USER]  # where a turn with a free choice of role leads
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

BASE, PRIME = 1_000_003, (1 << 61) - 1
# Turns after which the edits that all candidates share are first moved out.
SETTLE_AFTER = 4096

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
EMPTY_DIGEST = hashlib.sha256().hexdigest()


class Edits:
    """A list of edits that shares all but its last one with ``parent``."""

    __slots__ = ("letter", "parent", "jump", "depth", "digest")

    def __init__(self, parent: "Edits | None", letter: str = ""):
        self.letter, self.parent = letter, parent or self
        if parent is None:
            self.jump, self.depth, self.digest = self, 0, 0
            return
        self.depth = parent.depth + 1
        self.digest = (parent.digest * BASE + ord(letter)) % PRIME
        over = parent.jump
        self.jump = over.jump if parent.depth - over.depth == over.depth - over.jump.depth else parent

    def lifted(self, depth: int) -> "Edits":
        """The ancestor at ``depth``."""
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.parent
        return node

    def before(self, other: "Edits") -> bool:
        """Whether these letters come before the other's."""
        depth = min(self.depth, other.depth)
        a, b = self.lifted(depth), other.lifted(depth)
        if a is b:
            return self.depth < other.depth
        while a.parent.digest != b.parent.digest:
            a, b = (a.jump, b.jump) if a.jump.digest != b.jump.digest else (a.parent, b.parent)
        if a.parent is not b.parent:  # equal hashes of different letters: look at each
            first = a, b
            while a is not b:
                first = (a, b) if a.letter != b.letter else first
                a, b = a.parent, b.parent
            a, b = first
        return a.letter < b.letter


class Repair:
    """The best edits of one conversation so far, for each place in the grammar: cost, edits and text digest."""

    def __init__(self):
        self.base = Edits(None)
        self.settled: list[str] = []
        self.settle_at = SETTLE_AFTER
        self.best: list = [(0, self.base, hashlib.sha256()), None, None, None]
        self._insert()

    @staticmethod
    def _offer(best: list, place: int, cost: int, source: tuple, letter: str, line: tuple | None) -> bool:
        """Take ``source`` and one more edit as the best way to ``place`` if it is one."""
        known = best[place]
        if known and known[0] < cost:
            return False
        edits = Edits(source[1], letter)
        if known and known[0] == cost and not edits.before(known[1]):
            return False
        best[place] = (cost, edits, source[2], line)
        return True

    @staticmethod
    def _written(entry: tuple) -> tuple:
        cost, edits, digest, line = entry
        if line is not None:
            digest = digest.copy()
            for part in line:
                digest.update(part)
        return cost, edits, digest

    def _insert(self) -> None:
        """Also reach places by inserting empty turns."""
        waiting = [place for place in range(4) if self.best[place]]
        while waiting:
            place = waiting.pop(0)
            source, target = self.best[place], NEXT[place]
            line = (b"" if place == START else b"\n", ROLES[target].encode(), b":")
            if self._offer(self.best, target, source[0] + INSERT, source, "I", line):
                self.best[target] = self._written(self.best[target])
                waiting.append(target)

    def add(self, role: str, text: bytes, dead: bool, truncated: bool) -> None:
        """Take the next turn; a ``dead`` one has to go."""
        best: list = [None] * 4
        for place, source in enumerate(self.best):
            if source is None:
                continue
            self._offer(best, place, source[0] + DELETE, source, "D", None)
            if dead:
                continue
            cost, gap = source[0] + TRUNCATED * truncated, b"" if place == START else b"\n"
            kept = KEPT.get((place, role[:1]))
            if kept is not None:
                self._offer(best, kept, cost, source, "K", (gap, role.encode(), b":", text))
            target = NEXT[place]
            self._offer(best, target, cost + REROLE, source, "R", (gap, ROLES[target].encode(), b":", text))
        self.best = [entry and self._written(entry) for entry in best]
        self._insert()
        if self.best[ASSISTANT][1].depth - self.base.depth > self.settle_at:
            self._settle()

    def _letters(self, edits: Edits) -> str:
        """The letters from what has been moved out up to ``edits``, and cut the nodes before it loose."""
        found, node = [], edits
        while node is not self.base:
            found.append(node.letter)
            node = node.parent
        return "".join(reversed(found))

    def _settle(self) -> None:
        ends = [entry[1] for entry in self.best if entry]
        depth = min(end.depth for end in ends)
        shared = {end.lifted(depth) for end in ends}
        while len(shared) > 1:
            shared = {end.parent for end in shared}
        shared = shared.pop()
        self.settled.append(self._letters(shared))
        node = shared
        while node is not self.base:  # jumps may still lead there, but only to find that both sides agree
            node.parent, node = self.base, node.parent
        self.base = shared
        self.settle_at = max(SETTLE_AFTER, 2 * (max(end.depth for end in ends) - shared.depth))

    def result(self) -> tuple[int, str, str]:
        """Cost, letters and text digest of the best repair."""
        nothing, pairs = self.best[START], self.best[ASSISTANT]
        chosen = pairs if pairs[0] < nothing[0] or pairs[0] == nothing[0] and pairs[1].before(nothing[1]) else nothing
        return chosen[0], "".join(self.settled) + self._letters(chosen[1]), chosen[2].hexdigest()


def _ordered(rows: DataFrame, *first) -> DataFrame:
    """Whole conversations in one partition each, their turns in order; they stream through, none is collected."""
    return rows.repartition("key").sortWithinPartitions("key", *first, "turn", "role", "text")


def _turns(rows: DataFrame, key: str) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return rows.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"), text("role").alias("role"), text("text").alias("text"))


def repair_dialogues(rows: DataFrame, known: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """The cheapest repair of every conversation in ``rows`` (``key``, ``turn``, ``role``, ``text``).

    Turns are taken in order of ``turn``, null first; those of one number by role and text. Null roles and texts count
    as empty. Turns without a visible character and repeats of an earlier role and text must go; a turn that doesn't end in
    ``.``, ``!`` or ``?`` is truncated and costs more if it stays. Returns ``key``, the number of missing turns, of
    turns by their first fault and of ``illegal`` neighbours, the ``cost``, the ``audit`` (a letter for every edit)
    and ``repaired_sha256``, a digest of the repaired turns as ``role:text`` lines. Conversations of ``known`` without
    a row are there too, with nothing found. ``repaired_turns`` carries an audit out."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    turns = _turns(rows, key).withColumn("said", F.struct("key", "role", F.sha2("text", 256).alias("digest")))
    repeated = turns.groupBy("said").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1").drop("n")
    turns = join_dimension(turns, repeated, ["said"], "left").select(
        "key", "turn", "role", "text", blank.alias("blank"), F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("again"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    key_type = to_arrow_type(rows.schema[key].dataType)
    names = ["key", *COUNTS, "audit", "repaired_sha256"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*done), [key_type, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()])]
            return pa.RecordBatch.from_arrays(arrays, names)

        def finish() -> None:
            cost, audit, digest = repair.result()
            gaps = high - low + 1 - numbers if numbers else 0
            done.append((current, gaps, *faults, illegal, cost, audit, digest))

        done, repair = [], None
        for rows in batches:
            for conversation, turn, role, text, is_blank, again, truncated in zip(*[column.to_pylist() for column in rows.columns]):
                if repair is None or conversation != current:
                    if repair:
                        finish()
                    current, repair, previous = conversation, Repair(), None
                    faults, illegal, numbers, low, high = [0, 0, 0], 0, 0, turn, turn
                if turn is not None and (turn != high or not numbers):
                    low, high, numbers = turn if not numbers else low, turn, numbers + 1
                illegal += previous is not None and previous[1][:1] + role[:1] not in LEGAL_PAIRS
                # Copies with the same number are neighbours.
                fault = 0 if is_blank else 1 if again or previous == (turn, role, text) else 2 if truncated else None
                if fault is not None:
                    faults[fault] += 1
                repair.add(role, text.encode(), fault in (0, 1), fault == 2)
                previous = turn, role, text
            if len(done) > 1000:
                yield batch()
                done.clear()
        if repair:
            finish()
            yield batch()

    schema = T.StructType([T.StructField("key", rows.schema[key].dataType), *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    found = _ordered(turns).mapInArrow(repaired, schema)
    if known is not None:
        every = known.select(F.col(key).alias("id")).distinct()
        found = every.join(found, F.col("id").eqNullSafe(F.col("key")), "left").select(
            F.col("id").alias("key"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.lit(EMPTY_DIGEST)).alias("repaired_sha256"))
    return found.withColumnRenamed("key", key)


def repaired_turns(rows: DataFrame, repairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns that are left after the edits in ``repairs``: ``key``, ``place`` (from 0), ``role`` and ``text``."""
    plans = repairs.select(F.col(key).alias("key"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = plans.withColumn("later", F.lit(False)).unionByName(_turns(rows, key).withColumn("later", F.lit(True)))
    key_type = to_arrow_type(rows.schema[key].dataType)

    def carried_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_now, edits, at, place, state = None, "", 0, 0, START

        def inserted() -> Iterator[tuple]:
            nonlocal at, place, state
            while at < len(edits) and edits[at] == "I":
                state = NEXT[state]
                yield key_now, place, ROLES[state], ""
                at, place = at + 1, place + 1

        for batch in batches:
            out = []
            for conversation, _, role, text, later in zip(*[column.to_pylist() for column in batch.columns]):
                if not later:
                    key_now, edits, at, place, state = conversation, text, 0, 0, START
                    out += inserted()
                    continue
                letter, at = edits[at], at + 1
                if letter != "D":
                    state = KEPT[state, role[:1]] if letter == "K" else NEXT[state]
                    out.append((conversation, place, role if letter == "K" else ROLES[state], text))
                    place += 1
                out += inserted()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [key_type, pa.int64(), pa.string(), pa.string()])],
                                                 ["key", "place", "role", "text"])

    schema = T.StructType([T.StructField("key", rows.schema[key].dataType), T.StructField("place", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return _ordered(both, "later").mapInArrow(carried_out, schema).withColumnRenamed("key", key)
