"""Finding secrets with one automaton for all rules.

A rule is a small regular expression: one of several heads, then optional separators, then a run of tail
characters. Subset construction turns each into a deterministic automaton, their product into one, and
minimisation merges states that behave alike. What remains is an array of moves: every byte of every text
costs one lookup, however many rules there are.

Texts are laid end to end and cut into lanes that advance together. A lane starts as if nothing came before
it; lanes for which that was wrong run again from the state that their predecessor ended in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liquida.llm.batches import slices

DIGITS, LOWER, UPPER = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = LOWER + UPPER + DIGITS


@dataclass(frozen=True)
class Rule:
    """``(head)(separators)(tail)+``: matches count from ``least`` tail characters on.

    A separator is a set of characters with how often it occurs: ``1``, ``?`` or ``*``."""

    kind: str
    tail: bytes
    least: int
    heads: tuple[bytes, ...] = ()
    separators: tuple[tuple[bytes, str], ...] = ()
    any_case: bool = False


BASE_RULES = (
    Rule("assign", WORD + b"+/_.=-", 6, (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"),
         ((b"\"'", "?"), (b" ", "*"), (b":=", "1"), (b" ", "*"), (b"\"'", "?")), any_case=True),
    Rule("access", UPPER + DIGITS, 16, (b"AKIA",)),
    Rule("hex", DIGITS + b"abcdef", 24),
)
# Access tokens of code hosting, chat and cloud services, told by their published prefixes.
RULES = BASE_RULES + (
    Rule("code_host", WORD, 36, (b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_")),
    Rule("chat", WORD + b"-", 20, (b"xoxb-", b"xoxp-", b"xoxa-", b"xoxr-", b"xoxs-")),
    Rule("cloud", WORD + b"_-", 35, (b"AIza",)),
)

# Bytes that one lane scans.
LANE = 256
SLICE_BYTES = 4 << 20
RESET = b"\n"  # in no rule, so that no match crosses it


def _steps(rule: Rule) -> tuple[list[dict[int, set]], set, int]:
    """The rule as a nondeterministic automaton: moves by byte per state, first states, and the tail's state."""
    moves: list[dict[int, set]] = []

    def state() -> int:
        moves.append({})
        return len(moves) - 1

    def link(source: int, characters: bytes, target: int) -> None:
        for c in characters:
            moves[source].setdefault(c, set()).add(target)

    tail = state()
    link(tail, rule.tail, tail)
    entries = [(tail, rule.tail, tail)]  # what can come next: from where, by which characters, to where
    for characters, times in reversed(rule.separators):
        here = state()
        for _, c, target in entries:
            link(here, c, target)
        if times == "*":
            link(here, characters, here)
        own = (here, characters, here)
        entries = [own] if times == "1" else [own, *entries]
    if not rule.heads:
        start = state()
        for _, c, target in entries:
            link(start, c, target)
        return moves, {start}, tail
    starts = set()
    for head in rule.heads:
        starts.add(at := state())
        for c in head:
            after = state()
            link(at, bytes({c, *(bytes([c]).swapcase() if rule.any_case else b"")}), after)
            at = after
        for _, c, target in entries:
            link(at, c, target)
    return moves, starts, tail


def _deterministic(rule: Rule) -> tuple[list[list[int]], list[bool]]:
    """Moves by state and byte, and whether a state lies in a match's tail. State 0 is before any match.

    A state holds the open attempts by age. The one that reaches the tail first wins, drops the others and lasts
    to the end of the run; the search goes on with the byte after it."""
    moves, starts, tail = _steps(rule)
    fresh = frozenset(starts)
    known, order, table = {(): 0}, [()], []
    for attempts in order:
        row = []
        for c in range(256):
            found, taken = [], set()
            in_tail = attempts == (frozenset([tail]),)
            for attempt in attempts if in_tail and moves[tail].get(c) else (*(() if in_tail else attempts), fresh):
                reached = frozenset(t for s in attempt for t in moves[s].get(c, ())) - taken
                if reached:
                    found.append(reached)
                    taken |= reached
                if tail in reached:
                    if reached != {tail} or len(found) > 1:
                        raise ValueError(f"rule {rule.kind}: it is open where a match begins")
                    break
            key = tuple(found)
            if key not in known:
                known[key] = len(order)
                order.append(key)
            row.append(known[key])
        table.append(row)
    return table, [attempts == (frozenset([tail]),) for attempts in order]


class Automaton:
    """All rules as one minimal automaton in arrays."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        single = [_deterministic(rule) for rule in rules]
        columns = np.concatenate([np.array(table) for table, _ in single])
        _, first, self.classes = np.unique(columns, axis=1, return_index=True, return_inverse=True)
        self.classes = self.classes.reshape(-1).astype(np.uint8)
        known, order, table = {(0,) * len(rules): 0}, [(0,) * len(rules)], []
        for states in order:
            row = []
            for c in first:
                key = tuple(moves[s][c] for (moves, _), s in zip(single, states))
                if key not in known:
                    known[key] = len(order)
                    order.append(key)
                row.append(known[key])
            table.append(row)
        tails = np.array([sum(1 << r for r, s in enumerate(states) if single[r][1][s]) for states in order])
        self._minimise(np.array(table), tails)

    def _minimise(self, table: np.ndarray, tails: np.ndarray) -> None:
        """Split the states by what they report, then by where they lead, until nothing changes."""
        _, group = np.unique(tails, return_inverse=True)
        while True:
            _, first, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == group.max():
                break
            group = finer
        self.start = int(finer[0])
        self.tails = tails[first].astype(np.uint16)
        self.width = table.shape[1]
        # Moves lead to a state's row in the flat array, which saves a multiplication for each byte.
        self.moves = (finer[table[first]] * self.width).astype(np.int32).reshape(-1)

    def run(self, data: np.ndarray) -> np.ndarray:
        """For each byte a bit for every rule whose tail it lies in."""
        lanes = max(1, -(-len(data) // LANE))
        codes = np.full(lanes * LANE, self.classes[RESET[0]], np.int32)
        codes[:len(data)] = self.classes[data]
        codes = np.ascontiguousarray(codes.reshape(lanes, LANE).T)
        states = np.full((LANE, lanes), -1, np.int32)
        starts = np.full(lanes, self.start * self.width, np.int32)
        again = np.arange(lanes)
        while len(again):
            state = starts[again]
            whole = len(again) == lanes
            for step in range(LANE):
                state = self.moves[state + (codes[step] if whole else codes[step, again])]
                if not whole and (states[step, again] == state).all():
                    break
                states[step, again] = state
            wanted = np.concatenate([starts[:1], states[-1, :-1]])
            again = np.flatnonzero(wanted != starts)
            starts = wanted
        return self.tails[states.T.reshape(-1)[:len(data)] // self.width]

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and rule of every match, by first byte and then by rule."""
        tails = self.run(data)
        found = []
        for r, rule in enumerate(self.rules):
            inside = np.zeros(len(data) + 2, np.int8)
            inside[1:-1] = (tails >> r) & 1
            edges = np.flatnonzero(np.diff(inside))
            begins, ends = edges[::2], edges[1::2]
            long = ends - begins >= rule.least
            found += [(self._head(data, begin, rule), end, r) for begin, end in zip(begins[long].tolist(), ends[long].tolist())]
        found = np.array(sorted(found, key=lambda m: (m[0], m[2])), np.int64).reshape(-1, 3)
        return found[:, 0], found[:, 1], found[:, 2]

    @staticmethod
    def _head(data: np.ndarray, tail: int, rule: Rule) -> int:
        """Where the match whose tail begins at ``tail`` begins: back over the separators, then over the head."""
        at = tail
        for characters, times in reversed(rule.separators):
            while times == "*" and at and data[at - 1] in characters:
                at -= 1
            if times != "*" and at and data[at - 1] in characters:
                at -= 1
        before = data[max(0, at - 64):at].tobytes()
        before = before.lower() if rule.any_case else before
        return at - max((len(head) for head in rule.heads if before.endswith(head)), default=0)


@lru_cache
def compiled(rules: tuple[Rule, ...] = RULES) -> Automaton:
    return Automaton(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Every row's ``key`` with ``spans``: kind, start and end of each match, by start, then in the order of ``rules``.

    Places count characters, the end exclusive. Matches of one rule don't overlap, those of different rules may.
    A null or empty text has no spans; repeated rows and null keys are kept as they are."""
    automaton = compiled(rules)
    kinds = np.array([rule.kind for rule in rules], object)
    large = pa.large_string()
    spans = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            texts = pc.binary_join_element_wise(pc.fill_null(rows.column("text"), "").cast(large), pa.scalar(RESET.decode(), large), pa.scalar("", large))
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            offsets = offsets - offsets[0]
            start, end, rule = automaton.matches(data)
            row = np.searchsorted(offsets, start, "right") - 1
            if len(start):  # from bytes to characters: bytes that continue a character don't count
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
                start, end = characters[start] - characters[offsets[row]], characters[end] - characters[offsets[row]]
            items = pa.StructArray.from_arrays([pa.array(kinds[rule], pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                                               fields=list(spans))
            places = np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.ListArray.from_arrays(pa.array(places), items)], ["key", "spans"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("spans", T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                                                            T.StructField("end", T.LongType())])))])
    return docs.select(F.col(key).alias("key"), F.col(column).alias("text")).mapInArrow(scan, schema).withColumnRenamed("key", key)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many of each basic kind, a digest of those, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    basic = [rule.kind for rule in BASE_RULES]
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
                        F.sha2(line(F.filter("spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))
