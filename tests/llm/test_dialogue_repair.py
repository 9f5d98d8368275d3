"""Repairs against a search over all edits. The conversations are made up."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from liquida.llm import dialogue_repair
from liquida.llm.dialogue_repair import repair_dialogues, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
WORDS = ["Yes.", "No?", "Well", " ", "", "Go!\n", "Oh\t", "é."]


def by_search(rows):
    """The cheapest edits and, of those, the first in ASCII order, by shortest paths over whole strings."""
    seen, kinds = set(), []
    for _, role, text in rows:
        blank = not text.strip(" \t\n\v\f\r")
        kinds.append("D" if blank or (role, text) in seen else "T" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        if (at, state) in done:
            continue
        done.add((at, state))
        free = "assistant" if state == "u" else "user"
        steps = [(2, "I", at, free[0], (free, ""))]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((3, "D", at + 1, state, None))
            if kinds[at] != "D":
                steps.append((2 + (kinds[at] == "T"), "R", at + 1, free[0], (free, text)))
                if state + role[:1] in ("s", "u", "su", "ua", "au"):
                    steps.append((kinds[at] == "T", "K", at + 1, role[0], (role, text)))
        for more, letter, to, place, line in steps:
            heapq.heappush(queue, (cost + more, audit + letter, to, place, out + (line,) if line else out))


def conversations(count, most, seed=3):
    draw = random.Random(seed)
    return {c: [(t, draw.choice(["user", "assistant", "system", "tool"]), draw.choice(WORDS) + ("" if draw.random() < .5 else f"{t}."))
                for t in range(draw.randint(1, most))] for c in range(count)}


def table(spark, found):
    rows = [(c, *r, 0) for c, turns in found.items() for r in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def check(spark, found):
    rows = table(spark, found)
    repairs = repair_dialogues(rows)
    lines = {}
    for r in sorted(repaired_turns(rows, repairs).collect(), key=lambda r: (r.conv_id, r.place)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    got = {r.conv_id: r for r in repairs.collect()}
    assert set(got) == set(found)
    for c, turns in found.items():
        cost, audit, text = by_search(turns)
        assert (got[c].cost, got[c].audit, "\n".join(lines.get(c, []))) == (cost, audit, text)
        assert got[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_equals_a_search_over_all_edits(spark):
    check(spark, conversations(400, 14))


def test_hash_collisions_and_shared_beginnings_change_nothing(monkeypatch):
    expected = {}
    for prime, settle in ((dialogue_repair.PRIME, 1 << 40), (3, 1 << 40), (dialogue_repair.PRIME, 2), (3, 2)):
        monkeypatch.setattr(dialogue_repair, "PRIME", prime)
        monkeypatch.setattr(dialogue_repair, "SETTLE_AFTER", settle)
        for c, turns in conversations(150, 60, seed=9).items():
            repair = dialogue_repair.Repair()
            for _, role, text in turns:
                repair.add(role, text.encode(), not text.strip(), text[-1:] not in ".!?")
            assert expected.setdefault(c, repair.result()) == repair.result()


@pytest.mark.parametrize("turns,counts,audit", [
    ([(0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", "Ho")], (2, 0, 1, 1, 1), "KDK"),
    ([(None, "system", "Be kind."), (5, "user", "Hi."), (6, "assistant", "Hi.")], (0, 0, 0, 0, 0), "KKK"),
    ([(None, None, None), (None, "user", "\t")], (0, 2, 0, 0, 1), "DD"),
    ([(1, "assistant", "Alone.")], (0, 0, 0, 0, 0), "IK"),
])
def test_counts(spark, turns, counts, audit):
    found = repair_dialogues(spark.createDataFrame([(1, *t, 0) for t in turns], SCHEMA)).first()
    assert (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal, found.audit) == (*counts, audit)


def test_empty_tables_and_known_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_dialogues(none).count() == 0
    known = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    rows = spark.createDataFrame([(None, 0, "user", "Hi.", 0), (None, 1, "assistant", "Hi.", 0)], SCHEMA)
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_dialogues(rows, known).collect()}
    assert found == {1: (0, "", hashlib.sha256().hexdigest()), None: (0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Hi.").hexdigest())}


def test_a_very_long_conversation(spark):
    turns = spark.range(30_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                       F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.when(F.col("id") % 3 == 0, "Again.").otherwise(F.concat("id", F.lit("."))).alias("text"))
    found = repair_dialogues(turns).first()
    assert found.duplicate == 9_998 and sum(found.audit.count(c) for c in "KRD") == 30_000
