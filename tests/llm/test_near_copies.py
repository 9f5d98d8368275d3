"""Components of near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liquida.llm.components import connect
from liquida.llm.near_copies import bitmap, connect_near_copies, may_link


def brute_force(texts):
    """(shingles, component) by id."""
    sets = []
    for text in texts.values():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    ids, group = list(texts), list(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a) * 5 >= 4 * len(sets[j]) and len(sets[j]) * 5 >= 4 * len(a) and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, s, g in zip(ids, sets, group, strict=True)}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("block_sets", [4000, 7])
def test_same_as_all_pairs(spark, documents, block_sets):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(1, 150))] + passage * rng.randrange(2)
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "One\ttwo", "one two three", texts[0], texts[0], "a " * 30_000, "a " * 40_000, "a b c d e", "é É x y z"]
    assert found(connect_near_copies(documents(texts), block_sets=block_sets)) == brute_force(dict(enumerate(texts)))


def test_stored_documents(spark, sf001):
    df = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(connect_near_copies(df)) == brute_force({r.doc_id: r.text for r in df.select("doc_id", "text").collect()})


def test_empty_table(documents):
    assert connect_near_copies(documents([])).count() == 0


def test_chains(spark):
    chain = [(i, i + 1) for i in range(300)] + [(500, 400), (400, 450), (7, 7)]
    got = {r.id: r.component_id for r in connect(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {500: 400, 450: 400}


@settings(max_examples=50, deadline=None)
@given(st.lists(st.sets(st.integers(0, 60), min_size=1), min_size=2, max_size=20))
def test_bitmaps_miss_no_link(sets):
    found = may_link([bitmap(np.array(sorted(s), np.uint32)) for s in sets], np.array([*map(len, sets)]), 80)
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            assert 5 * len(a & b) < 4 * len(a | b) or found[i] and found[j]
