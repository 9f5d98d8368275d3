"""Removed passages against looking at every passage of every document."""

import random
from collections import Counter

import pytest

from liquida.llm import repeats
from liquida.llm.batches import BATCH_BYTES, BATCH_SETTING
from liquida.llm.repeats import document_repeats, remove_repeats, repeated_passages


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = {}
    for row, t in enumerate(raw):
        gone = [False] * len(t)
        last = -1
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                for j in range(max(i, last), i + length):
                    gone[j] = True
                last = i + length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[row] = (bytes(b for b, g in zip(t, gone, strict=True) if not g), len(t), sum(gone), spans)
    return out


def found(df):
    return {r.doc_id: (bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in df.collect()}


@pytest.mark.parametrize("length, sent", [(20, repeats.SENT_PLACES), (21, 0)])
def test_same_as_brute_force(documents, monkeypatch, length, sent):
    monkeypatch.setattr(repeats, "SENT_PLACES", sent)
    rng = random.Random(length)
    line = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = [line(n) for n in (15, 19, 20, 21, 35, 60, 120)]
    texts = ["".join(rng.choice([line(rng.randrange(30)), rng.choice(shared)[rng.randrange(5):]]) for _ in range(rng.randrange(8))) for _ in range(150)]
    texts += [None, "", "x", shared[2], shared[2], "a" * 200, "ab" * 100, shared[3] + shared[3], "aaaa" * 5, line(20), texts[3], texts[3]]
    assert found(remove_repeats(documents(texts), length=length)) == brute_force(texts, length)


def test_anchors_with_many_stretches(documents, monkeypatch):
    counted, count = [], repeats._counted
    monkeypatch.setattr(repeats, "ANCHOR_STRETCHES", 5)
    monkeypatch.setattr(repeats, "_counted", lambda documents, wanted, length: counted.append(wanted) or count(documents, wanted, length))
    rng = random.Random(7)
    line = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    licence, notice = line(90), line(45)
    texts = [line(rng.randrange(40)) + rng.choice([licence, licence[rng.randrange(30):], notice, ""]) + line(rng.randrange(40)) for _ in range(120)]
    texts += [None, "", licence + licence, texts[0], texts[0], "a" * 100]
    assert found(remove_repeats(documents(texts), length=20)) == brute_force(texts, 20)
    sizes = [r["count"] for r in counted[0].selectExpr("explode(stretches.piece) AS piece").groupBy("piece").count().collect()]
    assert min(sizes) > 5 and max(sizes) > 20


def test_runs_join_up_without_python(documents, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_STRETCHES", 5)
    rng = random.Random(11)
    line = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    licence = line(60)
    runs = repeated_passages(documents([line(30) + licence + line(30) for _ in range(40)]), length=20)
    assert sorted(r.id for r in runs.collect() if any(x.start <= 30 and x.start + x.starts >= 71 for x in r.runs)) == list(range(40))
    # Python only cuts stretches from texts and compares them: starting it for every small partition takes long.
    assert runs._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2


def test_stretches_with_many_copies(documents, monkeypatch):
    monkeypatch.setattr(repeats, "EQUAL_STRETCHES", 3)
    rng = random.Random(5)
    line = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    texts = [line(50)] * 9 + [line(60)] * 2 + [line(40) for _ in range(9)]
    assert found(remove_repeats(documents(texts), length=20)) == brute_force(texts, 20)


def test_repeated_and_missing_ids(spark, documents):
    rng = random.Random(9)
    line = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = line(30)
    # Made-up rows: one id with several texts, equal rows, and no id at all.
    rows = [(1, line(80) + shared), (1, line(9)), (1, shared), (2, twice := line(70)), (2, twice), (None, line(50)), (None, line(20) + shared), (None, None), (3, line(60))]
    df = spark.createDataFrame([(i, t, "en", "made-up", place) for place, (i, t) in enumerate(rows)], documents([]).schema)
    result = {r.n_chars: (bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(df, length=20).collect()}
    assert result == brute_force([t for _, t in rows], 20)


def test_stored_documents(spark, sf001):
    df = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id")
    texts = [r.text for r in df.collect()]
    want = brute_force(texts, 400)
    assert found(remove_repeats(df.withColumnRenamed("n_chars", "n_removed"))) == want and any(x[2] for x in want.values())


def test_empty_table(documents):
    assert remove_repeats(documents([])).columns == ["doc_id", "text", "lang", "source", "n_chars", "n_bytes", "n_removed", "n_spans"]
    assert remove_repeats(documents([])).count() == 0


def test_a_copied_text_is_one_run(documents):
    rng = random.Random(3)
    line = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    copied = line(900)
    texts = [copied, copied, line(50) + copied[:300] + line(50) + copied[300:], line(90)]
    runs = {r.id: [tuple(x) for x in r.runs] for r in repeated_passages(documents(texts), length=20).collect()}
    # The third text is cut in two, and no string across the cut occurs again in it.
    assert set(runs) == {0, 1, 2} and runs[0] == runs[1] == [(0, 881)] and len(runs[2]) == 2


def test_texts_reach_python_in_small_batches(spark, documents, tmp_path):
    documents(["some words"]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.conf.unset(BATCH_SETTING)
    assert document_repeats(spark, str(tmp_path)).count() == 1
    assert spark.conf.get(BATCH_SETTING) == str(BATCH_BYTES)
