"""The stages one after another on stored documents."""

import pyarrow as pa

from corpus_pipeline import STAGES, repeated_passages, run
from liquida.llm.batches import BATCH_BYTES, BATCH_SETTING
from liquida.session import cut_lineage


def test_stages(spark, sf001, documents):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf001))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > counts[0] / 2
    assert docs.where("n_chars <> length(text)").count() == 0
    packed = run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_empty_and_odd_documents(spark, documents):
    for texts in ([], [None, "", "123", "some words here", "some  words here"]):
        docs = documents(texts)
        for _, stage in STAGES:
            docs = cut_lineage(stage(spark, docs, ""))
        assert docs.select("doc_id").distinct().count() == (1 if texts else 0)


def test_documents_without_labels(spark, documents):
    texts = ["some words here", "other words there", "123 !?", "", None, "\u00e9t\u00e9"]
    stage = dict(STAGES)["language_id"]
    docs = documents(texts, [None] * len(texts))
    assert sorted(r.doc_id for r in stage(spark, docs, "").collect()) == [0, 1, 5]
    # Rows of one id, and rows without an id, are judged one by one.
    for doc_id in ("7L", "CAST(NULL AS BIGINT)"):
        same = docs.selectExpr(f"{doc_id} AS doc_id", "text", "'en' AS lang", "source", "n_chars")
        assert sorted(r.text for r in stage(spark, same, "").collect()) == sorted([texts[0], texts[1], texts[5]])


def test_missing_labels_are_predicted(spark, documents):
    texts = ["the cat and the dog", "der hund und die katze", "the dog and the cat", "die katze und der hund", "123 !?"]
    docs = documents(texts, ["en", "de", None, None, None]).selectExpr("*", "'x' AS lang_pred", "1 AS score")
    rows = dict(STAGES)["language_id"](spark, docs, "").collect()
    assert {r.text: r.lang for r in rows} == dict(zip(texts[:4], ["en", "de", "en", "de"], strict=True))
    assert {(r.lang_pred, r.score) for r in rows} == {("x", 1)}


def test_repeated_rows_and_missing_ids(spark, documents):
    # Made-up texts, long enough to count as repeated passages if a copy stayed.
    text = lambda name: " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    a, b, c, d, e = map(text, ("alpha", "bravo", "carol", "delta", "echo"))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, e), (3, e), (4, d)]
    docs = spark.createDataFrame([(i, t, "en", "made-up", len(t)) for i, t in rows], documents([]).schema)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, ""))
        if name != "packing":
            kept = {r.text: r.doc_id for r in docs.collect()}
            assert set(kept) == {a, b, c, d, e}
            assert name == "language_id" or None not in kept.values()
            assert docs.count() == (10 if name == "language_id" else 5)
    assert kept[a] == 1 and kept[b] == 2 and kept[c] >= 1 << 62
    assert {r.doc_id for r in docs.collect()} == set(kept.values())


def test_texts_reach_python_in_small_batches(spark, documents):
    spark.conf.unset(BATCH_SETTING)
    repeated_passages(spark, documents([]), "")
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('a', 10000) AS text")
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) >= 30_000_000 and max(r.n for r in sizes) < 2 * BATCH_BYTES


def test_repeated_passages_of_over_fifty_words_go(spark, documents):
    # Made-up words of four letters, of which each text has its own, and two texts share 52.
    words = lambda first, n: "".join(f"{first}{chr(97 + i // 26)}{chr(97 + i % 26)}x " for i in range(n))
    shared = words("s", 52)
    docs = documents([words("a", 60) + "!" + shared + "?" + words("b", 60), words("c", 60) + "." + shared, words("d", 60)])
    kept = {r.doc_id: r.text for r in repeated_passages(spark, docs, "").collect()}
    assert kept == {0: words("a", 60) + "!?" + words("b", 60), 1: words("c", 60) + ".", 2: words("d", 60)}
