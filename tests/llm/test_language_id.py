"""Held-out accuracy, and the forward pass against a list of all segmentations."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pytest

from liquida.llm import language_id
from liquida.llm.language_id import START, PieceModel, _codes, document_languages, fit_languages, identify


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and length(text) > 20").collect()}
    rows = [r for r in document_languages(spark, sf001).collect() if r.held_out and r.doc_id in truth]
    assert len(rows) > 200 and sum(r.lang_pred == truth[r.doc_id] for r in rows) > 0.95 * len(rows)


def fitted(words, vocabulary):
    """A model of the word counts of each language."""
    model, seen = PieceModel.unfitted(sorted(words), vocabulary), sorted({w for counts in words.values() for w in counts})
    counts = np.array([[words[x].get(w, 0) for x in model.languages] for w in seen], float)
    for _ in range(4):
        model = model.fitted(model.expect(seen, counts))
    return model


def test_sums_all_segmentations():
    model = fitted({"x": {START + "abab": 3, START + "ba": 1}}, [START, START + "a", "a", "b", "ab", "ba", "bab"])
    chance = lambda piece: model.chances[model._lattice(_codes(piece, len(piece)))[0, len(piece)][0], 0]
    word, total = START + "abab", 0.0
    vocabulary = {START, START + "a", "a", "b", "ab", "ba", "bab"}
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        places = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        pieces = [word[a:b] for a, b in itertools.pairwise(places)]
        if vocabulary.issuperset(pieces):
            total += math.prod(chance(p) for p in pieces)
    assert model.score([word])[0, 0] == pytest.approx(math.log(total))


@pytest.mark.parametrize("length", [23, 24, 25, 100, 3000])
def test_long_runs_as_short_ones(length):
    vocabulary = [START, START + "a", "a", "b", "ab", "ba", "bab", "abbababba"]
    model = fitted({"x": {START + "abab": 3, START + "ba": 1}, "y": {START + "abbababbab": 2}}, vocabulary)
    word = START + "".join("ab"[i * i % 7 % 2] if i % 50 else "\u00e9" for i in range(1, length))
    pieces = {*vocabulary, "\u00e9"}
    for language in range(2):
        chance = {p: Fraction(model.chances[model._lattice(_codes(p, len(p)))[0, len(p)][0], language]) for p in pieces}
        sums = [1.0]
        logs = 0.0
        for stop in range(1, len(word) + 1):
            reached = sum(float(chance[word[start:stop]]) * sums[start - stop] for start in range(max(0, stop - 9), stop) if word[start:stop] in pieces)
            logs += math.log(reached)
            sums = [x / reached for x in [*sums, reached]][-9:]
        assert model.score(["zz", word])[1, language] == pytest.approx(logs)


def test_fit_reads_all_words(spark, documents, monkeypatch):
    monkeypatch.setattr(language_id, "FITTED_WORDS", 3)
    texts, langs = ["the cat and the dog", "der hund und die katze", "the dog"], ["en", "de", "en"]
    vocabulary = language_id.read_vocabulary()
    model = fit_languages(documents(texts, langs), vocabulary=vocabulary)
    words = {"en": {"the": 3, "cat": 1, "and": 1, "dog": 2}, "de": dict.fromkeys(texts[1].split(), 1)}
    here = fitted({x: {START + w: n for w, n in counts.items()} for x, counts in words.items()}, vocabulary)
    assert model.languages == here.languages and np.allclose(model.chances, here.chances)


def test_equal_languages(spark, documents):
    df = documents(["same words", "same words"], ["fr", "en"])
    assert {(r.lang_pred, r.score) for r in identify(df, fit_languages(df)).collect()} == {("en", 0.5)}


def test_pieces_of_any_length():
    long = START + "international"
    model = fitted({"x": {long: 5}, "y": {START + "nation": 5}}, [START, long, *"aeilnort"])
    # Seen as one piece, the word is as likely as that piece; letter by letter it would be far less so.
    assert model.score([long])[0, 0] > math.log(0.9)


def test_odd_texts(spark, documents):
    texts = ["the cat and the dog", "der hund und die katze", None, "", "123 !? \U0001f600", "the " * 50_000, "x" * 5000, "the cat and the dog"]
    df = documents(texts, ["en", "de", "en", None, "en", "en", None, "en"]).selectExpr("*", "1 AS score", "2 AS lang_pred")
    rows = {r.doc_id: r for r in identify(df, fit_languages(df)).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"] and rows[7].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[2].score == 0
    empty = documents([])
    assert identify(empty, fit_languages(empty)).count() == 0
    assert {r.lang_pred for r in identify(df, fit_languages(empty)).collect()} == {"und"}
