"""Ids and decoded texts against the tokenizers library."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liquida.llm.word_bpe import Lexicon, encode_documents, encoding_digests, read_tokenizer, word_bpe

# Made-up texts: odd white space, marks, special tokens in the text, capitals that change length.
TEXTS = ["The cat's whiskers aren't 123 long!!", None, "", " \t\n", "été İSTANBUL ΣΟΦΟΣ straße",
         "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "x\x1cy\x85z w v  ", "a" * 5000, "\U0001f600\U0001f600 中文 กำ",
         "don't ''s ''' they'll", "the the the the the the", "the the the the the the", "word " * 20000, "\x00 �"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.no_truncation()
    return tokenizer


def test_same_as_the_library(documents, library):
    df = documents(TEXTS)
    rows = {r.doc_id: r for r in encode_documents(df).collect()}
    digests = {r.doc_id: r for r in encoding_digests(df, lexicon_words=3).collect()}
    assert len(rows) == len(digests) == len(TEXTS)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[i].ids == ids, text
        assert rows[i].decoded == decoded
        assert digests[i][1:] == (len(ids), sha(" ".join(map(str, ids))), sha(decoded))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"], exclude_characters=" \t\n\v\f\r"), min_size=1), min_size=1, unique=True))
def test_any_word(library, words):
    ids = word_bpe(read_tokenizer()).encode(pa.array(words, pa.string()))
    found = np.split(ids.flat, np.cumsum(ids.lengths)[:-1])
    assert [x.tolist() for x in found] == [library.encode(w, add_special_tokens=False).ids for w in words]


@given(st.sets(st.text("abcé", min_size=1, max_size=6)), st.lists(st.text("abcé", max_size=7)))
def test_lexicon_finds_its_words_only(inside, asked):
    words = sorted(inside, key=str.encode)
    lexicon = Lexicon.mapped(Lexicon.build(words).to_bytes())
    asked = [*words, *asked]
    assert lexicon.places(pa.array(asked, pa.string())).tolist() == [words.index(w) if w in inside else -1 for w in asked]


def test_shared_endings_share_states():
    assert len(Lexicon.build(["tapping", "topping"]).final) - 1 == len("tapping") + 1


def test_empty_table_and_clashing_names(documents, spark):
    assert encoding_digests(documents([])).count() == 0
    df = documents(["some words"]).selectExpr("*", "1 AS ids", "'x' AS decoded", "2 AS n_tokens")
    assert encode_documents(df).columns == ["doc_id", "ids", "decoded"]
    assert encode_documents(df).count() == 1
