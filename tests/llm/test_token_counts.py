"""Piece counts against taking the longest piece again and again."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from liquida.llm.token_counts import LongestMatch, count_tokens, read_pieces


def greedy(word: str, pieces: set[bytes]) -> int:
    rest, count = b" " + word.encode(), 0
    while rest:
        size = next(n for n in range(min(len(rest), 128), 0, -1) if n == 1 or rest[:n] in pieces)
        rest, count = rest[size:], count + 1
    return count


@given(st.sets(st.text(" abcé", min_size=1, max_size=7)), st.lists(st.text("abcé", min_size=1, max_size=12), unique=True))
def test_same_as_greedy(pieces, words):
    pieces = {p.encode() for p in pieces}
    assert LongestMatch([*pieces]).counts(pa.array(words, pa.string())).tolist() == [greedy(w, pieces) for w in words]


def test_documents(documents):
    texts = ["The unbelievable cat's antidisestablishmentarianism", None, "", " \n", "éèß 中文 \U0001f600", "a" * 20_000, "the the", "the the"]
    pieces = {*read_pieces()}
    want = {i: sum(greedy(w, pieces) for w in (t or "").split()) for i, t in enumerate(texts)}
    df = documents(texts).selectExpr("*", "'x' AS n_tokens")
    assert {r.doc_id: r.n_tokens for r in count_tokens(df).collect()} == want
    assert count_tokens(documents([])).count() == 0
