"""Pieces against a document-by-document computation; sequences against the rules of packing."""

import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liquida.llm.packing import best_fit, cut_texts, pack, token_pieces
from liquida.llm.word_bpe import WordBpe, read_tokenizer


def test_pieces(documents):
    texts = ["the cat", None, "", "a " * 7, "a " * 8, "a " * 15, "a " * 16, "a " * 17, "the cat", "x" * 300]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    want = []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 8)):
            part = ids[start:start + 8]
            want.append((i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(map(tuple, token_pieces(documents(texts), capacity=8).collect())) == want


def test_memory_does_not_grow_with_the_batch():
    texts = [" ".join(f"w{(row * 300 + i) % 5000:x}" for i in range(1000)) for row in range(1000)]  # made-up words
    bpe = WordBpe(read_tokenizer())

    def peak(count):
        batch = pa.RecordBatch.from_arrays([pa.array(range(count)), pa.array(texts[:count])], ["doc_id", "text"])
        bpe.seen, bpe.seen_words = bpe.seen.none(), bpe.seen_words.slice(0, 0)
        tracemalloc.start()
        try:
            assert sum(b.num_rows for b in cut_texts(iter([batch]), bpe, "doc_id", "text", 1 << 20, 1)) == count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(1000) < 1.5 * peak(200)


def sequences(rows, capacity):
    """The lengths in each sequence, after checking that its pieces leave no gap and fit."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    return held


def test_sequences_in_several_rounds(spark):
    pieces = spark.range(3000).selectExpr("id AS doc_id", "1 + pmod(hash(id), 60) AS length", "'kept' AS extra")
    rows = pack(pieces, capacity=100, nearly_full=2, task_items=400).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000)) and {r.extra for r in rows} == {"kept"}
    assert len(sequences(rows, 100)) <= 1.02 * sum(r.length for r in rows) / 100 + 1


def test_full_pieces_repeated_rows_and_empty_table(spark):
    pieces = spark.createDataFrame([(1, 10), (1, 10), (2, 6), (3, 6), (4, 4)], "doc_id long, length long")
    assert len(sequences(pack(pieces, capacity=10).collect(), 10)) == 4
    assert pack(pieces.limit(0)).count() == 0


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit(sizes):
    bins = best_fit(sizes, 20)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    loads = [sum(sizes[i] for i in b) for b in bins]
    assert max(loads, default=0) <= 20 and sum(x <= 10 for x in loads) <= 1
