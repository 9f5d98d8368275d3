"""Counting the pieces of greedy longest-match tokenisation without building them.

The vocabulary becomes a trie. Where the text leaves it, a failure link leads to the place reached
after the longest pieces matched so far are taken off, and the link's number says how many those
are. So each character is read once, whatever the pieces' lengths. All distinct words of a slice
move through the automaton together.
"""

from __future__ import annotations

import functools
import json
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from liquida.llm.batches import slices, split_words
from liquida.llm.word_bpe import byte_letters


def read_pieces(name: str = "byte_bpe_50k.json", folder: str | None = None) -> list[bytes]:
    """The pieces of a byte-level vocabulary; those with a leading space start a word."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        spec = json.load(file)
    byte = {letter: number for number, letter in enumerate(byte_letters())}
    special = {t["content"] for t in spec["added_tokens"]}
    return sorted(bytes(byte[c] for c in piece) for piece in spec["model"]["vocab"] if piece not in special)


class LongestMatch:
    """The automaton. Every single byte counts as a piece, so no text is without a match."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {0}
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            at = 0
            for byte in piece:
                if byte not in children[at]:
                    children[at][byte] = len(children)
                    children.append({})
                at = children[at][byte]
            ends.add(at)
        link, popped = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
        link[0] = -1
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, child in children[parent].items():
                queue.append(child)
                if child in ends:
                    link[child], popped[child] = 0, 1
                    continue
                at, count = link[parent], popped[parent]
                while at >= 0 and byte not in children[at]:
                    count += popped[at]
                    at = link[at]
                link[child], popped[child] = children[at][byte], count
        self.link, self.popped = link, popped
        arcs = np.array(sorted((node * 256 + byte, child) for node, below in enumerate(children) for byte, child in below.items()), np.int64)
        self.keys, self.targets = arcs.T.copy()

    def counts(self, words: pa.Array) -> np.ndarray:
        """The number of pieces of each word, a space before it included."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        raw = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        total = np.zeros(len(words), np.int64)
        word, at, stop = np.arange(len(words)), offsets[:-1], offsets[1:]
        state = np.full(len(words), self.targets[np.searchsorted(self.keys, ord(" "))])
        while len(word):
            ended = at == stop[word]
            key = state * 256 + np.where(ended, 0, raw[np.minimum(at, len(raw) - 1)] if len(raw) else 0)
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            moves = (self.keys[place] == key) & ~ended
            # The others take their pieces off and try again from there; at the end, until none is left.
            total[word[~moves]] += self.popped[state[~moves]]
            state = np.where(moves, self.targets[place], self.link[state])
            at = at + moves
            going = ~(ended & (state <= 0))
            word, at, state = word[going], at[going], state[going]
        return total


@functools.lru_cache(maxsize=2)
def longest_match(pieces: tuple[bytes, ...]) -> LongestMatch:
    """One automaton per process and vocabulary."""
    return LongestMatch(list(pieces))


def count_tokens(documents: DataFrame, key: str = "doc_id", text: str = "text", pieces: list[bytes] | None = None) -> DataFrame:
    """``key`` and ``n_tokens`` for every row: the pieces of all words of the text, cut at white space.

    Null and blank texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(read_pieces() if pieces is None else pieces))
    key_type = documents.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = longest_match(shared.value)
        for batch in slices(batches, text):
            words = split_words(batch.column(text))
            sums = np.concatenate([[0], np.cumsum(automaton.counts(words.distinct)[words.codes])])[words.offsets]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(np.diff(sums))], [key, "n_tokens"])

    return documents.select(key, text).mapInArrow(count, f"{key} {key_type}, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token count of every document."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
