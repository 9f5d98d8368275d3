"""Encoding and decoding with a word-end byte-pair vocabulary, much faster than text by text.

Frequent words are compiled with their ids into a minimal acyclic transducer: states that accept
the same endings are shared, and the numbers on a word's path add up to its place in the table of
ids. Tasks memory-map that lexicon and look up all distinct words of a slice together. Words it
lacks are merged exactly, many at a time, by the rules of the tokenizer file.

White space always separates tokens in these vocabularies, so a text's ids are those of its words.
"""

from __future__ import annotations

import functools
import hashlib
import json
import mmap
import os
import re
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liquida.llm.batches import slices, split_words

# Words in the compiled lexicon at most, and the times a word must occur in a slice to be counted.
LEXICON_WORDS = 50_000
FREQUENT = 4
# Words remembered by a worker process at most.
REMEMBERED = 200_000
# Longer words are left to the tokenizers library, whose merging is linear in their length.
LONG_WORD = 64
# Words with later characters are left to it too, as their classes and composition depend on the
# version of Unicode.
OTHER_SCRIPT = re.compile("[^\0-\u00ff]")
NO_PAIR = np.iinfo(np.int32).max
SEPARATOR = -1


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The tokenizer file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def word_bpe(content: str) -> WordBpe:
    """One encoder per process and tokenizer file."""
    return WordBpe(content)


class WordBpe:
    """Ids of single words, exactly as the tokenizers library gives them."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)
        self.tokens = [""] * self.size
        for token, number in [*vocab.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
            self.tokens[number] = token
        # Words hold no white space, so white space can stand for word breaks and special tokens.
        self.last[ord("\n")] = SEPARATOR
        self.special = dict(zip((t["content"] for t in spec["added_tokens"]), "\t\v\f\r", strict=False))
        for token, mark in self.special.items():
            self.last[ord(mark)] = next(t["id"] for t in spec["added_tokens"] if t["content"] == token)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find = regex.compile(r"[\n\t\v\f\r]|" + split["pattern"]["Regex"]).findall
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        # Ranks of the merges of two bytes, the second inside a word or at its end.
        inner, last = np.meshgrid(self.inner, self.inner), np.meshgrid(self.last, self.inner)
        self.first = np.stack([self._pairs(x[1].ravel(), x[0].ravel()).reshape(256, 256) for x in (inner, last)])
        self.seen = Ids.none()
        self.seen_words = pa.array([], pa.string())

    def encode(self, words: pa.Array) -> Ids:
        """The ids of each of the distinct ``words``; recent words are remembered."""
        if len(self.seen_words) > REMEMBERED:
            self.seen, self.seen_words = Ids.none(), self.seen_words.slice(0, 0)
        new = words.filter(pc.invert(pc.is_in(words, self.seen_words)))
        if len(new):
            self.seen = self.seen.and_also(self._encode_new(new))
            self.seen_words = pa.concat_arrays([self.seen_words, new])
        return self.seen.take(pc.index_in(words, self.seen_words).to_numpy(zero_copy_only=False))

    def _encode_new(self, words: pa.Array) -> Ids:
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py() + "\n"
        rare = {}
        if not text.isascii() and OTHER_SCRIPT.search(text):
            each = words.to_pylist()
            rare = {i: self.library.encode(w, add_special_tokens=False).ids for i, w in enumerate(each) if OTHER_SCRIPT.search(w)}
            text = "".join(("" if i in rare else w) + "\n" for i, w in enumerate(each))
        for token, mark in self.special.items():
            text = text.replace(token, mark)
        ids = self._merge(self.find(text.lower()))
        ends = np.flatnonzero(ids == SEPARATOR)
        found = Ids(np.diff(ends, prepend=-1) - 1, ids[ids != SEPARATOR])
        return found.replaced(rare) if rare else found

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, or NO_PAIR."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0), self.ranks[at], NO_PAIR)

    def _merge(self, parts: list[str]) -> np.ndarray:
        """All parts' ids one after another; in each turn every part takes its best merge."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        done = []
        if sizes.max(initial=0) > LONG_WORD:
            for i in np.flatnonzero(sizes > LONG_WORD).tolist():
                ids = self.library.encode(parts[i], add_special_tokens=False).ids
                done.append((np.full(len(ids), i, np.int32), np.array(ids, np.int32)))
                parts[i], sizes[i] = "", 0
        text = "".join(parts)
        raw = np.frombuffer(text.encode(), np.uint8)
        part = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
        if len(raw) > len(part):  # one row per byte, not per character
            part = np.repeat(part, 1 + (np.frombuffer(text.encode("utf-32-le"), "<u4") >= 0x80))
        ends = np.append(part[1:] != part[:-1], True)
        ids = np.where(ends, self.last[raw], self.inner[raw])
        pair = np.full(len(ids), NO_PAIR, np.int32)
        inside = np.flatnonzero(~ends)
        pair[inside] = self.first[ends[inside + 1].astype(np.int8), raw[inside], raw[inside + 1]]
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            best = np.repeat(np.minimum.reduceat(pair, starts), np.diff(starts, append=len(ids)))
            going = best != NO_PAIR
            done.append((part[~going], ids[~going]))
            part, ids, pair, best = part[going], ids[going], pair[going], best[going]
            if not len(ids):
                break
            at = np.flatnonzero(pair == best)
            at = at[np.concatenate([[True], part[at[1:]] != part[at[:-1]]])]
            ids[at] = self.merged[pair[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            part, ids, pair = part[kept], ids[kept], pair[kept]
            pair[at] = NO_PAIR
            for i in (at[at > 0] - 1, at[at < len(ids) - 1]):
                i = i[part[i] == part[i + 1]]
                pair[i] = self._pairs(ids[i], ids[i + 1])
        part, ids = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int32),) * 2
        return ids[np.argsort(part, kind="stable")]


@dataclass
class Ids:
    """Lists of ids of any ``lengths``, one after another in ``flat``."""

    lengths: np.ndarray
    flat: np.ndarray

    @classmethod
    def none(cls) -> Ids:
        return cls(np.zeros(0, np.int64), np.zeros(0, np.int32))

    def and_also(self, more: Ids) -> Ids:
        return Ids(np.append(self.lengths, more.lengths), np.append(self.flat, more.flat))

    def take(self, places: np.ndarray) -> Ids:
        """The lists at ``places``, in that order and as often."""
        starts = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[places]
        shift = np.repeat(starts[places] - np.cumsum(lengths) + lengths, lengths)
        return Ids(lengths, self.flat[shift + np.arange(len(shift))])

    def replaced(self, lists: dict[int, list[int]]) -> Ids:
        """The same lists but for those at the places that ``lists`` names."""
        places = np.arange(len(self.lengths))
        places[list(lists)] = len(places) + np.arange(len(lists))
        new = Ids(np.array([*map(len, lists.values())], np.int64), np.array([*chain(*lists.values())], np.int32))
        return self.and_also(new).take(places)


class Lexicon:
    """A minimal acyclic transducer from words to places in a table, in flat arrays.

    A transition is found by its state and byte. Its number counts the words that come before
    those behind it, so the numbers on a word's path add up to the word's place in sorted order."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, numbers: np.ndarray, final: np.ndarray):
        self.keys, self.targets, self.numbers, self.final = keys, targets, numbers, final

    @classmethod
    def build(cls, words: list[str]) -> Lexicon:
        """``words`` sorted by their UTF-8 bytes, without repeats."""
        register: dict[tuple, int] = {}
        counts: list[int] = []

        def settle(node: list) -> int:
            """The number of the state equal to ``node``, whose targets are settled."""
            key = (node[0], tuple(node[1]))
            if key not in register:
                register[key] = len(register)
                counts.append(node[0] + sum(counts[t] for _, t in node[1]))
            return register[key]

        path: list[list] = [[0, []]]  # accepting?, transitions
        last = b""
        for word in [*map(str.encode, words), b""]:
            common = len(os.path.commonprefix([word, last]))
            for depth in range(len(last), common, -1):
                path[depth - 1][1].append((last[depth - 1], settle(path.pop())))
            path += [[0, []] for _ in word[common:]]
            if word:
                path[-1][0] = 1
            last = word
        root = settle(path[0])
        rows = []
        for (accepting, arcs), state in register.items():
            number = accepting
            for byte, target in arcs:
                rows.append((state * 256 + byte, target, number))
                number += counts[target]
        rows.append((len(register) * 256, root, 0))  # the last row names the first state
        keys, targets, numbers = np.array(sorted(rows), np.int64).T
        return cls(keys, targets, numbers, np.array([k[0] for k in register] + [0], np.int64))

    def to_bytes(self) -> bytes:
        head = np.array([len(self.keys), len(self.final)], np.int64)
        return b"".join(x.astype(np.int64).tobytes() for x in (head, self.keys, self.targets, self.numbers, self.final))

    @classmethod
    def mapped(cls, content: bytes) -> Lexicon:
        """The lexicon memory-mapped from a file of the worker's own, gone when it is let go."""
        with tempfile.TemporaryFile() as file:
            file.write(content)
            file.flush()
            flat = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int64)
        n, states = flat[:2]
        return cls(*np.split(flat[2:], [n, 2 * n, 3 * n]))

    def places(self, words: pa.Array) -> np.ndarray:
        """Each word's place in the lexicon's sorted order, or -1."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        raw = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        found = np.full(len(words), -1, np.int64)
        word = np.arange(len(words))
        at, stop = offsets[:-1].astype(np.int64), offsets[1:]
        state, number = np.full(len(words), self.targets[-1]), np.zeros(len(words), np.int64)
        while len(word):
            over = at == stop[word]
            ended = over & (self.final[state] == 1)
            found[word[ended]] = number[ended]
            word, at, state, number = (x[~over] for x in (word, at, state, number))
            key = state * 256 + raw[at]
            i = np.searchsorted(self.keys[:-1], key)
            i[i == len(self.keys) - 1] = 0
            there = self.keys[i] == key
            i = i[there]
            word, at, state, number = word[there], at[there] + 1, self.targets[i], number[there] + self.numbers[i]
        return found


def frequent_words(documents: DataFrame, text: str, most: int = LEXICON_WORDS) -> list[str]:
    """The ``most`` most frequent words of all documents (ties in code-point order), sorted by their bytes.

    A word counts in each slice of documents where it occurs at least ``FREQUENT`` times. The
    list only decides which words are looked up rather than merged, never their ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(text))
            n = np.bincount(words.codes, minlength=len(words.distinct))
            often = np.flatnonzero(n >= FREQUENT)
            yield pa.RecordBatch.from_arrays([words.distinct.take(pa.array(often)), pa.array(n[often])], ["word", "n"])

    rows = (documents.select(text).mapInArrow(count, "word string, n long")
            .where(F.octet_length("word") <= LONG_WORD)
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect())
    return sorted((r.word for r in rows), key=str.encode)


def encode_documents(documents: DataFrame, key: str = "doc_id", text: str = "text",
                     tokenizer: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text, then decode its ids: ``key``, ``ids`` (array of int), ``decoded``.

    ``tokenizer`` is the content of a tokenizer file. Null and blank texts have no ids and decode
    to the empty string. Other columns are ignored, and repeated rows give repeated results."""
    return _encoded(documents, key, text, tokenizer, lexicon_words, digests=False)


def encoding_digests(documents: DataFrame, key: str = "doc_id", text: str = "text",
                     tokenizer: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """As ``encode_documents``, with digests in place of the ids and the decoded text, which then
    never leave the task: ``key``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    return _encoded(documents, key, text, tokenizer, lexicon_words, digests=True)


def _encoded(documents: DataFrame, key: str, text: str, tokenizer: str | None, lexicon_words: int, digests: bool) -> DataFrame:
    content = tokenizer or read_tokenizer()
    frequent = frequent_words(documents, text, lexicon_words)
    known = word_bpe(content).encode(pa.array(frequent, pa.string()))
    shared = documents.sparkSession.sparkContext.broadcast((content, known, Lexicon.build(frequent).to_bytes()))
    key_type = documents.schema[key].dataType.simpleString()
    results = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, known, packed = shared.value
        bpe, lexicon = word_bpe(content), Lexicon.mapped(packed)
        numbers = np.array([b"%d" % i for i in range(bpe.size)], object)
        tokens = np.array([t.encode() for t in bpe.tokens], object)
        spaced = lambda table, ids: b" ".join(table[ids].tolist())
        sha = lambda content: hashlib.sha256(content).hexdigest()
        for batch in slices(batches, text):
            words = split_words(batch.column(text))
            place = lexicon.places(words.distinct)
            unseen = np.flatnonzero(place < 0)
            merged = bpe.encode(words.distinct.take(pa.array(unseen)))
            place[unseen] = len(known.lengths) + np.arange(len(unseen))
            ids = known.and_also(merged).take(place[words.codes])
            ends = np.append(0, np.cumsum(ids.lengths))[words.offsets]
            each = [ids.flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            if digests:
                made = [pa.array(np.diff(ends)), pa.array([sha(spaced(numbers, x)) for x in each]), pa.array([sha(spaced(tokens, x)) for x in each])]
            else:
                made = [pa.array(each, pa.list_(pa.int32())), pa.array([spaced(tokens, x).decode() for x in each])]
            yield pa.RecordBatch.from_arrays([batch.column(key), *made], [key, *(c.split()[0] for c in results.split(", "))])

    return documents.select(key, text).mapInArrow(encode, f"{key} {key_type}, {results}")


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
