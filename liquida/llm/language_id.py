"""Language identification with per-language probabilities of the pieces of a fixed vocabulary.

A word may be cut into pieces in many ways. Its probability in a language is the sum over all of
them, which a forward pass over the word gives without listing them. The piece probabilities are
fitted by expectation maximisation on all words of a bounded sample of labelled documents: tasks
work out the expected counts of their words, and only their sums by piece reach the driver.

Only letters count: texts are lower-cased and cut into runs of letters, and each distinct run of a
slice is scored once for all languages.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from liquida.llm.batches import slices, split_words
from liquida.session import cut_lineage

# Labelled documents per language that a model is fitted on, about.
SAMPLE_DOCUMENTS = 2000
FITTING_ROUNDS = 4
# Distinct words that one task fits.
FITTED_WORDS = 20_000
# Bytes of text that are scored at once.
SCORED_BYTES = 4 << 20
# Characters of words of one length that are worked on at once.
HELD_CHARACTERS = 1 << 15
# The sums over a word are scaled after so many characters, so that they stay within a double's range.
SCALED_CHARACTERS = 24
# Probability of a letter that the vocabulary lacks, and of a piece never seen in a language.
RARE = 1e-7
UNDETERMINED = "und"
START = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[str]:
    """Pieces made of letters, lower-cased; a leading mark starts a word."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = {model.id_to_piece(i).lower() for i in range(model.vocab_size())}
    return sorted(p for p in pieces if p.removeprefix(START).isalpha() or p == START)


def letter_runs(texts: pa.Array) -> pa.Array:
    """The texts as lower-case runs of letters, each with the mark of a word's start, between spaces."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    return pc.replace_substring_regex(letters, r"(\pL+)", START + r"\1")


def _hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of each row of character codes."""
    value = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        value = _longer(value, column)
    return value


def _longer(value: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The hashes of rows that have one more character."""
    value = (value + column.astype(np.uint64) + np.uint64(1)) * BASE
    return value ^ (value >> np.uint64(29))


@dataclass
class PieceModel:
    """Languages and, for each piece in the order of its hash, its probability in every language; the longest piece's length."""

    languages: list[str]
    hashes: np.ndarray
    chances: np.ndarray
    longest: int

    @classmethod
    def unfitted(cls, languages: list[str], vocabulary: list[str]) -> PieceModel:
        """All pieces equally likely in every language."""
        by_length: dict[int, list[str]] = {}
        for piece in vocabulary:
            by_length.setdefault(len(piece), []).append(piece)
        hashes = np.unique(np.concatenate([_hashes(_codes("".join(p), n)) for n, p in by_length.items()]))
        chances = np.full((len(hashes) + 1, len(languages)), 1 / len(hashes))
        chances[-1] = RARE
        return cls(languages, hashes, chances, max(by_length))

    def fitted(self, expected: np.ndarray) -> PieceModel:
        """The model under which pieces are as frequent as ``expected``."""
        expected = np.append(expected[:-1], np.zeros((1, len(self.languages))), axis=0)
        return replace(self, chances=np.maximum(expected / np.maximum(expected.sum(axis=0), 1), RARE))

    def _lattice(self, codes: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """The piece between each two places of the words; single characters always count as one."""
        found = {}
        columns = np.ascontiguousarray(codes.T)
        value = np.zeros(columns.shape, np.uint64)
        for width in range(1, min(self.longest, len(columns)) + 1):
            value = _longer(value[:len(columns) - width + 1], columns[width - 1:])
            at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            there = self.hashes[at] == value
            piece = np.where(there, at, len(self.hashes) if width == 1 else -1).astype(np.int32)
            for start in np.flatnonzero(there.any(axis=1) | (width == 1)).tolist():
                found[start, start + width] = piece[start]
        return found

    def _sums(self, lattice: dict, total: np.ndarray, ends: bool = False) -> np.ndarray:
        """By place: the summed probability of all ways to reach it from the start, or from it to the end.

        ``total`` holds what is known before, and is filled."""
        for (start, stop), piece in sorted(lattice.items(), reverse=ends):
            there = np.flatnonzero(piece >= 0)
            before, after = (stop, start) if ends else (start, stop)
            total[after, there] += self.chances[piece[there]] * total[before, there]
        return total

    def expect(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times in each language.

        Words of more than ``SCALED_CHARACTERS`` count as several, each with its share of the characters."""
        parts = [[w[i:i + SCALED_CHARACTERS] for i in range(0, len(w), SCALED_CHARACTERS)] for w in words]
        counts = np.repeat(counts, [len(p) for p in parts], axis=0)
        expected = np.zeros_like(self.chances)
        for rows, codes in _grouped([p for word in parts for p in word]):
            lattice = self._lattice(codes)
            before, after = np.zeros((2, codes.shape[1] + 1, len(codes), len(self.languages)))
            before[0], after[-1] = 1, 1
            self._sums(lattice, before)
            weight = counts[rows] / self._sums(lattice, after, ends=True)[0]
            for (start, stop), piece in lattice.items():
                there = piece >= 0
                np.add.at(expected, piece[there], (before[start] * self.chances[piece] * after[stop] * weight)[there])
        return expected

    def score(self, words: list[str]) -> np.ndarray:
        """Each word's log-probability in every language, whatever its length."""
        out = np.zeros((len(words), len(self.languages)))
        for rows, codes in _grouped(words):
            # The sums at the places that pieces from here on can start at; they go on from part to part.
            known = np.ones((1, len(codes), len(self.languages)))
            for first in range(0, codes.shape[1], SCALED_CHARACTERS):
                part = codes[:, first:first + SCALED_CHARACTERS + self.longest]
                total = np.zeros((part.shape[1] + 1, len(codes), len(self.languages)))
                total[:len(known)] = known
                begun = {at: piece for at, piece in self._lattice(part).items() if at[0] < SCALED_CHARACTERS}
                known = self._sums(begun, total)[min(SCALED_CHARACTERS, codes.shape[1] - first):]
                most = known.max(axis=0)
                known = known / most
                out[rows] += np.log(most)
            out[rows] += np.log(known[0])
        return out


def _codes(text: str, width: int) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, width)


def _grouped(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and character codes of words of one length at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        most = max(1, HELD_CHARACTERS // int(length))
        for start in range(0, len(places), most):
            rows = places[start:start + most]
            yield rows, _codes("".join([words[i] for i in rows]), int(length))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  vocabulary: list[str] | None = None, sample: int = SAMPLE_DOCUMENTS) -> PieceModel:
    """Fit on at most ``sample`` documents of each language, those whose ids hash lowest."""
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("order"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    # Hashes are even, so a language's share of them is about its share of documents.
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(min(1.0, sample / n))) for x, n in sizes.items()], F.lit(0.0))
    chosen = known.where(F.col("order") / 2.0 ** 64 + 0.5 <= share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(letter_runs(batch.column("text")))
            languages = batch.column("lang").dictionary_encode()
            of = np.repeat(languages.indices.to_numpy(), np.diff(words.offsets)).astype(np.int64)
            pairs, n = np.unique(of * max(1, len(words.distinct)) + words.codes, return_counts=True)
            of, word = np.divmod(pairs, max(1, len(words.distinct)))
            yield pa.RecordBatch.from_arrays([languages.dictionary.take(pa.array(of)), words.distinct.take(pa.array(word)), pa.array(n)], ["lang", "word", "n"])

    model = PieceModel.unfitted(sorted(sizes), vocabulary or read_vocabulary())
    if not sizes:
        return model
    in_each = F.array(*[F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)) for x in model.languages])
    words = cut_lineage(chosen.mapInArrow(count, "lang string, word string, n long").groupBy("word").agg(in_each.alias("counts")))
    words = cut_lineage(words.repartition(words.count() // FITTED_WORDS + 1))
    for _ in range(FITTING_ROUNDS):
        model = model.fitted(_expected(words, model))
    return model


def _expected(words: DataFrame, model: PieceModel) -> np.ndarray:
    """How often each piece of the model is expected in all ``words``, by language."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(shared.value.chances)
        for batch in batches:
            counts = batch.column("counts").flatten().to_numpy().reshape(batch.num_rows, -1)
            total += shared.value.expect(batch.column("word").to_pylist(), counts)
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])], ["piece", "language", "n"])

    # At most one row for each piece and language, as the model itself has.
    sums = words.mapInArrow(expect, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros_like(model.chances)
    total[sums["piece"].to_numpy(), sums["language"].to_numpy()] = sums["n"].to_numpy()
    shared.unpersist()
    return total


def identify(documents: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",), text: str = "text",
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``keep`` of every row, with the likeliest language of the whole text and its share of the
    probability of all, under ``names``. Null texts and those without a letter give ``und`` and 0; of equally
    likely languages the first by name counts."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*[documents.schema[c] for c in keep], T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNDETERMINED], object)
        for batch in slices(batches, text, SCORED_BYTES):
            words = split_words(letter_runs(batch.column(text)))
            scores = model.score(words.distinct.to_pylist())
            total = np.zeros((batch.num_rows, len(model.languages)))
            for i in range(len(model.languages)):
                sums = np.concatenate([[0], np.cumsum(scores[:, i][words.codes])])[words.offsets]
                total[:, i] = np.diff(sums)
            none = (np.diff(words.offsets) == 0) | (not model.languages)
            best = np.full(len(total), len(model.languages))
            share = np.zeros(len(total))
            if model.languages:
                best = np.where(none, len(model.languages), total.argmax(axis=1))
                share = np.where(none, 0, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(languages[best], pa.string()), pa.array(share)], schema.fieldNames())

    return documents.select(*dict.fromkeys([*keep, text])).mapInArrow(predict, schema)


def held_out(key: str = "doc_id"):
    """The third of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on those not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    predicted = identify(documents, fit_languages(documents.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
