"""Language identification with unigrams whose segmentation is summed out.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, found by a forward pass over its bytes; a text's is the product over
its words. The piece probabilities come from labelled texts by expectation
maximization: each piece counts as often as the cuts with it weigh in the
probability of the words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import id_and_text, join_checked, materialize, sample_ids
from tradesentry.llm.words import Texts, WordHasher, texts

#: Labelled documents of each language that the probabilities are fitted to, and rounds of fitting.
PER_LANGUAGE = 400
ROUNDS = 3
#: Bytes of a word that are cut into pieces together; the probability of a much longer
#: string would be too small for a number. All pieces that fit in are used.
STRETCH = 48
#: What is returned for texts without letters.
UNKNOWN = "und"


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with a base64 piece and its rank per line, without leading spaces."""
    with open(path, "rb") as file:
        found = (base64.b64decode(line.split()[0]).lstrip(b" ") for line in file if line.strip())
        return [p for p in found if 0 < len(p) <= STRETCH]


@dataclass
class Model:
    """Piece hashes in order, and each piece's probability by language; the last row, all zero, is no piece."""

    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray

    @classmethod
    def start(cls, languages: list[str], pieces: list[bytes]) -> Model:
        """All pieces equally likely. Single bytes are always pieces; case makes no difference."""
        spans = [*pieces, *(bytes([b]) for b in range(256))]
        ends = np.cumsum([len(p) for p in spans])
        begins = np.concatenate(([0], ends[:-1]))
        hashes = np.unique(WordHasher(lower=True).reader(np.frombuffer(b"".join(spans), np.uint8))(begins, ends))
        chances = np.full((len(hashes) + 1, len(languages)), 1 / len(hashes))
        chances[-1] = 0
        return cls(languages, hashes, chances)


class Finder:
    """Looks spans up among the pieces: by the first bits of their hash, then by all of it."""

    def __init__(self, pieces: np.ndarray):
        self.pieces = pieces
        self.first = np.full(1 << 20, -1, np.int32)
        self.first[(pieces >> np.uint64(44)).astype(np.int64)] = np.arange(len(pieces))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = self.first[(hashes >> np.uint64(44)).astype(np.int64)]
        unsure = np.flatnonzero((found >= 0) & (self.pieces[found] != hashes))
        at = np.minimum(np.searchsorted(self.pieces, hashes[unsure]), len(self.pieces) - 1)
        found[unsure] = np.where(self.pieces[at] == hashes[unsure], at, -1)
        return found


class Lattice:
    """All ways to cut some words into pieces.

    Words are ordered by falling length, so those that reach a place come
    first. ``ending[i][n]`` has, for each word with more than ``i`` bytes, the
    piece of ``n + 1`` bytes that ends with byte ``i``, or -1.
    """

    def __init__(self, find: Finder, read, begins: np.ndarray, ends: np.ndarray):
        self.order = np.argsort(begins - ends, kind="stable")
        begins, lengths = begins[self.order], (ends - begins)[self.order]
        self.ending: list[list[np.ndarray]] = []
        for i in range(int(lengths[0]) if len(lengths) else 0):
            end = begins[: np.searchsorted(-lengths, -i, "left")] + i + 1
            self.ending.append([find(read(end - n - 1, end)) for n in range(min(i + 1, STRETCH))])

    def forward(self, chances: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Probability of what is before each place, and of whole words."""
        reached = [np.ones((len(self.order), chances.shape[1]))]
        whole = reached[0].copy()
        for i, pieces in enumerate(self.ending):
            here = sum(reached[i - n][: len(piece)] * chances[piece] for n, piece in enumerate(pieces))
            reached.append(here)
            whole[: len(here)] = here
        return reached, whole

    def logs(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each word by language, in the order the words were given."""
        found = np.empty((len(self.order), chances.shape[1]))
        found[self.order] = np.log(self.forward(chances)[1])
        return found

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language, if words occur ``times`` (word by language)."""
        reached, whole = self.forward(chances)
        weight = times[self.order] / whole
        after = [np.zeros_like(r) for r in reached]
        for place in range(1, len(after)):
            going_on = len(after[place + 1]) if place + 1 < len(after) else 0
            after[place][going_on:] = 1
        uses = np.zeros_like(chances)
        for i in range(len(self.ending) - 1, -1, -1):
            for n, piece in enumerate(self.ending[i]):
                if piece.max(initial=-1) < 0:
                    continue
                used = chances[piece] * after[i + 1]
                after[i - n][: len(piece)] += used
                used = used * reached[i - n][: len(piece)] * weight[: len(piece)]
                for language in range(chances.shape[1]):
                    uses[:, language] += np.bincount(piece + 1, used[:, language], len(chances) + 1)[1:]
        uses[-1] = 0
        return uses


def _stretches(some: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each stretch of the words, and the text it is in."""
    parts = -(-(some.ends - some.starts) // STRETCH)
    word = np.repeat(np.arange(len(parts)), parts)
    begins = some.starts[word] + (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
    text = np.repeat(np.arange(len(some.n_words)), some.n_words)[word]
    return begins, np.minimum(begins + STRETCH, some.ends[word]), text


def _distinct(hasher: WordHasher, find: Finder, some: Texts) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """The lattice of the distinct words of some texts; for each word there its number and its text."""
    begins, ends, text = _stretches(some)
    read = hasher.reader(some.data)
    _, first, number = np.unique(read(begins, ends), return_index=True, return_inverse=True)
    return Lattice(find, read, begins[first], ends[first]), number, text


def fit(docs: DataFrame, pieces: list[bytes]) -> Model:
    """Fit the piece probabilities to documents ``(doc_id, text, lang)``.

    At most ``PER_LANGUAGE`` documents of each language are used, whole. The
    tasks count the expected uses, so what comes back is bounded by the
    vocabulary. Rows without a language are left out.
    """
    labelled = docs.filter("lang is not null and text is not null")
    drawn = materialize(sample_ids(labelled.select("doc_id", "lang"), "lang", PER_LANGUAGE).select("doc_id"))
    drawn = materialize(join_checked(labelled.select("doc_id", "text", "lang"), drawn, "doc_id", "left_semi"))
    languages = sorted(r[0] for r in drawn.select("lang").distinct().collect())
    model = Model.start(languages, pieces)
    for _ in range(ROUNDS if languages else 0):
        shipped = docs.sparkSession.sparkContext.broadcast(vars(model))

        def count(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            model = Model(**shipped.value)
            hasher, find, uses = WordHasher(lower=True), Finder(model.pieces), np.zeros_like(model.chances)
            for batch in batches:
                language = np.searchsorted(model.languages, batch.column(1).to_pylist())
                for some in texts(batch.column(0)):
                    lattice, number, text = _distinct(hasher, find, some)
                    times = np.zeros((len(lattice.order), len(model.languages)))
                    np.add.at(times, (number, language[some.rows][text]), 1)
                    uses += lattice.expected(model.chances, times)
            piece, spoken = np.nonzero(uses)
            columns = [pa.array(piece, pa.int64()), pa.array(spoken, pa.int64()), pa.array(uses[piece, spoken])]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "language", "uses"])

        counted = drawn.select("text", "lang").mapInArrow(count, "piece bigint, language bigint, uses double")
        counted = counted.groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full_like(model.chances, 0.05)
        uses[counted["piece"], counted["language"]] += counted["uses"]
        uses[-1] = 0
        model.chances = uses / uses.sum(0)
        shipped.unpersist()
    return model


def _has_letter(some: Texts) -> np.ndarray:
    """Which texts have a letter of any script."""
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123)]] = True
    found = np.diff(np.concatenate(([0], np.cumsum(letter[some.data])))[some.bounds]) > 0
    for i in np.flatnonzero(~found):
        text = some.data[some.bounds[i] : some.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def predict(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of each document: ``(doc_id, lang_pred, score)``.

    ``score`` is the language's share in the probability of the text. A text
    without a letter, or null, is ``und`` with score 0, as are all texts if
    the model knows no language. Every row gives one row.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(**shipped.value)
        names = np.array([*model.languages, UNKNOWN], object)
        hasher, find = WordHasher(lower=True), Finder(model.pieces)
        for batch in batches:
            for some in texts(batch.column(1), 2_000_000):
                sums = np.zeros((len(some.n_words), len(names) - 1))
                if sums.size and len(some.starts):
                    lattice, number, text = _distinct(hasher, find, some)
                    logs = lattice.logs(model.chances)
                    for language in range(len(model.languages)):
                        sums[:, language] = np.bincount(text, logs[number, language], len(sums))
                known = _has_letter(some) if sums.size else np.zeros(len(sums), bool)
                best = np.where(known, sums.argmax(1) if sums.size else 0, len(names) - 1)
                share = 1 / np.exp(sums - sums.max(1, initial=-np.inf, keepdims=True)).sum(1) if sums.size else 0
                columns = [
                    batch.column(0).slice(some.rows.start, len(sums)),
                    pa.array(names[best], pa.string()),
                    pa.array(np.where(known, share, 0.0), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = id_and_text(docs, doc_id, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
