"""Toxicity scores from a small recurrent network.

A word enters the network as itself, if it is in the vocabulary, and as the
characters it begins and ends with, so that new forms of known stems count
too. A gated recurrent unit reads a window of words forwards, another
backwards; attention weighs the words; a logistic unit gives the score. A
document's score is that of its worst window, over overlapping windows that
cover all of it. The network is trained here, in numpy, on whole documents
of which only the worst window learns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import id_and_text, join_checked, materialize, sample_ids
from tradesentry.llm.words import Texts, WordHasher, texts

#: Labelled documents of each class used for training, and the most words such a document has.
PER_CLASS = 1500
TRAINING_WORDS = 600
#: Words of a window, and from one window's begin to the next.
WINDOW = 32
STRIDE = 24
#: Units in each direction, entries for words and for characters, and the documents a word must be in.
UNITS = 8
WORD_ENTRIES = 4096
CHAR_ENTRIES = 1 << 14
IN_DOCUMENTS = 8
#: Characters taken from a word's begin and end.
EDGE = 4
#: Passes over the training documents, documents in a step, and step size.
PASSES = 6
STEP_DOCUMENTS = 64
RATE = 0.02


def bare(some: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each word without the punctuation around it; a word of punctuation stays whole."""
    letter = np.ones(256, bool)
    letter[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = False
    kept, places = letter[some.data], np.arange(len(some.data))
    following = np.minimum.accumulate(np.where(kept, places, len(places))[::-1])[::-1]
    previous = np.maximum.accumulate(np.where(kept, places, -1))
    begins, ends = following[some.starts], previous[some.ends - 1] + 1
    empty = begins >= ends
    return np.where(empty, some.starts, begins), np.where(empty, some.ends, ends)


def inputs(some: Texts, hasher: WordHasher, vocabulary: np.ndarray) -> np.ndarray:
    """Three entries for each word: the word (0 if unknown), its first and its last characters."""
    begins, ends = bare(some)
    read = hasher.reader(some.data)
    words, known = read(begins, ends), np.zeros(len(begins), np.int64)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = np.where(vocabulary[at] == words, at + 1, 0)
    chars = np.uint64(CHAR_ENTRIES - 1)
    first = read(begins, np.minimum(begins + EDGE, ends)) & chars
    last = read(np.maximum(ends - EDGE, begins), ends) & chars
    return np.stack([known, first.astype(np.int64), last.astype(np.int64)], 1)


def windows(first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, length and text of overlapping windows that cover all words of each text."""
    counts = np.diff(first_word)
    per_text = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STRIDE), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begins = first_word[:-1][text] + number * STRIDE
    return begins, np.minimum(WINDOW, first_word[1:][text] - begins), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent units, attention and a logistic unit, with their gradients."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return draw.normal(0, 0.2, shape).astype(np.float32)

        self.p = {"word": small(WORD_ENTRIES + 1, 6 * UNITS), "first": small(CHAR_ENTRIES, 6 * UNITS)}
        self.p |= {"last": small(CHAR_ENTRIES, 6 * UNITS), "bias": np.zeros(6 * UNITS, np.float32)}
        for name in ("word", "first", "last"):
            self.p[name] *= 0.1
        self.p["word"][0] = 0
        for way in "fb":
            self.p |= {f"gates_{way}": small(UNITS, 2 * UNITS), f"state_{way}": small(UNITS, UNITS)}
        self.p |= {"attend": small(2 * UNITS), "out": small(2 * UNITS), "out_bias": np.full(1, -1, np.float32)}

    def _read(self, x: np.ndarray, alive: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """States of one unit after each word; ``x`` is step by window by its three inputs."""
        gates, state = self.p[f"gates_{way}"], self.p[f"state_{way}"]
        h, states, steps = np.zeros((x.shape[1], UNITS), np.float32), np.empty((*x.shape[:2], UNITS), np.float32), []
        order = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        for t in order:
            both = _sigmoid(x[t, :, : 2 * UNITS] + h @ gates)
            reset, update = both[:, :UNITS], both[:, UNITS:] * alive[t][:, None]
            new = np.tanh(x[t, :, 2 * UNITS :] + (reset * h) @ state)
            if keep:
                steps.append((t, h, both, update, new))
            h = h + update * (new - h)
            states[t] = h
        return states, steps

    def forward(self, x: np.ndarray, alive: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """The logit of each window from summed inputs (step, window, value)."""
        ahead, steps_f = self._read(x[..., : 3 * UNITS], alive, "f", keep)
        back, steps_b = self._read(x[..., 3 * UNITS :], alive, "b", keep)
        states = np.concatenate([ahead, back], 2)
        energy = np.where(alive, np.tanh(states) @ self.p["attend"] * 4, -1e9)
        weight = np.exp(energy - energy.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        logit = pooled @ self.p["out"] * 4 + self.p["out_bias"]
        return logit, {"states": states, "weight": weight, "pooled": pooled, "f": steps_f, "b": steps_b}

    def embed(self, words: np.ndarray) -> np.ndarray:
        """What words add to the units' gates and states, by their three entries."""
        p = self.p
        return p["word"][words[..., 0]] + p["first"][words[..., 1]] + p["last"][words[..., 2]] + p["bias"]

    def gradients(self, words: np.ndarray, alive: np.ndarray, wrong: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
        """Gradients from ``wrong``, the error of each window's logit."""
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items() if k not in ("word", "first", "last")}
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        g["out"], g["out_bias"] = 4 * wrong @ pooled, wrong.sum(keepdims=True)
        to_pooled = 4 * wrong[:, None] * p["out"]
        to_weight = np.einsum("nu,tnu->tn", to_pooled, states)
        to_energy = weight * (to_weight - (weight * to_weight).sum(0)) * 4
        bent = np.tanh(states)
        g["attend"] = np.einsum("tn,tnu->u", to_energy, bent)
        to_states = weight[..., None] * to_pooled + to_energy[..., None] * p["attend"] * (1 - bent**2)
        to_x = np.zeros((*alive.shape, 6 * UNITS), np.float32)
        for side, way in enumerate("fb"):
            gates, state, to_h = p[f"gates_{way}"], p[f"state_{way}"], np.zeros_like(states[0, :, :UNITS])
            mine = to_states[..., side * UNITS : (side + 1) * UNITS]
            for t, h, both, update, new in reversed(kept[way]):
                to_h = to_h + mine[t]
                reset = both[:, :UNITS]
                to_new = to_h * update * (1 - new**2)
                to_update = to_h * (new - h) * alive[t][:, None]
                to_held = to_new @ state.T
                to_both = np.concatenate([to_held * h, to_update], 1) * both * (1 - both)
                g[f"state_{way}"] += (reset * h).T @ to_new
                g[f"gates_{way}"] += h.T @ to_both
                to_x[t, :, side * 3 * UNITS : (side + 1) * 3 * UNITS] = np.concatenate([to_both, to_new], 1)
                to_h = to_h * (1 - update) + to_held * reset + to_both @ gates.T
        g["bias"] = to_x.sum((0, 1))
        flat, rows = to_x[alive], words[alive]
        for place, name in enumerate(("word", "first", "last")):
            entries, number = np.unique(rows[:, place], return_inverse=True)
            sums = np.zeros((len(entries), 6 * UNITS), np.float32)
            np.add.at(sums, number, flat)
            g[name] = (entries, sums)
        return g


def gather(words: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inputs of windows, step by window, and which steps they have."""
    steps = np.arange(WINDOW)[:, None]
    alive = steps < lengths
    return words[np.where(alive, begins + steps, begins)], alive


def train(words: np.ndarray, first_word: np.ndarray, toxic: np.ndarray, seed: int = 3) -> Network:
    """Train on documents: all windows are scored, the worst of each document learns its label."""
    network, draw = Network(), np.random.default_rng(seed)
    begins, lengths, text = windows(first_word)
    first = np.searchsorted(text, np.arange(len(toxic) + 1))
    means = {k: np.zeros_like(v) for k, v in network.p.items()}
    squares = {k: np.zeros_like(v) for k, v in network.p.items()}
    done = 0
    for _ in range(PASSES):
        order = draw.permutation(len(toxic))
        for at in range(0, len(order), STEP_DOCUMENTS):
            docs = order[at : at + STEP_DOCUMENTS]
            docs = docs[first[docs] < first[docs + 1]]
            if not len(docs):
                continue
            chosen = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            inputs_, alive = gather(words, begins[chosen], lengths[chosen])
            logits, _ = network.forward(network.embed(inputs_), alive)
            ends = np.cumsum([first[d + 1] - first[d] for d in docs])
            worst = np.array([b + logits[b:e].argmax() for b, e in zip([0, *ends[:-1]], ends, strict=True)])
            inputs_, alive = inputs_[:, worst], alive[:, worst]
            logits, kept = network.forward(network.embed(inputs_), alive, keep=True)
            wrong = ((_sigmoid(logits) - toxic[docs]) / len(docs)).astype(np.float32)
            done += 1
            for name, slope in network.gradients(inputs_, alive, wrong, kept).items():
                rows, slope = slope if isinstance(slope, tuple) else (slice(None), slope)
                means[name][rows] = 0.9 * means[name][rows] + 0.1 * slope
                squares[name][rows] = 0.99 * squares[name][rows] + 0.01 * slope**2
                step = means[name][rows] / (1 - 0.9**done)
                network.p[name][rows] -= RATE * step / (np.sqrt(squares[name][rows] / (1 - 0.99**done)) + 1e-6)
            network.p["word"][0] = 0
    return network


def fit(docs: DataFrame) -> dict:
    """Train on documents ``(doc_id, text, toxic)``; returns the vocabulary and the network's numbers.

    At most ``PER_CLASS`` documents of each label are used, of at most
    ``TRAINING_WORDS`` words, so the driver gets a bounded number of words.
    Rows without a label or text are left out.
    """
    rows = docs.filter("toxic is not null and text is not null").filter(F.octet_length("text") <= 8 * TRAINING_WORDS)
    drawn = materialize(sample_ids(rows.select("doc_id", "toxic"), "toxic", PER_CLASS).select("doc_id"))
    found = join_checked(rows, drawn, "doc_id", "left_semi").select("doc_id", "text", "toxic").toPandas()
    found = found.sort_values("doc_id")
    hasher, empty = WordHasher(lower=True), np.zeros(0, np.uint64)
    some = next(texts(pa.array(found["text"], pa.string()), 1 << 40), None)
    if some is None:
        return {"vocabulary": empty, "numbers": Network().p}
    read = np.repeat(np.arange(len(found)), some.n_words)
    plain = hasher.reader(some.data)(*bare(some))
    pairs = np.unique(np.stack([plain, read.astype(np.uint64)], 1), axis=0)[:, 0]
    distinct, in_documents = np.unique(pairs, return_counts=True)
    often = np.argsort(-in_documents, kind="stable")[:WORD_ENTRIES]
    vocabulary = np.sort(distinct[often[in_documents[often] >= IN_DOCUMENTS]])
    words = inputs(some, hasher, vocabulary)
    return {"vocabulary": vocabulary, "numbers": train(words, some.first_word, found["toxic"].to_numpy()).p}


def score(docs: DataFrame, fitted: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The score of each document: ``(doc_id, score)``, between 0 and 1.

    All windows of the whole text are scored; the worst counts. Texts without
    words, null too, score 0. Every row gives one row.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, hasher, vocabulary = Network(), WordHasher(lower=True), shipped.value["vocabulary"]
        network.p = shipped.value["numbers"]
        for batch in batches:
            for some in texts(batch.column(1), 1_000_000):
                begins, lengths, text = windows(some.first_word)
                found = np.full(len(some.n_words), -np.inf)
                if len(text):
                    embedded = network.embed(inputs(some, hasher, vocabulary))
                    logits, _ = network.forward(*gather(embedded, begins, lengths))
                    np.maximum.at(found, text, logits)
                ids = batch.column(0).slice(some.rows.start, len(found))
                yield pa.RecordBatch.from_arrays([ids, pa.array(_sigmoid(found))], ["doc_id", "score"])

    rows = id_and_text(docs, doc_id, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double")
