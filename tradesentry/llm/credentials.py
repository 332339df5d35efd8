"""Credentials in texts: known forms, and strings that look like known credentials.

Three patterns find credentials that stand where they are expected. What they
find is also the lesson for what stands elsewhere: the labelled values are put
into a prefix tree, and states of it that continue in statistically the same
way are merged, which gives a probabilistic automaton for each kind. Every
long string of a text that has letters and digits is then scored, and counts
as a credential if an automaton finds it about as likely as its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import id_and_text, sample_ids
from tradesentry.llm.words import Texts, texts

#: The patterns, the group that holds the value, and the value's least length, by kind.
KINDS = {
    "assign": (
        rb"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (rb"AKIA[A-Z0-9]+", 0, 16),
    "hex": (rb"[0-9a-f]+", 0, 32),
}
#: The kind of strings that only an automaton finds, and their least length.
LIKE = "format"
CANDIDATE = rb"[A-Za-z0-9+/_=-]{16,}"
#: Labelled values of each kind from which an automaton is inferred, and the longest value used.
PER_KIND = 1000
LONGEST_VALUE = 200
#: States are merged unless they differ at this level of significance.
SIGNIFICANCE = 0.05
#: Share of labelled values left out at either end of the accepted likelihoods.
TAIL = 0.01


def symbols(value: bytes) -> str:
    """A value with its letters and digits replaced by their class; other characters stay."""
    table = {**dict.fromkeys(b"0123456789", "0"), **dict.fromkeys(b"abcdef", "a"), **dict.fromkeys(b"ABCDEF", "A")}
    return "".join(table.get(c) or ("g" if 97 <= c <= 122 else "G" if 65 <= c <= 90 else chr(c)) for c in value)


class Automaton:
    """States with counts of what follows them: a symbol and the next state, or the end (symbol ``""``)."""

    def __init__(self, values: list[str]):
        self.counts: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for value in values:
            state = 0
            for symbol in value:
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.counts.append(Counter())
                    self.next.append({})
                state = self.next[state][symbol]
            self.counts[state][""] += 1
        self._merge_states()
        scores = sorted(self.score(v) for v in values) or [0.0]
        cut = int(TAIL * len(scores))
        self.least, self.most = scores[cut], scores[-1 - cut]

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and what follows them show no significant difference."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / SIGNIFICANCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][symbol] / n - self.counts[b][symbol] / m) > bound:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree under ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a] += self.counts[b]
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_states(self) -> None:
        """Settle states from the root on: each joins the first settled state like it, or settles itself."""
        settled, seen = [0], {0}
        while True:
            open_ = [(s, symbol) for s in settled for symbol, to in sorted(self.next[s].items()) if to not in seen]
            if not open_:
                return
            state, symbol = open_[0]
            child = self.next[state][symbol]
            for other in settled:
                if self._alike(other, child):
                    self.next[state][symbol] = other
                    self._fold(other, child)
                    break
            else:
                settled.append(child)
                seen.add(child)

    def score(self, value: str) -> float:
        """Mean log probability of the symbols of a value; minus infinity if it cannot be formed."""
        state, total = 0, 0.0
        for symbol in value:
            times = self.counts[state][symbol]
            if not times:
                return -math.inf
            total += math.log(times / self.counts[state].total())
            state = self.next[state][symbol]
        return total / max(len(value), 1)

    def accepts(self, value: str) -> bool:
        """Whether the value is about as likely as those the automaton comes from."""
        return self.least <= self.score(value) <= self.most


def _suspects(some: Texts) -> np.ndarray:
    """Texts that may hold a credential: with ``:`` or ``=``, or a string of 16 characters that fit."""
    fits, marks = np.zeros((2, 256), bool)
    fits[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True
    marks[[*b":="]] = True
    breaks = np.flatnonzero(~fits[some.data])
    edges = np.union1d(np.concatenate(([-1], breaks, [len(some.data)])), some.bounds - 0.5)
    long = edges[:-1][np.diff(edges) >= 16]
    has_long = np.zeros(len(some.n_words), bool)
    has_long[np.minimum(np.searchsorted(some.bounds, long + 1, "right") - 1, len(has_long) - 1)] = True
    count = lambda table: np.diff(np.concatenate(([0], np.cumsum(table[some.data])))[some.bounds])
    return np.flatnonzero((count(marks) > 0) | has_long)


def known(text: bytes) -> Iterator[tuple[str, int, int, bytes]]:
    """Kind, begin, end and value of what the patterns find, in bytes."""
    for kind, (pattern, group, least) in KINDS.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= least:
                yield kind, match.start(), match.end(), match[group]


def _texts_at(some: Texts, which: np.ndarray) -> Iterator[tuple[int, bytes]]:
    for i in which.tolist():
        yield i, some.data[some.bounds[i] : some.bounds[i + 1]].tobytes()


def labelled(docs: DataFrame) -> DataFrame:
    """The values that the patterns find in ``(doc_id, text)``: ``(doc_id, kind, value)``, none of them long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in texts(batch.column(1)):
                rows, kinds, values = [], [], []
                for i, text in _texts_at(some, _suspects(some)):
                    for kind, _, _, value in known(text):
                        if len(value) <= LONGEST_VALUE:
                            rows.append(some.rows.start + i)
                            kinds.append(kind)
                            values.append(value.decode("ascii"))
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                columns = [ids, pa.array(kinds, pa.string()), pa.array(values, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kind", "value"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, kind string, value string")


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> dict[str, Automaton]:
    """An automaton for each kind, from at most ``PER_KIND`` of the values that the patterns find."""
    # Values are drawn by themselves, not by the documents that hold them, so that reruns draw the same.
    found = labelled(id_and_text(docs, doc_id, text)).select("kind", "value").distinct()
    found = found.withColumn("doc_id", F.col("value"))
    drawn = sample_ids(found, "kind", PER_KIND).orderBy("kind", "value").collect()
    values = {kind: [symbols(r["value"].encode()) for r in drawn if r["kind"] == kind] for kind in KINDS}
    return {kind: Automaton(some) for kind, some in values.items() if some}


def spans(text: bytes, automata: dict[str, Automaton]) -> list[tuple[str, int, int]]:
    """All credentials of a text by begin, then kind; positions count characters, the end is exclusive."""
    found = [(begin, kind, end) for kind, begin, end, _ in known(text)]
    taken = sorted(((begin, end) for begin, _, end in found), reverse=True)
    reach = 0  # the last end of those known that begin before the end of the match
    for match in re.finditer(CANDIDATE, text):
        while taken and taken[-1][0] < match.end():
            reach = max(reach, taken.pop()[1])
        if reach > match.start():
            continue
        value = match[0]
        if re.search(rb"[0-9]", value) and re.search(rb"[A-Za-z]", value):
            form = symbols(value)
            if any(a.accepts(form) for a in automata.values()):
                found.append((match.start(), LIKE, match.end()))
    if not found:
        return []
    order = [*KINDS, LIKE]
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    found.sort(key=lambda f: (f[0], order.index(f[1])))
    return [(kind, int(points[begin]), int(points[end])) for begin, kind, end in found]


def find(docs: DataFrame, automata: dict[str, Automaton], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The credentials of each document: ``(doc_id, spans)``, an array of ``kind``, ``start`` and ``end``.

    Kinds ``assign``, ``access`` and ``hex`` come from the patterns;
    ``format`` are further strings that an automaton accepts, outside of those.
    A null or empty text has none. Every row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in texts(batch.column(1)):
                found: list[list[dict]] = [[] for _ in some.n_words]
                for i, text in _texts_at(some, _suspects(some)):
                    found[i] = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans(text, automata)]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                ids = batch.column(0).slice(some.rows.start, len(found))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, kind)], ["doc_id", "spans"])

    rows = id_and_text(docs, doc_id, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")
