"""Byte-pair encoding of documents with shared work for shared word beginnings.

A word's encoding is known from its last token: what stands before that token
is itself an encoded beginning of the word. And a token may follow another
exactly if byte-pair merging would not join anything across the border
between the two. So the distinct words of some documents are put into a trie,
here as a sorted list in which neighbours share their beginnings, and walked
depth first: for each new beginning one last token is found from the last
tokens of the shorter ones, once for all words that start with it.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import id_and_text

#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by a task, and characters of text handled at a time.
REMEMBERED = 400_000
AT_A_TIME = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary: token bytes, and for each token how it grows out of merges.

    ``left[t]`` lists the tokens that stand at the left edge of ``t`` while it
    is merged together, each with the rank of the merge that swallows it;
    ``right[t]`` those at the right edge.
    """

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.tokens, self.special = tokens, special
        self.ranks: dict[int, int] = {}
        self.left: dict[int, list[tuple[int, float]]] = {}
        self.right: dict[int, list[tuple[int, float]]] = {}
        for single in range(256):
            if (t := tokens.get(bytes([single]))) is not None:
                self.left[t] = self.right[t] = [(t, math.inf)]
        for rank, (a, b) in enumerate(merges):
            first, second, whole = tokens[a], tokens[b], tokens[a + b]
            if first not in self.left or second not in self.left or whole in self.left:
                raise ValueError(f"merge {rank} must join two earlier tokens into a new one")
            self.ranks[first << 32 | second] = rank
            self.left[whole] = [*self.left[first][:-1], (first, rank), (whole, math.inf)]
            self.right[whole] = [*self.right[second][:-1], (second, rank), (whole, math.inf)]
        self.bytes = {t: b for b, t in tokens.items()} | {t: s.encode() for s, t in special.items()}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file in JSON."""
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        letters = byte_letters()

        def real(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in found["model"]["merges"])
        tokens = {real(t): i for t, i in found["model"]["vocab"].items() if t not in special}
        return cls(tokens, [(real(a), real(b)) for a, b in pairs], special)

    @classmethod
    def of(cls, parts: dict) -> Vocabulary:
        """The vocabulary with the given attributes, as tasks receive it."""
        made = cls.__new__(cls)
        vars(made).update(parts)
        return made

    def may_follow(self, first: int, second: int) -> bool:
        """Whether merging leaves the border between two tokens alone."""
        a, b = self.right[first], self.left[second]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.ranks.get(x << 32 | y)
            if rank is not None and rank < x_ends and rank <= y_ends:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1


def pack(tokens: list[int]) -> bytes:
    """Tokens as 32-bit numbers in a row."""
    return array("i", tokens).tobytes()


class Suffixes:
    """Which tokens end where: an automaton over bytes, worked out as far as texts need it.

    A state is the longest end of what was read that begins some token; its
    candidates are the tokens that end there, longest first.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = tokens
        self.beginnings = {t[:n] for t in tokens for n in range(1, len(t) + 1)}
        self.names, self.states = [b""], {b"": 0}
        self.candidates: list[list[tuple[int, int]]] = [[]]
        self.steps: dict[int, int] = {}

    def step(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        name = self.names[state] + bytes([byte])
        while name and name not in self.beginnings:
            name = name[1:]
        if name not in self.states:
            self.states[name] = len(self.names)
            self.names.append(name)
            ends = [name[i:] for i in range(len(name))]
            self.candidates.append([(self.tokens[e], len(e)) for e in ends if e in self.tokens])
        self.steps[state << 8 | byte] = self.states[name]
        return self.states[name]


class Encoder:
    """Encodes texts; remembers words, and which tokens may follow each other, while a task lasts."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.suffixes = Suffixes(vocabulary.tokens)
        self.lengths = {t: len(b) for b, t in vocabulary.tokens.items()}
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.split = regex.compile(WORDS)
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None

    def learn(self, words: set[str]) -> None:
        """Encode new words, walking their trie depth first."""
        pairs, may_follow, steps = self.pairs, self.vocabulary.may_follow, self.suffixes.steps
        step, candidates, lengths = self.suffixes.step, self.suffixes.candidates, self.lengths
        # For each beginning of the word at hand, its last token and the state of the automaton.
        before, last, states = b"", [-1], [0]
        for word, name in sorted((w.encode("utf-8", "surrogatepass"), w) for w in words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], states[shared + 1 :]
            state, end = states[shared], shared
            for byte in word[shared:]:
                end += 1
                key = state << 8 | byte
                state = steps[key] if key in steps else step(state, byte)
                states.append(state)
                for token, length in candidates[state]:
                    if length == end:
                        break
                    pair = last[end - length] << 32 | token
                    if pair not in pairs:
                        pairs[pair] = may_follow(last[end - length], token)
                    if pairs[pair]:
                        break
                last.append(token)
            before, found = word, []
            while end:
                token = last[end]
                found.append(token)
                end -= lengths[token]
            found.reverse()
            self.words[name] = pack(found)

    def whole(self, text: str) -> bytes:
        """Encode a text cut into words as a whole; the names of special tokens stand alone."""
        parts = self.special.split(text) if self.special is not None else [text]
        words = [self.split.findall(p) if i % 2 == 0 else [p] for i, p in enumerate(parts)]
        self.words |= {name: pack([token]) for name, token in self.vocabulary.special.items()}
        self.learn(set(chain.from_iterable(words)).difference(self.words))
        return b"".join(map(self.words.__getitem__, chain.from_iterable(words)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as 32-bit numbers in a row.

        A single space between other characters always begins a word, so a
        text may be cut there, and each distinct part is cut into words only
        once. Texts with other spaces or special tokens are encoded whole.
        """
        for memory in (self.words, self.spaced, self.pairs):
            if len(memory) > self.remembered:
                memory.clear()
        cut = [t.split(" ") for t in texts]
        new = set(chain.from_iterable(c[1:] for c in cut)).difference(self.spaced)
        parts = {p: self.split.findall(" " + p) for p in new if p and not p[0].isspace() and not p[-1].isspace()}
        self.learn(set(chain.from_iterable(parts.values())).difference(self.words))
        known, after = self.words.__getitem__, self.spaced.__getitem__
        self.spaced |= {p: b"".join(map(known, words)) for p, words in parts.items()}
        found = []
        for text, (first, *spaced) in zip(texts, cut, strict=True):
            regular = not spaced or (first and not first[-1].isspace())
            if regular and not (self.special is not None and self.special.search(text)):
                try:
                    found.append(self.whole(first) + b"".join(map(after, spaced)))
                    continue
                except KeyError:
                    pass
            found.append(self.whole(text))
        return found


def _runs(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, about ``AT_A_TIME`` characters at a time; null is empty."""
    run, size = [], 0
    for i in range(len(column)):
        text = column[i].as_py() or ""
        run.append(text)
        size += len(text)
        if size >= AT_A_TIME:
            yield run
            run, size = [], 0
    if run:
        yield run


def _encoded(encoder: Encoder, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Ids and tokens of a batch of ids and texts, some rows at a time."""
    at = 0
    for texts in _runs(batch.column(1)):
        rows = encoder.encode(texts)
        offsets = pa.array(np.cumsum([0, *(len(r) // 4 for r in rows)]), pa.int32())
        values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(rows))])
        yield batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(offsets, values)
        at += len(texts)


class Decoder:
    """Puts the bytes of tokens together, many texts at once."""

    def __init__(self, token_bytes: dict[int, bytes]):
        ordered = [token_bytes.get(t, b"") for t in range(max(token_bytes) + 1)]
        self.data = np.frombuffer(b"".join(ordered), np.uint8)
        self.lengths = np.array([len(b) for b in ordered])
        self.begins = np.cumsum(self.lengths) - self.lengths

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The text of each row; bytes that are no valid UTF-8 become replacement characters."""
        bounds = tokens.offsets.to_numpy()
        ids = tokens.values.to_numpy()[bounds[0] : bounds[-1]]
        lengths = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(ends[-1]) + np.repeat(self.begins[ids] - ends[:-1], lengths)
        offsets = ends[bounds - bounds[0]].astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[places])]
        found = pa.Array.from_buffers(pa.large_binary(), len(tokens), buffers)
        try:
            found = found.cast(pa.large_string())
        except pa.ArrowInvalid:
            found = pa.array((b.decode("utf-8", "replace") for b in found.to_pylist()), pa.large_string())
        return pc.if_else(tokens.is_valid(), found, None).cast(pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each document: ``(doc_id, tokens)``.

    The ids are those that byte-pair merging of the whole text gives, without
    added begin or end tokens; the name of a special token within a text gives
    that token. A null or empty text has no tokens. Every row gives one row.
    """
    return round_trip(docs, vocabulary, doc_id, text, decoded=False)


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    doc_id: str = "doc_id",
    text: str = "text",
    decoded: bool = True,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """As ``encode``, with ``decoded``, the text that the ids stand for.

    ``remembered`` bounds the words that a task keeps; fewer need less memory and more time.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    names = ["doc_id", "tokens", "decoded"][: 2 + decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary.of(shipped.value)
        encoder, decoder = Encoder(known, remembered), Decoder(known.bytes)
        for batch in batches:
            for ids, tokens in _encoded(encoder, batch):
                columns = [ids, tokens, decoder.decode(tokens)] if decoded else [ids, tokens]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = id_and_text(docs, doc_id, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, tokens array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text that the ids in column ``tokens`` stand for; null gives null."""
    shipped = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes)

    def run(column: pa.Array) -> pa.Array:
        return Decoder(shipped.value).decode(column)

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return encoded.withColumn("decoded", F.arrow_udf(run, "string")(F.col(tokens)))
