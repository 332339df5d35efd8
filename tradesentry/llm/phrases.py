"""Collocations: phrases whose words keep company far more than their parts do elsewhere.

Most word sequences of a corpus occur once or twice, and a phrase cannot be
more frequent than its parts. So one pass for each length counts
hashes of phrases whose parts are frequent, and sets a bit for each that is
frequent itself, in a bitmap of fixed size. Only phrases that have their
bit are then counted by their text. A bit that two hashes share lets a rare
phrase through, which its count drops.

Those are counted in a HAT-trie: word numbers lead through a shallow trie to
hash tables with the rest of the phrase; a table that grows too large bursts
into one for each next word. When a task holds too many phrases, it hands on
whole subtrees, the largest first, as sorted runs. A run is dealt to parts by the
first two words of its phrases and packed, since neighbours share most of their
text. Then each part is unpacked and added up on its own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from copy import copy
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesentry.llm.tables import materialize, small_batches
from tradesentry.llm.words import WordHasher, mix

#: Characters that end a piece of text, which no phrase crosses, and those between words.
MARKS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Most words and fewest occurrences of a phrase.
LONGEST = 4
MIN_COUNT = 30
#: Percent of a phrase's occurrences that a longer one must have to replace it.
COVERED = 80
#: Bits of the bitmap of frequent hashes and of each of its parts, as powers of two.
BITMAP = 26
PART = 15
#: Hashes that are counted apart in each part, as a power of two, and the most that a task counts of one.
PLACE = 21
MOST = (1 << (32 - PLACE)) - 1
#: Bytes of text and hashes handled at once, phrases held by a task, and entries of a table before it bursts.
STRETCH = 500_000
HELD_HASHES = 4_000_000
HELD_PHRASES = 1_000_000
BURST = 10_000
#: Phrases of separate stretches that are held before they go to the trie together.
HELD_ROWS = 1_000_000
#: Bits of a word's number, and numbered words after which a task starts anew; a stretch may add as many again.
WORD_BITS = 21
HELD_WORDS = 1_000_000
#: Phrases that are handed on at once.
BATCH = 20_000

#: Columns of the runs of a task.
RUN = ["lang", "beginning", "phrase", "a"]
#: Parts of each language to which phrases are dealt, and what tasks hand on of each.
DEALT = 1024
PACKED = "lang string, part int, phrases binary, counts binary"
_MARK = re.compile(b"[" + re.escape(MARKS) + b"]")


#: For each byte whether it belongs to a word (1), a mark (2) or neither.
_KINDS = bytes(2 if c in MARKS else c not in SPACES for c in range(256))


class Stretch:
    """Some text of one language: its bytes, where words begin and end, and hashes of runs of words."""

    def __init__(self, label: int, data: bytes, hasher: WordHasher):
        self.data, codes = data, np.frombuffer(data, np.uint8)
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = kinds == 1
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        #: Whether each word but the last is followed by the next within its piece.
        self.joined = np.ones(len(self.starts) + 1, bool)
        self.joined[np.searchsorted(self.starts, np.flatnonzero(kinds == 2))] = False
        self.joined = self.joined[1:-1]
        self.hashes = hasher.reader(codes)(self.starts, self.ends)
        self.label = np.uint64(label & 0xFFFFFFFFFFFFFFFF)

    def part(self, begin: int, end: int) -> Stretch:
        """The words from ``begin`` to ``end``, with those that a phrase may reach beyond."""
        some, end = copy(self), end + LONGEST - 1
        some.starts, some.ends, some.hashes = self.starts[begin:end], self.ends[begin:end], self.hashes[begin:end]
        some.joined = self.joined[begin : end - 1]
        return some

    def keys(self, size: int) -> np.ndarray:
        """A hash of the language and each run of ``size`` words."""
        count = max(0, len(self.hashes) - size + 1)
        keys = np.full(count, self.label)
        for i in range(size):
            keys = mix(keys * np.uint64(3) + self.hashes[i : i + count])
        return keys

    def within(self, size: int) -> np.ndarray:
        """Whether each run of ``size`` words lies within a piece."""
        whole = np.ones(len(self.hashes), bool)
        for i in range(min(size, len(self.hashes)) - 1):
            whole = whole[:-1] & self.joined[i:]
        return whole[: max(0, len(self.hashes) - size + 1)]


def _stretches(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[str, Stretch]]:
    """The texts of a batch by language, cut between pieces into stretches of bounded size.

    Texts are put together with a mark between them. Only a piece without any
    mark can exceed the size.
    """
    langs, labels, texts = (batch.column(i) for i in range(3))
    texts = texts.cast(pa.binary())
    for lang in langs.unique().to_pylist():
        own = np.flatnonzero(np.array(langs.to_pylist(), object) == lang)
        label = labels[int(own[0])].as_py()
        data = b"\n".join(texts.take(pa.array(own)).to_pylist()).translate(LOWER)
        begin = 0
        while begin < len(data):
            mark = _MARK.search(data, begin + STRETCH)
            end = mark.end() if mark else len(data)
            yield lang, Stretch(label, data[begin:end], hasher)
            begin = end


def _frequent(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit."""
    place = keys >> np.uint64(64 - BITMAP)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _candidates(some: Stretch, size: int, bits: np.ndarray) -> np.ndarray:
    """Whether each run of words lies within a piece, and its beginning and end, one word shorter, have their bits."""
    parts = _frequent(bits, some.keys(size - 1))
    return some.within(size) & parts[1:] & parts[:-1]


def _hash_counts(size: int, bits: np.ndarray):
    """Counts of the candidates of ``size`` words by the first digits of their hash, packed by part of the bitmap."""
    ends = np.arange(1, 1 << (BITMAP - PART), dtype=np.uint64) << np.uint64(PLACE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHasher(), []

        def counted() -> pa.RecordBatch:
            places, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *held]), return_counts=True)
            held.clear()
            bounds = np.r_[0, np.searchsorted(places, ends.astype(np.uint32)), len(places)]
            packed = (places << np.uint32(32 - PLACE)) | np.minimum(counts, MOST).astype(np.uint32)
            parts = np.flatnonzero(np.diff(bounds))
            offsets = (np.r_[bounds[parts], len(places)] * packed.itemsize).astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), column], ["part", "packed"])

        for batch in batches:
            for _, some in _stretches(batch, hasher):
                keys = some.keys(size)
                if size > 1 and len(keys):
                    keys = keys[_candidates(some, size, bits)]
                held.append((keys >> np.uint64(64 - PLACE - BITMAP + PART)).astype(np.uint32))
                if sum(map(len, held)) > HELD_HASHES:
                    yield counted()
        yield counted()

    return run


def _often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of each part, whose counts come one after another."""
    counts = np.zeros(1 << PLACE, np.int64)
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for part, some in groupby(rows, lambda row: row[0].as_py()):
        counts[:] = 0
        for _, packed in some:
            packed = np.frombuffer(packed.as_buffer(), np.uint32)
            counts[packed >> np.uint32(32 - PLACE)] += packed & np.uint32(MOST)
        bits = np.packbits((counts >= MIN_COUNT).reshape(1 << PART, -1).any(1), bitorder="little")
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits.tobytes()])], ["part", "bits"])


def _bitmap(texts: DataFrame) -> np.ndarray:
    """A bit for the hash of each frequent word and phrase; the size does not depend on the texts."""
    bits = np.zeros((1 << (BITMAP - PART), 1 << (PART - 3)), np.uint8)
    for size in range(1, LONGEST + 1):
        counts = texts.mapInArrow(_hash_counts(size, bits.ravel()), "part int, packed binary")
        found = counts.repartition("part").sortWithinPartitions("part").mapInArrow(_often, "part int, bits binary").collect()
        bits = bits.copy()
        for part, some in found:
            bits[part] |= np.frombuffer(some, np.uint8)
    return bits.ravel()


class Subtree:
    """Counts of phrases with a common beginning, in a hash table that bursts into one for each next word.

    A phrase is given by what follows its first word, packed in one number.
    """

    __slots__ = ("below", "counts", "shift")

    def __init__(self, shift: int = (LONGEST - 2) * WORD_BITS) -> None:
        self.counts: dict[int, int] = {}
        self.below: dict[int, Subtree] | None = None
        #: Where the next word lies in a packed phrase; negative after the last one.
        self.shift = shift

    def add(self, phrases: Iterable[tuple[int, int]]) -> int:
        """Count phrases, given with their occurrences; how many are new."""
        if self.below is None:
            counts, before = self.counts, len(self.counts)
            for phrase, times in phrases:
                counts[phrase] = counts.get(phrase, 0) + times
            new = len(counts) - before
            if len(counts) > BURST and self.shift >= 0:
                self.counts, self.below = {}, {}
                self.add(sorted(counts.items()))
            return new
        new = 0
        for word, some in groupby(phrases, lambda phrase: phrase[0] >> self.shift):
            if word not in self.below:
                self.below[word] = Subtree(self.shift - WORD_BITS)
            new += self.below[word].add(some)
        return new

    def tables(self) -> Iterator[dict[int, int]]:
        """All hash tables of the subtree."""
        yield self.counts
        for subtree in (self.below or {}).values():
            yield from subtree.tables()


def _totals(roots: np.ndarray, rests: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases in order, each once, with the sum of their occurrences."""
    order = np.lexsort((rests, roots))
    roots, rests = roots[order], rests[order]
    first = np.flatnonzero(np.r_[True, (roots[1:] != roots[:-1]) | (rests[1:] != rests[:-1])][: len(roots)])
    return roots[first], rests[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


class PhraseTrie:
    """Counts of phrases by language and first word; the largest subtrees leave when there are too many."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.langs: list[str] = []
        self.trees: dict[int, Subtree] = {}
        self.sizes: dict[int, int] = {}
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.forget_words()

    def forget_words(self) -> None:
        #: Word numbers; 0 stands for no word.
        self.numbers: dict[bytes, int] = {b"": 0}

    def add(self, lang: str, some: Stretch) -> Iterator[pa.RecordBatch]:
        """Take in all words and phrases of a stretch that have their bits; gives runs that leave meanwhile."""
        if lang not in self.langs:
            self.langs.append(lang)
        for begin in range(0, len(some.starts), HELD_WORDS):
            if len(self.numbers) > HELD_WORDS:
                self.flush()
                yield from self.spill()
                self.forget_words()
            self._wait(self.langs.index(lang) << WORD_BITS, some.part(begin, begin + HELD_WORDS), HELD_WORDS)
            if sum(len(part[0]) for part in self.waiting) > HELD_ROWS:
                self.flush()
                if sum(self.sizes.values()) > HELD_PHRASES:
                    yield from self.spill(HELD_PHRASES // 2)

    def _wait(self, lang: int, some: Stretch, count: int) -> None:
        """Hold phrases that begin with one of the first ``count`` words, each once with its occurrences."""
        keys = some.keys(1)
        at = np.flatnonzero(_frequent(self.bits, keys))
        _, first, which = np.unique(keys[at], return_index=True, return_inverse=True)
        spans = zip(some.starts[at[first]].tolist(), some.ends[at[first]].tolist(), strict=True)
        known = [self.numbers.setdefault(some.data[a:b], len(self.numbers)) for a, b in spans]
        numbers = np.zeros(len(keys), np.int64)
        numbers[at] = np.array(known, np.int64)[which]
        own = np.bincount(numbers[:count], minlength=1)
        words = np.flatnonzero(own[1:]) + 1
        roots, rests = [words[:0]], [words[:0]]
        for size in range(2, LONGEST + 1):
            if len(numbers) < size:
                break
            often = _candidates(some, size, self.bits) & _frequent(self.bits, some.keys(size))
            # A hash may share its bit; a phrase with a word that has none is not frequent.
            at = np.flatnonzero(often[:count])
            for i in range(size):
                at = at[numbers[at + i] > 0]
            roots.append(lang + numbers[at])
            rests.append(sum(numbers[at + i] << (LONGEST - 1 - i) * WORD_BITS for i in range(1, size)))
        roots, rests = np.concatenate(roots), np.concatenate(rests)
        self.waiting += [(lang + words, np.zeros_like(words), own[words]), _totals(roots, rests, np.ones_like(roots))]

    def flush(self) -> None:
        """Count the phrases that wait, so that each is looked up in the trie once."""
        if not self.waiting:
            return
        roots, rests, times = _totals(*(np.concatenate(part) for part in zip(*self.waiting, strict=True)))
        self.waiting = []
        phrases = zip(rests.tolist(), times.tolist(), strict=True)
        begins = np.flatnonzero(np.r_[True, roots[1:] != roots[:-1]][: len(roots)])
        for root, count in zip(roots[begins].tolist(), np.diff(begins, append=len(roots)).tolist(), strict=True):
            if root not in self.trees:
                self.trees[root], self.sizes[root] = Subtree(), 0
            self.sizes[root] += self.trees[root].add(islice(phrases, count))

    def spill(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest subtrees, until only ``keep`` phrases are held."""
        held, leaving, some = sum(self.sizes.values()), [], 0
        words = list(self.numbers)
        ranks = np.empty(len(words), np.int64)
        ranks[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        names = pa.array([None, *(word.decode() for word in sorted(words)[1:])], pa.string())
        for root in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if held <= keep:
                break
            size = self.sizes.pop(root)
            leaving.append((root, size, self.trees.pop(root)))
            held, some = held - size, some + size
            if some > BATCH:
                yield self._run(leaving, ranks, names)
                leaving, some = [], 0
        if leaving:
            yield self._run(leaving, ranks, names)

    def _run(self, leaving: list[tuple[int, int, Subtree]], ranks: np.ndarray, names: pa.Array) -> pa.RecordBatch:
        """Subtrees as one run, in the order of languages, then words."""
        tables = [table for _, _, tree in leaving for table in tree.tables()]
        total = sum(size for _, size, _ in leaving)
        rests = np.fromiter(chain.from_iterable(tables), np.int64, total)
        times = np.fromiter(chain.from_iterable(table.values() for table in tables), np.int64, total)
        roots = np.repeat([root for root, _, _ in leaving], [size for _, size, _ in leaving])
        last = (1 << WORD_BITS) - 1
        columns = [roots & last, *(rests >> i * WORD_BITS & last for i in range(LONGEST - 2, -1, -1))]
        columns = [ranks[column] for column in columns]
        langs = roots >> WORD_BITS
        order = np.lexsort((*columns[::-1], langs))
        parts = [names.take(pa.array(column[order])) for column in columns]
        beginning, phrase = (pc.binary_join_element_wise(*some, " ", null_handling="skip") for some in (parts[:2], parts))
        lang = pa.array(self.langs, pa.string()).take(pa.array(langs[order]))
        return pa.RecordBatch.from_arrays([lang, beginning, phrase, pa.array(times[order])], RUN)


def _packed(runs: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Runs as one row for each language and part, with its phrases by line and their counts, both compressed."""
    table = pa.Table.from_batches(runs).combine_chunks()
    langs, beginnings = (table[c].combine_chunks().dictionary_encode() for c in ("lang", "beginning"))
    parts = np.array([zlib.crc32(some.encode()) % DEALT for some in beginnings.dictionary.to_pylist()], np.int64)
    groups = langs.indices.to_numpy().astype(np.int64) * DEALT + parts[beginnings.indices.to_numpy()]
    order = np.argsort(groups, kind="stable")
    groups, phrases, times = groups[order], table["phrase"].take(pa.array(order)), table["a"].to_numpy()[order]
    bounds = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
    spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
    names = langs.dictionary.take(pa.array(groups[bounds[:-1]] // DEALT))
    texts = [zlib.compress("\n".join(phrases[a:b].to_pylist()).encode(), 1) for a, b in spans]
    counts = [zlib.compress(times[a:b].tobytes(), 1) for a, b in spans]
    columns = [names, pa.array(groups[bounds[:-1]] % DEALT, pa.int32()), pa.array(texts, pa.binary()), pa.array(counts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "part", "phrases", "counts"])


def _frequent_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of each part, whose rows come one after another, with all their occurrences."""
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for (lang, _), some in groupby(rows, lambda row: (row[0].as_py(), row[1].as_py())):
        phrases, times = [], []
        for _, _, text, counts in some:
            phrases.append(pc.split_pattern(pa.array([zlib.decompress(text.as_buffer()).decode()]), "\n").flatten())
            times.append(np.frombuffer(zlib.decompress(counts.as_buffer()), np.int64))
        found = pa.table({"phrase": pa.chunked_array(phrases), "a": np.concatenate(times)}).group_by("phrase").aggregate([("a", "sum")])
        found = found.filter(pc.greater_equal(found["a_sum"], MIN_COUNT)).combine_chunks()
        columns = [pa.array([lang] * len(found), pa.string()), found["phrase"].combine_chunks(), found["a_sum"].combine_chunks()]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "a"])


def _phrase_counts(bits: np.ndarray):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, trie, totals = WordHasher(), PhraseTrie(bits), {}
        for batch in batches:
            for lang, some in _stretches(batch, hasher):
                totals[lang] = totals.get(lang, 0) + len(some.starts)
                yield from trie.add(lang, some)
        trie.flush()
        yield from trie.spill()
        nothing = pa.array([""] * len(totals), pa.string())
        columns = [pa.array(list(totals), pa.string()), nothing, nothing, pa.array(list(totals.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, RUN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for some in runs(batches):
            held.append(some)
            if sum(map(len, held)) > HELD_PHRASES:
                yield _packed(held)
                held = []
        if held:
            yield _packed(held)

    return run


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, phrase, a)``: words and phrases of up to four words with at least 30 occurrences in a language.

    The empty phrase stands for all words of a language. A-Z count as lower case. A text without language belongs to ``und``; null
    and empty texts hold no words; repeated rows count as often as they come.
    """
    texts = _labelled(docs, text, lang)
    runs = texts.mapInArrow(_phrase_counts(_bitmap(texts)), PACKED)
    dealt = runs.repartition("lang", "part").sortWithinPartitions("lang", "part")
    return dealt.mapInArrow(_frequent_phrases, "lang string, phrase string, a bigint")


def _labelled(docs: DataFrame, text: str, lang: str) -> DataFrame:
    named = small_batches(docs).select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return named.select("lang", F.xxhash64("lang").alias("label"), F.coalesce("text", F.lit("")).alias("text"))


def _joined(words: Column, begin: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, begin, size), " ")


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the cut at which its parts hold together least: ``(lang, phrase, a, cut)``."""
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", _joined(words, 1, F.col("k")).alias("left"), _joined(words, F.col("k") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Products may pass 64 bits, so the quotient is taken of decimals.
    wide = {c: f"cast({c} as decimal(20, 0))" for c in "alr"}
    score = F.expr(f"cast(2000000 as decimal(10, 0)) * {wide['a']} div ({wide['l']} + {wide['r']})")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _inside(phrases: DataFrame) -> DataFrame:
    """For each phrase within a longer one, the greatest count of those: ``(lang, phrase, longer)``."""
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: _joined(words, at, n)),
        )
    )
    parts = phrases.filter(size > 2).select("lang", F.explode(spans).alias("phrase"), "a")
    return parts.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of two to four words, found ``a`` times, is cut into two parts
    that are found ``l`` and ``r`` times; ``score`` is two million times
    ``a / (l + r)``, rounded down, at the cut where that is lowest (of equals
    the first). ``n`` counts the words of the language. Phrases that mostly
    occur within a longer one are left out. Equal scores are ranked by count,
    then by phrase. Languages without such phrases give no rows.
    """
    counts = materialize(phrase_counts(docs, text, lang))
    totals = counts.filter("phrase = ''").select("lang", F.col("a").alias("n"))
    phrases = counts.filter(F.instr("phrase", " ") > 0)
    scored = _weakest_cut(phrases, counts).join(_inside(phrases), ["lang", "phrase"], "left")
    scored = scored.filter(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a")))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
