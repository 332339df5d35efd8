"""Spelling variants: frequent words, and the rare ones that are one letter away from them.

Words that differ by one inserted, deleted or replaced letter are found by
scanning sorted lists. A word is held against the whole list with the edit
matrix, of which only the three cells next to the diagonal can stay within one
edit. Neighbours in a sorted list begin alike, so the rows for what they share
are kept, and when all cells of a row exceed one edit, every word with that
beginning is passed over.

No task gets the whole vocabulary. An edit touches one place of a word, so two
words one edit apart agree on all but one of their two-letter parts. Words
meet in a list for each part left out, with all others of about their length
that agree on the rest; what two letters can differ in bounds the list.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import id_and_text, materialize

LETTERS = re.compile("[a-zÀ-ÿ]+")
NO_LETTER = re.compile("[^a-zÀ-ÿ]")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Fewest letters and occurrences of a word, and how many times as frequent its right form must be.
MIN_LETTERS = 6
MIN_COUNT = 5
TIMES = 5
#: Characters of a text read at once, and different words that a task counts before it hands them on.
PIECE = 1_000_000
HELD_WORDS = 300_000
#: Letters of the parts of which two near words may differ in one.
PART = 2
#: One in so many words of a text loses a letter (see :func:`word_counts`).
SLIP = 199


def _letter_runs(text: str) -> Iterator[list[str]]:
    """The runs of letters of a lower-case text, some at a time."""
    begin = 0
    while begin < len(text):
        gap = NO_LETTER.search(text, begin + PIECE)
        end = gap.start() if gap else len(text)
        yield LETTERS.findall(text, begin, end)
        begin = end


def _count_words(slip: int | None, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            ids = batch.column(0).cast(pa.string()).to_pylist()
            for doc_id, text in zip(ids, batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for runs in _letter_runs((text or b"").translate(LOWER).decode()):
                    for word, times in Counter(runs).items():
                        if len(word) < least:
                            continue
                        if slip and not (draw := crc32(word.encode(), start)) % slip:
                            at = draw % len(word)
                            word = word[:at] + word[at + 1 :]
                        counts[word] += times
                    if len(counts) > HELD_WORDS:
                        yield counted()
        yield counted()

    return run


def word_counts(
    docs: DataFrame, slip: int | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(word, n)``: the words of all texts with at least six letters and five occurrences.

    Words are runs of Latin letters, A-Z in lower case. With ``slip``, about
    one in so many words of a text loses a letter everywhere in that text, as
    writers' mistakes do: the hash of ``<doc_id>:<word>`` decides which word
    and which letter, so that every run makes the same mistakes. Null and
    empty texts have no words; repeated rows count as often as they come.
    """
    rows = id_and_text(docs, doc_id, text).mapInArrow(_count_words(slip, MIN_LETTERS), "word string, n bigint")
    words = rows.filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= MIN_COUNT)


def _lists(word: Column) -> Column:
    """The lists in which a word meets those near it: the shorter word's length, the part left out, and a key."""

    def of_length(size: Column) -> Column:
        parts = F.sequence(F.lit(0), F.ceil(size / PART).cast("int") - 1)
        begins = lambda part: F.substr(word, F.lit(1), part * PART)
        rest = lambda part: F.greatest(size - (part + 1) * PART, F.lit(0))
        ends = lambda part: F.when(rest(part) > 0, F.right(word, rest(part))).otherwise("")
        key = lambda part: F.xxhash64(size, part, begins(part), ends(part))
        return F.transform(parts, lambda part: F.struct(key(part).alias("key"), size.alias("size"), part.alias("part")))

    length = F.length(word)
    return F.when(length > 1, F.concat(of_length(length), of_length(length - 1))).otherwise(of_length(length))


def common_beginning(a: str, b: str) -> int:
    """How many letters two words begin with alike."""
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return i
    return min(len(a), len(b))


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """All ordered pairs of places in a sorted list of different words that are one edit apart."""
    alike = [0, *map(common_beginning, words, words[1:])]
    for own, word in enumerate(words):
        padded = f"\0{word}\0\0\0"
        # Edits between the first r letters of the word at hand and the first r - 1, r and r + 1 of this one.
        rows = [(2, 0, 1)]
        at = 0
        while at < len(words):
            other = words[at]
            del rows[alike[at] + 1 :]
            before, same, after = rows[-1]
            for r in range(len(rows), len(other) + 1):
                letter = other[r - 1]
                new_before = min(before + (letter != padded[r - 1]), same + 1)
                new_same = min(same + (letter != padded[r]), after + 1, new_before + 1)
                after = min(after + (letter != padded[r + 1]), new_same + 1)
                before, same = new_before, new_same
                if before > 1 and same > 1 and after > 1:
                    at = bisect_left(words, other[:r] + "\U0010ffff", at + 1)
                    break
                rows.append((before, same, after))
            else:
                longer = len(word) - len(other)
                if (same if not longer else after if longer == 1 else before if longer == -1 else 2) == 1:
                    yield own, at
                at += 1


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def of_list(rows: pa.Table) -> Iterator[tuple[str, str, int]]:
        size, part = rows["size"][0].as_py(), rows["part"][0].as_py()
        counts = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))
        words = sorted(counts)
        for i, j in one_edit_apart(words):
            word, near = words[i], words[j]
            # Where they first differ names the one list that counts, if a pair meets in several.
            place = min(common_beginning(word, near), size - 1) // PART
            if min(len(word), len(near)) == size and place == part:
                yield word, near, counts[near]

    waiting: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
        keys = rows["key"].to_numpy()
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        begins = np.concatenate(([0], ends))
        found = [p for i in np.flatnonzero(np.diff(begins) > 1) for p in of_list(rows.slice(begins[i], begins[i + 1] - begins[i]))]
        waiting = rows.slice(begins[-1])
        yield _as_batch(found)
    if waiting is not None and len(waiting) > 1:
        yield _as_batch(list(of_list(waiting)))


def _as_batch(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: for each word of ``(word, n)`` all those one edit away, in both directions."""
    members = words.select("word", "n", F.inline(_lists(F.col("word"))))
    lists = members.repartition("key").sortWithinPartitions("key")
    return lists.mapInArrow(_pairs, "word string, near string, near_n bigint")


def _roots(forms: DataFrame, greatest: int) -> DataFrame:
    """``(word, root)``: the last form that forms lead to, from ``(word, form)``.

    Each form is ``TIMES`` as frequent as the word before it, so the greatest
    count bounds the way; each round doubles what is covered of it.
    """
    longest = max(1.0, math.log(max(greatest, 1) / MIN_COUNT, TIMES)) if greatest > MIN_COUNT else 1.0
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = materialize(roots)
    return roots


def variants(words: DataFrame) -> DataFrame:
    """Each word with its right form: ``(word, form, root, n, n_near, form_n)``, from ``(word, n)``.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent
    of them (of equals the first in code-point order) if it is at least five
    times as frequent as the word, else null. ``root`` is where forms lead in
    the end, the word itself if it has none. No words give no rows.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    form_n = -F.col("best.less")
    right = F.coalesce(form_n >= TIMES * F.col("n"), F.lit(False))
    named = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(right, F.col("best.near")).alias("form"),
        F.when(right, form_n).alias("form_n"),
    )
    named = materialize(named)
    greatest = named.agg(F.max("n")).first()[0] or 0
    roots = _roots(named.filter("form is not null"), greatest)
    found = named.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
