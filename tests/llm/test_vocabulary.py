"""Spelling variants and collocations against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tradesentry.llm import phrases, spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_words_one_edit_apart():
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(250)}
    words = sorted(words)
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if edits(a, b) == 1}
    assert set(spelling.one_edit_apart(words)) == want


def test_variants_match_brute_force(spark):
    draw = random.Random(4)
    words = {}
    for stem in ("document", "aaaaaa", "straße", "überall", "collect"):
        words[stem] = 5000
        for _ in range(40):
            known, at = draw.choice(list(words)), draw.randint(0, 8)
            word = known[:at] + draw.choice(["", "a", "é", "st"]) + known[at + draw.randint(0, 1) :]
            words.setdefault(word, max(5, words[known] // draw.randint(1, 12)))
    words = {w: n for w, n in words.items() if len(w) >= 6}
    near = {w: [v for v in words if edits(w, v) == 1] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near.items()}
    form = {w: f if f and words[f] >= 5 * words[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert len({w for w in words if form[w] and form[form[w]]}) > 3
    found = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n bigint"))
    assert {tuple(r) for r in found.collect()} == want


def test_words_are_counted_over_whole_texts(make_docs, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 50)
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = ["Straßen-ÜBERall, straßen 1überall " * 30, None, "", "x" * 5000, "short word " * 9, "x" * 5000]
    found = spelling.word_counts(make_docs([*texts, *["x" * 5000] * 3]))
    assert {tuple(r) for r in found.collect()} == {("straßen", 60), ("Überall", 30), ("überall", 30), ("x" * 5000, 5)}
    none = make_docs(texts).limit(0)
    assert spelling.variants(spelling.word_counts(none)).count() == 0


def brute_collocations(rows, top):
    counts, totals, want = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(n)), strict=False))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= 30 and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * found[p[i:j]]}
        ranked = []
        for phrase, a in often.items():
            if phrase not in inside:
                cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            want.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return want


@pytest.mark.parametrize("top,stretch,burst", [(2000, 1_000_000, 2000), (7, 40, 3)])
def test_collocations_match_brute_force(make_docs, monkeypatch, top, stretch, burst):
    monkeypatch.setattr(phrases, "STRETCH", stretch)
    monkeypatch.setattr(phrases, "BURST", burst)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 5 * burst)
    monkeypatch.setattr(phrases, "HELD_ROWS", burst)
    monkeypatch.setattr(phrases, "HELD_WORDS", 2 * burst)
    draw = random.Random(6)
    words = ["New", "york", "city", "ÉTÉ", "x", "x", "of", "the", "a\tb"]
    ends = [" ", " ", " ", "  ", ", ", ".\n", "\t"]
    texts = ["".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randint(0, 300))) for _ in range(40)]
    texts += [None, "", "new york city hall. " * 50, "x " * 400]
    langs = [draw.choice(["en", "fr", None]) for _ in texts]
    found = {tuple(r) for r in phrases.collocations(make_docs(texts, langs=langs), top).collect()}
    assert found == brute_collocations(zip(langs, texts, strict=True), top) and len(found) > 10


def test_phrases_are_handed_on_packed(make_docs):
    # Made-up texts with 3,000 frequent phrases, which share most of their words.
    texts = [" ".join(f"new york street {i} ." for i in range(1000))] * 30
    runs = phrases._phrase_counts(np.full(1 << (phrases.BITMAP - 3), 255, np.uint8))(_arrow(texts))
    found = {r["phrase"]: r["a"] for r in phrases.phrase_counts(make_docs(texts)).collect()}
    assert len(found) > 3000 and found["new york street 7"] == 30 and found["new york"] == 30_000
    assert sum(map(len, runs)) <= phrases.DEALT < len(found) / 2


def _arrow(texts):
    columns = [pa.array(["en"] * len(texts)), pa.array([1] * len(texts), pa.int64()), pa.array(texts)]
    yield pa.RecordBatch.from_arrays(columns, ["lang", "label", "text"])


def test_no_documents_have_no_collocations(make_docs):
    assert phrases.collocations(make_docs(["a b"]).limit(0)).count() == 0
