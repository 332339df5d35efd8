"""Exact and near deduplication against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tradesentry.llm import exact_dedup, near_dedup, tables

ODD = [None, "", "", " ", "one", "One", "one ", "a b", "a b", "é" * 3000, "é" * 3000, "é" * 2999 + "e"]


def test_exact_groups_match_brute_force(make_docs, prose):
    texts = ODD + prose(40, 40, 300) * 3
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    want = {(i, max(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    docs = make_docs(texts)
    assert {tuple(r) for r in exact_dedup.duplicates(docs).collect()} == want
    kept = exact_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_exact_with_clashing_columns_missing_ids_and_no_rows(spark):
    rows = [(1, "x", 5, "k"), (2, "x", 6, "l"), (None, "x", 7, "m"), (2, "x", 6, "l")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int, keep_id string")
    assert {tuple(r) for r in exact_dedup.duplicates(docs).collect()} == {(1, 2, 3), (2, 2, 3)}
    assert sorted(str(r["doc_id"]) for r in exact_dedup.keep_one(docs).collect()) == ["2", "None"]
    assert exact_dedup.duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows_broadcast", [200_000, 1])
def test_no_text_is_lost_when_ids_repeat(spark, prose, monkeypatch, rows_broadcast):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", rows_broadcast)
    a, b, c = prose(60, 70, 80)
    docs = spark.createDataFrame([(1, a), (1, b), (2, a), (3, c), (3, c)], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in exact_dedup.keep_one(docs).collect()) == sorted([(1, b), (2, a), (3, c)])
    assert sorted(tuple(r) for r in near_dedup.keep_one(docs).collect()) == sorted([(1, a), (1, b), (3, c)])


def test_keys_too_many_to_broadcast_still_narrow_the_rows(make_docs, prose, monkeypatch):
    texts = [f"{i:04d} {t}" for i, t in enumerate(prose(*[40] * 60))] + prose(*[50] * 20, seed=3) * 2
    docs = make_docs(texts)
    want = {tuple(r) for r in exact_dedup.duplicates(docs).collect()}
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    assert {tuple(r) for r in exact_dedup.duplicates(docs).collect()} == want and len(want) == 40
    assert exact_dedup._hashed(docs, "doc_id", "text").count() == 40


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_joins_with_a_bitmap_equal_plain_ones(spark, monkeypatch, how):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    left = spark.range(200).selectExpr("id % 90 as k", "id as v").unionByName(spark.range(1).selectExpr("null as k", "id as v"))
    small = spark.range(0, 400, 3).selectExpr("id as k", "-id as w")
    found, plain = tables.join_checked(left, small, "k", how), left.join(small, "k", how)
    assert found.columns == plain.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else frozenset([tuple(words)] if words else [])


def brute_components(texts, size, percent):
    sets = [shingle_set(t, size) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= percent * (len(a) + len(sets[j]) - common) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {(i, len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size,percent,block", [(3, 85, 500), (5, 80, 500), (3, 85, 4)])
def test_near_components_match_brute_force(make_docs, prose, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    draw = random.Random(5)
    texts = [*ODD, "one two", "ONE two", *prose(60, 90, 200, 30)]
    for base in prose(80, 160, 50, seed=2):
        for _ in range(25):
            words = base.split()
            for _ in range(draw.randint(0, 5)):
                words[draw.randrange(len(words))] = draw.choice(["new", "other", "third"])
            texts.append(" ".join(words))
    found = near_dedup.near_duplicates(make_docs(texts), size, percent)
    assert {tuple(r) for r in found.collect()} == brute_components(texts, size, percent)


def test_near_keeps_columns_and_takes_no_rows(make_docs, prose):
    text = prose(100)[0]
    docs = make_docs([text, text + " end", None, "", "short"]).withColumnRenamed("lang", "bands")
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_tell_how_similar_sets_are():
    draw = np.random.default_rng(1)
    numbers = draw.integers(0, 2**63, 1200).astype(np.uint64)
    sketches = near_dedup.odd_sketches(near_dedup.min_hashes([numbers[:1000], numbers[50:1050], numbers[:500]], 512))
    apart = np.bitwise_count(sketches[0] ^ sketches[1:]).sum(1)
    estimated = 1 + near_dedup.BITS / (4 * near_dedup.SAMPLES) * np.log(1 - 2 * apart / near_dedup.BITS)
    assert abs(estimated[0] - 950 / 1050) < 0.05
    assert apart[1] > near_dedup.most_different(85)
