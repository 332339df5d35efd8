"""Small documents tables for the tests of the document operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

FIELDS = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, with ids from 0 on; sources may be given."""

    def make(texts, sources=None, langs=None):
        sources = sources or ["a"] * len(texts)
        langs = langs or ["en"] * len(texts)
        rows = list(zip(range(len(texts)), texts, langs, sources, strict=True))
        return spark.createDataFrame(rows, FIELDS)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up texts of the given numbers of words."""

    def write(*lengths, seed=1, stems=("ka", "lo", "mi", "re", "tu", "van", "sol", "der")):
        draw = random.Random(seed)
        return [" ".join("".join(draw.choices(stems, k=draw.randint(1, 4))) for _ in range(n)) for n in lengths]

    return write
