"""Prepare a training corpus from the documents table.

The stages run in order; each gets what the one before it kept:

1. ``quality rules`` drops documents that break a rule, or come from a source whose documents mostly do.
2. ``exact duplicates`` keeps one document of each text.
3. ``near duplicates`` keeps one document of each group that shares most five-word runs.
4. ``source mix`` takes documents, some of them repeatedly, until each source has its target weight.
5. ``tokens`` encodes the texts and decodes them again.

Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradesentry.llm import bpe, exact_dedup, host_quality, mixing, near_dedup
from tradesentry.llm.queries import vocabulary_path
from tradesentry.llm.tables import read
from tradesentry.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return host_quality.keep_good(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.keep_one(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them; a repeated document repeats its row."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, tokens, decoded)``: the token ids of each text, and the text they stand for."""
    # Workers still hold memory from the earlier stages, so this one remembers fewer words.
    return bpe.round_trip(docs, bpe.Vocabulary.load(vocabulary_path()), remembered=100_000)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage; what the others keep is written to the shared checkpoint folder."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        written = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return STAGES[-1][1](spark, docs, sf_dir)
