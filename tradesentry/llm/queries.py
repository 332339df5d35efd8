"""The document operators applied to the tables of a folder, with digests of what they return."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.llm import (
    bpe,
    chat,
    credentials,
    exact_dedup,
    host_quality,
    language,
    mixing,
    near_dedup,
    phrases,
    spelling,
    toxicity,
    url_filter,
    warc,
)
from tradesentry.llm.tables import id_bucket, join_checked, materialize, read
from tradesentry.session import checkpoint_dir

#: Rules for hosts and paths.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judged_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, and whether its own rules and its source let it stay."""
    return host_quality.judge(read(spark, tables_dir, "documents")).withColumnRenamed("host", "source")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, from labels of four fifths of the ids."""
    docs = read(spark, tables_dir, "documents")
    held_out = id_bucket("doc_id", 5) == 0
    labels = read(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    fitted = toxicity.fit(docs.select("doc_id", "text").filter(~held_out).join(labels, "doc_id"))
    found = toxicity.score(docs, fitted)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from labels of three quarters of the ids."""
    docs = read(spark, tables_dir, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = language.predict(docs, language.fit(docs.select("doc_id", "text", "lang").filter(~held_out), pieces))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge(read(spark, tables_dir, "pages"), rules)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def found_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in each document: counts by kind, all spans, and a digest of those that patterns find."""
    docs = read(spark, tables_dir, "documents")
    found = credentials.find(docs, credentials.fit(docs))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in credentials.KINDS]
    counts = [n.cast("bigint").alias(f"n_{k}") for n, k in zip(counts, credentials.KINDS, strict=True)]
    base = F.filter("spans", lambda s: s["kind"] != credentials.LIKE)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of the conversations with its repaired role, as it is rendered."""
    return chat.format_chats(read(spark, tables_dir, "conversations"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text, and the text's digest."""
    docs = read(spark, tables_dir, "documents")
    groups = materialize(exact_dedup.duplicates(docs))
    text = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return join_checked(text, groups, "doc_id", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of each document under links of 85 % of three-word runs."""
    found = near_dedup.near_duplicates(read(spark, tables_dir, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sized = mixing.sized(read(spark, tables_dir, "documents"))
    planned = mixing.plan(sized)
    sizes, goal = planned[2:]
    known = spark.createDataFrame(
        [([s], n, goal[s]) for s, n in sizes.items()], "sources array<string>, source_size bigint, target double"
    )
    taken = join_checked(mixing.copies(sized, planned), known, "sources", "left")
    return taken.select(
        "doc_id",
        F.col("sources")[0].alias("source"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text decoded from them."""
    vocabulary = bpe.Vocabulary.load(vocabulary_path())
    coded = bpe.round_trip(read(spark, tables_dir, "documents"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mined_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives of all pages hold, read back from them: each payload's size and digest, and who refers to whom.

    Sizes and digests are those of the payloads as they were read; a page that
    refers to another one's payload takes them from its headers.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    warc.write(warc.pages_to_records(read(spark, tables_dir, "pages")), folder)
    page = lambda c: F.nullif(F.replace(F.col(c), F.lit("urn:page:"), F.lit("")), F.lit("")).cast("bigint")
    columns = ["record_id", "record_type", "refers_to"]
    held = warc.read(spark, folder, [*columns, "payload"]).filter("record_type = 'response'")
    held = held.select(*columns, F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    again = warc.read(spark, folder, [*columns, "payload_bytes", "payload_digest"]).filter("record_type = 'revisit'")
    return held.unionByName(again).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents with the frequent ones that they are misspellings of."""
    return spelling.variants(spelling.word_counts(read(spark, tables_dir, "documents"), slip=spelling.SLIP))
