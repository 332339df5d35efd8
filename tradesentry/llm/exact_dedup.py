"""Exact deduplication by progressive refinement.

Rows are told apart by the cheapest property first: the length of the text,
then a hash of its beginning, and only for rows that still share both with
another row the hash of the whole text. After each step the properties that
more than one row shares are written down; rows without them are done. If
they are too many to hand to every task, a bitmap of them is, which lets a few
more rows through. Texts are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import few, join_checked, materialize, may_meet, one_of_each

#: Characters hashed in the second step.
PREFIX = 256


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The key values that more than one row has."""
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return materialize(counted.filter("n > 1").drop("n"))


def _sharing(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows that have one of the shared keys, and perhaps a few others."""
    if few(shared):
        return rows.join(F.broadcast(shared), shared.columns, "left_semi")
    return may_meet(rows, shared, shared.columns).filter("_meets").drop("_meets")


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _hashed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Digests of all texts that may have an equal: ``(doc_id, digest)``."""
    rows = docs.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    rows = rows.withColumn("length", F.octet_length("text"))
    rows = _sharing(rows, _shared(rows, "length"))
    rows = rows.withColumn("beginning", F.xxhash64(F.substring("text", 1, PREFIX)))
    rows = _sharing(rows, _shared(rows, "length", "beginning"))
    return materialize(rows.select("doc_id", _digest("text").alias("digest")))


def duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows whose text another row has too: ``(doc_id, keep_id, group_size)``.

    Texts are equal when all their bytes are; null counts as the empty text.
    ``keep_id`` is the largest id of the group. Rows without an id take no
    part. Rows that repeat an id count as rows of the group. An empty table
    gives no rows.
    """
    hashed = _hashed(docs, doc_id, text)
    groups = hashed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = materialize(groups.filter("group_size > 1"))
    return join_checked(hashed, groups, "digest", "inner").select("doc_id", "keep_id", "group_size").distinct()


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row for each text, one with the largest id that the text has.

    Texts that share an id are told apart, so none is lost, and of rows that
    repeat both id and text one stays. Null counts as the empty text; rows
    without an id all stay.
    """
    rows = _hashed(docs, doc_id, text).groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    rows = materialize(rows)
    keep = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    keep = materialize(keep.filter("group_size > 1").drop("group_size"))
    judged = materialize(join_checked(rows, keep, "digest", "inner"))
    key = [F.col("doc_id").alias(doc_id), F.col("digest").alias("_digest")]
    dropped = judged.filter("doc_id != keep_id").select(key)
    repeated = judged.filter("doc_id = keep_id and rows > 1").select(key)
    kept = join_checked(docs.withColumn("_digest", _digest(text)), dropped, dropped.columns, "left_anti")
    return one_of_each(kept, repeated).select(*docs.columns)
