"""Publishing JSON envelopes keyed by customer to a topic or to text files.

Messages that must arrive once carry a number within their key. The target is
its own record of what was published: a run reads the numbers there and adds
what is missing, so it also completes a run that stopped halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PUBLISHED = "message_key string, message_no bigint, message string"


def publish_kafka(envelopes: DataFrame, servers: str, topic: str) -> None:
    """Write ``(message_key, message)`` rows to a Kafka topic (needs the Kafka connector)."""
    (
        envelopes.select(F.col("message_key").alias("key"), F.col("message").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_text(envelopes: DataFrame, path: str) -> None:
    """Write one line per message to text files in the new folder ``path``: its key, a tab and the message.

    A message without a key begins with the tab.
    """
    line = F.concat(F.coalesce("message_key", F.lit("")), F.lit("\t"), "message")
    envelopes.select(line.alias("value")).write.text(path)


def numbered(envelopes: DataFrame) -> DataFrame:
    """``envelopes`` with ``message_no``: the place of each message among those of its key, by time of arrival.

    Needs ``record_id`` and ``kafka_ts``. Messages are ordered an hour at a
    time and hours by their counts, so no task orders all messages of a key.
    """
    hour = F.floor(F.unix_seconds("kafka_ts") / 3600)
    keyed = envelopes.withColumn("_hour", hour)
    before = Window.partitionBy("message_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = keyed.groupBy("message_key", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    hours = hours.select(F.col("message_key").alias("_key"), F.col("_hour").alias("_h"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy("message_key", "_hour").orderBy("kafka_ts", "record_id"))
    placed = keyed.withColumn("_within", within)
    placed = placed.join(hours, placed["message_key"].eqNullSafe(hours["_key"]) & (placed["_hour"] == hours["_h"]))
    return placed.withColumn("message_no", F.col("_within") + F.col("_earlier")).drop("_hour", "_within", "_key", "_h", "_earlier")


def read_published(target: DataFrame) -> DataFrame:
    """``(message_key, message_no, message)`` from the lines that :func:`publish_missing` wrote."""
    return target.select(F.from_json("value", PUBLISHED).alias("m")).select("m.*")


def publish_missing(messages: DataFrame, path: str) -> None:
    """Add to the text files in ``path`` those numbered messages that are not there yet, one JSON object a line.

    One run at a time may publish to a folder.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], "value string").write.mode("append").text(path)
    there = read_published(spark.read.text(path)).select("message_key", "message_no").distinct()
    same = messages["message_key"].eqNullSafe(there["message_key"]) & (messages["message_no"] == there["message_no"])
    missing = messages.join(there, same, "left_anti")
    line = F.to_json(F.struct("message_key", "message_no", "message"), {"ignoreNullFields": "false"})
    missing.select(line.alias("value")).write.mode("append").text(path)
