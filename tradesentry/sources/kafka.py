"""Reading the log topics from Kafka into the raw log table shape.

Requires the Spark Kafka connector on the classpath. The rows match the
``log_records`` table: ``record_id`` is made of the message's position (topic,
partition, offset), which is what a redelivered copy repeats. Offsets that
the topics no longer hold stop the stream rather than being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.session import use_wall_clock

# The log topics of the four systems.
TOPICS = ("trade-applog", "kcbp-bizlog")


def payload(records: DataFrame) -> DataFrame:
    """Only the message text of Kafka source rows."""
    return records.select(F.col("value").cast("string").alias("value"))


def as_log_records(kafka: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Kafka source rows as ``(record_id, topic, kafka_partition, kafka_offset, record_key, value, kafka_ts)``.

    ``record_id`` holds the topic's place in ``topics``, the partition (16
    bits) and the offset (42 bits), so two messages never share one. New
    topics must be added at the end, at most 32 in all.
    """
    place = F.array_position(F.array(*map(F.lit, topics)), F.col("topic")) - 1
    position = F.shiftleft(place * 65536 + F.col("partition"), 42) + F.col("offset")
    return kafka.select(
        position.alias("record_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("kafka_ts"),
    )


def read_topics(
    spark: SparkSession,
    servers: str,
    topics: tuple[str, ...] = TOPICS,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the log topics, in the raw log table shape.

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's JSON of
    offsets per partition (such as the resume points of a consumer group).
    Offsets of a running query are kept in its checkpoint, not in the group.
    """
    use_wall_clock(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return as_log_records(reader.load(), topics)


def resume_offsets_json(points: DataFrame, group: str) -> str:
    """Kafka ``startingOffsets`` JSON for one consumer group from its resume points.

    ``points`` is the result of :func:`tradesentry.operators.offsets.resume_points`;
    it has one row per topic partition, so it is small and read once at start.
    """
    import json

    offsets: dict[str, dict[str, int]] = {}
    for row in points.filter(F.col("consumer_group") == group).collect():
        offsets.setdefault(row["topic"], {})[str(row["kafka_partition"])] = int(row["start_offset"])
    return json.dumps(offsets)
