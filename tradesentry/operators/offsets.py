"""Where consumer groups resume after a stop, how much they still have to read, and which offsets are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are counted in buckets of this many consecutive offsets, so a
# resume point only needs the offsets of its own bucket in detail.
OFFSET_BUCKET = 1 << 16


def resume_points(commits: DataFrame, log_records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per consumer group and topic partition: resume offset, pending messages, last offset.

    A group is considered for every partition of a topic it has committed at
    least once. It resumes at its latest commit (greatest ``committed_at``,
    then greatest offset), or at the partition's first offset if it never
    committed there. ``pending`` counts distinct offsets at or after that
    point: whole buckets of offsets above the resume point come from a
    per-bucket histogram, and only the resume point's own bucket is matched
    offset by offset, so no step pairs every offset with every group.
    """
    offsets = log_records.select("topic", "kafka_partition", "kafka_offset").distinct()
    offsets = offsets.withColumn("bucket", F.floor(F.col("kafka_offset") / F.lit(bucket)).cast("bigint"))
    histogram = offsets.groupBy("topic", "kafka_partition", "bucket").agg(F.count(F.lit(1)).alias("n"))
    ends = offsets.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset")
    )
    latest = commits.groupBy("consumer_group", "topic", "kafka_partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed")
    )
    groups = commits.select("consumer_group", "topic").distinct()
    points = (
        groups.join(ends, "topic")
        .join(latest, ["consumer_group", "topic", "kafka_partition"], "left")
        .withColumn("start_offset", F.coalesce("committed", "first_offset"))
        .withColumn("start_bucket", F.floor(F.col("start_offset") / F.lit(bucket)).cast("bigint"))
    )
    above = (
        points.join(histogram, ["topic", "kafka_partition"])
        .filter(F.col("bucket") > F.col("start_bucket"))
        .groupBy("consumer_group", "topic", "kafka_partition")
        .agg(F.sum("n").alias("above"))
    )
    within = (
        points.join(
            offsets.withColumnRenamed("bucket", "start_bucket"), ["topic", "kafka_partition", "start_bucket"]
        )
        .filter(F.col("kafka_offset") >= F.col("start_offset"))
        .groupBy("consumer_group", "topic", "kafka_partition")
        .agg(F.count(F.lit(1)).alias("within"))
    )
    keys = ["consumer_group", "topic", "kafka_partition"]
    return (
        points.join(above, keys, "left")
        .join(within, keys, "left")
        .select(
            *keys,
            "start_offset",
            (F.coalesce("above", F.lit(0)) + F.coalesce("within", F.lit(0))).cast("bigint").alias("pending"),
            "last_offset",
        )
    )


def unbroken_ranges(log_records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Ranges of offsets without a gap per topic partition, and how many offsets are missing before each.

    Offsets are put in order within buckets, so no task sorts a whole topic
    partition; what is joined up across buckets afterwards are ranges.
    """
    place = ["topic", "kafka_partition"]
    span = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    held = log_records.groupBy(*place, "kafka_offset").agg(
        F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts")
    )
    held = held.withColumn("bucket", F.floor(F.col("kafka_offset") / F.lit(bucket)))
    rank = F.row_number().over(Window.partitionBy(*place, "bucket").orderBy("kafka_offset"))
    pieces = held.withColumn("run", F.col("kafka_offset") - rank).groupBy(*place, "bucket", "run").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"), *span
    )
    ordered = Window.partitionBy(*place).orderBy("first_offset")
    absent = F.col("first_offset") - F.lag("last_offset").over(ordered) - 1
    pieces = pieces.withColumn("absent", F.coalesce(absent, F.lit(0)))
    pieces = pieces.withColumn("range", F.sum((F.col("absent") > 0).cast("long")).over(ordered))
    ranges = pieces.groupBy(*place, "range").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max("absent").alias("missing_before"),
        *span,
    )
    messages = F.col("last_offset") - F.col("first_offset") + 1
    return ranges.select(
        *place, "first_offset", "last_offset", messages.alias("messages"), "missing_before", "first_ts", "last_ts"
    )


# Arrival seconds and offsets of a topic partition that one task orders at a time.
_MINUTE = 60_000_000
_OFFSETS = 65_536
_PARTITION = ["topic", "kafka_partition"]


def _up_to(log: DataFrame, times: DataFrame) -> DataFrame:
    """The greatest offset that had arrived by each of ``times``: ``(topic, kafka_partition, at, end_offset)``."""
    when = F.unix_micros("at")
    events = log.select(*_PARTITION, F.col("kafka_ts").alias("at"), F.col("kafka_offset").alias("offset"), F.lit(False).alias("asked"))
    events = events.unionByName(times.select(*_PARTITION, "at", F.lit(None).cast("bigint").alias("offset"), F.lit(True).alias("asked")))
    events = events.withColumns({"micros": when, "minute": F.floor(when / _MINUTE)})
    before = Window.partitionBy(*_PARTITION).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = events.groupBy(*_PARTITION, "minute").agg(F.max("offset").alias("greatest"), F.max("asked").alias("wanted"))
    minutes = minutes.withColumn("earlier", F.max("greatest").over(before)).filter("wanted")
    within = Window.partitionBy(*_PARTITION, "minute").orderBy("micros").rangeBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("within", F.max("offset").over(within)).filter("asked").distinct()
    found = found.join(minutes, [*_PARTITION, "minute"])
    return found.select(*_PARTITION, "at", F.greatest("within", "earlier").alias("end_offset"))


def _places(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """For each of ``offsets``, how many smaller ones the log holds, and when the next one from there on arrived.

    ``(topic, kafka_partition, offset, smaller, arrived)``; ``arrived`` is null after the last message.
    """
    held = log.groupBy(*_PARTITION, F.col("kafka_offset").alias("offset")).agg(F.min("kafka_ts").alias("ts"))
    events = held.withColumn("held", F.lit(1)).unionByName(
        offsets.select(*_PARTITION, "offset", F.lit(None).cast("timestamp").alias("ts"), F.lit(0).alias("held")).distinct()
    )
    message = F.when(F.col("held") == 1, F.struct("offset", "ts"))
    events = events.withColumns({"block": F.floor(F.col("offset") / _OFFSETS), "message": message})
    # What follows is looked up from the end: a frame that reaches the end of its group is read again for every row.
    order = Window.partitionBy(*_PARTITION)
    before, after = (order.orderBy(at).rowsBetween(Window.unboundedPreceding, -1) for at in ("block", F.desc("block")))
    blocks = events.groupBy(*_PARTITION, "block").agg(
        F.sum("held").alias("n"), F.min("message").alias("first"), F.min("held").alias("least")
    )
    blocks = blocks.withColumns(
        {
            "earlier": F.coalesce(F.sum("n").over(before), F.lit(0)),
            "later": F.min("first").over(after),
        }
    ).filter("least = 0")
    within = Window.partitionBy(*_PARTITION, "block")
    smaller = within.orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    onwards = within.orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, 0)
    found = events.withColumns(
        {
            "smaller": F.coalesce(F.sum("held").over(smaller), F.lit(0)),
            "next": F.min("message").over(onwards),
        }
    ).filter("held = 0")
    found = found.join(blocks.select(*_PARTITION, "block", "earlier", "later"), [*_PARTITION, "block"])
    return found.select(
        *_PARTITION, "offset", (F.col("smaller") + F.col("earlier")).alias("smaller"), F.coalesce("next", "later")["ts"].alias("arrived")
    )


def commit_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """How far each consumer group was behind the log at each of its commits.

    ``pending`` counts the different offsets from the committed one to the
    last that had arrived; ``waiting_seconds`` is how long the first of them
    had waited. Topic partitions are cut by minute and by blocks of offsets, so
    no task orders a whole one.
    """
    log = log.select(*_PARTITION, "kafka_offset", "kafka_ts")
    keys = ["consumer_group", *_PARTITION, "committed_at"]
    commits = commits.groupBy(*keys).agg(F.max("committed_offset").alias("committed_offset"))
    ends = _up_to(log, commits.select(*_PARTITION, F.col("committed_at").alias("at")).distinct())
    commits = commits.join(ends.withColumnRenamed("at", "committed_at"), [*_PARTITION, "committed_at"], "left").checkpoint()
    after = (F.col("end_offset") + 1).alias("offset")
    asked = commits.select(*_PARTITION, F.col("committed_offset").alias("offset"))
    asked = asked.unionByName(commits.filter("end_offset is not null").select(*_PARTITION, after))
    places = _places(log, asked).checkpoint()
    first = places.select(*_PARTITION, F.col("offset").alias("committed_offset"), F.col("smaller").alias("done"), "arrived")
    last = places.select(*_PARTITION, (F.col("offset") - 1).alias("end_offset"), F.col("smaller").alias("all"))
    found = commits.join(first, [*_PARTITION, "committed_offset"], "left").join(last, [*_PARTITION, "end_offset"], "left")
    pending = F.greatest(F.coalesce(F.col("all") - F.col("done"), F.lit(0)), F.lit(0)).cast("bigint")
    waited = F.floor((F.unix_micros("committed_at") - F.unix_micros("arrived")) / 1_000_000)
    return found.withColumn("pending", pending).select(
        *keys, "committed_offset", "end_offset", "pending", F.when(F.col("pending") > 0, waited).alias("waiting_seconds")
    )
