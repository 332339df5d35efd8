"""Data-quality views of the message log: routing mix, throughput, lag, copies.

These read the raw log table (``record_id, topic, kafka_partition,
kafka_offset, record_key, value, kafka_ts``) or the requests derived from it.
Redelivered copies share a ``record_id`` and are identical rows; every count
here is over distinct ``record_id``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradesentry.defaults import LOG_TYPES
from tradesentry.functions.text import one_object, sent_as_text
from tradesentry.operators.envelopes import SECTION_NAMES, keep_rows

_CORRUPT = "_corrupt_record"
_TYPE_ONLY = T.StructType([T.StructField("logTypeName", T.StringType()), T.StructField(_CORRUPT, T.StringType())])


def log_type(text: Column) -> Column:
    """``logTypeName`` exactly as sent; null when it is no string or the text is not a JSON object."""
    env = F.from_json(text, _TYPE_ONLY, {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})
    usable = env.isNotNull() & env[_CORRUPT].isNull() & one_object(text)
    return F.when(usable, sent_as_text(text, "logTypeName", env["logTypeName"]))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (negative when ahead)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def log_type_mix(log_records: DataFrame) -> DataFrame:
    """Messages per topic, log type and hour of arrival, with whether the type routes."""
    typed = log_records.select(
        "record_id",
        "topic",
        F.date_trunc("hour", "kafka_ts").alias("arrival_hour"),
        log_type(F.col("value")).alias("log_type"),
    )
    once = typed.distinct()
    return (
        once.groupBy("topic", "log_type", "arrival_hour")
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("routed", F.coalesce(F.col("log_type").isin(*LOG_TYPES), F.lit(False)))
        .select("topic", "log_type", "arrival_hour", "messages", "routed")
    )


def partition_throughput(log_records: DataFrame) -> DataFrame:
    """Messages, bytes and keyless messages per topic partition and arrival minute."""
    once = log_records.select(
        "record_id",
        "topic",
        "kafka_partition",
        F.date_trunc("minute", "kafka_ts").alias("arrival_minute"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("bytes"),
        F.col("record_key").isNull().alias("keyless"),
    ).distinct()
    return once.groupBy("topic", "kafka_partition", "arrival_minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_if("keyless").alias("keyless"),
    )


def dedupe_redeliveries(log_records: DataFrame) -> DataFrame:
    """One row per ``record_id`` with its position in the log and the number of copies."""
    return log_records.groupBy("record_id", "topic", "kafka_partition", "kafka_offset", "kafka_ts").agg(
        F.count(F.lit(1)).alias("copies")
    )


def duplicate_payloads(log_records: DataFrame) -> DataFrame:
    """Distinct messages whose payload text is byte-identical (producer retries).

    Payloads are first compared by a SHA-256 digest and length, so the wide
    shuffle moves 40 bytes per message instead of its text. Only messages
    whose digest repeats are then grouped by their exact text, which keeps
    the result exact even if two different payloads ever shared a digest.
    """
    present = log_records.filter(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
    digests = present.select(
        "record_id",
        F.sha2("value", 256).alias("digest"),
        F.octet_length("value").alias("size"),
    ).distinct()
    repeated = (
        digests.groupBy("digest", "size").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).drop("n")
    )
    candidates = present.select(
        "record_id", "kafka_ts", "value", F.sha2("value", 256).alias("digest"), F.octet_length("value").alias("size")
    ).join(repeated, ["digest", "size"], "left_semi")
    once = candidates.select("record_id", "kafka_ts", "value").distinct()
    return (
        once.groupBy("value")
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.sort_array(F.collect_list("record_id")).alias("record_ids"),
            F.count(F.lit(1)).alias("copies"),
            F.min("kafka_ts").alias("first_kafka_ts"),
            F.max("kafka_ts").alias("last_kafka_ts"),
        )
        .filter(F.col("copies") >= 2)
        .drop("value")
    )


def late_records(requests: DataFrame, late_after: int = 300, ahead_by: int = 60) -> DataFrame:
    """Requests logged more than ``late_after`` s before arrival, or over ``ahead_by`` s after it."""
    lagged = requests.filter(F.col("event_time").isNotNull()).withColumn(
        "lag_seconds", lag_seconds(F.col("kafka_ts"), F.col("event_time"))
    )
    kind = F.when(F.col("lag_seconds") > late_after, F.lit("late")).when(
        F.col("lag_seconds") < -ahead_by, F.lit("ahead")
    )
    return (
        lagged.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("record_id", "system", "cust_id", "event_time", "kafka_ts", "lag_seconds", "kind")
    )


def ingest_lag(requests: DataFrame) -> DataFrame:
    """Arrival lag per topic partition and arrival minute (needs ``topic`` and ``kafka_partition``)."""
    return (
        requests.filter(F.col("event_time").isNotNull())
        .withColumn("lag", lag_seconds(F.col("kafka_ts"), F.col("event_time")))
        .groupBy("topic", "kafka_partition", F.date_trunc("minute", "kafka_ts").alias("arrival_minute"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.max("lag").alias("max_lag_seconds"),
            F.avg("lag").alias("avg_lag_seconds"),
        )
    )


def flatten_fields(parsed: DataFrame) -> DataFrame:
    """``(record_id, section, field, value)`` for every field of every JSON-object message.

    ``parsed`` is a log table with the ``env`` column of
    :func:`tradesentry.operators.envelopes.parse_sections`. Extra columns
    named in the result (such as ``log_type`` and ``arrival_day``) are kept. A
    field that a message repeats gives a row for each different value.
    """
    sections = F.array(
        *[F.struct(F.lit(name).alias("section"), F.col(f"env.{name}").alias("fields")) for name in SECTION_NAMES]
    )
    keep = [c for c in parsed.columns if c not in ("env", "value")]
    # A message that is not a JSON object has a null env and yields no
    # sections; inline of a null array emits nothing, so no filter (which
    # Catalyst would push into the parse) is needed.
    sections = F.when(F.col("env").isNotNull(), sections)
    per_section = parsed.select(*keep, F.inline(sections))
    fields = F.array_distinct(F.map_entries("fields"))
    return per_section.select(*keep, "section", F.inline(fields).alias("field", "value"))


def field_presence(parsed: DataFrame) -> DataFrame:
    """Share of parsable messages carrying each field, per log type and arrival day.

    ``parsed`` has ``record_id, log_type, arrival_day`` and the parsed
    ``env``. Repeated messages are dropped while each is one row with the names
    of its fields, and messages with the same names are counted together before
    those are told apart. Each also counts once without a field, for the total.
    """
    kind = ["log_type", "arrival_day"]
    names = [F.array_distinct(F.map_keys(f"env.{section}")).alias(section) for section in SECTION_NAMES]
    named = parsed.select("record_id", *kind, *names, F.col("env").isNotNull().alias("usable"))
    once = keep_rows(named, F.col("usable")).distinct()
    alike = once.groupBy(*kind, *SECTION_NAMES).agg(F.count(F.lit(1)).alias("messages"))

    def pair(section: Column, field: Column) -> Column:
        return F.struct(section.alias("section"), field.alias("field"))

    nothing = F.lit(None).cast("string")
    fields = [F.array(pair(nothing, nothing)), *[F.transform(s, partial(pair, F.lit(s))) for s in SECTION_NAMES]]
    counted = alike.select(*kind, "messages", F.inline(F.flatten(F.array_compact(F.array(*fields)))))
    counted = counted.groupBy(*kind, "section", "field").agg(F.sum("messages").alias("messages"))
    total = F.max(F.when(F.col("section").isNull(), F.col("messages"))).over(Window.partitionBy(*kind))
    shares = counted.withColumn("share", F.col("messages") / total)
    return shares.filter(F.col("section").isNotNull()).select(*kind, "section", "field", "messages", "share")


def day_label_mismatch(requests: DataFrame) -> DataFrame:
    """Requests whose logged day differs from the date of their time, per system and day pair."""
    return (
        requests.filter(F.col("event_time").isNotNull() & F.col("log_date").isNotNull())
        .withColumn("event_date", F.to_date("event_time"))
        .filter(F.col("log_date") != F.col("event_date"))
        .groupBy("system", "log_date", "event_date")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("cust_id").alias("customers"))
    )
