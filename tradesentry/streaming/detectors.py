"""Continuous detectors with bounded state.

Rate alerts aggregate 30-second event-time windows under a watermark; the
per-day address and server sets aggregate day windows under a one-day
watermark, so a day's state is released once the stream has moved two days
past it. Both run in update mode: an alert is emitted again whenever its
counts change, under a stable ``alert_id`` receivers can deduplicate on.
Rows behind the watermark are dropped and counted in the query progress
(``numRowsDroppedByWatermark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradesentry.defaults import BURST_LIMIT, CLIENT_LIMIT, LC_FUNC, QC_FUNC, RATE_LIMIT, SERVER_LIMIT
from tradesentry.functions.times import day_label, second_label
from tradesentry.operators import envelopes

RATE_LATENESS = "10 minutes"
DAY_LATENESS = "1 day"


def stream_requests(raw_stream: DataFrame) -> DataFrame:
    """Usable requests of a streaming raw log table (the parse of :mod:`envelopes`)."""
    classified = envelopes.classify(raw_stream).select(*envelopes.REQUEST_COLUMNS, "reject_code")
    return envelopes.keep_rows(classified, F.col("reject_code") == 0).drop("reject_code")


def rate_alert_updates(
    requests: DataFrame,
    lateness: str = RATE_LATENESS,
    limit: int = RATE_LIMIT,
    lc_code: str = LC_FUNC,
    qc_code: str = QC_FUNC,
    max_ahead: str | None = "1 day",
) -> DataFrame:
    """Streaming rate alerts: windows whose counts exceed ``limit``, as they change.

    A request claiming a time more than ``max_ahead`` after its arrival is a
    clock error and is discarded before it can move the watermark. Copies of
    a message are dropped within the lateness bound.
    """
    timed = _plausible_times(requests, max_ahead)
    once = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["record_id"])
    rates = once.groupBy("system", "cust_id", F.window("event_time", "30 seconds").alias("w")).agg(
        F.min("event_time").alias("first_time"),
        F.count(F.lit(1)).alias("pv"),
        F.count_if(F.col("func_id") == F.lit(lc_code)).alias("lc"),
        F.count_if(F.col("func_id") == F.lit(qc_code)).alias("qc"),
    )
    return rates.filter(F.greatest("pv", "lc", "qc") > limit).select(
        F.concat_ws("|", F.lit("rate"), "system", "cust_id", second_label(F.col("w.start"))).alias("alert_id"),
        "system",
        "cust_id",
        F.col("w.start").alias("window_start"),
        "first_time",
        "pv",
        "lc",
        "qc",
    )


def _plausible_times(requests: DataFrame, max_ahead: str | None) -> DataFrame:
    with_time = requests.filter(F.col("event_time").isNotNull())
    if max_ahead is None:
        return with_time
    return with_time.filter(F.col("event_time") <= F.col("kafka_ts") + F.expr(f"INTERVAL {max_ahead}"))


def day_set_updates(requests: DataFrame, lateness: str = DAY_LATENESS, max_ahead_days: int | None = 1) -> DataFrame:
    """Streaming per-day client and server sets: ``rule, system, cust_id, log_date, items``.

    A request whose day is more than one day after its arrival date is a
    clock error and is discarded. Distinct values are kept as sets, which a
    streaming aggregate supports (exact distinct counts are not).
    """
    dated = requests.filter(F.col("log_date").isNotNull())
    if max_ahead_days is not None:
        dated = dated.filter(F.col("log_date") <= F.date_add(F.to_date("kafka_ts"), max_ahead_days))
    dated = dated.withColumn("day_ts", F.col("log_date").cast("timestamp"))
    # Both sets come from one row, so that each message is read and parsed once.
    items = F.array(
        F.struct(F.lit("clients").alias("rule"), F.col("client_ip").alias("item")),
        F.struct(F.lit("servers").alias("rule"), F.col("server").alias("item")),
    )
    uses = dated.select("system", "cust_id", "day_ts", F.inline(items))
    uses = uses.filter(F.col("item").isNotNull()).withWatermark("day_ts", lateness)
    sets = uses.groupBy("rule", "system", "cust_id", F.window("day_ts", "1 day").alias("w")).agg(
        F.collect_set("item").alias("items")
    )
    return sets.select("rule", "system", "cust_id", F.to_date(F.col("w.start")).alias("log_date"), "items")


def spread_alert_updates(
    requests: DataFrame,
    lateness: str = DAY_LATENESS,
    client_limit: int = CLIENT_LIMIT,
    server_limit: int = SERVER_LIMIT,
) -> DataFrame:
    """Streaming client and server spread alerts per day window."""
    sets = day_set_updates(requests, lateness)
    limit = F.when(F.col("rule") == "clients", F.lit(client_limit)).otherwise(F.lit(server_limit))
    counted = sets.withColumn("count", F.size("items").cast("bigint")).filter(F.col("count") > limit)
    return counted.select(
        F.concat_ws("|", "rule", "system", "cust_id", day_label(F.col("log_date"))).alias("alert_id"),
        "rule",
        "system",
        "cust_id",
        "log_date",
        "count",
    )


def second_count_updates(
    requests: DataFrame, lateness: str = RATE_LATENESS, max_ahead: str | None = "1 day"
) -> DataFrame:
    """Streaming per-second request counts: ``system, cust_id, event_time, count``.

    Copies of a message are dropped within the lateness bound; a request
    claiming a time more than ``max_ahead`` after its arrival is a clock error
    and is discarded before it can move the watermark (``None`` keeps it).
    """
    timed = _plausible_times(requests, max_ahead)
    once = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["record_id"])
    return once.groupBy("system", "cust_id", "event_time").agg(F.count(F.lit(1)).alias("count"))


def burst_alert_updates(
    requests: DataFrame, lateness: str = RATE_LATENESS, limit: int = BURST_LIMIT, max_ahead: str | None = "1 day"
) -> DataFrame:
    """Streaming burst alerts: logged seconds with more than ``limit`` requests, counted whole across batches."""
    counts = second_count_updates(requests, lateness, max_ahead)
    return counts.filter(F.col("count") > limit).select(
        F.concat_ws("|", F.lit("burst"), "system", "cust_id", second_label(F.col("event_time"))).alias("alert_id"),
        "system",
        "cust_id",
        "event_time",
        "count",
    )


def _upsert_batches(path: str):
    """A foreachBatch writer keeping every batch's updates under its batch id (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB on local disk rather than on the JVM heap.

    Per-day address sets and per-window counts of every active customer can
    outgrow executor memory; RocksDB spills them and checkpoints them
    incrementally. Applies to queries started afterwards in the session.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def start_updates(updates: DataFrame, path: str, checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming alert query in update mode, keeping each batch's updates at ``path``."""
    use_rocksdb_state(updates.sparkSession)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(path))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def latest_updates(updates: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The current alert table from what :func:`start_updates` kept of ``updates``: the latest batch's row per key.

    A stream that never raised an alert gives no rows.
    """
    spark, columns = updates.sparkSession, [f"`{f.name}` {f.dataType.simpleString()}" for f in updates.schema]
    updates = spark.read.schema(", ".join([*columns, "batch_id bigint"])).parquet(path)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
