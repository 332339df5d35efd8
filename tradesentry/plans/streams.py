"""Replays of the log table through the streaming jobs.

Each function stages the log table as slices of arrival time in a fresh
folder under the session's checkpoint folder, runs the streaming job over it
to completion (``availableNow``, one slice per micro-batch, so the watermark
advances as it would live) and returns the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.operators import settings
from tradesentry.plans import delivery
from tradesentry.session import checkpoint_dir, use_wall_clock
from tradesentry.sources import files, tables
from tradesentry.streaming import alerts, detectors, ingest, preview, store_jobs
from tradesentry.streaming import delivery as alert_delivery
from tradesentry.streaming.runner import run

REPLAY_SLICES = 8
# Jobs that compute what a batch touched again are replayed in fewer, larger batches.
LARGE_SLICES = 4


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/replays/{name}-{uuid.uuid4().hex}"


def _staged(spark: SparkSession, tables_dir: str, folder: str, slices: int) -> DataFrame:
    use_wall_clock(spark)
    raw = tables.read_table(spark, tables_dir, "log_records")
    # Each batch is parsed by one task for each file, so there is one for every core.
    per_slice = max(files.FILES_PER_SLICE, spark.sparkContext.defaultParallelism)
    files.stage_for_replay(raw, f"{folder}/source", slices, per_slice)
    return files.replay_stream(spark, f"{folder}/source", per_slice)


def streaming_rate_alerts(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """The rate rule run continuously over the log replayed in arrival order."""
    folder = _run_folder(spark, "rate-alerts")
    stream = _staged(spark, tables_dir, folder, slices)
    updates = detectors.rate_alert_updates(detectors.stream_requests(stream))
    query = detectors.start_updates(
        updates, f"{folder}/updates", f"{folder}/checkpoint", f"rate_alerts_{uuid.uuid4().hex[:8]}", {"availableNow": True}
    )
    query.awaitTermination()
    return detectors.latest_updates(updates, f"{folder}/updates", ["system", "cust_id", "window_start"]).select(
        "alert_id", "system", "cust_id", "window_start", "pv", "lc", "qc"
    )


def streaming_spread_alerts(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """The client and server spread rules run continuously over the log replayed in arrival order."""
    folder = _run_folder(spark, "spread-alerts")
    stream = _staged(spark, tables_dir, folder, slices)
    updates = detectors.spread_alert_updates(detectors.stream_requests(stream))
    query = detectors.start_updates(
        updates,
        f"{folder}/updates",
        f"{folder}/checkpoint",
        f"spread_alerts_{uuid.uuid4().hex[:8]}",
        {"availableNow": True},
    )
    query.awaitTermination()
    return detectors.latest_updates(updates, f"{folder}/updates", ["rule", "system", "cust_id", "log_date"]).select(
        "alert_id", "rule", "system", "cust_id", "log_date", "count"
    )


def streamed_requests(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """The requests table as the ingest stream writes it, from a replay of the log."""
    folder = _run_folder(spark, "ingest")
    stream = _staged(spark, tables_dir, folder, slices)
    query = ingest.start_ingest(
        stream, f"{folder}/requests", f"{folder}/quarantine", f"{folder}/checkpoint", {"availableNow": True}
    )
    query.awaitTermination()
    return ingest.read_requests(spark, f"{folder}/requests")


def live_store(spark: SparkSession, tables_dir: str, slices: int = LARGE_SLICES) -> DataFrame:
    """The eleven result-store databases as one stream keeps them, from a replay of the log."""
    folder = _run_folder(spark, "store")
    stream = _staged(spark, tables_dir, folder, slices)
    store_jobs.start_store(stream, folder, f"{folder}/checkpoint", every=None).awaitTermination()
    return store_jobs.current_store(spark, folder)


def store_snapshots(spark: SparkSession, tables_dir: str, slices: int = LARGE_SLICES) -> DataFrame:
    """The result store of every day on which requests arrived, as one stream keeps them, from a replay of the log."""
    folder = _run_folder(spark, "snapshots")
    stream = _staged(spark, tables_dir, folder, slices)
    store_jobs.start_store(stream, folder, f"{folder}/checkpoint", every=None, daily=True).awaitTermination()
    return store_jobs.daily_stores(spark, folder)


def live_alerts(spark: SparkSession, tables_dir: str, slices: int = LARGE_SLICES) -> DataFrame:
    """The alerts of all five rules with each system's settings, as one stream keeps them, from a replay of the log."""
    folder = _run_folder(spark, "alerts")
    stream = _staged(spark, tables_dir, folder, slices)
    values = settings.resolve(tables.detector_settings(spark, tables_dir))
    alerts.start_alerts(stream, values, folder, f"{folder}/checkpoint", every=None).awaitTermination()
    return alerts.current_alerts(spark, folder)


def live_alert_delivery(spark: SparkSession, tables_dir: str, slices: int = LARGE_SLICES) -> DataFrame:
    """Every alert of a replayed log with its deliveries: posted from the stream unless earlier runs delivered it.

    Posts go to the endpoint in the session setting ``tradesentry.alerts.url``.
    """
    folder = _run_folder(spark, "deliveries")
    stream = _staged(spark, tables_dir, folder, slices)
    earlier = tables.read_table(spark, tables_dir, "alert_deliveries")
    alert_delivery.start_delivery(
        stream, earlier, *delivery.endpoint(spark), folder, f"{folder}/checkpoint", every=None
    ).awaitTermination()
    return alert_delivery.deliveries(spark, folder)


def raw_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten raw messages of each 30-second arrival batch."""
    return preview.batch_preview(tables.read_table(spark, tables_dir, "log_records"))


def dedupe_stream(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """Copies per message id, counted by a stream over the replayed log.

    Each batch stores its own counts, and reading adds them up, so a copy
    counts however late it comes and the stream keeps no state.
    """
    folder = _run_folder(spark, "dedupe")
    stream = _staged(spark, tables_dir, folder, slices)
    message = ["record_id", "topic", "kafka_partition", "kafka_offset", "kafka_ts"]
    kinds = "record_id bigint, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp"

    def count_copies(batch: DataFrame, batch_id: int) -> None:
        copies = batch.groupBy(*message).agg(F.count(F.lit(1)).alias("copies"))
        copies.write.mode("overwrite").parquet(f"{folder}/copies/batch_id={batch_id}")

    run(stream, count_copies, f"{folder}/checkpoint", every=None, mode="append").awaitTermination()
    counted = spark.read.schema(f"{kinds}, copies bigint, batch_id bigint").parquet(f"{folder}/copies")
    return counted.groupBy(*message).agg(F.sum("copies").alias("copies"))
