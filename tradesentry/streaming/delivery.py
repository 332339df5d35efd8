"""Alerts posted from the running stream, each of them until it has arrived once.

Every batch counts again what it touched, keeps the alerts found so far, and
posts those that no attempt on record has delivered: new ones as soon as their
rule applies, and failed ones again. Attempts of earlier runs are on record
from the start.

Posts cannot be taken back, so attempts are recorded as soon as each task is
done, not when the batch is. A batch that is repeated after a failure finds them
there. Only a task that dies between posting and recording posts its alerts
twice, and receivers tell repeats by the alert's id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradesentry.operators import records
from tradesentry.plans import jobs
from tradesentry.sinks import http
from tradesentry.streaming import history
from tradesentry.streaming.runner import run
from tradesentry.streaming.versions import Batch, Table, Versions

ATTEMPT = "alert_id string, attempted_at timestamp, status int, earlier boolean"
MESSAGE = ["alert_id", "rule", "system", "cust_id", "query", "body"]


def _latest(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("alert_id").agg(F.max_by(F.struct(*MESSAGE[1:], "batch_id"), "batch_id").alias("a")).select("alert_id", "a.*")


TABLES = {
    "requests": history.REQUESTS,
    "alerts": Table(", ".join(f"{c} string" for c in MESSAGE) + ", batch_id bigint", merge=_latest),
    "attempts": Table(ATTEMPT),
}


def _alerts(held: DataFrame, batch: Batch) -> DataFrame:
    """The alerts of all customers and days in a batch. Rate windows never reach over midnight."""
    new = batch.new(held)
    by_time = history.once(history.touched(held, new.select("system", "cust_id", "event_day")))
    by_day = history.touched(held, new.select("system", "cust_id", "log_day"))
    messages = records.alert_messages(jobs.timed_alerts(by_time).unionByName(jobs.spread_alerts(by_day)))
    return messages.select(*MESSAGE, F.lit(batch.number).cast("bigint").alias("batch_id"))


def _post(due: DataFrame, url: str, transport_factory: Callable[[], http.Transport], path: str) -> None:
    attempts = http.attempted(due, url, transport_factory)
    attempts = attempts.select("alert_id", "attempted_at", "status", F.lit(False).alias("earlier"))
    # With this way to commit, what a task has written stays if the job fails later.
    attempts.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("append").parquet(path)


def start_delivery(
    raw_stream: DataFrame,
    earlier: DataFrame,
    url: str,
    transport_factory: Callable[[], http.Transport],
    folder: str,
    checkpoint: str,
    every: str | None = "30 seconds",
) -> StreamingQuery:
    """Post the alerts of a stream of raw log messages and keep a record in ``folder``.

    ``earlier`` holds attempts of earlier runs (``alert_id, attempted_at,
    status``); it is read when ``folder`` is new. ``every`` is the time between
    batches; ``None`` works off what is there and stops.
    """
    versions = Versions(raw_stream.sparkSession, folder, TABLES)
    versions.begin(attempts=earlier.select("alert_id", "attempted_at", "status", F.lit(True).alias("earlier")).distinct())

    def write(rows: DataFrame, batch_id: int) -> None:
        batch = versions.batch(batch_id)
        held = batch.add("requests", history.dated(rows))
        alerts = _latest(batch.add("alerts", _alerts(held, batch)).drop("part"))
        # Every try of this batch has a folder of its own; an empty one makes sure that there is one to read.
        path = f"{folder}/attempts/part={batch_id}-{uuid.uuid4().hex}"
        versions.spark.createDataFrame([], ATTEMPT).write.parquet(path)
        attempts = batch.include("attempts", f"{batch_id}-*")
        arrived = attempts.filter(http.succeeded(F.col("status"))).select("alert_id").distinct()
        _post(alerts.join(arrived, "alert_id", "left_anti"), url, transport_factory, path)
        batch.publish()

    return run(raw_stream, write, checkpoint, every=every, mode="append")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert so far: ``(alert_id, rule, system, cust_id, earlier_attempts, due, status)``.

    ``due`` tells whether no attempt of earlier runs had delivered it, so that
    it was to be posted here; ``status`` is the latest response to that.
    """
    versions = Versions(spark, folder, TABLES)
    parts = versions.parts()
    earlier, status = F.col("earlier"), F.nullif("status", F.lit(0))
    tried = versions.read("attempts", parts).drop("part").distinct().groupBy("alert_id").agg(
        F.count_if(earlier).alias("earlier_attempts"),
        F.coalesce(F.max(F.when(earlier, http.succeeded(F.col("status")))), F.lit(False)).alias("arrived"),
        F.max_by(F.struct(status.alias("status")), F.when(~earlier, F.col("attempted_at"))).alias("last"),
    )
    alerts = _latest(versions.read("alerts", parts).drop("part")).select("alert_id", "rule", "system", "cust_id")
    return alerts.join(tried, "alert_id", "left").select(
        *alerts.columns,
        F.coalesce("earlier_attempts", F.lit(0)).cast("bigint").alias("earlier_attempts"),
        (~F.coalesce("arrived", F.lit(False))).alias("due"),
        F.col("last.status").alias("status"),
    )
