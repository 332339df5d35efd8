"""Delivering alerts: posting those of the five rules, and posting again what failed before."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.operators import export, rules
from tradesentry.plans import jobs
from tradesentry.session import checkpoint_dir
from tradesentry.sinks import http, publish
from tradesentry.sources.tables import read_table

# Session settings naming the alert endpoint (for example http://alerts.example/notify)
# and the shared folder in which deliveries are recorded across runs.
ALERT_URL_SETTING = "tradesentry.alerts.url"
DELIVERIES_SETTING = "tradesentry.alerts.deliveries"
# Session setting naming the folder of text files that numbered messages are published to.
PUBLISH_SETTING = "tradesentry.publish.target"


def endpoint(spark: SparkSession) -> tuple[str, Callable[[], http.Transport]]:
    """The configured alert endpoint and a way to post to it; without one every post fails."""
    url = spark.conf.get(ALERT_URL_SETTING, None)
    return (url, http.urllib_transport) if url else ("unconfigured", lambda: http.unconfigured_transport)


def _post(spark: SparkSession, messages: DataFrame) -> DataFrame:
    folder = spark.conf.get(DELIVERIES_SETTING, None) or f"{checkpoint_dir(spark)}/deliveries-{uuid.uuid4().hex}"
    return http.post_alerts(messages, *endpoint(spark), folder)


def post_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post each alert message that was not delivered before; one row per post.

    Without a configured endpoint nothing is sent and every alert comes back
    as a failed delivery, ready to be posted later.
    """
    return _post(spark, jobs.alert_messages(spark, tables_dir))


def alert_redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post again the alerts whose earlier deliveries all failed, and tell which are still undelivered.

    One row per such alert: its earlier attempts, the last one's time and
    status, and the status of the new post. An alert that the log no longer
    holds cannot be posted and stays undelivered.
    """
    checkpoint_dir(spark)
    tried = read_table(spark, tables_dir, "alert_deliveries").select("alert_id", "attempted_at", "status").distinct()
    last = F.max(F.struct("attempted_at", "status")).alias("last")
    failed = tried.groupBy("alert_id").agg(
        F.count(F.lit(1)).alias("attempts"), last, F.max(http.succeeded(F.col("status"))).alias("arrived")
    )
    failed = failed.filter(~F.col("arrived"))
    messages = jobs.alert_messages(spark, tables_dir).join(failed.select("alert_id"), "alert_id", "left_semi").checkpoint()
    posted = _post(spark, messages).select("alert_id", F.nullif("status", F.lit(0)).alias("new_status"))
    found = failed.join(messages.select("alert_id", "cust_id", "value"), "alert_id", "left").join(posted, "alert_id", "left")
    return found.select(
        "alert_id",
        "attempts",
        F.col("last.attempted_at").alias("last_attempted_at"),
        F.col("last.status").alias("last_status"),
        "cust_id",
        "value",
        "new_status",
        (~http.succeeded(F.col("new_status"))).alias("undelivered"),
    )


def alert_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each alert took from the arrival of the request that tripped its rule to its first delivery."""
    columns = ("system", "cust_id", "event_time", "log_date", "client_ip", "server", "kafka_ts")
    raised = rules.first_raised(jobs._requests(spark, tables_dir, columns))
    arrived = read_table(spark, tables_dir, "alert_deliveries").filter(http.succeeded(F.col("status")))
    arrived = arrived.groupBy("alert_id").agg(F.min("attempted_at").alias("delivered_at"))
    delay = F.floor((F.unix_micros("delivered_at") - F.unix_micros("raised_at")) / 1_000_000)
    return raised.join(arrived, "alert_id", "left").withColumn("delay_seconds", delay)


def publish_once(spark: SparkSession, tables_dir: str, system: str = "fuyi") -> DataFrame:
    """Publish the requests as numbered messages of one dialect, each once, and return them as the target holds them.

    The target is the folder of text files that the session setting
    ``tradesentry.publish.target`` names; a run over the same log adds nothing.
    """
    target = spark.conf.get(PUBLISH_SETTING, None) or f"{checkpoint_dir(spark)}/published-{uuid.uuid4().hex}"
    requests = jobs._requests(spark, tables_dir).filter(F.col("event_time").isNotNull())
    messages = export.to_envelopes(requests, system, "kafka_ts")
    messages = publish.numbered(messages).select("record_id", "message_key", "message_no", "message").checkpoint()
    publish.publish_missing(messages, target)
    there = publish.read_published(spark.read.text(target))
    return messages.select("record_id", "message_key", "message_no").join(there, ["message_key", "message_no"]).select(
        "record_id", "message_key", "message_no", "message"
    )
