"""Delivering alert messages to the alert endpoint over HTTP.

Each message is POSTed to ``<url>?<query>`` with its JSON body as UTF-8. A
status of 0, above 301, or any exception counts as a failure. Delivery is a
write: the attempts are stored in a folder as they are made, and the result is
read from there, so looking at it again posts nothing. Alerts that the folder
already shows as delivered are skipped, failed ones are posted again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "alert_id string, attempted_at timestamp, url string, status int, delivered boolean, error string"

Transport = Callable[[str, bytes], int]


def urllib_transport(timeout: float = 10.0) -> Transport:
    """A transport posting with the standard library; returns the HTTP status."""

    def post(url: str, body: bytes) -> int:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(
            url, data=body, method="POST", headers={"Content-Type": "application/json; charset=utf-8"}
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return int(response.status)
        except urllib.error.HTTPError as err:
            return int(err.code)

    return post


def unconfigured_transport(url: str, body: bytes) -> int:
    """A transport for runs without an endpoint: every delivery fails with status 0."""
    raise ConnectionError("no alert endpoint configured")


def succeeded(status: Column) -> Column:
    """Whether a response status means that the alert arrived; null does not."""
    return F.coalesce((status > 0) & (status <= 301), F.lit(False))


def _deliver(base_url: str, transport_factory: Callable[[], Transport]):
    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            out = []
            for alert_id, query, body in zip(batch["alert_id"], batch["query"], batch["body"]):
                url = f"{base_url}?{query}"
                attempted_at, status, error = pd.Timestamp.now("UTC"), 0, None
                try:
                    status = int(transport(url, (body or "").encode("utf-8")))
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                delivered = error is None and 0 < status <= 301
                if not delivered and error is None:
                    error = f"status {status}"
                out.append((alert_id, attempted_at, url, status, delivered, error))
            yield pd.DataFrame(out, columns=["alert_id", "attempted_at", "url", "status", "delivered", "error"])

    return deliver


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    """All attempts stored under ``folder`` by earlier deliveries; the folder must exist."""
    return spark.read.schema(f"{RESULT_SCHEMA}, run string").parquet(folder)


def attempted(messages: DataFrame, base_url: str, transport_factory: Callable[[], Transport]) -> DataFrame:
    """The attempts to post ``(alert_id, query, body)``. Every action on the result posts: write it once and read that."""
    return messages.select("alert_id", "query", "body").mapInPandas(_deliver(base_url, transport_factory), RESULT_SCHEMA)


def post_alerts(messages: DataFrame, base_url: str, transport_factory: Callable[[], Transport], folder: str) -> DataFrame:
    """Post each alert that ``folder`` does not show as delivered, once, and store the attempts there.

    Returns this run's attempts, one row per alert, read from the folder. May
    be called for each batch of a stream (within ``foreachBatch``). A task that
    dies between posting and storing posts its alerts again when it is
    retried; receivers tell repeats by the alert's id.
    """
    spark, run = messages.sparkSession, uuid.uuid4().hex
    # An empty run makes sure that the folder is there to be read.
    spark.createDataFrame([], RESULT_SCHEMA).write.parquet(f"{folder}/run={run}-start")
    delivered = attempts(spark, folder).filter("delivered").select("alert_id").distinct()
    due = messages.select("alert_id", "query", "body").dropDuplicates(["alert_id"]).join(delivered, "alert_id", "left_anti")
    attempted(due, base_url, transport_factory).write.parquet(f"{folder}/run={run}")
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{folder}/run={run}")


def failed(results: DataFrame) -> DataFrame:
    """Deliveries that did not succeed."""
    return results.filter(~results["delivered"])
