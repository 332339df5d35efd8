"""All five rules on the live log in one stream, each system with its own settings.

After every micro-batch, the groups that the batch touched (seconds, windows
and days of a customer) are counted again over all requests seen so far, so
late requests count and no alert is withdrawn. An alert appears in the updates
when its rule first applies, and again when its count may have risen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradesentry.functions.times import day_label, second_label
from tradesentry.operators import settings
from tradesentry.operators.detectors import window_start
from tradesentry.plans import analytics
from tradesentry.streaming import history
from tradesentry.streaming.runner import run
from tradesentry.streaming.versions import Table, Versions

KEYS = ["rule", "system", "cust_id", "start"]


def _latest(updates: DataFrame) -> DataFrame:
    return updates.groupBy(*KEYS).agg(F.max("count").alias("count"))


TABLES = {
    "requests": history.REQUESTS,
    "alerts": Table("rule string, system string, cust_id string, start timestamp, count bigint", merge=_latest),
}


def _updates(held: DataFrame, new: DataFrame, values: dict[str, dict[str, str]]) -> DataFrame:
    customer = ["system", "cust_id"]
    by_time = history.once(history.touched(held, new.select(*customer, "event_day")))
    by_day = history.touched(held, new.select(*customer, "log_day"))
    # A window may reach over midnight, so all days of the touched windows are read.
    every = F.nullif(settings.per_system(values, "batchDuration", int), F.lit(0))
    windows = new.select(*customer, window_start(F.col("event_time"), every).alias("window_start"), every.alias("every"))
    windows = windows.filter("window_start is not null").distinct()
    end = F.timestamp_seconds(F.unix_seconds("window_start") + F.col("every") - 1)
    days = F.explode(F.sequence(F.to_date("window_start"), F.to_date(end)).cast("array<string>"))
    in_windows = history.once(history.touched(held, windows.select(*customer, days.alias("event_day"))))
    rates = analytics.rates_over_settings(in_windows, values)
    rates = rates.join(windows, [*customer, "window_start"], "left_semi")
    parts = [
        ("burst", analytics.bursts_over_settings(by_time, values), "event_time", "count"),
        ("offhours", analytics.off_hours_of_settings(by_time, values), "event_time", "count"),
        ("rate", rates, "window_start", "pv"),
        (None, analytics.spreads_over_settings(by_day, values), "log_date", "count"),
    ]
    found = None
    for rule, alerts, start, count in parts:
        named = F.lit(rule) if rule else F.col("rule")
        rows = alerts.select(
            named.alias("rule"), *customer, F.col(start).cast("timestamp").alias("start"), F.col(count).alias("count")
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def start_alerts(
    raw_stream: DataFrame,
    values: dict[str, dict[str, str]],
    folder: str,
    checkpoint: str,
    every: str | None = "30 seconds",
) -> StreamingQuery:
    """Keep the alerts of a stream of raw log messages in ``folder``.

    ``values`` are the settings of each system, as ``settings.resolve`` reads
    them. ``every`` is the time between batches; ``None`` works off what is
    there and stops.
    """
    versions = Versions(raw_stream.sparkSession, folder, TABLES)
    versions.begin()

    def write(rows: DataFrame, batch_id: int) -> None:
        batch = versions.batch(batch_id)
        held = batch.add("requests", history.dated(rows))
        batch.add("alerts", _updates(held, batch.new(held), values))
        batch.publish()

    return run(raw_stream, write, checkpoint, every=every, mode="append")


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert so far with its latest count: ``(alert_id, rule, system, cust_id, start, count)``."""
    latest = _latest(Versions(spark, folder, TABLES).read("alerts"))
    of_day = F.col("rule").isin("clients", "servers")
    label = F.when(of_day, day_label(F.col("start"))).otherwise(second_label(F.col("start")))
    return latest.select(F.concat_ws("|", "rule", "system", "cust_id", label).alias("alert_id"), *KEYS, "count")
