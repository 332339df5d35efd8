"""The five alert rules, applied to the detector metrics.

Every comparison is strict. Each alert carries a stable ``alert_id`` (rule,
system, customer and its time or day) so receivers can deduplicate alerts that
are emitted again when counts change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesentry.defaults import BATCH_SECONDS, BURST_LIMIT, CLIENT_LIMIT, OFF_HOURS, RATE_LIMIT, SERVER_LIMIT
from tradesentry.functions.times import day_label, second_label
from tradesentry.operators.detectors import window_start

RULES = ("burst", "offhours", "rate", "clients", "servers")


def alert_id(rule: str, label: Column) -> Column:
    """``rule|system|cust_id|label``: stable across reruns so receivers can deduplicate."""
    return F.concat_ws("|", F.lit(rule), F.col("system"), F.col("cust_id"), label)


def bursts(counts: DataFrame, limit: int | Column = BURST_LIMIT) -> DataFrame:
    """Seconds with more than ``limit`` requests."""
    return counts.filter(F.col("count") > limit)


def burst_alerts(counts: DataFrame, limit: int | Column = BURST_LIMIT) -> DataFrame:
    """Burst seconds with their alert id."""
    return bursts(counts, limit).select(
        alert_id("burst", second_label(F.col("event_time"))).alias("alert_id"),
        "system",
        "cust_id",
        "event_time",
        "count",
    )


def off_hours(counts: DataFrame, lo: int | Column = OFF_HOURS[0], hi: int | Column = OFF_HOURS[1]) -> DataFrame:
    """Seconds whose wall-clock hour h satisfies ``lo < h < hi``."""
    hour = F.hour("event_time")
    return counts.filter(F.col("event_time").isNotNull() & (hour > lo) & (hour < hi))


def off_hours_alerts(counts: DataFrame, lo: int = OFF_HOURS[0], hi: int = OFF_HOURS[1]) -> DataFrame:
    """Suspect-hour seconds with their alert id."""
    return off_hours(counts, lo, hi).select(
        alert_id("offhours", second_label(F.col("event_time"))).alias("alert_id"),
        "system",
        "cust_id",
        "event_time",
        "count",
    )


def over_rate(rates: DataFrame, limit: int | Column = RATE_LIMIT) -> DataFrame:
    """Windows where ``pv``, ``lc`` or ``qc`` exceeds ``limit``."""
    return rates.filter(F.greatest("pv", "lc", "qc") > limit)


def rate_alerts(rates: DataFrame, limit: int | Column = RATE_LIMIT) -> DataFrame:
    """Rate windows over the limit with their alert id."""
    return over_rate(rates, limit).select(
        alert_id("rate", second_label(F.col("window_start"))).alias("alert_id"),
        "system",
        "cust_id",
        "window_start",
        "first_time",
        "pv",
        "lc",
        "qc",
    )


def client_alerts(spread: DataFrame, limit: int | Column = CLIENT_LIMIT) -> DataFrame:
    """Customer-days with more than ``limit`` distinct client addresses."""
    return spread.filter(F.col("count") > limit).select(
        alert_id("clients", day_label(F.col("log_date"))).alias("alert_id"),
        "system",
        "cust_id",
        "log_date",
        "ips",
        "count",
    )


def server_alerts(spread: DataFrame, limit: int | Column = SERVER_LIMIT) -> DataFrame:
    """Customer-days with more than ``limit`` distinct servers."""
    return spread.filter(F.col("count") > limit).select(
        alert_id("servers", day_label(F.col("log_date"))).alias("alert_id"),
        "system",
        "cust_id",
        "log_date",
        "servers",
        "count",
    )


def evidence(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """The requests that count towards each alert: ``requests`` with ``rule`` and ``alert_id``.

    Every request names the alerts it could belong to, and those that were
    raised are kept. A request behind several alerts appears once for each.
    """
    time, day, hour = F.col("event_time"), F.col("log_date"), F.hour("event_time")
    window = window_start(time, BATCH_SECONDS)
    possible = {
        "burst": (time.isNotNull(), second_label(time)),
        "offhours": ((hour > OFF_HOURS[0]) & (hour < OFF_HOURS[1]), second_label(time)),
        "rate": (time.isNotNull(), second_label(window)),
        "clients": (day.isNotNull() & F.col("client_ip").isNotNull(), day_label(day)),
        "servers": (day.isNotNull() & F.col("server").isNotNull(), day_label(day)),
    }
    named = [
        F.when(counts, F.struct(F.lit(rule).alias("rule"), alert_id(rule, label).alias("alert_id")))
        for rule, (counts, label) in possible.items()
    ]
    claims = requests.select("*", F.inline(F.array_compact(F.array(*named))))
    return claims.join(alerts.select("alert_id"), "alert_id", "left_semi")


def limit_curve(counts: DataFrame) -> DataFrame:
    """Alerts and customers that each possible limit gives, from ``(rule, system, cust_id, count)`` per group.

    A customer is alerted as long as the limit is below the customer's
    greatest count, so both numbers are running sums over the counts that occur.
    """
    of_rule = ["rule", "system"]
    per_customer = counts.groupBy(*of_rule, "cust_id", "count").agg(F.count(F.lit(1)).alias("groups")).checkpoint()
    groups = per_customer.groupBy(*of_rule, "count").agg(F.sum("groups").alias("groups"))
    greatest = per_customer.groupBy(*of_rule, "cust_id").agg(F.max("count").alias("count"))
    greatest = greatest.groupBy(*of_rule, "count").agg(F.count(F.lit(1)).alias("peaks"))
    above = Window.partitionBy(*of_rule).orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    return groups.join(greatest, [*of_rule, "count"], "left").select(
        *of_rule,
        F.col("count").alias("limit_value"),
        F.coalesce(F.sum("groups").over(above), F.lit(0)).alias("alerts"),
        F.coalesce(F.sum("peaks").over(above), F.lit(0)).alias("customers"),
    )


def first_raised(requests: DataFrame) -> DataFrame:
    """When each alert's rule first applied, by order of arrival: ``(alert_id, rule, system, cust_id, raised_at)``.

    A rule with limit ``n`` applies once the group's request ``n + 1`` has
    arrived, or for addresses and servers the first request with the value
    ``n + 1``. Only groups over the limit give a row.
    """
    time, day, hour = F.col("event_time"), F.col("log_date"), F.hour("event_time")
    once = F.col("record_id").cast("string")
    # Group, rank that raises the alert, what is ranked, and whether a request takes part.
    groups = {
        "burst": (second_label(time), BURST_LIMIT + 1, once, time.isNotNull()),
        "offhours": (second_label(time), 1, once, (hour > OFF_HOURS[0]) & (hour < OFF_HOURS[1])),
        "rate": (second_label(window_start(time, BATCH_SECONDS)), RATE_LIMIT + 1, once, time.isNotNull()),
        "clients": (day_label(day), CLIENT_LIMIT + 1, F.col("client_ip"), day.isNotNull() & F.col("client_ip").isNotNull()),
        "servers": (day_label(day), SERVER_LIMIT + 1, F.col("server"), day.isNotNull() & F.col("server").isNotNull()),
    }
    claims = [
        F.when(
            counts,
            F.struct(F.lit(rule).alias("rule"), alert_id(rule, label).alias("alert_id"), F.lit(rank).alias("rank"), item.alias("item")),
        )
        for rule, (label, rank, item, counts) in groups.items()
    ]
    keys = ["alert_id", "rule", "system", "cust_id", "rank"]
    claimed = requests.select("system", "cust_id", "kafka_ts", F.inline(F.array_compact(F.array(*claims))))
    arrived = claimed.groupBy(*keys, "item").agg(F.min("kafka_ts").alias("raised_at"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("raised_at", "item"))
    return arrived.withColumn("place", place).filter(F.col("place") == F.col("rank")).select(*keys[:4], "raised_at")
