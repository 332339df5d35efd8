"""Batch jobs over a folder of tables: the detectors, the rules and the store jobs.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; none
collects. They read ``log_records`` (and other tables where named), build the
``requests`` table on the fly and apply the operators. A deployment that keeps
the ``requests`` table written by the ingest stream runs the same operators on
that table instead (see ``tradesentry.streaming.ingest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.defaults import STORE_DB
from tradesentry.functions.text import alert_body, alert_query
from tradesentry.functions.times import dash_second_label, day_label, second_label
from tradesentry.operators import detectors, envelopes, records, rules
from tradesentry.sources import tables


# Request columns each kind of job reads; the dedup shuffle carries only these.
PER_SECOND = ("system", "cust_id", "event_time")
PER_WINDOW = ("system", "cust_id", "event_time", "func_id")
CLIENT_SETS = ("system", "cust_id", "log_date", "client_ip")
SERVER_SETS = ("system", "cust_id", "log_date", "server")


def _requests(
    spark: SparkSession,
    tables_dir: str,
    columns: tuple[str, ...] | None = None,
    distinct: bool = True,
    shared: bool = False,
) -> DataFrame:
    return envelopes.requests(
        tables.log_records(spark, tables_dir), columns=columns, distinct=distinct, shared=shared
    )


def _sets(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    # Distinct sets do not change when a redelivered copy repeats a value,
    # so the set jobs skip the dedup shuffle.
    return _requests(spark, tables_dir, columns, distinct=False)


def ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable log message once, as a typed request."""
    return _requests(spark, tables_dir).select(*envelopes.REQUEST_COLUMNS)


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log message that cannot become a request, with the first reason that applies."""
    return envelopes.rejects(tables.log_records(spark, tables_dir))


# --- detector metrics, all systems -----------------------------------------


def second_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per system, customer and logged second: the burst metric, unfiltered."""
    return detectors.second_counts(_requests(spark, tables_dir, PER_SECOND))


def request_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, and those of the two counted function codes, per system, customer and 30-second window."""
    return detectors.request_rates(_requests(spark, tables_dir, PER_WINDOW))


def client_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct client addresses and their number per system, customer and day."""
    return detectors.client_spread(_sets(spark, tables_dir, CLIENT_SETS))


def server_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct servers reached and their number per system, customer and day."""
    return detectors.server_spread(_sets(spark, tables_dir, SERVER_SETS))


# --- the five rules, all systems -------------------------------------------


def burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds in which a customer sent more than 20 requests, with a stable alert id."""
    return rules.burst_alerts(detectors.second_counts(_requests(spark, tables_dir, PER_SECOND)))


def off_hours_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-seconds in the suspect hours (after 15:59:59, before 20:00:00), with a stable alert id."""
    return rules.off_hours_alerts(detectors.second_counts(_requests(spark, tables_dir, PER_SECOND)))


def rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-second windows in which a customer exceeded 50 requests (or 50 of a counted function)."""
    return rules.rate_alerts(detectors.request_rates(_requests(spark, tables_dir, PER_WINDOW)))


def client_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-days with more than 5 distinct client addresses."""
    return rules.client_alerts(detectors.client_spread(_sets(spark, tables_dir, CLIENT_SETS)))


def server_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-days with more than 5 distinct servers."""
    return rules.server_alerts(detectors.server_spread(_sets(spark, tables_dir, SERVER_SETS)))


def unified_alerts(requests: DataFrame) -> DataFrame:
    """All alerts of the five rules in one shape: ``alert_id, rule, system, cust_id, day, time, value``.

    The metrics share one ``requests`` input; Spark reuses its shuffle for
    every branch.
    """
    return timed_alerts(requests).unionByName(spread_alerts(requests))


def timed_alerts(requests: DataFrame) -> DataFrame:
    """The alerts of the burst, off-hours and rate rules, which count requests by their time."""
    counts = detectors.second_counts(requests)
    per_second = [
        rules.burst_alerts(counts).withColumn("rule", F.lit("burst")),
        rules.off_hours_alerts(counts).withColumn("rule", F.lit("offhours")),
    ]
    parts = [
        df.select(
            "alert_id",
            "rule",
            "system",
            "cust_id",
            F.to_date("event_time").alias("day"),
            second_label(F.col("event_time")).alias("time"),
            F.col("count").cast("string").alias("value"),
        )
        for df in per_second
    ]
    rate = rules.rate_alerts(detectors.request_rates(requests))
    parts.append(
        rate.select(
            "alert_id",
            F.lit("rate").alias("rule"),
            "system",
            "cust_id",
            F.to_date("window_start").alias("day"),
            second_label(F.col("window_start")).alias("time"),
            F.col("pv").cast("string").alias("value"),
        )
    )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def spread_alerts(requests: DataFrame) -> DataFrame:
    """The alerts of the client and server rules. Requests may repeat, since these count distinct values."""
    parts = []
    for rule, alerts in (
        ("clients", rules.client_alerts(detectors.client_spread(requests))),
        ("servers", rules.server_alerts(detectors.server_spread(requests))),
    ):
        parts.append(
            alerts.select(
                "alert_id",
                F.lit(rule).alias("rule"),
                "system",
                "cust_id",
                F.col("log_date").alias("day"),
                day_label(F.col("log_date")).alias("time"),
                F.col("count").cast("string").alias("value"),
            )
        )
    return parts[0].unionByName(parts[1])


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The HTTP alert request (query string and JSON body) of every alert."""
    return records.alert_messages(unified_alerts(_requests(spark, tables_dir, envelopes.REQUEST_FIELDS, shared=True)))


# --- the eleven store jobs -------------------------------------------------


def _system(requests: DataFrame, system: str) -> DataFrame:
    return requests.filter(F.col("system") == F.lit(system))


def kcbp_latest_count_rows(requests: DataFrame) -> DataFrame:
    """Per kcbp customer, its latest logged second and that second's request count."""
    counts = detectors.second_counts(_system(requests, "kcbp"))
    return detectors.latest(counts, ["cust_id"], "event_time", ["count"]).select("cust_id", "event_time", "count")


def kcbp_latest_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kcbp customer, the request count of its latest logged second."""
    return kcbp_latest_count_rows(_requests(spark, tables_dir, PER_SECOND))


def kcbp_daily_latest_rows(requests: DataFrame) -> DataFrame:
    """Per kcbp customer and day, the latest second of the day and its count, keyed for the daily store."""
    counts = detectors.second_counts(_system(requests, "kcbp")).withColumn("log_date", F.to_date("event_time"))
    latest = detectors.latest(counts, ["cust_id", "log_date"], "event_time", ["count"])
    return records.daily_latest_records(latest)


def kcbp_daily_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kcbp customer and day, the latest logged second and its count."""
    return kcbp_daily_latest_rows(_requests(spark, tables_dir, PER_SECOND))


def system_rate_rows(requests: DataFrame, system: str) -> DataFrame:
    """Rate alerts of one system as rows of its rate store, keyed by the window's first request second."""
    rates = rules.over_rate(detectors.request_rates(_system(requests, system)))
    return records.rate_records(rates)


def fuyi_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fuyi rate alerts as rows of rate store database 10."""
    return system_rate_rows(_requests(spark, tables_dir, PER_WINDOW), "fuyi")


def jh_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """jh rate alerts as rows of rate store database 11."""
    return system_rate_rows(_requests(spark, tables_dir, PER_WINDOW), "jh")


def ruizhi_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ruizhi rate alerts as rows of rate store database 9."""
    return system_rate_rows(_requests(spark, tables_dir, PER_WINDOW), "ruizhi")


def system_spread_rows(requests: DataFrame, system: str, column: str) -> DataFrame:
    """One system's daily distinct values of ``column`` as rows of its set store."""
    spread = detectors.distinct_spread(_system(requests, system), column, "values")
    return records.spread_records(spread, "values")


def fuyi_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fuyi daily client-address sets as rows of store database 14."""
    return system_spread_rows(_sets(spark, tables_dir, CLIENT_SETS), "fuyi", "client_ip")


def jh_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """jh daily client-address sets (by trading day) as rows of store database 5."""
    return system_spread_rows(_sets(spark, tables_dir, CLIENT_SETS), "jh", "client_ip")


def ruizhi_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ruizhi daily client-address sets as rows of store database 7."""
    return system_spread_rows(_sets(spark, tables_dir, CLIENT_SETS), "ruizhi", "client_ip")


def fuyi_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fuyi daily server sets as rows of store database 3."""
    return system_spread_rows(_sets(spark, tables_dir, SERVER_SETS), "fuyi", "server")


def jh_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """jh daily server sets (by trading day) as rows of store database 6."""
    return system_spread_rows(_sets(spark, tables_dir, SERVER_SETS), "jh", "server")


def ruizhi_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ruizhi daily gateway sets as rows of store database 8."""
    return system_spread_rows(_sets(spark, tables_dir, SERVER_SETS), "ruizhi", "server")


def kcbp_burst_alert_rows(requests: DataFrame) -> DataFrame:
    """kcbp burst seconds with the query string and JSON body of their HTTP alert."""
    bursts = rules.bursts(detectors.second_counts(_system(requests, "kcbp")))
    time = dash_second_label(F.col("event_time"))
    return bursts.select(
        "cust_id",
        "event_time",
        "count",
        time.alias("time"),
        alert_query(F.col("cust_id"), time).alias("query"),
        alert_body(F.col("cust_id"), F.col("count").cast("string")).alias("body"),
    )


def kcbp_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kcbp seconds over the burst limit, each with its HTTP alert request."""
    return kcbp_burst_alert_rows(_requests(spark, tables_dir, PER_SECOND))


def kcbp_off_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kcbp customer-seconds logged in the suspect hours."""
    counts = detectors.second_counts(_system(_requests(spark, tables_dir, PER_SECOND), "kcbp"))
    return rules.off_hours(counts).select("cust_id", "event_time", "count")


# --- the store contents of all eleven jobs ---------------------------------


COUNTED = ("fuyi", "jh", "ruizhi")


def count_entries(requests: DataFrame) -> DataFrame:
    """Entries of the two kcbp databases: the latest second of each customer, and of each customer-day."""
    latest = records.as_store(
        kcbp_latest_count_rows(requests), STORE_DB["kcbp_latest_count"], F.col("cust_id"), records.latest_count_fields()
    )
    daily = records.as_store(
        kcbp_daily_latest_rows(requests), STORE_DB["kcbp_daily_latest"], F.col("store_key"), records.daily_latest_fields()
    )
    return latest.unionByName(daily)


def rate_entries(requests: DataFrame) -> DataFrame:
    """Entries of the three rate databases."""
    counted = requests.filter(F.col("system").isin(*COUNTED))
    rates = records.rate_records(rules.over_rate(detectors.request_rates(counted)), "system")
    dbs = records.db_by_system({s: STORE_DB[f"{s}_rate"] for s in COUNTED})
    return records.as_store(rates, dbs, F.col("store_key"), records.rate_fields())


def set_entries(requests: DataFrame) -> DataFrame:
    """Entries of the six databases of daily client and server sets."""
    counted = requests.filter(F.col("system").isin(*COUNTED))
    parts = []
    for kind, column in (("clients", "client_ip"), ("servers", "server")):
        spread = records.spread_records(detectors.distinct_spread(counted, column, "values"), "values", "system")
        dbs = records.db_by_system({s: STORE_DB[f"{s}_{kind}"] for s in COUNTED})
        parts.append(records.as_store(spread, dbs, F.col("store_key"), records.spread_fields()))
    return parts[0].unionByName(parts[1])


def store_entries(requests: DataFrame) -> DataFrame:
    """``(store_db, store_key, fields)`` of all eleven jobs computed over ``requests``.

    Each aggregate covers all systems that need it, and its result is split
    into databases by system afterwards, so the requests are not shuffled
    once per database.
    """
    return count_entries(requests).unionByName(rate_entries(requests)).unionByName(set_entries(requests))
