"""Analytical jobs over the requests: profiles, breakdowns, sketches, account rings,
settings-driven rules and scores. Each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.operators import detectors, envelopes, episodes, graph, profiles, rules, scoring, settings, sketches
from tradesentry.plans import jobs, operations
from tradesentry.session import checkpoint_dir
from tradesentry.sources import tables


def _requests(
    spark: SparkSession,
    tables_dir: str,
    columns: tuple[str, ...] | None = None,
    distinct: bool = True,
    shared: bool = False,
) -> DataFrame:
    # Each job names the request columns it reads, so the dedup shuffle
    # carries only those; jobs that only build distinct sets skip the dedup.
    return jobs._requests(spark, tables_dir, columns, distinct, shared)


PROFILE = ("system", "cust_id", "event_time", "log_date", "func_id", "client_ip", "server")


# --- profiles and breakdowns -------------------------------------------------


def customer_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One behaviour row per system, customer and day with all five detector metrics."""
    return profiles.customer_day_profile(_requests(spark, tables_dir, PROFILE, shared=True))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and active customers per system, date and hour, to calibrate the suspect hours."""
    return profiles.hourly_activity(_requests(spark, tables_dir, ("system", "cust_id", "event_time")))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest customers per system and day, with their share of the day's requests."""
    return profiles.top_customers(_requests(spark, tables_dir, ("system", "cust_id", "log_date")), 20)


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged processing latency (measures.latence) per system, server and day."""
    requests = envelopes.requests(
        tables.log_records(spark, tables_dir),
        extra={"latence": operations.latency()},
        columns=("system", "server", "log_date"),
    )
    return profiles.latency_summary(requests)


def func_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per function code, system and day, to check which codes the counters should track."""
    return profiles.func_mix(_requests(spark, tables_dir, ("system", "cust_id", "log_date", "func_id")))


def server_load_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct customers per server and minute."""
    return profiles.server_load_minutes(_requests(spark, tables_dir, ("system", "cust_id", "event_time", "server")))


def cross_system_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids seen in more than one trading system."""
    return profiles.cross_system_customers(_requests(spark, tables_dir, ("system", "cust_id")))


def shared_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses used by more than five customers on one day."""
    return profiles.shared_client_ips(_requests(spark, tables_dir, ("system", "cust_id", "log_date", "client_ip")))


def _with_mac(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Device sets do not change when a redelivered copy repeats a device.
    return envelopes.requests(
        tables.log_records(spark, tables_dir),
        extra={"mac": operations.mac_address()},
        columns=("system", "cust_id", "log_date"),
        distinct=False,
    )


def device_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices (MAC addresses) per customer and day."""
    return profiles.device_spread(_with_mac(spark, tables_dir))


def new_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses a customer uses for the first time on a live day, against the archived and live history."""
    live_days = (
        _requests(spark, tables_dir, ("log_date",), distinct=False)
        .filter(F.col("log_date").isNotNull())
        .select("log_date")
        .distinct()
    )
    history = operations.backfill(spark, tables_dir, jobs.CLIENT_SETS)
    return profiles.new_client_ips(history, live_days)


def customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, sessions separated by 30 minutes or more of silence."""
    return profiles.customer_sessions(_requests(spark, tables_dir, ("system", "cust_id", "event_time", "func_id")))


def burst_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst seconds no more than 5 seconds apart merged into one episode per storm."""
    bursts = rules.bursts(detectors.second_counts(_requests(spark, tables_dir, jobs.PER_SECOND)))
    return profiles.burst_episodes(bursts)


def sliding_request_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per customer in one-minute windows sliding every ten seconds."""
    return profiles.sliding_request_rates(_requests(spark, tables_dir, jobs.PER_SECOND))


# --- alert reports -----------------------------------------------------------


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.unified_alerts(jobs._requests(spark, tables_dir, envelopes.REQUEST_FIELDS, shared=True))


def daily_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and alerted customers per rule, system and day."""
    alerts = _alerts(spark, tables_dir)
    return alerts.groupBy("rule", "system", "day").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("cust_id").alias("customers")
    )


def multi_rule_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers tripping two or more different rules on the same day."""
    alerts = _alerts(spark, tables_dir)
    return (
        alerts.groupBy("system", "cust_id", "day")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"), F.count(F.lit(1)).alias("alerts"))
        .filter(F.size("rules") >= 2)
    )


def alert_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests behind every alert, with their place in the log."""
    position = {name: F.col(name) for name in ("topic", "kafka_partition", "kafka_offset")}
    requests = envelopes.requests(
        tables.log_records(spark, tables_dir), extra=position, columns=envelopes.REQUEST_FIELDS, shared=True
    )
    behind = rules.evidence(requests, jobs.unified_alerts(requests))
    fields = ("event_time", "log_date", "func_id", "client_ip", "server")
    return behind.select("alert_id", "record_id", "rule", *fields, *position)


def recheck_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that were missed or understated because requests lay in quarantine for wrongly cased names.

    Only customers with repaired requests are judged again.
    """
    checkpoint_dir(spark)
    log = tables.log_records(spark, tables_dir)
    repaired = envelopes.repaired(log).select(*envelopes.REQUEST_COLUMNS).checkpoint()
    customers = repaired.select("system", "cust_id").distinct()
    before = envelopes.requests(log).join(customers, ["system", "cust_id"], "left_semi").checkpoint()
    value = F.col("value").cast("bigint")
    old = jobs.unified_alerts(before).select("alert_id", value.alias("old_value"))
    new = jobs.unified_alerts(before.unionByName(repaired)).select("alert_id", "rule", "system", "cust_id", value.alias("new_value"))
    raised = new.join(old, "alert_id", "left").filter(F.col("old_value").isNull() | (F.col("new_value") > F.col("old_value")))
    raised = raised.checkpoint()
    behind = rules.evidence(repaired, raised).groupBy("alert_id").agg(F.count(F.lit(1)).alias("repaired"))
    return raised.join(behind, "alert_id").select("alert_id", "rule", "system", "cust_id", "old_value", "new_value", "repaired")


def rate_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a customer sent more than 50 requests within any 30 seconds."""
    return episodes.rate_episodes(detectors.second_counts(_requests(spark, tables_dir, jobs.PER_SECOND)))


def alerts_with_settings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of all five rules over the full history, each judged by the settings of its own time."""
    values = settings.timeline(tables.detector_settings(spark, tables_dir))
    history = operations.written_history(spark, tables_dir)
    setting = lambda name, time="start": settings.valid_at(values, name, F.col(time))
    counts = detectors.second_counts(history).withColumnRenamed("event_time", "start").withColumn("seconds", F.lit(1))
    slot, hour = F.split("limit_value", "-"), F.hour("start")
    off_hours = counts.withColumn("limit_value", setting("timeslot"))
    off_hours = off_hours.filter((hour > slot[0].try_cast("bigint")) & (hour < slot[1].try_cast("bigint")))
    length = F.nullif(setting("batchDuration", "event_time").try_cast("bigint"), F.lit(0))
    timed = history.filter("system != 'kcbp' and event_time is not null").withColumn("seconds", length).filter("seconds is not null")
    timed = timed.withColumn("start", detectors.window_start(F.col("event_time"), F.col("seconds")))
    found = {
        "burst": (counts, "highHrequency"),
        "rate": (timed.groupBy("system", "cust_id", "start", "seconds").agg(F.count(F.lit(1)).alias("count")), "rps"),
    }
    for rule, spread, name in (("clients", detectors.client_spread, "cip"), ("servers", detectors.server_spread, "sip")):
        days = spread(history).withColumn("start", F.col("log_date").cast("timestamp")).withColumn("seconds", F.lit(86_400))
        found[rule] = days, name
    parts = [off_hours.withColumn("rule", F.lit("offhours"))]
    for rule, (groups, name) in found.items():
        judged = groups.withColumns({"rule": F.lit(rule), "limit_value": setting(name)})
        parts.append(judged.filter(F.col("count") > F.col("limit_value").try_cast("bigint")))
    columns = ["rule", "system", "cust_id", "start", F.col("seconds").cast("bigint").alias("seconds"), "count", "limit_value"]
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in parts])


def limit_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and alerted customers that every possible limit of a rule would have given over the full history."""
    history = operations.written_history(spark, tables_dir)
    counts = {
        "burst": detectors.second_counts(history),
        "rate": detectors.request_rates(history).withColumnRenamed("pv", "count"),
        "clients": detectors.client_spread(history),
        "servers": detectors.server_spread(history),
    }
    parts = [found.select(F.lit(rule).alias("rule"), "system", "cust_id", "count") for rule, found in counts.items()]
    return rules.limit_curve(reduce(DataFrame.unionByName, parts))


# --- settings-driven rules ------------------------------------------------------


def rates_over_settings(requests: DataFrame, values: dict[str, dict[str, str]]) -> DataFrame:
    """Windows over the limit, with each system's own window length, limit and counted codes."""
    requests = requests.filter(F.col("system").isin("fuyi", "jh", "ruizhi") & F.col("event_time").isNotNull())
    # Windows of no length hold no request.
    every = F.nullif(settings.per_system(values, "batchDuration", int), F.lit(0))
    lc = settings.per_system(values, "lc_func")
    qc = settings.per_system(values, "qc_func")
    limit = settings.per_system(values, "rps", int)
    rates = (
        requests.withColumn("window_start", detectors.window_start(F.col("event_time"), every))
        .filter(F.col("window_start").isNotNull())
        .groupBy("system", "cust_id", "window_start")
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.count_if(F.col("func_id") == lc).alias("lc"),
            F.count_if(F.col("func_id") == qc).alias("qc"),
        )
        .withColumn("limit_value", limit.cast("bigint"))
    )
    return rates.filter(F.greatest("pv", "lc", "qc") > F.col("limit_value"))


def rate_alerts_with_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate rule with each system's own window, limit and counted codes."""
    values = settings.resolve(tables.detector_settings(spark, tables_dir))
    return rates_over_settings(_requests(spark, tables_dir, jobs.PER_WINDOW), values)


def spreads_over_settings(requests: DataFrame, values: dict[str, dict[str, str]]) -> DataFrame:
    """Customer-days with more client addresses or servers than each system's own limits."""
    parts = []
    for rule, spread, name in (
        ("clients", detectors.client_spread(requests), "cip"),
        ("servers", detectors.server_spread(requests), "sip"),
    ):
        limit = settings.per_system(values, name, int).cast("bigint")
        parts.append(
            spread.withColumn("limit_value", limit)
            .filter(F.col("count") > F.col("limit_value"))
            .select(F.lit(rule).alias("rule"), "system", "cust_id", "log_date", "count", "limit_value")
        )
    return parts[0].unionByName(parts[1])


def spread_alerts_with_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client and server spread rules with each system's own limits."""
    values = settings.resolve(tables.detector_settings(spark, tables_dir))
    requests = _requests(spark, tables_dir, ("system", "cust_id", "log_date", "client_ip", "server"), shared=True)
    return spreads_over_settings(requests, values)


def bursts_over_settings(requests: DataFrame, values: dict[str, dict[str, str]]) -> DataFrame:
    """Seconds with more requests than each system's own limit."""
    limit = settings.per_system(values, "highHrequency", int).cast("bigint")
    counts = detectors.second_counts(requests).withColumn("limit_value", limit)
    return counts.filter(F.col("count") > F.col("limit_value"))


def burst_alerts_with_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The burst rule with each system's own limit (highHrequency) from the settings table."""
    values = settings.resolve(tables.detector_settings(spark, tables_dir))
    found = bursts_over_settings(_requests(spark, tables_dir, jobs.PER_SECOND), values)
    return found.select("system", "cust_id", "event_time", "count", "limit_value")


def off_hours_of_settings(requests: DataFrame, values: dict[str, dict[str, str]]) -> DataFrame:
    """Seconds within each system's own suspect hours (both ends exclusive)."""
    counts = detectors.second_counts(requests)
    for end, name in enumerate(("slot_from", "slot_to")):
        counts = counts.withColumn(name, settings.per_system(values, "timeslot", lambda v, end=end: int(v.split("-")[end])))
    return rules.off_hours(counts, F.col("slot_from"), F.col("slot_to"))


def off_hours_with_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The off-hours rule with each system's own suspect hours (timeslot ``lo-hi``, both ends exclusive)."""
    values = settings.resolve(tables.detector_settings(spark, tables_dir))
    found = off_hours_of_settings(_requests(spark, tables_dir, jobs.PER_SECOND), values)
    return found.select("system", "cust_id", "event_time", "count", "slot_from", "slot_to")


# --- sketches --------------------------------------------------------------------


def approx_client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A distinct count does not change when a redelivered copy repeats an address.
    """Estimated distinct client addresses per customer and day, from mergeable HLL sketches."""
    requests = _requests(spark, tables_dir, jobs.CLIENT_SETS, distinct=False).filter(F.col("log_date").isNotNull())
    return sketches.approx_distinct(requests, "client_ip", ["system", "cust_id", "log_date"])


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99/p99.9 of 30-second request counts per system and day."""
    return sketches.rate_quantiles(detectors.request_rates(_requests(spark, tables_dir, jobs.PER_WINDOW)))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with at least 1% of a system's daily requests, from Misra-Gries summaries."""
    return sketches.heavy_customers(_requests(spark, tables_dir, ("system", "cust_id", "log_date")))


# --- account rings ----------------------------------------------------------------

# An address used by more than this many customers on one day is treated as
# a shared gateway (carrier NAT, office proxy) and links nobody.
GATEWAY_CUSTOMERS = 50


def _member(system: str = "system", cust: str = "cust_id"):
    return F.concat(F.col(system), F.lit("|"), F.col(cust))


def shared_ip_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of customers linked, transitively, by client addresses shared on the same day."""
    uses = (
        _requests(spark, tables_dir, jobs.CLIENT_SETS, distinct=False)
        .filter(F.col("client_ip").isNotNull() & F.col("log_date").isNotNull())
        .select(_member().alias("node"), "client_ip", "log_date")
        .distinct()
    )
    hubs = uses.groupBy("client_ip", "log_date").agg(F.count(F.lit(1)).alias("_customers"))
    kept = uses.join(
        hubs.filter(F.col("_customers") <= GATEWAY_CUSTOMERS).drop("_customers"), ["client_ip", "log_date"], "left_semi"
    )
    edges = kept.select("node", F.concat_ws("|", "client_ip", F.col("log_date").cast("string")).alias("hub"))
    grouped = graph.groups(edges)
    return grouped.select(
        F.split_part("node", F.lit("|"), F.lit(1)).alias("system"),
        F.substr("node", F.instr("node", "|") + F.lit(1)).alias("cust_id"),
        "group_id",
        "group_size",
    )


def shared_device_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of customers linked, transitively, by a shared device, across systems and days."""
    uses = (
        _with_mac(spark, tables_dir)
        .filter(F.col("mac").isNotNull() & F.col("log_date").isNotNull())
        .select(_member().alias("node"), F.col("mac").alias("hub"))
        .distinct()
    )
    grouped = graph.groups(uses)
    devices = (
        uses.join(grouped, "node")
        .groupBy("group_id")
        .agg(F.count_distinct("hub").alias("devices"))
    )
    return grouped.join(devices, "group_id").select(
        F.split_part("node", F.lit("|"), F.lit(1)).alias("system"),
        F.substr("node", F.instr("node", "|") + F.lit(1)).alias("cust_id"),
        "group_id",
        "group_size",
        "devices",
    )


# --- scores -------------------------------------------------------------------------


def customer_rate_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customer-days far above the customer's peak rates of the archived week."""
    # A profile reads its requests twice, so they are shuffled once, like those of the log.
    archive = operations.replay_archive(spark, tables_dir).repartition("file_path", "line_no")
    archive = envelopes.keep_rows(archive, F.lit(True))
    training = profiles.customer_day_profile(archive)
    live = profiles.customer_day_profile(_requests(spark, tables_dir, PROFILE, shared=True))
    return scoring.rate_baseline(training, live)


def behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-days grouped by behaviour with k-means."""
    return scoring.clusters(profiles.customer_day_profile(_requests(spark, tables_dir, PROFILE, shared=True)))


def anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each customer-day is against all others (robust z-scores)."""
    return scoring.outlier_scores(profiles.customer_day_profile(_requests(spark, tables_dir, PROFILE, shared=True)))
