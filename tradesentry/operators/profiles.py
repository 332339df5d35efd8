"""Behaviour profiles and activity breakdowns built from the requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesentry.defaults import BATCH_SECONDS, LC_FUNC, OFF_HOURS, QC_FUNC
from tradesentry.operators.detectors import window_start

PROFILE_COLUMNS = (
    "requests",
    "max_per_second",
    "max_per_window",
    "clients",
    "servers",
    "off_hours",
    "lc",
    "qc",
)


def customer_day_profile(
    requests: DataFrame,
    every: int = BATCH_SECONDS,
    lc_code: str = LC_FUNC,
    qc_code: str = QC_FUNC,
    hours: tuple[int, int] = OFF_HOURS,
) -> DataFrame:
    """One row per system, customer and logged day with all five detector metrics.

    Rows count on their ``log_date`` even when their time falls on another
    date. The per-second and per-window peaks are built bottom-up: counts per
    second, then per window, then per day, each step a partial aggregate
    before its shuffle, so a very busy customer is reduced on the map side.
    Addresses and servers are counted beside them, since most seconds hold one
    request and sets of their own would cost more than the counts. So
    ``requests`` is read twice; its last step should be a shuffle that both share.
    """
    day, hour = ["system", "cust_id", "log_date"], F.hour("event_time")
    day_rows = requests.filter(F.col("log_date").isNotNull())
    per_second = day_rows.groupBy(*day, "event_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((hour > hours[0]) & (hour < hours[1])).alias("off"),
        F.count_if(F.col("func_id") == F.lit(lc_code)).alias("lc"),
        F.count_if(F.col("func_id") == F.lit(qc_code)).alias("qc"),
    )
    per_window = per_second.withColumn("window_start", window_start(F.col("event_time"), every)).groupBy(*day, "window_start").agg(
        F.sum("n").alias("n"),
        F.max(F.when(F.col("event_time").isNotNull(), F.col("n"))).alias("peak_second"),
        F.sum("off").alias("off"),
        F.sum("lc").alias("lc"),
        F.sum("qc").alias("qc"),
    )
    used = day_rows.groupBy(*day).agg(
        F.count_distinct("client_ip").alias("clients"), F.count_distinct("server").alias("servers")
    )
    per_day = per_window.unionByName(used, allowMissingColumns=True).groupBy(*day).agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.max("peak_second").cast("bigint").alias("max_per_second"),
        F.max(F.when(F.col("window_start").isNotNull(), F.col("n"))).cast("bigint").alias("max_per_window"),
        F.max("clients").alias("clients"),
        F.max("servers").alias("servers"),
        F.sum("off").cast("bigint").alias("off_hours"),
        F.sum("lc").cast("bigint").alias("lc"),
        F.sum("qc").cast("bigint").alias("qc"),
    )
    return per_day.select("system", "cust_id", "log_date", *PROFILE_COLUMNS)


def hourly_activity(requests: DataFrame) -> DataFrame:
    """Requests and active customers per system, date and wall-clock hour."""
    return (
        requests.filter(F.col("event_time").isNotNull())
        .groupBy("system", F.to_date("event_time").alias("event_date"), F.hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("cust_id").alias("customers"))
    )


def top_customers(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest customers per system and day, ties broken by customer id.

    Ranks are taken with only the rank in the window, so Spark keeps the top
    ``n`` of each day per task before the shuffle; the share divides by the
    day's total, aggregated separately from the same per-customer counts.
    """
    per_customer = (
        requests.filter(F.col("log_date").isNotNull())
        .groupBy("system", "log_date", "cust_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    day = Window.partitionBy("system", "log_date").orderBy(F.col("requests").desc(), F.col("cust_id").asc())
    top = per_customer.withColumn("rank", F.row_number().over(day)).filter(F.col("rank") <= n)
    totals = per_customer.groupBy("system", "log_date").agg(F.sum("requests").alias("_total"))
    return top.join(totals, ["system", "log_date"]).select(
        "system", "log_date", "rank", "cust_id", "requests", (F.col("requests") / F.col("_total")).alias("share")
    )


def latency_summary(requests: DataFrame) -> DataFrame:
    """Logged latency per system, server and day (needs an integer ``latence`` column)."""
    return (
        requests.filter(F.col("log_date").isNotNull() & F.col("latence").isNotNull())
        .groupBy("system", "server", "log_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("latence").alias("min_latence"),
            F.max("latence").alias("max_latence"),
            F.avg("latence").alias("avg_latence"),
        )
    )


def func_mix(requests: DataFrame) -> DataFrame:
    """Requests per function code (null is its own code), system and day, with their share."""
    per_func = (
        requests.filter(F.col("log_date").isNotNull())
        .groupBy("system", "func_id", "log_date")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("cust_id").alias("customers"))
    )
    day = Window.partitionBy("system", "log_date")
    return per_func.withColumn("share", F.col("requests") / F.sum("requests").over(day))


def server_load_minutes(requests: DataFrame) -> DataFrame:
    """Requests and distinct customers per server and minute."""
    return (
        requests.filter(F.col("server").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("system", "server", F.date_trunc("minute", "event_time").alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("cust_id").alias("customers"))
    )


def cross_system_customers(requests: DataFrame) -> DataFrame:
    """Customer ids seen in two or more systems, with those systems and all their requests."""
    return (
        requests.groupBy("cust_id")
        .agg(F.sort_array(F.collect_set("system")).alias("systems"), F.count(F.lit(1)).alias("requests"))
        .filter(F.size("systems") >= 2)
    )


def shared_client_ips(requests: DataFrame, more_than: int = 5) -> DataFrame:
    """Client addresses used by more than ``more_than`` customers on one day."""
    return (
        requests.filter(F.col("client_ip").isNotNull() & F.col("log_date").isNotNull())
        .groupBy("client_ip", "log_date")
        .agg(
            F.count_distinct("system", "cust_id").alias("customers"),
            F.count(F.lit(1)).alias("requests"),
        )
        .filter(F.col("customers") > more_than)
    )


def device_spread(requests: DataFrame) -> DataFrame:
    """Distinct devices (upper-case MAC) per customer and day (needs a ``mac`` column)."""
    return (
        requests.filter(F.col("log_date").isNotNull() & F.col("mac").isNotNull())
        .groupBy("system", "cust_id", "log_date")
        .agg(F.array_sort(F.collect_set("mac")).alias("devices"))
        .withColumn("count", F.size("devices").cast("bigint"))
    )


def new_client_ips(history: DataFrame, live_days: DataFrame) -> DataFrame:
    """Addresses a customer uses for the first time on a live day.

    ``history`` holds all requests (archived and live); ``live_days`` the
    distinct ``log_date`` values of the live requests.
    """
    used = history.filter(F.col("client_ip").isNotNull() & F.col("log_date").isNotNull())
    per_day = used.groupBy("system", "cust_id", "client_ip", "log_date").agg(F.count(F.lit(1)).alias("n"))
    first = per_day.groupBy("system", "cust_id", "client_ip").agg(
        F.min("log_date").alias("first_date"),
        F.min_by("n", "log_date").alias("requests"),
    )
    return first.join(live_days.withColumnRenamed("log_date", "first_date"), "first_date", "left_semi").select(
        "system", "cust_id", "client_ip", "first_date", F.col("requests").cast("bigint").alias("requests")
    )


def customer_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per system and customer, split by silences of ``gap_minutes`` or more.

    Built in two levels so no task orders a customer's whole history:
    requests are counted per logged second, sessions are cut within each
    customer-day (a busy customer's days go to different tasks), and the
    day-sessions, far fewer, are then stitched where a session runs across
    midnight with a gap below the limit.
    """
    gap_seconds = gap_minutes * 60
    per_second = (
        requests.filter(F.col("event_time").isNotNull())
        .groupBy("system", "cust_id", "event_time")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("func_id").alias("funcs"))
        .withColumn("_day", F.to_date("event_time"))
    )
    in_day = Window.partitionBy("system", "cust_id", "_day").orderBy("event_time")
    gap = F.unix_seconds("event_time") - F.unix_seconds(F.lag("event_time").over(in_day))
    cut = per_second.withColumn("_new", F.when(gap.isNull() | (gap >= gap_seconds), 1).otherwise(0))
    cut = cut.withColumn("_part", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    day_sessions = cut.groupBy("system", "cust_id", "_day", "_part").agg(
        F.min("event_time").alias("start"),
        F.max("event_time").alias("end"),
        F.sum("n").alias("n"),
        F.array_distinct(F.flatten(F.collect_list("funcs"))).alias("funcs"),
    )
    across = Window.partitionBy("system", "cust_id").orderBy("start")
    joined_gap = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(across))
    stitched = day_sessions.withColumn("_new", F.when(joined_gap.isNull() | (joined_gap >= gap_seconds), 1).otherwise(0))
    stitched = stitched.withColumn("_session", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("system", "cust_id", "_session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n").cast("bigint").alias("requests"),
        F.size(F.array_distinct(F.flatten(F.collect_list("funcs")))).cast("bigint").alias("functions"),
    ).drop("_session")


def burst_episodes(bursts: DataFrame, join_within: int = 5) -> DataFrame:
    """Merge burst seconds no more than ``join_within`` s apart into episodes.

    ``bursts`` holds one row per burst second (``system, cust_id, event_time,
    count``), so the ordered pass per customer is over burst seconds only.
    """
    order = Window.partitionBy("system", "cust_id").orderBy("event_time")
    gap = F.unix_seconds("event_time") - F.unix_seconds(F.lag("event_time").over(order))
    starts = bursts.withColumn("_new", F.when(gap.isNull() | (gap > join_within), 1).otherwise(0))
    numbered = starts.withColumn("_episode", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("system", "cust_id", "_episode").agg(
        F.min("event_time").alias("episode_start"),
        F.max("event_time").alias("episode_end"),
        F.count(F.lit(1)).alias("seconds"),
        F.sum("count").cast("bigint").alias("requests"),
        F.max("count").alias("peak"),
    ).drop("_episode")


def sliding_request_rates(requests: DataFrame, length: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Requests per system, customer and sliding window (one minute every ten seconds by default)."""
    return (
        requests.filter(F.col("event_time").isNotNull())
        .groupBy("system", "cust_id", F.window("event_time", length, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("pv"))
        .select("system", "cust_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv")
    )
