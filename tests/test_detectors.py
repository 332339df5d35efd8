"""Rule boundaries and detector laws on small built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import fuyi, jh, kcbp, log_table
from tradesentry.operators import detectors, envelopes, profiles, rules


def _requests(spark, values):
    return envelopes.requests(log_table(spark, values))


def test_burst_needs_more_than_twenty_in_one_second(spark):
    values = [kcbp("A", "20240102-100000")] * 0
    values += [kcbp("A", "20240102-100000") for _ in range(20)]
    values += [kcbp("B", "20240102-100001") for _ in range(21)]
    alerts = rules.burst_alerts(detectors.second_counts(_requests(spark, values))).collect()
    assert [(a["cust_id"], a["count"]) for a in alerts] == [("B", 21)]
    assert alerts[0]["alert_id"] == "burst|kcbp|B|20240102100001"


def test_rate_needs_more_than_fifty_in_a_window(spark):
    at = "20240102 10:00:{:02d}"
    values = [fuyi("A", at.format(i % 30)) for i in range(50)]
    values += [fuyi("B", at.format(30 + i % 30)) for i in range(51)]
    alerts = rules.rate_alerts(detectors.request_rates(_requests(spark, values))).collect()
    assert [(a["cust_id"], a["pv"], a["window_start"]) for a in alerts] == [
        ("B", 51, dt.datetime(2024, 1, 2, 10, 0, 30))
    ]


def test_windows_split_at_half_minutes(spark):
    rates = detectors.request_rates(
        _requests(spark, [fuyi("A", "20240102 10:00:29"), fuyi("A", "20240102 10:00:30")])
    ).collect()
    assert sorted(r["window_start"].second for r in rates) == [0, 30]


def test_counted_functions_are_true_conditional_counts(spark):
    values = [
        fuyi("A", "20240102 10:00:01", func="410311"),
        fuyi("A", "20240102 10:00:02", func="410312"),
        fuyi("A", "20240102 10:00:03", func="410310"),
        fuyi("B", "20240102 10:00:01", func="410310"),
        fuyi("C", "20240102 10:00:01", func=""),
    ]
    rates = {r["cust_id"]: (r["pv"], r["lc"], r["qc"]) for r in detectors.request_rates(_requests(spark, values)).collect()}
    assert rates == {"A": (3, 1, 1), "B": (1, 0, 0), "C": (1, 0, 0)}


def test_spread_counts_distinct_addresses_and_alerts_above_five(spark):
    day = "20240102 10:00:00"
    five = [fuyi("A", day, wal=f"FY10.0.0.{i % 5}") for i in range(12)]
    six = [fuyi("B", day, wal=f"FY10.0.0.{i % 6}") for i in range(12)]
    spread = detectors.client_spread(_requests(spark, five + six))
    got = {r["cust_id"]: (r["count"], r["ips"]) for r in spread.collect()}
    assert got["A"][0] == 5 and got["B"][0] == 6
    assert got["B"][1] == sorted(got["B"][1])
    alerts = rules.client_alerts(spread).collect()
    assert [a["cust_id"] for a in alerts] == ["B"]
    assert alerts[0]["alert_id"] == "clients|fuyi|B|20240102"


def test_two_customers_give_two_spread_rows(spark):
    spread = detectors.server_spread(
        _requests(spark, [fuyi("A", "20240102 10:00:00"), fuyi("B", "20240102 10:00:00")])
    )
    assert spread.count() == 2


def test_off_hours_ends_are_exclusive(spark):
    values = [
        kcbp("A", "20240102-155959"),
        kcbp("A", "20240102-160000"),
        kcbp("A", "20240102-195959"),
        kcbp("A", "20240102-200000"),
    ]
    kept = rules.off_hours(detectors.second_counts(_requests(spark, values))).collect()
    assert sorted(r["event_time"].strftime("%H:%M:%S") for r in kept) == ["16:00:00", "19:59:59"]


def test_jh_day_is_the_trading_day_not_the_date_of_the_time(spark):
    spread = detectors.client_spread(_requests(spark, [jh("H", "20240102T000001.948+08:00", "20240101")])).collect()
    assert spread[0]["log_date"] == dt.date(2024, 1, 1)


def test_laws_on_the_odd_tables(spark, tables_odd):
    from tradesentry.sources import tables

    requests = envelopes.requests(tables.log_records(spark, tables_odd)).cache()
    rates = detectors.request_rates(requests)
    assert rates.filter(F.col("lc") + F.col("qc") > F.col("pv")).count() == 0
    with_time = requests.filter(F.col("event_time").isNotNull()).count()
    assert rates.agg(F.sum("pv")).first()[0] == with_time
    assert detectors.second_counts(requests).agg(F.sum("count")).first()[0] == with_time
    spread = detectors.client_spread(requests)
    assert spread.filter((F.col("count") != F.size("ips")) | (F.col("count") < 1)).count() == 0
    requests.unpersist()


def test_order_and_partitioning_do_not_change_results(spark, tables_odd):
    from tradesentry.sources import tables

    raw = tables.log_records(spark, tables_odd)
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a = detectors.request_rates(envelopes.requests(raw)).exceptAll(detectors.request_rates(envelopes.requests(shuffled)))
    assert a.count() == 0
    b = profiles.customer_day_profile(envelopes.requests(raw)).exceptAll(
        profiles.customer_day_profile(envelopes.requests(shuffled))
    )
    assert b.count() == 0


def test_sessions_run_across_midnight(spark):
    values = [
        fuyi("A", "20240102 23:50:00"),
        fuyi("A", "20240103 00:10:00", func="410311"),  # 20 minutes later, past midnight: same session
        fuyi("A", "20240103 00:40:00"),  # 30 minutes of silence: a new session
        fuyi("A", "20240103 00:40:00"),
    ]
    got = sorted(
        (r["session_start"].strftime("%d %H:%M"), r["session_end"].strftime("%d %H:%M"), r["requests"], r["functions"])
        for r in profiles.customer_sessions(_requests(spark, values)).collect()
    )
    assert got == [("02 23:50", "03 00:10", 2, 2), ("03 00:40", "03 00:40", 2, 1)]
