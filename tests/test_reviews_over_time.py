"""Reviews of alerts, rates and consumers against plain Python over all rows of the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tradesentry.defaults import SYSTEMS
from tradesentry.operators import episodes, offsets, settings
from tradesentry.plans import analytics, delivery, jobs, operations
from tradesentry.sources import tables

SECOND = dt.timedelta(seconds=1)


@pytest.fixture(scope="module")
def requests(spark, tables_odd):
    return jobs.ingest_requests(spark, tables_odd).collect()


def brute_episodes(counts, seconds, limit):
    found, by_customer = set(), defaultdict(dict)
    for system, cust, time, n in counts:
        by_customer[system, cust][time] = n
    for customer, own in by_customer.items():
        ahead = {t: sum(own.get(t + i * SECOND, 0) for i in range(seconds)) for t in own}
        starts = sorted(t for t, n in ahead.items() if n > limit)
        while starts:
            one = [starts.pop(0)]
            while starts and starts[0] - one[-1] < seconds * SECOND:
                one.append(starts.pop(0))
            last = max(t for t in own if one[-1] <= t < one[-1] + seconds * SECOND)
            found.add((*customer, one[0], last, sum(n for t, n in own.items() if one[0] <= t <= last), max(ahead[t] for t in one)))
    return found


def test_rates_over_the_limit_in_any_interval(spark, tables_odd, requests):
    night = dt.datetime(2024, 1, 2, 23, 59, 40)
    # Made-up counts: 60 requests across :29 and :31, a chain of breaches over midnight, and a quiet customer.
    rows = [("fuyi", "A", dt.datetime(2024, 1, 2, 10, 0, 29), 30), ("fuyi", "A", dt.datetime(2024, 1, 2, 10, 0, 31), 30)]
    rows += [("jh", "B", night + i * 7 * SECOND, 15) for i in range(9)] + [("jh", "C", night, 50)]
    counts = spark.createDataFrame(rows, "system string, cust_id string, event_time timestamp, count bigint")
    assert {tuple(r) for r in episodes.rate_episodes(counts).collect()} == brute_episodes(rows, 30, 50)
    found = Counter((r["system"], r["cust_id"], r["event_time"]) for r in requests if r["event_time"])
    found = [(*key, n) for key, n in found.items()]
    counts = spark.createDataFrame(found, "system string, cust_id string, event_time timestamp, count bigint")
    want = brute_episodes(found, 30, 5)
    assert {tuple(r) for r in episodes.rate_episodes(counts, limit=5).collect()} == want and len(want) > 10
    assert {tuple(r) for r in analytics.rate_episodes(spark, tables_odd).collect()} == brute_episodes(found, 30, 50)


def test_lag_at_every_commit(spark, tables_odd):
    log, commits = defaultdict(set), {}
    for r in tables.log_records(spark, tables_odd).collect():
        log[r["topic"], r["kafka_partition"]].add((r["kafka_offset"], r["kafka_ts"]))
    for r in tables.consumer_offsets(spark, tables_odd).collect():
        key = r["consumer_group"], r["topic"], r["kafka_partition"], r["committed_at"]
        commits[key] = max(commits.get(key, -1), r["committed_offset"])
    want = set()
    for (group, topic, partition, at), offset in commits.items():
        held = log[topic, partition]
        end = max((o for o, ts in held if ts <= at), default=None)
        pending = sorted({o for o, _ in held if end is not None and offset <= o <= end})
        waited = (at - min(ts for o, ts in held if o == pending[0])) // SECOND if pending else None
        want.add((group, topic, partition, at, offset, end, len(pending), waited))
    assert {tuple(r) for r in operations.consumer_lag(spark, tables_odd).collect()} == want


def test_places_in_the_log_are_found_without_reading_a_block_once_per_row(spark):
    # A made-up log of one partition with a gap.
    log = spark.createDataFrame(
        [("t", 0, offset, dt.datetime(2024, 1, 2, 10, 0, offset)) for offset in (1, 2, 3, 7, 8)],
        "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp",
    )
    asked = spark.createDataFrame([("t", 0, o) for o in (1, 4, 8, 9)], "topic string, kafka_partition int, offset bigint")
    places = offsets._places(log, asked)
    found = {(r["offset"], r["smaller"], r["arrived"] and r["arrived"].second) for r in places.collect()}
    assert found == {(1, 0, 1), (4, 3, 7), (8, 4, 8), (9, 5, None)}
    plan = places._jdf.queryExecution().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_alerts_are_raised_when_their_rule_first_applies(spark, tables_odd, requests):
    found = {r["alert_id"]: r for r in delivery.alert_delay(spark, tables_odd).collect()}
    assert set(found) == {r["alert_id"] for r in jobs.alert_messages(spark, tables_odd).select("alert_id").collect()}
    arrived = defaultdict(list)
    for r in requests:
        if r["log_date"] and r["client_ip"]:
            arrived[f"clients|{r['system']}|{r['cust_id']}|{r['log_date']:%Y%m%d}"].append((r["kafka_ts"], r["client_ip"]))
        if r["event_time"]:
            arrived[f"burst|{r['system']}|{r['cust_id']}|{r['event_time']:%Y%m%d%H%M%S}"].append((r["kafka_ts"], r["record_id"]))
    posted = tables.read_table(spark, tables_odd, "alert_deliveries").collect()
    for alert_id, row in found.items():
        if row["rule"] in ("clients", "burst"):
            seen, limit = [], 5 if row["rule"] == "clients" else 20
            for ts, item in sorted(arrived[alert_id]):
                if item not in seen:
                    seen.append(item)
                if len(seen) > limit:
                    break
            assert row["raised_at"] == ts
        good = [p["attempted_at"] for p in posted if p["alert_id"] == alert_id and p["status"] and 0 < p["status"] <= 301]
        assert row["delivered_at"] == min(good, default=None)
        assert row["delay_seconds"] == ((min(good) - row["raised_at"]) // SECOND if good else None)


def test_repaired_requests_raise_what_was_missed(spark, tables_odd):
    old = {r["alert_id"]: int(r["value"]) for r in jobs.alert_messages(spark, tables_odd).collect()}
    found = analytics.recheck_alerts(spark, tables_odd).collect()
    assert found
    for row in found:
        assert row["old_value"] == old.get(row["alert_id"]) and row["repaired"] >= 1
        assert row["new_value"] > (row["old_value"] or 0)
        if row["old_value"] and row["rule"] in ("burst", "offhours", "rate"):
            assert row["new_value"] - row["old_value"] == row["repaired"]


def test_settings_of_every_time_equal_those_resolved_then(spark, tables_odd):
    history = tables.detector_settings(spark, tables_odd)
    line = settings.timeline(history)
    times = sorted({r[0] for r in history.select("updated_at").collect()})
    for at in (times[0] - SECOND, times[len(times) // 2], times[-1]):
        then = settings.resolve(history.filter(history["updated_at"] <= at))
        for system in SYSTEMS:
            for name, values in line[system].items():
                assert next(v for since, v in values if since is None or since <= at) == then[system][name]


def test_alerts_are_judged_by_the_settings_of_their_time(spark, tables_odd):
    line = settings.timeline(tables.detector_settings(spark, tables_odd))
    valid = lambda system, name, at: next(v for since, v in line[system][name] if since is None or since <= at)
    groups, length = defaultdict(set), {}
    for r in operations.backfill_requests(spark, tables_odd).collect():
        customer, at, ref = (r["system"], r["cust_id"]), r["event_time"], (r["source"], r["source_ref"])
        if at:
            groups["burst", *customer, at, 1].add(ref)
            groups["offhours", *customer, at, 1].add(ref)
            width = int(valid(r["system"], "batchDuration", at))
            if width and r["system"] != "kcbp":
                epoch = int(at.replace(tzinfo=dt.timezone.utc).timestamp())
                groups["rate", *customer, at - (epoch % width) * SECOND, width].add(ref)
        if r["log_date"]:
            day = dt.datetime.combine(r["log_date"], dt.time())
            for rule, value in (("clients", r["client_ip"]), ("servers", r["server"])):
                if value is not None:
                    groups[rule, *customer, day, 86400].add(value)
    names, want = {"burst": "highHrequency", "offhours": "timeslot", "rate": "rps", "clients": "cip", "servers": "sip"}, set()
    for (rule, system, cust, start, seconds), members in groups.items():
        limit = valid(system, names[rule], start)
        low, _, high = limit.partition("-")
        if int(low) < start.hour < int(high) if high else len(members) > int(limit):
            want.add((rule, system, cust, start, seconds, len(members), limit))
    assert want and {tuple(r) for r in analytics.alerts_with_settings_history(spark, tables_odd).collect()} == want
