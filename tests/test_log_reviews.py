"""Offset gaps, evidence behind alerts, limits in retrospect and repaired messages, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.helpers import fuyi, kcbp, log_table
from tradesentry.operators import envelopes, offsets
from tradesentry.plans import analytics, jobs, operations
from tradesentry.sources import tables
from tradesentry.streaming import ingest


def test_offset_ranges_across_buckets(spark):
    rows = log_table(spark, [None] * 12).filter(~F.col("kafka_offset").isin(1003, 1004, 1008))
    got = offsets.unbroken_ranges(rows.unionByName(rows.limit(2)), bucket=4).orderBy("first_offset").collect()
    assert [(r["first_offset"], r["last_offset"], r["messages"], r["missing_before"]) for r in got] == [
        (1000, 1002, 3, 0),
        (1005, 1007, 3, 2),
        (1009, 1011, 3, 1),
    ]
    assert got[1]["first_ts"].second == 5 and got[1]["last_ts"].second == 7


def test_offset_coverage_of_a_log(spark, tables_odd):
    held = defaultdict(set)
    for r in tables.log_records(spark, tables_odd).select("topic", "kafka_partition", "kafka_offset").collect():
        held[r[0], r[1]].add(r[2])
    starts = {(*place, o) for place, found in held.items() for o in found if o - 1 not in found}
    got = operations.offset_coverage(spark, tables_odd).collect()
    assert {(r["topic"], r["kafka_partition"], r["first_offset"]) for r in got} == starts and len(got) == len(starts)
    assert sum(r["messages"] for r in got) == sum(map(len, held.values()))


def test_every_alert_has_the_requests_it_counts(spark, tables_odd):
    rows = analytics.alert_evidence(spark, tables_odd).collect()
    assert len({(r["alert_id"], r["record_id"]) for r in rows}) == len(rows)
    behind = defaultdict(list)
    for r in rows:
        behind[r["alert_id"]].append(r)
    alerts = jobs.alert_messages(spark, tables_odd).collect()
    assert alerts and set(behind) == {a["alert_id"] for a in alerts}
    for a in alerts:
        found = behind[a["alert_id"]]
        column = {"clients": "client_ip", "servers": "server"}.get(a["rule"], "record_id")
        assert len({r[column] for r in found}) == int(a["value"])


def test_limits_in_retrospect(spark, tables_odd):
    groups, spread = Counter(), defaultdict(set)
    for r in operations.backfill_requests(spark, tables_odd).collect():
        who = (r["system"], r["cust_id"])
        if r["event_time"] is not None:
            groups["burst", *who, r["event_time"]] += 1
            groups["rate", *who, int(r["event_time"].timestamp()) // 30] += 1
        for rule, value in (("clients", r["client_ip"]), ("servers", r["server"])):
            if r["log_date"] is not None and value is not None:
                spread[rule, *who, r["log_date"]].add(value)
    groups.update({key: len(found) for key, found in spread.items()})
    want = set()
    for rule, system, limit in {(k[0], k[1], n) for k, n in groups.items()}:
        over = [k[2] for k, n in groups.items() if k[:2] == (rule, system) and n > limit]
        want.add((rule, system, limit, len(over), len(set(over))))
    assert {tuple(r) for r in analytics.limit_backtest(spark, tables_odd).collect()} == want


def test_names_in_another_letter_case_are_repaired(spark):
    # Made-up messages with wrongly cased names.
    wrong_type = kcbp("K", "20240102-100000") | {"logTypeName": "KCBP_Biz_log"}
    wrong_field = fuyi(None, "20240102 10:00:00", CUSTID="", CustId="B", custid="C")
    padded = fuyi("", "20240102 10:00:00", cUSTID=" x ")
    values = [wrong_type, wrong_field, padded, fuyi("A", "20240102 10:00:00"), fuyi("", "20240102 10:00:00"), "{bad"]
    got = {r["record_id"]: (r["reason"], r["system"], r["cust_id"]) for r in envelopes.repaired(log_table(spark, values)).collect()}
    assert got == {1: ("unknown_type", "kcbp", "K"), 2: ("no_customer", "fuyi", "B"), 3: ("no_customer", "fuyi", " x ")}


def test_repaired_requests_were_all_quarantined(spark, tables_mid):
    got = operations.replay_quarantine(spark, tables_mid)
    quarantined = jobs.reject_quarantine(spark, tables_mid).select("record_id", "reason")
    assert got.count() > 0
    assert got.join(quarantined, ["record_id", "reason"], "left_anti").count() == 0


def test_field_presence_parses_the_log_once(spark, tables_odd):
    plan = operations.field_presence(spark, tables_odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_usable_requests_are_kept_without_their_text(spark):
    # A made-up log with one usable message and one that is cut off.
    rows = ingest._classified(log_table(spark, [fuyi("A", "20240102 15:24:48"), '{"cut off']))
    assert {(r["reject_code"], r["value"]) for r in rows.collect()} == {(0, None), (1, '{"cut off')}
