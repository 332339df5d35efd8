"""What must happen once: posts of alerts, moves out of quarantine, published messages."""

from __future__ import annotations

import os
import uuid
from collections import Counter, defaultdict

from tradesentry.operators import envelopes
from tradesentry.plans import delivery, jobs, operations
from tradesentry.sinks import publish
from tradesentry.sources import files, tables
from tradesentry.streaming import delivery as alert_delivery
from tradesentry.streaming import ingest


def test_alerts_are_posted_once_across_batches_and_a_restart(spark, scratch, tables_odd):
    folder = os.path.join(scratch, f"deliver-{uuid.uuid4().hex}")
    posts = f"{folder}/posts"
    os.makedirs(posts)

    def transport():
        # Stands in for the endpoint: notes each post in a file, and fails the first post for every third customer.
        def post(url, body):
            from zlib import crc32

            first = not any(name.startswith(f"{crc32(url.encode())}-") for name in os.listdir(posts))
            status = 500 if first and crc32(body) % 3 == 0 else 200
            with open(f"{posts}/{crc32(url.encode())}-{status}-{uuid.uuid4().hex}", "w") as out:
                out.write(url)
            return status

        return post

    log = tables.log_records(spark, tables_odd)
    earlier = tables.read_table(spark, tables_odd, "alert_deliveries")
    slices = files.stage_for_replay(log, f"{folder}/all", 4)
    for half in (slices[:2], slices[2:], []):
        for path in half:
            spark.read.parquet(path).coalesce(1).write.parquet(f"{folder}/source/{os.path.basename(path)}")
        if not half:
            # A last batch without requests posts again what is still open.
            log.limit(0).coalesce(1).write.parquet(f"{folder}/source/part-99999")
        stream = files.replay_stream(spark, f"{folder}/source", 1)
        alert_delivery.start_delivery(stream, earlier, "http://alerts", transport, f"{folder}/out", f"{folder}/ck", None).awaitTermination()
    found = {r["alert_id"]: r for r in alert_delivery.deliveries(spark, f"{folder}/out").collect()}
    messages = {r["alert_id"]: r for r in jobs.alert_messages(spark, tables_odd).collect()}
    assert set(found) == set(messages)
    tries = defaultdict(set)
    for r in earlier.collect():
        tries[r["alert_id"]].add((r["attempted_at"], r["status"]))
    urls = defaultdict(list)
    for name in os.listdir(posts):
        with open(f"{posts}/{name}") as text:
            urls[text.read()].append(int(name.split("-")[1]))
    due = Counter()
    for alert_id, row in found.items():
        arrived = any(status and 0 < status <= 301 for _, status in tries[alert_id])
        assert (row["earlier_attempts"], row["due"]) == (len(tries[alert_id]), not arrived)
        assert (row["status"] is None) == arrived
        due[f"http://alerts?{messages[alert_id]['query']}"] += not arrived
    # Alerts of several rules can share a URL; each of them arrives at most once.
    for url, n in due.items():
        assert urls[url].count(200) <= n
    assert sum(s == 200 for statuses in urls.values() for s in statuses) == sum(r["status"] == 200 for r in found.values())
    assert any(500 in statuses and 200 in statuses for statuses in urls.values())


def test_repaired_messages_are_in_one_table(spark, scratch, tables_odd):
    folder = os.path.join(scratch, f"repair-{uuid.uuid4().hex}")
    requests, quarantine, repairs = (f"{folder}/{name}" for name in ("requests", "quarantine", "repairs"))
    log = tables.log_records(spark, tables_odd)
    ingest.write_log(log, requests, quarantine)
    before = {r[0] for r in ingest.read_quarantine(spark, quarantine).select("record_id").collect()}
    want = {tuple(r) for r in envelopes.repaired(log).collect()}
    # A run that stopped halfway: only some of the repaired requests were written.
    envelopes.repaired(log).limit(2).write.parquet(repairs)
    for _ in range(2):
        ingest.repair_quarantine(spark, quarantine, repairs)
        held = [r["record_id"] for r in ingest.read_requests(spark, requests, repairs).select("record_id").collect()]
        left = [r["record_id"] for r in ingest.read_quarantine(spark, quarantine, repairs).select("record_id").collect()]
        assert len(held) == len(set(held)) and len(left) == len(set(left))
        assert not set(held) & set(left) and before - set(left) == {r[0] for r in want} <= set(held)
    assert want and {tuple(r) for r in operations.replay_quarantine(spark, tables_odd).collect()} == want


def test_messages_are_published_once_and_in_order(spark, scratch, tables_odd):
    target = os.path.join(scratch, f"published-{uuid.uuid4().hex}")
    spark.conf.set(delivery.PUBLISH_SETTING, target)
    try:
        messages = {r["record_id"]: r for r in operations.export_envelopes(spark, tables_odd).collect()}
        arrived = {r["record_id"]: r["kafka_ts"] for r in jobs.ingest_requests(spark, tables_odd).collect()}
        numbers, want = Counter(), set()
        for record_id in sorted(messages, key=lambda i: (arrived[i], i)):
            row = messages[record_id]
            numbers[row["message_key"]] += 1
            want.add((record_id, row["message_key"], numbers[row["message_key"]], row["message"]))
        # A run that stopped halfway left a part of the messages at the target.
        some = spark.createDataFrame([r[1:] for r in sorted(want)[::3]], publish.PUBLISHED)
        publish.publish_missing(some, target)
        for _ in range(2):
            assert {tuple(r) for r in delivery.publish_once(spark, tables_odd).collect()} == want
            there = publish.read_published(spark.read.text(target))
            assert there.count() == there.select("message_key", "message_no").distinct().count() == len(want)
    finally:
        spark.conf.unset(delivery.PUBLISH_SETTING)
