"""Strict envelopes, ingest of lagging partitions, deliveries and store drift. All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import ARRIVAL, LOG_SCHEMA, fuyi, log_table
from tradesentry.operators import envelopes, quality, store
from tradesentry.sinks import http
from tradesentry.sources import kafka
from tradesentry.streaming import ingest


def _folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


GOOD = json.dumps(fuyi("A", "20240102 10:00:00"))


@pytest.mark.parametrize(
    "value,usable",
    [
        (GOOD, True),
        (GOOD + " \n", True),
        (GOOD.replace('"A"', '"} {"'), True),
        (GOOD + " tail", False),
        (GOOD + "}", False),
        (GOOD + GOOD, False),
        (GOOD + ", " + GOOD, False),
        (GOOD.replace('"', "'"), False),
    ],
)
def test_a_message_is_exactly_one_json_object(spark, value, usable):
    log = log_table(spark, [value])
    assert envelopes.requests(log).count() == int(usable)
    assert [r["reason"] for r in envelopes.rejects(log).collect()] == ([] if usable else ["bad_json"])


def test_a_log_type_must_be_text(spark):
    log = log_table(spark, ['{"logTypeName": 5}', '{"logTypeName": "5"}', '{"logTypeName": "other"}', '{"logTypeName": true}'])
    found = {(r["log_type"], r["messages"]) for r in quality.log_type_mix(log).collect()}
    assert found == {(None, 2), ("5", 1), ("other", 1)}


def test_a_lagging_partition_and_late_copies_lose_and_repeat_nothing(spark, scratch):
    folder = _folder(scratch, "lagging")
    ahead = log_table(spark, [fuyi("A", "20240102 10:00:00"), fuyi("B", "20240102 10:00:01")])
    behind = log_table(spark, [fuyi("C", "20240102 08:00:00"), "{bad"], ARRIVAL - dt.timedelta(hours=2))
    behind = behind.withColumn("record_id", F.col("record_id") + 100).withColumn("kafka_partition", F.lit(1))
    args = (f"{folder}/requests", f"{folder}/quarantine", f"{folder}/checkpoint", {"availableNow": True})
    # Each run is a restart; the last one delivers everything a second time.
    for i, batch in enumerate([ahead, behind, ahead.unionByName(behind)]):
        batch.coalesce(1).write.parquet(f"{folder}/source/{i}")
        stream = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/source")
        ingest.start_ingest(stream, *args).awaitTermination()
    found = ingest.read_requests(spark, f"{folder}/requests")
    assert sorted(r["cust_id"] for r in found.collect()) == ["A", "B", "C"]
    assert ingest.read_quarantine(spark, f"{folder}/quarantine").count() == 1
    ingest.compact_requests(spark, f"{folder}/requests", f"{folder}/compacted")
    assert spark.read.parquet(f"{folder}/compacted").count() == 3
    assert ingest.read_requests(spark, f"{folder}/compacted").exceptAll(found).count() == 0


def test_topic_rows_become_log_records_with_ids_of_their_own(spark):
    rows = [(b"k", b"v", t, p, o, ARRIVAL) for t in kafka.TOPICS for p in (0, 7) for o in (0, 5, 2**40)]
    source = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    found = kafka.as_log_records(source)
    assert found.select("record_id").distinct().count() == len(rows) == found.filter("record_id >= 0").count()
    assert {(r["record_key"], r["value"]) for r in found.collect()} == {("k", "v")}
    assert [r["value"] for r in kafka.payload(source).distinct().collect()] == ["v"]
    points = spark.createDataFrame([("g", "t", 0, 5), ("g", "t", 1, 0), ("h", "t", 0, 9)], "consumer_group string, topic string, kafka_partition int, start_offset bigint")
    assert json.loads(kafka.resume_offsets_json(points, "g")) == {"t": {"0": 5, "1": 0}}


def test_each_alert_is_posted_once(spark, scratch):
    folder, log = _folder(scratch, "posts"), _folder(scratch, "posted")
    os.makedirs(log)

    def counting(url, body, log=log):
        # A made-up endpoint that notes each post as a file and refuses the alert "b" the first time.
        seen = [name for name in os.listdir(log) if name.startswith(url[-1])]
        open(os.path.join(log, f"{url[-1]}-{len(seen)}"), "w").close()
        return 503 if url[-1] == "b" and not seen else 200

    messages = spark.createDataFrame([("1", "a", "x"), ("2", "b", None), ("1", "a", "x")], "alert_id string, query string, body string")
    first = http.post_alerts(messages, "http://alerts.invalid", lambda: counting, folder)
    assert (first.count(), len(first.collect()), http.failed(first).count()) == (2, 2, 1)
    assert sorted(os.listdir(log)) == ["a-0", "b-0"]
    again = http.post_alerts(messages, "http://alerts.invalid", lambda: counting, folder)
    assert [(r["alert_id"], r["delivered"]) for r in again.collect()] == [("2", True)]
    assert http.post_alerts(messages, "http://alerts.invalid", lambda: counting, folder).count() == 0
    assert sorted(os.listdir(log)) == ["a-0", "b-0", "b-1"]
    assert http.attempts(spark, folder).count() == 3


def test_store_drift_tells_missing_extra_and_different_keys(spark):
    kind = "store_db int, store_key string, fields map<string,string>"
    stored = [(1, "same", {"value": "1", "more": "x"}), (1, "old", {"value": "1"}), (9, "r", {"pv": "60"}), (99, "z", {})]
    wanted = [(1, "same", {"value": "1", "time": "t"}), (1, "new", {"value": "1"})]
    wanted.append((9, "r", {"pv": "60", "lc": "0", "qc": "0", "time": "t", "custId": "r"}))
    found = store.drift(spark.createDataFrame(stored, kind), spark.createDataFrame(wanted, kind)).collect()
    drifts = {(r["store_db"], r["store_key"]): r["drift"] for r in found}
    assert drifts == {(1, "old"): "extra", (1, "new"): "missing", (9, "r"): "different", (99, "z"): "extra"}
    assert store.drift(spark.createDataFrame(wanted, kind), spark.createDataFrame(wanted, kind)).count() == 0
