"""Store and alert sinks with injected clients."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tradesentry.operators import store
from tradesentry.plans import delivery, jobs, operations
from tradesentry.sinks import http
from tradesentry.sinks import store as store_sink


def _comparable(df):
    return df.withColumn("fields", F.array_sort(F.map_entries("fields")))


def test_store_upsert_round_trip_and_replay(spark, scratch, tables_small):
    folder = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    entries = operations.rebuild_store(spark, tables_small).cache()
    expected = _comparable(entries)
    store_sink.upsert_hashes(entries, lambda: store_sink.FileStore(folder))
    once = _comparable(store.store_view(store_sink.read_file_store(spark, folder)).select("store_db", "store_key", "fields"))
    assert once.count() == entries.count()
    assert once.exceptAll(expected).count() == 0
    # Replaying the same writes leaves what a reader sees unchanged.
    store_sink.upsert_hashes(entries, lambda: store_sink.FileStore(folder))
    twice = _comparable(store.store_view(store_sink.read_file_store(spark, folder)).select("store_db", "store_key", "fields"))
    assert twice.exceptAll(once).count() == 0 and twice.count() == once.count()
    entries.unpersist()


def test_value_store_keeps_counts(spark, scratch, tables_small):
    folder = os.path.join(scratch, f"values-{uuid.uuid4().hex[:8]}")
    entries = operations.rebuild_store(spark, tables_small).filter(F.col("store_db") == 1)
    store_sink.upsert_values(entries, lambda: store_sink.FileStore(folder))
    written = store_sink.read_file_store(spark, folder)
    got = {r["store_key"]: r["fields"]["value"] for r in written.collect()}
    assert got == {r["store_key"]: r["fields"]["value"] for r in entries.collect()}


def _flaky(url: str, body: bytes) -> int:
    # Made-up endpoint behaviour for the test: one customer's alerts are refused.
    if "cusId=000000000001" in url:
        return 503
    if b"boom" in body:
        raise OSError("connection reset")
    return 200


def test_alert_delivery_reports_failures_as_rows(spark, scratch, tables_small):
    messages = jobs.alert_messages(spark, tables_small)
    doubled = messages.unionByName(messages)
    results = http.post_alerts(doubled, "http://alerts.invalid/notify", lambda: _flaky, os.path.join(scratch, uuid.uuid4().hex))
    rows = results.collect()
    assert len(rows) == messages.select("alert_id").distinct().count()
    for r in rows:
        assert r["url"].startswith("http://alerts.invalid/notify?cusId=")
        if "cusId=000000000001&" in r["url"]:
            assert not r["delivered"] and r["status"] == 503
        else:
            assert r["delivered"] and r["status"] == 200 and r["error"] is None
    assert http.failed(results).count() == sum(not r["delivered"] for r in rows)


def test_unconfigured_endpoint_fails_every_alert(spark, tables_small):
    rows = delivery.post_alerts(spark, tables_small).collect()
    assert rows and not any(r["delivered"] for r in rows)
    assert all(r["status"] == 0 and "no alert endpoint" in r["error"] for r in rows)


def test_published_text_parses_back(spark, scratch, tables_small):
    from tradesentry.operators import envelopes
    from tradesentry.sinks import publish

    path = os.path.join(scratch, f"published-{uuid.uuid4().hex[:8]}")
    messages = operations.export_envelopes(spark, tables_small)
    publish.publish_text(messages, path)
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("record_id"),
        F.lit("replay").alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.lit(0).cast("bigint").alias("kafka_offset"),
        F.substring_index("value", "\t", 1).alias("record_key"),
        F.expr("substring(value, instr(value, '\t') + 1)").alias("value"),
        F.current_timestamp().alias("kafka_ts"),
    )
    back = envelopes.requests(lines, columns=("system", "cust_id"))
    assert back.count() == messages.count()
    assert back.filter(F.col("system") != "fuyi").count() == 0
