"""Tables written batch by batch: whole batches only, bounded parts, and the store of each day."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import fuyi, jh, kcbp, log_table
from tradesentry.operators import envelopes
from tradesentry.plans import jobs, streams
from tradesentry.sources import files
from tradesentry.streaming import history, store_jobs, versions
from tradesentry.streaming.versions import Table, Versions


@pytest.fixture
def numbers(spark, scratch):
    some = Versions(spark, f"{scratch}/versions-{uuid.uuid4().hex}", {"n": Table("n bigint, kind string", ("kind",)), "m": Table("m bigint")})
    some.begin()
    return some


def _add(spark, numbers, number, *values):
    batch = numbers.batch(number)
    held = batch.add("n", spark.createDataFrame([(v, f"k{v % 2}") for v in values], "n bigint, kind string"))
    return batch, held


def _seen(numbers):
    return sorted(r["n"] for r in numbers.read("n").collect())


def test_readers_see_whole_batches_and_repeats_change_nothing(spark, numbers):
    assert _seen(numbers) == []
    _add(spark, numbers, 0, 1, 2)[0].publish()
    before = numbers.parts()
    batch, held = _add(spark, numbers, 1, 3)
    assert _seen(numbers) == [1, 2] and held.count() == 3 and batch.new(held).count() == 1
    # The batch stops before it is published, and is run again.
    _add(spark, numbers, 1, 3)[0].publish()
    _add(spark, numbers, 1, 3)[0].publish()
    assert _seen(numbers) == [1, 2, 3]
    assert numbers.read("n", before).count() == 2
    numbers.begin()
    assert _seen(numbers) == [1, 2, 3]


def test_the_number_of_parts_stays_bounded(spark, numbers, monkeypatch):
    monkeypatch.setattr(versions, "FAN", 3)
    for number in range(14):
        _add(spark, numbers, number, number)[0].publish()
    assert _seen(numbers) == list(range(14))
    assert len(numbers.parts()) <= 2 * 3 and len(numbers.read("n").inputFiles()) <= 2 * 2 * 3


def test_daily_stores_hold_what_had_arrived(spark, scratch, tables_odd):
    found = streams.store_snapshots(spark, tables_odd, 3).collect()
    requests = jobs._requests(spark, tables_odd).cache()
    days = sorted({r[0] for r in requests.select(F.to_date("kafka_ts")).distinct().collect()})
    assert {r["snapshot_date"] for r in found} == set(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        want = jobs.store_entries(requests.filter(F.to_date("kafka_ts") <= F.lit(day))).collect()
        got = {(r["store_db"], r["store_key"], tuple(sorted(r["fields"].items()))) for r in found if r["snapshot_date"] == day}
        assert got == {(r["store_db"], r["store_key"], tuple(sorted(r["fields"].items()))) for r in want}


def _daily_store(spark, folder, *batches):
    """Keep the store of each day from batches of ``(arrival, message)``; returns all requests."""
    for i, batch in enumerate(batches):
        rows = []
        for n, at in enumerate(sorted({at for at, _ in batch})):
            some = log_table(spark, [m for a, m in batch if a == at], at)
            rows.append(some.withColumn("record_id", F.col("record_id") + 10_000 * i + 1000 * n))
        reduce(DataFrame.unionByName, rows).coalesce(1).write.parquet(f"{folder}/source/{i}")
        stream = files.replay_stream(spark, f"{folder}/source", 1)
        store_jobs.start_store(stream, folder, f"{folder}/checkpoint", every=None, daily=True).awaitTermination()
    return envelopes.requests(spark.read.schema(files.LOG_RECORD_SCHEMA).parquet(f"{folder}/source/*")).cache()


def test_daily_stores_follow_requests_that_arrive_in_any_order(spark, scratch):
    # Requests made up for the test; those of two customers exceed the rate limit.
    first, second, third = (dt.datetime(2024, 1, day, 16) for day in (2, 3, 4))
    busy = [(first, fuyi(cust, "20240102 09:30:05")) for cust in "ab" for _ in range(51)]
    late = [
        # The entry moves to this time on the second day, within one batch.
        (second, fuyi("b", "20240102 09:30:02")),
        (second, fuyi("a", "20240102 09:30:03", wal="FY10.0.0.9")),
        (first, kcbp("k", "20240102-100000")),
        (third, kcbp("k", "20240102-100005")),
        (third, jh("j", "20240102T100000", "20240102")),
    ]
    # These arrived on the first day, but come through after requests of the third.
    behind = [
        (first, fuyi("a", "20240102 09:30:01", lan="172.16.0.9")),
        (first, kcbp("k", "20240102-100003")),
        (first, kcbp("k", "20240102-100005")),
    ]
    folder = f"{scratch}/days-{uuid.uuid4().hex}"
    requests = _daily_store(spark, folder, busy + late, behind)
    found = store_jobs.daily_stores(spark, folder).collect()
    for day in (first, second, third):
        want = jobs.store_entries(requests.filter(F.to_date("kafka_ts") <= F.lit(day.date()))).collect()
        got = sorted((r["store_db"], r["store_key"], sorted(r["fields"].items())) for r in found if r["snapshot_date"] == day.date())
        assert got == sorted((r["store_db"], r["store_key"], sorted(r["fields"].items())) for r in want)


def test_entries_are_not_stored_again_for_days_that_leave_them_as_they_are(spark, scratch):
    # Requests made up for the test: each customer's arrive on a day of their own.
    batch = [(dt.datetime(2024, 1, 2 + n, 16), fuyi(f"c{n}", "20240102 09:30:05")) for n in range(4)]
    folder = f"{scratch}/once-{uuid.uuid4().hex}"
    _daily_store(spark, folder, batch)
    assert Versions(spark, folder, store_jobs.TABLES).read("store").count() == 2 * 4
    assert store_jobs.daily_stores(spark, folder).count() == 2 * (1 + 2 + 3 + 4)


def test_requests_brought_together_are_not_shuffled_again(spark):
    names = [f.name for f in spark.createDataFrame([], history.REQUESTS.schema).schema]
    held = spark.range(10).select(*[F.concat(F.lit(n), "id").alias(n) for n in names])
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        own = history.touched(held, held.select("system", "cust_id", "event_day"))
        shuffles = [_shuffles(d) for d in (own, history.once(own))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert shuffles[0] == shuffles[1]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
