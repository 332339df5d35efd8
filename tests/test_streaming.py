"""Streaming runs over replays of the log: same answers as batch, across restarts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tradesentry.operators import quality
from tradesentry.plans import jobs, streams
from tradesentry.sources import files, tables
from tradesentry.streaming import ingest


def _folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_ingest_replay_equals_batch_and_survives_a_restart(spark, scratch, tables_odd):
    folder = _folder(scratch, "ingest")
    raw = tables.read_table(spark, tables_odd, "log_records")
    slices = files.stage_for_replay(raw, f"{folder}/all", 6)
    # First run sees the first three slices only, then stops.
    first = f"{folder}/source"
    for path in slices[:3]:
        spark.read.parquet(path).coalesce(1).write.parquet(f"{first}/{os.path.basename(path)}")
    args = (f"{folder}/requests", f"{folder}/quarantine", f"{folder}/checkpoint", {"availableNow": True})
    ingest.start_ingest(files.replay_stream(spark, first), *args).awaitTermination()
    partial = spark.read.parquet(f"{folder}/requests").count()
    # More of the log arrives; the restarted query resumes from its checkpoint.
    for path in slices[3:]:
        spark.read.parquet(path).coalesce(1).write.parquet(f"{first}/{os.path.basename(path)}")
    ingest.start_ingest(files.replay_stream(spark, first), *args).awaitTermination()
    streamed = ingest.read_requests(spark, f"{folder}/requests")
    batch = jobs.ingest_requests(spark, tables_odd)
    assert 0 < partial < streamed.count()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    quarantined = ingest.read_quarantine(spark, f"{folder}/quarantine")
    assert quarantined.exceptAll(jobs.reject_quarantine(spark, tables_odd)).count() == 0
    assert quarantined.count() == jobs.reject_quarantine(spark, tables_odd).count()
    # The requests table is partitioned by system and day.
    systems = [d for d in os.listdir(f"{folder}/requests") if d.startswith("system=")]
    assert systems and all(os.listdir(os.path.join(f"{folder}/requests", s))[0].startswith("log_date=") for s in systems)


def test_replaying_a_batch_rewrites_only_its_partitions(spark, scratch, tables_small):
    folder = _folder(scratch, "rewrite")
    batch = tables.read_table(spark, tables_small, "log_records")
    write = ingest._write_batch(f"{folder}/requests", f"{folder}/quarantine")
    write(batch, 0)
    write(batch, 0)
    assert spark.read.parquet(f"{folder}/requests").count() == jobs.ingest_requests(spark, tables_small).count()


def _arrival_ordered(spark, tables_dir):
    rows = jobs.ingest_requests(spark, tables_dir).collect()
    return sorted(rows, key=lambda r: (r["kafka_ts"], r["record_id"]))


def test_streaming_rate_alerts_keep_every_safe_window(spark, tables_mid):
    import datetime as dt
    from collections import Counter

    lateness = dt.timedelta(minutes=10)
    safe, every = Counter(), Counter()
    latest = None
    for r in _arrival_ordered(spark, tables_mid):
        t = r["event_time"]
        if t is None or t > r["kafka_ts"] + dt.timedelta(days=1):
            continue
        start = t - dt.timedelta(seconds=t.second % 30, microseconds=t.microsecond)
        key = (r["system"], r["cust_id"], start)
        every[key] += 1
        if latest is None or t >= latest - lateness:
            safe[key] += 1
        latest = t if latest is None else max(latest, t)
    got = {(r["system"], r["cust_id"], r["window_start"]): r for r in streams.streaming_rate_alerts(spark, tables_mid, 6).collect()}
    for key, n in safe.items():
        if n > 50:
            assert key in got
    for key, row in got.items():
        assert every[key] > 50
        assert safe[key] <= row["pv"] <= every[key]
        assert row["lc"] + row["qc"] <= row["pv"]
        assert row["alert_id"] == "rate|{}|{}|{}".format(key[0], key[1], key[2].strftime("%Y%m%d%H%M%S"))


def test_streaming_spread_alerts_keep_every_safe_day(spark, tables_mid):
    import datetime as dt
    from collections import defaultdict

    safe, every = defaultdict(set), defaultdict(set)
    latest = None
    for r in _arrival_ordered(spark, tables_mid):
        day = r["log_date"]
        if day is None or day > r["kafka_ts"].date() + dt.timedelta(days=1):
            continue
        is_safe = latest is None or day >= latest - dt.timedelta(days=1)
        for rule, item in (("clients", r["client_ip"]), ("servers", r["server"])):
            if item is None:
                continue
            key = (rule, r["system"], r["cust_id"], day)
            every[key].add(item)
            if is_safe:
                safe[key].add(item)
        latest = day if latest is None else max(latest, day)
    got = {(r["rule"], r["system"], r["cust_id"], r["log_date"]): r for r in streams.streaming_spread_alerts(spark, tables_mid, 6).collect()}
    for key, items in safe.items():
        if len(items) > 5:
            assert key in got
    for key, row in got.items():
        assert len(every[key]) > 5
        assert len(safe[key]) <= row["count"] <= len(every[key])
        assert row["alert_id"] == "{}|{}|{}|{}".format(key[0], key[1], key[2], key[3].strftime("%Y%m%d"))


def test_dedupe_stream_equals_batch(spark, tables_odd):
    streamed = streams.dedupe_stream(spark, tables_odd, 4).select(
        "record_id", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "copies"
    )
    batch = quality.dedupe_redeliveries(tables.read_table(spark, tables_odd, "log_records"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_preview_keeps_ten_per_arrival_batch(spark, tables_small):
    rows = streams.raw_preview(spark, tables_small).collect()
    per = {}
    for r in rows:
        per.setdefault(r["batch_start"], []).append(r["position"])
    assert all(sorted(p) == list(range(1, len(p) + 1)) and len(p) <= 10 for p in per.values())
    raw = tables.read_table(spark, tables_small, "log_records")
    epoch = F.unix_seconds("kafka_ts")
    batches = raw.select(F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(30))).alias("b")).distinct().count()
    assert len(per) == batches


def test_runner_hands_batches_to_a_sink(spark, scratch, tables_small):
    from tradesentry.streaming.runner import run

    folder = _folder(scratch, "runner")
    raw = tables.read_table(spark, tables_small, "log_records")
    files.stage_for_replay(raw, f"{folder}/source", 3)
    seen = []

    def sink(batch, batch_id):
        seen.append((batch_id, batch.count()))

    stream = files.replay_stream(spark, f"{folder}/source")
    run(stream, sink, f"{folder}/checkpoint", every=None, mode="append").awaitTermination()
    assert len(seen) == 3 and sum(n for _, n in seen) == raw.count()


def test_slices_are_staged_in_files_of_equal_size(spark, scratch, tables_small):
    raw = tables.read_table(spark, tables_small, "log_records")
    some = F.col("kafka_offset") % 10 == 0
    uneven = raw.filter(some).repartition(8).unionByName(raw.filter(~some).coalesce(1))
    for path in files.stage_for_replay(uneven, f"{_folder(scratch, 'even')}/source", 2):
        sizes = [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]
        assert len(sizes) == files.FILES_PER_SLICE and max(sizes) <= 1.5 * min(sizes)


def test_staging_writes_every_message_once(spark, scratch, tables_odd):
    folder = _folder(scratch, "staged")
    raw = tables.read_table(spark, tables_odd, "log_records").select(*[c.split()[0] for c in files.LOG_RECORD_SCHEMA.split(", ")])
    slices = files.stage_for_replay(raw, f"{folder}/source", 3)
    assert os.listdir(folder) == ["source"] and len(os.listdir(f"{folder}/source")) == len(slices) == 3
    staged = [spark.read.parquet(path) for path in slices]
    times = [s.agg(F.min("kafka_ts"), F.max("kafka_ts")).first() for s in staged]
    assert all(a[1] < b[0] for a, b in zip(times, times[1:], strict=False))
    everything = staged[0].unionByName(staged[1]).unionByName(staged[2])
    assert everything.count() == raw.count() and everything.exceptAll(raw).count() == 0


def test_spread_sets_read_each_request_once(spark, tables_small):
    from tradesentry.streaming import detectors as stream_detectors

    updates = stream_detectors.day_set_updates(jobs.ingest_requests(spark, tables_small))
    assert updates._jdf.queryExecution().analyzed().collectLeaves().size() == 1


def test_archive_files_replay_with_line_numbers(spark, scratch):
    from tests.helpers import fuyi

    folder = _folder(scratch, "archive")
    os.makedirs(f"{folder}/fuyi/2024-01-02")
    # Made-up archive content for the test: two valid lines, a rotation marker, a blank and a broken line.
    lines = [
        __import__("json").dumps(fuyi("A", "20240102 10:00:00")),
        "--- rotated ---",
        "   ",
        "{bad",
        __import__("json").dumps(fuyi("B", "20240102 10:00:01")),
    ]
    with open(f"{folder}/fuyi/2024-01-02/collector-000.log", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    read = files.read_log_lines(spark, f"{folder}/fuyi")
    assert [(r["line_no"], r["line"]) for r in read.orderBy("line_no").collect()] == list(enumerate(lines, start=1))
    from tradesentry.operators import envelopes

    got = {r["line_no"]: r["cust_id"] for r in envelopes.replay_requests(read).collect()}
    assert got == {1: "A", 5: "B"}
    rejected = {r["line_no"]: r["reason"] for r in envelopes.replay_rejects(read).collect()}
    assert rejected == {2: "bad_json", 4: "bad_json"}


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, scratch):
    folder = _folder(scratch, "blocks")
    os.makedirs(f"{folder}/logs/more")
    # Made-up lines of many lengths, some empty, with both kinds of line ends.
    ends = ["\n", "\r\n"]
    files_ = {
        "a.log": "".join("é" * (i % 37) + f"{i}" * (i % 3) + ends[i % 2] for i in range(3000)),
        "more/b.log": "x\ry\n\n\nlast without end",
        "more/c.log": "",
        "more/d.log": "\n" * 2000,
    }
    want = set()
    for name, text in files_.items():
        with open(f"{folder}/logs/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
        lines = text.removesuffix("\n").split("\n") if text else []
        want |= {(name, i, line.removesuffix("\r")) for i, line in enumerate(lines, 1)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = files.read_log_lines(spark, f"{folder}/logs")
        assert read.select(F.spark_partition_id()).distinct().count() > 20
        rows = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == len(want)
    assert {(r["file_path"].split("/logs/")[1], r["line_no"], r["line"]) for r in rows} == want


def test_console_preview_runs_over_a_replay(spark, scratch, tables_small):
    from tradesentry.streaming import preview

    folder = _folder(scratch, "preview")
    files.stage_for_replay(tables.read_table(spark, tables_small, "log_records"), f"{folder}/source", 2)
    query = preview.start_preview(files.replay_stream(spark, f"{folder}/source"), trigger={"availableNow": True})
    query.awaitTermination()
    assert query.lastProgress is not None and query.lastProgress["numInputRows"] > 0


def _store_of(rows):
    return {(r["store_db"], r["store_key"]): dict(r["fields"]) for r in rows.collect()}


def _in_two_runs(spark, folder, tables_dir, start):
    """Replay a log through ``start(stream)``, stopping half-way and starting again."""
    raw = tables.read_table(spark, tables_dir, "log_records")
    slices = files.stage_for_replay(raw, f"{folder}/all", 4)
    for half in (slices[:2], slices[2:]):
        for path in half:
            spark.read.parquet(path).coalesce(1).write.parquet(f"{folder}/source/{os.path.basename(path)}")
        start(files.replay_stream(spark, f"{folder}/source", 1)).awaitTermination()


def test_streamed_store_equals_the_batch_jobs_across_a_restart(spark, scratch, tables_odd):
    from tradesentry.streaming import store_jobs

    folder = _folder(scratch, "store")
    _in_two_runs(
        spark, folder, tables_odd, lambda s: store_jobs.start_store(s, f"{folder}/out", f"{folder}/ck", every=None)
    )
    want = _store_of(jobs.store_entries(jobs._requests(spark, tables_odd)))
    assert want and _store_of(store_jobs.current_store(spark, f"{folder}/out")) == want


def test_streamed_alerts_equal_the_rules_with_settings_across_a_restart(spark, scratch, tables_odd):
    from tradesentry.operators import settings
    from tradesentry.plans import analytics
    from tradesentry.streaming import alerts

    folder = _folder(scratch, "alerts")
    values = settings.resolve(tables.detector_settings(spark, tables_odd))
    _in_two_runs(
        spark, folder, tables_odd, lambda s: alerts.start_alerts(s, values, f"{folder}/out", f"{folder}/ck", every=None)
    )
    got = alerts.current_alerts(spark, f"{folder}/out").collect()
    want = set()
    for rule, query, start, count in (
        ("burst", analytics.burst_alerts_with_settings, "event_time", "count"),
        ("offhours", analytics.off_hours_with_settings, "event_time", "count"),
        ("rate", analytics.rate_alerts_with_settings, "window_start", "pv"),
        (None, analytics.spread_alerts_with_settings, "log_date", "count"),
    ):
        for r in query(spark, tables_odd).collect():
            label = r[start].strftime("%Y%m%d%H%M%S" if rule else "%Y%m%d")
            want.add(("|".join([rule or r["rule"], r["system"], r["cust_id"], label]), r[count]))
    assert want and len(got) == len(want) and {(r["alert_id"], r["count"]) for r in got} == want


def test_a_window_over_midnight_is_counted_whole(spark, scratch):
    from tests.helpers import fuyi
    from tradesentry.operators.settings import DEFAULT_SETTINGS
    from tradesentry.streaming import alerts

    folder = _folder(scratch, "midnight")
    # Windows are aligned to the epoch; 1704239999, a multiple of 7, is 23:59:59, so this one ends at 00:00:05.
    values = {s: DEFAULT_SETTINGS | {"batchDuration": "7", "rps": "2"} for s in ("kcbp", "fuyi", "jh", "ruizhi")}
    stream = _batches(
        spark, folder, [fuyi("A", "20240102 23:59:59")] * 2, [fuyi("A", "20240103 00:00:00")], [fuyi("A", "20240103 00:00:00")]
    )
    alerts.start_alerts(stream, values, f"{folder}/out", f"{folder}/ck", every=None).awaitTermination()
    got = alerts.current_alerts(spark, f"{folder}/out").collect()
    assert [(r["rule"], r["start"].strftime("%d %H:%M:%S"), r["count"]) for r in got] == [("rate", "02 23:59:59", 4)]
    assert _batches_run(f"{folder}/ck") == 3


def test_late_requests_move_a_rate_entry_and_older_seconds_replace_nothing(spark, scratch):
    from tests.helpers import fuyi, kcbp
    from tradesentry.operators.store import store_view
    from tradesentry.sinks import store as store_sink
    from tradesentry.streaming import store_jobs

    folder = _folder(scratch, "relabel")
    # 60 requests from :10 of one window, then a late request from :02 of the
    # same window; a kcbp customer's older day arrives after a far later one.
    stream = _batches(
        spark,
        folder,
        [fuyi("A", "20240102 10:00:{:02d}".format(10 + i % 20)) for i in range(60)] + [kcbp("K", "20250102-100000")] * 2,
        [fuyi("A", "20240102 10:00:02"), kcbp("K", "20240101-090000")],
    )
    client_folder = f"{folder}/client"
    store_jobs.start_store(
        stream, f"{folder}/out", f"{folder}/ck", lambda: store_sink.FileStore(client_folder), every=None
    ).awaitTermination()
    got = _store_of(store_jobs.current_store(spark, f"{folder}/out"))
    assert [key for key in got if key[0] == 10] == [(10, "20240102100002-A")]
    assert got[(10, "20240102100002-A")]["pv"] == "61"
    assert got[(1, "K")] == {"value": "2", "time": "20250102-100000"}
    assert {key[1] for key in got if key[0] == 13} == {"20240101-K", "20250102-K"}
    assert _batches_run(f"{folder}/ck") == 2
    live = store_view(store_sink.read_file_store(spark, client_folder)).filter(F.size("fields") > 0)
    assert _store_of(live) == got


def test_a_log_without_requests_gives_an_empty_store_and_no_alerts(spark, scratch):
    from tradesentry.operators.settings import DEFAULT_SETTINGS
    from tradesentry.streaming import alerts, store_jobs

    folder = _folder(scratch, "quiet")
    stream = _batches(spark, folder, ["{broken"])
    store_jobs.start_store(stream, f"{folder}/store", f"{folder}/ck1", every=None).awaitTermination()
    assert store_jobs.current_store(spark, f"{folder}/store").count() == 0
    values = dict.fromkeys(("kcbp", "fuyi", "jh", "ruizhi"), DEFAULT_SETTINGS)
    alerts.start_alerts(stream, values, f"{folder}/alerts", f"{folder}/ck2", every=None).awaitTermination()
    assert alerts.current_alerts(spark, f"{folder}/alerts").count() == 0


def _batches(spark, folder, *batches):
    """Stage micro-batches of made-up log rows, one slice each, in order."""
    import datetime as dt

    from tests.helpers import log_table

    t0 = dt.datetime(2024, 1, 2, 10, 0, 0)
    for i, values in enumerate(batches):
        rows = log_table(spark, values, arrival=t0 + dt.timedelta(hours=i))
        rows = rows.withColumn("record_id", F.col("record_id") + 1000 * i)
        rows.coalesce(1).write.parquet(f"{folder}/source/slice={i:05d}")
    return files.replay_stream(spark, f"{folder}/source", 1)


def _batches_run(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_a_second_split_over_two_batches_is_counted_whole(spark, scratch):
    from tests.helpers import kcbp
    from tradesentry.streaming import detectors as stream_detectors

    folder = _folder(scratch, "split")
    stream = _batches(spark, folder, [kcbp("K", "20240102-100000")] * 15, [kcbp("K", "20240102-100000")] * 10)
    updates = stream_detectors.burst_alert_updates(stream_detectors.stream_requests(stream), lateness="36500 days")
    stream_detectors.start_updates(
        updates, f"{folder}/out", f"{folder}/ck", "split_second", {"availableNow": True}
    ).awaitTermination()
    rows = stream_detectors.latest_updates(updates, f"{folder}/out", ["system", "cust_id", "event_time"]).collect()
    assert [(r["cust_id"], r["count"]) for r in rows] == [("K", 25)]
    assert _batches_run(f"{folder}/ck") >= 2


def test_rows_behind_the_watermark_are_dropped_and_reported(spark, scratch):
    from tests.helpers import fuyi
    from tradesentry.streaming import detectors as stream_detectors

    folder = _folder(scratch, "late")
    # The third batch carries one request two hours older than the times seen
    # before; late rows are judged against the watermark of the batches before.
    stream = _batches(
        spark,
        folder,
        [fuyi("A", "20240102 12:00:00")] * 3,
        [fuyi("A", "20240102 12:00:05")],
        [fuyi("A", "20240102 10:00:00"), fuyi("A", "20240102 12:00:06")],
    )
    counts = stream_detectors.second_count_updates(stream_detectors.stream_requests(stream))
    query = stream_detectors.start_updates(counts, f"{folder}/out", f"{folder}/ck", "late_rows", {"availableNow": True})
    query.awaitTermination()
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0) for progress in query.recentProgress for op in progress["stateOperators"]
    )
    assert dropped >= 1
    seconds = {r["event_time"].hour for r in spark.read.parquet(f"{folder}/out").collect()}
    assert seconds == {12} and _batches_run(f"{folder}/ck") >= 3
