"""Settings resolution and result-store merges on small built tables."""

from __future__ import annotations

import datetime as dt

from tradesentry.operators import settings, store

T0 = dt.datetime(2026, 1, 1)


def _history(spark, rows):
    return spark.createDataFrame(
        [(n, s, v, T0 + dt.timedelta(hours=h)) for n, s, v, h in rows],
        "setting_name string, scope string, setting_value string, updated_at timestamp",
    )


def test_settings_precedence_and_validation(spark):
    history = _history(
        spark,
        [
            ("rps", "*", " 060 ", 1),
            ("rps", "jh", "70", 1),
            ("rps", "jh", "seventy", 2),  # the latest jh edit is invalid, so the global value applies
            ("cip", "fuyi", "8", 1),
            ("timeslot", "*", " 9 - 017 ", 1),
            ("lc_func", "*", "0410311", 1),
            ("sip", "ruizhi", None, 1),
            ("Rps", "*", "1", 1),  # names are case-sensitive: ignored
            ("batchDuration", "fuyi", "000", 1),
            ("qc_func", "*", "111", 5),
            ("qc_func", "*", "222", 5),  # tie on time: the greater text wins
        ],
    )
    got = {(r["system"], r["setting_name"]): (r["setting_value"], r["source"]) for r in settings.effective_settings(history).collect()}
    assert len(got) == 32
    assert got[("jh", "rps")] == ("60", "global")
    assert got[("kcbp", "rps")] == ("60", "global")
    assert got[("fuyi", "cip")] == ("8", "system")
    assert got[("jh", "cip")] == ("5", "default")
    assert got[("ruizhi", "sip")] == ("5", "default")
    assert got[("fuyi", "timeslot")] == ("9-17", "global")
    assert got[("fuyi", "lc_func")] == ("0410311", "global")
    assert got[("fuyi", "qc_func")] == ("222", "global")
    assert got[("kcbp", "batchDuration")] == ("30", "default")
    assert got[("fuyi", "batchDuration")] == ("0", "system")


def _writes(spark, rows):
    return spark.createDataFrame(
        [(db, k, f, T0 + dt.timedelta(minutes=m)) for db, k, f, m in rows],
        "store_db int, store_key string, fields map<string,string>, written_at timestamp",
    )


def test_store_view_last_write_wins_with_ties(spark):
    writes = _writes(
        spark,
        [
            (1, "a", {"value": "1"}, 1),
            (1, "a", {"value": "2"}, 2),
            (1, "a", {"value": "2"}, 2),  # repeated identical write counts once
            (1, "b", {"value": "5"}, 3),
            (1, "b", {"value": "7"}, 3),  # tie on time: the greater rendering wins
            (1, "a_x", {"value": "9"}, 1),
        ],
    )
    got = {r["store_key"]: (r["fields"]["value"], r["writes"]) for r in store.store_view(writes).collect()}
    assert got == {"a": ("2", 2), "b": ("7", 2), "a_x": ("9", 1)}


def test_merge_sets_accumulates(spark):
    stored = _writes(spark, [(14, "20260302-c", {"time": "20260302", "ip": "b,a,,c", "count": "3"}, 1), (14, "20260301-c", {"time": "20260301", "ip": "z", "count": "1"}, 1)]).drop("written_at")
    new = _writes(spark, [(14, "20260302-c", {"time": "20260302", "ip": "a,d", "count": "2"}, 2), (14, "20260303-c", {"time": "20260303", "ip": "q", "count": "1"}, 2)]).drop("written_at")
    got = {r["store_key"]: dict(r["fields"]) for r in store.merge_sets(stored, new).collect()}
    assert got["20260302-c"] == {"time": "20260302", "ip": "a,b,c,d", "count": "4"}
    assert got["20260301-c"] == {"time": "20260301", "ip": "z", "count": "1"}
    assert got["20260303-c"] == {"time": "20260303", "ip": "q", "count": "1"}
    # Merging the same new rows again changes nothing.
    again = {r["store_key"]: dict(r["fields"]) for r in store.merge_sets(store.merge_sets(stored, new), new).collect()}
    assert again == got


def test_upsert_if_later_never_moves_back(spark):
    stored = _writes(spark, [(1, "a", {"value": "3", "time": "20260305-100000"}, 1), (1, "b", {"value": "3"}, 1), (1, "c", {"value": "1", "time": "20260301-000000"}, 1)]).drop("written_at")
    new = _writes(spark, [(1, "a", {"value": "9", "time": "20260304-100000"}, 2), (1, "b", {"value": "4", "time": "20260304-100000"}, 2), (1, "d", {"value": "2", "time": "20260304-100000"}, 2)]).drop("written_at")
    got = {r["store_key"]: (r["fields"]["value"], r["origin"]) for r in store.upsert_if_later(stored, new).collect()}
    assert got == {"a": ("3", "kept"), "b": ("4", "new"), "c": ("1", "kept"), "d": ("2", "new")}


def test_key_audit_finds_each_problem(spark):
    view = _writes(
        spark,
        [
            (13, "2026030-x", {"time": "t", "count": "1"}, 1),
            (10, "20260230101010-x", {"pv": "1", "lc": "0", "qc": "0", "time": "t", "custId": "x"}, 1),
            (14, "20260302-x", {"time": "20260302", "ip": "b,a", "count": "3"}, 1),
            (3, "20260302-y", {"time": "20260302", "ip": "a,b"}, 1),
            (5, "20260302-z", {"time": "20260302", "ip": "a,b", "count": "2"}, 1),
        ],
    )
    got = {(r["store_key"], r["problem"]) for r in store.key_audit(view).collect()}
    assert got == {
        ("2026030-x", "bad_key"),
        ("20260230101010-x", "bad_key"),
        ("20260302-x", "count_mismatch"),
        ("20260302-x", "unsorted"),
        ("20260302-y", "missing_field"),
        ("20260302-y", "count_mismatch"),
    }


def test_stale_keys_are_those_a_rebuild_drops(spark):
    current = _writes(spark, [(1, "a", {"value": "1"}, 1), (1, "b", {"value": "1"}, 1), (5, "x", {"ip": "q"}, 1)]).drop("written_at")
    rebuilt = _writes(spark, [(1, "a", {"value": "2"}, 1), (1, "c", {"value": "1"}, 1)]).drop("written_at")
    assert {(r["store_db"], r["store_key"]) for r in store.stale_keys(current, rebuilt).collect()} == {(1, "b")}


def test_backfill_rerun_rewrites_its_partitions(spark, scratch, tables_small):
    import os
    import uuid

    from tradesentry.plans import operations

    path = os.path.join(scratch, f"backfill-{uuid.uuid4().hex[:8]}")
    rows = operations.backfill_requests(spark, tables_small)
    operations.write_backfill(rows, path)
    first = spark.read.parquet(path).count()
    operations.write_backfill(rows, path)
    assert spark.read.parquet(path).count() == first == rows.count()
    assert sorted(d for d in os.listdir(path) if not d.startswith(("_", "."))) == sorted(
        f"system={r['system']}" for r in rows.select("system").distinct().collect()
    )
