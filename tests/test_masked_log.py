"""The log copy with pseudonyms: the same requests and counts, and nothing that names a person. All values are made up."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import fuyi, jh, kcbp, log_table, ruizhi
from tradesentry.functions.text import keyed_hash
from tradesentry.operators import detectors, envelopes, profiles
from tradesentry.plans import operations
from tradesentry.sources import tables

KEY = b"made up for the tests"


@pytest.mark.parametrize("key", [b"", b"short", b"k" * 64, b"long" * 40])
def test_keyed_hash_is_hmac(spark, key):
    texts = ["", "a", "é customer", "x" * 1000, None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(keyed_hash(F.col("t"), key)).collect()
    assert [r[0] for r in got] == [t if t is None else hmac.new(key, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def _read(log):
    """Requests of a log with devices and latencies."""
    return envelopes.requests(log, {"mac": operations.mac_address(), "latence": operations.latency()})


@pytest.fixture(scope="module", params=["tables_odd", "tables_small"])
def logs(request, spark):
    folder = request.getfixturevalue(request.param)
    return tables.log_records(spark, folder), operations.masked_log(spark, folder, KEY).cache()


def test_only_persons_change(logs):
    before, after = ({r["record_id"]: r for r in _read(log).collect()} for log in logs)
    assert before and before.keys() == after.keys() and logs[1].count() == len(after)
    assert logs[1].columns == logs[0].select(*logs[1].columns).columns
    for kind in ("cust_id", "client_ip", "mac"):
        pairs = {(before[i][kind], after[i][kind]) for i in before}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a is None) == (b is None) and (a is None or a != b) for a, b in pairs)
    for same in ("system", "event_time", "log_date", "func_id", "server", "kafka_ts", "latence"):
        assert all(before[i][same] == after[i][same] for i in before), same


def test_detectors_count_the_same(logs):
    for count in (detectors.second_counts, detectors.request_rates, detectors.client_spread, profiles.device_spread):
        before, after = (count(_read(log)) for log in logs)
        hidden = {"cust_id", "clients", "devices", "client_ips", "values"}
        kept = [c for c in before.columns if c not in hidden and not before.schema[c].dataType.typeName() == "array"]
        assert Counter(before.select(*kept).collect()) == Counter(after.select(*kept).collect())


def test_pseudonyms_follow_the_key_and_leak_no_text(spark, tmp_path):
    mac = "00005e0053aa"
    sent = [
        fuyi("cust-1", "20240102 12:00:00", macAddr=mac, note="free text about cust-1"),
        ruizhi("cust-1", "20240102T12:00:00.000+08:00", "20240102", ipmac=f"10.0.0.1//{mac.upper()}"),
        ruizhi("cust-2", "", "20240102", ipmac=f"//{mac}"),
        jh("cust-1", "20240102T120000.000+08:00", "20240103", ip="10.0.0.1"),
        kcbp("10.0.0.1", "20240102-120000"),
        kcbp("", "20240102-120000"),
    ]
    log = log_table(spark, sent).withColumn("record_key", F.when(F.col("record_id") < 3, "cust-1"))
    log.write.parquet(f"{tmp_path}/log_records.parquet")

    def masked(key):
        rows = operations.masked_log(spark, str(tmp_path), key)
        return rows.orderBy("record_id").collect(), _read(rows).orderBy("record_id").collect()

    (rows, requests), (again, _), (_, other) = masked(KEY), masked(KEY), masked(b"another key")
    assert rows == again and len(rows) == 5
    assert not any(text in r["value"] for r in rows for text in ("cust-1", "cust-2", "10.0.0.1", mac, mac.upper(), "free"))
    one = requests[0]
    assert [r["cust_id"] == one["cust_id"] for r in requests] == [True, True, False, True, False]
    assert [r["record_key"] for r in rows] == [one["cust_id"]] * 2 + [None] * 3
    assert one["mac"] == requests[1]["mac"] == requests[2]["mac"] and requests[2]["client_ip"] is None
    assert one["client_ip"] == requests[1]["client_ip"] == requests[3]["client_ip"] != requests[4]["cust_id"]
    assert not {r["cust_id"] for r in requests} & {r["cust_id"] for r in other}
