"""Parsing of literal messages of each dialect, malformed messages and reject reasons."""

from __future__ import annotations

import datetime as dt
import json

from tests.helpers import fuyi, jh, kcbp, log_table, ruizhi
from tradesentry.operators import envelopes

# One minimal message per dialect; fields named "decoy" must not be picked up.
LITERALS = [
    '{"logTypeName":"kcbp_biz_log","offset":1,"dimensions":{"func":"150555","hostname":"decoy"},'
    '"normalFields":{"custid":"K1","beg_logtime":"20240102-152448"}}',
    '{"logTypeName":"fy_log_logstash","offset":"2","dimensions":{"logdate":"decoy","hostname":"decoy"},'
    '"normalFields":{"custId":"007","funcId":"410311","createTime":"20240102 15:24:48",'
    '"walIp":"FY192.0.2.1","lanIp":"198.51.100.1"}}',
    '{"logTypeName":"yiyangzhi_kafka_logstash","offset":"3","dimensions":{"func":"410312","hostname":"decoy"},'
    '"normalFields":{"custId":"H1","ldate":"20240101","logchecktime":"20240102T000001.948+08:00",'
    '"ip":"192.0.2.2","hostname":"198.51.100.2"}}',
    '{"logTypeName":"ruizhi_log_logstash","offset":4,"dimensions":{"logdate":"20240102","hostname":"gateway-1",'
    '"IPMac":"192.0.2.3//00005E005301"},"normalFields":{"AccountID":"R1","FuncID":"410310",'
    '"logchecktime":"20240102T15:24:48.283+08:00"}}',
]


def _requests(spark, values):
    df = envelopes.requests(log_table(spark, values))
    return {r["record_id"]: r for r in df.collect()}


def _reasons(spark, values):
    return {r["record_id"]: r["reason"] for r in envelopes.rejects(log_table(spark, values)).collect()}


def test_each_dialect_reads_its_own_fields(spark):
    got = _requests(spark, LITERALS)
    assert len(got) == 4
    expect = {
        1: ("kcbp", "K1", dt.datetime(2024, 1, 2, 15, 24, 48), dt.date(2024, 1, 2), "150555", None, None),
        2: ("fuyi", "007", dt.datetime(2024, 1, 2, 15, 24, 48), dt.date(2024, 1, 2), "410311", "192.0.2.1", "198.51.100.1"),
        3: ("jh", "H1", dt.datetime(2024, 1, 2, 0, 0, 1), dt.date(2024, 1, 1), "410312", "192.0.2.2", "198.51.100.2"),
        4: ("ruizhi", "R1", dt.datetime(2024, 1, 2, 15, 24, 48), dt.date(2024, 1, 2), "410310", "192.0.2.3", "gateway-1"),
    }
    for rid, row in got.items():
        assert tuple(row[c] for c in envelopes.REQUEST_FIELDS) == expect[rid]


def test_normal_fields_sent_as_encoded_text_parse_normally(spark):
    message = fuyi("42", "20240102 15:24:48")
    message["normalFields"] = json.dumps(message["normalFields"])
    got = _requests(spark, [message])
    assert got[1]["cust_id"] == "42" and got[1]["client_ip"] == "10.0.0.1"


def test_reject_reasons_in_order(spark):
    values = [
        "{bad",  # bad JSON
        "",  # empty text
        None,  # null message
        "[1, 2]",  # not an object
        {"logTypeName": "fy_log_logstash", "normalFields": 5},  # section neither object nor encoded object
        {"logTypeName": "Fy_Log_Logstash", "normalFields": {"custId": "1"}},  # wrong case: unknown type
        {"normalFields": {"custId": "1"}},  # no type at all
        {"logTypeName": "fy_log_logstash", "normalFields": {"CustId": "1", "createTime": "20240102 15:24:48"}},
        {"logTypeName": "fy_log_logstash", "normalFields": {"custId": "", "createTime": "20240102 15:24:48"}},
        {"logTypeName": "fy_log_logstash", "normalFields": {"custId": "9", "createTime": "bad"}},
        {"logTypeName": "kcbp_biz_log", "normalFields": {"custid": "9", "beg_logtime": "2024010215"}},
    ]
    assert _reasons(spark, values) == {
        1: "bad_json",
        2: "bad_json",
        3: "bad_json",
        4: "bad_json",
        5: "bad_json",
        6: "unknown_type",
        7: "unknown_type",
        8: "no_customer",
        9: "no_customer",
        10: "no_time",
        11: "no_time",
    }


def test_customer_of_spaces_and_separators_are_kept_as_sent(spark):
    got = _requests(spark, [fuyi("   ", "20240102 15:24:48"), fuyi("a__b", "20240102 15:24:48"), fuyi(" 7 ", "20240102 15:24:48")])
    assert [got[i]["cust_id"] for i in (1, 2, 3)] == ["   ", "a__b", " 7 "]


def test_day_field_without_time_is_kept(spark):
    got = _requests(spark, [jh("H2", "garbage", "20240105")])
    assert got[1]["event_time"] is None and got[1]["log_date"] == dt.date(2024, 1, 5)


def test_addresses_cut_and_empty_to_null(spark):
    got = _requests(
        spark,
        [
            fuyi("1", "20240102 15:24:48", wal="FY"),
            fuyi("2", "20240102 15:24:48", wal="10.1.1.1"),
            ruizhi("3", "20240102T15:24:48.283+08:00", "20240102", ipmac="//00005E005301"),
            ruizhi("4", "20240102T15:24:48.283+08:00", "20240102", ipmac="10.2.2.2"),
            jh("5", "20240102T152448.000+08:00", "20240102", host="Host-A "),
        ],
    )
    assert got[1]["client_ip"] is None
    assert got[2]["client_ip"] == ".1.1.1"  # the first two characters are dropped whatever they are
    assert got[3]["client_ip"] is None
    assert got[4]["client_ip"] == "10.2.2.2"
    assert got[5]["server"] == "Host-A "


def test_redelivered_copies_count_once(spark):
    table = log_table(spark, [kcbp("K", "20240102-152448")] * 1)
    doubled = table.unionByName(table)
    assert envelopes.requests(doubled).count() == 1
    assert envelopes.rejects(log_table(spark, ["{bad"]).unionByName(log_table(spark, ["{bad"]))).count() == 1


def test_every_message_is_either_a_request_or_a_reject(spark, tables_odd):
    from tradesentry.sources import tables

    raw = tables.log_records(spark, tables_odd)
    ids = {r[0] for r in raw.select("record_id").distinct().collect()}
    ok = {r[0] for r in envelopes.requests(raw).select("record_id").collect()}
    bad = {r[0] for r in envelopes.rejects(raw).select("record_id").collect()}
    assert not (ok & bad)
    assert ok | bad == ids


def test_time_texts_of_all_formats(spark):
    got = _requests(
        spark,
        [
            kcbp("a", "20240102-152448"),
            fuyi("b", "20240102 15:24:48"),
            jh("c", "20240102T152448.948+08:00", "20240102"),
            ruizhi("d", "20240102T15:24:48.283+08:00", "20240102"),
            fuyi("e", "2024-01-02T15:24:48.000+08:00"),
            fuyi("f", "20241302 15:24:48"),  # month 13 is no valid time
        ],
    )
    t = dt.datetime(2024, 1, 2, 15, 24, 48)
    assert [got[i]["event_time"] for i in range(1, 6)] == [t] * 5
    assert 6 not in got


def test_only_normal_fields_may_be_encoded_text(spark):
    encoded_dims = jh("H", "20240102T152448.000+08:00", "20240102")
    encoded_dims["dimensions"] = json.dumps(encoded_dims["dimensions"])
    encoded_nf = jh("G", "20240102T152448.000+08:00", "20240102")
    encoded_nf["normalFields"] = json.dumps(encoded_nf["normalFields"])
    encoded_nf["dimensions"] = ["not", "an", "object"]
    got = _requests(spark, [encoded_dims, encoded_nf])
    # Encoded dimensions are not an object: the function code from it is missing.
    assert got[1]["cust_id"] == "H" and got[1]["func_id"] is None
    assert got[2]["cust_id"] == "G" and got[2]["func_id"] is None and got[2]["client_ip"] == "10.0.0.2"


def test_anything_after_the_object_makes_a_message_bad(spark):
    # Made-up ends of a message; only white space may follow it.
    ends = ["", " \n", " x", "{}", ",", ',"more":{"b":2}']
    bad = envelopes.rejects(log_table(spark, [LITERALS[0] + end for end in ends]))
    assert sorted((r["record_id"], r["reason"]) for r in bad.collect()) == [(i, "bad_json") for i in range(3, 7)]
