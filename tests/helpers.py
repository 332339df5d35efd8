"""Builders of small log tables for tests."""

from __future__ import annotations

import datetime as dt
import json

LOG_SCHEMA = (
    "record_id bigint, topic string, kafka_partition int, kafka_offset bigint, "
    "record_key string, value string, kafka_ts timestamp"
)
ARRIVAL = dt.datetime(2024, 1, 2, 16, 0, 0)


def log_table(spark, values, arrival=ARRIVAL):
    """A log table with one message per value; ids and offsets follow the order given."""
    rows = []
    for i, value in enumerate(values):
        text = value if value is None or isinstance(value, str) else json.dumps(value)
        rows.append((i + 1, "trade-applog", 0, 1000 + i, None, text, arrival + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def fuyi(cust, time_text, func="410310", wal="FY10.0.0.1", lan="172.16.0.1", **extra):
    nf = {"custId": cust, "createTime": time_text, "funcId": func, "walIp": wal, "lanIp": lan}
    nf.update(extra)
    return {"logTypeName": "fy_log_logstash", "offset": "1", "normalFields": nf, "dimensions": {}}


def kcbp(cust, time_text, func="150555"):
    return {
        "logTypeName": "kcbp_biz_log",
        "offset": 1,
        "dimensions": {"func": func},
        "normalFields": {"custid": cust, "beg_logtime": time_text},
    }


def jh(cust, time_text, day, ip="10.0.0.2", host="10.9.0.1", func="410312"):
    return {
        "logTypeName": "yiyangzhi_kafka_logstash",
        "offset": "3",
        "dimensions": {"func": func, "hostname": "decoy"},
        "normalFields": {"custId": cust, "ldate": day, "logchecktime": time_text, "ip": ip, "hostname": host},
    }


def ruizhi(cust, time_text, day, ipmac="10.0.0.3//00005E005301", host="gateway-1", func="410310"):
    return {
        "logTypeName": "ruizhi_log_logstash",
        "offset": 4,
        "dimensions": {"logdate": day, "hostname": host, "IPMac": ipmac},
        "normalFields": {"AccountID": cust, "FuncID": func, "logchecktime": time_text},
    }
