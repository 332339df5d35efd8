"""Publishing requests back out as JSON envelopes in a chosen dialect.

The inverse of parsing: the request columns are written into the fields the
target dialect reads them from, so parsing the result gives the same
request back. Null columns are left out of the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.defaults import LOG_TYPES
from tradesentry.functions.text import keyed_hash

_LOG_TYPE_OF = {system: log_type for log_type, system in LOG_TYPES.items()}
#: Columns of the log that say where a message stands in it.
PLACE = ("topic", "kafka_partition", "kafka_offset", "record_key", "kafka_ts")


def _field_sets(system: str, mac: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    """``normalFields`` and ``dimensions`` of one dialect, as named columns."""
    t = F.col("event_time")
    day = F.date_format("log_date", "yyyyMMdd")
    if system == "kcbp":
        return {"custid": F.col("cust_id"), "beg_logtime": F.date_format(t, "yyyyMMdd-HHmmss")}, {
            "func": F.col("func_id")
        }
    if system == "fuyi":
        return {
            "custId": F.col("cust_id"),
            "createTime": F.date_format(t, "yyyyMMdd HH:mm:ss"),
            "funcId": F.col("func_id"),
            "lanIp": F.col("server"),
            "walIp": F.concat(F.lit("FY"), F.col("client_ip")),
            "macAddr": mac,
        }, {}
    if system == "jh":
        return {
            "custId": F.col("cust_id"),
            "logchecktime": F.concat(F.date_format(t, "yyyyMMdd'T'HHmmss"), F.lit(".000+08:00")),
            "ldate": day,
            "ip": F.col("client_ip"),
            "hostname": F.col("server"),
            "macaddr": mac,
        }, {"func": F.col("func_id")}
    if system == "ruizhi":
        with_mac = F.concat(F.coalesce("client_ip", F.lit("")), F.lit("//"), mac)
        return {
            "AccountID": F.col("cust_id"),
            "FuncID": F.col("func_id"),
            "logchecktime": F.concat(F.date_format(t, "yyyyMMdd'T'HH:mm:ss"), F.lit(".000+08:00")),
        }, {"logdate": day, "hostname": F.col("server"), "IPMac": F.coalesce(with_mac, "client_ip")}
    raise ValueError(f"unknown system {system!r}")


def _object(fields: dict[str, Column]) -> Column:
    """A map of the non-null fields (``to_json`` of a map leaves nothing out, so nulls are dropped first)."""
    if not fields:
        return F.create_map().cast("map<string,string>")
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in fields.items()])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def _envelope(system: str, mac: Column | None = None, *sections: Column) -> Column:
    """JSON text of a request in one dialect, with a device and further named sections if given."""
    normal, dims = _field_sets(system, F.lit(None).cast("string") if mac is None else mac)
    log_type = F.lit(_LOG_TYPE_OF[system]).alias("logTypeName")
    return F.to_json(F.struct(log_type, _object(normal).alias("normalFields"), _object(dims).alias("dimensions"), *sections))


def to_envelopes(requests: DataFrame, system: str, *keep: str) -> DataFrame:
    """``(record_id, message_key, message)``: each request as a JSON envelope of ``system``'s dialect.

    ``keep`` names further columns to carry along.
    """
    return requests.select(
        "record_id",
        F.col("cust_id").alias("message_key"),
        _envelope(system).alias("message"),
        *keep,
    )


def masked(requests: DataFrame, key: bytes) -> DataFrame:
    """A log of ``requests`` in which customers, addresses and devices have pseudonyms.

    ``requests`` has the request columns, ``mac``, ``latence`` and the columns
    that place a message in the log (``PLACE``). Each message is written anew
    in its own dialect from these columns alone, so no other text of the
    original, such as its free-text message, gets into the copy.

    A pseudonym is the first half of a keyed SHA-256 (HMAC): equal values of a
    kind have equal pseudonyms in all systems and runs with the same ``key``,
    and nobody can compute one without it. Null stays null. The query's plan
    holds numbers derived from the key, so plans and event logs of this job
    are to be kept as secret as the key itself.
    """

    def pseudonym(kind: str, value: Column) -> Column:
        return F.substring(keyed_hash(F.concat(F.lit(f"{kind}:"), value), key), 1, 32)

    hidden = requests.withColumns(
        {
            "cust_id": pseudonym("customer", F.col("cust_id")),
            "record_key": pseudonym("customer", F.col("record_key")),
            "client_ip": pseudonym("address", F.col("client_ip")),
            "mac": F.upper(pseudonym("device", F.upper("mac"))),
        }
    )
    measures = F.struct("latence").alias("measures")
    value = F.coalesce(*[F.when(F.col("system") == s, _envelope(s, F.col("mac"), measures)) for s in _LOG_TYPE_OF])
    return hidden.select("record_id", *PLACE[:-1], value.alias("value"), PLACE[-1])
