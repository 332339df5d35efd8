"""Store entries and alert messages built from detector results.

A store entry is ``(store_db, store_key, fields)`` with ``fields`` a map of
strings, the shape a key-value hash store holds. Keys and labels follow the
layouts the stores have always used:

* per-customer count (db 1): key ``<cust>``, fields ``value`` and ``time``
* daily latest second (db 13): key ``<yyyyMMdd>-<cust>``, fields ``time``
  (``yyyyMMdd-HHmmss``) and ``count``
* rate alerts (dbs 10, 11, 9): key ``<yyyyMMddHHmmss>-<cust>``, fields ``pv``,
  ``lc``, ``qc``, ``time`` and ``custId``
* address and server sets (dbs 14, 5, 7, 3, 6, 8): key ``<yyyyMMdd>-<cust>``,
  fields ``time`` (the day), ``ip`` (comma list) and ``count``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.functions.text import alert_body, alert_query
from tradesentry.functions.times import dash_second_label, day_label, second_label


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def store_map(**fields: Column) -> Column:
    """A ``map<string,string>`` from named columns."""
    parts: list[Column] = []
    for name, value in fields.items():
        parts += [F.lit(name), _text(value)]
    return F.create_map(*parts)


def keyed(label: Column, cust: Column) -> Column:
    """``<label>-<cust>``, the key layout of the daily and rate stores."""
    return F.concat(label, F.lit("-"), cust)


def rate_records(rates: DataFrame, *keep: str) -> DataFrame:
    """Rate windows as store rows: ``time`` is the window's earliest request.

    ``keep`` names further columns to carry along (such as ``system``).
    """
    time = second_label(F.col("first_time"))
    return rates.select(
        *keep,
        keyed(time, F.col("cust_id")).alias("store_key"),
        "cust_id",
        "window_start",
        time.alias("time"),
        "pv",
        "lc",
        "qc",
    )


def rate_fields() -> Column:
    """Fields of a rate-store entry: pv, lc, qc, time and custId."""
    return store_map(pv=F.col("pv"), lc=F.col("lc"), qc=F.col("qc"), time=F.col("time"), custId=F.col("cust_id"))


def spread_records(spread: DataFrame, values: str, *keep: str) -> DataFrame:
    """Daily sets as store rows: ``ips`` is the sorted set joined with ','."""
    time = day_label(F.col("log_date"))
    return spread.select(
        *keep,
        keyed(time, F.col("cust_id")).alias("store_key"),
        "cust_id",
        "log_date",
        time.alias("time"),
        F.array_join(values, ",").alias("ips"),
        "count",
    )


def spread_fields() -> Column:
    """Fields of a set-store entry: time (the day), ip (comma list) and count."""
    return store_map(time=F.col("time"), ip=F.col("ips"), count=F.col("count"))


def daily_latest_records(latest_daily: DataFrame) -> DataFrame:
    """Latest second per customer and day as store rows of the daily database."""
    return latest_daily.select(
        keyed(day_label(F.col("log_date")), F.col("cust_id")).alias("store_key"),
        "cust_id",
        "log_date",
        dash_second_label(F.col("event_time")).alias("time"),
        "count",
    )


def daily_latest_fields() -> Column:
    """Fields of a daily-latest entry: time (yyyyMMdd-HHmmss) and count."""
    return store_map(time=F.col("time"), count=F.col("count"))


def latest_count_fields() -> Column:
    """Fields of a per-customer count entry: value (the count) and time of its second."""
    return store_map(value=F.col("count"), time=dash_second_label(F.col("event_time")))


def as_store(rows: DataFrame, store_db: int | Column, key: Column, fields: Column) -> DataFrame:
    """Project any result to ``(store_db, store_key, fields)``."""
    db = store_db if isinstance(store_db, Column) else F.lit(store_db)
    return rows.select(db.cast("int").alias("store_db"), key.alias("store_key"), fields.alias("fields"))


def db_by_system(dbs: dict[str, int]) -> Column:
    """The store database of each row's ``system``."""
    expr = None
    for system, db in dbs.items():
        cond = F.col("system") == F.lit(system)
        expr = F.when(cond, F.lit(db)) if expr is None else expr.when(cond, F.lit(db))
    return expr


def alert_messages(alerts: DataFrame) -> DataFrame:
    """HTTP alert requests from unified alert rows.

    ``alerts`` has ``alert_id, rule, system, cust_id, time, value``; the result
    adds the query string ``cusId=<id>&time=<time>`` (URL-encoded) and the
    JSON body ``[{"cid": <id>, "value": <value>}]``.
    """
    return alerts.select(
        "alert_id",
        "rule",
        "system",
        "cust_id",
        "time",
        "value",
        alert_query(F.col("cust_id"), F.col("time")).alias("query"),
        alert_body(F.col("cust_id"), F.col("value")).alias("body"),
    )
