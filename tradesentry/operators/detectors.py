"""The detector metrics: per-second counts, rate windows, address spread.

Each takes the ``requests`` table and aggregates it per system and customer,
so every detector costs one shuffle on its real key; Spark combines partial
counts and sets on the map side first, which keeps a hot customer's rows from
piling into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.defaults import BATCH_SECONDS, LC_FUNC, QC_FUNC


def window_start(ts: Column, seconds: int | Column) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``ts``, aligned to the epoch."""
    width = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch - F.pmod(epoch, width))


def second_counts(requests: DataFrame) -> DataFrame:
    """Requests per system, customer and logged second (the burst metric)."""
    return (
        requests.filter(F.col("event_time").isNotNull())
        .groupBy("system", "cust_id", "event_time")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def request_rates(
    requests: DataFrame,
    every: int = BATCH_SECONDS,
    lc_code: str = LC_FUNC,
    qc_code: str = QC_FUNC,
) -> DataFrame:
    """Requests, and those of the two counted function codes, per customer and window.

    Windows are ``every`` seconds long and start on multiples of it (for 30 s:
    at :00 and :30). A null function counts in ``pv`` only.
    """
    return (
        requests.filter(F.col("event_time").isNotNull())
        .withColumn("window_start", window_start(F.col("event_time"), every))
        .groupBy("system", "cust_id", "window_start")
        .agg(
            F.min("event_time").alias("first_time"),
            F.count(F.lit(1)).alias("pv"),
            F.count_if(F.col("func_id") == F.lit(lc_code)).alias("lc"),
            F.count_if(F.col("func_id") == F.lit(qc_code)).alias("qc"),
        )
    )


def distinct_spread(requests: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct values of ``column`` per system, customer and day, sorted, with their number.

    Values compare exactly as text; the list is sorted by code point. Rows
    without the value or the day are ignored, so a customer-day without any
    value gives no row.
    """
    return (
        requests.filter(F.col("log_date").isNotNull() & F.col(column).isNotNull())
        .groupBy("system", "cust_id", "log_date")
        .agg(F.array_sort(F.collect_set(column)).alias(out))
        .withColumn("count", F.size(out).cast("bigint"))
    )


def client_spread(requests: DataFrame) -> DataFrame:
    """Distinct client addresses per system, customer and day."""
    return distinct_spread(requests, "client_ip", "ips")


def server_spread(requests: DataFrame) -> DataFrame:
    """Distinct servers reached per system, customer and day."""
    return distinct_spread(requests, "server", "servers")


def latest(metrics: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``.

    This is what a reader of a key-value store sees after a stream of
    overwrites, when only a later ``order`` may replace a stored value.
    """
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order))
    return (
        metrics.groupBy(*keys)
        .agg(F.max(order).alias(order), picked.alias("_latest"))
        .select(*keys, order, *[F.col(f"_latest.{v}").alias(v) for v in values])
    )
