"""The requests that a stream has seen, laid out by day, so that results can be kept exact.

A continuous job that counts must also count requests that arrive late, and
count a redelivered one once. So each micro-batch is added to a requests table,
and whatever the batch touched is computed again from there by the operators
of the batch jobs. Only the days and customers in the batch are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.operators import envelopes
from tradesentry.streaming.versions import Table

#: The days of a request as text, which partition the table; a request without the day has "none".
DAYS = ("event_day", "log_day")
REQUESTS = Table(
    "record_id bigint, system string, cust_id string, event_time timestamp, log_date date, func_id string, "
    "client_ip string, server string, kafka_ts timestamp, event_day string, log_day string",
    DAYS,
)


def dated(batch: DataFrame) -> DataFrame:
    """The usable requests of a batch of raw messages, with their days.

    A message may repeat, within a batch as across batches; what counts requests drops repeats.
    """
    days = [F.coalesce(F.to_date(c).cast("string"), F.lit("none")) for c in ("event_time", "log_date")]
    return envelopes.requests(batch, distinct=False).withColumns(dict(zip(DAYS, days, strict=True)))


def touched(held: DataFrame, keys: DataFrame) -> DataFrame:
    """The requests that share all columns of ``keys`` with one of its rows."""
    return held.join(keys.distinct(), keys.columns, "left_semi")


#: What the counts by time read of a request.
TIMED = ("record_id", "system", "cust_id", "event_time", "func_id")


def once(held: DataFrame) -> DataFrame:
    """Each message once, also if it came again in a later batch: the columns that counts by time read.

    Requests that :func:`touched` brought together by customer and day are not
    shuffled again, since the day is among the columns compared.
    """
    return held.select(*TIMED, "event_day").distinct()
