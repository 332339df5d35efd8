"""Stretches in which a customer exceeds a rate within any interval, not only within aligned windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesentry.defaults import BATCH_SECONDS, RATE_LIMIT

_CUSTOMER = ["system", "cust_id"]
# Seconds of a customer that one task orders at a time.
_SPAN = 86_400


def rate_episodes(counts: DataFrame, seconds: int = BATCH_SECONDS, limit: int = RATE_LIMIT) -> DataFrame:
    """Episodes from per-second counts: ``(system, cust_id, first_time, last_time, requests, peak)``.

    A second with a request begins a breach if more than ``limit`` requests
    fall into the ``seconds`` from there on. Breaches that begin less than
    ``seconds`` apart make one episode. Customers are ordered a day at a time,
    with what reaches in from the days around it; only the seconds of breaches
    are ordered over all days.
    """
    second = F.unix_seconds("event_time")
    rows = counts.select(*_CUSTOMER, second.alias("second"), "count")
    day: Column = F.col("second")
    reach = seconds - 1
    days = F.array_distinct(F.array(*[F.floor((day + shift) / _SPAN) for shift in (-reach, 0, reach)]))
    near = rows.withColumn("day", F.explode(days))
    in_day = Window.partitionBy(*_CUSTOMER, "day").orderBy("second")
    near = near.withColumn("ahead", F.sum("count").over(in_day.rangeBetween(0, reach)))
    # A breach that begins outside of the day is complete if the day holds all it reaches or comes from.
    near = near.withColumn("breach", F.when(F.col("ahead") > limit, F.col("second")))
    near = near.withColumn("latest", F.max("breach").over(in_day.rangeBetween(-reach, 0)))
    covered = near.filter((F.floor(day / _SPAN) == F.col("day")) & F.col("latest").isNotNull())
    order = Window.partitionBy(*_CUSTOMER).orderBy("second")
    previous = F.max("breach").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("breach").isNotNull() & F.coalesce(F.col("breach") - previous >= seconds, F.lit(True))
    numbered = covered.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(order))
    return numbered.groupBy(*_CUSTOMER, "episode").agg(
        F.timestamp_seconds(F.min("second")).alias("first_time"),
        F.timestamp_seconds(F.max("second")).alias("last_time"),
        F.sum("count").alias("requests"),
        F.max(F.when(F.col("breach").isNotNull(), F.col("ahead"))).alias("peak"),
    ).drop("episode")
