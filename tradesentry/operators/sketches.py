"""Bounded-memory estimates: distinct counts, rate quantiles and heavy customers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size: 2^12 buckets, about 1.6% relative standard error;
# small sets are kept as exact lists inside the sketch.
HLL_LG_K = 12
# Rank accuracy of the quantile summaries (rank error at most 1/accuracy).
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(requests: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Estimated number of distinct non-null ``column`` values per ``keys``, from mergeable sketches."""
    return (
        requests.filter(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).alias("approx_count"))
    )


def rate_quantiles(rates: DataFrame) -> DataFrame:
    """Window count and p50/p90/p99/p99.9 of ``pv`` per system and day of the window."""
    q = F.percentile_approx("pv", list(QUANTILES), QUANTILE_ACCURACY)
    return (
        rates.groupBy("system", F.to_date("window_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("windows"), q.alias("q"))
        .select(
            "system",
            "day",
            "windows",
            *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99", "p999"))],
        )
    )


def heavy_customers(requests: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Customers with at least ``share`` of their system's daily requests, from bounded summaries.

    A summary tracks ``tracked`` customers per system and day, however many
    there are. ``est_requests`` never falls below the true count and exceeds
    it by a small part of the day's requests at most (about 1/``tracked``).
    """
    top = F.expr(f"approx_top_k(cust_id, {2 * math.ceil(1 / share)}, {tracked})")
    days = requests.filter(F.col("log_date").isNotNull()).groupBy("system", "log_date")
    ranked = days.agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    ranked = ranked.select("system", "log_date", "total", F.inline("top").alias("cust_id", "est_requests"))
    heavy = ranked.filter(F.col("est_requests") >= F.lit(share) * F.col("total"))
    return heavy.select("system", "log_date", "cust_id", "est_requests")
