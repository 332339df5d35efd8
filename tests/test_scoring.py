"""Profiles, baselines, clusters and outlier scores."""

from __future__ import annotations

from pyspark.sql import functions as F
from tradesentry.plans import analytics


def test_clusters_cover_every_profile_once(spark, tables_mid):
    profiles = analytics.customer_day_profile(spark, tables_mid)
    clusters = analytics.behavior_clusters(spark, tables_mid)
    keys = ["system", "cust_id", "log_date"]
    assert clusters.count() == profiles.count()
    assert clusters.select(*keys).distinct().count() == profiles.count()
    sizes = {r["cluster"]: r["cluster_size"] for r in clusters.select("cluster", "cluster_size").distinct().collect()}
    assert sum(sizes.values()) == profiles.count()
    assert clusters.filter(F.col("distance") < 0).count() == 0


def _reads_the_log(df):
    return "parquet" in df._jdf.queryExecution().optimizedPlan().toString()


def test_clusters_are_found_without_reading_the_log_again(spark, tables_mid):
    assert not _reads_the_log(analytics.behavior_clusters(spark, tables_mid))


def test_outliers_are_scored_without_reading_the_log_again(spark, tables_mid):
    assert not _reads_the_log(analytics.anomaly_scores(spark, tables_mid))


def test_profiles_share_one_parse_and_keep_no_sets_of_each_second(spark, tables_mid):
    profiles = analytics.customer_day_profile(spark, tables_mid)
    assert profiles.collect()
    plan = profiles._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan and "collect_set" not in plan
