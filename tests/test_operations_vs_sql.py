"""Operational and analytical jobs against their reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tradesentry.plans import analytics, jobs, operations
from tradesentry.plans import reference_sql as sql

CASES = [
    ("alert_messages", jobs.alert_messages, sql.ALERT_MESSAGES_SQL),
    ("kcbp_burst_alerts", jobs.kcbp_burst_alerts, sql.KCBP_BURST_ALERTS_SQL),
    ("replay_archive", operations.replay_archive, sql.REPLAY_ARCHIVE_SQL),
    ("backfill_requests", operations.backfill_requests, sql.BACKFILL_REQUESTS_SQL),
    ("rebuild_store", operations.rebuild_store, sql.REBUILD_STORE_SQL),
    ("effective_settings", operations.effective_settings, sql.EFFECTIVE_SETTINGS_SQL),
    ("resume_from_offsets", operations.resume_from_offsets, sql.RESUME_FROM_OFFSETS_SQL),
    ("store_view", operations.store_view, sql.STORE_VIEW_SQL),
    ("store_upsert_rates", operations.store_upsert_rates, sql.STORE_UPSERT_RATES_SQL),
    ("store_upsert_counts", operations.store_upsert_counts, sql.STORE_UPSERT_COUNTS_SQL),
    ("store_merge_spread", operations.store_merge_spread, sql.STORE_MERGE_SPREAD_SQL),
    ("store_key_audit", operations.store_key_audit, sql.STORE_KEY_AUDIT_SQL),
    ("log_type_mix", operations.log_type_mix, sql.LOG_TYPE_MIX_SQL),
    ("partition_throughput", operations.partition_throughput, sql.PARTITION_THROUGHPUT_SQL),
    ("dedupe_redeliveries", operations.dedupe_redeliveries, sql.DEDUPE_REDELIVERIES_SQL),
    ("duplicate_payloads", operations.duplicate_payloads, sql.DUPLICATE_PAYLOADS_SQL),
    ("late_records", operations.late_records, sql.LATE_RECORDS_SQL),
    ("ingest_lag", operations.ingest_lag, sql.INGEST_LAG_SQL),
    ("day_label_mismatch", operations.day_label_mismatch, sql.DAY_LABEL_MISMATCH_SQL),
    ("flatten_fields", operations.flatten_fields, sql.FLATTEN_FIELDS_SQL),
    ("field_presence", operations.field_presence, sql.FIELD_PRESENCE_SQL),
    ("hourly_activity", analytics.hourly_activity, sql.HOURLY_ACTIVITY_SQL),
    ("top_customers", analytics.top_customers, sql.TOP_CUSTOMERS_SQL),
    ("func_mix", analytics.func_mix, sql.FUNC_MIX_SQL),
    ("server_load_minutes", analytics.server_load_minutes, sql.SERVER_LOAD_MINUTES_SQL),
    ("cross_system_customers", analytics.cross_system_customers, sql.CROSS_SYSTEM_CUSTOMERS_SQL),
    ("shared_client_ips", analytics.shared_client_ips, sql.SHARED_CLIENT_IPS_SQL),
    ("device_spread", analytics.device_spread, sql.DEVICE_SPREAD_SQL),
    ("latency_summary", analytics.latency_summary, sql.LATENCY_SUMMARY_SQL),
    ("sliding_request_rates", analytics.sliding_request_rates, sql.SLIDING_REQUEST_RATES_SQL),
    ("customer_sessions", analytics.customer_sessions, sql.CUSTOMER_SESSIONS_SQL),
    ("burst_episodes", analytics.burst_episodes, sql.BURST_EPISODES_SQL),
    ("customer_day_profile", analytics.customer_day_profile, sql.CUSTOMER_DAY_PROFILE_SQL),
    ("customer_rate_baseline", analytics.customer_rate_baseline, sql.CUSTOMER_RATE_BASELINE_SQL),
    ("new_client_ips", analytics.new_client_ips, sql.NEW_CLIENT_IPS_SQL),
    ("daily_alert_summary", analytics.daily_alert_summary, sql.DAILY_ALERT_SUMMARY_SQL),
    ("multi_rule_customers", analytics.multi_rule_customers, sql.MULTI_RULE_CUSTOMERS_SQL),
    ("spread_alerts_with_settings", analytics.spread_alerts_with_settings, sql.SPREAD_ALERTS_WITH_SETTINGS_SQL),
    ("rate_alerts_with_settings", analytics.rate_alerts_with_settings, sql.RATE_ALERTS_WITH_SETTINGS_SQL),
    ("burst_alerts_with_settings", analytics.burst_alerts_with_settings, sql.BURST_ALERTS_WITH_SETTINGS_SQL),
    ("off_hours_with_settings", analytics.off_hours_with_settings, sql.OFF_HOURS_WITH_SETTINGS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, tables_odd, name, job, query):
    assert_same(job(spark, tables_odd), tables_odd, query)
