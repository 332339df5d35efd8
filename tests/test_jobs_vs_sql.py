"""Each batch job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tradesentry.plans import jobs, reference_sql

CASES = [
    ("ingest_requests", jobs.ingest_requests, reference_sql.INGEST_REQUESTS_SQL),
    ("reject_quarantine", jobs.reject_quarantine, reference_sql.REJECT_QUARANTINE_SQL),
    ("second_counts", jobs.second_counts, reference_sql.SECOND_COUNTS_SQL),
    ("request_rates", jobs.request_rates, reference_sql.REQUEST_RATES_SQL),
    ("client_spread", jobs.client_spread, reference_sql.CLIENT_SPREAD_SQL),
    ("server_spread", jobs.server_spread, reference_sql.SERVER_SPREAD_SQL),
    ("burst_alerts", jobs.burst_alerts, reference_sql.BURST_ALERTS_SQL),
    ("off_hours_activity", jobs.off_hours_activity, reference_sql.OFF_HOURS_ACTIVITY_SQL),
    ("rate_alerts", jobs.rate_alerts, reference_sql.RATE_ALERTS_SQL),
    ("client_alerts", jobs.client_alerts, reference_sql.CLIENT_ALERTS_SQL),
    ("server_alerts", jobs.server_alerts, reference_sql.SERVER_ALERTS_SQL),
    ("kcbp_latest_count", jobs.kcbp_latest_count, reference_sql.KCBP_LATEST_COUNT_SQL),
    ("kcbp_daily_latest", jobs.kcbp_daily_latest, reference_sql.KCBP_DAILY_LATEST_SQL),
    ("kcbp_off_hours", jobs.kcbp_off_hours, reference_sql.KCBP_OFF_HOURS_SQL),
    ("fuyi_rate", jobs.fuyi_rate, reference_sql.FUYI_RATE_SQL),
    ("jh_rate", jobs.jh_rate, reference_sql.JH_RATE_SQL),
    ("ruizhi_rate", jobs.ruizhi_rate, reference_sql.RUIZHI_RATE_SQL),
    ("fuyi_clients", jobs.fuyi_clients, reference_sql.FUYI_CLIENTS_SQL),
    ("jh_clients", jobs.jh_clients, reference_sql.JH_CLIENTS_SQL),
    ("ruizhi_clients", jobs.ruizhi_clients, reference_sql.RUIZHI_CLIENTS_SQL),
    ("fuyi_servers", jobs.fuyi_servers, reference_sql.FUYI_SERVERS_SQL),
    ("jh_servers", jobs.jh_servers, reference_sql.JH_SERVERS_SQL),
    ("ruizhi_servers", jobs.ruizhi_servers, reference_sql.RUIZHI_SERVERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, tables_odd, name, job, sql):
    assert_same(job(spark, tables_odd), tables_odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_job_matches_sql_on_mid_tables(spark, tables_mid, name, job, sql):
    assert_same(job(spark, tables_mid), tables_mid, sql)
