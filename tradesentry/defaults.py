"""Detector defaults and the names the log dialects use.

These values are the settings the detectors run with when the settings table
gives no valid override.
"""

# Window length of the rate rule, in seconds (setting batchDuration).
BATCH_SECONDS = 30
# A customer with more than this many requests in one logged second bursts
# (setting highHrequency).
BURST_LIMIT = 20
# More distinct client addresses than this in one day alerts (setting cip).
CLIENT_LIMIT = 5
# More distinct servers than this in one day alerts (setting sip).
SERVER_LIMIT = 5
# More requests than this in one rate window alerts (setting rps).
RATE_LIMIT = 50
# Suspect hours: an hour h is suspect when LO < h < HI (setting timeslot).
OFF_HOURS = (15, 20)
# Function codes counted separately by the rate rule (settings lc_func, qc_func).
LC_FUNC = "410311"
QC_FUNC = "410312"

# logTypeName of each dialect, mapped to the system name used in results.
LOG_TYPES = {
    "kcbp_biz_log": "kcbp",
    "fy_log_logstash": "fuyi",
    "yiyangzhi_kafka_logstash": "jh",
    "ruizhi_log_logstash": "ruizhi",
}
SYSTEMS = ("kcbp", "fuyi", "jh", "ruizhi")

# Result-store databases, one per job.
STORE_DB = {
    "kcbp_latest_count": 1,
    "kcbp_daily_latest": 13,
    "fuyi_rate": 10,
    "jh_rate": 11,
    "ruizhi_rate": 9,
    "fuyi_clients": 14,
    "jh_clients": 5,
    "ruizhi_clients": 7,
    "fuyi_servers": 3,
    "jh_servers": 6,
    "ruizhi_servers": 8,
}
RATE_DBS = (STORE_DB["fuyi_rate"], STORE_DB["jh_rate"], STORE_DB["ruizhi_rate"])
CLIENT_DBS = (STORE_DB["fuyi_clients"], STORE_DB["jh_clients"], STORE_DB["ruizhi_clients"])
SERVER_DBS = (STORE_DB["fuyi_servers"], STORE_DB["jh_servers"], STORE_DB["ruizhi_servers"])
SPREAD_DBS = CLIENT_DBS + SERVER_DBS
DAY_KEY_DBS = (STORE_DB["kcbp_daily_latest"],) + SPREAD_DBS
