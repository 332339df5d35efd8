"""Reference SQL (DuckDB dialect) for the batch jobs, used as an independent check.

Each constant is a complete query over views named after the tables
(``log_records``, ``archived_lines``, ``store_records``, ...). The tests run
them in DuckDB and compare the rows with the Spark jobs. Timestamps are read
as UTC wall clock, as in the jobs.
"""

from __future__ import annotations

# Routing, field extraction and reject reasons of one JSON message text `msg`,
# in a CTE over `src`. Used for live messages and archived lines alike.
_CLASSIFY = r"""
parsed AS (
  SELECT *,
    CASE WHEN msg IS NOT NULL AND json_valid(msg) AND json_type(msg::JSON) = 'OBJECT' THEN msg::JSON END AS env
  FROM src
),
sections AS (
  SELECT *,
    json_extract_string(env, '$.logTypeName') AS log_type,
    CASE
      WHEN json_type(env, '$.normalFields') = 'OBJECT' THEN json_extract(env, '$.normalFields')
      WHEN json_type(env, '$.normalFields') = 'VARCHAR'
           AND json_valid(json_extract_string(env, '$.normalFields'))
           AND json_type(json_extract_string(env, '$.normalFields')::JSON) = 'OBJECT'
        THEN json_extract_string(env, '$.normalFields')::JSON
    END AS nf,
    CASE WHEN json_type(env, '$.dimensions') = 'OBJECT' THEN json_extract(env, '$.dimensions') END AS dim
  FROM parsed
),
routed AS (
  SELECT *,
    CASE log_type
      WHEN 'kcbp_biz_log' THEN 'kcbp'
      WHEN 'fy_log_logstash' THEN 'fuyi'
      WHEN 'yiyangzhi_kafka_logstash' THEN 'jh'
      WHEN 'ruizhi_log_logstash' THEN 'ruizhi'
    END AS system
  FROM sections
),
raw_fields AS (
  SELECT *,
    nullif(CASE system
      WHEN 'kcbp' THEN json_extract_string(nf, '$.custid')
      WHEN 'fuyi' THEN json_extract_string(nf, '$.custId')
      WHEN 'jh' THEN json_extract_string(nf, '$.custId')
      WHEN 'ruizhi' THEN json_extract_string(nf, '$.AccountID')
    END, '') AS cust_id,
    CASE system
      WHEN 'kcbp' THEN json_extract_string(nf, '$.beg_logtime')
      WHEN 'fuyi' THEN json_extract_string(nf, '$.createTime')
      ELSE json_extract_string(nf, '$.logchecktime')
    END AS time_text,
    CASE system
      WHEN 'jh' THEN json_extract_string(nf, '$.ldate')
      WHEN 'ruizhi' THEN json_extract_string(dim, '$.logdate')
    END AS day_text,
    nullif(CASE system
      WHEN 'kcbp' THEN json_extract_string(dim, '$.func')
      WHEN 'fuyi' THEN json_extract_string(nf, '$.funcId')
      WHEN 'jh' THEN json_extract_string(dim, '$.func')
      WHEN 'ruizhi' THEN json_extract_string(nf, '$.FuncID')
    END, '') AS func_id,
    nullif(CASE system
      WHEN 'fuyi' THEN substr(json_extract_string(nf, '$.walIp'), 3)
      WHEN 'jh' THEN json_extract_string(nf, '$.ip')
      WHEN 'ruizhi' THEN split_part(json_extract_string(dim, '$.IPMac'), '/', 1)
    END, '') AS client_ip,
    nullif(CASE system
      WHEN 'fuyi' THEN json_extract_string(nf, '$.lanIp')
      WHEN 'jh' THEN json_extract_string(nf, '$.hostname')
      WHEN 'ruizhi' THEN json_extract_string(dim, '$.hostname')
    END, '') AS server
  FROM routed
),
timed AS (
  SELECT *,
    CASE WHEN length(regexp_replace(time_text, '[^0-9]', '', 'g')) >= 14
      THEN try_strptime(substr(regexp_replace(time_text, '[^0-9]', '', 'g'), 1, 14), '%Y%m%d%H%M%S')
    END AS event_time
  FROM raw_fields
),
classified AS (
  SELECT *,
    CASE WHEN system IN ('jh', 'ruizhi')
      THEN CASE WHEN regexp_full_match(day_text, '[0-9]{8}') THEN CAST(try_strptime(day_text, '%Y%m%d') AS DATE) END
      ELSE CAST(event_time AS DATE)
    END AS log_date
  FROM timed
),
labelled AS (
  SELECT *,
    CASE
      WHEN env IS NULL OR nf IS NULL THEN 'bad_json'
      WHEN system IS NULL THEN 'unknown_type'
      WHEN cust_id IS NULL THEN 'no_customer'
      WHEN event_time IS NULL AND log_date IS NULL THEN 'no_time'
    END AS reject_reason
  FROM classified
)
"""

# Distinct messages of log_records, classified.
_LIVE = (
    "WITH src AS (SELECT DISTINCT ON (record_id) record_id, topic, kafka_partition, kafka_offset, "
    "record_key, value, value AS msg, timezone('UTC', kafka_ts) AS kafka_ts FROM log_records),"
    + _CLASSIFY
)

_REQUEST_COLS = "record_id, system, cust_id, event_time, log_date, func_id, client_ip, server, kafka_ts"

INGEST_REQUESTS_SQL = _LIVE + f"SELECT {_REQUEST_COLS} FROM labelled WHERE reject_reason IS NULL"

REJECT_QUARANTINE_SQL = (
    _LIVE
    + "SELECT record_id, topic, kafka_partition, kafka_offset, reject_reason AS reason, value "
    + "FROM labelled WHERE reject_reason IS NOT NULL"
)

# The requests table as a CTE named `requests`, for the detector queries.
_REQUESTS = _LIVE + f", requests AS (SELECT {_REQUEST_COLS} FROM labelled WHERE reject_reason IS NULL) "

SECOND_COUNTS_SQL = (
    _REQUESTS
    + "SELECT system, cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE event_time IS NOT NULL GROUP BY ALL"
)

_RATES = (
    "rates AS (SELECT system, cust_id, "
    "to_timestamp(epoch(event_time)::BIGINT - (epoch(event_time)::BIGINT % 30))::TIMESTAMP AS window_start, "
    "min(event_time) AS first_time, count(*) AS pv, "
    "count(*) FILTER (WHERE func_id = '410311') AS lc, count(*) FILTER (WHERE func_id = '410312') AS qc "
    "FROM requests WHERE event_time IS NOT NULL GROUP BY ALL) "
)

REQUEST_RATES_SQL = _REQUESTS + ", " + _RATES + "SELECT * FROM rates"

CLIENT_SPREAD_SQL = (
    _REQUESTS
    + "SELECT system, cust_id, log_date, list_sort(list(DISTINCT client_ip)) AS ips, "
    + "count(DISTINCT client_ip) AS count FROM requests "
    + "WHERE log_date IS NOT NULL AND client_ip IS NOT NULL GROUP BY ALL"
)

SERVER_SPREAD_SQL = (
    _REQUESTS
    + "SELECT system, cust_id, log_date, list_sort(list(DISTINCT server)) AS servers, "
    + "count(DISTINCT server) AS count FROM requests "
    + "WHERE log_date IS NOT NULL AND server IS NOT NULL GROUP BY ALL"
)

BURST_ALERTS_SQL = (
    _REQUESTS
    + ", counts AS (SELECT system, cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE event_time IS NOT NULL GROUP BY ALL) "
    + "SELECT 'burst|' || system || '|' || cust_id || '|' || strftime(event_time, '%Y%m%d%H%M%S') AS alert_id, "
    + "system, cust_id, event_time, count FROM counts WHERE count > 20"
)

OFF_HOURS_ACTIVITY_SQL = (
    _REQUESTS
    + ", counts AS (SELECT system, cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE event_time IS NOT NULL GROUP BY ALL) "
    + "SELECT 'offhours|' || system || '|' || cust_id || '|' || strftime(event_time, '%Y%m%d%H%M%S') AS alert_id, "
    + "system, cust_id, event_time, count FROM counts WHERE hour(event_time) > 15 AND hour(event_time) < 20"
)

RATE_ALERTS_SQL = (
    _REQUESTS
    + ", "
    + _RATES
    + "SELECT 'rate|' || system || '|' || cust_id || '|' || strftime(window_start, '%Y%m%d%H%M%S') AS alert_id, "
    + "system, cust_id, window_start, first_time, pv, lc, qc FROM rates WHERE greatest(pv, lc, qc) > 50"
)

CLIENT_ALERTS_SQL = (
    "SELECT 'clients|' || system || '|' || cust_id || '|' || strftime(log_date, '%Y%m%d') AS alert_id, "
    "system, cust_id, log_date, ips, count FROM (" + CLIENT_SPREAD_SQL + ") WHERE count > 5"
)

SERVER_ALERTS_SQL = (
    "SELECT 'servers|' || system || '|' || cust_id || '|' || strftime(log_date, '%Y%m%d') AS alert_id, "
    "system, cust_id, log_date, servers, count FROM (" + SERVER_SPREAD_SQL + ") WHERE count > 5"
)

KCBP_LATEST_COUNT_SQL = (
    _REQUESTS
    + ", counts AS (SELECT cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE system = 'kcbp' AND event_time IS NOT NULL GROUP BY ALL) "
    + "SELECT cust_id, max(event_time) AS event_time, arg_max(count, event_time) AS count FROM counts GROUP BY ALL"
)

KCBP_DAILY_LATEST_SQL = (
    _REQUESTS
    + ", counts AS (SELECT cust_id, CAST(event_time AS DATE) AS log_date, event_time, count(*) AS count "
    + "FROM requests WHERE system = 'kcbp' AND event_time IS NOT NULL GROUP BY ALL), "
    + "latest AS (SELECT cust_id, log_date, max(event_time) AS t, arg_max(count, event_time) AS count "
    + "FROM counts GROUP BY ALL) "
    + "SELECT strftime(log_date, '%Y%m%d') || '-' || cust_id AS store_key, cust_id, log_date, "
    + "strftime(t, '%Y%m%d-%H%M%S') AS time, count FROM latest"
)


def _system_rate(system: str) -> str:
    return (
        _REQUESTS
        + ", "
        + _RATES
        + "SELECT strftime(first_time, '%Y%m%d%H%M%S') || '-' || cust_id AS store_key, cust_id, window_start, "
        + "strftime(first_time, '%Y%m%d%H%M%S') AS time, pv, lc, qc FROM rates "
        + f"WHERE system = '{system}' AND greatest(pv, lc, qc) > 50"
    )


def _system_spread(system: str, column: str) -> str:
    return (
        _REQUESTS
        + f", spread AS (SELECT cust_id, log_date, list_sort(list(DISTINCT {column})) AS s FROM requests "
        + f"WHERE system = '{system}' AND log_date IS NOT NULL AND {column} IS NOT NULL GROUP BY ALL) "
        + "SELECT strftime(log_date, '%Y%m%d') || '-' || cust_id AS store_key, cust_id, log_date, "
        + "strftime(log_date, '%Y%m%d') AS time, array_to_string(s, ',') AS ips, len(s) AS count FROM spread"
    )


FUYI_RATE_SQL = _system_rate("fuyi")
JH_RATE_SQL = _system_rate("jh")
RUIZHI_RATE_SQL = _system_rate("ruizhi")
FUYI_CLIENTS_SQL = _system_spread("fuyi", "client_ip")
JH_CLIENTS_SQL = _system_spread("jh", "client_ip")
RUIZHI_CLIENTS_SQL = _system_spread("ruizhi", "client_ip")
FUYI_SERVERS_SQL = _system_spread("fuyi", "server")
JH_SERVERS_SQL = _system_spread("jh", "server")
RUIZHI_SERVERS_SQL = _system_spread("ruizhi", "server")

KCBP_OFF_HOURS_SQL = (
    _REQUESTS
    + "SELECT cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE system = 'kcbp' AND event_time IS NOT NULL AND hour(event_time) > 15 AND hour(event_time) < 20 "
    + "GROUP BY ALL"
)


# --- requests with extra columns, archive replay and backfill ---------------

_REQUESTS_EXTRA = (
    _LIVE
    + f", requests AS (SELECT {_REQUEST_COLS}, topic, kafka_partition, "
    + "CASE WHEN json_type(env, '$.measures') = 'OBJECT' "
    + "THEN json_extract_string(json_extract(env, '$.measures'), '$.latence') END AS latence_text, "
    + "upper(nullif(CASE system WHEN 'fuyi' THEN json_extract_string(nf, '$.macAddr') "
    + "WHEN 'jh' THEN json_extract_string(nf, '$.macaddr') "
    + "WHEN 'ruizhi' THEN CASE WHEN strpos(json_extract_string(dim, '$.IPMac'), '//') > 0 "
    + "THEN substr(json_extract_string(dim, '$.IPMac'), strpos(json_extract_string(dim, '$.IPMac'), '//') + 2) END "
    + "END, '')) AS mac "
    + "FROM labelled WHERE reject_reason IS NULL) "
)

_ARCHIVE = (
    "WITH src AS (SELECT file_path, line_no, line AS msg FROM archived_lines "
    "WHERE line IS NOT NULL AND trim(line) <> ''),"
    + _CLASSIFY
)

_ARCHIVE_COLS = "file_path, line_no, system, cust_id, event_time, log_date, func_id, client_ip, server"

REPLAY_ARCHIVE_SQL = _ARCHIVE + f"SELECT {_ARCHIVE_COLS} FROM labelled WHERE reject_reason IS NULL"

_FIELDS = "system, cust_id, event_time, log_date, func_id, client_ip, server"

BACKFILL_REQUESTS_SQL = (
    f"SELECT 'live' AS source, CAST(record_id AS VARCHAR) AS source_ref, {_FIELDS} FROM ({INGEST_REQUESTS_SQL}) "
    f"UNION ALL SELECT 'archive', file_path || ':' || CAST(line_no AS VARCHAR), {_FIELDS} FROM ({REPLAY_ARCHIVE_SQL})"
)

_BACKFILL = f"WITH requests AS ({BACKFILL_REQUESTS_SQL}) "


# --- the eleven store jobs over any requests CTE ------------------------------


def _store_entries(prefix: str) -> str:
    rates = (
        "rates AS (SELECT system, cust_id, "
        "to_timestamp(epoch(event_time)::BIGINT - (epoch(event_time)::BIGINT % 30))::TIMESTAMP AS window_start, "
        "min(event_time) AS first_time, count(*) AS pv, "
        "count(*) FILTER (WHERE func_id = '410311') AS lc, count(*) FILTER (WHERE func_id = '410312') AS qc "
        "FROM requests WHERE event_time IS NOT NULL GROUP BY ALL)"
    )
    counts = (
        "counts AS (SELECT cust_id, event_time, count(*) AS n FROM requests "
        "WHERE system = 'kcbp' AND event_time IS NOT NULL GROUP BY ALL)"
    )
    spread = (
        "spread AS (SELECT system, 'clients' AS kind, cust_id, log_date, list_sort(list(DISTINCT client_ip)) AS s "
        "FROM requests WHERE log_date IS NOT NULL AND client_ip IS NOT NULL GROUP BY ALL "
        "UNION ALL SELECT system, 'servers', cust_id, log_date, list_sort(list(DISTINCT server)) "
        "FROM requests WHERE log_date IS NOT NULL AND server IS NOT NULL GROUP BY ALL)"
    )
    ctes = prefix.rstrip() + ", " + ", ".join([rates, counts, spread]) + " "
    latest = (
        "SELECT 1 AS store_db, cust_id AS store_key, "
        "MAP {'value': CAST(arg_max(n, event_time) AS VARCHAR), "
        "'time': strftime(max(event_time), '%Y%m%d-%H%M%S')} AS fields FROM counts GROUP BY cust_id"
    )
    daily = (
        "SELECT 13, strftime(CAST(event_time AS DATE), '%Y%m%d') || '-' || cust_id, "
        "MAP {'time': strftime(max(event_time), '%Y%m%d-%H%M%S'), 'count': CAST(arg_max(n, event_time) AS VARCHAR)} "
        "FROM counts GROUP BY cust_id, CAST(event_time AS DATE)"
    )
    rate = (
        "SELECT CASE system WHEN 'fuyi' THEN 10 WHEN 'jh' THEN 11 ELSE 9 END, "
        "strftime(first_time, '%Y%m%d%H%M%S') || '-' || cust_id, "
        "MAP {'pv': CAST(pv AS VARCHAR), 'lc': CAST(lc AS VARCHAR), 'qc': CAST(qc AS VARCHAR), "
        "'time': strftime(first_time, '%Y%m%d%H%M%S'), 'custId': cust_id} "
        "FROM rates WHERE system IN ('fuyi', 'jh', 'ruizhi') AND greatest(pv, lc, qc) > 50"
    )
    sets = (
        "SELECT CASE system || '/' || kind WHEN 'fuyi/clients' THEN 14 WHEN 'jh/clients' THEN 5 "
        "WHEN 'ruizhi/clients' THEN 7 WHEN 'fuyi/servers' THEN 3 WHEN 'jh/servers' THEN 6 ELSE 8 END, "
        "strftime(log_date, '%Y%m%d') || '-' || cust_id, "
        "MAP {'time': strftime(log_date, '%Y%m%d'), 'ip': array_to_string(s, ','), "
        "'count': CAST(len(s) AS VARCHAR)} FROM spread WHERE system IN ('fuyi', 'jh', 'ruizhi')"
    )
    return ctes + " UNION ALL ".join([latest, daily, rate, sets])


REBUILD_STORE_SQL = _store_entries(_BACKFILL)
_NEW_ENTRIES = _store_entries(_REQUESTS)


# --- the result store ---------------------------------------------------------

_RENDERED = (
    "array_to_string(list_transform(list_sort(map_entries(fields)), "
    "lambda e: e.key || '=' || coalesce(e.value, '')), ',')"
)

STORE_VIEW_SQL = (
    f"WITH w AS (SELECT store_db, store_key, fields, timezone('UTC', written_at) AS written_at, {_RENDERED} AS r "
    "FROM store_records) "
    "SELECT store_db, store_key, arg_max(fields, (written_at, r)) AS fields, max(written_at) AS written_at, "
    "count(DISTINCT (r, written_at)) AS writes FROM w GROUP BY ALL"
)


def _stored(dbs: str) -> str:
    return f"SELECT store_db, store_key, fields FROM ({STORE_VIEW_SQL}) WHERE store_db IN ({dbs})"


STORE_UPSERT_RATES_SQL = (
    f"WITH new AS (SELECT * FROM ({_NEW_ENTRIES}) WHERE store_db IN (10, 11, 9)), "
    f"old AS ({_stored('10, 11, 9')}) "
    "SELECT store_db, store_key, fields, 'new' AS origin FROM new "
    "UNION ALL SELECT o.store_db, o.store_key, o.fields, 'kept' FROM old o "
    "ANTI JOIN new n ON o.store_db = n.store_db AND o.store_key = n.store_key"
)

STORE_UPSERT_COUNTS_SQL = (
    f"WITH new AS (SELECT * FROM ({_NEW_ENTRIES}) WHERE store_db = 1), old AS ({_stored('1')}) "
    "SELECT coalesce(n.store_key, o.store_key) AS store_key, "
    "CASE WHEN n.fields IS NULL OR (o.fields['time'] IS NOT NULL AND o.fields['time'] > n.fields['time']) "
    "THEN o.fields ELSE n.fields END AS fields, "
    "CASE WHEN n.fields IS NULL OR (o.fields['time'] IS NOT NULL AND o.fields['time'] > n.fields['time']) "
    "THEN 'kept' ELSE 'new' END AS origin "
    "FROM new n FULL OUTER JOIN old o ON n.store_key = o.store_key"
)

_ITEMS = "list_filter(string_split(coalesce({m}['ip'], ''), ','), lambda x: x <> '')"

STORE_MERGE_SPREAD_SQL = (
    f"WITH new AS (SELECT * FROM ({_NEW_ENTRIES}) WHERE store_db IN (14, 5, 7, 3, 6, 8)), "
    f"old AS ({_stored('14, 5, 7, 3, 6, 8')}), "
    "j AS (SELECT coalesce(n.store_db, o.store_db) AS store_db, coalesce(n.store_key, o.store_key) AS store_key, "
    "n.fields AS nf, o.fields AS of, "
    f"list_sort(list_distinct(list_concat({_ITEMS.format(m='o.fields')}, {_ITEMS.format(m='n.fields')}))) AS u "
    "FROM new n FULL OUTER JOIN old o ON n.store_db = o.store_db AND n.store_key = o.store_key) "
    "SELECT store_db, store_key, CASE WHEN nf IS NOT NULL AND of IS NOT NULL "
    "THEN MAP {'time': nf['time'], 'ip': array_to_string(u, ','), 'count': CAST(len(u) AS VARCHAR)} "
    "ELSE coalesce(nf, of) END AS fields FROM j"
)

STORE_KEY_AUDIT_SQL = (
    f"WITH v AS (SELECT store_db, store_key, fields FROM ({STORE_VIEW_SQL})), "
    "items AS (SELECT *, " + _ITEMS.format(m="fields") + " AS it FROM v), "
    "checks AS (SELECT store_db, store_key, "
    "CASE WHEN store_db = 1 THEN store_key <> '' "
    "WHEN store_db IN (13, 14, 5, 7, 3, 6, 8) THEN regexp_full_match(store_key, '[0-9]{8}-.+', 's') "
    "AND try_strptime(substr(store_key, 1, 8), '%Y%m%d') IS NOT NULL "
    "WHEN store_db IN (10, 11, 9) THEN regexp_full_match(store_key, '[0-9]{14}-.+', 's') "
    "AND try_strptime(substr(store_key, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL ELSE true END AS key_ok, "
    "CASE WHEN store_db = 1 THEN NOT list_contains(map_keys(fields), 'value') "
    "WHEN store_db = 13 THEN NOT (list_contains(map_keys(fields), 'time') AND list_contains(map_keys(fields), 'count')) "
    "WHEN store_db IN (10, 11, 9) THEN NOT (list_contains(map_keys(fields), 'pv') AND list_contains(map_keys(fields), 'lc') "
    "AND list_contains(map_keys(fields), 'qc') AND list_contains(map_keys(fields), 'time') "
    "AND list_contains(map_keys(fields), 'custId')) "
    "WHEN store_db IN (14, 5, 7, 3, 6, 8) THEN NOT (list_contains(map_keys(fields), 'time') "
    "AND list_contains(map_keys(fields), 'ip') AND list_contains(map_keys(fields), 'count')) ELSE false END AS missing, "
    "store_db IN (14, 5, 7, 3, 6, 8) AS is_set, "
    "coalesce(regexp_full_match(fields['count'], '[0-9]+') "
    "AND ltrim(fields['count'], '0') = ltrim(CAST(len(list_distinct(it)) AS VARCHAR), '0'), false) AS count_ok, "
    "it = list_sort(it) AS sorted_ok FROM items) "
    "SELECT store_db, store_key, 'bad_key' AS problem FROM checks WHERE NOT key_ok "
    "UNION ALL SELECT store_db, store_key, 'missing_field' FROM checks WHERE missing "
    "UNION ALL SELECT store_db, store_key, 'count_mismatch' FROM checks WHERE is_set AND NOT count_ok "
    "UNION ALL SELECT store_db, store_key, 'unsorted' FROM checks WHERE is_set AND NOT sorted_ok"
)


# --- settings and offsets ---------------------------------------------------------

EFFECTIVE_SETTINGS_SQL = r"""
WITH defaults(setting_name, dflt) AS (VALUES
  ('batchDuration', '30'), ('highHrequency', '20'), ('cip', '5'), ('sip', '5'), ('rps', '50'),
  ('timeslot', '15-20'), ('lc_func', '410311'), ('qc_func', '410312')),
systems(system) AS (VALUES ('kcbp'), ('fuyi'), ('jh'), ('ruizhi')),
latest AS (
  SELECT setting_name, scope,
         arg_max(setting_value, (updated_at, coalesce(setting_value, ''), setting_value IS NOT NULL)) AS v
  FROM detector_settings WHERE setting_name IN (SELECT setting_name FROM defaults) GROUP BY ALL),
checked AS (
  SELECT setting_name, scope, trim(v) AS t FROM latest),
valid AS (
  SELECT setting_name, scope,
    CASE
      WHEN setting_name = 'timeslot' THEN
        CASE WHEN regexp_full_match(t, '[0-9]+\s*-\s*[0-9]+') THEN
          coalesce(nullif(ltrim(regexp_extract(t, '^([0-9]+)', 1), '0'), ''), '0') || '-' ||
          coalesce(nullif(ltrim(regexp_extract(t, '([0-9]+)$', 1), '0'), ''), '0') END
      WHEN setting_name IN ('lc_func', 'qc_func') THEN CASE WHEN regexp_full_match(t, '[0-9]+') THEN t END
      ELSE CASE WHEN regexp_full_match(t, '[0-9]+') THEN coalesce(nullif(ltrim(t, '0'), ''), '0') END
    END AS value
  FROM checked)
SELECT s.system, d.setting_name,
  coalesce(own.value, g.value, d.dflt) AS setting_value,
  CASE WHEN own.value IS NOT NULL THEN 'system' WHEN g.value IS NOT NULL THEN 'global' ELSE 'default' END AS source
FROM systems s CROSS JOIN defaults d
LEFT JOIN valid own ON own.scope = s.system AND own.setting_name = d.setting_name AND own.value IS NOT NULL
LEFT JOIN valid g ON g.scope = '*' AND g.setting_name = d.setting_name AND g.value IS NOT NULL
"""

RESUME_FROM_OFFSETS_SQL = """
WITH offs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM log_records),
ends AS (SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
         FROM offs GROUP BY ALL),
latest AS (SELECT consumer_group, topic, kafka_partition,
                  arg_max(committed_offset, (committed_at, committed_offset)) AS committed
           FROM consumer_offsets GROUP BY ALL),
groups AS (SELECT DISTINCT consumer_group, topic FROM consumer_offsets),
points AS (SELECT g.consumer_group, e.topic, e.kafka_partition, coalesce(l.committed, e.first_offset) AS start_offset,
                  e.last_offset
           FROM groups g JOIN ends e ON g.topic = e.topic
           LEFT JOIN latest l ON l.consumer_group = g.consumer_group AND l.topic = e.topic
                              AND l.kafka_partition = e.kafka_partition)
SELECT p.consumer_group, p.topic, p.kafka_partition, p.start_offset,
       (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o.kafka_partition = p.kafka_partition
                                   AND o.kafka_offset >= p.start_offset) AS pending,
       p.last_offset
FROM points p
"""


# --- data quality ----------------------------------------------------------------

_RAW_ONCE = (
    "WITH raw AS (SELECT DISTINCT record_id, topic, kafka_partition, kafka_offset, record_key, value, "
    "timezone('UTC', kafka_ts) AS kafka_ts FROM log_records) "
)

LOG_TYPE_MIX_SQL = (
    _RAW_ONCE
    + ", typed AS (SELECT record_id, topic, date_trunc('hour', kafka_ts) AS arrival_hour, "
    + "CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' "
    + "THEN json_extract_string(value, '$.logTypeName') END AS log_type FROM raw) "
    + "SELECT topic, log_type, arrival_hour, count(*) AS messages, "
    + "coalesce(log_type IN ('kcbp_biz_log', 'fy_log_logstash', 'yiyangzhi_kafka_logstash', 'ruizhi_log_logstash'), "
    + "false) AS routed FROM typed GROUP BY ALL"
)

PARTITION_THROUGHPUT_SQL = (
    _RAW_ONCE
    + "SELECT topic, kafka_partition, date_trunc('minute', kafka_ts) AS arrival_minute, count(*) AS messages, "
    + "sum(coalesce(strlen(value), 0)) AS bytes, count(*) FILTER (WHERE record_key IS NULL) AS keyless "
    + "FROM raw GROUP BY ALL"
)

DEDUPE_REDELIVERIES_SQL = (
    "SELECT record_id, topic, kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, "
    "count(*) AS copies FROM log_records GROUP BY ALL"
)

DUPLICATE_PAYLOADS_SQL = (
    _RAW_ONCE
    + "SELECT min(record_id) AS first_record_id, list_sort(list(record_id)) AS record_ids, count(*) AS copies, "
    + "min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts FROM raw "
    + "WHERE value IS NOT NULL AND value <> '' GROUP BY value HAVING count(*) >= 2"
)

_LAG = "floor((epoch_us(kafka_ts) - epoch_us(event_time)) / 1000000)::BIGINT"

LATE_RECORDS_SQL = (
    _REQUESTS
    + f", lagged AS (SELECT *, {_LAG} AS lag_seconds FROM requests WHERE event_time IS NOT NULL) "
    + "SELECT record_id, system, cust_id, event_time, kafka_ts, lag_seconds, "
    + "CASE WHEN lag_seconds > 300 THEN 'late' ELSE 'ahead' END AS kind FROM lagged "
    + "WHERE lag_seconds > 300 OR lag_seconds < -60"
)

INGEST_LAG_SQL = (
    _REQUESTS_EXTRA
    + f"SELECT topic, kafka_partition, date_trunc('minute', kafka_ts) AS arrival_minute, count(*) AS requests, "
    + f"max({_LAG}) AS max_lag_seconds, avg({_LAG}) AS avg_lag_seconds FROM requests "
    + "WHERE event_time IS NOT NULL GROUP BY ALL"
)

DAY_LABEL_MISMATCH_SQL = (
    _REQUESTS
    + "SELECT system, log_date, CAST(event_time AS DATE) AS event_date, count(*) AS requests, "
    + "count(DISTINCT cust_id) AS customers FROM requests WHERE event_time IS NOT NULL AND log_date IS NOT NULL "
    + "AND log_date <> CAST(event_time AS DATE) GROUP BY ALL"
)


# --- breakdowns and profiles ---------------------------------------------------------

HOURLY_ACTIVITY_SQL = (
    _REQUESTS
    + "SELECT system, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS hour, "
    + "count(*) AS requests, count(DISTINCT cust_id) AS customers FROM requests "
    + "WHERE event_time IS NOT NULL GROUP BY ALL"
)

TOP_CUSTOMERS_SQL = (
    _REQUESTS
    + ", per AS (SELECT system, log_date, cust_id, count(*) AS requests FROM requests "
    + "WHERE log_date IS NOT NULL GROUP BY ALL), "
    + "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY system, log_date "
    + "ORDER BY requests DESC, cust_id ASC) AS INTEGER) AS rank, "
    + "requests / sum(requests) OVER (PARTITION BY system, log_date) AS share FROM per) "
    + "SELECT system, log_date, rank, cust_id, requests, share FROM ranked WHERE rank <= 20"
)

FUNC_MIX_SQL = (
    _REQUESTS
    + ", per AS (SELECT system, func_id, log_date, count(*) AS requests, count(DISTINCT cust_id) AS customers "
    + "FROM requests WHERE log_date IS NOT NULL GROUP BY ALL) "
    + "SELECT *, requests / sum(requests) OVER (PARTITION BY system, log_date) AS share FROM per"
)

SERVER_LOAD_MINUTES_SQL = (
    _REQUESTS
    + "SELECT system, server, date_trunc('minute', event_time) AS minute, count(*) AS requests, "
    + "count(DISTINCT cust_id) AS customers FROM requests WHERE server IS NOT NULL AND event_time IS NOT NULL "
    + "GROUP BY ALL"
)

CROSS_SYSTEM_CUSTOMERS_SQL = (
    _REQUESTS
    + "SELECT cust_id, list_sort(list(DISTINCT system)) AS systems, count(*) AS requests FROM requests "
    + "GROUP BY cust_id HAVING count(DISTINCT system) >= 2"
)

SHARED_CLIENT_IPS_SQL = (
    _REQUESTS
    + "SELECT client_ip, log_date, count(DISTINCT (system, cust_id)) AS customers, count(*) AS requests "
    + "FROM requests WHERE client_ip IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL "
    + "HAVING count(DISTINCT (system, cust_id)) > 5"
)

DEVICE_SPREAD_SQL = (
    _REQUESTS_EXTRA
    + "SELECT system, cust_id, log_date, list_sort(list(DISTINCT mac)) AS devices, count(DISTINCT mac) AS count "
    + "FROM requests WHERE log_date IS NOT NULL AND mac IS NOT NULL GROUP BY ALL"
)

LATENCY_SUMMARY_SQL = (
    _REQUESTS_EXTRA
    + ", lat AS (SELECT *, CASE WHEN regexp_full_match(trim(latence_text), '-?[0-9]{1,18}') "
    + "THEN CAST(trim(latence_text) AS BIGINT) END AS latence FROM requests) "
    + "SELECT system, server, log_date, count(*) AS requests, min(latence) AS min_latence, "
    + "max(latence) AS max_latence, avg(latence) AS avg_latence FROM lat "
    + "WHERE log_date IS NOT NULL AND latence IS NOT NULL GROUP BY ALL"
)

SLIDING_REQUEST_RATES_SQL = (
    _REQUESTS
    + ", spans AS (SELECT system, cust_id, "
    + "to_timestamp(epoch(event_time)::BIGINT - (epoch(event_time)::BIGINT % 10) - 10 * i)::TIMESTAMP AS window_start "
    + "FROM requests, range(0, 6) AS r(i) WHERE event_time IS NOT NULL) "
    + "SELECT system, cust_id, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS pv "
    + "FROM spans GROUP BY ALL"
)

CUSTOMER_SESSIONS_SQL = (
    _REQUESTS
    + ", ordered AS (SELECT *, epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY system, cust_id "
    + "ORDER BY event_time)) AS gap FROM requests WHERE event_time IS NOT NULL), "
    + "flagged AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 1800 THEN 1 ELSE 0 END) OVER "
    + "(PARTITION BY system, cust_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s "
    + "FROM ordered) "
    + "SELECT system, cust_id, min(event_time) AS session_start, max(event_time) AS session_end, "
    + "count(*) AS requests, count(DISTINCT func_id) AS functions FROM flagged GROUP BY system, cust_id, s"
)

BURST_EPISODES_SQL = (
    _REQUESTS
    + ", counts AS (SELECT system, cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 20), "
    + "ordered AS (SELECT *, epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY system, cust_id "
    + "ORDER BY event_time)) AS gap FROM counts), "
    + "flagged AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5 THEN 1 ELSE 0 END) OVER "
    + "(PARTITION BY system, cust_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e "
    + "FROM ordered) "
    + "SELECT system, cust_id, min(event_time) AS episode_start, max(event_time) AS episode_end, "
    + "count(*) AS seconds, sum(count) AS requests, max(count) AS peak FROM flagged GROUP BY system, cust_id, e"
)


def _profile(prefix: str) -> str:
    return (
        prefix.rstrip()
        + ", base AS (SELECT *, to_timestamp(epoch(event_time)::BIGINT - (epoch(event_time)::BIGINT % 30))::TIMESTAMP "
        + "AS ws FROM requests WHERE log_date IS NOT NULL), "
        + "sec AS (SELECT system, cust_id, log_date, max(n) AS mps FROM (SELECT system, cust_id, log_date, "
        + "event_time, count(*) AS n FROM base WHERE event_time IS NOT NULL GROUP BY ALL) GROUP BY ALL), "
        + "win AS (SELECT system, cust_id, log_date, max(n) AS mpw FROM (SELECT system, cust_id, log_date, ws, "
        + "count(*) AS n FROM base WHERE event_time IS NOT NULL GROUP BY ALL) GROUP BY ALL), "
        + "day AS (SELECT system, cust_id, log_date, count(*) AS requests, count(DISTINCT client_ip) AS clients, "
        + "count(DISTINCT server) AS servers, "
        + "count(*) FILTER (WHERE hour(event_time) > 15 AND hour(event_time) < 20) AS off_hours, "
        + "count(*) FILTER (WHERE func_id = '410311') AS lc, count(*) FILTER (WHERE func_id = '410312') AS qc "
        + "FROM base GROUP BY ALL) "
        + "SELECT d.system, d.cust_id, d.log_date, d.requests, s.mps AS max_per_second, w.mpw AS max_per_window, "
        + "d.clients, d.servers, d.off_hours, d.lc, d.qc FROM day d "
        + "LEFT JOIN sec s USING (system, cust_id, log_date) LEFT JOIN win w USING (system, cust_id, log_date)"
    )


CUSTOMER_DAY_PROFILE_SQL = _profile(_REQUESTS)

CUSTOMER_RATE_BASELINE_SQL = (
    f"WITH train AS ({_profile(f'WITH requests AS ({REPLAY_ARCHIVE_SQL}) ')}), "
    f"live AS ({CUSTOMER_DAY_PROFILE_SQL}), "
    "base AS (SELECT system, cust_id, avg(max_per_window) AS baseline_mean, stddev_pop(max_per_window) AS baseline_std "
    "FROM train WHERE max_per_window IS NOT NULL GROUP BY ALL HAVING count(*) >= 3) "
    "SELECT l.system, l.cust_id, l.log_date, l.max_per_window, b.baseline_mean, b.baseline_std, "
    "(l.max_per_window - b.baseline_mean) / greatest(b.baseline_std, 1.0) AS z, "
    "(l.max_per_window - b.baseline_mean) / greatest(b.baseline_std, 1.0) > 3 AS flagged "
    "FROM live l JOIN base b USING (system, cust_id) WHERE l.max_per_window IS NOT NULL"
)

NEW_CLIENT_IPS_SQL = (
    f"WITH history AS ({BACKFILL_REQUESTS_SQL}), live AS ({INGEST_REQUESTS_SQL}), "
    "used AS (SELECT system, cust_id, client_ip, log_date FROM history "
    "WHERE client_ip IS NOT NULL AND log_date IS NOT NULL), "
    "firsts AS (SELECT system, cust_id, client_ip, min(log_date) AS first_date FROM used GROUP BY ALL) "
    "SELECT f.system, f.cust_id, f.client_ip, f.first_date, "
    "(SELECT count(*) FROM used u WHERE u.system = f.system AND u.cust_id = f.cust_id "
    "AND u.client_ip = f.client_ip AND u.log_date = f.first_date) AS requests FROM firsts f "
    "WHERE f.first_date IN (SELECT log_date FROM live WHERE log_date IS NOT NULL)"
)


# --- alerts ----------------------------------------------------------------------------

ALERTS_SQL = (
    f"SELECT alert_id, 'burst' AS rule, system, cust_id, CAST(event_time AS DATE) AS day, "
    f"strftime(event_time, '%Y%m%d%H%M%S') AS time, CAST(count AS VARCHAR) AS value FROM ({BURST_ALERTS_SQL}) "
    f"UNION ALL SELECT alert_id, 'offhours', system, cust_id, CAST(event_time AS DATE), "
    f"strftime(event_time, '%Y%m%d%H%M%S'), CAST(count AS VARCHAR) FROM ({OFF_HOURS_ACTIVITY_SQL}) "
    f"UNION ALL SELECT alert_id, 'rate', system, cust_id, CAST(window_start AS DATE), "
    f"strftime(window_start, '%Y%m%d%H%M%S'), CAST(pv AS VARCHAR) FROM ({RATE_ALERTS_SQL}) "
    f"UNION ALL SELECT alert_id, 'clients', system, cust_id, log_date, strftime(log_date, '%Y%m%d'), "
    f"CAST(count AS VARCHAR) FROM ({CLIENT_ALERTS_SQL}) "
    f"UNION ALL SELECT alert_id, 'servers', system, cust_id, log_date, strftime(log_date, '%Y%m%d'), "
    f"CAST(count AS VARCHAR) FROM ({SERVER_ALERTS_SQL})"
)

DAILY_ALERT_SUMMARY_SQL = (
    f"SELECT rule, system, day, count(*) AS alerts, count(DISTINCT cust_id) AS customers FROM ({ALERTS_SQL}) "
    "GROUP BY ALL"
)

MULTI_RULE_CUSTOMERS_SQL = (
    f"SELECT system, cust_id, day, list_sort(list(DISTINCT rule)) AS rules, count(*) AS alerts FROM ({ALERTS_SQL}) "
    "GROUP BY ALL HAVING count(DISTINCT rule) >= 2"
)

SPREAD_ALERTS_WITH_SETTINGS_SQL = (
    f"WITH s AS ({EFFECTIVE_SETTINGS_SQL}) "
    f"SELECT 'clients' AS rule, c.system, c.cust_id, c.log_date, c.count, CAST(s.setting_value AS BIGINT) AS limit_value "
    f"FROM ({CLIENT_SPREAD_SQL}) c JOIN s ON s.system = c.system AND s.setting_name = 'cip' "
    "WHERE c.count > CAST(s.setting_value AS BIGINT) "
    f"UNION ALL SELECT 'servers', v.system, v.cust_id, v.log_date, v.count, CAST(s.setting_value AS BIGINT) "
    f"FROM ({SERVER_SPREAD_SQL}) v JOIN s ON s.system = v.system AND s.setting_name = 'sip' "
    "WHERE v.count > CAST(s.setting_value AS BIGINT)"
)

RATE_ALERTS_WITH_SETTINGS_SQL = (
    _REQUESTS
    + f", s AS ({EFFECTIVE_SETTINGS_SQL}), "
    + "p AS (SELECT system, max(CASE WHEN setting_name = 'batchDuration' THEN CAST(setting_value AS BIGINT) END) AS d, "
    + "max(CASE WHEN setting_name = 'rps' THEN CAST(setting_value AS BIGINT) END) AS lim, "
    + "max(CASE WHEN setting_name = 'lc_func' THEN setting_value END) AS lcf, "
    + "max(CASE WHEN setting_name = 'qc_func' THEN setting_value END) AS qcf FROM s GROUP BY system), "
    + "w AS (SELECT r.system, r.cust_id, "
    + "to_timestamp(epoch(r.event_time)::BIGINT - (epoch(r.event_time)::BIGINT % p.d))::TIMESTAMP AS window_start, "
    + "count(*) AS pv, count(*) FILTER (WHERE r.func_id = p.lcf) AS lc, count(*) FILTER (WHERE r.func_id = p.qcf) AS qc, "
    + "any_value(p.lim) AS limit_value FROM requests r JOIN p USING (system) "
    + "WHERE r.system IN ('fuyi', 'jh', 'ruizhi') AND r.event_time IS NOT NULL AND p.d > 0 GROUP BY ALL) "
    + "SELECT * FROM w WHERE greatest(pv, lc, qc) > limit_value"
)

def _url(expr: str) -> str:
    """URL encoding in the form/www convention: space as '+', '*' kept, '~' escaped."""
    return f"replace(replace(replace(url_encode({expr}), '%20', '+'), '%2A', '*'), '~', '%7E')"


ALERT_MESSAGES_SQL = (
    f"SELECT alert_id, rule, system, cust_id, time, value, "
    f"'cusId=' || {_url('cust_id')} || '&time=' || {_url('time')} AS query, "
    "to_json([{'cid': cust_id, 'value': value}])::VARCHAR AS body FROM (" + ALERTS_SQL + ")"
)

KCBP_BURST_ALERTS_SQL = (
    _REQUESTS
    + ", counts AS (SELECT cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE system = 'kcbp' AND event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 20) "
    + "SELECT cust_id, event_time, count, strftime(event_time, '%Y%m%d-%H%M%S') AS time, "
    + "'cusId=' || " + _url("cust_id") + " || '&time=' || " + _url("strftime(event_time, '%Y%m%d-%H%M%S')")
    + " AS query, "
    + "to_json([{'cid': cust_id, 'value': CAST(count AS VARCHAR)}])::VARCHAR AS body FROM counts"
)


# --- field inventories ----------------------------------------------------------------

_SECTIONS = (
    "WITH m AS (SELECT DISTINCT record_id, value, CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_day "
    "FROM log_records WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'), "
    "s AS (SELECT record_id, arrival_day, json_extract_string(value, '$.logTypeName') AS log_type, sec AS section, "
    "CASE WHEN json_type(value, '$.' || sec) = 'OBJECT' THEN json_extract(value, '$.' || sec) "
    "WHEN sec = 'normalFields' AND json_type(value, '$.' || sec) = 'VARCHAR' "
    "AND json_valid(json_extract_string(value, '$.' || sec)) "
    "AND json_type(json_extract_string(value, '$.' || sec)::JSON) = 'OBJECT' "
    "THEN json_extract_string(value, '$.' || sec)::JSON END AS obj "
    "FROM m, (VALUES ('dimensions'), ('normalFields'), ('measures')) AS t(sec)), "
    "f AS (SELECT record_id, arrival_day, log_type, section, obj, unnest(json_keys(obj)) AS field "
    "FROM s WHERE obj IS NOT NULL) "
)

FLATTEN_FIELDS_SQL = (
    _SECTIONS
    + "SELECT record_id, section, field, "
    + "json_extract_string(obj, '$.\"' || replace(field, '\"', '\\\\\"') || '\"') AS value FROM f"
)

FIELD_PRESENCE_SQL = (
    _SECTIONS
    + ", m2 AS (SELECT DISTINCT record_id, arrival_day, json_extract_string(value, '$.logTypeName') AS log_type FROM m), "
    + "n AS (SELECT log_type, arrival_day, count(*) AS total FROM m2 GROUP BY ALL) "
    + "SELECT f.log_type, f.arrival_day, f.section, f.field, count(DISTINCT f.record_id) AS messages, "
    + "count(DISTINCT f.record_id) / any_value(n.total) AS share FROM f "
    + "JOIN n ON f.log_type IS NOT DISTINCT FROM n.log_type AND f.arrival_day = n.arrival_day GROUP BY ALL"
)


BURST_ALERTS_WITH_SETTINGS_SQL = (
    _REQUESTS
    + f", s AS ({EFFECTIVE_SETTINGS_SQL}), "
    + "counts AS (SELECT system, cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE event_time IS NOT NULL GROUP BY ALL) "
    + "SELECT c.system, c.cust_id, c.event_time, c.count, CAST(s.setting_value AS BIGINT) AS limit_value "
    + "FROM counts c JOIN s ON s.system = c.system AND s.setting_name = 'highHrequency' "
    + "WHERE c.count > CAST(s.setting_value AS BIGINT)"
)

OFF_HOURS_WITH_SETTINGS_SQL = (
    _REQUESTS
    + f", s AS ({EFFECTIVE_SETTINGS_SQL}), "
    + "slots AS (SELECT system, CAST(split_part(setting_value, '-', 1) AS INTEGER) AS slot_from, "
    + "CAST(split_part(setting_value, '-', 2) AS INTEGER) AS slot_to FROM s WHERE setting_name = 'timeslot'), "
    + "counts AS (SELECT system, cust_id, event_time, count(*) AS count FROM requests "
    + "WHERE event_time IS NOT NULL GROUP BY ALL) "
    + "SELECT c.system, c.cust_id, c.event_time, c.count, t.slot_from, t.slot_to FROM counts c JOIN slots t "
    + "USING (system) WHERE hour(c.event_time) > t.slot_from AND hour(c.event_time) < t.slot_to"
)
