"""Account rings, sketches, exports and field inventories checked against brute force."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import duck_rows
from tradesentry.operators import envelopes, export, graph
from tradesentry.plans import analytics, jobs, operations
from tradesentry.sources import tables


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def _expected_groups(uses):
    """uses: (node, hub) pairs. Returns node -> (group_id, size) for components of 2+ nodes."""
    by_hub = defaultdict(set)
    for node, hub in uses:
        by_hub[hub].add(node)
    pairs = []
    for nodes in by_hub.values():
        nodes = sorted(nodes)
        pairs += [(nodes[0], n) for n in nodes]
    roots = _union_find(pairs)
    members = defaultdict(list)
    for node, root in roots.items():
        members[root].append(node)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for node in group:
                out[node] = (min(group), len(group))
    return out


def test_components_of_a_small_graph(spark):
    # Chain a-b-c through two hubs, a separate pair d-e, and a loner f.
    edges = spark.createDataFrame(
        [("a", "h1"), ("b", "h1"), ("b", "h2"), ("c", "h2"), ("d", "h3"), ("e", "h3"), ("f", "h4")], "node string, hub string"
    )
    got = {r["node"]: (r["group_id"], r["group_size"]) for r in graph.groups(edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}


def test_shared_ip_rings_match_union_find(spark, tables_odd):
    rows = (
        jobs._requests(spark, tables_odd)
        .filter(F.col("client_ip").isNotNull() & F.col("log_date").isNotNull())
        .select("system", "cust_id", "client_ip", "log_date")
        .distinct()
        .collect()
    )
    customers = defaultdict(set)
    for r in rows:
        customers[(r["client_ip"], r["log_date"])].add(f"{r['system']}|{r['cust_id']}")
    uses = [(node, hub) for hub, nodes in customers.items() if len(nodes) <= 50 for node in nodes]
    want = _expected_groups(uses)
    got = {
        f"{r['system']}|{r['cust_id']}": (r["group_id"], r["group_size"])
        for r in analytics.shared_ip_account_groups(spark, tables_odd).collect()
    }
    assert got == want


def test_shared_device_rings_match_union_find(spark, tables_odd):
    spread = analytics.device_spread(spark, tables_odd).collect()
    uses = {(f"{r['system']}|{r['cust_id']}", mac) for r in spread for mac in r["devices"]}
    want = _expected_groups(uses)
    devices = defaultdict(set)
    for node, mac in uses:
        if node in want:
            devices[want[node][0]].add(mac)
    got = {
        f"{r['system']}|{r['cust_id']}": (r["group_id"], r["group_size"], r["devices"])
        for r in analytics.shared_device_account_groups(spark, tables_odd).collect()
    }
    assert got == {node: (g, n, len(devices[g])) for node, (g, n) in want.items()}


def test_approx_client_counts_within_bounds(spark, tables_mid):
    exact = {
        (r["system"], r["cust_id"], r["log_date"]): r["count"]
        for r in jobs.client_spread(spark, tables_mid).collect()
    }
    approx = {
        (r["system"], r["cust_id"], r["log_date"]): r["approx_count"]
        for r in analytics.approx_client_counts(spark, tables_mid).collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_rate_quantiles_rank_within_one_percent(spark, tables_mid):
    rates = jobs.request_rates(spark, tables_mid).select("system", F.to_date("window_start").alias("day"), "pv").collect()
    groups = defaultdict(list)
    for r in rates:
        groups[(r["system"], r["day"])].append(r["pv"])
    got = analytics.approx_rate_quantiles(spark, tables_mid).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row["system"], row["day"])])
        n = len(values)
        assert row["windows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            v = row[name]
            assert v in values
            target = q * n
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_customers_bounds(spark, tables_mid):
    requests = jobs._requests(spark, tables_mid).filter(F.col("log_date").isNotNull())
    counts = defaultdict(dict)
    for r in requests.groupBy("system", "log_date", "cust_id").count().collect():
        counts[(r["system"], r["log_date"])][r["cust_id"]] = r["count"]
    got = defaultdict(dict)
    for r in analytics.approx_heavy_customers(spark, tables_mid).collect():
        got[(r["system"], r["log_date"])][r["cust_id"]] = r["est_requests"]
    for key, per in counts.items():
        n = sum(per.values())
        for cust, true in per.items():
            if true >= 0.01 * n:
                assert cust in got[key], (key, cust, true, n)
        for cust, est in got[key].items():
            assert per[cust] >= 0.005 * n
            assert per[cust] <= est <= per[cust] + 0.005 * n


def test_heavy_customers_with_many_partitions_and_a_small_summary(spark):
    from tradesentry.operators import sketches

    rows = [("s", "2024-01-01", f"c{i % 40}") for i in range(4000)] + [("s", "2024-01-01", "hot")] * 2000
    df = spark.createDataFrame(rows, "system string, log_date string, cust_id string").withColumn(
        "log_date", F.to_date("log_date")
    ).repartition(9)
    got = {r["cust_id"]: r["est_requests"] for r in sketches.heavy_customers(df, share=0.1, tracked=30).collect()}
    assert set(got) == {"hot"}
    assert 2000 <= got["hot"] <= 2000 + 6000 / 10


def test_exported_envelopes_parse_back(spark, tables_odd):
    requests = jobs._requests(spark, tables_odd).filter(F.col("event_time").isNotNull())
    for system in ("fuyi", "kcbp", "jh", "ruizhi"):
        messages = export.to_envelopes(requests, system)
        as_log = messages.select(
            "record_id",
            F.lit("replay").alias("topic"),
            F.lit(0).alias("kafka_partition"),
            F.col("record_id").alias("kafka_offset"),
            F.col("message_key").alias("record_key"),
            F.col("message").alias("value"),
            F.current_timestamp().alias("kafka_ts"),
        )
        back = envelopes.requests(as_log)
        cols = ["record_id", "cust_id", "event_time", "func_id"]
        if system == "fuyi":
            cols += ["client_ip", "server", "log_date"]
            want = requests.withColumn("log_date", F.to_date("event_time"))
        else:
            want = requests
        assert back.filter(F.col("system") != system).count() == 0
        assert want.select(*cols).exceptAll(back.select(*cols)).count() == 0
        assert back.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_flatten_fields_matches_python_json(spark, tables_odd):
    raw = tables.read_table(spark, tables_odd, "log_records").select("record_id", "value").distinct().collect()
    want = set()
    for r in raw:
        try:
            env = json.loads(r["value"]) if r["value"] else None
        except ValueError:
            continue
        if not isinstance(env, dict):
            continue
        for section in ("dimensions", "normalFields", "measures"):
            fields = env.get(section)
            if isinstance(fields, str) and section == "normalFields":
                try:
                    fields = json.loads(fields)
                except ValueError:
                    fields = None
            if not isinstance(fields, dict):
                continue
            for k, v in fields.items():
                text = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))
                want.add((r["record_id"], section, k, text))
    got = {tuple(r) for r in operations.flatten_fields(spark, tables_odd).collect()}
    assert got == want


def test_field_presence_shares(spark, tables_odd):
    rows = operations.field_presence(spark, tables_odd).collect()
    assert rows and all(0 < r["share"] <= 1 for r in rows)
    sql = """
    WITH m AS (SELECT DISTINCT record_id, value, CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_day FROM log_records
               WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
    n AS (SELECT json_extract_string(value, '$.logTypeName') AS log_type, arrival_day, count(*) AS total FROM m GROUP BY ALL),
    f AS (SELECT json_extract_string(value, '$.logTypeName') AS log_type, arrival_day, record_id,
                 unnest(json_keys(value, '$.dimensions')) AS field FROM m WHERE json_type(value, '$.dimensions') = 'OBJECT')
    SELECT f.log_type, f.arrival_day, 'dimensions', field, count(DISTINCT record_id), count(DISTINCT record_id) / any_value(total)
    FROM f JOIN n ON f.log_type IS NOT DISTINCT FROM n.log_type AND f.arrival_day = n.arrival_day GROUP BY ALL
    """
    want = duck_rows(tables_odd, sql)
    got_dims = sorted(
        (tuple(round(v, 9) if isinstance(v, float) else (v.isoformat() if hasattr(v, "isoformat") else v) for v in r))
        for r in rows
        if r["section"] == "dimensions"
    )
    assert got_dims == sorted(want, key=lambda r: tuple(map(str, r))) or sorted(got_dims, key=repr) == sorted(want, key=repr)
