"""DuckDB reference SQL for testing the traffic reports. Constants are named after their queries."""

from reelgauge.plans.monitoring.duckdb_sql import CPU_PAIRS, MEMORY_SERIES

REQUESTS = "(SELECT DISTINCT * FROM api_requests)"
VISITS = f"(SELECT * FROM {REQUESTS} WHERE url_path = '/api/visits' AND status = 200)"
OUTCOME_COUNTS = """
    count(request_id) FILTER (status BETWEEN 200 AND 299) AS ok,
    count(request_id) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 299) AS err
"""

LOAD_TEST_SUMMARY = f"""
SELECT run_id, concurrency, duration_s, {OUTCOME_COUNTS},
    trunc(epoch(max(ts) - started_at))::BIGINT AS elapsed_s
FROM load_runs LEFT JOIN {REQUESTS} USING (run_id)
GROUP BY run_id, concurrency, duration_s, started_at
"""

LOAD_TEST_WORKER_TALLY = f"""
SELECT run_id, worker, {OUTCOME_COUNTS} FROM {REQUESTS} WHERE run_id IS NOT NULL GROUP BY 1, 2
"""

LOAD_TEST_PROGRESS = f"""
SELECT t.run_id, tick_s::INT AS tick_s, count(request_id) AS requests
FROM (SELECT *, unnest(range(5, duration_s + 5, 5)) AS tick_s FROM load_runs) t
LEFT JOIN {REQUESTS} r ON r.run_id = t.run_id AND ts <= started_at + to_seconds(tick_s)
GROUP BY 1, 2
"""

LOAD_TEST_SCALE_OUT = f"""
WITH joins AS (
    SELECT run_id, min(ts) AS ts, count(*) OVER (PARTITION BY run_id ORDER BY min(ts)) AS pods
    FROM api_requests WHERE served_by <> '' GROUP BY run_id, served_by
),
stages AS (
    SELECT r.run_id, coalesce(pods, 0) AS pods, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
        {OUTCOME_COUNTS}, avg(latency_ms) FILTER (status BETWEEN 200 AND 299) AS mean_latency_ms
    FROM {REQUESTS} r ASOF LEFT JOIN joins j ON r.run_id = j.run_id AND r.ts >= j.ts GROUP BY 1, 2
)
SELECT run_id, pods, epoch(first_ts - started_at) AS from_s,
    epoch(coalesce(lead(first_ts) OVER in_order, last_ts) - first_ts) AS stage_s,
    ok, err, ok / nullif(stage_s, 0) AS ok_per_s, mean_latency_ms
FROM stages JOIN load_runs USING (run_id) WINDOW in_order AS (PARTITION BY run_id ORDER BY pods)
"""

LOAD_BALANCE_BY_POD = f"""
SELECT run_id, coalesce(served_by, 'unknown') AS served_by, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share, avg(latency_ms) AS mean_latency_ms
FROM {REQUESTS} WHERE status BETWEEN 200 AND 299 AND run_id IS NOT NULL GROUP BY 1, 2
"""

LOAD_RUN_NODE_CPU = f"""
WITH served AS (
    SELECT run_id, instance, count(DISTINCT request_id) AS requests
    FROM api_requests
    JOIN (SELECT DISTINCT pod, instance FROM pod_memory_samples) ON pod = served_by
    GROUP BY 1, 2
)
SELECT run_id, served.instance, requests, 100 - 100 * sum(rise) / sum(seconds) AS cpu_pct
FROM served JOIN load_runs USING (run_id)
LEFT JOIN (SELECT * FROM {CPU_PAIRS} WHERE mode = 'idle') p
    ON p.instance = served.instance AND ts > started_at
    AND prev_ts < started_at + to_seconds(duration_s)
GROUP BY 1, 2, 3
"""

REQUEST_MEMORY_ASOF = f"""
WITH answered AS (SELECT * FROM {REQUESTS} WHERE served_by <> ''),
latest AS (
    SELECT request_id, arg_max(value, s.ts) AS value
    FROM answered r JOIN pod_memory_samples s
        ON pod = served_by AND s.ts <= r.ts AND s.ts > r.ts - INTERVAL 300 SECOND
    WHERE namespace = 'default' GROUP BY request_id, {MEMORY_SERIES}
)
SELECT request_id, ts, served_by, latency_ms,
    sum(value) FILTER (isfinite(value)) / 1048576 AS memory_mib
FROM answered LEFT JOIN latest USING (request_id) GROUP BY 1, 2, 3, 4
"""

LATE_REQUEST_REPORT = """
SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT request_id) AS requests,
    count(*) - count(DISTINCT request_id) AS repeats,
    count(DISTINCT request_id) FILTER (delay > 5) AS late_5s,
    count(DISTINCT request_id) FILTER (delay > 3600) AS late_1h, max(delay) AS max_delay_s
FROM (SELECT *, epoch(logged_at - ts) AS delay FROM api_requests) GROUP BY 1
"""

VISIT_SEQUENCE_NUMBERS = f"""
SELECT request_id, ts, served_by, row_number() OVER (ORDER BY ts, request_id) AS visit_no
FROM {VISITS}
"""
