"""DuckDB reference SQL for testing the timing reports. Constants are named after their queries."""

_RESULTS = r"""
WITH results AS (
    SELECT DISTINCT suite, ts, line_id, unnest(regexp_extract(
        trim(line, ' '),
        '^PERF_RESULT (?:engine=([a-z]+) )?executor_instances=(\d{1,9}|\?) '
            || 'elapsed_seconds=(\d+(?:\.\d+)?)$',
        ['e', 'n', 's']
    ))
    FROM perf_log_lines
),
stated AS (
    SELECT * REPLACE (try_cast(n AS INT) AS n) FROM results WHERE s <> '' AND e <> '' AND n <> '?'
)
"""

PERF_RESULTS_UPSERT = f"""{_RESULTS}
SELECT suite, CASE WHEN n = 0 THEN e ELSE e || '_exec' || n END AS result_key,
    round(s::DECIMAL(38, 12), 3)::DOUBLE AS seconds, ts, line_id
FROM stated
QUALIFY row_number() OVER (PARTITION BY suite, result_key ORDER BY ts DESC, line_id DESC) = 1
"""

PERF_SPEEDUP_REPORT = f"""{_RESULTS}
SELECT suite,
    coalesce(max(s::DOUBLE) FILTER (n = 0), 0) AS local_s,
    coalesce(max(s::DOUBLE) FILTER (n = 1), 0) AS exec1_s,
    coalesce(max(s::DOUBLE) FILTER (n = 2), 0) AS exec2_s,
    nullif(exec1_s, 0) / nullif(exec2_s, 0) AS speedup
FROM (
    SELECT * FROM stated
    QUALIFY row_number() OVER (PARTITION BY suite, n ORDER BY ts DESC, line_id DESC) = 1
)
GROUP BY suite
"""

PERF_TIMING_STATS = f"""{_RESULTS}
SELECT suite, coalesce(nullif(e, ''), 'cached') AS engine,
    coalesce(try_cast(n AS INT), -1) AS executors, count(*) AS timings, min(s::DOUBLE) AS min_s,
    median(s::DOUBLE) AS median_s, avg(s::DOUBLE) AS mean_s, max(s::DOUBLE) AS max_s
FROM results WHERE s <> '' GROUP BY 1, 2, 3
"""
