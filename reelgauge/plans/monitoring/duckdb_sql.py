"""DuckDB reference SQL for testing the monitoring jobs. Constants are named after their queries."""

_CPU = "(SELECT DISTINCT * FROM node_cpu_samples WHERE isfinite(value))"
_MEMORY = "(SELECT DISTINCT * FROM pod_memory_samples)"
MEMORY_SERIES = "namespace, pod, container, instance, cgroup"
_WATCHED_PODS_FILTER = (
    "namespace IN ('default', 'monitoring', 'spark-operator') AND pod <> ''"
)


def _explode_windows(samples: str) -> str:
    """Build SQL that explodes each sample into its ten five-minute windows, one per refresh `t`."""
    return f"""(
        SELECT *, time_bucket(INTERVAL 30 SECOND, ts - INTERVAL 1 MICROSECOND)
            + unnest(range(1, 11)) * INTERVAL 30 SECOND AS t
        FROM {samples}
    )"""


def _with_increase(samples: str, series: str) -> str:
    return f"""(
        SELECT *, lag(ts) OVER w AS prev_ts, epoch(ts - lag(ts) OVER w) AS seconds,
            value < lag(value) OVER w AS is_reset,
            CASE WHEN is_reset THEN value ELSE value - lag(value) OVER w END AS rise
        FROM {samples} WINDOW w AS (PARTITION BY {series} ORDER BY ts)
    )"""


CPU_PAIRS = f"(SELECT * FROM {_with_increase(_CPU, 'instance, cpu, mode')} WHERE prev_ts IS NOT NULL)"

_WINDOWS = f"""(
    SELECT instance, cpu, mode, t, count(*) AS samples, sum(rise) AS increase,
        arg_min(value, ts) AS start_value, epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
        epoch_us(min(ts)) - epoch_us(t) + 300000000 AS head, epoch_us(t) - epoch_us(max(ts)) AS tail
    FROM {_with_increase(_explode_windows(_CPU), "instance, cpu, mode, t")}
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
)"""

NODE_CPU_UTILISATION = f"""
SELECT instance, t, count(*) AS cores,
    100 - 100 * avg(increase * (span + capped_head + added_tail) / span / 300) AS cpu_pct
FROM (
    SELECT *, span / (samples - 1) AS gap,
        if(10 * head * (samples - 1) >= 11 * span, gap / 2, head) AS added_head,
        if(10 * tail * (samples - 1) >= 11 * span, gap / 2, tail) AS added_tail,
        if(increase > 0 AND start_value >= 0,
            least(added_head, span * start_value / increase), added_head) AS capped_head
    FROM {_WINDOWS} WHERE mode = 'idle'
)
GROUP BY 1, 2
"""

NODE_CPU_RECENT_PANEL = f"""
SELECT * FROM ({NODE_CPU_UTILISATION})
WHERE epoch((SELECT max(ts) FROM node_cpu_samples) - t) BETWEEN 0 AND 1800
"""

CPU_COUNTER_INCREASE = f"""
SELECT instance, cpu, mode, ts, rise AS increase, seconds AS elapsed_s, is_reset FROM {CPU_PAIRS}
"""

CPU_SERIES_RATE = f"""
SELECT instance, cpu, mode, t, samples, increase / (span / 1e6) AS rate FROM {_WINDOWS}
"""

CPU_MODE_BREAKDOWN = f"""
SELECT *,
    cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY instance, hour_start), 0) AS share
FROM (
    SELECT instance, date_trunc('hour', ts) AS hour_start, mode, sum(rise) AS cpu_seconds
    FROM {CPU_PAIRS} GROUP BY 1, 2, 3
)
"""

CPU_BUSY_EPISODES = f"""
WITH busy AS (
    SELECT instance, date_trunc('minute', ts) AS m,
        round(100 - 100 * sum(rise) / sum(seconds), 6) AS pct
    FROM {CPU_PAIRS} WHERE mode = 'idle' AND seconds <= 300 GROUP BY 1, 2 HAVING pct > 60
),
marked AS (
    SELECT *,
        (lag(m) OVER (PARTITION BY instance ORDER BY m)
            IS DISTINCT FROM m - INTERVAL 1 MINUTE)::INT AS opens
    FROM busy
)
SELECT instance, min(m) AS first_minute, max(m) AS last_minute, count(*) AS minutes,
    max(pct) AS peak_pct
FROM (SELECT *, sum(opens) OVER (PARTITION BY instance ORDER BY m) AS episode FROM marked)
GROUP BY instance, episode
"""

# Parquet statistics exclude NaN, so DuckDB would infer from them that `isnan` is always false.
SCRAPE_GAPS = f"""
SELECT *, epoch(next_seen - last_seen) AS gap_s, (
    SELECT coalesce(bool_or(s.value::VARCHAR LIKE '%nan'), false) FROM node_cpu_samples s
    WHERE s.instance = g.instance AND s.ts > last_seen AND s.ts < next_seen
) AS marked_stale
FROM (
    SELECT instance, ts AS last_seen, lead(ts) OVER (PARTITION BY instance ORDER BY ts) AS next_seen
    FROM (SELECT DISTINCT instance, ts FROM {_CPU})
) g
WHERE next_seen > last_seen + INTERVAL 45 SECOND
"""

MEMORY_LATEST_SAMPLES = f"""
SELECT * FROM {_MEMORY}
WHERE ts > (SELECT max(ts) FROM pod_memory_samples) - INTERVAL 300 SECOND
QUALIFY ts = max(ts) OVER (PARTITION BY {MEMORY_SERIES}) AND isfinite(value)
"""

POD_MEMORY_TOP10 = f"""
SELECT row_number() OVER (ORDER BY sum(value) DESC, pod)::INT AS position, pod,
    sum(value) / 1048576 AS memory_mib
FROM ({MEMORY_LATEST_SAMPLES}) WHERE {_WATCHED_PODS_FILTER} GROUP BY pod QUALIFY position <= 10
"""

POD_MEMORY_TOP_TIMELINE = f"""
SELECT t, row_number() OVER (PARTITION BY t ORDER BY sum(value) DESC, pod)::INT AS position, pod,
    sum(value) / 1048576 AS memory_mib
FROM (
    SELECT * FROM {_explode_windows(_MEMORY)} WHERE {_WATCHED_PODS_FILTER}
    QUALIFY ts = max(ts) OVER (PARTITION BY {MEMORY_SERIES}, t) AND isfinite(value)
)
GROUP BY t, pod QUALIFY position <= 10
"""

POD_MEMORY_VS_LIMIT = f"""
SELECT pod, container, limit_mib, max(value) / 1048576 AS peak_mib,
    first(ts ORDER BY value DESC, ts) AS peak_ts, avg(value) / 1048576 AS mean_mib,
    peak_mib / limit_mib AS peak_share
FROM {_MEMORY} JOIN (
    VALUES ('backend', 512), ('redis', 256), ('frontend', 128), ('trainer', 2048)
) AS limits(container, limit_mib) USING (container)
WHERE isfinite(value) AND namespace = 'default' AND pod <> ''
GROUP BY 1, 2, 3
"""

MEMORY_HOURLY_ROLLUP = f"""
SELECT coalesce(namespace, '') AS namespace, coalesce(pod, '') AS pod,
    coalesce(container, '') AS container, date_trunc('hour', ts) AS hour_start,
    count(*) AS samples, min(value) AS min_bytes, avg(value) AS mean_bytes, max(value) AS max_bytes,
    first(value ORDER BY ts DESC, value DESC) AS last_bytes
FROM {_MEMORY} WHERE isfinite(value) GROUP BY 1, 2, 3, 4
"""

METRICS_RETENTION_STORE = f"""
WITH samples AS (
    SELECT DISTINCT 'node_cpu_seconds_total' AS metric, * FROM node_cpu_samples
    UNION ALL BY NAME
    SELECT 'container_memory_working_set_bytes' AS metric, * FROM {_MEMORY}
)
SELECT metric, instance, ts::DATE AS day, count(*) AS samples,
    count(*) FILTER (isnan(value)) AS stale_marks, min(ts) AS first_ts, max(ts) AS last_ts
FROM samples WHERE ts >= (SELECT max(ts) FROM samples) - INTERVAL 48 HOUR GROUP BY 1, 2, 3
"""

CONTAINER_RESTART_REPORT = """
SELECT namespace, pod, container, row_number() OVER lives - 1 AS restart_no,
    min(ts) AS restarted_at, lag(max(ts)) OVER lives AS last_seen,
    epoch(restarted_at - last_seen) AS gap_s,
    lag(arg_max(value, ts)) OVER lives / 1048576 AS last_mib,
    lag(max(value)) OVER lives / 1048576 AS peak_mib
FROM pod_memory_samples
WHERE isfinite(value) AND namespace <> '' AND pod <> '' AND container <> ''
GROUP BY namespace, pod, container, instance, cgroup
WINDOW lives AS (PARTITION BY namespace, pod, container ORDER BY min(ts), instance, cgroup)
QUALIFY restart_no > 0
"""
