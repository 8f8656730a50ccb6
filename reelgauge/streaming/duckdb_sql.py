"""DuckDB reference queries for testing each stream's final state, named after their streams."""

from reelgauge.plans.monitoring.duckdb_sql import CPU_SERIES_RATE, MEMORY_SERIES
from reelgauge.plans.movies.duckdb_sql import DECADE_BENCHMARK_JOB, GENRE_STATS
from reelgauge.plans.traffic.duckdb_sql import OUTCOME_COUNTS, REQUESTS, VISITS
from reelgauge.plans.training.duckdb_sql import MEAN_LOSS, STEPS

VISIT_COUNTER_STREAM = f"""
SELECT coalesce(served_by, 'unknown') AS served_by, count(*) AS visits,
    sum(count(*)) OVER ()::BIGINT AS total_visits
FROM {VISITS} GROUP BY 1
"""

REQUEST_OUTCOME_TICKS_STREAM = f"""
SELECT time_bucket(INTERVAL 5 SECOND, ts) AS tick_start, {OUTCOME_COUNTS} FROM {REQUESTS} GROUP BY 1
"""

GENRE_STATS_STREAM = GENRE_STATS

DECADE_TREND_UPLOAD_STREAM = DECADE_BENCHMARK_JOB

CPU_UTILISATION_STREAM = f"""
SELECT instance, t, count(*) AS cores, 100 - 100 * avg(rate) AS cpu_pct
FROM ({CPU_SERIES_RATE}) WHERE mode = 'idle' GROUP BY 1, 2
"""

MEMORY_LATEST_UPSERT_STREAM = f"""
SELECT {MEMORY_SERIES}, ts, CASE WHEN isfinite(s.value) THEN s.value END AS value,
    NOT isfinite(s.value) AS is_stale
FROM pod_memory_samples s
QUALIFY row_number() OVER (PARTITION BY {MEMORY_SERIES} ORDER BY ts DESC) = 1
"""

EPOCH_PROGRESS_STREAM = f"""
SELECT train_run_id, epoch, steps, mean_loss,
    CASE WHEN least(world_size, batch_size, train_rows) > 0
        THEN world_size * ceil(train_rows / (world_size::BIGINT * batch_size))::BIGINT
    END AS expected_steps,
    coalesce(steps = expected_steps, false) AS is_complete
FROM (
    SELECT train_run_id, epoch, count(*) AS steps, {MEAN_LOSS} AS mean_loss
    FROM {STEPS} GROUP BY 1, 2
) LEFT JOIN train_runs USING (train_run_id)
"""
