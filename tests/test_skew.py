"""Tests that hot keys and duplicate rows do not overload a single task.

In every table, a third of the rows share one key, a third are duplicates of one row, and only
the last third is evenly distributed. All data is synthetic.
"""

import pytest

from reelgauge.registry import get_all_queries
from reelgauge.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_same_rows, run_duckdb_sql, get_reference_sql

ROWS = 180_000

_START_TS_EXPR = "TIMESTAMP_NTZ '2026-03-08 00:00:00'"
_SEQUENTIAL_TS_EXPR = f"{_START_TS_EXPR} + INTERVAL '0.001' SECOND * n"
_SCRAPE_TS_EXPR = f"{_START_TS_EXPR} + INTERVAL '30' SECOND * (n % 200)"

# SQL expressions for each table's columns in schema order, based on record number `n` and `key`.
COLUMN_EXPRS = {
    "movies_raw": [
        *(
            "key",
            "n",
            "n",
            "1990 + key % 30",
            "1 + n % 90 / 10",
            "n * 10",
            "key % 50",
            "key % 7",
        ),
        *("concat(key, '/', key DIV 3)", "n", "concat('the w', n)"),
    ],
    "object_uploads": [
        *("id", "concat(key, '.csv')", _SEQUENTIAL_TS_EXPR, "NULL"),
        "concat('header\\n', key, ',t,t,1994,', n % 10)",
    ],
    "corpus_lines": ["key", "id", "concat('the w', n)"],
    "node_cpu_samples": ["key", "n DIV 200", "'idle'", _SCRAPE_TS_EXPR, "n % 200 * 3"],
    "pod_memory_samples": [
        "'default'",
        "key",
        "'backend'",
        "key",
        "n DIV 200",
        _SCRAPE_TS_EXPR,
        "n",
    ],
    "load_runs": ["id", "'url'", _START_TS_EXPR, "2", "if(id < 1000, 60, 0)"],
    "api_requests": [
        *(
            "xxhash64(n)",
            _SEQUENTIAL_TS_EXPR,
            _SEQUENTIAL_TS_EXPR,
            "key",
            "0",
            "key",
            "'GET'",
            "'/api/visits'",
        ),
        *("200", "n", "key"),
    ],
    "perf_log_lines": [
        *("n", "key", "key", _START_TS_EXPR),
        "'PERF_RESULT engine=spark executor_instances=1 elapsed_seconds=1.5'",
    ],
    "digit_images": ["id", "'test'", "id % 10", "NULL"],
    "train_runs": [
        "id",
        "key",
        "2",
        "2",
        "64",
        "1",
        "1000",
        _START_TS_EXPR,
        _SEQUENTIAL_TS_EXPR,
    ],
    "train_steps": ["key", "n % 2", "1", "n DIV 2", _SEQUENTIAL_TS_EXPR, "n % 7"],
    "class_scores": ["key", "n", "transform(sequence(1, 10), class -> n % class)"],
}
QUERIES = get_all_queries()
FULL_SHUFFLE_QUERIES = [
    "above_director_avg",
    "best_movie_per_genre",
    "top_movies_per_director",
    "summary_top_words_by_genre",
    "director_collaboration_groups",
    "movie_catalog_merge",
    "movie_csv_ingest",
    "decade_benchmark_job",
    "word_frequencies",
    "perf_results_upsert",
    "perf_timing_stats",
    "node_cpu_utilisation",
    "cpu_busy_episodes",
    "scrape_gaps",
    "pod_memory_top_timeline",
    "memory_hourly_rollup",
    "container_restart_report",
    "metrics_retention_store",
    "load_test_summary",
    "load_test_progress",
    "load_balance_by_pod",
    "load_test_scale_out",
    "load_run_node_cpu",
    "request_memory_asof",
    "visit_sequence_numbers",
    "latency_percentiles_approx",
    "train_straggler_wait",
    "train_scaling_speedup",
    "run_confusion_matrix",
    "visit_counter_stream",
    "cpu_utilisation_stream",
    "decade_trend_upload_stream",
    "epoch_progress_stream",
]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    records_df = spark.range(ROWS).selectExpr("id", f"least(id, {2 * ROWS // 3}) AS n")
    keyed_df = records_df.selectExpr("*", f"if(n < {ROWS // 3}, 0, n DIV 200) AS key")
    for name, exprs in COLUMN_EXPRS.items():
        dtypes = create_local_df(spark, [], SCHEMAS[name]).dtypes
        cast_exprs = [
            f"({expr})::{dtype} AS {column}"
            for expr, (column, dtype) in zip(exprs, dtypes)
        ]
        keyed_df.selectExpr(*cast_exprs).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", FULL_SHUFFLE_QUERIES)
def test_skewed_input_gives_correct_results_with_bounded_task_size(
    spark, skewed_dir, like_a_cluster, configure, largest_task, name
):
    configure({"spark.sql.shuffle.partitions": "24"})
    query, results = QUERIES[name], []
    assert (
        0
        < largest_task(lambda: results.append(query(spark, skewed_dir).toArrow()))
        < ROWS / 4
    )
    if sql := get_reference_sql(query):
        assert_same_rows(results[0], run_duckdb_sql(sql, skewed_dir))
