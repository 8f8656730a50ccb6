"""Tests for physical plan properties that affect scalability."""

import re
from random import Random

import pytest
from pyspark.sql.functions import col, least, lit

from reelgauge.functions.times import from_micros
from reelgauge.operators import gauges
from reelgauge.operators.joins import ROWS_PER_SALT
from reelgauge.plans.traffic.load_tests import compute_progress
from reelgauge.registry import get_all_queries
from reelgauge.sources.tables import read_table
from tests.support import at, write_tables

QUERIES = get_all_queries()
# Spark has no native operator for these: gradients, graph contraction or custom output file names.
QUERIES_WITH_ARROW_TASKS = {
    "digit_batch_inference",
    "digit_train_eval",
    "digit_worker_scaling",
    "softmax_synchronous_training",
    "director_collaboration_groups",
    "dataset_publish",
    "store_publish_analyse_job",
}


@pytest.fixture
def plan_of(capsys, on_odd_rows):
    def get_final_plan(name: str) -> str:
        on_odd_rows(name).frame.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_cross_joins_and_unnecessary_python_operators(on_odd_rows, name):
    expensive_pattern = re.compile("Cartesian|NestedLoop|Python|Arrow|Pandas")
    expensive_nodes = set(filter(expensive_pattern.search, on_odd_rows(name).nodes))
    assert expensive_nodes == (
        {"MapInArrow"} if name in QUERIES_WITH_ARROW_TASKS else set()
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("decade_trend", "ReadSchema: struct<year:string,rating_score:string>"),
        ("decade_trend", "Not(EqualTo(rating_score,0.0))"),
        (
            "run_test_accuracy",
            "ReadSchema: struct<image_id:bigint,data_split:string,label:int>",
        ),
        ("node_cpu_utilisation", "EqualTo(mode,idle)"),
        ("pod_memory_top10", "GreaterThan(ts,"),
        ("pod_memory_top_timeline", "In(namespace, "),
        ("top_rated_movies", "TakeOrderedAndProject(limit=10"),
        ("best_movie_per_genre", "row_number(), 1, Partial"),
        ("top_movies_per_director", "row_number(), 3, Partial"),
        ("pod_memory_top_timeline", "row_number(), 10, Partial"),
        ("summary_top_words_by_genre", "row_number(), 10, Partial"),
    ],
)
def test_plans_prune_columns_and_push_down_filters_and_limits(plan_of, name, expected):
    assert expected in plan_of(name)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("movie_genre_rows", 0),
        ("image_normalise", 0),
        ("decade_trend", 1),
        ("movie_missing_ratio", 1),
        ("movie_delivery_quality", 1),
        ("cpu_series_rate", 1),
        ("cpu_counter_increase", 2),
        ("distinct_visitors_approx", 3),
    ],
)
def test_plans_have_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("- Exchange ")) == (1, shuffles)


def test_large_load_test_is_split_across_tasks(
    spark, odd_dir, like_a_cluster, largest_task
):
    num_rows = 10 * ROWS_PER_SALT
    requests_df = spark.range(num_rows).select(
        col("id").alias("request_id"),
        least("id", lit(5)).alias("run_id"),
        from_micros(col("id")).alias("ts"),
    )
    runs_df = read_table(spark, odd_dir, "load_runs")
    assert (
        0 < largest_task(compute_progress(runs_df, requests_df).collect) < num_rows / 2
    )


def sum_shuffle_write_metric(events: str, metric: str) -> int:
    return sum(map(int, re.findall(rf'"Shuffle {metric} Written":(\d+)', events)))


@pytest.mark.parametrize(
    "name, times", [("decade_benchmark_job", 0), ("dataset_publish", 1)]
)
def test_only_latest_upload_bodies_are_shuffled_and_only_if_needed(
    spark, tmp_path, like_a_cluster, events_of, name, times
):
    # Synthetic, incompressible 1 MB bodies: two latest versions and two superseded ones.
    bodies = [Random(seed).randbytes(500_000).hex() for seed in range(4)]
    uploads = [(n, f"{n % 2}.csv", at(n), None, body) for n, body in enumerate(bodies)]
    data_dir = write_tables(tmp_path, object_uploads=uploads)
    _, events = events_of(lambda: QUERIES[name](spark, data_dir).collect())
    assert sum_shuffle_write_metric(events, "Bytes") / 2e6 == pytest.approx(
        times, abs=0.1
    )


def test_shuffled_records_do_not_grow_with_load_test_duration(
    spark, tmp_path, like_a_cluster, events_of
):
    def count_shuffled_records(duration_s: int) -> int:
        data_dir = write_tables(
            tmp_path / str(duration_s),
            load_runs=[(run, "url", at(run), 1, duration_s) for run in range(50)],
            api_requests=[
                {"request_id": n, "run_id": n, "served_by": "pod"} for n in range(50)
            ],
            pod_memory_samples=[{"pod": "pod", "instance": "node"}],
            node_cpu_samples=[
                ("node", "0", "idle", at(t), t / 2) for t in range(0, 90_000, 300)
            ],
        )
        _, events = events_of(
            lambda: QUERIES["load_run_node_cpu"](spark, data_dir).collect()
        )
        return sum_shuffle_write_metric(events, "Records")

    assert count_shuffled_records(80_000) < 1.05 * count_shuffled_records(60)


def test_asof_join_task_count_scales_with_input_size(
    spark, tmp_path, configure, events_of, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(gauges, "SWEEP_ROWS", 100)

    def get_max_tasks_per_stage(num_pods: int) -> int:
        samples = [
            (f"pod-{pod}", at(30 * n), n) for pod in range(num_pods) for n in range(10)
        ]
        data_dir = write_tables(
            tmp_path / str(num_pods),
            api_requests=[
                {"request_id": request_id, "ts": ts, "served_by": pod, "latency_ms": n}
                for request_id, (pod, ts, n) in enumerate(samples)
            ],
            pod_memory_samples=[
                {"namespace": "default", "pod": pod, "ts": ts, "value": n * 2.0**20}
                for pod, ts, n in samples
            ],
        )
        rows, events = events_of(
            lambda: QUERIES["request_memory_asof"](spark, data_dir).collect()
        )
        assert [row["memory_mib"] for row in sorted(rows)] == [n for _, _, n in samples]
        return 1 + max(map(int, re.findall(r'"Index":(\d+)', events)))

    assert (
        get_max_tasks_per_stage(100) - get_max_tasks_per_stage(20)
        == 80 * 20 / gauges.SWEEP_ROWS
    )
