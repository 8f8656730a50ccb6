"""Test monitoring jobs and their persisted output against hand-computed values."""

import pytest

from reelgauge.plans.monitoring import queries
from tests.support import NAN, at, approx_rows, collect_sorted_rows, write_tables

MIB = 2.0**20


def idle(*points: tuple) -> list:
    return [("node", "0", "idle", at(second), float(value)) for second, value in points]


def memory(pod: str, *points: tuple) -> list:
    return [
        ("default", pod, "backend", "node", "g", at(second), value)
        for second, value in points
    ]


@pytest.mark.parametrize(
    "points, idle_seconds",
    [
        pytest.param(
            [(t, 900 + t / 2) for t in range(15, 300, 30)], 150, id="whole window"
        ),
        pytest.param(
            [(240, 900), (270, 930), (300, 960)], 75, id="half a gap before the start"
        ),
        pytest.param([(240, 5), (270, 35), (300, 65)], 65, id="not back past zero"),
        pytest.param([(240, 900), (270, 10), (300, 40)], 50, id="reset"),
        pytest.param([(33, 900), (63, 930)], 60, id="edge at exactly 1.1 gaps"),
        pytest.param([(0, 0), (270, 900), (300, 900)], 0, id="left edge is outside"),
    ],
)
def test_extrapolated_utilisation(spark, tmp_path, points, idle_seconds):
    data_dir = write_tables(tmp_path, node_cpu_samples=idle(*points))
    cpu_pct_by_time = dict(
        queries.node_cpu_utilisation(spark, data_dir).select("t", "cpu_pct").collect()
    )
    assert cpu_pct_by_time[at(300)] == pytest.approx(100 - 100 * idle_seconds / 300)


def test_counter_increase_spans_empty_hours_and_stale_markers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, node_cpu_samples=idle((10, 5), (40, NAN), (90_010, 3))
    )
    increases_df = queries.cpu_counter_increase(spark, data_dir)
    assert collect_sorted_rows(increases_df) == [
        ("node", "0", "idle", at(90_010), 3.0, 90_000.0, True)
    ]
    gaps_df = queries.scrape_gaps(spark, data_dir)
    assert collect_sorted_rows(gaps_df) == [
        ("node", at(10), at(90_010), 90_000.0, True)
    ]


def test_top_pods_exclude_stale_series_and_samples_outside_lookback(spark, tmp_path):
    samples = (
        memory("live", (1, MIB))
        + memory("silent", (0, 9 * MIB))
        + memory("stale", (270, 9 * MIB), (300, NAN))
    )
    data_dir = write_tables(tmp_path, pod_memory_samples=samples * 2)
    assert collect_sorted_rows(queries.pod_memory_top10(spark, data_dir)) == [
        (1, "live", 1.0)
    ]


def test_rollup_overwrites_only_hours_in_input(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "a", pod_memory_samples=memory("old", (0, 1.0), (7200, 2.0))
    )
    second_dir = write_tables(
        tmp_path / "b", pod_memory_samples=memory("new", (7300, 3.0))
    )
    for data_dir in (first_dir, second_dir):
        rollup_df = queries.memory_hourly_rollup(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(rollup_df.select("hour_start", "pod")) == [
        (at(0), "old"),
        (at(7200), "new"),
    ]


def test_metric_store_write_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_sorted_rows(
        queries.metrics_retention_store(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            queries.metrics_retention_store(spark, odd_dir, str(tmp_path))
        )
        == first_run
    )


def test_expired_files_from_previous_runs_are_logged_but_not_deleted(
    spark, tmp_path, job_log
):
    for day in (0, 3, 6):
        data_dir = write_tables(
            tmp_path / str(day), node_cpu_samples=idle((day * 86_400, 1))
        )
        assert (
            queries.metrics_retention_store(spark, data_dir, str(tmp_path)).count() == 1
        )
    expired_paths = [
        line.rpartition(" ")[2] for line in job_log.messages if "block=" in line
    ]
    assert collect_sorted_rows(spark.read.parquet(*expired_paths).select("ts")) == [
        (at(0),)
    ]


def test_rate_requires_two_samples_in_left_open_window(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, node_cpu_samples=idle((0, 100), (240, 220), (300, 30)) * 2
    )
    assert collect_sorted_rows(
        queries.cpu_series_rate(spark, data_dir).select("t", "samples", "rate")
    ) == [(at(second), 2, 0.5) for second in range(240, 540, 30)]


def test_recent_panel_covers_30_minutes_up_to_latest_sample(spark, tmp_path):
    samples = idle(*[(second, 900 + second / 4) for second in range(0, 3001, 30)])
    panel_df = queries.node_cpu_recent_panel(
        spark, write_tables(tmp_path, node_cpu_samples=samples)
    )
    assert collect_sorted_rows(panel_df) == approx_rows(
        *[("node", at(t), 1, 75.0) for t in range(1200, 3001, 30)]
    )


def test_counter_increase_is_attributed_to_hour_of_later_sample(spark, tmp_path):
    user_samples = [
        ("node", "0", "user", at(second), value)
        for second, value in [(0, 5.0), (3700, 1.0)]
    ]
    data_dir = write_tables(
        tmp_path, node_cpu_samples=idle((0, 7), (3599, 7), (3600, 10)) + user_samples
    )
    assert collect_sorted_rows(queries.cpu_mode_breakdown(spark, data_dir)) == [
        ("node", at(0), "idle", 0.0, None),
        ("node", at(3600), "idle", 3.0, 0.75),
        ("node", at(3600), "user", 1.0, 0.25),
    ]


def test_busy_episode_ends_at_sixty_percent_or_on_data_gap(spark, tmp_path):
    points = (0, 0), (60, 6), (120, 18), (180, 42), (240, 42), (540, 72), (841, 72)
    data_dir = write_tables(tmp_path, node_cpu_samples=idle(*points))
    assert collect_sorted_rows(queries.cpu_busy_episodes(spark, data_dir)) == [
        ("node", at(60), at(120), 2, 90.0),
        ("node", at(240), at(240), 1, 100.0),
        ("node", at(540), at(540), 1, 90.0),
    ]


def test_timeline_keeps_top_ten_pods_and_breaks_ties_by_name(spark, tmp_path):
    samples = [
        sample for pod in "abcdefghijk" for sample in memory(pod, (0, MIB), (30, NAN))
    ]
    data_dir = write_tables(
        tmp_path, pod_memory_samples=samples + memory("z", (0, 2 * MIB))
    )
    assert collect_sorted_rows(queries.pod_memory_top_timeline(spark, data_dir)) == [
        (at(0), 1, "z", 2.0),
        *[(at(0), rank, pod, 1.0) for rank, pod in enumerate("abcdefghi", 2)],
        *[(at(second), 1, "z", 2.0) for second in range(30, 300, 30)],
    ]


def test_peak_memory_reports_earliest_timestamp(spark, tmp_path):
    samples = memory(
        "p", (9, 640 * MIB), (5, 640 * MIB), (1, 10 * MIB), (1, 10 * MIB), (0, NAN)
    )
    data_dir = write_tables(tmp_path, pod_memory_samples=samples + memory("", (0, MIB)))
    assert collect_sorted_rows(queries.pod_memory_vs_limit(spark, data_dir)) == [
        ("p", "backend", 512, 640.0, at(5), 430.0, 1.25)
    ]


def test_each_subsequent_container_instance_counts_as_restart(spark, tmp_path):
    points = [("z", 0, 5), ("z", 30, 2), ("z", 60, NAN)]
    points += [("a", 40.5, 1), ("a", 99, 3), ("b", 40.5, 9)]
    samples = [
        ("ns", "p", "c", "node", cgroup, at(t), mib * MIB) for cgroup, t, mib in points
    ]
    pod_totals = [("ns", "p", "", "node", cgroup, at(0), MIB) for cgroup in "xy"]
    data_dir = write_tables(tmp_path, pod_memory_samples=samples * 2 + pod_totals)
    assert collect_sorted_rows(queries.container_restart_report(spark, data_dir)) == [
        ("ns", "p", "c", 1, at(40.5), at(30), 10.5, 2.0, 5.0),
        ("ns", "p", "c", 2, at(40.5), at(99), -58.5, 3.0, 3.0),
    ]
