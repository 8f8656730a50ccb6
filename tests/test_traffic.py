"""Test traffic reports on synthetic requests against hand-calculated expected results."""

import pytest

from reelgauge.plans.traffic import queries
from tests.support import NAN, at, approx_rows, collect_sorted_rows, write_tables

MIB = 2.0**20


def request(request_id: int, offset_s: float, log_delay_s: float = 0, **fields) -> dict:
    return {
        "request_id": request_id,
        "ts": at(offset_s),
        "logged_at": at(offset_s + log_delay_s),
        **fields,
    }


@pytest.fixture(scope="module")
def load_dir(spark, tmp_path_factory):
    fields = ("run_id", "worker", "status", "served_by", "latency_ms")
    records = [
        (99.0, (1, 0, None, None, None)),
        (105.0, (1, 0, 200, "a", 10)),
        (105.000001, (1, 1, 299, "a", None)),
        (109.0, (1, 1, 300, "b", 99)),
        (109.0, (1, 1, 200, None, 40)),
        (119.5, (1, 0, 199, "", 99)),
        (100.0, (9, 0, 200, "a", 5)),
        (100.0, (None, None, 200, "a", 5)),
    ]
    requests = [
        request(n, t, **dict(zip(fields, row))) for n, (t, row) in enumerate(records)
    ]
    runs = [
        (1, "url", at(100), 2, 11),
        (2, "url", at(0), 1, 5),
        (3, "url", at(0), 1, 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("load"), load_runs=runs, api_requests=requests * 2
    )


EXPECTED_LOAD_REPORTS = {
    queries.load_test_summary: [
        (1, 2, 11, 3, 3, 19),
        (2, 1, 5, 0, 0, None),
        (3, 1, 0, 0, 0, None),
    ],
    queries.load_test_worker_tally: [(1, 0, 1, 2), (1, 1, 2, 1), (9, 0, 1, 0)],
    queries.load_test_progress: [(1, 5, 2), (1, 10, 5), (1, 15, 5), (2, 5, 0)],
    queries.load_balance_by_pod: [
        (1, "a", 2, 2 / 3, 10.0),
        (1, "unknown", 1, 1 / 3, 40.0),
        (9, "a", 1, 1.0, 5.0),
    ],
    queries.load_test_scale_out: [
        (1, 0, -1.0, 6.0, 0, 1, 0.0, None),
        (1, 1, 5.0, 4.0, 2, 0, 0.5, 10.0),
        (1, 2, 9.0, 10.5, 1, 2, 1 / 10.5, 40.0),
    ],
}


@pytest.mark.parametrize(
    "query", EXPECTED_LOAD_REPORTS, ids=lambda query: query.__name__
)
def test_load_reports(spark, load_dir, query):
    assert collect_sorted_rows(query(spark, load_dir)) == approx_rows(
        *EXPECTED_LOAD_REPORTS[query]
    )


def test_progress_accumulates_across_day_boundary(spark, tmp_path):
    requests = [request(second, second, run_id=1) for second in (86_400, 86_401)]
    runs = [(1, "url", at(0), 1, 2 * 86_400)]
    data_dir = write_tables(tmp_path, load_runs=runs, api_requests=requests)
    assert collect_sorted_rows(queries.load_test_progress(spark, data_dir)) == [
        (1, tick, (tick >= 86_400) + (tick > 86_400))
        for tick in range(5, 2 * 86_400 + 1, 5)
    ]


def test_request_is_late_only_when_delay_exceeds_threshold(spark, tmp_path):
    requests = [request(n, 3599, delay) for n, delay in enumerate([5, 5.5, 3600, 3601])]
    data_dir = write_tables(
        tmp_path, api_requests=[*requests, requests[1], request(9, 3600, -2)]
    )
    assert collect_sorted_rows(queries.late_request_report(spark, data_dir)) == [
        (at(0), 4, 1, 3, 1, 3601.0),
        (at(3600), 1, 0, 0, 0, -2.0),
    ]


def test_visits_are_numbered_by_time_and_then_by_id(spark, tmp_path):
    visit = {"url_path": "/api/visits", "status": 200}
    requests = [
        request(n, second, **visit) for n, second in [(1, 9), (3, 5), (2, 5), (2, 5)]
    ]
    excluded = [
        request(4, 0, **visit) | {"status": 201},
        request(5, 0, url_path="/api/visits/"),
    ]
    data_dir = write_tables(tmp_path, api_requests=requests + excluded)
    visits_df = queries.visit_sequence_numbers(spark, data_dir).select(
        "visit_no", "request_id"
    )
    assert collect_sorted_rows(visits_df) == [(1, 2), (2, 3), (3, 1)]


def test_memory_asof_join_ignores_superseded_outliers(spark, tmp_path):
    series = {
        "app": [(0, 1e30), (10, 100 * MIB), (20, 2.0**63), (30, MIB + 1), (40, NAN)],
        "side": [(15, 2 * MIB)],
    }
    samples = [
        ("default", "pod", container, "node", "g", at(second), value)
        for container, points in series.items()
        for second, value in points
    ]
    seconds = [-1, 5, 10, 15, 30, 40, 314, 315]
    requests = [request(second, second, served_by="pod") for second in seconds]
    data_dir = write_tables(tmp_path, api_requests=requests, pod_memory_samples=samples)
    actual = [
        row[-1]
        for row in collect_sorted_rows(queries.request_memory_asof(spark, data_dir))
    ]
    assert actual == [
        None,
        pytest.approx(1e30 / MIB),
        100,
        102,
        3 + 1 / MIB,
        2,
        2,
        None,
    ]


def test_node_cpu_covers_every_interval_that_overlaps_a_run(spark, tmp_path):
    # After an outlier and a counter reset, the next three intervals are 10%, 50% and 100% idle.
    points = [(-200, 0), (-100, 1e30), (0, 0), (100, 10), (200, 60), (7400, 7260)]
    run_windows = [
        (0, 100),
        (50, 100),
        (100, 0),
        (150, 0),
        (160, -20),
        (250, -200),
        (199, 9000),
    ]
    requests = [
        request(n, 0, run_id=n, served_by="pod") for n in range(len(run_windows))
    ]
    data_dir = write_tables(
        tmp_path,
        load_runs=[
            (n, "url", at(start), 1, duration)
            for n, (start, duration) in enumerate(run_windows)
        ],
        api_requests=[
            *requests,
            *requests,
            request(99, 0, run_id=0, served_by="other"),
        ],
        pod_memory_samples=[
            {"pod": "pod", "instance": "a"},
            {"pod": "other", "instance": "b"},
        ],
        node_cpu_samples=[
            ("a", "0", "idle", at(second), float(idle)) for second, idle in points
        ],
    )
    assert collect_sorted_rows(
        queries.load_run_node_cpu(spark, data_dir)
    ) == approx_rows(
        (0, "a", 1, 90.0),
        (0, "b", 1, None),
        (1, "a", 1, 70.0),
        (2, "a", 1, None),
        (3, "a", 1, 50.0),
        (4, "a", 1, 50.0),
        (5, "a", 1, None),
        (6, "a", 1, 100 * 50 / 7300),
    )
