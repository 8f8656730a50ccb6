"""Traffic reports that read `api_requests`, `load_runs` and the metric tables."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.plans.traffic import load_tests, requests, visits
from reelgauge.sources.tables import read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def load_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the request outcomes and elapsed time of each load test."""
    return load_tests.summarise_runs(
        _read_runs(spark, data_dir), _read_requests(spark, data_dir)
    )


def load_test_worker_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed requests per load test and worker."""
    return load_tests.count_outcomes_by_worker(_read_requests(spark, data_dir))


def load_test_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load test's cumulative request count at every five-second tick."""
    return load_tests.compute_progress(
        _read_runs(spark, data_dir), _read_requests(spark, data_dir)
    )


def load_balance_by_pod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each load test's successful requests across backend pods."""
    return load_tests.compute_load_by_pod(_read_requests(spark, data_dir))


def load_test_scale_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when new pods started serving each load test, and performance at each pod count."""
    return load_tests.compute_scale_out_stages(
        _read_runs(spark, data_dir), _read_requests(spark, data_dir)
    )


def load_run_node_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CPU utilisation of the serving nodes during each load test."""
    return load_tests.compute_node_load(
        _read_runs(spark, data_dir),
        _read_requests(spark, data_dir),
        read_table(spark, data_dir, "pod_memory_samples"),
        read_table(spark, data_dir, "node_cpu_samples"),
    )


def request_memory_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each served request to its pod's memory usage as of the request timestamp."""
    samples = read_table(spark, data_dir, "pod_memory_samples")
    return requests.with_pod_memory(_read_requests(spark, data_dir), samples)


def late_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and duplicate request records per hour."""
    return requests.count_late_and_duplicate_records(_read_requests(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per endpoint and hour."""
    return requests.compute_hourly_latency(_read_requests(spark, data_dir))


def visit_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a site-wide sequence number to each visit."""
    return visits.numbered_visits(_read_requests(spark, data_dir))


def distinct_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and approximate distinct visitors, per day and overall."""
    return visits.count_visits_and_clients(_read_requests(spark, data_dir))
