"""Entry points for the monitoring jobs over `node_cpu_samples` and `pod_memory_samples`."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.plans.monitoring import cpu, history, memory
from reelgauge.plans.monitoring.dashboard import CPU_METRIC, MEMORY_METRIC
from reelgauge.sources.scratch import resolve_output_path
from reelgauge.sources.tables import read_table


def _read_cpu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_cpu_samples")


def _read_memory_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pod_memory_samples")


def node_cpu_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU panel for the full history, from extrapolated five-minute idle rates."""
    return cpu.compute_utilisation(_read_cpu_samples(spark, data_dir))


def node_cpu_recent_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU panel's default view: the 30 minutes ending at the latest sample."""
    return cpu.compute_recent_utilisation(_read_cpu_samples(spark, data_dir))


def cpu_counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPU counter's increase between consecutive scrapes."""
    return cpu.compute_counter_increases(_read_cpu_samples(spark, data_dir))


def cpu_series_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPU counter's observed per-second rate over sliding five-minute windows."""
    return cpu.compute_series_rates(_read_cpu_samples(spark, data_dir))


def cpu_mode_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hourly CPU seconds by mode."""
    return cpu.aggregate_hourly_by_mode(_read_cpu_samples(spark, data_dir))


def cpu_busy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods in which a node's utilisation exceeded the scaling target."""
    return cpu.find_busy_episodes(_read_cpu_samples(spark, data_dir))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's scrape gaps, which explain missing data in the CPU panel."""
    return cpu.find_scrape_gaps(_read_cpu_samples(spark, data_dir))


def pod_memory_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory panel: the top ten pods in the watched namespaces by current usage."""
    return memory.get_top_pods(_read_memory_samples(spark, data_dir))


def pod_memory_top_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory panel at every 30-second refresh over the full history."""
    return memory.get_top_pods_over_time(_read_memory_samples(spark, data_dir))


def memory_latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample of each active memory series."""
    return memory.get_latest_samples(_read_memory_samples(spark, data_dir))


def pod_memory_vs_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each application container's peak and mean memory usage with its limit."""
    return memory.compare_usage_to_limits(_read_memory_samples(spark, data_dir))


def container_restart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return container restarts, with the gap in samples and the memory usage before each."""
    return memory.detect_restarts(_read_memory_samples(spark, data_dir))


def memory_hourly_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the memory gauge per container and hour, and write it to the rollup table."""
    path = resolve_output_path(spark, output_dir, "memory_hourly")
    return history.roll_up_memory(_read_memory_samples(spark, data_dir), path)


def metrics_retention_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge both metrics into the sample store (two-day retention) and summarise its contents."""
    store = history.open_metric_store(
        spark, resolve_output_path(spark, output_dir, "metric_samples")
    )
    history.merge_samples(store, CPU_METRIC, _read_cpu_samples(spark, data_dir))
    history.merge_samples(store, MEMORY_METRIC, _read_memory_samples(spark, data_dir))
    history.log_expired_files(store)
    return history.summarise_store(store.read())
