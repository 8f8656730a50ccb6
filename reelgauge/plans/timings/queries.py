"""Timing reports that read the `perf_log_lines` table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators.batches import split_by_time
from reelgauge.plans.timings import results
from reelgauge.sources.scratch import resolve_output_path
from reelgauge.sources.tables import read_table


def perf_results_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the logged timings into the latest-results store in time-based batches."""
    store = results.open_result_store(
        spark, resolve_output_path(spark, output_dir, "perf_results")
    )
    for batch in split_by_time(
        read_table(spark, data_dir, "perf_log_lines"), "ts", batches
    ):
        results.merge_results(store, batch)
    return store.read()


def perf_speedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suite's latest timings and the speedup from one executor to two."""
    return results.compute_speedups(read_table(spark, data_dir, "perf_log_lines"))


def perf_timing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timing summary statistics per suite, engine and executor count."""
    return results.compute_timing_stats(read_table(spark, data_dir, "perf_log_lines"))
