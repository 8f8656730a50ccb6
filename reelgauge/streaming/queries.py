"""Streaming queries over the source tables in a data directory.

Each call processes the available files and returns the stored result. A later call with the same
`output_dir` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.sources.scratch import resolve_output_path
from reelgauge.sources.tables import read_table, stream_table
from reelgauge.streaming.monitoring import CpuPanel, LatestMemory
from reelgauge.streaming.movies import DecadeReport, GenreStats
from reelgauge.streaming.traffic import OutcomeTicks, VisitCounter
from reelgauge.streaming.training import EpochProgress


def visit_counter_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count site visits per pod and in total."""
    counter = VisitCounter(
        spark, resolve_output_path(spark, output_dir, "visit_counter")
    )
    return counter.catch_up(stream_table(spark, data_dir, "api_requests"))


def request_outcome_ticks_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count successful and failed requests in five-second tumbling windows."""
    outcomes = OutcomeTicks(
        spark, resolve_output_path(spark, output_dir, "outcome_ticks")
    )
    return outcomes.catch_up(stream_table(spark, data_dir, "api_requests"))


def genre_stats_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the count and average rating per genre from new movie records."""
    genre_stats = GenreStats(
        spark, resolve_output_path(spark, output_dir, "genre_stats")
    )
    return genre_stats.catch_up(stream_table(spark, data_dir, "movies_raw"))


def decade_trend_upload_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the decade report from new and overwritten uploads."""
    report = DecadeReport(
        spark, resolve_output_path(spark, output_dir, "decade_report")
    )
    return report.catch_up(stream_table(spark, data_dir, "object_uploads"))


def cpu_utilisation_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the CPU panel from the sample stream, correcting for late samples."""
    panel = CpuPanel(spark, resolve_output_path(spark, output_dir, "cpu_panel"))
    return panel.catch_up(stream_table(spark, data_dir, "node_cpu_samples"))


def memory_latest_upsert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest sample of each memory series from the sample stream."""
    latest = LatestMemory(
        spark, resolve_output_path(spark, output_dir, "latest_memory")
    )
    return latest.catch_up(stream_table(spark, data_dir, "pod_memory_samples"))


def epoch_progress_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mean loss and completion status of each epoch from the step log."""
    runs = read_table(spark, data_dir, "train_runs")
    path = resolve_output_path(spark, output_dir, "epoch_progress")
    progress = EpochProgress(spark, path, runs)
    return progress.catch_up(stream_table(spark, data_dir, "train_steps"))
