"""Duration, throughput and scaling metrics for training runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, when

from reelgauge.functions.times import seconds_between
from reelgauge.operators.ranking import latest_per_key

# Runs that share these settings have the same workload, so their durations are comparable.
_WORKLOAD_KEY = ("experiment", "epochs", "batch_size", "train_rows")


def _get_finished_runs(runs: DataFrame) -> DataFrame:
    seconds = seconds_between(col("started_at"), col("finished_at"))
    return runs.filter(col("finished_at").isNotNull()).withColumn(
        "train_time_s", seconds
    )


def steps_per_epoch() -> Column:
    """Return the expected steps per epoch across all workers, or null for non-positive settings."""
    world_size = col("world_size")
    batch_size = col("batch_size")
    train_rows = col("train_rows")
    steps_per_worker = (
        call_function("div", train_rows - 1, world_size.cast("bigint") * batch_size) + 1
    )
    return when(
        (world_size > 0) & (batch_size > 0) & (train_rows > 0),
        world_size * steps_per_worker,
    )


def results(runs: DataFrame, accuracies: DataFrame) -> DataFrame:
    """Return the duration, samples per second and test accuracy of each finished run."""
    seconds = col("train_time_s")
    total_samples = col("train_rows").cast("double") * col("epochs")
    throughput = when(seconds > 0, total_samples / seconds).alias(
        "throughput_samples_s"
    )
    finished_runs = _get_finished_runs(runs).join(accuracies, "train_run_id", "left")
    return finished_runs.select(
        "train_run_id", "world_size", "epochs", seconds, throughput, "test_acc"
    )


def compute_scaling_speedup(runs: DataFrame) -> DataFrame:
    """Compare the latest run per workload and worker count with its single-worker baseline."""
    seconds = col("train_time_s")
    world_size = col("world_size")
    output_columns = ["train_run_id", *_WORKLOAD_KEY, "world_size", "train_time_s"]
    valid_runs = (
        _get_finished_runs(runs)
        .filter((world_size >= 1) & (seconds > 0))
        .select(*output_columns, "started_at")
    )
    latest_runs = latest_per_key(
        valid_runs, [*_WORKLOAD_KEY, "world_size"], ["started_at", "train_run_id"]
    )
    baseline_seconds = F.max(when(world_size == 1, seconds)).over(
        Window.partitionBy(*_WORKLOAD_KEY)
    )
    with_speedup = latest_runs.select(
        *output_columns, (baseline_seconds / seconds).alias("speedup")
    )
    return with_speedup.withColumn("efficiency", col("speedup") / world_size)
