"""Step log metrics. The log has one loss per run, worker, epoch and step, with some duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from reelgauge.functions.numbers import is_finite
from reelgauge.functions.times import SECOND, micros_between

STEP_KEY = ("train_run_id", "epoch", "step", "worker_rank")


def bad_steps() -> Column:
    """Return an aggregate that counts NaN or infinite losses."""
    return count_if(~is_finite(col("loss")))


def mean_loss() -> Column:
    """Return an aggregate for the mean loss, which is null if any loss is NaN or infinite."""
    return when(bad_steps() == 0, avg("loss")).alias("mean_loss")


def compute_epoch_losses(steps: DataFrame) -> DataFrame:
    """Compute the step count, non-finite loss count and mean loss per run, epoch and worker."""
    return (
        steps.select(*STEP_KEY, "loss")
        .distinct()
        .groupBy("train_run_id", "epoch", "worker_rank")
        .agg(count("*").alias("steps"), bad_steps().alias("bad_steps"), mean_loss())
    )


def sample_step_losses(steps: DataFrame, log_interval: int = 100) -> DataFrame:
    """Sample worker 0's loss every `log_interval` steps, rounded to four decimal places."""
    loss = col("loss")
    sampled_steps = steps.filter(
        (col("worker_rank") == 0) & (col("step") % log_interval == 0)
    )
    rounded_loss = when(is_finite(loss), F.round(loss, 4)).alias("loss")
    return sampled_steps.select(
        "train_run_id", "epoch", "step", "ts", rounded_loss
    ).distinct()


def compute_straggler_waits(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute each worker's total wait time in a distributed run, and how often it was slowest.

    Only steps logged by all of the run's workers are included. Each window partition is one step,
    with one row per worker, and the runs are joined after the steps have been aggregated.
    """
    step_window = Window.partitionBy("train_run_id", "epoch", "step")
    step_timestamps = steps.select(*STEP_KEY, "ts").distinct()
    waits = step_timestamps.withColumns(
        {
            "world_size": count("*").over(step_window),
            "wait": micros_between(col("ts"), F.max("ts").over(step_window)),
        }
    )
    worker_stats = waits.groupBy("train_run_id", "worker_rank", "world_size").agg(
        count("*").alias("steps"),
        (F.sum("wait") / SECOND).alias("wait_s"),
        count_if(col("wait") == 0).alias("slowest_steps"),
    )
    distributed_runs = runs.filter(col("world_size") > 1)
    return worker_stats.join(
        distributed_runs, ["train_run_id", "world_size"], "left_semi"
    ).drop("world_size")
