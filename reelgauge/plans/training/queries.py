"""Training reports that read `train_runs`, `train_steps`, `class_scores` and `digit_images`."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.plans.training import evaluation, losses, runs
from reelgauge.sources.tables import read_table


def _read_scores_and_images(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "class_scores"), read_table(
        spark, data_dir, "digit_images"
    )


def epoch_mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training loss per run, epoch and worker."""
    return losses.compute_epoch_losses(read_table(spark, data_dir, "train_steps"))


def loss_progress_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample worker 0's loss every 100 steps to show each run's progress."""
    return losses.sample_step_losses(read_table(spark, data_dir, "train_steps"))


def train_straggler_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stragglers in synchronous training and how long the other workers wait."""
    steps = read_table(spark, data_dir, "train_steps")
    return losses.compute_straggler_waits(
        read_table(spark, data_dir, "train_runs"), steps
    )


def run_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test accuracy of each training run."""
    return evaluation.compute_accuracy(*_read_scores_and_images(spark, data_dir))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the digit confusion matrix of each training run."""
    return evaluation.compute_confusion_matrix(
        *_read_scores_and_images(spark, data_dir)
    )


def run_test_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum test loss of each training run."""
    return evaluation.compute_test_loss(*_read_scores_and_images(spark, data_dir))


def train_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report worker count, epochs, duration, throughput and test accuracy per finished run."""
    accuracies = run_test_accuracy(spark, data_dir)
    return runs.results(read_table(spark, data_dir, "train_runs"), accuracies)


def train_scaling_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speedup and efficiency of distributed runs against their single-worker baseline."""
    return runs.compute_scaling_speedup(read_table(spark, data_dir, "train_runs"))
