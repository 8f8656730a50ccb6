"""Evaluation metrics for past training runs, computed from raw class scores on test images."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from reelgauge.functions.arrays import is_finite_array, argmax, cross_entropy
from reelgauge.operators.joins import join_skewed
from reelgauge.plans.digits.images import NUM_CLASSES, TEST, in_split, is_labelled


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_finite_array(col("scores"), NUM_CLASSES))


def _with_labels(model_outputs: DataFrame, images: DataFrame) -> DataFrame:
    labels = images.filter(in_split(TEST) & is_labelled()).select("image_id", "label")
    return join_skewed(model_outputs.distinct(), labels, "image_id")


def _get_predictions(scores: DataFrame, images: DataFrame) -> DataFrame:
    predicted = argmax(col("scores")).alias("predicted")
    return _with_labels(
        _filter_valid_scores(scores).select("train_run_id", "image_id", predicted),
        images,
    )


def compute_accuracy(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Compute each run's percentage accuracy over labelled test images with ten finite scores."""
    num_images = count("*")
    num_correct = count_if(col("predicted") == col("label"))
    by_run = _get_predictions(scores, images).groupBy("train_run_id")
    return by_run.agg(
        num_images.alias("images"),
        num_correct.alias("correct"),
        (100 * num_correct / num_images).alias("test_acc"),
    )


def compute_confusion_matrix(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Compute each run's confusion matrix, with counts and shares normalised by true label."""
    by_cell = _get_predictions(scores, images).groupBy(
        "train_run_id", "label", "predicted"
    )
    label_total = F.sum("cnt").over(Window.partitionBy("train_run_id", "label"))
    return by_cell.agg(count("*").alias("cnt")).withColumn(
        "share", col("cnt") / label_total
    )


def compute_test_loss(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Compute each run's mean and maximum cross-entropy over its test images."""
    loss = cross_entropy(col("scores"), col("label"))
    return (
        _with_labels(_filter_valid_scores(scores), images)
        .withColumn("loss", loss)
        .groupBy("train_run_id")
        .agg(
            count("*").alias("images"),
            avg("loss").alias("mean_loss"),
            F.max("loss").alias("max_loss"),
        )
    )
