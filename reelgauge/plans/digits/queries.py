"""Digit classification queries over the `digit_images` table in a data directory."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelgauge.plans.digits import images, jobs, models, trainers
from reelgauge.plans.digits.sampler import deal_images
from reelgauge.plans.digits.trainers import Settings
from reelgauge.sources.scratch import resolve_output_path
from reelgauge.sources.tables import read_table, create_local_df, write_table


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def image_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all readable images using the trainer's fixed mean and standard deviation."""
    return images.normalise(_read_images(spark, data_dir))


def pixel_stats_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set's mean and standard deviation, per pixel position and overall."""
    return images.pixel_statistics(_read_images(spark, data_dir))


def epoch_shard_sampler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training images per epoch and assign them to equal-sized shards and batches."""
    return deal_images(
        images.filter_usable(_read_images(spark, data_dir), images.TRAIN)
    )


def digit_train_eval(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train a classifier across workers and return its test predictions and accuracy."""
    with jobs.prepared(_read_images(spark, data_dir)) as dataset:
        predictions, accuracy = jobs.evaluate(
            jobs.train(dataset, settings, trainers.quasi_newton)
        )
    return predictions.withColumn("test_acc", lit(accuracy).cast("double"))


def digit_batch_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a classifier, then score all images, including unlabelled ones."""
    with jobs.prepared(_read_images(spark, data_dir)) as dataset:
        run, loaded_model = jobs.train(dataset, Settings(), trainers.quasi_newton), None
        if run.model is not None:
            model_path = resolve_output_path(spark, output_dir, "digit_model")
            models.save_model(spark, run.model, model_path)
            loaded_model = models.load_model(spark, model_path)
        predictions = models.score_packed(dataset.packed, loaded_model).drop("label")
        return write_table(
            predictions, resolve_output_path(spark, output_dir, "digit_predictions")
        )


def digit_worker_scaling(
    spark: SparkSession, data_dir: str, worker_counts: Sequence[int] = (1, 2)
) -> DataFrame:
    """Measure training time, throughput and test accuracy for each worker count."""
    with jobs.prepared(_read_images(spark, data_dir)) as dataset:
        return jobs.compare_workers(
            dataset, Settings(), trainers.quasi_newton, worker_counts
        )


def softmax_synchronous_training(
    spark: SparkSession, data_dir: str, workers: int | None = None
) -> DataFrame:
    """Return loss and weight norm for each of 20 full-batch updates, regardless of worker count."""
    with jobs.prepared(_read_images(spark, data_dir)) as dataset:
        run = jobs.train(dataset, Settings(workers, epochs=20), trainers.adadelta)
    rows = [
        (round_no, epoch.loss, float(np.linalg.norm(epoch.weights)))
        for round_no, epoch in enumerate(run.epochs, 1)
    ]
    return create_local_df(
        spark, rows, "round_no int, train_loss double, weight_norm double"
    )
