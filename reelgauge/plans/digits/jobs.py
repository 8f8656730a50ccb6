"""Training and evaluation jobs for the image table, with progress logging."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from time import perf_counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if

from reelgauge.plans.digits.images import TEST, TRAIN, in_split
from reelgauge.plans.digits.models import score_packed
from reelgauge.plans.digits.packing import SMALL_BATCH_CONF, is_usable, pack_images
from reelgauge.plans.digits.trainers import Epoch, Objective, Settings, mean_loss_over
from reelgauge.session import lent_settings
from reelgauge.sources.scratch import materialise, release
from reelgauge.sources.tables import create_local_df

log = logging.getLogger(__name__)

Trainer = Callable[[Objective, Settings], Iterator[Epoch]]

# Run summary log line. Log collectors depend on this format.
_RESULT_LINE = "##RESULT## world_size=%d epochs=%d train_time_s=%.2f throughput_samples_s=%.1f test_acc=%.2f%%"


class Dataset(NamedTuple):
    """All images, packed and materialised, with the usable row count for each split."""

    packed: DataFrame
    train_rows: int
    test_rows: int


class TrainingRun(NamedTuple):
    """A completed training run. Has no epochs or model if the training set is empty."""

    data: Dataset
    settings: Settings
    seconds: float
    epochs: list[Epoch]

    @property
    def model(self) -> np.ndarray | None:
        """The final weights."""
        return self.epochs[-1].weights if self.epochs else None

    @property
    def throughput(self) -> float:
        """Training images processed per second across all workers."""
        return self.data.train_rows * len(self.epochs) / self.seconds


@contextmanager
def prepared(images: DataFrame) -> Iterator[Dataset]:
    """Validate and pack images, log excluded counts, and yield a dataset released on exit."""
    with lent_settings(images.sparkSession, SMALL_BATCH_CONF):
        packed = materialise(pack_images(images), "packed-images")
    splits = (TRAIN, TEST)
    count_exprs = [
        array(count_if(is_usable(name)), count_if(in_split(name))) for name in splits
    ]
    counts = packed.agg(*count_exprs).first()
    for name, (usable, total) in zip(splits, counts):
        log.info("%s images: %d usable, %d left out", name, usable, total - usable)
    try:
        yield Dataset(packed, *(usable for usable, _ in counts))
    finally:
        release(packed)


def train(dataset: Dataset, settings: Settings, trainer: Trainer) -> TrainingRun:
    """Train on all usable training images."""
    start_time, epochs = perf_counter(), []
    if dataset.train_rows:
        train_df = dataset.packed.filter(is_usable(TRAIN)).drop("data_split")
        with mean_loss_over(
            train_df, dataset.train_rows, settings.workers
        ) as objective:
            for epoch in trainer(objective, settings):
                epochs.append(epoch)
                log.info("epoch %d mean loss=%.4f", len(epochs), epoch.loss)
    return TrainingRun(dataset, settings, perf_counter() - start_time, epochs)


def evaluate(run: TrainingRun) -> tuple[DataFrame, float | None]:
    """Return the `predicted` digit for each usable test image and the accuracy as a percentage."""
    scored = score_packed(run.data.packed.filter(is_usable(TEST)), run.model).drop(
        "probabilities"
    )
    if run.model is None:
        return create_local_df(scored.sparkSession, [], scored.schema.toDDL()), None
    predictions = materialise(scored, "test-predictions")
    num_correct = predictions.filter(col("predicted") == col("label")).count()
    accuracy = 100 * num_correct / run.data.test_rows if run.data.test_rows else None
    logged_accuracy = math.nan if accuracy is None else accuracy
    workers = run.settings.workers or run.data.packed.rdd.getNumPartitions()
    log.info(
        _RESULT_LINE,
        workers,
        len(run.epochs),
        run.seconds,
        run.throughput,
        logged_accuracy,
    )
    return predictions, accuracy


def compare_workers(
    dataset: Dataset,
    settings: Settings,
    trainer: Trainer,
    worker_counts: Sequence[int] = (1, 2),
) -> DataFrame:
    """Train and evaluate the same model at each worker count, using the first as the baseline.

    An untimed warm-up epoch starts the Python workers and warms up the JIT compiler.
    """
    train(dataset, replace(settings, workers=max(worker_counts), epochs=1), trainer)
    runs = [
        train(dataset, replace(settings, workers=workers), trainer)
        for workers in worker_counts
    ]
    baseline_s = runs[0].seconds
    rows = [
        (
            workers,
            run.seconds,
            run.throughput,
            baseline_s / run.seconds,
            evaluate(run)[1],
        )
        for workers, run in zip(worker_counts, runs)
        if run.model is not None
    ]
    schema = (
        "world_size int, train_time_s double, throughput_samples_s double, speedup double, "
        "test_acc double"
    )
    return create_local_df(dataset.packed.sparkSession, rows, schema)
