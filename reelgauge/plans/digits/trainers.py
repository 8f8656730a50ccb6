"""Data-parallel training with cross-entropy loss and exact full-batch gradients.

A worker runs one Spark task at a time, each on a shard of bounded size. Each epoch sends the
weights to the executors and collects partial sums; images stay on the executors. The model is
therefore independent of the worker count and partitioning, and failed tasks are safe to retry.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelgauge.operators.vectors import sum_over_partitions
from reelgauge.plans.digits.linear import WEIGHT_COUNT, loss_and_gradient
from reelgauge.plans.digits.packing import slice_batches, to_pixel_matrix
from reelgauge.session import Batches
from reelgauge.sources.scratch import cached, materialise, release

# Approximate maximum number of images per worker task (50 MB).
SHARD_IMAGES = 2**16

# Maps weights to the mean loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class Settings:
    """Training settings. Without `workers`, use one worker per input partition and no shuffle."""

    workers: int | None = None
    epochs: int = 12
    learning_rate: float = 1.0

    def __post_init__(self):
        if self.epochs < 1 or self.workers is not None and self.workers < 1:
            raise ValueError("workers and epochs must be at least 1")


class Epoch(NamedTuple):
    """The loss and weights that a trainer yields after each epoch."""

    loss: float
    weights: np.ndarray


def _compute_partial_gradients(
    weights: np.ndarray, batches: Batches
) -> Iterator[np.ndarray]:
    for batch in slice_batches(batches):
        loss, gradient = loss_and_gradient(
            weights, to_pixel_matrix(batch), batch["label"].to_numpy()
        )
        yield np.concatenate([[batch.num_rows, loss], gradient])


@contextmanager
def _split_into_rounds(
    packed: DataFrame, images: int, workers: int
) -> Iterator[list[DataFrame]]:
    """Split the images into DataFrames to process sequentially, each with one shard per worker."""
    num_rounds = math.ceil(images / (workers * SHARD_IMAGES))
    if num_rounds == 1:
        yield [packed.repartition(workers, "image_id")]
        return
    shard_id = pmod(xxhash64("image_id"), lit(num_rounds * workers)).cast("int")
    sharded = packed.repartitionById(num_rounds * workers, shard_id).withColumn(
        "turn", shard_id % num_rounds
    )
    materialised = materialise(sharded, "image-shards", partition_by="turn")
    try:
        round_dfs = (
            materialised.filter(col("turn") == i).drop("turn")
            for i in range(num_rounds)
        )
        yield [df.repartition(workers, "image_id") for df in round_dfs]
    finally:
        release(materialised)


@contextmanager
def mean_loss_over(
    packed: DataFrame, images: int, workers: int | None
) -> Iterator[Objective]:
    """Yield the objective over one or more packed images, cached until the context exits."""
    with ExitStack() as stack:
        round_dfs = (
            stack.enter_context(_split_into_rounds(packed, images, workers))
            if workers
            else [packed]
        )
        round_dfs = [stack.enter_context(cached(df)) for df in round_dfs]
        num_partitions = workers or packed.rdd.getNumPartitions()

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            total = sum(
                sum_over_partitions(
                    df, num_partitions, _compute_partial_gradients, weights
                )
                for df in round_dfs
            )
            return float(total[1] / total[0]), total[2:] / total[0]

        yield objective


def adadelta(
    objective: Objective, settings: Settings, decay: float = 0.9, epsilon: float = 1e-6
) -> Iterator[Epoch]:
    """Run one Adadelta update (Zeiler, 2012) per epoch, evaluating the loss after the update."""
    weights, squared_gradients, squared_updates = np.zeros((3, WEIGHT_COUNT))
    _, gradient = objective(weights)
    for _ in range(settings.epochs):
        squared_gradients = decay * squared_gradients + (1 - decay) * gradient**2
        update = gradient * np.sqrt(
            (squared_updates + epsilon) / (squared_gradients + epsilon)
        )
        squared_updates = decay * squared_updates + (1 - decay) * update**2
        weights = weights - settings.learning_rate * update
        loss, gradient = objective(weights)
        yield Epoch(loss, weights)


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Iterable[tuple], scale: float
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from (step, gradient delta) pairs."""
    if not history:
        return scale * gradient
    *older_pairs, (step, grad_delta) = history
    alpha = step @ gradient / (step @ grad_delta)
    direction = _apply_inverse_hessian(
        gradient - alpha * grad_delta, older_pairs, scale
    )
    return direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step


def quasi_newton(
    objective: Objective, settings: Settings, memory: int = 10
) -> Iterator[Epoch]:
    """Run one L-BFGS step per epoch. If the loss increases, reject it and retry at half size."""
    weights = np.zeros(WEIGHT_COUNT)
    history = deque(maxlen=memory)
    loss, gradient = objective(weights)
    step_size = settings.learning_rate
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(settings.epochs):
        step = -step_size * _apply_inverse_hessian(gradient, history, scale)
        new_loss, new_gradient = objective(weights + step)
        grad_delta = new_gradient - gradient
        if new_loss < loss and step @ grad_delta > 0:
            history.append((step, grad_delta))
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step_size = settings.learning_rate
            scale = step @ grad_delta / (grad_delta @ grad_delta)
        else:
            step_size /= 2
        yield Epoch(loss, weights)
