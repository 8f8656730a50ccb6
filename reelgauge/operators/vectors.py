"""Sum fixed-size vectors across partitions for data-parallel training."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelgauge.session import Batches

# Approximate maximum number of vectors received by any task or by the driver.
_FAN_IN = 32
_SCHEMA = "dtype string, vector binary"


def _sum_vectors(vectors: Iterable[np.ndarray]) -> np.ndarray | None:
    total = None
    for vector in vectors:
        total = vector if total is None else total + vector
    return total


def _encode(vector: np.ndarray | None) -> Batches:
    if vector is not None:
        yield pa.record_batch(
            {"dtype": [vector.dtype.str], "vector": [vector.tobytes()]}
        )


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for dtype, vector in zip(batch["dtype"], batch["vector"]):
            yield np.frombuffer(vector.as_buffer(), dtype.as_py())


def _sum_batches(batches: Batches) -> Batches:
    return _encode(_sum_vectors(_decode(batches)))


def sum_over_partitions(
    df: DataFrame,
    num_partitions: int,
    map_fn: Callable[[Any, Batches], Iterable[np.ndarray]],
    shared_state: Any,
) -> np.ndarray | None:
    """Sum all vectors yielded by `map_fn(shared_state, batches)`; return None if there are none.

    `shared_state`, such as model weights, is broadcast and must not grow with the data. Partial
    sums are combined by tree reduction, so this scales to any number of partitions.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(shared_state)
    sums = df.mapInArrow(
        lambda batches: _encode(_sum_vectors(map_fn(broadcast.value, batches))), _SCHEMA
    )
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        sums = sums.repartition(num_partitions).mapInArrow(_sum_batches, _SCHEMA)
    try:
        return _sum_vectors(_decode(sums.toArrow().to_batches()))
    finally:
        broadcast.destroy()
