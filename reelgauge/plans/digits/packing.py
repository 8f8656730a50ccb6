"""Pack images into the binary format used for training and scoring, with one byte per pixel.

Deserialising a 784-element array costs more than running a linear model on it, so each job does
it once rather than on every pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reelgauge.plans.digits.images import NUM_PIXELS, in_split, is_labelled, is_readable
from reelgauge.session import Batches

# Maximum number of images per model call, which bounds task memory.
IMAGES_PER_BATCH = 128
# Spark config for packing. The default Arrow batch would hold 16 MB of pixels, far more than the
# socket buffer between a task and its Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1024"}

_SCHEMA = "image_id bigint, data_split string, label int, pixels binary"


def _pack(batches: Batches) -> Batches:
    for batch in batches:
        valid_mask = batch["pixels"].is_valid().to_numpy(zero_copy_only=False)
        pixels = np.zeros((batch.num_rows, NUM_PIXELS), np.uint8)
        pixels[valid_mask] = (
            batch["pixels"].flatten().to_numpy().reshape(-1, NUM_PIXELS)
        )
        packed = pa.array(list(map(bytes, pixels)), pa.binary(), mask=~valid_mask)
        yield batch.drop_columns("pixels").append_column("pixels", packed)


def pack_images(images: DataFrame) -> DataFrame:
    """Encode `pixels` as binary, setting it to null for unreadable images."""
    pixels = when(is_readable(), col("pixels")).alias("pixels")
    return images.select("image_id", "data_split", "label", pixels).mapInArrow(
        _pack, _SCHEMA
    )


def is_usable(split: str) -> Column:
    """Return whether a packed image belongs to the given split and is readable and labelled."""
    return in_split(split) & is_labelled() & col("pixels").isNotNull()


def to_pixel_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of packed images to a pixel matrix with one row per readable image."""
    pixel_bytes = b"".join(batch["pixels"].drop_null().to_numpy(zero_copy_only=False))
    return np.frombuffer(pixel_bytes, np.uint8).reshape(-1, NUM_PIXELS)


def slice_batches(
    batches: Batches, size: int = IMAGES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of at most `size` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)
