"""Distributed sampler that assigns training images to workers and steps."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, explode, lit, sequence, xxhash64

from reelgauge.operators.ranking import number_rows
from reelgauge.sources.scratch import materialise, release


def deal_images(
    images: DataFrame,
    workers: int = 2,
    batch_size: int = 64,
    epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Reshuffle the `image_id`s for each epoch and assign them to workers round-robin.

    The order depends only on the IDs, epoch and seed. If the images do not divide evenly, shards
    are padded to equal size by repeating images from the start, with `is_padding` set.
    """
    if min(workers, batch_size, epochs) < 1:
        raise ValueError("workers, batch_size and epochs must be at least 1")
    ids = materialise(images.select("image_id"), "image-ids")
    num_images = ids.count()
    padded_size = math.ceil(num_images / workers) * workers

    ids_by_epoch = ids.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    sort_key = xxhash64(lit(seed), "epoch", "image_id")
    numbered = number_rows(ids_by_epoch, ["epoch", sort_key, "image_id"], "number")
    release(ids)
    first_position = col("number") - 1 - (col("epoch") - 1).cast("bigint") * num_images
    positions = sequence(first_position, lit(padded_size - 1), lit(num_images))
    position = col("position")
    return numbered.withColumn("position", explode(positions)).select(
        "epoch",
        position,
        (position % workers).cast("int").alias("worker_rank"),
        call_function("div", position, lit(workers * batch_size)).alias("step"),
        (position >= num_images).alias("is_padding"),
        "image_id",
    )
