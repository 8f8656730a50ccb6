"""Image validation and pixel normalisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_element_at,
)

from reelgauge.functions.arrays import is_byte_array, standardise_bytes

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE
NUM_CLASSES = 10
TRAIN, TEST = "train", "test"
MAX_PIXEL_VALUE = 255
# Conventional MNIST mean and standard deviation for pixels scaled to [0, 1].
PIXEL_MEAN, PIXEL_STDDEV = 0.1307, 0.3081


def is_readable() -> Column:
    """Return whether an image has exactly `NUM_PIXELS` pixels, all in the range 0 to 255."""
    return is_byte_array(col("pixels"), NUM_PIXELS)


def is_labelled() -> Column:
    """Return whether an image's label is a digit."""
    return col("label").between(0, NUM_CLASSES - 1)


def in_split(split: str) -> Column:
    """Return whether an image belongs to the given split (`TRAIN` or `TEST`)."""
    return col("data_split") == split


def filter_usable(images: DataFrame, split: str) -> DataFrame:
    """Return the readable, labelled images in a split."""
    return images.filter(in_split(split) & is_labelled() & is_readable())


def normalise(images: DataFrame) -> DataFrame:
    """Return the readable images with their standardised pixels as `features`."""
    features = standardise_bytes(col("pixels"), PIXEL_MEAN, PIXEL_STDDEV).alias(
        "features"
    )
    return images.filter(is_readable()).select(
        "image_id", "data_split", "label", features
    )


def _mean_and_stddev(count: Column, total: Column, sum_sq: Column) -> list[Column]:
    """Compute mean and population stddev from integer sums, so constant input has zero stddev."""
    count, total, sum_sq = (
        term.cast("decimal(38,0)") for term in (count, total, sum_sq)
    )
    scale = count.cast("double") * MAX_PIXEL_VALUE
    return [
        (total / scale).alias("mean"),
        (sqrt(count * sum_sq - total * total) / scale).alias("stddev"),
    ]


def pixel_statistics(images: DataFrame) -> DataFrame:
    """Compute the per-pixel and overall mean and standard deviation of readable training images."""
    pixel = col("pixel").cast("int")
    # Most pixels are zero and do not affect the sums. Keep position 0 to count the images.
    pixel_sums = (
        images.filter(in_split(TRAIN) & is_readable())
        .select(posexplode("pixels").alias("position", "pixel"))
        .filter((pixel > 0) | (col("position") == 0))
        .groupBy("position")
        .agg(
            F.count("*").alias("images"),
            F.sum(pixel).cast("decimal(28,0)").alias("total"),
            F.sum(pixel * pixel).cast("decimal(28,0)").alias("squares"),
        )
    )
    image_count = F.max("images")
    map_entry = struct("position", struct("total", "squares"))
    summary = pixel_sums.agg(
        image_count.alias("images"),
        map_from_entries(collect_list(map_entry)).alias("by_position"),
        struct(
            *_mean_and_stddev(
                image_count * NUM_PIXELS, F.sum("total"), F.sum("squares")
            )
        ).alias("overall"),
    )
    all_positions = explode(sequence(lit(0), lit(NUM_PIXELS - 1)))
    positions = summary.filter(col("images") > 0).withColumn("position", all_positions)
    position_sums = try_element_at("by_position", "position")
    total, sum_sq = (
        coalesce(position_sums[name], lit(0)) for name in ("total", "squares")
    )
    return positions.select(
        "position",
        "images",
        *_mean_and_stddev(col("images"), total, sum_sq),
        col("overall.mean").alias("overall_mean"),
        col("overall.stddev").alias("overall_stddev"),
    )
