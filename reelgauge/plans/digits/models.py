"""Model persistence and batch inference for trained classifiers."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelgauge.functions.arrays import argmax
from reelgauge.plans.digits import linear
from reelgauge.plans.digits.images import NUM_CLASSES
from reelgauge.plans.digits.packing import (
    SMALL_BATCH_CONF,
    slice_batches,
    pack_images,
    to_pixel_matrix,
)
from reelgauge.session import Batches, lent_settings
from reelgauge.sources.tables import write_table


def save_model(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Save model weights as a single-row Parquet table, overwriting any existing model."""
    write_table(spark.createDataFrame(pa.table({"weights": [weights]})), path)


def load_model(spark: SparkSession, path: str) -> np.ndarray:
    """Load the weights written by `save_model`."""
    return spark.read.parquet(path).toArrow()["weights"][0].values.to_numpy()


def _score_batches(model: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        chunk_probs = [
            linear.probabilities(model, to_pixel_matrix(chunk))
            for chunk in slice_batches([batch])
        ]
        values = np.concatenate(chunk_probs).ravel()
        null_mask = batch["pixels"].is_null()
        offsets = (
            np.append(0, np.cumsum(~null_mask.to_numpy(zero_copy_only=False)))
            * NUM_CLASSES
        )
        probabilities = pa.ListArray.from_arrays(offsets, values, mask=null_mask)
        yield batch.drop_columns("pixels").append_column("probabilities", probabilities)


def score_packed(packed: DataFrame, model: np.ndarray | None) -> DataFrame:
    """Return the ID, label, `predicted` digit and class `probabilities` for each packed image.

    The last two are null for unreadable images, and for all images if `model` is None.
    """
    images = packed.select("image_id", "label", "pixels")
    if model is None:
        scored = images.withColumn("probabilities", lit(None).cast("array<double>"))
    else:
        schema = "image_id bigint, label int, probabilities array<double>"
        scored = images.mapInArrow(partial(_score_batches, model), schema)
    predicted = argmax(col("probabilities")).alias("predicted")
    return scored.select("image_id", "label", predicted, "probabilities")


def score_images(images: DataFrame, model: np.ndarray | None) -> DataFrame:
    """Pack raw images and score them with `score_packed`."""
    return score_packed(pack_images(images), model)


def write_predictions(
    images: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score images with the model at `model_path` and overwrite the table at `output_path`."""
    spark = images.sparkSession
    with lent_settings(spark, SMALL_BATCH_CONF):
        return write_table(
            score_images(images, load_model(spark, model_path)), output_path
        )
