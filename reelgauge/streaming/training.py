"""Streaming progress metrics for training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelgauge.plans.training.losses import STEP_KEY, bad_steps
from reelgauge.plans.training.runs import steps_per_epoch
from reelgauge.streaming.live import DeduplicatedStreamingSum


class EpochProgress(DeduplicatedStreamingSum):
    """Logged step count, mean loss and completion status per training run and epoch."""

    schema = "train_run_id bigint, epoch int, steps bigint, bad_steps bigint, total_loss double"
    keys = ("train_run_id", "epoch")

    def __init__(self, spark: SparkSession, path: str, runs: DataFrame):
        super().__init__(spark, path)
        self._expected = runs.select(
            "train_run_id", steps_per_epoch().alias("expected_steps")
        )

    def records(self, stream: DataFrame) -> DataFrame:
        return stream.select(*STEP_KEY, "loss")

    def sums(self) -> dict[str, Column]:
        return {
            "steps": count("*"),
            "bad_steps": bad_steps(),
            "total_loss": F.sum("loss"),
        }

    def read(self) -> DataFrame:
        epochs = super().read().join(self._expected, "train_run_id", "left")
        steps = col("steps")
        mean_loss = when(col("bad_steps") == 0, col("total_loss") / steps).alias(
            "mean_loss"
        )
        is_complete = steps.eqNullSafe(col("expected_steps")).alias("is_complete")
        return epochs.select(
            *self.keys, steps, mean_loss, "expected_steps", is_complete
        )
