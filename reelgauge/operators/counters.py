"""Operators for counters: time series that increase monotonically, except for resets to zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    greatest,
    lag,
    least,
    min_by,
    when,
)

from reelgauge.functions.numbers import multiples_between
from reelgauge.functions.times import SECOND, from_micros
from reelgauge.operators.series import (
    BLOCK_DURATION,
    finite_samples,
    group_into_blocks,
    consecutive_point_pairs,
)


def _compute_increases(pairs: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute each pair's increase. A decrease is a reset, so the whole new value counts."""
    prev_value = col("earlier.value")
    value = col("later.value")
    return pairs.filter(col("earlier").isNotNull() & col("later").isNotNull()).select(
        *labels,
        "block",
        col("earlier.at").alias("prev_at"),
        prev_value.alias("prev_value"),
        "later.at",
        when(value < prev_value, value).otherwise(value - prev_value).alias("rise"),
        (value < prev_value).alias("is_reset"),
    )


def counter_increases(samples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the increase between each pair of consecutive finite samples, however far apart.

    Output columns: the labels, `prev_at`, `at`, `rise` and `is_reset`. Pairs that cross block
    boundaries are built from the first and last point of each block.
    """
    blocks = group_into_blocks(finite_samples(samples), labels)
    first = element_at("points", 1)
    last = element_at("points", -1)
    endpoints = blocks.select(
        *labels, "block", first.alias("later"), last.alias("last")
    )
    series_window = Window.partitionBy(*labels).orderBy("block")
    cross_block_pairs = endpoints.withColumn(
        "earlier", lag("last").over(series_window)
    ).drop("last")
    return _compute_increases(
        consecutive_point_pairs(blocks).unionByName(cross_block_pairs), labels
    ).drop("block", "prev_value")


def _extrapolated_rate(window: int) -> Column:
    """Return the per-second rate, extrapolating the increase toward the window boundaries.

    If a boundary is at least 1.1 mean sample intervals away, the series is assumed to start or end
    inside the window, and that side is extended by only half an interval. Backward extrapolation
    never goes past the time at which the counter would have been zero.
    """
    span = col("last_at") - col("first_at")
    num_intervals = col("samples") - 1
    increase = col("increase")
    first_value = col("first_value")

    def limit_extrapolation(gap: Column) -> Column:
        return when(
            10 * gap * num_intervals >= 11 * span, span / num_intervals / 2
        ).otherwise(gap)

    time_to_zero = when(
        (increase > 0) & (first_value >= 0), span * first_value / increase
    )
    start_extension = least(
        limit_extrapolation(col("first_at") - (col("t") - window)), time_to_zero
    )
    end_extension = limit_extrapolation(col("t") - col("last_at"))
    return (
        increase * ((span + start_extension + end_extension) / span) / (window / SECOND)
    )


def counter_rates(
    samples: DataFrame,
    labels: Sequence[str],
    window: int,
    step: int,
    extrapolate: bool = False,
) -> DataFrame:
    """Compute each counter's per-second rate over (t - window, t] at every multiple t of `step`.

    Output columns: the labels, `t`, `samples` and `rate`. A window needs two finite samples. The
    rate is the increase divided by the time between its first and last sample or, with
    `extrapolate`, a Prometheus-style estimate for the whole window.
    """
    increases = _compute_increases(
        consecutive_point_pairs(
            group_into_blocks(finite_samples(samples), labels, reach=window)
        ),
        labels,
    )
    eval_times = multiples_between(
        greatest("at", "block"),
        least(col("prev_at") + window, col("block") + BLOCK_DURATION),
        step,
    )
    # Also grouping by block preserves the partitioning, so the exploded rows are never shuffled.
    windows = (
        increases.withColumn("t", explode(eval_times))
        .groupBy(*labels, "block", "t")
        .agg(
            (count("*") + 1).alias("samples"),
            F.sum("rise").alias("increase"),
            F.min("prev_at").alias("first_at"),
            F.max("at").alias("last_at"),
            min_by("prev_value", "prev_at").alias("first_value"),
        )
    )
    observed_rate = col("increase") / ((col("last_at") - col("first_at")) / SECOND)
    rate = _extrapolated_rate(window) if extrapolate else observed_rate
    return windows.select(
        *labels, from_micros(col("t")).alias("t"), "samples", rate.alias("rate")
    )
