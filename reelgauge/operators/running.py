"""Skew-resistant running sums over time, with support for exact retraction of values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    struct,
    zeroifnull,
)

from reelgauge.functions.numbers import floor_to

_BAND_BITS = 40
_LOWEST_BAND = -25


def _band_unit() -> Column:
    return F.pow(lit(2.0), col("band") * _BAND_BITS)


def with_magnitude_bands(df: DataFrame, value_col: str) -> DataFrame:
    """Add a finite double's magnitude `band` and its value in decimal `units` of that band.

    In a running sum of doubles, one very large value causes precision loss that persists even
    after it is subtracted. Decimal units within a band add and cancel exactly.
    """
    band = coalesce(floor(log2(F.abs(value_col)) / _BAND_BITS), lit(0))
    banded = df.withColumn("band", greatest(band, lit(_LOWEST_BAND)))
    return banded.withColumn(
        "units", (col(value_col) / _band_unit()).cast("decimal(28,15)")
    )


def sum_bands() -> Column:
    """Return the total across bands as a double. Expects one row of `units` per `band`."""
    return F.sum(col("units").cast("double") * _band_unit())


def cumulative_sums(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], bucket_width: int
) -> DataFrame:
    """Replace each of `value_cols` with its cumulative sum per key, up to and including `at`.

    Windows are partitioned by time bucket and offset by the total of all preceding buckets. Keys
    must not be null, and null values are treated as 0.
    """
    bucket_keys = [*keys, "cell"]
    bucketed = df.withColumn("cell", floor_to(col("at"), bucket_width))
    totals = bucketed.groupBy(*bucket_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *[F.sum(name).over(prior_buckets).alias(name) for name in value_cols]
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("at")
    sums = {
        name: zeroifnull(col("carried")[name])
        + zeroifnull(F.sum(name).over(bucket_window))
        for name in value_cols
    }
    with_offsets = bucketed.join(
        totals.select(*bucket_keys, offsets.alias("carried")), bucket_keys
    )
    return with_offsets.withColumns(sums).select(*df.columns)
