"""Operators for labelled time series (`labels...`, `ts`, `value`), partitioned into time blocks.

Samples may be out of order or duplicated. No operator processes a whole series in one task:
the unit of work is one block of one series, or 120 samples at a 30-second scrape interval.
Columns named `at`, `*_at`, `block`, `start` and `end` hold microseconds since the Unix epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    size,
    sort_array,
    struct,
)

from reelgauge.functions.numbers import overlapping_grid_cells, is_finite
from reelgauge.functions.times import HOUR, from_micros, to_micros

BLOCK_DURATION = HOUR


def finite_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with finite values, dropping staleness markers and infinities."""
    return samples.filter(is_finite(col("value")))


def group_into_blocks(
    samples: DataFrame, labels: Sequence[str], reach: int = 1
) -> DataFrame:
    """Return one row per series and `block`, with its sorted, deduplicated samples as `points`.

    A point is a struct (`at`, `value`). A block also includes samples less than `reach` before its
    start. Duplicates are removed map-side, and labels are shuffled once per block.
    """
    at = col("at")
    return (
        samples.withColumn("at", to_micros(col("ts")))
        .withColumn(
            "block",
            explode(overlapping_grid_cells(at, at + (reach - 1), BLOCK_DURATION)),
        )
        .groupBy(*labels, "block")
        .agg(sort_array(collect_set(struct("at", "value"))).alias("points"))
    )


def consecutive_point_pairs(blocks: DataFrame) -> DataFrame:
    """Explode `group_into_blocks` output into consecutive (`earlier`, `later`) point pairs.

    `later` is null for the last point in a block.
    """
    next_points = F.slice("points", 2, size("points"))
    pairs = inline(arrays_zip("points", next_points)).alias("earlier", "later")
    return blocks.select("*", pairs).drop("points")


def lookback_cutoff(samples: DataFrame, lookback: int) -> Column:
    """Return the timestamp `lookback` microseconds before the latest sample.

    When used as a filter on `ts`, it is pushed down to the scan, so older row groups are skipped.
    """
    return samples.agg(from_micros(to_micros(F.max("ts")) - lookback)).scalar()
