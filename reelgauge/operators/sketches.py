"""Approximate aggregates with bounded memory per group, merged by tree aggregation.

In a plain aggregation, a single task merges all partial sketches for a group, which can be
hundreds of thousands on a large table. `summarise` merges them in two levels instead.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

_MERGE_BRANCHES = 512
_QUANTILE_SKETCH_SIZE = 2_000
_LOG2_NOMINAL_ENTRIES = 14


class Measure(NamedTuple):
    """A partial aggregate (`share`) and the final aggregate that merges the partials (`result`)."""

    share: Column
    result: Callable[[Column], Column]


def count(value: Column | str) -> Measure:
    """Compute the exact count of non-null values."""
    return Measure(F.count(value), lambda counts: coalesce(F.sum(counts), lit(0)))


def maximum(value: Column | str) -> Measure:
    """Compute the exact maximum."""
    return Measure(F.max(value), F.max)


def distinct_estimate(value: Column) -> Measure:
    """Estimate the distinct non-null count: exact up to 16,384 and within about 1% above that.

    The theta sketch retains the smallest hashes, so row order and duplicates do not affect it.
    """
    # The sketch ignores empty strings, so hash the values first to have them counted.
    hashed = when(value.isNotNull(), xxhash64(value))
    return Measure(
        theta_sketch_agg(hashed, _LOG2_NOMINAL_ENTRIES),
        lambda sketches: theta_sketch_estimate(
            theta_union_agg(sketches, _LOG2_NOMINAL_ENTRIES)
        ),
    )


def percentiles(value: Column, percents: Sequence[int]) -> Measure:
    """Estimate percentiles as an array of input values cast to double, or null if there are none.

    Ranks are exact for up to 2,000 values. Above that, the normalised rank error is about 0.15%.
    """

    def merge_and_estimate(sketches: Column) -> Column:
        merged = call_function("kll_merge_agg_double", sketches)
        ranks = lit([percent / 100 for percent in percents])
        has_values = kll_sketch_get_n_double(merged) > 0
        return when(has_values, kll_sketch_get_quantile_double(merged, ranks))

    return Measure(
        kll_sketch_agg_double(value.cast("double"), _QUANTILE_SKETCH_SIZE),
        merge_and_estimate,
    )


def frequent_items(value: Column, n: int, counters: int) -> Measure:
    """Estimate the `n` most frequent values as an array of (`item`, `count`).

    The count error is at most 3.5 / `counters` times the row count. Requires at least one grouping
    key: otherwise an empty task would have to merge zero sketches, which Spark cannot do.
    """

    def merge_and_estimate(sketches: Column) -> Column:
        merged = call_function("approx_top_k_combine", sketches, lit(counters))
        return call_function("approx_top_k_estimate", merged, lit(n))

    return Measure(
        call_function("approx_top_k_accumulate", value, lit(counters)),
        merge_and_estimate,
    )


def summarise(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate the named measures per group. With no keys, always return exactly one row."""
    branch = (spark_partition_id() % _MERGE_BRANCHES).alias("branch")
    partial_aggs = [measure.share.alias(name) for name, measure in measures.items()]
    final_aggs = [
        measure.result(col(name)).alias(name) for name, measure in measures.items()
    ]
    return df.groupBy(*keys, branch).agg(*partial_aggs).groupBy(*keys).agg(*final_aggs)
