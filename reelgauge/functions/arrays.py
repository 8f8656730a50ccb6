"""Numeric array functions: validation, standardisation and class scores."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    exp,
    forall,
    get,
    lit,
    log,
    size,
    split,
    transform,
)

from reelgauge.functions.numbers import is_finite


def is_finite_array(values: Column, length: int) -> Column:
    """Check that the array has exactly `length` values, none of them null, NaN or infinite."""
    return ((size(values) == length) & forall(values, is_finite)).eqNullSafe(True)


def is_byte_array(values: Column, length: int) -> Column:
    """Check that a smallint array has exactly `length` non-null values from 0 to 255."""
    # `array_contains` returns null, not false, for an absent value if the array contains a null.
    # Unlike `forall`, it supports codegen, which matters for arrays of hundreds of values.
    has_no_nulls = ~array_contains(values, lit(-1).cast("smallint"))
    in_range = (array_min(values) >= 0) & (array_max(values) <= 255)
    return ((size(values) == length) & has_no_nulls & in_range).eqNullSafe(True)


def numeric_array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a non-empty numeric array literal, avoiding the JVM call per element of `lit`."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def standardise_bytes(values: Column, mean: float, stddev: float) -> Column:
    """Compute `(value / 255 - mean) / stddev` as floats. The array must pass `is_byte_array`."""
    lookup_table = numeric_array_literal(
        [(value / 255 - mean) / stddev for value in range(256)], "float"
    )
    return transform(values, lambda value: get(lookup_table, value))


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on a tie."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def cross_entropy(scores: Column, label: Column) -> Column:
    """Compute softmax cross-entropy from logits, subtracting the maximum to avoid overflow."""
    max_score = array_max(scores).cast("double")
    sum_exp = aggregate(
        scores, lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    return log(sum_exp) + (max_score - get(scores, label))
