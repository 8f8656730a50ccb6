"""Exact distinct counts of integer ids, using bitmaps to avoid shuffling one row per id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, shiftright


def partial_id_counts(
    df: DataFrame, id_col: str, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Return `keys`, `ids` and `aggregates`, where `ids` sums to each group's distinct id count.

    Each row covers 64 consecutive ids as a bitmap, so duplicates set the same bit. Sequential ids
    shrink up to 64-fold before the shuffle, while random ids cost the same as `distinct`. A large
    group spans many rows and is therefore distributed across all tasks.
    """
    bucket = shiftright(id_col, 6)
    bit_position = col(id_col).bitwiseAND(63).cast("int")
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    by_bucket = df.groupBy(*keys, bucket.alias("word"))
    return by_bucket.agg(bit_count(bit_or(bitmask)).alias("ids"), *aggregates).drop(
        "word"
    )
