"""Compare values with their exact group mean, regardless of magnitude or row order.

Each double is converted to a decimal via its string representation. Mantissas are summed per
base-10 exponent, then rescaled to the group's largest exponent, keeping 20 decimal places.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    lit,
    split,
    struct,
)

_DIGITS_TYPE = "decimal(27,20)"
_SUM_TYPE = "decimal(37,20)"


def _mantissa_and_exponent(value: Column) -> tuple[Column, Column]:
    parts = split(value.cast("string"), "E")
    return parts[0].cast(_DIGITS_TYPE), coalesce(get(parts, 1).cast("int"), lit(0))


def _scale_by_power_of_ten(
    mantissa: Column, exponent: Column, data_type: str = _SUM_TYPE
) -> Column:
    return concat_ws("E", mantissa, exponent).cast(data_type)


def exact_means(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the `count`, `mean` and a `rounded_up` flag per key. Values must be positive."""
    mantissa, exponent = _mantissa_and_exponent(col(value_col))
    by_exponent = df.groupBy(key_col, exponent.alias("power"))
    partial_sums = by_exponent.agg(
        count("*").alias("count"), F.sum(mantissa).alias("digits")
    )
    groups = partial_sums.groupBy(key_col).agg(
        F.sum("count").alias("count"),
        F.max("power").alias("top"),
        collect_list(struct("digits", "power")).alias("sums"),
    )

    def add_rescaled(acc: Column, part: Column) -> Column:
        return (
            acc + _scale_by_power_of_ten(part["digits"], part["power"] - col("top"))
        ).cast(_SUM_TYPE)

    exact_mean = aggregate("sums", lit(0).cast(_SUM_TYPE), add_rescaled) / col("count")
    nearest_double = _scale_by_power_of_ten(col("exact"), col("top"), "double")
    mantissa, exponent = _mantissa_and_exponent(col("mean"))
    rounded_up = _scale_by_power_of_ten(mantissa, exponent - col("top")) > col("exact")
    means = groups.withColumn("exact", exact_mean).withColumn("mean", nearest_double)
    return means.select(key_col, "count", "mean", rounded_up.alias("rounded_up"))


def is_above_mean(value: Column) -> Column:
    """Return whether a value strictly exceeds the exact mean. Requires a join to `exact_means`."""
    return (value > col("mean")) | (value == col("mean")) & col("rounded_up")
