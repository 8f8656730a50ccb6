"""Column profiling. Each profile scans its input once and returns one row per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelgauge.functions.text import is_blank
from reelgauge.operators import sketches


def _unpivot_column_stats(
    df: DataFrame,
    columns: Sequence[str],
    build_stats: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the statistics of all columns in one wide row, then unpivot to one row per column."""

    def build_profile(column: str) -> Column:
        stats = [value.alias(name) for name, value in build_stats(column).items()]
        return struct(lit(column).alias("column_name"), *stats)

    profiles = df.select(array(*map(build_profile, columns)).alias("profiles"))
    return profiles.select(inline_outer("profiles"))


def _count_and_sketch(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[Column], sketches.Measure],
) -> DataFrame:
    """Return one row with each column's estimate as `<name>` and its count as `<name>_count`."""
    estimates = {name: build_sketch(col(name)) for name in columns}
    counts = {f"{name}_count": sketches.count(name) for name in columns}
    return sketches.summarise(df, [], estimates | counts)


def missing_ratio(
    df: DataFrame, sentinels: Mapping[str, object] | None = None
) -> DataFrame:
    """Return the count and ratio of missing values (null, blank or sentinel) per column."""
    dtypes, sentinels = dict(df.dtypes), sentinels or {}

    def build_stats(name: str) -> dict[str, Column]:
        value = col(name)
        is_missing = is_blank(value) if dtypes[name] == "string" else value.isNull()
        if name in sentinels:
            is_missing = is_missing | (value == sentinels[name])
        missing_count = count_if(is_missing)
        return {
            "missing_rows": missing_count,
            "missing_ratio": F.round(try_divide(missing_count, count("*")), 4),
        }

    return _unpivot_column_stats(df, df.columns, build_stats)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of the non-null values."""

    def build_stats(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        return {
            "cnt": count(value),
            "mean": avg(value),
            "stddev": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return _unpivot_column_stats(df, columns, build_stats)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each column's exact count and approximate percentiles, named `p<percent>`."""

    def build_stats(name: str) -> dict[str, Column]:
        estimates = {
            f"p{percent}": col(name)[index] for index, percent in enumerate(percents)
        }
        return {"cnt": col(f"{name}_count"), **estimates}

    summary = _count_and_sketch(
        df, columns, lambda value: sketches.percentiles(value, percents)
    )
    return _unpivot_column_stats(summary, columns, build_stats)


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact count and approximate distinct count of non-blank strings per column."""

    def build_stats(name: str) -> dict[str, Column]:
        return {"present_rows": col(f"{name}_count"), "approx_distinct": col(name)}

    hashed_cols = {
        name: when(~is_blank(col(name)), xxhash64(name)) for name in df.columns
    }
    summary = _count_and_sketch(
        df.withColumns(hashed_cols), df.columns, sketches.distinct_estimate
    )
    return _unpivot_column_stats(summary, df.columns, build_stats)
