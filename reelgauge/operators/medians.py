"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, shiftright

from reelgauge.operators.ranking import number_rows


def summary_stats_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id: str
) -> DataFrame:
    """Return `count`, `min`, `median`, `mean` and `max` of the non-null values in each group.

    Spark's built-in `median` collects a group's values in a single task. This instead ranks all
    values with one range-partitioned sort and joins to look up each group's two middle ranks.
    `row_id` breaks ties so that long runs of equal values can be split across partitions.
    """
    sort_cols = [*keys, value_col, row_id]
    ranked = number_rows(
        df.filter(col(value_col).isNotNull()).select(*sort_cols), sort_cols, "rank"
    )
    group_stats = ranked.groupBy(*keys).agg(
        count("*").alias("count"),
        F.min(value_col).alias("min"),
        avg(value_col).alias("mean"),
        F.max(value_col).alias("max"),
        (F.min("rank") + F.max("rank")).alias("twice_middle"),
    )
    twice_middle = col("twice_middle")
    middle_ranks = array(shiftright(twice_middle, 1), shiftright(twice_middle + 1, 1))
    middle_rows = group_stats.withColumn("rank", explode(middle_ranks))
    return (
        middle_rows.join(ranked.select("rank", value_col), "rank")
        .groupBy(*keys, "count", "min", "mean", "max")
        .agg(avg(value_col).alias("median"))
        .select(*keys, "count", "min", "median", "mean", "max")
    )
