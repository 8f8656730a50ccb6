"""Skew and range joins that Spark would otherwise run in a single task or as a nested loop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from reelgauge.functions.numbers import overlapping_grid_cells, floor_to
from reelgauge.sources.scratch import materialise

# Maximum number of keys to salt, which bounds the broadcast size. Any remaining key holds less
# than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 20_000
_MAX_SALT_BUCKETS = 4_096


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
    lane_rows: int = ROWS_PER_SALT,
    hot_keys: int = MAX_HOT_KEYS,
    spread_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, `lane`, to both sides for use alongside `keys` in a join or window.

    When a key has more than `lane_rows` rows, its `rows` are spread across salt buckets and its
    `lookup` rows are replicated to each bucket. Other keys use one bucket. To reuse existing row
    counts, pass the keys and their `count` as `sizes`. The salt is derived from the `spread_by`
    columns, or from all columns by default.
    """
    if sizes is None:
        sizes = rows.groupBy(*keys).count()
    required_buckets = least(
        ceil(col("count") / lane_rows), lit(_MAX_SALT_BUCKETS)
    ).alias("lanes")
    skewed_keys = sizes.filter(col("count") > lane_rows).orderBy(desc("count"), *keys)
    bucket_counts = broadcast(
        skewed_keys.limit(hot_keys).select(*keys, required_buckets)
    )
    num_buckets = coalesce("lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(bucket_counts, list(keys), "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )

    # Adding the partition id spreads identical rows. Unlike a random salt, it is stable on retry.
    row_hash = F.hash(*(spread_by or rows.columns)).cast("bigint")
    row_salt = pmod(row_hash + spark_partition_id(), num_buckets)
    return add_salt(rows, row_salt), add_salt(
        lookup, explode(sequence(lit(0), num_buckets - 1))
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, **salt_options
) -> DataFrame:
    """Inner join skewed `rows` to a lookup table of any size, salting hot keys.

    `salt_options` are passed to `salt_hot_keys`.
    """
    rows, lookup = salt_hot_keys(rows, lookup, [key], **salt_options)
    return rows.join(lookup, [key, "lane"]).drop("lane")


def with_group_aggregates(
    rows: DataFrame, key: str, *aggregates: Column, **salt_options
) -> DataFrame:
    """Add group-level `aggregates` to each row with a non-null `key`.

    A window function would process each group in a single task. Instead, groups are aggregated
    first and joined back, using their row counts to decide which keys to salt.
    """
    groups = materialise(
        rows.groupBy(key).agg(count("*").alias("count"), *aggregates), "groups"
    )
    sizes = groups.select(key, "count")
    return join_skewed(rows, groups.drop("count"), key, sizes=sizes, **salt_options)


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_range: tuple[str, str],
    right_range: tuple[str, str],
    cell_width: int,
) -> DataFrame:
    """Join rows with equal keys whose integer ranges overlap (each starts before the other ends).

    Ranges are exploded into the grid cells they cover and equi-joined on key and cell, which
    partitions hot keys by time. To avoid duplicates, a pair is kept only in its first shared cell.
    """

    def explode_cells(df: DataFrame, bounds: tuple[str, str]) -> DataFrame:
        cells = overlapping_grid_cells(least(*bounds), greatest(*bounds), cell_width)
        return df.withColumn("cell", explode(cells))

    (left_start, left_end), (right_start, right_end) = left_range, right_range
    overlaps = (col(left_start) < col(right_end)) & (col(right_start) < col(left_end))
    first_shared_cell = floor_to(
        greatest(least(*left_range), least(*right_range)), cell_width
    )
    candidates = explode_cells(left, left_range).join(
        explode_cells(right, right_range), [*keys, "cell"]
    )
    return candidates.filter(overlaps & (col("cell") == first_shared_cell)).drop("cell")
