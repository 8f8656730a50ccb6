"""Top-N, latest row per key and global row numbering. Sort orders should end in a tie-breaker."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from reelgauge.functions.arrays import numeric_array_literal
from reelgauge.sources.scratch import materialise

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row's index within its partition in the low 33 bits.
_ROW_BITS = 33


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top `n` rows with a leading 1-based `position`. Tasks emit at most `n` rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `position`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each group to `n`
    rows per task before the shuffle, so skewed groups are not a bottleneck.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order_by` descending with nulls last.

    The remaining columns break ties. Each task emits only one row per key; see `top_n_per_group`.
    """
    tie_breakers = [name for name in df.columns if name not in {*keys, *order_by}]
    descending_order = [desc(name) for name in (*order_by, *tie_breakers)]
    return top_n_per_group(df, keys, descending_order, 1).drop("position")


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Assign consecutive row numbers from 1 without moving all rows to a single partition.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the sizes of the
    preceding partitions. The sorted rows are materialised first: range boundaries are sampled, so
    a second sort, or recomputation after executor loss, could partition them differently.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    materialised = materialise(sorted_df, "numbered")
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(materialised.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_array = numeric_array_literal(offsets, "bigint")
    index_in_partition = col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return materialised.withColumn(
        output_col, get(offset_array, partition_id) + index_in_partition
    )
