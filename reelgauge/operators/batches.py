"""Split a backlog into batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelgauge.functions.times import from_micros, to_micros


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into `num_batches` equal-width ranges of a non-null time column, oldest first.

    Each batch is a range predicate, so storage that is ordered by time is read only once.
    """
    if num_batches < 1:
        raise ValueError("batches must be at least 1")
    ts = col(time_col)
    min_ts, max_ts = df.agg(to_micros(F.min(ts)), to_micros(F.max(ts))).first()
    if min_ts is None:
        return []
    split_points = [
        min_ts + (max_ts + 1 - min_ts) * index // num_batches
        for index in range(num_batches + 1)
    ]
    bounds = [from_micros(lit(point)) for point in split_points]
    return [df.filter((ts >= start) & (ts < end)) for start, end in pairwise(bounds)]
