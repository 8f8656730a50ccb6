"""Mix sources to target weights using Poisson resampling.

Each document appears a Poisson-distributed number of times, with its source's repetition rate as
the mean. Sampling uses a hash of the document, so no ranking within a source is needed. For
documents with unique ids, the result is deterministic across retries and clusters.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exp,
    explode,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelgauge.llm.text import text_or_empty
from reelgauge.operators.joins import MAX_HOT_KEYS, join_skewed
from reelgauge.session import get_task_count
from reelgauge.sources.scratch import materialise, release
from reelgauge.sources.tables import create_local_df

# Maximum number of sources whose rates are broadcast. Above this, a shuffle join is used.
_MAX_BROADCAST_SOURCES = 100_000
# An id with more rows than this is a hot key, and its rows must not all share one sampling hash.
_SKEW_THRESHOLD_ROWS = 100
# Sources with a higher repetition rate are repartitioned across all tasks before replication.
_HIGH_RATE = 8
_COPIES_PER_RUN = 256


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) / float(2**52)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`.

    `mean` must be positive. The PMF is computed in log space because its first terms underflow
    when the mean is large.
    """
    # Beyond this count, the CDF is indistinguishable from 1 in double precision.
    max_count = ceil(mean + 9 * sqrt(mean) + 16)

    def make_state(log_mass: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), cdf.alias("below"), count.alias("count")
        )

    def update_state(acc: Column, next_count: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_mass"])
        count = when(cdf < probability, next_count).otherwise(acc["count"])
        return make_state(acc["log_mass"] + log(mean / next_count), cdf, count)

    initial_state = make_state(-mean, lit(0.0), lit(0).cast("bigint"))
    return aggregate(sequence(lit(1), max_count), initial_state, update_state)["count"]


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the row `count`, `size`, `target_share` and repetition `rate` of each `source`.

    Size is in code points, plus one end marker per document. The mix is `epochs` times the size of
    the corpus. Shares are `weights` normalised over the sources present; a source without a weight
    gets a share of zero. Without `weights`, shares are proportional to size to the power
    `smoothing`, where 1 keeps the natural shares and 0 makes them uniform. A null source is treated
    like any other source.
    """
    if not all(
        0 <= value < math.inf
        for value in (epochs, smoothing, *(weights or {}).values())
    ):
        raise ValueError(
            "weights, smoothing and epochs must be finite and not negative"
        )
    sizes = docs.groupBy("source").agg(
        F.count("*").alias("count"), F.sum(length(text_or_empty()) + 1).alias("size")
    )
    sizes = materialise(sizes, "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", float(smoothing)))
    else:
        weights_df = create_local_df(
            docs.sparkSession, list(weights.items()), "name string, weight double"
        )
        weighted = sizes.join(weights_df, col("source").eqNullSafe(col("name")), "left")
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = coalesce(try_divide("weight", lit(total_weight)), lit(0.0))
    rate = share * (epochs * (total_size or 0)) / col("size")
    rates = weighted.select(
        *sizes.columns, share.alias("target_share"), rate.alias("rate")
    )
    rates = materialise(rates, "source-rates")
    release(sizes)
    return rates


def _with_sampling_hash(docs: DataFrame, seed: int) -> DataFrame:
    """Return each row as a `document` struct, with its `source` and the sampling hash `draw`.

    Rows with the same hash are all dropped together or all sent to the same tasks. The hottest ids
    are therefore salted with the row position; other ids have too few rows to matter.
    """
    id_hash = xxhash64("doc_id").alias("id_hash")
    hot_keys = docs.groupBy(id_hash).count().filter(col("count") > _SKEW_THRESHOLD_ROWS)
    top_hot_keys = broadcast(
        hot_keys.orderBy(desc("count"), "id_hash").limit(MAX_HOT_KEYS)
    )
    rows = docs.select(
        id_hash, "doc_id", "text", "source", struct("*").alias("document")
    )
    salt = when(col("count").isNotNull(), monotonically_increasing_id())
    sampling_hash = xxhash64(lit(seed), "doc_id", text_or_empty(), salt).alias("draw")
    return rows.join(top_hot_keys, "id_hash", "left").select(
        "document", "source", sampling_hash
    )


def _replicate(docs_with_rates: DataFrame, max_rate: float) -> DataFrame:
    """Sample each row's number of `copies` at its `rate` and return one row per `copy`.

    A small source with a large share occupies few partitions, whose tasks would write that entire
    share. To avoid this skew, runs of its copies are repartitioned first. The result is unaffected.
    """
    with_counts = docs_with_rates.withColumn(
        "copies", poisson_quantile(_hash_to_uniform(col("draw")), col("rate"))
    )
    run_starts = when(
        col("copies") > 0, sequence(lit(1), "copies", lit(_COPIES_PER_RUN))
    )
    runs = with_counts.withColumn("first", explode(run_starts))
    is_high_rate = col("rate") > _HIGH_RATE
    if max_rate > _HIGH_RATE:
        repartitioned = runs.filter(is_high_rate).repartition(
            get_task_count(docs_with_rates.sparkSession), "draw", "first"
        )
        runs = runs.filter(~is_high_rate).union(repartitioned)
    run_end = least("copies", col("first") + _COPIES_PER_RUN - 1)
    return runs.withColumn("copy", explode(sequence("first", run_end)))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate `docs` at the `rates` from `source_rates`, and globally shuffle the copies.

    The original row is nested in the `document` struct to avoid column name collisions. The other
    columns are the 1-based `copy` index, the number of `copies`, the source's `target_share` and
    `rate`, and the `shuffle_key` that orders all rows within and across partitions.

    A source meets its target in expectation, and documents with zero copies are dropped. Sampling
    depends on the seed, the `doc_id` and the full text, null or not, so a few duplicate rows are
    replicated identically. If over 100 rows share an id or have a null id, their input position is
    also hashed, so they are sampled independently and distributed across all tasks. Empty input
    produces empty output.
    """
    join_key = struct("source").alias("key")
    rows = _with_sampling_hash(docs, seed).select(join_key, "draw", "document")
    positive_rates = rates.filter("rate > 0").select(join_key, "target_share", "rate")
    num_sources, max_rate = positive_rates.agg(
        F.count("*"), zeroifnull(F.max("rate"))
    ).first()
    if num_sources <= _MAX_BROADCAST_SOURCES:
        docs_with_rates = rows.join(broadcast(positive_rates), "key")
    else:
        sizes = rates.select(join_key, "count")
        docs_with_rates = join_skewed(
            rows, positive_rates, "key", sizes=sizes, spread_by=["draw"]
        )

    copies = _replicate(docs_with_rates, max_rate)
    shuffle_key = _hash_to_uniform(xxhash64("draw", "copy")).alias("shuffle_key")
    mixed = copies.select(
        "document", "copy", "copies", "target_share", "rate", shuffle_key
    )
    # The keys are uniform, so equal-width ranges give a global sort without a sampling pass.
    num_partitions = get_task_count(docs.sparkSession)
    range_partitioned = mixed.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return range_partitioned.sortWithinPartitions("shuffle_key")
