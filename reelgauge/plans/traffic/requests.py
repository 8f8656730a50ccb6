"""Request log transformations. Records may be redelivered as exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelgauge.functions.times import HOUR, floor_time, seconds_between
from reelgauge.operators import sketches
from reelgauge.operators.distinct import partial_id_counts
from reelgauge.operators.gauges import (
    join_gauge_as_of,
    gauge_spans,
    estimate_sweep_partitions,
)
from reelgauge.plans.monitoring.dashboard import (
    APP_NAMESPACE,
    LOOKBACK,
    MEMORY_LABELS,
    MIB,
)

# The paths that the site's API serves.
ENDPOINTS = ("/api/compute", "/api/ping", "/api/visits", "/api/info")


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct rows of `request_id` and `columns`, deduplicating map-side before shuffling."""
    return requests.select("request_id", *columns).distinct()


def compute_partial_counts(
    requests: DataFrame, keys: list[Column | str], *aggregates: Column
) -> DataFrame:
    """Compute partial distinct request counts, several rows per group, for `count_requests`."""
    return partial_id_counts(requests, "request_id", keys, *aggregates)


def count_requests(condition: Column | None = None) -> Column:
    """Sum the counts from `compute_partial_counts`, optionally filtered by a condition on keys."""
    partial_count = (
        col("ids") if condition is None else when(condition, col("ids")).otherwise(0)
    )
    return F.sum(partial_count)


def is_ok() -> Column:
    """Check for a 2xx status. A null status (no response) counts as a failure."""
    return col("status").between(200, 299).eqNullSafe(True)


def _hour_start() -> Column:
    return floor_time(col("ts"), HOUR).alias("hour_start")


def count_late_and_duplicate_records(requests: DataFrame) -> DataFrame:
    """Count late and duplicate records per hour to show the potential error in streaming counts."""
    delay = col("delay_s")
    counts = compute_partial_counts(
        requests.withColumn("delay_s", seconds_between(col("ts"), col("logged_at"))),
        [_hour_start(), (delay > 5).alias("over_5s"), (delay > 3600).alias("over_1h")],
        count("*").alias("records"),
        F.max(delay).alias("delay_s"),
    )
    return counts.groupBy("hour_start").agg(
        count_requests().alias("requests"),
        (F.sum("records") - count_requests()).alias("repeats"),
        count_requests(col("over_5s")).alias("late_5s"),
        count_requests(col("over_1h")).alias("late_1h"),
        F.max(delay).alias("max_delay_s"),
    )


def compute_hourly_latency(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate latency percentiles and the exact maximum per endpoint and hour."""
    latency = col("latency_ms")
    keys = ["hour_start", "url_path"]
    timed_requests = requests.filter(
        col("url_path").isin(*ENDPOINTS) & latency.isNotNull()
    )
    measures = {
        "requests": sketches.count(latency),
        "estimates": sketches.percentiles(latency, percentiles),
        "max_ms": sketches.maximum(latency),
    }
    hourly_stats = sketches.summarise(
        deduplicate_requests(timed_requests, "url_path", _hour_start(), latency),
        keys,
        measures,
    )
    percentile_columns = [
        col("estimates")[index].cast("int").alias(f"p{percentile}_ms")
        for index, percentile in enumerate(percentiles)
    ]
    return hourly_stats.select(
        "url_path", "hour_start", "requests", *percentile_columns, "max_ms"
    )


def with_pod_memory(requests: DataFrame, memory_samples: DataFrame) -> DataFrame:
    """As-of join each served request to its pod's memory usage, which is null if unknown."""
    served_requests = deduplicate_requests(
        requests.filter(col("served_by") != ""), "ts", "served_by", "latency_ms"
    )
    pod_samples = memory_samples.filter(
        (col("namespace") == APP_NAMESPACE) & (col("pod") != "")
    )
    num_partitions = estimate_sweep_partitions(requests, pod_samples)
    spans = gauge_spans(
        pod_samples, MEMORY_LABELS, LOOKBACK, num_partitions
    ).withColumnRenamed("pod", "served_by")
    return join_gauge_as_of(served_requests, spans, "served_by", num_partitions).select(
        *served_requests.columns, (col("total") / MIB).alias("memory_mib")
    )
