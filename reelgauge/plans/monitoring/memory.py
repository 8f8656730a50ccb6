"""Pod memory metrics, derived from the working-set bytes gauge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc,
    avg,
    col,
    desc,
    element_at,
    lag,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    row_number,
    size,
    struct,
)

from reelgauge.functions.numbers import floor_to
from reelgauge.functions.times import HOUR, from_micros, seconds_between
from reelgauge.operators.gauges import current_samples, resample_gauge, gauge_spans
from reelgauge.operators.ranking import top_n, top_n_per_group
from reelgauge.operators.series import finite_samples, group_into_blocks
from reelgauge.plans.monitoring.dashboard import (
    APP_NAMESPACE,
    LIMITS_MIB,
    LOOKBACK,
    MEMORY_LABELS,
    MIB,
    REFRESH_INTERVAL,
    WATCHED_NAMESPACES,
)


def _is_pod_in(*namespaces: str) -> Column:
    """Match pods in `namespaces`, excluding system cgroups (series without a pod name)."""
    return col("namespace").isin(*namespaces) & (col("pod") != "")


def _memory_desc_order() -> list[Column]:
    return [desc("memory_mib"), asc("pod")]


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample of each active series within the table's last five minutes."""
    return current_samples(samples, MEMORY_LABELS, LOOKBACK)


def get_top_pods(
    samples: DataFrame, n: int = 10, namespaces: Sequence[str] = WATCHED_NAMESPACES
) -> DataFrame:
    """Return the memory panel: the top `n` watched pods, summing active series by pod name."""
    latest = current_samples(samples, MEMORY_LABELS, LOOKBACK, _is_pod_in(*namespaces))
    pods = latest.groupBy("pod").agg((F.sum("value") / MIB).alias("memory_mib"))
    return top_n(pods, _memory_desc_order(), n)


def get_top_pods_over_time(
    samples: DataFrame, n: int = 10, namespaces: Sequence[str] = WATCHED_NAMESPACES
) -> DataFrame:
    """Return the top `n` watched pods by memory usage at every refresh `t`."""
    spans = gauge_spans(
        samples.filter(_is_pod_in(*namespaces)), MEMORY_LABELS, LOOKBACK
    )
    pods = resample_gauge(spans, "pod", REFRESH_INTERVAL).withColumn(
        "memory_mib", col("total") / MIB
    )
    ranked = top_n_per_group(pods, ["t"], _memory_desc_order(), n)
    return ranked.select("t", "position", "pod", "memory_mib")


def aggregate_hourly_memory(samples: DataFrame) -> DataFrame:
    """Compute min, mean, max and last value per container and hour, across nodes and restarts."""
    container_key = ["namespace", "pod", "container"]
    # Deduplicate before filling nulls: null and empty labels identify different series.
    blocks = group_into_blocks(finite_samples(samples), MEMORY_LABELS).fillna(
        "", container_key
    )
    hour = from_micros(floor_to(col("block"), HOUR)).alias("hour_start")
    values = col("points.value")
    count = F.sum(size("points"))
    total = F.sum(aggregate(values, lit(0.0), lambda acc, value: acc + value))
    return blocks.groupBy(*container_key, hour).agg(
        count.alias("samples"),
        F.min(array_min(values)).alias("min_bytes"),
        (total / count).alias("mean_bytes"),
        F.max(array_max(values)).alias("max_bytes"),
        F.max(element_at("points", -1))["value"].alias("last_bytes"),
    )


def compare_usage_to_limits(samples: DataFrame) -> DataFrame:
    """Report each application container's memory limit, peak, first peak time and mean usage."""
    has_limit = _is_pod_in(APP_NAMESPACE) & col("container").isin(*LIMITS_MIB)
    limits = map_from_arrays(lit(list(LIMITS_MIB)), lit(list(LIMITS_MIB.values())))
    limit = limits[col("container")]
    peak = F.max("value") / MIB
    by_container = (
        finite_samples(samples.filter(has_limit)).distinct().groupBy("pod", "container")
    )
    return by_container.agg(
        limit.alias("limit_mib"),
        peak.alias("peak_mib"),
        min_by("ts", struct(-col("value"), "ts")).alias("peak_ts"),
        (avg("value") / MIB).alias("mean_mib"),
        (peak / limit).alias("peak_share"),
    )


def detect_restarts(samples: DataFrame) -> DataFrame:
    """Detect container restarts, with the gap in samples and the memory usage before each.

    Each (node, cgroup) pair in which a container appears is one run. Samples are aggregated to one
    row per run before the window function sorts them.
    """
    container_key = ["namespace", "pod", "container"]
    container_samples = finite_samples(samples).filter(
        "namespace != '' AND pod != '' AND container != ''"
    )
    run_stats = struct(
        F.max("ts").alias("last_seen"),
        (max_by("value", "ts") / MIB).alias("last_mib"),
        (F.max("value") / MIB).alias("peak_mib"),
    )
    runs = container_samples.groupBy(*MEMORY_LABELS).agg(
        F.min("ts").alias("start"), run_stats.alias("ending")
    )
    window = Window.partitionBy(*container_key).orderBy("start", "instance", "cgroup")
    numbered_runs = runs.withColumns(
        {"before": lag("ending").over(window), "life": row_number().over(window)}
    )
    return numbered_runs.filter("life > 1").select(
        *container_key,
        (col("life") - 1).cast("bigint").alias("restart_no"),
        col("start").alias("restarted_at"),
        "before.last_seen",
        seconds_between(col("before.last_seen"), col("start")).alias("gap_s"),
        "before.last_mib",
        "before.peak_mib",
    )
