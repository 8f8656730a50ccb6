"""Node CPU metrics, derived from counters of CPU seconds per core and mode."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, row_number, try_divide, when

from reelgauge.functions.numbers import floor_to, is_finite
from reelgauge.functions.times import HOUR, MINUTE, SECOND, from_micros, to_micros
from reelgauge.operators.counters import counter_rates, counter_increases
from reelgauge.operators.series import lookback_cutoff
from reelgauge.plans.monitoring.dashboard import (
    CPU_LABELS,
    SCRAPE_GAP_THRESHOLD,
    PANEL_RANGE,
    RATE_WINDOW,
    REFRESH_INTERVAL,
    SCALING_TARGET_PCT,
)

_CORE_KEY = ("instance", "cpu")


def filter_idle_samples(samples: DataFrame) -> DataFrame:
    """Return the idle counter samples, from which utilisation is derived."""
    return samples.filter(col("mode") == "idle")


def compute_idle_increases(samples: DataFrame) -> DataFrame:
    """Compute idle seconds (`rise`) and elapsed `seconds` between consecutive samples per core."""
    increases = counter_increases(filter_idle_samples(samples), _CORE_KEY)
    return increases.withColumn("seconds", (col("at") - col("prev_at")) / SECOND)


def busy_pct() -> Column:
    """Return an aggregate over `compute_idle_increases` for the percentage of non-idle time."""
    return 100 - 100 * F.sum("rise") / F.sum("seconds")


def compute_counter_increases(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase since its previous sample, flagging reboots as resets."""
    return counter_increases(samples, CPU_LABELS).select(
        *CPU_LABELS,
        from_micros(col("at")).alias("ts"),
        col("rise").alias("increase"),
        ((col("at") - col("prev_at")) / SECOND).alias("elapsed_s"),
        "is_reset",
    )


def compute_series_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's observed rate over the trailing five minutes at every refresh."""
    return counter_rates(samples, CPU_LABELS, RATE_WINDOW, REFRESH_INTERVAL)


def utilisation_aggregates() -> list[Column]:
    """Return aggregates for core count and mean utilisation over the per-core idle `rate`."""
    return [count("*").alias("cores"), (100 - 100 * avg("rate")).alias("cpu_pct")]


def compute_utilisation(samples: DataFrame) -> DataFrame:
    """Compute the CPU panel: utilisation per node and refresh `t`, from extrapolated rates."""
    rates = counter_rates(
        filter_idle_samples(samples),
        _CORE_KEY,
        RATE_WINDOW,
        REFRESH_INTERVAL,
        extrapolate=True,
    )
    return rates.groupBy("instance", "t").agg(*utilisation_aggregates())


def compute_recent_utilisation(
    samples: DataFrame, time_range: int = PANEL_RANGE
) -> DataFrame:
    """Compute the CPU panel's default view: the `time_range` ending at the latest sample."""
    recent_samples = samples.filter(
        col("ts") > lookback_cutoff(samples, time_range + RATE_WINDOW)
    )
    in_range = col("t").between(
        lookback_cutoff(samples, time_range), lookback_cutoff(samples, 0)
    )
    return compute_utilisation(recent_samples).filter(in_range)


def aggregate_hourly_by_mode(samples: DataFrame) -> DataFrame:
    """Sum CPU seconds per node, hour and mode, bucketing each increase by its later sample."""
    hour = from_micros(floor_to(col("at"), HOUR)).alias("hour_start")
    increases = counter_increases(samples, CPU_LABELS)
    mode_totals = increases.groupBy("instance", hour, "mode").agg(
        F.sum("rise").alias("cpu_seconds")
    )
    hourly_total = F.sum("cpu_seconds").over(
        Window.partitionBy("instance", "hour_start")
    )
    return mode_totals.withColumn("share", try_divide("cpu_seconds", hourly_total))


def find_busy_episodes(
    samples: DataFrame, threshold_pct: float = SCALING_TARGET_PCT
) -> DataFrame:
    """Find runs of consecutive minutes in which a node's utilisation exceeded the threshold.

    Sample pairs more than a rate window apart are too coarse to use, and a minute without data
    ends an episode. The window function processes only one row per node and busy minute.
    """
    busy_minutes = (
        compute_idle_increases(samples)
        .filter(col("at") - col("prev_at") <= RATE_WINDOW)
        .groupBy("instance", floor_to(col("at"), MINUTE).alias("minute"))
        .agg(F.round(busy_pct(), 6).alias("pct"))
        .filter(col("pct") > threshold_pct)
    )
    # Gaps and islands: minute minus row number is constant across consecutive minutes.
    row_num = (
        row_number()
        .over(Window.partitionBy("instance").orderBy("minute"))
        .cast("bigint")
    )
    return (
        busy_minutes.withColumn("episode", col("minute") - row_num * MINUTE)
        .groupBy("instance", "episode")
        .agg(
            from_micros(F.min("minute")).alias("first_minute"),
            from_micros(F.max("minute")).alias("last_minute"),
            count("*").alias("minutes"),
            F.max("pct").alias("peak_pct"),
        )
        .drop("episode")
    )


def find_scrape_gaps(
    samples: DataFrame, gap_threshold: int = SCRAPE_GAP_THRESHOLD
) -> DataFrame:
    """Find gaps between consecutive scrapes of a node, flagging those with a staleness marker.

    No gap fits inside a time bucket as wide as the threshold, so samples are pre-aggregated across
    all of a node's series to the first and last scrape and staleness marker per bucket.
    """
    sample_time, value = col("at"), col("value")
    seen_at = when(is_finite(value), sample_time)
    stale_at = when(isnan(value), sample_time)
    buckets = (
        samples.withColumn("at", to_micros(col("ts")))
        .groupBy("instance", floor_to(sample_time, gap_threshold).alias("slot"))
        .agg(
            F.min(seen_at).alias("first_seen"),
            F.max(seen_at).alias("last_seen"),
            F.min(stale_at).alias("first_mark"),
            F.max(stale_at).alias("last_mark"),
        )
    )
    node_window = Window.partitionBy("instance").orderBy("slot")
    preceding = node_window.rowsBetween(Window.unboundedPreceding, -1)
    with_previous = buckets.withColumns(
        {
            "start": F.max("last_seen").over(preceding),
            "past_mark": F.max("last_mark").over(preceding),
        }
    )
    start, end = col("start"), col("first_seen")
    has_stale_marker = (col("past_mark") > start) | (col("first_mark") < end)
    return with_previous.filter(end - start > gap_threshold).select(
        "instance",
        from_micros(start).alias("last_seen"),
        from_micros(end).alias("next_seen"),
        ((end - start) / SECOND).alias("gap_s"),
        has_stale_marker.eqNullSafe(True).alias("marked_stale"),
    )
