"""Latest timings, speedups and summary statistics per benchmark suite."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    format_string,
    lit,
    regexp_extract,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from reelgauge.functions.times import from_micros
from reelgauge.operators.medians import summary_stats_per_group
from reelgauge.plans.timings.log import parse_results
from reelgauge.sources.keyed import KeyedTable

CACHED_ENGINE = "cached"
UNKNOWN_EXECUTORS = -1


def _parse_complete_results(log_lines: DataFrame) -> DataFrame:
    return parse_results(log_lines).dropna(subset=["engine", "executors"])


def open_result_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of latest timings per suite and configuration.

    The table is stored as a single JSON directory so that other tools can read it.
    """
    schema = "suite string, result_key string, seconds double, ts timestamp_ntz, line_id bigint"
    keys = ["suite", "result_key"]
    order_by = ["ts", "line_id"]
    return KeyedTable(spark, path, schema, keys, order_by, file_format="json", fan_in=1)


def _merge(store: KeyedTable, timings: DataFrame) -> None:
    """Upsert timings. `result_key` is the engine for local runs, otherwise e.g. 'spark_exec2'."""
    executors = col("executors")
    suffix = when(executors > 0, format_string("_exec%d", executors)).otherwise("")
    key = concat("engine", suffix)
    seconds = F.round("seconds", 3)
    updates = timings.withColumns({"result_key": key, "seconds": seconds})
    store.upsert(updates.select("suite", "result_key", "seconds", "ts", "line_id"))


def merge_results(store: KeyedTable, log_lines: DataFrame) -> None:
    """Parse a batch of log lines and upsert the timings into the store."""
    _merge(store, _parse_complete_results(log_lines))


def record_timings(store: KeyedTable, suite: str, timings: DataFrame) -> None:
    """Upsert Spark timings (`executors`, `seconds`) with the current timestamp."""
    metadata_columns = {
        "suite": lit(suite),
        "engine": lit("spark"),
        "ts": from_micros(unix_micros(current_timestamp())),
        "line_id": lit(None).cast("bigint"),
    }
    _merge(store, timings.withColumns(metadata_columns))


def read_spark_timings(store: KeyedTable, suite: str) -> DataFrame:
    """Read a suite's stored Spark timings as (`executors`, `seconds`) rows."""
    key = col("result_key")
    spark_timings = store.read().filter(
        (col("suite") == suite) & key.rlike(r"\Aspark(_exec[0-9]+)?\z")
    )
    executors = zeroifnull(regexp_extract(key, "[0-9]+", 0).try_cast("int"))
    return spark_timings.select(executors.alias("executors"), "seconds")


def compute_speedups(log_lines: DataFrame) -> DataFrame:
    """Return each suite's latest local, one-executor and two-executor timings, and the speedup.

    Missing timings default to 0. The speedup from one executor to two is null if either of those
    timings is missing.
    """

    def latest_seconds(executors: int) -> Column:
        timing = when(col("executors") == executors, struct("ts", "line_id", "seconds"))
        return coalesce(F.max(timing)["seconds"], lit(0.0))

    by_suite = _parse_complete_results(log_lines).groupBy("suite")
    timings = by_suite.agg(
        latest_seconds(0).alias("local_s"),
        latest_seconds(1).alias("exec1_s"),
        latest_seconds(2).alias("exec2_s"),
    )
    speedup = when(col("exec1_s") > 0, try_divide("exec1_s", "exec2_s"))
    return timings.withColumn("speedup", speedup)


def compute_timing_stats(log_lines: DataFrame) -> DataFrame:
    """Compute timing count, min, exact median, mean and max per suite, engine and executor count."""
    group_keys = ["suite", "engine", "executors"]
    timings = (
        parse_results(log_lines).select(*group_keys, "seconds", "line_id").distinct()
    )
    with_defaults = timings.fillna(
        {"engine": CACHED_ENGINE, "executors": UNKNOWN_EXECUTORS}
    )
    stats = summary_stats_per_group(
        with_defaults, group_keys, "seconds", row_id="line_id"
    )
    return stats.toDF(*group_keys, "timings", "min_s", "median_s", "mean_s", "max_s")
