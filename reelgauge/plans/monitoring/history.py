"""Metric retention: raw samples for two days, and hourly memory rollups for longer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, replace

from reelgauge.plans.monitoring.dashboard import RETENTION
from reelgauge.plans.monitoring.memory import aggregate_hourly_memory
from reelgauge.sources.samples import SampleStore
from reelgauge.sources.tables import overwrite_partitions, create_local_df

log = logging.getLogger(__name__)

_SCHEMA = (
    "metric string, instance string, cpu string, mode string, namespace string, pod string, "
    "container string, cgroup string, ts timestamp_ntz, value double"
)


def open_metric_store(
    spark: SparkSession, path: str, retention: int = RETENTION
) -> SampleStore:
    """Open the raw sample store shared by all metrics. Labels that a metric lacks are null."""
    return SampleStore(spark, path, _SCHEMA, retention)


def merge_samples(store: SampleStore, metric: str, samples: DataFrame) -> None:
    """Merge a batch for one metric, including staleness markers, and expire old samples."""
    with_metric = samples.withColumn("metric", lit(metric))
    empty_df = create_local_df(samples.sparkSession, [], _SCHEMA)
    batch = empty_df.unionByName(with_metric, allowMissingColumns=True)
    store.merge(batch, scope=col("metric") == metric)


def log_expired_files(store: SampleStore) -> None:
    """Log expired files from earlier runs. A run deletes only the files it wrote."""
    for path in store.files.unused():
        log.warning("no longer part of the sample store, and safe to delete: %s", path)


def summarise_store(samples: DataFrame) -> DataFrame:
    """Summarise the stored samples per metric, node and day."""
    return samples.groupBy(
        "metric", "instance", col("ts").cast("date").alias("day")
    ).agg(
        count("*").alias("samples"),
        count_if(isnan("value")).alias("stale_marks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def roll_up_memory(samples: DataFrame, path: str) -> DataFrame:
    """Overwrite the hourly partitions covered by `samples` and return the full rollup table."""
    rollup = aggregate_hourly_memory(samples)
    hour = replace(col("hour_start").cast("string").substr(1, 13), lit(" "), lit("T"))
    return overwrite_partitions(rollup.withColumn("hour", hour), path, "hour").drop(
        "hour"
    )
