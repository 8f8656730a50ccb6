"""Spark session set-up and helpers for sizing jobs from the session's resources."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Input and output type of a `mapInArrow` function.
Batches = Iterator[pa.RecordBatch]

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A larger codegen cache avoids recompiling the same plans when a session runs many reports.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_CREDENTIALS_FROM_ENVIRONMENT = (
    "software.amazon.awssdk.auth.credentials.EnvironmentVariableCredentialsProvider"
)


def get_object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Build S3A settings for any S3-compatible store from the standard AWS environment variables.

    Credentials are never copied into the Spark configuration, where they would leak into event
    logs. Each process reads them from its own environment.
    """
    settings = {}
    if endpoint := environment.get("AWS_ENDPOINT_URL"):
        settings["endpoint"] = endpoint
        settings["connection.ssl.enabled"] = "true"
        settings["path.style.access"] = "false"
    if region := environment.get("AWS_REGION"):
        settings["endpoint.region"] = region
    if environment.get("AWS_ACCESS_KEY_ID"):
        settings["aws.credentials.provider"] = _CREDENTIALS_FROM_ENVIRONMENT
    return {f"spark.hadoop.fs.s3a.{name}": value for name, value in settings.items()}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults; master and resources come from `spark-submit`."""
    config = {**_DEFAULTS, **get_object_store_settings(os.environ), **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def lent_settings(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for any settings not already set on the session."""
    missing_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    try:
        for name in missing_keys:
            spark.conf.set(name, defaults[name])
        yield
    finally:
        for name in missing_keys:
            spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def executor_count(spark: SparkSession) -> int:
    """Return the current number of executors, or 0 if everything runs in the driver process."""
    return len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()) - 1


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive execution cannot size, such as stateful ones.

    Uses `spark.sql.shuffle.partitions` if set explicitly. Otherwise uses one task per core, with
    Spark's default shuffle partition count as the minimum on a cluster.
    """
    config_key = "spark.sql.shuffle.partitions"
    if configured := spark.conf.get(config_key, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, int(spark.conf.get(config_key)))


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
