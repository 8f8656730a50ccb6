"""Benchmarks for the decade report. Every timing is logged as a `PERF_RESULT` line."""

import logging
from collections.abc import Callable
from functools import partial
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from reelgauge.plans.movies.cleaning import parse_rated_movies, cast_movies
from reelgauge.plans.movies.reports import trend_by_decade
from reelgauge.plans.timings.log import format_result_line
from reelgauge.plans.timings.results import (
    record_timings,
    open_result_store,
    read_spark_timings,
)
from reelgauge.session import executor_count
from reelgauge.sources.csv import read_csv
from reelgauge.sources.scratch import cached
from reelgauge.sources.tables import MOVIE_COLUMNS, create_local_df

log = logging.getLogger(__name__)

SUITE = "decade_report"


class TimedReport(NamedTuple):
    """A report and its timing. `executors` is 0 in local mode, or None if it changed mid-run."""

    report: DataFrame
    seconds: float
    executors: int | None


def _run_timed(
    spark: SparkSession, build: Callable[[], DataFrame], engine: str | None
) -> TimedReport:
    initial_executors = executor_count(spark)
    start_time = perf_counter()
    report = build().toArrow()
    seconds = perf_counter() - start_time
    executors = (
        initial_executors if executor_count(spark) == initial_executors else None
    )
    log.info(format_result_line(seconds, executors, engine))
    return TimedReport(spark.createDataFrame(report), seconds, executors)


def load_movie_files(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read movies from a CSV file or directory and cast the columns to their types."""
    return cast_movies(read_csv(spark, csv_path, MOVIE_COLUMNS))


def _build_csv_report(spark: SparkSession, csv_path: str) -> DataFrame:
    return trend_by_decade(parse_rated_movies(read_csv(spark, csv_path, MOVIE_COLUMNS)))


def time_report(spark: SparkSession, build: Callable[[], DataFrame]) -> TimedReport:
    """Time a decade report end to end, including planning, loading and collecting the result."""
    return _run_timed(spark, build, engine="spark")


def time_csv_report(spark: SparkSession, csv_path: str) -> DataFrame:
    """Time and return the decade report for a CSV file or directory."""
    return time_report(spark, partial(_build_csv_report, spark, csv_path)).report


def time_cached_report(rated: DataFrame) -> float:
    """Return the decade report's runtime in seconds with the rated movies already cached."""
    with cached(rated.select("year", "rating_score")) as cached_df:
        cached_df.count()
        return _run_timed(
            rated.sparkSession, partial(trend_by_decade, cached_df), engine=None
        ).seconds


def measure_scaling(spark: SparkSession, csv_path: str, results_path: str) -> DataFrame:
    """Time loading and reporting at the current executor count, and compare with previous runs.

    Submit the job once per executor count with the same `results_path`. The result contains the
    latest `seconds` for each count (0 is local mode) and the `speedup` over the single-executor
    baseline, once that has been measured. `rated_rows` is populated only for this run.
    """
    timing = time_report(spark, partial(_build_csv_report, spark, csv_path))
    if timing.executors is None:
        raise RuntimeError(
            "executors came or went during the run, so its timing is not stored"
        )
    store = open_result_store(spark, results_path)
    timing_rows = [(timing.executors, timing.seconds)]
    record_timings(
        store,
        SUITE,
        create_local_df(spark, timing_rows, "executors int, seconds double"),
    )

    stored_timings = read_spark_timings(store, SUITE)
    baseline_seconds = stored_timings.filter("executors = 1").select("seconds").scalar()
    rated_rows = timing.report.agg(coalesce(F.sum("cnt"), lit(0))).scalar()
    return stored_timings.select(
        "executors",
        when(col("executors") == timing.executors, rated_rows).alias("rated_rows"),
        "seconds",
        try_divide(baseline_seconds, "seconds").alias("speedup"),
    )
