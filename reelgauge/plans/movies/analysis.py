"""End-to-end movie analysis pipeline, from CSV files to report tables."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number

from reelgauge.plans.movies import cleaning, profile, reports
from reelgauge.plans.movies.benchmark import load_movie_files, time_cached_report
from reelgauge.session import run_concurrently
from reelgauge.sources.scratch import materialise, release
from reelgauge.sources.tables import write_table

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5
_PREVIEW_WIDTH = 30


class _Section(NamedTuple):
    """SQL expressions that map a report's columns to the overview schema."""

    label: str
    n: str
    value: str


_SECTIONS = {
    "movie_missing_ratio": _Section("column_name", "missing_rows", "missing_ratio"),
    "movie_drop_accounting": _Section("'kept'", "kept_rows", "mean_rating"),
    "movie_numeric_summary": _Section("column_name", "cnt", "mean"),
    "genre_stats_top15": _Section("genre", "cnt", "avg_rating"),
    "top_rated_movies": _Section("title", "rating_count", "rating_score"),
    "decade_trend": _Section("decade", "cnt", "avg_rating"),
    "best_movie_per_genre": _Section("genre", "rating_count", "rating_score"),
    "classics_above_decade_avg": _Section("title", "year", "decade_avg"),
}


def _log_preview(typed: DataFrame) -> None:
    preview = typed.limit(_PREVIEW_ROWS).toPandas()
    log.info("schema:\n%s", typed.schema.treeString())
    log.info(
        "first rows:\n%s", preview.to_string(index=False, max_colwidth=_PREVIEW_WIDTH)
    )


def _to_overview_rows(name: str, report: DataFrame) -> DataFrame:
    section = _SECTIONS[name]
    label = expr(section.label).cast("string")
    # Reports have at most 15 rows, so an unpartitioned window is safe.
    row_num = row_number().over(Window.orderBy(label))
    return report.select(
        lit(name).alias("section"),
        (col("position") if "position" in report.columns else row_num).alias(
            "position"
        ),
        label.alias("label"),
        expr(section.n).cast("bigint").alias("n"),
        expr(section.value).alias("value"),
    )


def analyse_movies(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Write `cleaned` and `reports/<name>` under `output_dir`, overwriting any previous output.

    Returns an overview with one row per report row. The CSV is parsed once and staged as Parquet,
    so reports benefit from column pruning and parallel reads even if the CSV is a single file.
    """
    typed = materialise(load_movie_files(spark, csv_path), "typed-movies")
    _log_preview(typed)

    def write_report(name: str, report: DataFrame) -> DataFrame:
        return write_table(report, f"{output_dir}/reports/{name}")

    cleaning_stats = write_report(
        "movie_drop_accounting", cleaning.compute_cleaning_stats(typed)
    )
    cleaned = cleaning.write_clean_table(typed, cleaning_stats, f"{output_dir}/cleaned")
    rated = cleaning.filter_rated_movies(cleaned)
    pending_reports = {
        "movie_missing_ratio": profile.profile_missing_values(typed),
        "movie_numeric_summary": profile.summarise_numeric_columns(cleaned),
        "genre_stats_top15": reports.get_top_genres(rated),
        "top_rated_movies": reports.get_top_rated(rated),
        "decade_trend": reports.trend_by_decade(rated),
        "best_movie_per_genre": reports.get_top_movie_per_genre(rated),
        "classics_above_decade_avg": reports.get_top_classics(rated),
    }
    tables = run_concurrently(
        spark, [partial(write_report, *report) for report in pending_reports.items()]
    )
    release(typed)
    written_reports = {
        "movie_drop_accounting": cleaning_stats,
        **dict(zip(pending_reports, tables)),
    }
    time_cached_report(rated)
    return reduce(
        DataFrame.union,
        [_to_overview_rows(name, written_reports[name]) for name in _SECTIONS],
    )
