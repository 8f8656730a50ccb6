"""Build the typed, cleaned and rated DataFrames shared by all reports from raw movie records.

A movie is kept if its year is valid, and rated if its score is above zero: the catalogue
uses 0 for a movie with too few votes. Records are not deduplicated here.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from reelgauge.functions.means import rounded_mean
from reelgauge.functions.numbers import truncate_to
from reelgauge.functions.text import is_blank
from reelgauge.operators.cleaning import (
    UNKNOWN,
    fill_missing,
    parse_number,
    parse_numbers,
    explode_delimited,
)
from reelgauge.sources.tables import write_table

log = logging.getLogger(__name__)

# Valid release year range, inclusive.
FIRST_YEAR, LAST_YEAR = 1920, 2025
DECADE_COUNT = LAST_YEAR // 10 - FIRST_YEAR // 10 + 1

# The catalogue's usual raw score value for an unrated movie.
_UNRATED_TEXT = "0.0"

_FILTERED_TYPES = {"year": "int", "rating_score": "double"}
_COUNT_TYPES = {"rating_count": "bigint", "collect_count": "bigint"}
NUMBER_TYPES = _FILTERED_TYPES | _COUNT_TYPES
# Default values for nulls in string columns.
TEXT_DEFAULTS = {
    "genres": UNKNOWN,
    "countries": UNKNOWN,
    "directors": UNKNOWN,
    "summary": "",
}


def has_valid_year() -> Column:
    """Return whether a typed movie's year is within the valid range."""
    return col("year").between(FIRST_YEAR, LAST_YEAR)


def is_rated() -> Column:
    """Return whether a typed movie has a valid year and a positive score."""
    return has_valid_year() & (col("rating_score") > 0)


def positive_score_or_null() -> Column:
    """Return the score if it is positive, otherwise null."""
    return when(col("rating_score") > 0, col("rating_score"))


def decade() -> Column:
    """Return the year truncated to its decade."""
    return truncate_to(col("year"), 10).alias("decade")


def _fill_value() -> Column:
    return coalesce(rounded_mean(positive_score_or_null(), 2), lit(0.0))


def cast_movies(raw_df: DataFrame) -> DataFrame:
    """Cast year, score and both counts to numeric types; malformed values become null."""
    return parse_numbers(
        parse_numbers(raw_df, _FILTERED_TYPES, pinned=True), _COUNT_TYPES
    )


def filter_rated_movies(typed_df: DataFrame) -> DataFrame:
    """Return the movies used in reports: those with a valid year and a positive score."""
    return typed_df.filter(is_rated())


def parse_rated_movies(raw_df: DataFrame) -> DataFrame:
    """Parse the rated movies. Most raw records are unrated and are filtered out before casting."""
    may_be_rated = (col("rating_score") != _UNRATED_TEXT) & col("year").isNotNull()
    return filter_rated_movies(cast_movies(raw_df.filter(may_be_rated)))


def explode_genres(movies_df: DataFrame) -> DataFrame:
    """Explode `genres` into one row per movie and `genre`."""
    return explode_delimited(movies_df, "genres", "genre")


def build_cast_report(raw_df: DataFrame) -> DataFrame:
    """Cast the numeric columns and count each record's non-blank failures in `failed_casts`."""
    cast_exprs = {
        f"typed_{name}": parse_number(name, data_type)
        for name, data_type in NUMBER_TYPES.items()
    }
    failure_flags = [
        (~is_blank(col(name)) & col(f"typed_{name}").isNull()).cast("int")
        for name in NUMBER_TYPES
    ]
    return raw_df.withColumns(cast_exprs).select(
        "movie_id",
        *[col(f"typed_{name}").alias(name) for name in NUMBER_TYPES],
        sum(failure_flags).alias("failed_casts"),
    )


def clean_movies(typed_df: DataFrame, fill_value: float | None = None) -> DataFrame:
    """Keep movies with a valid year, fill null strings with defaults and add `rating_filled`.

    A null or zero score is imputed with the mean of all positive scores, regardless of year,
    rounded to two decimal places. Pass `fill_value` if that mean is already computed.
    """
    mean_score = (
        typed_df.agg(_fill_value()).scalar() if fill_value is None else lit(fill_value)
    )
    imputed_score = fill_missing(col("rating_score"), mean_score)
    return (
        typed_df.filter(has_valid_year())
        .fillna(TEXT_DEFAULTS)
        .withColumn("rating_filled", imputed_score)
    )


def compute_cleaning_stats(typed_df: DataFrame) -> DataFrame:
    """Return one row with the raw, kept, dropped and rated row counts and the fill value."""
    raw_count = count("*")
    kept_count = count_if(has_valid_year())
    return typed_df.agg(
        raw_count.alias("raw_rows"),
        kept_count.alias("kept_rows"),
        (raw_count - kept_count).alias("dropped_rows"),
        count_if(is_rated()).alias("rated_rows"),
        _fill_value().alias("mean_rating"),
    )


def write_clean_table(typed_df: DataFrame, stats_df: DataFrame, path: str) -> DataFrame:
    """Log the `compute_cleaning_stats` result, overwrite the cleaned table and return its rows."""
    stats = stats_df.first()
    log.info(
        "cleaning: %d rows read, %d kept, %d dropped, %d rated; fill value %.2f", *stats
    )
    return write_table(clean_movies(typed_df, stats["mean_rating"]), path)


def quarantine_rejects(raw_df: DataFrame, path: str) -> DataFrame:
    """Write raw records to `path` in one pass, partitioned by `outcome` (accepted or rejected).

    Returns the rejected records, each with the `reason` its year failed validation.
    """
    year = col("typed_year")
    reason = (
        when(is_blank(col("year")), "missing")
        .when(year.isNull(), "malformed")
        .when(year < FIRST_YEAR, "too_early")
        .when(year > LAST_YEAR, "too_late")
    )
    classified_df = (
        raw_df.withColumn("typed_year", parse_number("year", NUMBER_TYPES["year"]))
        .select(*raw_df.columns, reason.alias("reason"))
        .withColumn(
            "outcome", when(col("reason").isNull(), "accepted").otherwise("rejected")
        )
    )
    written_df = write_table(classified_df, path, partition_by="outcome")
    return written_df.filter(col("outcome") == "rejected").drop("outcome")


def register_views(typed_df: DataFrame) -> None:
    """Register the temp views `all_movies` (cleaned), `movies` (rated) and `movies_genre`."""
    cleaned_df = clean_movies(typed_df)
    rated_df = filter_rated_movies(cleaned_df)
    views = {
        "all_movies": cleaned_df,
        "movies": rated_df,
        "movies_genre": explode_genres(rated_df),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
