"""Movie job entry points over the `movies_raw` and `object_uploads` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelgauge.operators.batches import split_by_time
from reelgauge.operators.profile import approx_cardinality
from reelgauge.plans.movies import (
    breakdowns,
    cleaning,
    deliveries,
    directors,
    profile,
    reports,
)
from reelgauge.plans.movies.benchmark import time_report
from reelgauge.plans.movies.catalogue import Catalogue
from reelgauge.plans.movies.rating_model import impute_ratings
from reelgauge.sources.csv import read_csv, write_csv
from reelgauge.sources.scratch import resolve_output_path
from reelgauge.sources.tables import MOVIE_COLUMNS, read_table, write_table


def _read_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies_raw")


def _read_typed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_movies(_read_raw_movies(spark, data_dir))


def _read_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_rated_movies(_read_raw_movies(spark, data_dir))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_uploads")


def movie_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest CSV deliveries into one typed table, flagging malformed records."""
    movies_df = cleaning.cast_movies(
        deliveries.parse_latest_deliveries(_read_uploads(spark, data_dir))
    )
    return write_table(
        movies_df, resolve_output_path(spark, output_dir, "ingested_movies")
    )


def movie_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw movies as quoted multi-line CSV and read them back."""
    path = resolve_output_path(spark, output_dir, "movies_csv")
    write_csv(_read_raw_movies(spark, data_dir), path)
    return read_csv(spark, path, MOVIE_COLUMNS)


def movie_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, malformed, kept and rated records per CSV delivery."""
    return deliveries.compute_delivery_quality(_read_uploads(spark, data_dir))


def movie_catalog_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Load the catalogue, upsert all deliveries in batches split by upload time, and return it."""
    catalogue = Catalogue(spark, resolve_output_path(spark, output_dir, "catalogue"))
    catalogue.load_initial(_read_raw_movies(spark, data_dir))
    for batch_df in split_by_time(
        _read_uploads(spark, data_dir), "put_at", num_batches
    ):
        catalogue.merge_deliveries(batch_df)
    return catalogue.movies.read().drop("put_at")


def movie_typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the four numeric columns and count the failed casts per record."""
    return cleaning.build_cast_report(_read_raw_movies(spark, data_dir))


def movie_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the movies with a valid year, imputing missing scores and filling null strings."""
    typed_df = _read_typed_movies(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "cleaned_movies")
    return cleaning.write_clean_table(
        typed_df, cleaning.compute_cleaning_stats(typed_df), path
    )


def movie_drop_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, kept, dropped and rated row counts and the score used for imputation."""
    return cleaning.compute_cleaning_stats(_read_typed_movies(spark, data_dir))


def movie_reject_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records dropped by cleaning, each with its rejection reason."""
    path = resolve_output_path(spark, output_dir, "screened_movies")
    rejected_df = cleaning.quarantine_rejects(_read_raw_movies(spark, data_dir), path)
    return rejected_df.select(
        "movie_id", "title", col("year").alias("year_text"), "reason"
    )


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rated movie and genre, and register the movie views for ad hoc SQL."""
    cleaning.register_views(_read_typed_movies(spark, data_dir))
    output_cols = ["movie_id", "title", "year", "rating_score", "rating_count", "genre"]
    return spark.table("movies_genre").select(output_cols)


def movie_missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of missing values per column."""
    return profile.profile_missing_values(_read_typed_movies(spark, data_dir))


def movie_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max per numeric column of the cleaned movies."""
    return profile.summarise_numeric_columns(
        cleaning.clean_movies(_read_typed_movies(spark, data_dir))
    )


def movie_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile per numeric column of the rated movies."""
    return profile.estimate_quantiles(_read_rated_movies(spark, data_dir))


def movie_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return approx_cardinality(_read_raw_movies(spark, data_dir))


def imputation_effect_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed scores per decade and report their effect on the mean."""
    return profile.compute_imputation_effect(
        cleaning.clean_movies(_read_typed_movies(spark, data_dir))
    )


def rating_impute_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing scores with model predictions and log the held-out error."""
    return impute_ratings(
        _read_typed_movies(spark, data_dir),
        resolve_output_path(spark, output_dir, "estimates"),
    )


def genre_stats_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common genres with their mean scores."""
    return reports.get_top_genres(_read_rated_movies(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies with at least 50,000 votes."""
    return reports.get_top_rated(_read_rated_movies(spark, data_dir))


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rated movie count and mean score per decade."""
    return reports.trend_by_decade(_read_rated_movies(spark, data_dir))


def best_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each genre's top movie with at least 10,000 votes and return the 15 highest-scoring."""
    return reports.get_top_movie_per_genre(_read_rated_movies(spark, data_dir))


def classics_above_decade_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies with at least 100,000 votes that score above their decade's mean."""
    return reports.get_top_classics(_read_rated_movies(spark, data_dir))


def decade_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the decade report from the latest CSV deliveries, timing it end to end."""
    return time_report(
        spark,
        lambda: deliveries.build_latest_decade_report(_read_uploads(spark, data_dir)),
    ).report


def genre_decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of movies and mean score per decade."""
    return breakdowns.aggregate_genres_by_decade(_read_rated_movies(spark, data_dir))


def country_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rated movie count and mean score per production country and genre."""
    return breakdowns.aggregate_genres_by_country(_read_rated_movies(spark, data_dir))


def rating_vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distribution within each vote count bucket."""
    return breakdowns.compute_score_histogram(_read_rated_movies(spark, data_dir))


def summary_top_words_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words in each genre's plot summaries."""
    return breakdowns.get_top_words_by_genre(_read_rated_movies(spark, data_dir))


def top_movies_per_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's top 3 movies, rated movie count and mean score."""
    return directors.get_top_movies_per_director(_read_rated_movies(spark, data_dir))


def above_director_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that score above the mean of all movies with the same `directors` string."""
    return directors.filter_above_director_mean(_read_rated_movies(spark, data_dir))


def director_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directors into connected components linked by co-directed movies."""
    return directors.collaboration_groups(_read_raw_movies(spark, data_dir))
