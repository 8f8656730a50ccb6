"""The five standard reports on rated movies. Ties are broken by id, title and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count, desc

from reelgauge.functions.means import rounded_mean
from reelgauge.operators.means import exact_means, is_above_mean
from reelgauge.operators.ranking import top_n, top_n_per_group
from reelgauge.plans.movies.cleaning import DECADE_COUNT, decade, explode_genres

# Minimum vote count for a movie to appear in each report.
GENRE_WINNER_MIN_VOTES = 10_000
TOP_RATED_MIN_VOTES = 50_000
CLASSIC_MIN_VOTES = 100_000


def _tie_break() -> list[Column]:
    return [asc_nulls_last(name) for name in ("movie_id", "title", "year")]


def ranking_order() -> list[Column]:
    """Return the sort order for rankings: score, then vote count (descending), then tie-breakers."""
    return [desc("rating_score"), desc("rating_count"), *_tie_break()]


def rating_aggregates() -> list[Column]:
    """Return aggregates for the movie count and exact mean score, rounded to two decimal places."""
    return [
        count("*").alias("cnt"),
        rounded_mean(col("rating_score"), 2).alias("avg_rating"),
    ]


def get_top_genres(rated: DataFrame, n: int = 15) -> DataFrame:
    """Return the top `n` genres by movie count."""
    genre_stats_df = explode_genres(rated).groupBy("genre").agg(*rating_aggregates())
    return top_n(genre_stats_df, [desc("cnt"), "genre"], n)


def get_top_rated(
    rated: DataFrame, n: int = 10, min_votes: int = TOP_RATED_MIN_VOTES
) -> DataFrame:
    """Return the top `n` movies with at least `min_votes` votes."""
    candidates_df = rated.filter(col("rating_count") >= min_votes)
    projected_df = candidates_df.select(
        "movie_id", "title", "year", "rating_score", "rating_count"
    )
    return top_n(projected_df, ranking_order(), n)


def trend_by_decade(rated: DataFrame) -> DataFrame:
    """Compute the movie count and mean score per decade, oldest first."""
    # The limit never drops a row. It lets Spark sort the small result without a second shuffle.
    return (
        rated.groupBy(decade())
        .agg(*rating_aggregates())
        .orderBy("decade")
        .limit(DECADE_COUNT)
    )


def get_top_movie_per_genre(
    rated: DataFrame, n: int = 15, min_votes: int = GENRE_WINNER_MIN_VOTES
) -> DataFrame:
    """Find each genre's top movie with at least `min_votes` votes; return the `n` highest-scoring."""
    candidates_df = explode_genres(rated.filter(col("rating_count") >= min_votes))
    top_per_genre_df = top_n_per_group(candidates_df, ["genre"], ranking_order(), 1)
    projected_df = top_per_genre_df.select(
        "genre", "movie_id", "title", "rating_score", "rating_count"
    )
    return top_n(projected_df, [desc("rating_score"), "genre"], n)


def get_top_classics(
    rated: DataFrame, n: int = 10, min_votes: int = CLASSIC_MIN_VOTES
) -> DataFrame:
    """Return the top `n` movies with at least `min_votes` votes that score above their decade's mean.

    The mean covers all rated movies of the decade, regardless of vote count.
    """
    score = col("rating_score")
    decade_means_df = exact_means(
        rated.select(decade(), score), "decade", "rating_score"
    )
    decade_means_df = decade_means_df.withColumn("decade_avg", F.round("mean", 2))
    candidates_df = rated.filter(col("rating_count") >= min_votes).select("*", decade())
    # Rated movies span at most `DECADE_COUNT` decades, which bounds the broadcast size.
    above_mean_df = candidates_df.join(broadcast(decade_means_df), "decade").filter(
        is_above_mean(score)
    )
    projected_df = above_mean_df.select(
        "movie_id", "title", "year", "rating_score", "decade_avg"
    )
    return top_n(projected_df, [score.desc(), *_tie_break()], n)
