"""Rated movies broken down by genre, decade, country and votes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from reelgauge.functions.text import words
from reelgauge.operators.cleaning import split_delimited, explode_delimited
from reelgauge.operators.ranking import top_n_per_group
from reelgauge.plans.movies.cleaning import decade, explode_genres
from reelgauge.plans.movies.reports import (
    CLASSIC_MIN_VOTES,
    GENRE_WINNER_MIN_VOTES,
    TOP_RATED_MIN_VOTES,
)


def aggregate_genres_by_decade(rated: DataFrame) -> DataFrame:
    """Compute movie count, mean score and share per genre and decade, plus the decade's mean.

    A movie can have several genres, so a decade's shares can sum to more than one.
    """
    mean_score = avg("rating_score")
    by_genre_decade = explode_genres(rated).groupBy("genre", decade())
    genre_stats = by_genre_decade.agg(
        count("*").alias("cnt"), mean_score.alias("avg_rating")
    )
    decade_stats = rated.groupBy(decade()).agg(
        count("*").alias("movies"), mean_score.alias("decade_avg")
    )
    share = (col("cnt") / col("movies")).alias("share")
    # Safe to broadcast: rated movies span at most eleven decades.
    return genre_stats.join(broadcast(decade_stats), "decade").select(
        "genre", "decade", "cnt", "avg_rating", "decade_avg", share
    )


def aggregate_genres_by_country(rated: DataFrame) -> DataFrame:
    """Compute movie count and mean score per production country and genre."""
    return (
        explode_genres(explode_delimited(rated, "countries", "country"))
        .groupBy("country", "genre")
        .agg(count("*").alias("cnt"), avg("rating_score").alias("avg_rating"))
    )


def compute_score_histogram(rated: DataFrame) -> DataFrame:
    """Count movies per one-point score bin, bucketed by the standard reports' vote thresholds."""
    votes = col("rating_count")
    score = col("rating_score")
    thresholds = (GENRE_WINNER_MIN_VOTES, TOP_RATED_MIN_VOTES, CLASSIC_MIN_VOTES)
    vote_bucket = greatest(
        lit(0), *[when(votes >= min_votes, min_votes) for min_votes in thresholds]
    )
    counts = rated.groupBy(
        vote_bucket.cast("bigint").alias("votes_from"),
        (score - score % 1).alias("score_from"),
    ).agg(count("*").alias("cnt"))
    bucket_total = F.sum("cnt").over(Window.partitionBy("votes_from"))
    return counts.withColumn("share", col("cnt") / bucket_total)


def get_top_words_by_genre(rated: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most frequent words in the plot summaries of each genre."""
    counts = (
        rated.select("summary", split_delimited("genres").alias("genre_list"))
        .select("genre_list", explode(words(col("summary"))).alias("word"))
        .select(explode("genre_list").alias("genre"), "word")
        .groupBy("genre", "word")
        .agg(count("*").alias("cnt"))
    )
    ranked = top_n_per_group(counts, ["genre"], [desc("cnt"), "word"], n)
    return ranked.select("genre", "position", "word", "cnt")
