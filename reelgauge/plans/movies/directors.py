"""Director reports. The grouping key is high-cardinality and skewed, with hot keys like 'unknown'."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_remove, avg, col, count, explode

from reelgauge.functions.text import pieces
from reelgauge.operators.cleaning import UNKNOWN, explode_delimited
from reelgauge.operators.components import connected_components
from reelgauge.operators.joins import join_skewed, with_group_aggregates
from reelgauge.operators.means import exact_means, is_above_mean
from reelgauge.operators.ranking import top_n_per_group
from reelgauge.plans.movies.reports import ranking_order
from reelgauge.sources.scratch import materialise


def get_top_movies_per_director(rated_df: DataFrame, n: int = 3) -> DataFrame:
    """Return each director's top `n` movies, with the director's movie count and mean score."""
    credits_df = explode_delimited(rated_df, "directors", "director")
    director_stats_df = credits_df.groupBy("director").agg(
        count("*").alias("movies"), avg("rating_score").alias("director_avg")
    )
    top_movies_df = top_n_per_group(credits_df, ["director"], ranking_order(), n)
    projected_df = top_movies_df.select(
        "director", "position", "movie_id", "title", "rating_score", "rating_count"
    )
    return projected_df.join(director_stats_df, "director")


def filter_above_director_mean(rated_df: DataFrame) -> DataFrame:
    """Return movies that score above the mean of all movies with the same `directors` string."""
    movies_df = rated_df.select(
        "movie_id", "title", "year", "directors", "rating_score"
    )
    movies_df = movies_df.fillna({"directors": UNKNOWN})
    means_df = materialise(
        exact_means(movies_df, "directors", "rating_score"), "credit-means"
    )
    return (
        join_skewed(movies_df, means_df, "directors", sizes=means_df)
        .filter(is_above_mean(col("rating_score")))
        .select(*movies_df.columns, col("mean").alias("director_avg"))
    )


def collaboration_groups(movies: DataFrame) -> DataFrame:
    """Find connected components of co-directors, using each one's minimum name as `group_id`."""
    director_names = array_remove(pieces(col("directors")), UNKNOWN)
    # Linking a movie's directors to one of them gives the same components as linking all pairs.
    edges_df = (
        movies.select(director_names.alias("names"))
        .withColumn("a", array_min("names"))
        .select("a", explode("names").alias("b"))
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "director")
    agg_exprs = F.min("director").alias("group_id"), count("*").alias("group_size")
    return with_group_aggregates(components_df, "component", *agg_exprs).drop(
        "component"
    )
