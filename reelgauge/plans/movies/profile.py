"""Profile the movie table: missing values, ranges, distributions and the effect of imputation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from reelgauge.operators import profile
from reelgauge.operators.cleaning import is_missing
from reelgauge.plans.movies.cleaning import NUMBER_TYPES, decade, positive_score_or_null


def profile_missing_values(typed_df: DataFrame) -> DataFrame:
    """Compute the missing ratio per column; blank strings and zero scores count as missing."""
    return profile.missing_ratio(typed_df, sentinels={"rating_score": 0})


def summarise_numeric_columns(cleaned_df: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min and max per numeric column, including the imputed score."""
    return profile.numeric_summary(cleaned_df, [*NUMBER_TYPES, "rating_filled"])


def estimate_quantiles(rated_df: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile, which reveal heavy tails that the mean hides."""
    return profile.approx_quantiles(rated_df, list(NUMBER_TYPES), (25, 50, 75, 99))


def compute_imputation_effect(cleaned_df: DataFrame) -> DataFrame:
    """Count imputed scores per decade and compute the mean score before and after imputation."""
    return cleaned_df.groupBy(decade()).agg(
        count("*").alias("kept_rows"),
        count_if(is_missing(col("rating_score"))).alias("filled_rows"),
        avg(positive_score_or_null()).alias("avg_rated"),
        avg("rating_filled").alias("avg_filled"),
    )
