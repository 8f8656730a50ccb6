"""Parse and aggregate movie deliveries: object store uploads whose key ends in '.csv'."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    struct,
    when,
)

from reelgauge.functions.means import exact_sum, mean_from_sums, merge_exact_sums
from reelgauge.operators.ranking import latest_per_key
from reelgauge.plans.movies.cleaning import (
    decade,
    has_valid_year,
    is_rated,
    cast_movies,
)
from reelgauge.sources.csv import parse_csv_bodies
from reelgauge.sources.objects import PUT_ORDER, get_latest_uploads
from reelgauge.sources.tables import MOVIE_COLUMNS

DELIVERY_SUFFIX = ".csv"


def parse_deliveries(uploads_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse all deliveries into raw records, each with its upload id, object key and timestamp.

    `malformed` flags records with the wrong number of fields; see `parse_csv_bodies`.
    """
    deliveries_df = uploads_df.filter(col("object_key").endswith(DELIVERY_SUFFIX))
    files_df = deliveries_df.select("upload_id", "object_key", "put_at", "body")
    return parse_csv_bodies(files_df, MOVIE_COLUMNS, keep_empty)


def parse_latest_deliveries(uploads_df: DataFrame) -> DataFrame:
    """Parse the latest delivery per object key into raw records, including malformed ones."""
    records_df = parse_deliveries(get_latest_uploads(uploads_df, DELIVERY_SUFFIX))
    return records_df.select("object_key", *MOVIE_COLUMNS, "malformed")


def compute_decade_sums(uploads_df: DataFrame) -> DataFrame:
    """Aggregate each delivery to one row, with rated movie counts and score sums in `decades`."""
    # Keep unrated records under a null decade so an upload with no rated movies still supersedes older ones.
    records_df = cast_movies(parse_deliveries(uploads_df, keep_empty=True))
    upload_keys = ["object_key", *PUT_ORDER]
    score = col("rating_score")
    sums_df = records_df.groupBy(
        *upload_keys, when(is_rated(), decade()).alias("decade")
    ).agg(
        count("*").alias("cnt"),
        exact_sum(score).alias("exact"),
        F.sum(score).alias("total"),
    )
    decade_struct = when(
        col("decade").isNotNull(), struct("decade", "cnt", "exact", "total")
    )
    return sums_df.groupBy(*upload_keys).agg(
        collect_list(decade_struct).alias("decades")
    )


def decade_report(sums_df: DataFrame) -> DataFrame:
    """Merge `compute_decade_sums` rows into a rated movie count and mean score per decade."""
    movie_count = F.sum("cnt")
    avg_rating = mean_from_sums(
        movie_count, merge_exact_sums(col("exact")), F.sum("total"), places=2
    )
    by_decade = sums_df.select(inline("decades")).groupBy("decade")
    return by_decade.agg(movie_count.alias("cnt"), avg_rating.alias("avg_rating"))


def build_latest_decade_report(uploads_df: DataFrame) -> DataFrame:
    """Build the `decade_report` from the latest delivery per object key.

    Each body is pre-aggregated in the task that reads it, so deduplicating by key does not
    shuffle the bodies.
    """
    return decade_report(
        latest_per_key(compute_decade_sums(uploads_df), ["object_key"], PUT_ORDER)
    )


def compute_delivery_quality(uploads_df: DataFrame) -> DataFrame:
    """Count total, malformed, kept and rated records per delivery, including superseded ones."""
    records_df = cast_movies(parse_deliveries(uploads_df, keep_empty=True))
    return records_df.groupBy("upload_id", "object_key").agg(
        count("malformed").alias("records"),
        count_if("malformed").alias("malformed"),
        count_if(has_valid_year()).alias("kept"),
        count_if(is_rated()).alias("rated"),
    )
