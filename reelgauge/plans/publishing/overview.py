"""Build an object inventory and the standard reports, reading only from the object store."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, split

from reelgauge.plans.corpus.counts import count_words
from reelgauge.plans.movies.cleaning import parse_rated_movies
from reelgauge.plans.movies.reports import trend_by_decade
from reelgauge.session import get_task_count
from reelgauge.sources.csv import parse_csv_bodies
from reelgauge.sources.objects import read_bodies, with_content_types
from reelgauge.sources.scratch import materialise
from reelgauge.sources.tables import MOVIE_COLUMNS


def build_store_overview(
    spark: SparkSession, listing_df: DataFrame, store_dir: str, num_top_words: int = 10
) -> DataFrame:
    """Summarise the listed objects in `store_dir` as three sections of `label` and `n` rows.

    'object' has each key, its size and its `content_type`. 'decade' has the rated movie count
    across all CSV objects, with the mean score as `value`. 'word' has the most frequent words
    across all text objects.
    """
    objects_df = materialise(listing_df, "listing").repartition(
        get_task_count(spark), "object_key"
    )

    def read_by_suffix(suffix: str) -> DataFrame:
        return read_bodies(
            objects_df.filter(col("object_key").endswith(suffix)), store_dir
        )

    decade_stats_df = trend_by_decade(
        parse_rated_movies(parse_csv_bodies(read_by_suffix(".csv"), MOVIE_COLUMNS))
    )
    word_counts_df = count_words(
        read_by_suffix(".txt").select(explode(split("body", "\n")).alias("line"))
    )
    sections = {
        "decade": decade_stats_df.toDF("label", "n", "value"),
        "object": with_content_types(objects_df, store_dir).toDF(
            "label", "n", "content_type"
        ),
        "word": word_counts_df.orderBy(desc("cnt"), "word")
        .limit(num_top_words)
        .toDF("label", "n"),
    }
    section_dfs = [
        df.select(
            lit(name).alias("section"), col("label").cast("string"), *df.columns[1:]
        )
        for name, df in sections.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs)
