"""Word count queries over the `corpus_lines` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.plans.corpus import counts
from reelgauge.sources.tables import read_table


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full vocabulary with exact counts, ranked by frequency."""
    return counts.ranked_vocabulary(read_table(spark, data_dir, "corpus_lines"))


def word_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, using a frequent-items sketch."""
    return counts.heavy_hitters(read_table(spark, data_dir, "corpus_lines"))
