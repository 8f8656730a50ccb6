"""Publishing jobs that read the `object_uploads` table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.plans.corpus.counts import count_words
from reelgauge.plans.publishing import datasets
from reelgauge.plans.publishing.overview import build_store_overview
from reelgauge.sources.scratch import resolve_output_path
from reelgauge.sources.tables import read_table


def dataset_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current objects under their keys, and list the files with their sizes."""
    uploads = read_table(spark, data_dir, "object_uploads")
    return datasets.publish_uploads(
        uploads, resolve_output_path(spark, output_dir, "objects")
    )


def store_publish_analyse_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current objects, then report the store's files, decade stats and word counts."""
    output_path = resolve_output_path(spark, output_dir, "objects")
    published_files = datasets.publish_uploads(
        read_table(spark, data_dir, "object_uploads"), output_path
    )
    return build_store_overview(spark, published_files, output_path)


def repeated_corpus_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each text object repeated 50 times, and count the words in the published files."""
    uploads = read_table(spark, data_dir, "object_uploads")
    output_path = resolve_output_path(spark, output_dir, "repeated_corpus")
    return count_words(datasets.publish_repeated_text(uploads, output_path))
