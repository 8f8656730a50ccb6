"""Streaming movie reports."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.plans.movies import cleaning
from reelgauge.plans.movies.deliveries import decade_report, compute_decade_sums
from reelgauge.plans.movies.reports import rating_aggregates
from reelgauge.sources.keyed import KeyedTable
from reelgauge.sources.objects import PUT_ORDER
from reelgauge.sources.versioned import VersionedTable
from reelgauge.streaming.live import StreamingAggregate, StreamingTable


class GenreStats(StreamingAggregate):
    """Rated movie count and average rating per genre, from a stream of raw movie records."""

    schema = "genre string, cnt bigint, avg_rating double"
    keys = ("genre",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        genres = cleaning.explode_genres(cleaning.parse_rated_movies(stream))
        return genres.groupBy("genre").agg(*rating_aggregates())


class DecadeReport(StreamingTable):
    """The decade report over the latest version of each object, from a stream of uploads.

    Only the per-decade sums of the latest upload are stored for each object key. A newer upload
    overwrites them, retracting the old records. An older upload that arrives late is ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = (
            "object_key string, put_at timestamp_ntz, upload_id bigint, "
            "decades array<struct<decade: int, cnt: bigint, exact: decimal(38,18), total: double>>"
        )
        self._contributions = KeyedTable(
            spark, f"{path}/contributions", schema, ["object_key"], PUT_ORDER
        )
        report_schema = "decade int, cnt bigint, avg_rating double"
        self._report = VersionedTable(spark, f"{path}/report", report_schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._contributions.upsert(compute_decade_sums(batch))
        report = decade_report(self._contributions.read())
        self._report.commit(self._report.write(report))

    def read(self) -> DataFrame:
        return self._report.read(self._report.parts())
