"""The stored catalogue: the latest raw record per movie, upserted from deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, trim

from reelgauge.functions.text import is_blank
from reelgauge.plans.movies.deliveries import parse_deliveries
from reelgauge.session import run_concurrently
from reelgauge.sources.keyed import KeyedTable
from reelgauge.sources.scratch import cached
from reelgauge.sources.tables import MOVIE_COLUMNS, SCHEMAS

_COLUMNS = (*MOVIE_COLUMNS, "upload_id", "put_at")
_SCHEMA = f"{SCHEMAS['movies_raw']}, upload_id bigint, put_at timestamp_ntz"


class Catalogue:
    """Stores the entire record from the latest delivery for each trimmed movie id.

    Ties within a source go to the greatest record, compared field by field, so merges are
    idempotent and independent of row and delivery order. Records without an id are written
    to `quarantine`, with duplicates counted in `copies`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.movies = KeyedTable(
            spark,
            f"{path}/movies",
            _SCHEMA,
            keys=["movie_id"],
            order=["put_at", "upload_id"],
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{_SCHEMA}, copies bigint",
            _COLUMNS,
            order=["copies"],
        )

    def _merge(self, records: DataFrame) -> None:
        is_missing_id = is_blank(col("movie_id"))
        rejected_records = (
            records.filter(is_missing_id)
            .groupBy(*_COLUMNS)
            .agg(count("*").alias("copies"))
        )
        valid_records = records.filter(~is_missing_id).withColumn(
            "movie_id", trim("movie_id")
        )
        upsert_quarantine = partial(
            self.quarantine.upsert, rejected_records, has_repeats=False
        )
        run_concurrently(
            records.sparkSession,
            [upsert_quarantine, partial(self.movies.upsert, valid_records)],
        )

    def load_initial(self, raw: DataFrame) -> None:
        """Merge records without upload metadata, treating them as older than every delivery."""
        null_upload_columns = {
            "upload_id": lit(None).cast("bigint"),
            "put_at": lit(None).cast("timestamp_ntz"),
        }
        self._merge(raw.withColumns(null_upload_columns))

    def merge_deliveries(self, uploads: DataFrame) -> None:
        """Parse the deliveries in a batch of uploads and merge them into the catalogue."""
        with cached(parse_deliveries(uploads).select(*_COLUMNS)) as records:
            self._merge(records)
