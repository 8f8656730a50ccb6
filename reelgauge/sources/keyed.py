"""A merge-on-read table that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelgauge.operators.ranking import latest_per_key
from reelgauge.sources.versioned import VersionedTable


class KeyedTable:
    """An upsert table where the highest `order` wins, so batches can be replayed or reordered.

    Each batch is written as a separate part, and parts are merged on read. Every `fan_in` parts
    of the same tier are compacted into one, so both the part count and write amplification grow
    only logarithmically with the number of batches. A `fan_in` of 1 keeps the whole table in a
    single part.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        file_format: str = "parquet",
        fan_in: int = 8,
    ):
        self.files = VersionedTable(spark, path, schema, file_format)
        self._keys = keys
        self._order = order
        self._fan_in = fan_in

    def _settle(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._order)

    def _part_count(self, batch_count: int) -> int:
        """Return the part count after `batch_count` batches: its digit sum in base `fan_in`."""
        if self._fan_in == 1 or batch_count == 0:
            return min(batch_count, 1)
        return batch_count % self._fan_in + self._part_count(
            batch_count // self._fan_in
        )

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge `updates` into the deduplicated `base`, ranking only rows with an updated key."""
        updated_keys = updates.select(
            [col(key).alias(f"changed_{key}") for key in self._keys]
        )
        join_condition = [
            col(key).eqNullSafe(col(f"changed_{key}")) for key in self._keys
        ]
        candidates = base.join(updated_keys, join_condition, "left_semi").unionByName(
            updates
        )
        return base.join(updated_keys, join_condition, "left_anti").unionByName(
            self._settle(candidates)
        )

    def read(self) -> DataFrame:
        """Return the latest row per key as of the last committed upsert."""
        parts = self.files.parts()
        base = self.files.read(parts[:1])
        return self._overlay(base, self.files.read(parts[1:])) if parts[1:] else base

    def upsert(self, df: DataFrame, has_repeats: bool = True) -> None:
        """Insert new keys and replace older rows, leaving all other keys unchanged.

        Pass `has_repeats=False` for a batch with unique keys to skip the deduplication shuffle
        when no compaction is due.
        """
        parts = self.files.parts()
        retained_parts = parts[: self._part_count(self.files.version() + 1) - 1]
        if parts_to_compact := parts[len(retained_parts) :]:
            df = self.files.read(parts_to_compact).unionByName(df)
        if parts_to_compact or has_repeats:
            df = self._settle(df)
        self.files.commit(retained_parts + self.files.write(df))
