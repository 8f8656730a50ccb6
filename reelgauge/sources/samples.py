"""A time series sample store with a retention period, partitioned into time blocks."""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit

from reelgauge.functions.numbers import floor_to
from reelgauge.functions.times import HOUR, from_micros, to_micros
from reelgauge.sources.versioned import VersionedTable

_BLOCK_DURATION = 3 * HOUR


def _block_start() -> Column:
    return floor_to(to_micros(col("ts")), _BLOCK_DURATION)


def _parse_block_start(part: str) -> int:
    return int(part.rpartition("=")[2])


class SampleStore:
    """Stores deduplicated samples until they are more than `retention` older than the latest.

    A merge reads only the blocks affected by its batch and writes only new samples. Fully expired
    blocks are dropped without being read. A block is rewritten only if it contains the retention
    cutoff or has reached `max_parts` parts and needs compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        retention: int,
        max_parts: int = 16,
    ):
        self.files = VersionedTable(spark, path, schema)
        self._retention = retention
        self._max_parts = max_parts

    def _newest_by_block(self, samples: DataFrame) -> dict[int, int]:
        """Return the latest timestamp per recent block; older blocks are past retention anyway."""
        blocks = samples.groupBy(_block_start().alias("block")).agg(
            to_micros(F.max("ts"))
        )
        return dict(
            blocks.orderBy(desc("block")).take(self._retention // _BLOCK_DURATION + 2)
        )

    def _read_blocks(self, parts: list[str], blocks: Collection[int]) -> DataFrame:
        return self.files.read(
            [part for part in parts if _parse_block_start(part) in blocks]
        )

    def _cutoff(self, parts: list[str], batch_max_ts: int) -> int:
        max_ts = batch_max_ts
        if parts:
            last_block = self._read_blocks(parts, {max(map(_parse_block_start, parts))})
            max_ts = max(max_ts, *self._newest_by_block(last_block).values())
        return max_ts - self._retention

    def read(self) -> DataFrame:
        """Return all stored samples."""
        return self.files.read(self.files.parts())

    def merge(self, samples: DataFrame, scope: Column | None = None) -> None:
        """Merge a batch, which may be late or replayed, and expire samples past retention.

        `scope` is a predicate that every row in the batch satisfies, such as a metric filter.
        Stored samples that do not match it are skipped during deduplication.
        """
        max_ts_by_block = self._newest_by_block(samples)
        if not max_ts_by_block:
            return
        cutoff = self._cutoff(self.files.parts(), max(max_ts_by_block.values()))
        parts = [
            part
            for part in self.files.parts()
            if _parse_block_start(part) + _BLOCK_DURATION > cutoff
        ]
        blocks_to_rewrite = {
            block
            for block, part_count in Counter(map(_parse_block_start, parts)).items()
            if block < cutoff or part_count >= self._max_parts
        }

        candidates = self._read_blocks(parts, blocks_to_rewrite).unionByName(samples)
        existing = self._read_blocks(parts, max_ts_by_block.keys() - blocks_to_rewrite)
        if scope is not None:
            existing = existing.filter(scope)
        # One aggregation drops duplicates and stored samples; an anti-join would add a shuffle.
        samples_to_write = (
            candidates.filter(col("ts") >= from_micros(lit(cutoff)))
            .withColumn("is_stored", lit(False))
            .unionByName(existing.withColumn("is_stored", lit(True)))
            .groupBy(*existing.columns)
            .agg(bool_or("is_stored").alias("is_stored"))
            .filter(~col("is_stored"))
            .select(*existing.columns, _block_start().alias("block"))
        )
        retained_parts = [
            part for part in parts if _parse_block_start(part) not in blocks_to_rewrite
        ]
        self.files.commit(retained_parts + self.files.write(samples_to_write, "block"))
