"""Base classes for running streaming queries, checkpointing them and persisting their results."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from reelgauge.session import lent_settings, get_task_count
from reelgauge.sources.keyed import KeyedTable

# State never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingTable(ABC):
    """A table maintained by a streaming query, stored with its checkpoint under `path`.

    Spark replays an unfinished micro-batch after a restart, so `store` must be idempotent.
    """

    def __init__(self, path: str):
        self._checkpoint = f"{path}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last stored batch. The stream need not be running."""

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one.

        `every` is a trigger interval such as '30 seconds'. Without it, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_task_count(stream.sparkSession))
        }
        # A query copies the session config when it starts, so a temporary override is enough.
        with lent_settings(stream.sparkSession, _STATE_SETTINGS | shuffle_conf):
            return writer.trigger(**trigger).start(checkpointLocation=self._checkpoint)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated table."""
        self.follow(stream).awaitTermination()
        return self.read()


class StreamingAggregate(StreamingTable):
    """A streaming aggregation with the given `schema` that upserts only changed groups."""

    schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        table_schema = f"{self.schema}, batch_id bigint"
        self._groups = KeyedTable(
            spark, f"{path}/groups", table_schema, self.keys, ["batch_id"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
        self._groups.upsert(updates, has_repeats=False)

    def read(self) -> DataFrame:
        return self._groups.read().drop("batch_id")


class DeduplicatedStreamingSum(StreamingAggregate):
    """Running sums that count each record exactly once, even if it is late or duplicated.

    The state store tracks every record seen. Each micro-batch adds only its new records to the
    stored sums.
    """

    @abstractmethod
    def records(self, stream: DataFrame) -> DataFrame:
        """Select the columns that identify a record, plus the `keys` and the inputs to `sums`."""

    @abstractmethod
    def sums(self) -> dict[str, Column]:
        """Return the aggregates by column name, in schema order. They must be additive."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        # `dropDuplicates` has no partial aggregation, so a heavily duplicated record would skew
        # one task. In a stream, `current_timestamp` is the batch time and is stable on replay.
        records = self.records(stream)
        grouped = records.withColumn("batch_time", current_timestamp()).groupBy(
            records.columns
        )
        return grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        sums = self.sums()
        delta_struct = struct(*[expr.alias(name) for name, expr in sums.items()]).alias(
            "added"
        )
        deltas = batch.filter("is_new").groupBy(*self.keys).agg(delta_struct)
        joined = deltas.join(self._groups.read(), list(self.keys), "left")
        # Skip groups that an earlier attempt of this batch updated, so replays are idempotent.
        pending = joined.filter(~col("batch_id").eqNullSafe(batch_id))
        totals = [(zeroifnull(name) + col("added")[name]).alias(name) for name in sums]
        super().store(pending.select(*self.keys, *totals), batch_id)
