"""Streaming tables that back the dashboard panels, built from the metric sample streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    struct,
    when,
)

from reelgauge.functions.numbers import overlapping_grid_cells, floor_to, is_finite
from reelgauge.functions.times import MINUTE, to_micros
from reelgauge.operators.counters import counter_rates
from reelgauge.operators.gauges import latest_samples
from reelgauge.operators.series import finite_samples
from reelgauge.plans.monitoring.cpu import filter_idle_samples, utilisation_aggregates
from reelgauge.plans.monitoring.dashboard import (
    MEMORY_LABELS,
    RATE_WINDOW,
    REFRESH_INTERVAL,
)
from reelgauge.sources.keyed import KeyedTable
from reelgauge.sources.tables import SCHEMAS
from reelgauge.streaming.live import StreamingAggregate, StreamingTable

_PERIOD = 30 * MINUTE
_CORES_PER_BUCKET = 16
_STATE_KEY = ("period", "instance", "bank")


def _core_bucket() -> Column:
    """Return a core's bucket key: the bucket's first core number, or the name if not numeric."""
    first_core = floor_to(col("cpu").try_cast("int"), _CORES_PER_BUCKET)
    return coalesce(first_core.cast("string"), "cpu")


class CpuPanel(StreamingAggregate):
    """CPU utilisation per node and refresh interval, from observed five-minute idle rates.

    A late sample can fall between any two earlier ones, so the state store keeps raw samples by
    node and 30-minute period. Each micro-batch recomputes only the periods it changes. Large
    nodes are split into buckets of 16 cores (the `bank` column), which are combined on read.
    """

    schema = (
        "instance string, t timestamp_ntz, bank string, cores bigint, cpu_pct double"
    )
    keys = ("instance", "t", "bank")

    def prepare(self, stream: DataFrame) -> DataFrame:
        ts_micros = to_micros(col("ts"))
        affected_periods = overlapping_grid_cells(
            ts_micros, ts_micros + (RATE_WINDOW - 1), _PERIOD
        )
        samples = finite_samples(filter_idle_samples(stream))
        exploded = samples.withColumn("period", explode(affected_periods))
        sample_set = collect_set(struct("cpu", "ts", "value")).alias("samples")
        return (
            exploded.withColumn("bank", _core_bucket())
            .groupBy(*_STATE_KEY)
            .agg(sample_set)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Every grouping below includes the state key, so one shuffle before exploding is enough.
        samples = batch.repartition(*_STATE_KEY).select(*_STATE_KEY, inline("samples"))
        rates = counter_rates(
            samples, [*_STATE_KEY, "cpu"], RATE_WINDOW, REFRESH_INTERVAL
        )
        is_in_period = floor_to(to_micros(col("t")), _PERIOD) == col("period")
        points = (
            rates.filter(is_in_period)
            .groupBy(*_STATE_KEY, "t")
            .agg(*utilisation_aggregates())
        )
        super().store(points.select(*self.keys, "cores", "cpu_pct"), batch_id)

    def read(self) -> DataFrame:
        total_cores = F.sum("cores")
        weighted_sum = F.sum(col("cores") * col("cpu_pct"))
        nodes = super().read().groupBy("instance", "t")
        return nodes.agg(
            total_cores.alias("cores"), (weighted_sum / total_cores).alias("cpu_pct")
        )


class LatestMemory(StreamingTable):
    """The latest sample of every memory series ever seen. Stale series have a null value."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = f"{SCHEMAS['pod_memory_samples']}, is_stale boolean"
        self._series = KeyedTable(
            spark, f"{path}/series", schema, MEMORY_LABELS, ["ts"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = is_finite(col("value"))
        staleness_cols = {"value": when(is_valid, col("value")), "is_stale": ~is_valid}
        latest = latest_samples(batch, MEMORY_LABELS).withColumns(staleness_cols)
        self._series.upsert(latest, has_repeats=False)

    def read(self) -> DataFrame:
        return self._series.read()
