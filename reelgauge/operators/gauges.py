"""Operators for gauges, whose samples are valid until the next one, a stale marker or a timeout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from reelgauge.functions.numbers import (
    overlapping_grid_cells,
    floor_to,
    multiples_between,
)
from reelgauge.functions.times import MINUTE, from_micros, to_micros
from reelgauge.operators.joins import salt_hot_keys
from reelgauge.operators.running import with_magnitude_bands, sum_bands
from reelgauge.operators.series import (
    BLOCK_DURATION,
    lookback_cutoff,
    finite_samples,
    group_into_blocks,
    consecutive_point_pairs,
)
from reelgauge.session import get_task_count

_SWEEP_CELL = 5 * MINUTE
# Target number of samples and events per sweep partition.
SWEEP_ROWS = 200_000


def latest_samples(samples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the latest sample of each series, which may be a stale marker."""
    by_series = samples.groupBy(*labels)
    return by_series.agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))


def current_samples(
    samples: DataFrame,
    labels: Sequence[str],
    lookback: int,
    predicate: Column | None = None,
) -> DataFrame:
    """Return the latest sample of each active series that matches `predicate`.

    A series is active if its latest sample is not a stale marker and is less than `lookback` older
    than the newest sample overall.
    """
    recent = samples.filter(col("ts") > lookback_cutoff(samples, lookback))
    if predicate is not None:
        recent = recent.filter(predicate)
    return finite_samples(latest_samples(recent, labels))


def estimate_sweep_partitions(*tables: DataFrame) -> int:
    """Return a partition count that keeps per-task memory constant as the tables grow.

    Adaptive query execution sizes partitions by compressed bytes, which underestimates regular
    series because they compress very well.
    """
    num_rows = sum(table.count() for table in tables)
    return max(get_task_count(tables[0].sparkSession), num_rows // SWEEP_ROWS + 1)


def gauge_spans(
    samples: DataFrame,
    labels: Sequence[str],
    lookback: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the `value` and validity interval [`start`, `end`) of each finite sample.

    A sample is valid until the next one, including stale markers, and for at most `lookback`. Spans
    are split at block boundaries. Blocks are repartitioned into `num_partitions`, if given.
    """
    sample_time = col("earlier.at")
    blocks = group_into_blocks(samples, labels, reach=lookback)
    spans = consecutive_point_pairs(
        blocks.repartition(num_partitions, "block", *labels)
        if num_partitions
        else blocks
    ).select(
        *labels,
        "earlier.value",
        greatest(sample_time, "block").alias("start"),
        least("later.at", sample_time + lookback, col("block") + BLOCK_DURATION).alias(
            "end"
        ),
    )
    return finite_samples(spans).filter(col("start") < col("end"))


def resample_gauge(spans: DataFrame, key: str, step: int) -> DataFrame:
    """Sum `gauge_spans` into a `total` per key at every multiple `t` of `step` that they cover."""
    eval_times = explode(multiples_between(col("start"), col("end"), step))
    totals = (
        spans.withColumn("t", eval_times)
        .groupBy("t", key)
        .agg(F.sum("value").alias("total"))
    )
    return totals.withColumn("t", from_micros(col("t")))


def _running_levels(spans: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Compute each key's `level` (total and active series count) at every change within a cell."""

    def make_delta(timestamp: Column, sign: int) -> Column:
        signed_units = (col("units") if sign > 0 else -col("units")).alias("units")
        return struct(timestamp.alias("at"), signed_units, lit(sign).alias("series"))

    def sum_deltas(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("units", "series")]
        return df.groupBy(key, "cell", "band", "at").agg(*sums)

    cells = overlapping_grid_cells(col("start"), col("end") - 1, _SWEEP_CELL)
    span_deltas = array(
        make_delta(greatest("start", "cell"), 1), make_delta(col("end"), -1)
    )
    deltas = sum_deltas(
        with_magnitude_bands(spans, "value")
        .withColumn("cell", explode(cells))
        .select(key, "cell", "band", inline(span_deltas))
        .filter(col("at") < col("cell") + _SWEEP_CELL)
    ).repartition(num_partitions, key, "cell")
    # Every band in a cell needs a row at each timestamp where any of the cell's bands changes.
    bands = deltas.withColumn(
        "bands", collect_set("band").over(Window.partitionBy(key, "cell"))
    )
    densified = bands.withColumnRenamed("band", "own").withColumn(
        "band", explode("bands")
    )
    band_units = when(col("own") == col("band"), col("units"))
    running_window = Window.partitionBy(key, "cell", "band").orderBy("at")
    running_sums = {
        name: F.sum(name).over(running_window) for name in ("units", "series")
    }
    level = struct(sum_bands().alias("total"), F.max("series").alias("series"))
    by_band = sum_deltas(densified.withColumn("units", band_units)).withColumns(
        running_sums
    )
    return by_band.groupBy(key, "cell", "at").agg(level.alias("level"))


def join_gauge_as_of(
    events: DataFrame, spans: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Add to each event the `total` of its key's `gauge_spans` as of `ts`, or null if none apply.

    A direct join would pair every event of a hot key with each of its series. Instead, the total is
    computed at each change point, with no rounding residue from superseded samples, and
    forward-filled onto the events. Cells with many events are salted. Cells are repartitioned into
    `num_partitions`; see `estimate_sweep_partitions`.
    """
    event_time = to_micros(col("ts"))
    probes = events.withColumns(
        {"at": event_time, "cell": floor_to(event_time, _SWEEP_CELL)}
    )
    probes, levels = salt_hot_keys(
        probes, _running_levels(spans, key, num_partitions), [key, "cell"]
    )
    running_window = Window.partitionBy("cell", key, "lane").orderBy("at")
    current_level = last("level", ignorenulls=True).over(running_window)
    total = when(current_level["series"] > 0, current_level["total"])
    timeline = probes.unionByName(levels, allowMissingColumns=True)
    filled = timeline.repartition(num_partitions, "cell", key, "lane").withColumn(
        "total", total
    )
    return filled.filter(col("level").isNull()).select(*events.columns, "total")
