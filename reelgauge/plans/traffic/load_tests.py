"""Load test metrics, computed from `load_runs` and the requests tagged with a `run_id`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    try_divide,
    when,
)

from reelgauge.functions.numbers import ceil_to, overlapping_grid_cells
from reelgauge.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    seconds_between,
    to_micros,
)
from reelgauge.operators.cleaning import UNKNOWN
from reelgauge.operators.joins import (
    join_overlapping,
    join_skewed,
    with_group_aggregates,
)
from reelgauge.operators.running import with_magnitude_bands, cumulative_sums, sum_bands
from reelgauge.plans.monitoring.cpu import compute_idle_increases
from reelgauge.plans.traffic.requests import (
    count_requests,
    deduplicate_requests,
    is_ok,
    compute_partial_counts,
)
from reelgauge.sources.scratch import materialise, release

TICK_SECONDS = 5
_DAY_SECONDS = 86_400


def _filter_load_test_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("run_id").isNotNull())


def _aggregate_outcomes(requests: DataFrame, *keys: str) -> DataFrame:
    """Aggregate load test requests by `keys`: `ok` and `err` counts and the latest `ended_at`."""
    outcome = is_ok().alias("is_ok")
    ended_at = F.max("ts").alias("ended_at")
    counts = compute_partial_counts(
        _filter_load_test_requests(requests), [*keys, outcome], ended_at
    )
    return counts.groupBy(*keys).agg(
        count_requests(col("is_ok")).alias("ok"),
        count_requests(~col("is_ok")).alias("err"),
        F.max("ended_at").alias("ended_at"),
    )


def summarise_runs(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each run's success and error counts, and whole seconds until its last request ended."""
    outcome_counts = _aggregate_outcomes(requests, "run_id")
    elapsed = seconds_between(col("started_at"), col("ended_at")).cast("bigint")
    return (
        runs.join(outcome_counts, "run_id", "left")
        .fillna(0, ["ok", "err"])
        .select(
            "run_id",
            "concurrency",
            "duration_s",
            "ok",
            "err",
            elapsed.alias("elapsed_s"),
        )
    )


def count_outcomes_by_worker(requests: DataFrame) -> DataFrame:
    """Count successes and errors per run and worker, to help identify stuck or failing workers."""
    return _aggregate_outcomes(requests, "run_id", "worker").drop("ended_at")


def _first_tick_after_request() -> Column:
    tick_micros = ceil_to(
        micros_between(col("started_at"), col("ts")), TICK_SECONDS * SECOND
    )
    return greatest((tick_micros / SECOND).cast("bigint"), lit(TICK_SECONDS))


def compute_progress(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Count cumulative completed requests at every five-second tick of each run's planned duration.

    Requests are pre-aggregated per tick, and each task sums at most one day of a run's ticks.
    """
    last_tick = ceil_to(col("duration_s").cast("bigint"), TICK_SECONDS).alias(
        "last_tick"
    )
    run_bounds = runs.filter(col("duration_s") > 0).select(
        "run_id", "started_at", last_tick
    )
    day = col("day")
    days = overlapping_grid_cells(lit(0), col("last_tick") - 1, _DAY_SECONDS)
    day_end = least(day + _DAY_SECONDS, "last_tick")
    day_ticks = explode(sequence(day + TICK_SECONDS, day_end, lit(TICK_SECONDS))).alias(
        "tick_s"
    )
    ticks = run_bounds.withColumn("day", explode(days)).select("run_id", day_ticks)
    requests_in_range = (
        join_skewed(
            _filter_load_test_requests(requests).select("request_id", "run_id", "ts"),
            run_bounds,
            "run_id",
        )
        .withColumn("tick_s", _first_tick_after_request())
        .filter(col("tick_s") <= col("last_tick"))
    )
    counts = compute_partial_counts(requests_in_range, ticks.columns).unionByName(
        ticks, allowMissingColumns=True
    )
    per_tick = (
        counts.groupBy(ticks.columns)
        .agg(count_requests())
        .toDF("run_id", "at", "requests")
    )
    totals = cumulative_sums(
        materialise(per_tick, "run-ticks"), ["run_id"], ["requests"], _DAY_SECONDS
    )
    return totals.select("run_id", col("at").cast("int").alias("tick_s"), "requests")


def compute_load_by_pod(requests: DataFrame) -> DataFrame:
    """Compute the count, share and mean latency of each run's successful requests per pod."""
    ok_requests = deduplicate_requests(
        _filter_load_test_requests(requests).filter(is_ok()),
        "run_id",
        "served_by",
        "latency_ms",
    )
    pod_stats = (
        ok_requests.fillna({"served_by": UNKNOWN})
        .groupBy("run_id", "served_by")
        .agg(count("*").alias("requests"), avg("latency_ms").alias("mean_latency_ms"))
    )
    run_total = F.sum("requests").alias("of_run")
    with_totals = with_group_aggregates(
        materialise(pod_stats, "pod-requests"), "run_id", run_total
    )
    share = (col("requests") / col("of_run")).alias("share")
    return with_totals.select(
        "run_id", "served_by", "requests", share, "mean_latency_ms"
    )


def compute_scale_out_stages(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute request counts, throughput and latency per run and scale-out stage (pod count).

    A pod is counted from its first response until the end of the run. Requests are pre-aggregated
    per timestamp before the cumulative pod count, and the final window has one row per stage.
    """
    run_requests = _filter_load_test_requests(requests).withColumn(
        "at", to_micros(col("ts"))
    )
    by_pod = run_requests.filter(col("served_by") != "").groupBy("run_id", "served_by")
    first_responses = by_pod.agg(F.min("at").alias("at"), lit(1).alias("pods")).drop(
        "served_by"
    )
    latency = when(is_ok(), col("latency_ms")).alias("latency")
    events = deduplicate_requests(
        run_requests, "run_id", "at", is_ok().alias("is_ok"), latency
    )
    per_timestamp = events.unionByName(
        first_responses, allowMissingColumns=True
    ).groupBy("run_id", "at")
    per_timestamp = per_timestamp.agg(
        F.sum("pods").alias("pods"),
        count_if("is_ok").alias("ok"),
        count_if(~col("is_ok")).alias("err"),
        F.sum("latency").alias("latency"),
        count("latency").alias("timed"),
    )
    with_pod_counts = cumulative_sums(
        materialise(per_timestamp, "run-moments"), ["run_id"], ["pods"], 5 * SECOND
    )
    stages = with_pod_counts.groupBy("run_id", "pods").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.sum("ok").alias("ok"),
        F.sum("err").alias("err"),
        try_divide(F.sum("latency"), F.sum("timed")).alias("mean_latency_ms"),
    )
    first_at = col("first_at")
    run_window = Window.partitionBy("run_id").orderBy("pods")
    stage_s = (coalesce(lead(first_at).over(run_window), "last_at") - first_at) / SECOND
    return (
        stages.withColumn("stage_s", stage_s)
        .join(runs, "run_id")
        .select(
            "run_id",
            "pods",
            ((first_at - to_micros(col("started_at"))) / SECOND).alias("from_s"),
            "stage_s",
            "ok",
            "err",
            try_divide("ok", "stage_s").alias("ok_per_s"),
            "mean_latency_ms",
        )
    )


def _count_requests_by_node(
    runs: DataFrame, requests: DataFrame, memory_samples: DataFrame
) -> DataFrame:
    """Count `requests` per run and serving node, and add the run's `start` and `end`."""
    pod_nodes = memory_samples.select(
        col("pod").alias("served_by"), "instance"
    ).distinct()
    counts = compute_partial_counts(
        _filter_load_test_requests(requests), ["run_id", "served_by"]
    )
    per_pod = counts.groupBy("run_id", "served_by").agg(
        count_requests().alias("requests")
    )
    per_pod = materialise(per_pod, "pod-requests")
    start = to_micros(col("started_at"))
    end = start + col("duration_s").cast("bigint") * SECOND
    run_nodes = (
        join_skewed(per_pod, pod_nodes, "served_by")
        .groupBy("run_id", "instance")
        .agg(F.sum("requests").alias("requests"))
        .join(runs.select("run_id", start.alias("start"), end.alias("end")), "run_id")
    )
    run_nodes = materialise(run_nodes, "run-nodes")
    release(per_pod)
    return run_nodes


def _compute_idle_overlap(run_nodes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return rows whose `units` and `micros` sum to the totals of intervals overlapping each run.

    Each total covers the intervals that started before the run's end, minus those that ended by
    its start. This takes two lookups in a node's cumulative sums, regardless of run duration.
    """

    def stack_boundaries(started_at: Column, ended_at: Column) -> Column:
        return stack(lit(2), lit(True), started_at, lit(False), ended_at).alias(
            "begun", "at"
        )

    value_columns = ["units", "micros"]
    band_keys = ["instance", "band"]
    bands = intervals.select(*band_keys).distinct()
    run_bands = join_skewed(run_nodes.filter("start <= end"), bands, "instance")
    lookups = run_bands.select("*", stack_boundaries(col("end") - 1, col("start")))
    boundaries = intervals.select(
        *band_keys, *value_columns, stack_boundaries(col("prev_at"), col("at"))
    )
    events = lookups.unionByName(boundaries, allowMissingColumns=True)
    sums = cumulative_sums(events, [*band_keys, "begun"], value_columns, HOUR).filter(
        "run_id is not null"
    )
    signed_columns = {
        name: when(col("begun"), col(name)).otherwise(-col(name))
        for name in value_columns
    }

    # A negative-duration run only overlaps intervals that enclose it, which must contain its start.
    negative_duration_runs = run_nodes.filter("end < start")
    start_bounds = ("start", "start")
    candidates = join_overlapping(
        negative_duration_runs,
        intervals,
        ["instance"],
        start_bounds,
        ("prev_at", "at"),
        HOUR,
    )
    enclosing = candidates.filter("prev_at < end")
    return sums.withColumns(signed_columns).unionByName(
        enclosing, allowMissingColumns=True
    )


def compute_node_load(
    runs: DataFrame,
    requests: DataFrame,
    memory_samples: DataFrame,
    cpu_samples: DataFrame,
) -> DataFrame:
    """Compute the request count and CPU utilisation per run and serving node.

    The memory samples provide the pod-to-node mapping. `cpu_pct` covers every scrape interval
    that overlaps the run's planned duration, and is null if there is none.
    """
    run_nodes = _count_requests_by_node(runs, requests, memory_samples)
    # A node's cores are scraped together, so they share intervals and can be pre-aggregated.
    idle_increases = with_magnitude_bands(compute_idle_increases(cpu_samples), "rise")
    intervals = idle_increases.groupBy("instance", "band", "prev_at", "at")
    idle_units = F.sum("units").alias("units")
    duration = col("at") - col("prev_at")
    intervals = materialise(
        intervals.agg(idle_units, F.sum(duration).alias("micros")), "idle-intervals"
    )
    with_unmonitored = _compute_idle_overlap(run_nodes, intervals).unionByName(
        run_nodes, allowMissingColumns=True
    )
    group_keys = ["run_id", "instance", "requests"]
    by_band = with_unmonitored.groupBy(*group_keys, "band").agg(
        idle_units, F.sum("micros").alias("micros")
    )
    idle_fraction = try_divide(sum_bands(), F.sum("micros") / SECOND)
    return by_band.groupBy(*group_keys).agg(
        (100 - 100 * idle_fraction).alias("cpu_pct")
    )
