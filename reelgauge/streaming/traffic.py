"""Streaming aggregations over the request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from reelgauge.functions.times import SECOND, floor_time
from reelgauge.operators.cleaning import UNKNOWN
from reelgauge.plans.traffic.load_tests import TICK_SECONDS
from reelgauge.plans.traffic.requests import is_ok
from reelgauge.plans.traffic.visits import is_visit
from reelgauge.streaming.live import DeduplicatedStreamingSum


class VisitCounter(DeduplicatedStreamingSum):
    """Site visit counts, stored per pod. The overall total is computed on read."""

    schema = "served_by string, visits bigint"
    keys = ("served_by",)

    def records(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(is_visit()).select("request_id", "served_by").fillna(UNKNOWN)
        )

    def sums(self) -> dict[str, Column]:
        return {"visits": count("*")}

    def read(self) -> DataFrame:
        pod_visits = super().read()
        return pod_visits.withColumn(
            "total_visits", pod_visits.agg(F.sum("visits")).scalar()
        )


class OutcomeTicks(DeduplicatedStreamingSum):
    """Success and failure counts per five-second window. Late requests update their window."""

    schema = "tick_start timestamp_ntz, ok bigint, err bigint"
    keys = ("tick_start",)

    def records(self, stream: DataFrame) -> DataFrame:
        window_start = floor_time(col("ts"), TICK_SECONDS * SECOND).alias("tick_start")
        return stream.select("request_id", window_start, "status")

    def sums(self) -> dict[str, Column]:
        return {"ok": count_if(is_ok()), "err": count_if(~is_ok())}
