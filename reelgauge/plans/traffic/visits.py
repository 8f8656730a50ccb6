"""Visit metrics. A visit is a request that incremented the site's visit counter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from reelgauge.operators import sketches
from reelgauge.operators.ranking import number_rows
from reelgauge.plans.traffic.requests import deduplicate_requests
from reelgauge.sources.tables import create_local_df

ALL_TIME = "all"


def is_visit() -> Column:
    """Check whether a request hit the visit counter endpoint and returned HTTP 200."""
    return (col("url_path") == "/api/visits") & (col("status") == 200)


def numbered_visits(requests: DataFrame) -> DataFrame:
    """Assign a site-wide sequence number to each visit, ordered by timestamp."""
    visits = deduplicate_requests(requests.filter(is_visit()), "ts", "served_by")
    return number_rows(visits, ["ts", "request_id"], "visit_no")


def count_visits_and_clients(requests: DataFrame) -> DataFrame:
    """Count visits (exact) and distinct clients (approximate) per day and for `period` 'all'."""
    visits = deduplicate_requests(requests.filter(is_visit()), "ts", "client_addr")
    periods = array(col("ts").cast("date").cast("string"), lit(ALL_TIME))
    all_time_placeholder = create_local_df(
        requests.sparkSession, [(ALL_TIME,)], "period string"
    )
    period_visits = visits.withColumn("period", explode(periods))
    with_placeholder = period_visits.unionByName(
        all_time_placeholder, allowMissingColumns=True
    )
    measures = {
        "visits": sketches.count("request_id"),
        "approx_visitors": sketches.distinct_estimate(col("client_addr")),
    }
    return sketches.summarise(with_placeholder, ["period"], measures)
