"""Test that approximate results stay within their stated error bounds of the exact results."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelgauge.operators import sketches
from reelgauge.plans.corpus.counts import heavy_hitters
from reelgauge.plans.corpus.queries import word_heavy_hitters_approx
from reelgauge.plans.movies.duckdb_sql import MOVIE_CLEAN_TABLE
from reelgauge.plans.movies.queries import (
    movie_cardinality_approx,
    movie_quantiles_approx,
)
from reelgauge.plans.traffic.queries import (
    distinct_visitors_approx,
    latency_percentiles_approx,
)
from tests.support import run_duckdb_sql


def assert_percentile_within_tolerance(estimate, values, percent):
    sorted_values = sorted(values)
    min_rank = max(math.floor((percent / 100 - 0.005) * len(sorted_values)), 1)
    assert (
        estimate
        in sorted_values[
            min_rank - 1 : math.ceil((percent / 100 + 0.005) * len(sorted_values))
        ]
    )


def assert_heavy_hitters(result_df, lines):
    exact_counts = Counter(word for line in lines for word in line.split())
    total = exact_counts.total()
    rows_by_word = {row["word"]: row for row in result_df.collect()}
    assert {
        word for word, count in exact_counts.items() if count >= total / 1000
    } <= set(rows_by_word)
    for word, row in rows_by_word.items():
        assert row["total_words"] == total
        assert exact_counts[word] >= total / 2000
        assert abs(row["approx_cnt"] - exact_counts[word]) <= total / 4000


def read_distinct_requests(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/api_requests.parquet").drop_duplicates()


def test_movie_quantiles(spark, data_dir):
    rated_pdf = (
        run_duckdb_sql(MOVIE_CLEAN_TABLE, data_dir)
        .to_pandas()
        .query("rating_score > 0")
    )
    actual = movie_quantiles_approx(spark, data_dir).collect()
    assert len(actual) == 4
    for row in actual:
        values = rated_pdf[row["column_name"]].dropna().astype(float)
        assert row["cnt"] == len(values)
        for percent in (25, 50, 75, 99):
            assert_percentile_within_tolerance(row[f"p{percent}"], values, percent)


def test_movie_cardinality(spark, data_dir):
    raw_pdf = pd.read_parquet(f"{data_dir}/movies_raw.parquet")
    non_blank = {
        name: [text for text in raw_pdf[name].dropna() if text.strip(" ")]
        for name in raw_pdf
    }
    expected = [
        (name, len(values), len(set(values))) for name, values in non_blank.items()
    ]
    assert [
        tuple(row) for row in movie_cardinality_approx(spark, data_dir).collect()
    ] == expected


def test_latency_percentiles(spark, data_dir):
    requests = read_distinct_requests(data_dir).dropna(subset="latency_ms")
    endpoint_requests = requests[
        requests.url_path.str.fullmatch("/api/(compute|ping|visits|info)", na=False)
    ]
    groups = endpoint_requests.groupby(
        ["url_path", endpoint_requests.ts.dt.floor("h")]
    ).latency_ms
    actual = latency_percentiles_approx(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups.get_group((row["url_path"], row["hour_start"]))
        assert (row["requests"], row["max_ms"]) == (len(values), values.max())
        for percent in (50, 95, 99):
            assert_percentile_within_tolerance(row[f"p{percent}_ms"], values, percent)


def test_distinct_visitors(spark, data_dir):
    visits = read_distinct_requests(data_dir).query(
        "url_path == '/api/visits' and status == 200"
    )
    periods = [*visits.groupby(visits.ts.dt.strftime("%Y-%m-%d")), ("all", visits)]
    expected = [
        (period, len(rows), rows.client_addr.nunique()) for period, rows in periods
    ]
    assert (
        sorted(map(tuple, distinct_visitors_approx(spark, data_dir).collect()))
        == expected
    )


def test_high_cardinality_estimates_ignore_duplicates_and_order(spark):
    values_df = spark.range(300_000)
    input_dfs = [
        values_df,
        values_df.union(values_df).repartition(5),
        values_df.coalesce(1),
    ]
    aggregations = {"distinct": sketches.distinct_estimate(col("id"))}
    (estimate,) = {
        sketches.summarise(df, [], aggregations).first()[0] for df in input_dfs
    }
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_percentiles_when_input_exceeds_sketch_capacity(spark):
    values_df = spark.range(300_000, numPartitions=20).select(
        (F.hash("id") % 10**6).alias("v")
    )
    percents = (1, 25, 50, 99)
    result_df = sketches.summarise(
        values_df, [], {"p": sketches.percentiles(col("v"), percents)}
    )
    all_values = values_df.toArrow()["v"].to_pylist()
    for estimate, percent in zip(result_df.first()["p"], percents):
        assert_percentile_within_tolerance(estimate, all_values, percent)


def test_heavy_hitters(spark, data_dir):
    lines = pd.read_parquet(f"{data_dir}/corpus_lines.parquet").line
    assert_heavy_hitters(word_heavy_hitters_approx(spark, data_dir), lines)


def test_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id < 400 THEN 'just-in' WHEN id < 599 THEN 'just-out' ELSE string(id) END"
    lines_df = spark.range(400_000).select(expr(word_expr).alias("line"))
    assert_heavy_hitters(
        heavy_hitters(lines_df), lines_df.toArrow()["line"].to_pylist()
    )
