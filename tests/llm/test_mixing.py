"""Tests for Poisson resampling: the inverse CDF, source proportions and global ordering."""

import math
import re
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col

from reelgauge.llm.mixing import mix_sources, poisson_quantile, source_rates
from reelgauge.sources.tables import create_local_df
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    source = "CASE WHEN id < 9000 THEN 'large' WHEN id < 10000 THEN 'small' END"
    return spark.range(14_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source} AS source"
    )


def test_poisson_quantile_matches_inverse_cdf(spark):
    def reference_quantile(level: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= level)

    cases = [
        (level, mean)
        for level in (1e-9, 0.3, 0.5, 0.999999)
        for mean in (1e-9, 1, 2.5, 5000)
    ]
    df = create_local_df(spark, cases, "level double, mean double")
    actual = df.withColumn("count", poisson_quantile(col("level"), col("mean")))
    assert collect_sorted_rows(actual) == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_source_proportions_match_weights_with_poisson_counts(docs, like_a_cluster):
    rates = source_rates(docs, {"small": 1, None: 3, "absent": 5}, epochs=2)
    assert dict(rates.select("source", "rate").collect()) == {
        "large": 0,
        "small": 7,
        None: 5.25,
    }
    mixed = (
        mix_sources(docs, rates).select("document.*", "copy").toPandas().fillna("null")
    )
    assert dict(mixed.source.value_counts()) == pytest.approx(
        {"small": 7000, "null": 21_000}, 0.04
    )
    copies = mixed[mixed.source == "null"].groupby("doc_id")["copy"]
    assert (copies.max() == copies.nunique()).all()
    assert copies.size().var() == pytest.approx(5.25, rel=0.1)


def test_upsampling_tiny_source_does_not_skew_tasks(spark, like_a_cluster, events_of):
    source = "if(id = 0, 'tiny', 'large') AS source"
    docs = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS doc_id", "'text' AS text", source
    )
    mixed = mix_sources(docs, source_rates(docs, {"tiny": 3, "large": 1}))
    actual, events = events_of(
        mixed.select("document.source", "copy", "copies").toPandas
    )
    tiny = actual[actual.source == "tiny"]
    assert sorted(tiny["copy"]) == list(range(1, tiny.copies.max() + 1))
    assert (len(tiny), len(actual)) == pytest.approx((30_000, 40_000), rel=0.03)
    assert (
        max(map(int, re.findall(r'"Shuffle Records Written":(\d+)', events)))
        < len(tiny) / 3
    )


def test_smoothing_weights_sources_by_power_of_size(docs):
    shares = dict(source_rates(docs).select("source", "target_share").collect())
    assert shares == pytest.approx({"large": 3 / 6, "small": 1 / 6, None: 2 / 6})


def test_order_is_global_and_depends_only_on_seed(docs, configure):
    rates = source_rates(docs)

    def collect_order(df, seed: int):
        return (
            mix_sources(df, rates, seed)
            .select("document.doc_id", "shuffle_key")
            .toPandas()
        )

    baseline = collect_order(docs, seed=1)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert baseline.equals(collect_order(docs.repartition(5), seed=1))
    assert not baseline.equals(collect_order(docs, seed=2))
    assert baseline.shuffle_key.is_monotonic_increasing
    assert abs(baseline.doc_id.corr(baseline.shuffle_key)) < 0.05
