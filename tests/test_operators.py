"""Tests comparing DataFrame operators with brute-force results on multi-partition data."""

from collections import Counter
from fractions import Fraction
from itertools import pairwise, permutations
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from reelgauge.operators.batches import split_by_time
from reelgauge.operators.cleaning import explode_delimited
from reelgauge.operators.components import connected_components
from reelgauge.operators.distinct import partial_id_counts
from reelgauge.operators.joins import (
    join_overlapping,
    salt_hot_keys,
    with_group_aggregates,
)
from reelgauge.operators.means import exact_means, is_above_mean
from reelgauge.operators.medians import summary_stats_per_group
from reelgauge.operators.ranking import number_rows
from reelgauge.operators.running import cumulative_sums
from reelgauge.sources.tables import create_local_df
from tests.support import at, find_connected_components, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("size", [0, 1, 5, 3000])
def test_row_numbers_have_no_gaps(spark, size):
    rng = Random(size)
    rows = [(rng.choice([1, 1, rng.randrange(100)]), index) for index in range(size)]
    numbered_df = number_rows(
        create_local_df(spark, rows, "a int, b int"), ["a", "b"], "n"
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, n) for n, row in enumerate(sorted(rows), 1)
    ]


def test_medians_of_groups_that_span_partitions(spark):
    rng = Random(1)
    sizes = {"hot": 2000, "odd": 101, "pair": 2, "single": 1}
    values = {
        key: [rng.choice([0.0, rng.random()]) for _ in range(n)]
        for key, n in sizes.items()
    }
    pairs = [(key, value) for key in values for value in [*values[key], None]]
    df = create_local_df(
        spark, [(*p, i) for i, p in enumerate(pairs)], "k string, v double, id int"
    )
    stats_df = summary_stats_per_group(df, ["k"], "v", "id").select(
        "k", "count", "median"
    )
    assert collect_sorted_rows(stats_df) == [
        (key, sizes[key], median(values[key])) for key in sizes
    ]


@pytest.mark.parametrize("hot_keys", [1, 3, 1000])
def test_group_aggregates_include_keys_beyond_broadcast_limit(spark, hot_keys):
    keys = [0] * 50 + [key for key in range(1, 20) for _ in range(2)]
    df = create_local_df(spark, [(key,) for key in keys], "k int")
    joined_df = with_group_aggregates(
        df, "k", count("*").alias("size"), lane_rows=1, hot_keys=hot_keys
    )
    assert collect_sorted_rows(joined_df) == [(key, keys.count(key)) for key in keys]


def test_salting_splits_hot_key_and_preserves_join_result(spark):
    skewed_df = spark.range(3000).withColumn("k", greatest(col("id") - 2000, lit(0)))
    lookup_rows = [(0, "x"), (0, "y"), (5, "z"), (-1, "unused")]
    lookup_df = create_local_df(spark, lookup_rows, "k long, p string")
    left_df, right_df = salt_hot_keys(skewed_df, lookup_df, ["k"], lane_rows=100)
    assert left_df.groupBy("k", "lane").count().agg(F.max("count")).first()[0] < 150
    joined_df = left_df.join(right_df, ["k", "lane"]).drop("lane")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "k")
    )


def test_distinct_id_counts_handle_negative_and_extreme_ids(spark):
    rng = Random(4)
    ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        63,
        64,
        2**63 - 1,
        *rng.choices(range(-200, 200), k=600),
    ]
    rows = [(rng.choice(["a", None]), record_id) for record_id in ids * 2]
    counts_df = partial_id_counts(
        create_local_df(spark, rows, "k string, id bigint"), "id", ["k"]
    )
    expected = Counter(key for key, _ in set(rows))
    assert dict(counts_df.groupBy("k").sum("ids").collect()) == expected


def test_range_join_returns_each_overlapping_pair_once(spark):
    rng = Random(2)

    def generate_ranges() -> list[tuple]:
        starts = [rng.randrange(-50, 50) for _ in range(80)]
        return [
            (rng.randrange(2), start, start + rng.choice([-12, 0, 3, 40]))
            for start in starts
        ]

    left, right = generate_ranges(), generate_ranges()
    left_df = create_local_df(spark, left, "k int, a int, b int")
    right_df = create_local_df(spark, right, "k int, c int, d int")
    joined_df = join_overlapping(
        left_df, right_df, ["k"], ("a", "b"), ("c", "d"), cell_width=10
    )
    expected = [
        (k, a, b, c, d)
        for k, a, b in left
        for j, c, d in right
        if k == j and a < d and c < b
    ]
    assert collect_sorted_rows(joined_df) == sorted(expected)


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    rng = Random(3)
    chain_edges = list(pairwise(range(700)))
    star_edges = [(1000, leaf) for leaf in range(1001, 1400)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + star_edges + random_edges + [(3000, 3000)]
    labels_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    nodes_by_component = {}
    for node, component in labels_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == find_connected_components(edges)


@pytest.mark.parametrize("seconds", [[5], [0, 0, 1e-6], [0, 10, 20, 30, 7300]])
def test_split_by_time_assigns_each_row_to_one_batch(spark, seconds):
    rows = [(at(second),) for second in seconds]
    batches = split_by_time(create_local_df(spark, rows, "ts timestamp_ntz"), "ts", 3)
    assert [row for batch in batches for row in collect_sorted_rows(batch)] == rows


def test_explode_delimited_keeps_duplicates_unless_distinct(spark):
    df = create_local_df(spark, [("a/a",), (None,), (" ",)], "tags string")
    assert collect_sorted_rows(explode_delimited(df, "tags", "tag").select("tag")) == [
        ("a",),
        ("a",),
        ("unknown",),
    ]
    assert explode_delimited(df, "tags", "tag", distinct=True).count() == 2


def test_means_are_exact_at_any_magnitude_and_in_any_order(spark):
    groups = [[value] * 777 for value in (0.1, 7.3, 1 / 3, 1e-30, 1e20, 1.7e308)]
    groups += [
        [0.0009, 0.001, 0.0011],
        [1e-300, 1.0, 2.0],
        [0.1, 0.1, 0.09999999999999999],
    ]
    for exponent in (-300, -4, -1, 18, 300):
        groups += permutations(float(f"{digit}e{exponent}") for digit in (1, 2, 3))
    pairs = [(key, value) for key, values in enumerate(groups) for value in values]
    df = create_local_df(spark, pairs, "k int, v double")
    joined_df = df.join(exact_means(df, "k", "v"), "k")
    means = [sum(map(Fraction, map(repr, values))) / len(values) for values in groups]
    assert collect_sorted_rows(
        joined_df.select("k", "v", "mean", is_above_mean(col("v")))
    ) == sorted(
        (key, value, float(means[key]), Fraction(repr(value)) > means[key])
        for key, value in pairs
    )


def test_cumulative_sums_span_buckets_and_include_ties(spark):
    rng = Random(5)
    rows = [
        (rng.randrange(2), rng.randrange(-40, 40), rng.choice([None, 1, 7]))
        for _ in range(99)
    ]
    sums_df = cumulative_sums(
        create_local_df(spark, rows, "k int, at bigint, n int"), ["k"], ["n"], 10
    )
    assert collect_sorted_rows(sums_df) == sorted(
        (key, time, sum(n or 0 for k, t, n in rows if k == key and t <= time))
        for key, time, _ in rows
    )
