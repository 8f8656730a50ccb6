"""Tests that job results are unchanged after task failures or loss of cached data."""

from collections.abc import Iterator

import numpy as np
import pytest

from reelgauge.plans.digits import jobs, trainers
from reelgauge.plans.digits.sampler import deal_images
from reelgauge.plans.movies.directors import collaboration_groups
from reelgauge.plans.publishing.datasets import publish_uploads
from reelgauge.plans.traffic.visits import numbered_visits
from reelgauge.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "job, table",
    [
        (numbered_visits, "api_requests"),
        (collaboration_groups, "movies_raw"),
        (deal_images, "digit_images"),
    ],
)
def test_task_retries_do_not_change_results(
    spark, odd_dir, like_a_cluster, kill_first_attempts, job, table
):
    df = read_table(spark, odd_dir, table)
    expected = collect_sorted_rows(job(df))
    kill_first_attempts()
    assert collect_sorted_rows(job(df)) == expected


def test_task_retries_do_not_change_published_files(
    spark, odd_dir, tmp_path, kill_first_attempts
):
    uploads_df = read_table(spark, odd_dir, "object_uploads")
    expected = collect_sorted_rows(publish_uploads(uploads_df, str(tmp_path / "calm")))
    kill_first_attempts()
    assert (
        collect_sorted_rows(publish_uploads(uploads_df, str(tmp_path / "rough")))
        == expected
    )


def test_training_recovers_from_task_failures_and_cache_loss(
    spark, odd_dir, kill_first_attempts
):
    def train_with_cache_eviction(*args) -> Iterator[trainers.Epoch]:
        for epoch in trainers.quasi_newton(*args):
            spark.catalog.clearCache()
            yield epoch

    def train_model(trainer: jobs.Trainer) -> np.ndarray:
        with jobs.prepared(read_table(spark, odd_dir, "digit_images")) as data:
            return jobs.train(
                data, trainers.Settings(workers=2, epochs=2), trainer
            ).model

    expected = train_model(trainers.quasi_newton)
    kill_first_attempts()
    np.testing.assert_array_equal(train_model(train_with_cache_eviction), expected)
