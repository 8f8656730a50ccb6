"""Test reports on synthetic training runs against hand-calculated expected results."""

import math

import pytest

from reelgauge.plans.training import queries
from tests.support import INF, NAN, at, approx_rows, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def training_dir(spark, tmp_path_factory):
    # Worker count, start and end time for runs 1 to 5. Run 4 crashed; run 5 has zero duration.
    run_specs = [
        (2, 0, at(25)),
        (1, 0, at(90)),
        (1, 0, at(40)),
        (1, 9, None),
        (1, 9, at(9)),
    ]
    runs = [
        (n, "e", r[0], 2, 64, 1.0, 500, at(r[1]), r[2])
        for n, r in enumerate(run_specs, 1)
    ]
    steps = [
        (1, 0, 1, 0, at(1), 0.12345),
        (1, 1, 1, 0, at(3.5), 2.0),
        (1, 0, 1, 1, at(4), 1.0),
        (1, 1, 1, 1, at(4), INF),
        (1, 0, 2, 100, at(9), NAN),
        (2, 0, 1, 99, at(1), 3.0),
    ]
    images = [
        (1, "test", 0),
        (2, "test", 0),
        (3, "test", 9),
        (4, "train", 0),
        (5, "test", 10),
    ]
    tied = [5000.0] * 10
    confident = [0.0, 1000.0] + [0.0] * 8
    scores = [
        (1, 1, tied),
        (1, 2, confident),
        *[(1, image_id, tied) for image_id in (3, 4, 5, 6)],
    ]
    scores += [(2, 1, tied[1:]), (2, 2, [NAN, *tied[1:]]), (2, 3, [None, *tied[1:]])]
    return write_tables(
        tmp_path_factory.mktemp("training"),
        train_runs=runs,
        train_steps=steps * 2,
        digit_images=images,
        class_scores=scores * 2,
    )


EXPECTED_REPORTS = {
    queries.epoch_mean_loss: [
        (1, 1, 0, 2, 0, 0.561725),
        (1, 1, 1, 2, 1, None),
        (1, 2, 0, 1, 1, None),
        (2, 1, 0, 1, 0, 3.0),
    ],
    queries.loss_progress_samples: [(1, 1, 0, at(1), 0.1235), (1, 2, 100, at(9), None)],
    queries.train_straggler_wait: [(1, 0, 2, 2.5, 1), (1, 1, 2, 0.0, 2)],
    queries.run_test_accuracy: [(1, 3, 1, 100 / 3)],
    queries.run_confusion_matrix: [
        (1, 0, 0, 1, 0.5),
        (1, 0, 1, 1, 0.5),
        (1, 9, 0, 1, 1.0),
    ],
    queries.run_test_cross_entropy: [(1, 3, (2 * math.log(10) + 1000) / 3, 1000.0)],
    queries.train_run_results: [
        (1, 2, 2, 25.0, 40.0, 100 / 3),
        (2, 1, 2, 90.0, 1000 / 90, None),
        (3, 1, 2, 40.0, 25.0, None),
        (5, 1, 2, 0.0, None, None),
    ],
    queries.train_scaling_speedup: [
        (1, "e", 2, 64, 500, 2, 25.0, 1.6, 0.8),
        (3, "e", 2, 64, 500, 1, 40.0, 1.0, 1.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_REPORTS, ids=lambda query: query.__name__)
def test_training_reports(spark, training_dir, query):
    assert collect_sorted_rows(query(spark, training_dir)) == approx_rows(
        *EXPECTED_REPORTS[query]
    )
