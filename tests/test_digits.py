"""Test sampling, training and scoring against single-node references and held-out accuracy."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from reelgauge.plans.digits import jobs, linear, models, queries, trainers
from reelgauge.plans.digits.sampler import deal_images
from reelgauge.plans.digits.trainers import Settings
from reelgauge.sources.tables import read_table
from tests.support import collect_sorted_rows, write_tables


def is_valid_image(image: dict) -> bool:
    pixels = image["pixels"] or []
    return len(pixels) == 784 and all(pixel in range(256) for pixel in pixels)


def read_images(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/digit_images.parquet").to_pylist()


def load_valid_samples(
    data_dir: str, split: str
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return image IDs, standardised features with a trailing bias column of ones, and labels."""
    valid_images = [
        image
        for image in read_images(data_dir)
        if image["data_split"] == split
        and image["label"] in range(10)
        and is_valid_image(image)
    ]
    features = (
        np.array([image["pixels"] for image in valid_images]) / 255 - 0.1307
    ) / 0.3081
    ids, labels = zip(*[(image["image_id"], image["label"]) for image in valid_images])
    return list(ids), np.c_[features, np.ones(len(valid_images))], np.array(labels)


def compute_nearest_centroid_accuracy(data_dir: str) -> float:
    (_, x_train, y_train), (_, x_test, y_test) = load_valid_samples(
        data_dir, "train"
    ), load_valid_samples(data_dir, "test")
    distances = [
        ((x_test - x_train[y_train == d].mean(axis=0)) ** 2).sum(axis=1)
        for d in range(10)
    ]
    return 100 * np.mean(np.argmin(distances, axis=0) == y_test)


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(features @ weights)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def run_local_gradient_descent(features: np.ndarray, labels: np.ndarray, batches: list):
    """Run Adadelta locally, yielding the linear model's weights after each batch of row indices."""
    weights = avg_sq_grad = avg_sq_delta = np.zeros((785, 10))
    for indices in batches:
        x = features[indices]
        grad = x.T @ (probabilities(x, weights) - np.eye(10)[labels[indices]]) / len(x)
        avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * grad * grad
        delta = grad * ((avg_sq_delta + 1e-6) / (avg_sq_grad + 1e-6)) ** 0.5
        avg_sq_delta = 0.9 * avg_sq_delta + 0.1 * delta * delta
        weights = weights - delta
        yield weights


@pytest.mark.parametrize("size, workers", [(1, 4), (2, 5), (7, 2), (12, 3)])
def test_padding_wraps_to_start_of_shuffled_order(spark, like_a_cluster, size, workers):
    assignments_df = deal_images(
        spark.range(size).toDF("image_id"), workers, batch_size=2, epochs=3
    )
    epochs = assignments_df.toPandas().sort_values("position").groupby("epoch")
    assert list(epochs.groups) == [1, 2, 3]
    for _, epoch_pdf in epochs:
        positions, order = range(size + -size % workers), list(
            epoch_pdf.image_id[:size]
        )
        assert sorted(order) == list(range(size))
        assert list(epoch_pdf.drop(columns="epoch").itertuples(index=False)) == [
            (p, p % workers, p // (2 * workers), p >= size, order[p % size])
            for p in positions
        ]


def test_shuffled_order_depends_only_on_seed(spark):
    ids_df = spark.range(500).toDF("image_id")
    assert collect_sorted_rows(deal_images(ids_df)) == collect_sorted_rows(
        deal_images(ids_df.repartition(7))
    )
    assert collect_sorted_rows(deal_images(ids_df)) != collect_sorted_rows(
        deal_images(ids_df, seed=43)
    )


def test_epochs_are_shuffled_independently(spark, shared_dir):
    assignments_pdf = (
        queries.epoch_shard_sampler(spark, shared_dir)
        .where("NOT is_padding")
        .toPandas()
    )
    positions = assignments_pdf.pivot(
        index="image_id", columns="epoch", values="position"
    )
    assert list(positions.index) == sorted(load_valid_samples(shared_dir, "train")[0])
    assert (
        np.abs(positions.reset_index().corr("spearman") - np.eye(3)).max(axis=None)
        < 0.1
    )


@pytest.mark.parametrize("workers", [None, 3])
def test_full_batch_training_matches_single_node_reference(spark, data_dir, workers):
    _, features, labels = load_valid_samples(data_dir, "train")
    all_indices = np.arange(len(labels))
    expected = [
        (
            n,
            -np.log(probabilities(features, w)[all_indices, labels]).mean(),
            np.linalg.norm(w),
        )
        for n, w in enumerate(
            run_local_gradient_descent(features, labels, [all_indices] * 20), 1
        )
    ]
    actual = collect_sorted_rows(
        queries.softmax_synchronous_training(spark, data_dir, workers)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-7)


def test_tree_aggregated_gradients_match_single_node_reference(spark, shared_dir):
    _, features, labels = load_valid_samples(shared_dir, "train")
    (expected,) = run_local_gradient_descent(features, labels, [slice(None)])
    with jobs.prepared(read_table(spark, shared_dir, "digit_images")) as data:
        run = jobs.train(data, Settings(workers=40, epochs=1), trainers.adadelta)
    np.testing.assert_allclose(run.model, expected.T.ravel(), atol=1e-12)


def test_quasi_newton_converges_with_non_increasing_loss():
    curvature = np.linspace(1, 30, linear.WEIGHT_COUNT)

    def quadratic_objective(weights: np.ndarray) -> tuple:
        return curvature @ (weights - 1e-3) ** 2 / 2, curvature * (weights - 1e-3)

    losses, weights = zip(
        *trainers.quasi_newton(quadratic_objective, Settings(epochs=40))
    )
    assert list(losses) == sorted(losses, reverse=True)
    np.testing.assert_allclose(weights[-1], 1e-3, rtol=1e-3)


def test_classifier_outperforms_nearest_centroid_baseline(spark, shared_dir, job_log):
    result_pdf = queries.digit_train_eval(spark, shared_dir).toPandas()
    assert sorted(result_pdf.image_id) == sorted(
        load_valid_samples(shared_dir, "test")[0]
    )
    accuracy = 100 * (result_pdf.predicted == result_pdf.label).mean()
    assert list(result_pdf.test_acc.unique()) == [pytest.approx(accuracy)]
    assert accuracy > compute_nearest_centroid_accuracy(shared_dir)
    for expected in ("left out", "epoch 1 mean loss=", "throughput_samples_s="):
        assert expected in job_log.text


def test_doubling_workers_preserves_accuracy(spark, shared_dir):
    baseline, scaled = sorted(queries.digit_worker_scaling(spark, shared_dir).collect())
    assert (baseline["world_size"], scaled["world_size"]) == (1, 2)
    assert (
        baseline["test_acc"]
        == scaled["test_acc"]
        > compute_nearest_centroid_accuracy(shared_dir)
    )
    samples_processed = Settings().epochs * len(
        load_valid_samples(shared_dir, "train")[0]
    )
    assert scaled["throughput_samples_s"] * scaled["train_time_s"] == pytest.approx(
        samples_processed
    )


@pytest.mark.parametrize("workers", [1, 2])
def test_workers_process_images_in_bounded_shards(
    spark, monkeypatch, largest_task, workers
):
    pixels_expr = "transform(sequence(1, 784), n -> (n * id % 256)::smallint) AS pixels"
    columns = (
        "id AS image_id",
        "'train' AS data_split",
        "(id % 10)::int AS label",
        pixels_expr,
    )
    runs = []
    with jobs.prepared(spark.range(1200).selectExpr(*columns)) as data:

        def train() -> None:
            runs.append(
                jobs.train(data, Settings(workers, epochs=1), trainers.adadelta)
            )

        train()
        monkeypatch.setattr(trainers, "SHARD_IMAGES", 300)
        assert 0 < largest_task(train) < 400
    np.testing.assert_allclose(runs[1].model, runs[0].model, atol=1e-12)


def test_model_is_independent_of_test_labels_and_worker_count(spark, shared_dir):
    images_df = read_table(spark, shared_dir, "digit_images")
    mislabelled_df = images_df.withColumn(
        "label", expr("if(data_split = 'test', 9 - label, label)")
    )

    def train_model(df, workers: int | None) -> np.ndarray:
        with jobs.prepared(df) as data:
            return jobs.train(data, Settings(workers), trainers.quasi_newton).model

    baseline = train_model(images_df, 1)
    np.testing.assert_allclose(
        train_model(mislabelled_df.repartition(4), None), baseline, atol=1e-9
    )
    np.testing.assert_allclose(train_model(images_df, 16), baseline, atol=1e-9)


def test_inference_scores_valid_images_and_returns_null_for_invalid(spark, data_dir):
    predictions = {
        row[0]: row[1:]
        for row in queries.digit_batch_inference(spark, data_dir).collect()
    }
    images = read_images(data_dir)
    probs_by_pixels = {}
    assert len(predictions) == len(images)
    for image in images:
        predicted, probs = predictions[image["image_id"]]
        if is_valid_image(image):
            assert (len(probs), sum(probs)) == (10, pytest.approx(1))
            assert predicted == np.argmax(probs)
            assert probs_by_pixels.setdefault(tuple(image["pixels"]), probs) == probs
        else:
            assert (predicted, probs) == (None, None)


def test_saved_model_round_trips_and_handles_all_invalid_images(
    spark, odd_dir, tmp_path
):
    model = np.random.default_rng(1).random(linear.WEIGHT_COUNT)
    models.save_model(spark, model, str(tmp_path))
    loaded = models.load_model(spark, str(tmp_path))
    np.testing.assert_array_equal(loaded, model, strict=True)
    invalid_df = read_table(spark, odd_dir, "digit_images").where("size(pixels) < 784")
    assert collect_sorted_rows(
        models.score_images(invalid_df, loaded).select("predicted").distinct()
    ) == [(None,)]


def test_pixel_standardisation_and_statistics(spark, tmp_path):
    black, dot = [0] * 784, [255] + [0] * 783
    images = [(1, "train", None, dot), (2, "train", 3, black), (3, "test", 1, dot)]
    data_dir = write_tables(
        tmp_path, digit_images=[*images, (4, "train", 1, [256, *dot[1:]])]
    )
    corner_pixels_df = queries.image_normalise(spark, data_dir).selectExpr(
        "features[0]", "features[783]"
    )
    np.testing.assert_allclose(
        collect_sorted_rows(corner_pixels_df),
        [(-0.4242, -0.4242), *[(2.8215, -0.4242)] * 2],
        1e-4,
    )
    first, second, *others = collect_sorted_rows(
        queries.pixel_stats_fit(spark, data_dir)
    )
    global_stats = 1 / 1568, 1567**0.5 / 1568
    assert first == pytest.approx((0, 2, 0.5, 0.5, *global_stats))
    assert second == pytest.approx((1, 2, 0, 0, *global_stats))
    assert len(others) == 782
