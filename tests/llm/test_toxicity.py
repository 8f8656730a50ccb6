"""Toxicity classifier tests: gradients, held-out accuracy, calibration. All texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelgauge.llm import queries, toxicity
from reelgauge.llm.tables import read_corpus_table
from reelgauge.llm.text_cnn import (
    NetworkSettings,
    credible_log_odds,
    hash_words,
    train_network,
)
from reelgauge.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus, words
from tests.support import collect_sorted_rows

VOCABULARY = words(1, 60)
FAST_SETTINGS = NetworkSettings(steps=100)


def make_sentence(rng: Random, injected_phrase: str = "") -> str:
    tokens = rng.choices(VOCABULARY, k=30)
    tokens.insert(rng.randrange(30), injected_phrase)
    return " ".join(tokens)


def hash_texts(texts: list[str]) -> list[np.ndarray]:
    buckets, offsets = hash_words(pa.array(texts))
    return np.split(buckets, offsets[1:-1])


def make_labels_df(spark, rows: list):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(2)
    docs_df = corpus(
        spark, [make_sentence(rng, "" if n % 4 else "grumble") for n in range(300)]
    )
    return docs_df, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(300)])


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit_toxicity(*examples, settings=FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng, labels = Random(3), np.array([0, 1] * 4)
    texts = [make_sentence(rng) for _ in labels]
    network = train_network(hash_texts(texts), labels, NetworkSettings(steps=3))
    gradients = network.gradients(hash_texts(texts), labels)
    for name in gradients:
        setattr(network, name, getattr(network, name).astype(float))

    def compute_perturbed_loss(name: str, perturbation: np.ndarray) -> float:
        getattr(network, name)[:] += perturbation
        predicted = network.predict(*hash_words(pa.array(texts)))
        getattr(network, name)[:] -= perturbation
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    for name, gradient in gradients.items():
        # Zeros beyond a filter's width and in the last embedding are padding, not weights.
        perturbation = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        perturbation *= getattr(network, name) != 0
        central_diff = (
            compute_perturbed_loss(name, perturbation)
            - compute_perturbed_loss(name, -perturbation)
        ) / 2
        assert central_diff == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_wide_filters_learn_word_order():
    rng, labels = Random(4), np.arange(800) % 2
    texts = [
        make_sentence(rng, "get lost" if label else "lost get") for label in labels
    ]
    settings = NetworkSettings(steps=1500, embedding_rate=1.0)
    network = train_network(hash_texts(texts[:600]), labels[:600], settings)
    predicted = network.predict(*hash_words(pa.array(texts[600:]))) >= 0.5
    assert (predicted == labels[600:]).mean() > 0.95


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    long_text = " ".join(Random(5).choices(VOCABULARY, k=200_000))
    texts = [f"{long_text} GRUMBLE!!", long_text, *EDGE_CASE_TEXTS]
    rows_by_id = collect_by_id(toxicity.score_toxicity(corpus(spark, texts), model))
    assert [doc_id for doc_id, row in rows_by_id.items() if row["rejected"]] == [0]
    assert rows_by_id[2]["score"] == pytest.approx(rows_by_id[3]["score"])
    filtered_df = toxicity.drop_toxic(corpus(spark, texts), model)
    assert (
        collect_sorted_rows(filtered_df.select("doc_id", "text"))
        == list(enumerate(texts))[1:]
    )


def test_batch_scores_match_individual_scores(model):
    texts = ["grumble", "", make_sentence(Random(6)), "grumble"]
    individual_scores = [
        model.network.predict(*hash_words(pa.array([text])))[0] for text in texts
    ]
    np.testing.assert_allclose(
        model.network.predict(*hash_words(pa.array(texts))), individual_scores, 1e-5
    )


@pytest.mark.parametrize("block", [1, 2, 7, 34])
def test_scores_are_independent_of_block_size(model, block):
    rng = Random(7)
    texts = [
        "",
        make_sentence(rng, "grumble"),
        "",
        "",
        make_sentence(rng),
        "grumble",
        make_sentence(rng),
        "",
    ]
    inputs = hash_words(pa.array(texts))
    single_block_scores = model.network.predict(*inputs, block=10_000)
    np.testing.assert_allclose(
        model.network.predict(*inputs, block=block), single_block_scores, 1e-4
    )


def test_initial_log_odds_are_large_only_for_significant_words():
    positives, counts = np.array([(30, 30), (3, 3), *[(10, 100)] * 50_000]).T
    significant, spurious, neutral, *_ = credible_log_odds(
        positives, counts, base_rate=0.1
    )
    assert significant > 5 and 0 < spurious < 0.1 and neutral == pytest.approx(0)


def test_toxic_word_evidence_accumulates_across_text():
    rng = Random(8)
    labels = (np.arange(1200) % 4 == 0).astype(int)
    toxic_words = words(9, 12)
    texts = []
    for label in labels:
        injected_words = (
            rng.sample(toxic_words, 5)
            if label
            else [rng.choice(toxic_words), "", "", "", ""]
        )
        texts.append(" ".join(make_sentence(rng, word) for word in injected_words))
    network = train_network(hash_texts(texts[:900]), labels[:900])
    predicted = network.predict(*hash_words(pa.array(texts[900:]))) >= 0.5
    assert (predicted == labels[900:]).mean() > 0.95


def test_training_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs_df, labels_df = examples
    invalid_labels_df = make_labels_df(spark, [(None, 1), (1, None), (2, 7), (999, 1)])
    retrained_model = toxicity.fit_toxicity(
        docs_df.union(docs_df).repartition(3),
        labels_df.union(labels_df).union(invalid_labels_df),
        settings=FAST_SETTINGS,
    )
    np.testing.assert_array_equal(
        retrained_model.network.filters, model.network.filters
    )


def test_training_sample_respects_row_and_word_limits(examples):
    row_limited_sample = toxicity._collect_sample(
        *examples, max_rows=20, max_words=10**6
    )
    assert np.bincount(row_limited_sample["toxic"]).tolist() == [20, 20]
    texts, _ = toxicity._deduplicate_examples(
        toxicity._collect_sample(*examples, max_rows=20, max_words=92)
    )
    assert sorted(map(len, texts)) == [30, 30, 30, 31, 31]


def test_calibrated_thresholds_minimise_errors_per_language(spark):
    rows = [
        ("low", 0, 0.1),
        ("low", 1, 0.255),
        ("high", 0, 0.805),
        ("high", 1, 1.0),
    ] * 3
    rows += [
        ("low", 0, 0.9),
        ("rare", 0, 0.7),
        ("rare", 1, 0.9),
        (None, 1, 0.1),
        (None, 0, 0.0),
    ]
    scored_df = create_local_df(spark, rows, "lang string, toxic int, score double")
    assert toxicity.calibrate_thresholds(scored_df, min_examples=2) == {
        "low": 0.25,
        "high": 0.81,
    }


def test_language_affects_threshold_but_not_score(spark, model):
    lenient_model = toxicity.ToxicityModel(model.network, {"xx": 2.0})
    docs_df = corpus(
        spark, [(n, "grumble", lang) for n, lang in enumerate(["xx", "en", None])]
    )
    actual = collect_sorted_rows(
        toxicity.score_toxicity(docs_df, lenient_model).select(
            "doc_id", "rejected", "score"
        )
    )
    assert [rejected for _, rejected, _ in actual] == [False, True, True]
    assert len({round(score, 6) for *_, score in actual}) == 1
    assert collect_sorted_rows(
        toxicity.drop_toxic(docs_df, lenient_model).select("doc_id")
    ) == [(0,)]


def test_held_out_accuracy_exceeds_baseline(spark, shared_dir):
    labels_df = read_corpus_table(spark, shared_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, shared_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    predictions = predictions.toPandas()
    assert (predictions.predicted == predictions.toxic).mean() > max(
        0.9, 1 - predictions.toxic.mean()
    )
