"""Tests for the hidden Markov model using brute-force path sums, unigrams and held-out text."""

import math
import re
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from reelgauge.llm import hmm, language_model
from reelgauge.llm.batches import counts_to_offsets
from reelgauge.llm.language_model import ModelSettings, score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    reference_tokenise,
    words,
)

SEQUENCES = [[1, 0], [2], [0, 3, 3, 1, 2], [3, 1]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), counts_to_offsets(
    list(map(len, SEQUENCES))
)


def make_random_model() -> hmm.Parameters:
    counts = np.random.default_rng(1).random((8, 3)) * 20
    return hmm.estimate_parameters(hmm.Parameters.from_stacked(counts), prior_weight=1)


def compute_path_probabilities(
    model: hmm.Parameters, sequence: list[int]
) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[step] for step in pairwise(path))
        * math.prod(model.emission[sequence, path])
        for path in product(range(3), repeat=len(sequence))
    }


def test_likelihood_and_expected_counts_equal_sums_over_all_paths():
    model, likelihoods = make_random_model(), []
    expected = hmm.Parameters.from_stacked(np.zeros((8, 3)))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(model, sequence)
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            expected.start[path[0]] += prob / likelihoods[-1]
            for step in pairwise(path):
                expected.transition[step] += prob / likelihoods[-1]
            np.add.at(expected.emission, (sequence, path), prob / likelihoods[-1])
    np.testing.assert_allclose(
        hmm.log10_likelihoods(model, *FLATTENED_SEQUENCES), np.log10(likelihoods)
    )
    np.testing.assert_allclose(
        hmm.expected_counts(model, *FLATTENED_SEQUENCES).stacked(), expected.stacked()
    )


def test_scaling_prevents_underflow_on_long_sequences():
    uniform = hmm.estimate_parameters(
        hmm.Parameters.from_stacked(np.zeros((13, 2))), prior_weight=1
    )
    (score,) = hmm.log10_likelihoods(uniform, np.zeros(5000, int), np.array([0, 5000]))
    assert score == pytest.approx(-5000)


@pytest.fixture(scope="module")
def texts():
    """Return the edge-case texts plus texts in two synthetic languages with no shared words."""
    rng = Random(2)
    weights = [1 / rank for rank in range(1, 301)]
    samples = [
        rng.choices(words(n % 2, 300), weights, k=rng.randrange(150))
        for n in range(120)
    ]
    return EDGE_CASE_TEXTS + list(map(" ".join, samples))


def test_base_scores_are_exact_with_small_broadcast_vocabulary(
    spark, texts, like_a_cluster
):
    sequences = [[*reference_tokenise(text), None] for text in texts]
    counts = Counter(
        token for doc_id, seq in enumerate(sequences) if doc_id % 5 for token in seq
    )
    normaliser = counts.total() + 0.1 * (len(counts) + 1)
    settings = ModelSettings(frequent_words=10, iterations=0)
    actual = collect_by_id(
        score_documents(corpus(spark, texts), col("doc_id") % 5 == 0, settings)
    )
    for doc_id, seq in enumerate(sequences):
        n_known = sum(token in counts for token in seq)
        base_score = pytest.approx(
            sum(math.log10((counts[token] + 0.1) / normaliser) for token in seq)
        )
        assert actual[doc_id][1:6] == (
            doc_id % 5 == 0,
            len(seq),
            n_known,
            counts.total(),
            base_score,
        )


def test_hmm_beats_unigram_on_held_out_text_regardless_of_partitioning(spark, texts):
    settings = ModelSettings(prior_weight=100, piece_tokens=64)
    docs = corpus(spark, texts)
    coalesced, repartitioned = (
        score_documents(df, col("doc_id") % 5 == 0, settings)
        .orderBy("doc_id")
        .toPandas()
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    np.testing.assert_allclose(coalesced.score, repartitioned.score, rtol=1e-9)
    held_out = coalesced[coalesced.held_out].sum()
    assert (
        held_out.score - held_out.base_score
    ) / held_out.n_tokens > 0.7 * math.log10(2)


def test_non_broadcast_words_are_learned_per_state(spark):
    """Use two synthetic languages and broadcast only the most frequent word of each."""
    training = ["a a a a b c d e", "v v v v w x y z"] * 30
    docs = corpus(spark, ["a a b c", "a a w x", *training])
    partial, full = (
        collect_by_id(
            score_documents(
                docs, col("doc_id") < 2, ModelSettings(2, 2, size, prior_weight=1)
            )
        )
        for size in (2, 100)
    )
    assert partial[0]["score"] > partial[1]["score"] + 1
    assert [partial[n]["score"] for n in partial] == pytest.approx(
        [full[n]["score"] for n in partial]
    )


def test_first_token_probabilities_sum_to_one(spark):
    """With one state, a one-word text has probability P(word) * P(EOS) and an empty text P(EOS)."""
    eval_texts = ["", "a", "b", "c", "d", "unseen"]
    docs = corpus(spark, [*eval_texts, "a a a a b b c", "a d b"])
    actual = collect_by_id(
        score_documents(docs, col("doc_id") < 6, ModelSettings(states=1, iterations=1))
    )
    p_eos = 10 ** actual[0]["score"]
    assert p_eos + sum(
        10 ** actual[n]["score"] / p_eos for n in range(1, 6)
    ) == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = score_documents(
        corpus(spark, ["a b"]), lit(None).cast("boolean")
    ).collect()
    assert row[1:6] == (True, 3, 0, 0, 0.0) and -math.inf < row["score"] < 0


def test_rare_words_are_not_shuffled_individually_per_iteration(
    spark, like_a_cluster, events_of
):
    docs = corpus(spark, [" ".join(words(1, 2000))] * 4)

    def count_shuffle_records(iterations: int) -> int:
        settings = ModelSettings(iterations=iterations, frequent_words=10)
        _, events = events_of(lambda: score_documents(docs, lit(False), settings))
        return sum(map(int, re.findall(r'"Shuffle Records Written":(\d+)', events)))

    assert 0 < count_shuffle_records(1) - count_shuffle_records(0) < 200


def test_sharded_training_matches_unsharded_scores(spark, texts, monkeypatch):
    settings = ModelSettings(iterations=1, frequent_words=10, prior_weight=100)
    docs = corpus(spark, texts).repartitionByRange(6, "doc_id")

    def compute_scores() -> list[float]:
        scored = score_documents(docs, col("doc_id") > 90, settings)
        return [row["score"] for row in scored.orderBy("doc_id").collect()]

    unsharded_scores = compute_scores()
    monkeypatch.setattr(language_model, "_MIN_SHARE_TOKENS", 1)
    np.testing.assert_allclose(compute_scores(), unsharded_scores, rtol=1e-9)


def test_blocks_with_large_partial_counts_are_aggregated_sequentially(
    spark, monkeypatch
):
    byte_sizes = []
    sum_partials = language_model._added_up

    def spy_sum_partials(partials, states):
        byte_sizes.extend(partials.agg(F.sum(octet_length("counts"))).first())
        return sum_partials(partials, states)

    monkeypatch.setattr(language_model, "_added_up", spy_sum_partials)
    monkeypatch.setattr(language_model, "_MIN_SHARE_TOKENS", 1)
    text = lit(" ".join(words(1, 2000))).alias("text")
    docs = spark.range(5, numPartitions=5).select(col("id").alias("doc_id"), text)
    scored = score_documents(
        docs, lit(False), ModelSettings(iterations=0, frequent_words=10)
    )
    assert [row["n_known"] for row in scored.collect()] == [2001] * 5
    # One block's counts and the running totals are each the size of the initial count table.
    assert max(byte_sizes) < 2.1 * byte_sizes[0]
