"""Toxicity filtering with a CNN classifier over full texts and per-language thresholds.

The network is trained on a bounded sample of the labelled texts. Calibration and scoring run on the
executors over all rows. Scores depend only on the text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from reelgauge.llm.batches import from_binary, slice_batches, to_binary, window_hashes
from reelgauge.llm.tables import text_hash
from reelgauge.llm.text import text_or_empty
from reelgauge.llm.text_cnn import Network, NetworkSettings, hash_words, train_network
from reelgauge.session import Batches
from reelgauge.sources.scratch import materialise, release

DEFAULT_THRESHOLD = 0.5
MAX_LANGUAGES = 10_000

_THRESHOLD_STEPS = 100
_CALIBRATION_FOLDS = 5
_BYTES_PER_WORD = 8
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network (None if there was no training data) and its calibrated thresholds."""

    network: Network | None
    thresholds: dict[str, float]


def _hash_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = to_binary(*hash_words(batch["text"]))
        yield batch.drop_columns("text").append_column("words", words)


def _score_batches(network: Network, batches: Batches) -> Batches:
    for batch in slice_batches(batches, size=2**20):
        scores = pa.array(network.predict(*hash_words(batch["text"])))
        yield batch.drop_columns("text").append_column("score", scores)


def _score_documents(
    docs: DataFrame, network: Network | None, *passthrough_cols: str
) -> DataFrame:
    unscored = docs.select(*passthrough_cols, lit(0.0).alias("score"))
    if network is None:
        return unscored
    texts = docs.select(*passthrough_cols, text_or_empty().alias("text"))
    return texts.mapInArrow(partial(_score_batches, network), unscored.schema)


def _collect_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_words: int
) -> pa.Table:
    """Sample full texts by id hash, within per-label limits, and collect their hashed `words`."""
    keyed_labels = labels.withColumn("lot", xxhash64("doc_id"))
    non_toxic, toxic = (
        keyed_labels.filter(col("toxic") == label).orderBy("lot").limit(max_rows)
        for label in (0, 1)
    )
    sampled_docs = docs.join(broadcast(non_toxic.union(toxic)), "doc_id")
    texts = sampled_docs.select(
        "toxic", "lot", text_hash(), text_or_empty().alias("text")
    )
    hashed = texts.mapInArrow(
        _hash_batches, texts.drop("text").schema.add("words", "binary")
    )
    hashed = materialise(hashed.distinct(), "toxicity-sample")

    remaining_bytes = [max_words * _BYTES_PER_WORD] * 2
    cutoff_keys = [None] * 2
    sizes = hashed.groupBy("toxic", "lot").agg(F.sum(length("words")))
    for label, sample_key, size in sorted(sizes.collect()):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            cutoff_keys[label] = sample_key
    sample = hashed.filter(col("lot") <= get(lit(cutoff_keys), "toxic")).toArrow()
    release(hashed)
    return sample


def _deduplicate_examples(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Remove near-duplicates and return the sample's texts and labels in a deterministic order.

    Duplicates would make their rare words look predictive. Most share their minimum shingle hash.
    """
    rows, unique_examples = [], {}
    for batch in sample.to_batches():
        buckets, offsets = from_binary(batch["words"], np.uint32)
        keys = zip(*(batch[name].to_pylist() for name in ("toxic", "lot", "text_hash")))
        rows += zip(keys, np.split(buckets.reshape(-1, 2), offsets[1:] // 2))
    for (label, _, content_hash), words in sorted(rows, key=lambda row: row[0]):
        shingles = window_hashes(words[:, 0], _SHINGLE_WORDS)
        unique_examples.setdefault(
            (label, shingles.min() if len(shingles) else content_hash), words
        )
    return list(unique_examples.values()), np.array(
        [label for label, _ in unique_examples]
    )


def calibrate_thresholds(scored: DataFrame, min_examples: int = 20) -> dict[str, float]:
    """Find the `score` threshold per `lang` that minimises classification errors against `toxic`.

    Thresholds are searched in steps of 0.01. Ties go to the one nearest the default, then to the
    lower. Null languages and those with fewer than `min_examples` of either label are omitted.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = (
        scored.filter("lang is not null")
        .groupBy("lang", "toxic", score_bin.alias("step"))
        .count()
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_toxic = col("toxic") == 1

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = candidates.groupBy("lang", "cut").agg(
        count_where((col("step") >= col("cut")) != is_toxic).alias("mistakes"),
        least(count_where(is_toxic), count_where(~is_toxic)).alias("examples"),
    )
    rank = struct(
        "mistakes", F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), "cut"
    )
    by_language = metrics.filter(col("examples") >= min_examples).groupBy("lang")
    thresholds = by_language.agg(F.min(rank)["cut"] / _THRESHOLD_STEPS).take(
        MAX_LANGUAGES + 1
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} languages")
    return dict(thresholds)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_words: int = 3_000_000,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`, `lang`) and `labels` (`doc_id`, `toxic` of 0 or 1).

    A hash-based split holds out a fifth of the labelled rows for threshold calibration. From the
    rest, at most `max_rows` texts and `max_words` words per label are collected for training.

    Labels that are null, have a null id or match no document are ignored. Conflicting labels
    resolve to 1, and duplicate rows count once. With no labels, the model scores every text 0.
    """
    docs = docs.select("doc_id", "text", "lang")
    valid_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("toxic")).join(
        docs, "doc_id", "left_semi"
    )
    valid_labels = materialise(valid_labels, "toxicity-labels")
    is_holdout = pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) == 0

    network = None
    texts, targets = _deduplicate_examples(
        _collect_sample(docs, valid_labels.filter(~is_holdout), max_rows, max_words)
    )
    if texts:
        network = train_network(texts, targets, settings)
    scored = _score_documents(
        docs.join(valid_labels.filter(is_holdout), "doc_id"), network, "lang", "toxic"
    )
    model = ToxicityModel(network, calibrate_thresholds(scored))
    release(valid_labels)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute a toxicity `score` from 0 to 1 for each row of `docs` (`doc_id`, `text`, `lang`).

    A document is `rejected` if its score is at or above its language's `threshold`. Null or
    uncalibrated languages use the default. Null text is treated as empty, and texts are never
    truncated. Rows with a null or duplicate `doc_id` are scored normally, empty input returns an
    empty result, and extra columns are ignored.
    """
    df = docs.select("doc_id", text_hash(), "lang", "text")
    scored = _score_documents(df, model.network, "doc_id", "text_hash", "lang")
    languages = lit(list(model.thresholds))
    values = lit(list(model.thresholds.values()))
    threshold_map = map_from_arrays(languages, values).cast("map<string, double>")
    threshold = coalesce(try_element_at(threshold_map, "lang"), lit(DEFAULT_THRESHOLD))
    rejected = (col("score") >= threshold).alias("rejected")
    return scored.select(
        "doc_id", "score", threshold.alias("threshold"), rejected, "text_hash"
    )


def _filter_toxic_batches(model: ToxicityModel, batches: Batches) -> Batches:
    for batch in _score_batches(model.network, batches):
        languages = batch["lang"].to_pylist()
        thresholds = [
            model.thresholds.get(lang, DEFAULT_THRESHOLD) for lang in languages
        ]
        yield batch.filter(batch["score"].to_numpy() < thresholds).select(["row"])


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that `score_toxicity` rejects, keeping all columns. Requires no shuffle."""
    if model.network is None:
        return docs
    df = docs.select(struct("*").alias("row"), "lang", text_or_empty().alias("text"))
    filtered = df.mapInArrow(
        partial(_filter_toxic_batches, model), df.select("row").schema
    )
    return filtered.select("row.*")
