"""Score documents with a hidden Markov language model trained on the same corpus by Baum-Welch.

The model has a symbol for each word common enough to learn from, an end-of-text symbol, and one
pooled symbol for all other words, which are distinguished by their corpus counts. Only the most
frequent words are broadcast. The long tail stays distributed, and each block of texts is joined to
the tail words it contains. Tail counts are stored and shuffled as packed arrays, one per word
bucket and text block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from reelgauge.llm import hmm
from reelgauge.llm.batches import (
    from_binary,
    hash_strings,
    slice_batches,
    counts_to_offsets,
    concat_ranges,
    run_length_encode,
    split_words,
    to_binary,
)
from reelgauge.llm.text import text_or_empty
from reelgauge.operators.joins import join_skewed
from reelgauge.session import Batches, get_task_count
from reelgauge.sources.scratch import materialise, release

_RARE, _END, _FIRST_WORD = 0, 1, 2
_SYMBOL_TYPE = "<u2"
# Probability of jumping to a random state in the first training iteration.
_FIRST_JUMP_RATE = 0.01
# Counts are keyed by cell: a row index into the broadcast counts, or a tail word's hash with this
# bit set.
_IN_TAIL = np.uint64(2**63)
_CELL_TYPE = "<u8"
# Must match the seed of Spark's `xxhash64`.
_HASH_SEED = 42
_TOKENS_PER_BUCKET = 2**21
# Bytes of text per block. A block shuffles one row of counts per distinct word.
_BLOCK_BYTES = 16 * 2**20
# The counts shuffled in a pass are larger than the input text, so blocks are processed one shard at
# a time. Each shard's shuffle is about the size of the input text.
_SHARE_BYTES_PER_TOKEN = 6
_MIN_SHARE_TOKENS = 2**22
_COUNTS_SCHEMA = "bucket bigint, cells binary, counts binary"
_SCORE_SCHEMA = """row bigint, doc_id bigint, held_out boolean, n_tokens bigint,
    pooled array<bigint>, symbol_known bigint, symbol_gain double, symbol_score double"""


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters."""

    states: int = 8
    iterations: int = 3
    # Maximum number of words whose emissions are broadcast; tail emissions are joined.
    frequent_words: int = 2**16 - _FIRST_WORD
    # Length and frequency limits for a word to get its own emission probabilities.
    max_letters: int = 100
    min_count: int = 3
    # Pseudocount added to every word, including the unknown word.
    smoothing: float = 0.1
    prior_weight: float = 10_000
    # Training splits long texts into chunks of this many tokens to bound memory use. All chunks
    # are counted, and scoring always processes a text as one sequence.
    piece_tokens: int = 512


class _SymbolTable(NamedTuple):
    """The frequent words and each symbol's training count (0 for the rare symbol)."""

    words: pa.Array
    counts: np.ndarray


class _Counts(NamedTuple):
    """Counts from one training pass: the broadcast part, all cells by `bucket`, and totals."""

    frequent: hmm.Parameters
    stored: DataFrame
    whole: tuple[int, np.ndarray]


class _TailCounts(NamedTuple):
    """The tail words that occur in a block and their per-state counts."""

    cells: np.ndarray
    counts: np.ndarray


def _has_emissions(settings: ModelSettings) -> Column:
    return (F.col("count") >= settings.min_count) & (
        length("word") <= settings.max_letters
    )


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, size=8 * 2**20):
        word_counts = pc.value_counts(split_words(pc.ascii_lower(batch["text"]))[0])
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _build_symbol_table(
    vocab_df: DataFrame, n_docs: int, settings: ModelSettings
) -> _SymbolTable:
    ranked_df = vocab_df.filter(_has_emissions(settings)).orderBy(desc("count"), "word")
    words, counts = ranked_df.limit(settings.frequent_words).toArrow().columns
    return _SymbolTable(
        words.combine_chunks(), np.concatenate([[0, n_docs], counts.to_numpy()])
    )


def _hash_to_cells(words: pa.Array) -> np.ndarray:
    return hash_strings(words, _HASH_SEED) | _IN_TAIL


def _encode(table: _SymbolTable, batches: Batches) -> Batches:
    bytes_read = 0
    for batch in slice_batches(batches, size=8 * 2**20):
        n_bytes = pc.sum(pc.binary_length(batch["text"])).as_py()
        slice_id = (bytes_read + n_bytes // 2) // _BLOCK_BYTES
        bytes_read = bytes_read + n_bytes
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        symbols = (
            pc.add(pc.index_in(words, table.words), _FIRST_WORD)
            .fill_null(_RARE)
            .to_numpy()
        )
        is_rare = symbols == _RARE
        cells = to_binary(
            _hash_to_cells(words.filter(is_rare)), counts_to_offsets(is_rare)[offsets]
        )
        terminated = np.insert(symbols, offsets[1:], _END).astype(_SYMBOL_TYPE)
        packed = to_binary(terminated, offsets + np.arange(len(offsets)))
        rows = batch.drop_columns("text").append_column(
            "slice", pa.repeat(slice_id, len(batch))
        )
        yield rows.append_column("symbols", packed).append_column("cells", cells)


def _initial_counts(
    frequent: int, model: hmm.Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> hmm.Parameters:
    """Initialise counts by assigning each sequence to one state, based on its most frequent word.

    Texts of the same language or type tend to share that word, so the states separate much faster
    than with random initialisation.
    """
    n_symbols, states = shape = model.emission.shape
    chunks = np.split(np.where(symbols < frequent, symbols, _RARE), offsets[1:-1])
    word_counts = (
        np.unique(chunk[chunk >= _FIRST_WORD], return_counts=True) for chunk in chunks
    )
    state_ids = np.array(
        [ids[freq.argmax()] % states if len(ids) else 0 for ids, freq in word_counts]
    )
    flat_idx = np.repeat(state_ids, np.diff(offsets))
    flat_idx += symbols * states
    return hmm.Parameters(
        np.bincount(state_ids, minlength=states),
        np.diag(np.bincount(state_ids, np.diff(offsets) - 1, states)),
        np.bincount(flat_idx, minlength=n_symbols * states).reshape(shape),
    )


def _expected_counts(
    jump_rate: float, model: hmm.Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> hmm.Parameters:
    smoothed = (1 - jump_rate) * model.transition + jump_rate / len(model.start)
    return hmm.expected_counts(model._replace(transition=smoothed), symbols, offsets)


def _state_columns(states: int) -> list[str]:
    return [f"state_{state}" for state in range(states)]


def _unpack_counts(rows: pa.Table, states: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the `cells` and per-state `counts` of all rows."""
    cells, _ = from_binary(rows["cells"].combine_chunks(), _CELL_TYPE)
    counts, _ = from_binary(rows["counts"].combine_chunks(), float)
    return cells, counts.reshape(-1, states)


def _pack_by_bucket(buckets: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Bucket equal-length columns by `cells` and pack them into one row per bucket."""
    bucket_ids = (columns["cells"] % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, offsets = run_length_encode(bucket_ids[order])
    packed = {
        name: to_binary(col.take(order, axis=0), offsets)
        for name, col in columns.items()
    }
    return {"bucket": pa.array(unique_buckets, pa.int64())} | packed


def _zero_counts(buckets: int, states: int, batches: Batches) -> Batches:
    for batch in batches:
        cells = _hash_to_cells(batch["word"])
        counts = np.zeros((len(batch), states))
        yield pa.record_batch(_pack_by_bucket(buckets, cells=cells, counts=counts))


def _added_up(partials: DataFrame, states: int) -> DataFrame:
    """Sum partial counts by cell and materialise two rows per `bucket`, split by `in_tail`.

    Each row holds its cells in ascending order, their number (`size`) and their per-state totals.
    """
    columns = _state_columns(states)

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        cells, counts = _unpack_counts(rows, states)
        cells, inverse = np.unique(cells, return_inverse=True)
        sums = np.column_stack(
            [np.bincount(inverse, col, len(cells)) for col in counts.T]
        )
        sums = sums.astype(float, copy=False)
        offsets = np.array([0, cells.searchsorted(_IN_TAIL), len(cells)])
        totals = np.stack(
            [part.sum(axis=0) for part in np.split(sums, offsets[1:2])], axis=1
        )
        packed = {
            "cells": to_binary(cells, offsets),
            "counts": to_binary(sums, offsets),
        }
        stats = {
            "in_tail": [False, True],
            "size": np.diff(offsets),
            **dict(zip(columns, totals)),
        }
        return pa.table({"bucket": rows["bucket"].take([0, 0])} | packed | stats)

    fields = [
        _COUNTS_SCHEMA,
        "in_tail boolean, size bigint",
        *(f"{col} double" for col in columns),
    ]
    sums_df = partials.groupBy("bucket").applyInArrow(
        aggregate_bucket, ", ".join(fields)
    )
    return materialise(sums_df, "state-counts")


def _map_blocks(
    rows: DataFrame,
    cells_df: DataFrame,
    counts: _Counts,
    prior: float,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply `func(block, tail, model, symbols, offsets)` to each block of the encoded `rows`.

    The model and symbols cover the frequent words, followed by that block's `tail` words.
    """
    frequent = counts.frequent
    global_totals = counts.whole
    states = len(counts.frequent.start)

    def look_up_counts(requests: pa.Table, bucket: pa.Table) -> pa.Table:
        keys, offsets = from_binary(requests["cells"].combine_chunks(), _CELL_TYPE)
        cells, by_state = _unpack_counts(bucket, states)
        indices = cells.searchsorted(keys)
        is_match = np.append(cells, np.uint64(0))[indices] == keys
        indices, offsets = indices[is_match], counts_to_offsets(is_match)[offsets]
        packed = [
            to_binary(values.take(indices, axis=0), offsets)
            for values in (cells, by_state)
        ]
        return pa.table([requests["block"], *packed], ["block", "cells", "counts"])

    def map_block(block: pa.Table, tail: pa.Table) -> pa.Table:
        symbols, offsets = from_binary(block["symbols"].combine_chunks(), _SYMBOL_TYPE)
        rare_cells, _ = from_binary(block["cells"].combine_chunks(), _CELL_TYPE)
        symbols, (cells, by_state) = symbols.astype(np.int32), _unpack_counts(
            tail, states
        )
        tail_ids = pc.add(
            pc.index_in(pa.array(rare_cells), pa.array(cells)), len(frequent.emission)
        )
        symbols[symbols == _RARE] = tail_ids.fill_null(_RARE).to_numpy()
        model = hmm.estimate_parameters(
            frequent._replace(emission=np.vstack([frequent.emission, by_state])),
            prior,
            global_totals,
        )
        return func(block, _TailCounts(cells, by_state), model, symbols, offsets)

    lookup = (
        counts.stored.filter("in_tail")
        .select("bucket", "cells", "counts")
        .groupBy("bucket")
    )
    cogrouped = cells_df.groupBy("bucket").cogroup(lookup)
    tail_df = cogrouped.applyInArrow(
        look_up_counts, "block bigint, cells binary, counts binary"
    )
    return (
        rows.groupBy("block")
        .cogroup(tail_df.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _required_cells(rows: DataFrame, buckets: int) -> DataFrame:
    """Materialise the distinct rare-word `cells` for each `block` and `bucket`."""

    def deduplicate_cells(block: pa.Table) -> pa.Table:
        cells, _ = from_binary(block["cells"].combine_chunks(), _CELL_TYPE)
        packed = _pack_by_bucket(buckets, cells=run_length_encode(np.sort(cells))[0])
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(packed["bucket"]))} | packed
        )

    by_block = rows.select("block", "cells").groupBy("block")
    cells_df = by_block.applyInArrow(
        deduplicate_cells, "block bigint, bucket bigint, cells binary"
    )
    return materialise(cells_df, "cells")


def _estimate_shard_count(
    cells_df: DataFrame, frequent: int, n_tokens: int, states: int
) -> int:
    """Estimate the shards per pass needed to keep the counts on disk proportional to `n_tokens`.

    A block receives one row for each of its cells in `cells_df`, and emits those rows plus the
    `frequent` ones.
    """
    if n_tokens < _MIN_SHARE_TOKENS:
        return 1
    width = np.dtype(_CELL_TYPE).itemsize
    agg_exprs = zeroifnull(F.sum(octet_length("cells"))), count_distinct("block")
    n_bytes, n_blocks = cells_df.agg(*agg_exprs).first()
    shuffle_bytes = (2 * n_bytes // width + n_blocks * frequent) * (
        width + states * np.dtype(float).itemsize
    )
    n_shards = math.ceil(shuffle_bytes / (_SHARE_BYTES_PER_TOKEN * n_tokens))
    return max(min(n_shards, n_blocks, n_tokens // _MIN_SHARE_TOKENS + 1), 1)


def _count_block(
    count: Callable,
    piece_tokens: int,
    buckets: int,
    _block: pa.Table,
    tail: _TailCounts,
    model: hmm.Parameters,
    symbols: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    n_chunks = -(-np.diff(offsets) // piece_tokens)
    starts = (
        np.repeat(offsets[:-1], n_chunks) + concat_ranges(0, n_chunks) * piece_tokens
    )
    if len(starts):
        totals = count(model, symbols, np.append(starts, len(symbols))).stacked()
    else:
        # A block whose texts are all held out has nothing to count.
        totals = np.zeros_like(model.stacked())
    nonzero = np.flatnonzero(totals @ np.ones(totals.shape[1], totals.dtype))
    totals, n_broadcast = totals[nonzero].astype(float, copy=False), len(totals) - len(
        tail.cells
    )
    cells = np.append(np.arange(n_broadcast, dtype=_CELL_TYPE), tail.cells)
    return pa.table(_pack_by_bucket(buckets, cells=cells[nonzero], counts=totals))


def _train(
    shards: list[tuple[DataFrame, DataFrame]],
    vocab_df: DataFrame,
    size: int,
    buckets: int,
    settings: ModelSettings,
) -> _Counts:
    """Run Baum-Welch, computing expected counts per block and aggregating them in a shuffle.

    Each entry in `shards` pairs the rows of a subset of blocks with their `_required_cells`.
    """
    states = settings.states
    prior = settings.prior_weight
    words_df = vocab_df.filter(_has_emissions(settings)).select("word")
    zeros_df = words_df.mapInArrow(
        partial(_zero_counts, buckets, states), _COUNTS_SCHEMA
    )
    zeros = np.zeros((1 + states + size, states))
    counts = _Counts(
        hmm.Parameters.from_stacked(zeros),
        _added_up(zeros_df, states),
        (size, zeros[0]),
    )
    rates = (
        0 if iteration else _FIRST_JUMP_RATE for iteration in range(settings.iterations)
    )
    agg_exprs = [zeroifnull(F.sum(name)) for name in ("size", *_state_columns(states))]
    for count_fn in [
        partial(_initial_counts, size),
        *(partial(_expected_counts, r) for r in rates),
    ]:
        block_fn = partial(_count_block, count_fn, settings.piece_tokens, buckets)
        previous_dfs = []
        for shard_df, cells_df in shards:
            partials_df = _map_blocks(
                shard_df, cells_df, counts, prior, block_fn, _COUNTS_SCHEMA
            )
            for previous_df in previous_dfs:
                partials_df = partials_df.union(previous_df.select(partials_df.columns))
            counts_df = _added_up(partials_df, states)
            release(*previous_dfs)
            previous_dfs = [counts_df]
        release(counts.stored)
        broadcast = counts_df.filter("not in_tail").select("cells", "counts").toArrow()
        (cells, by_state), stacked = _unpack_counts(broadcast, states), zeros.copy()
        stacked[cells] = by_state
        frequent = hmm.Parameters.from_stacked(stacked)
        n_tail, *tail_totals = counts_df.filter("in_tail").agg(*agg_exprs).first()
        counts = _Counts(
            frequent,
            counts_df,
            (size + n_tail, frequent.emission.sum(axis=0) + tail_totals),
        )
    return counts


def _score_block(
    counts: np.ndarray,
    smoothing: float,
    block: pa.Table,
    tail: _TailCounts,
    model: hmm.Parameters,
    symbols: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    rare_cells, _ = from_binary(block["cells"].combine_chunks(), np.int64)
    is_pooled = symbols == _RARE
    pooled = rare_cells[is_pooled[is_pooled | (symbols >= len(counts))]]
    # State posteriors sum to 1 per occurrence, so a word's per-state counts sum to its frequency.
    counts = np.append(counts, np.rint(tail.counts.sum(axis=1)))
    gains = np.log10(1 + counts / smoothing)
    metrics = {
        "n_tokens": np.diff(offsets),
        "pooled": pa.ListArray.from_arrays(
            counts_to_offsets(is_pooled)[offsets], pooled
        ),
        "symbol_known": np.add.reduceat((counts > 0)[symbols], offsets[:-1]),
        "symbol_gain": np.add.reduceat(gains[symbols], offsets[:-1]),
        "symbol_score": hmm.log10_likelihoods(model, symbols, offsets),
    }
    return pa.table(
        {name: block[name] for name in ("row", "doc_id", "held_out")} | metrics
    )


def _pooled_sums(
    rows: DataFrame, vocab_df: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Count the known `pooled` words per `row` and sum their log gain over unknown words."""
    tokens_df = rows.select("row", "held_out", explode("pooled").alias("cell"))
    # A word that is rare in training can be a hot key only among the held-out rows.
    sizes_df = tokens_df.filter("held_out").groupBy("cell").count()
    gain = log10(1 + F.col("count") / settings.smoothing).alias("gain")
    cell = xxhash64("word").bitwiseOR(int(_IN_TAIL.view(np.int64))).alias("cell")
    gains_df = vocab_df.filter(~_has_emissions(settings)).select(cell, gain)
    by_row = join_skewed(
        tokens_df.drop("held_out"), gains_df, "cell", sizes=sizes_df
    ).groupBy("row")
    return by_row.agg(
        F.count("*").alias("pooled_known"), F.sum("gain").alias("pooled_gain")
    )


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows of `docs` that are not `held_out`, and return scores for every input row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    `score` is the model's exact log10 probability of the whole text, and `base_score` is the same
    under a smoothed unigram model. `n_known` is how many of a text's `n_tokens` occur in the
    training set, which has `train_tokens` tokens.

    A null or empty text has only the end-of-text token. A null `held_out` is treated as true, and
    with no training data every token is unknown. Duplicate rows are all counted, and rows with a
    null or duplicate `doc_id` are scored normally. Empty input gives empty output, and extra
    columns are ignored.
    """
    if settings.frequent_words + _FIRST_WORD > np.iinfo(_SYMBOL_TYPE).max + 1:
        raise ValueError("frequent_words is too large for two-byte symbols")
    smoothing = settings.smoothing
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), is_held_out, text_or_empty().alias("text")
    )
    train_df = texts_df.filter("not held_out").select("text")

    by_word = train_df.mapInArrow(_count_words, "word string, count bigint").groupBy(
        "word"
    )
    vocab_df = materialise(by_word.agg(F.sum("count").alias("count")), "vocabulary")
    n_docs = train_df.count()
    table = _build_symbol_table(vocab_df, n_docs, settings)
    n_tokens, vocab_size = vocab_df.agg(
        zeroifnull(F.sum("count")) + n_docs, F.count("*")
    ).first()
    # Log10 probability of an out-of-vocabulary (OOV) word among all tokens, and among rare words.
    oov_logp = -math.log10(n_tokens / smoothing + vocab_size + (n_docs > 0) + 1)
    n_rare_tokens = n_tokens - int(table.counts.sum())
    rare_oov_logp = -math.log10(
        n_rare_tokens / smoothing + vocab_size - len(table.words) + 1
    )

    schema = (
        "doc_id bigint, held_out boolean, slice bigint, symbols binary, cells binary"
    )
    # An odd stride between partitions distributes their blocks evenly across shards.
    block_id = spark_partition_id().cast("bigint") * (2**32 + 1) + F.col("slice")
    id_cols = {"row": monotonically_increasing_id(), "block": block_id}
    encoded_df = (
        texts_df.mapInArrow(partial(_encode, table), schema)
        .withColumns(id_cols)
        .drop("slice")
    )
    encoded_df = materialise(encoded_df, "symbols")
    buckets = max(get_task_count(docs.sparkSession), n_tokens // _TOKENS_PER_BUCKET)
    cells_df = _required_cells(encoded_df, buckets)
    n_shards = _estimate_shard_count(
        cells_df, len(table.counts), n_tokens, settings.states
    )
    encoded_train_df = encoded_df.filter("not held_out").select(
        "block", "symbols", "cells"
    )
    shard_filters = [F.col("block") % n_shards == shard for shard in range(n_shards)]
    shards = [
        (encoded_train_df.filter(cond), cells_df.filter(cond)) for cond in shard_filters
    ]
    counts = _train(shards, vocab_df, len(table.counts), buckets, settings)

    score_fn = partial(_score_block, table.counts, smoothing)
    prior = settings.prior_weight
    score_dfs = (
        _map_blocks(
            encoded_df.filter(cond),
            cells_df.filter(cond),
            counts,
            prior,
            score_fn,
            _SCORE_SCHEMA,
        )
        for cond in shard_filters
    )
    materialised_dfs = [materialise(df, "symbol-scores") for df in score_dfs]
    release(encoded_df, cells_df, counts.stored)
    scored_df = reduce(lambda acc, df: acc.union(df), materialised_dfs)
    scored_df = scored_df.join(
        _pooled_sums(scored_df, vocab_df, settings), "row", "left"
    )
    pooled_gain = zeroifnull("pooled_gain")
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("symbol_known") + zeroifnull("pooled_known")).alias("n_known"),
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("n_tokens") * oov_logp + F.col("symbol_gain") + pooled_gain).alias(
            "base_score"
        ),
        (F.col("symbol_score") + F.size("pooled") * rare_oov_logp + pooled_gain).alias(
            "score"
        ),
    )
