"""Anchor each repeated word n-gram (seed) in a corpus to its first occurrence.

There is one seed per word, too many to shuffle as rows. Each slice of texts links its duplicates
locally and emits only its first occurrence of each seed, packed into one row per hash bucket, so
even the most frequent seed costs one entry per slice. Each bucket then finds the seeds that occur
earlier in another slice.
"""

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.batches import (
    hash_words,
    slice_batches,
    counts_to_offsets,
    offsets_to_row_indices,
    run_length_encode,
    window_hashes,
)
from reelgauge.session import Batches
from reelgauge.sources.scratch import materialise, release

# Bytes of text per slice. A bucket should receive as many seeds as a slice emits.
SLICE_BYTES = 4 * 2**20
# Seeds take more space than the input text, so they are shuffled one shard at a time.
_NUM_SHARDS = 2
# Bytes of text hashed at once, small enough for the intermediate arrays to fit in the CPU cache.
_HASH_BATCH_BYTES = 2**18
_OCCURRENCE_DTYPE = np.dtype([("seed", "<u8"), ("document", "<i8"), ("ours", "<i4")])
_LINK_DTYPE = np.dtype(
    [("document", "<i8"), ("ours", "<i4"), ("source", "<i8"), ("theirs", "<i4")]
)
_ANCHOR_SCHEMA = (
    "document bigint, ours array<int>, source array<bigint>, theirs array<int>"
)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the offsets of the texts."""
    slices = slice_batches([pa.record_batch({"text": texts})], size=_HASH_BATCH_BYTES)
    parts = [hash_words(pc.ascii_lower(batch["text"])) for batch in slices] or [
        hash_words(texts)
    ]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return np.concatenate([hashes for hashes, _ in parts]), counts_to_offsets(lengths)


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the sliding windows of `width` words that lie within a single text."""
    lengths = np.diff(offsets)
    n_valid = np.maximum(lengths - width + 1, 0)
    runs = np.column_stack([n_valid, lengths - n_valid]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), runs)[
        : max(offsets[-1] - width + 1, 0)
    ]


def _pack(records: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialise each row's records as byte planes, so repeated high bytes compress well."""
    planes = records.view(np.uint8).reshape(-1, records.itemsize).T
    return [planes[:, start:end].copy().tobytes() for start, end in pairwise(offsets)]


def _unpack(table: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the `packed` column into records and row offsets."""
    buffers = (np.frombuffer(value.as_buffer(), np.uint8) for value in table["packed"])
    parts = [planes.reshape(dtype.itemsize, -1).T for planes in buffers]
    offsets = counts_to_offsets(list(map(len, parts)))
    records = np.concatenate(
        parts, out=np.empty((offsets[-1], dtype.itemsize), np.uint8)
    )
    return records.ravel().view(dtype), offsets


def _build_records(
    dtype: np.dtype, fields: tuple[np.ndarray, ...], selection: np.ndarray
) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays([values[selection] for values in fields], dtype)
    )


def _links(
    seeds: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate seeds and a link from each to its first occurrence."""
    # Most seeds are unique. Sorting truncated hashes packed with indices filters those out cheaply.
    bits = len(seeds).bit_length()
    keys = np.sort(seeds & (2**64 - 2**bits) | np.arange(len(seeds), dtype=np.uint32))
    same_prefix = np.zeros(len(seeds) + 1, bool)
    same_prefix[1:-1] = (keys[1:] ^ keys[:-1]) < 2**bits
    candidates = keys[same_prefix[:-1] | same_prefix[1:]].view(np.int64) & (2**bits - 1)
    candidates = candidates[np.argsort(seeds[candidates], kind="stable")]
    _, offsets = run_length_encode(seeds[candidates])
    group_ids = offsets_to_row_indices(offsets)
    doc_ids = doc_ids[candidates]
    positions = positions[candidates]
    source_ids = np.minimum.reduceat(doc_ids, offsets[:-1])[group_ids]
    source_pos = np.where(
        doc_ids == source_ids, positions, np.iinfo(positions.dtype).max
    )
    first_pos = np.minimum.reduceat(source_pos, offsets[:-1])[group_ids]
    is_dup = source_pos != first_pos
    return candidates[is_dup], _build_records(
        _LINK_DTYPE, (doc_ids, positions, source_ids, first_pos), is_dup
    )


def _slice_by_block(batches: Batches) -> Batches:
    for batch in batches:
        bounds = pairwise(run_length_encode(batch["block"].to_numpy())[1])
        yield from slice_batches(
            (batch[start:end] for start, end in bounds), size=SLICE_BYTES
        )


def _bucket_first_occurrences(
    width: int, buckets: int, share: int, batches: Batches
) -> Batches:
    """Emit each slice's first occurrences by `bucket`, and its local links in a negative bucket."""
    for batch in _slice_by_block(batches):
        hashes, offsets = word_hashes(batch["text"])
        seeds = window_hashes(hashes, width)
        in_shard = (seeds >> 24).astype(np.uint8) // -(-256 // _NUM_SHARDS) == share
        starts = np.flatnonzero(valid_window_mask(offsets, width) & in_shard)
        seeds = seeds[starts]
        rows = offsets_to_row_indices(offsets)[starts]
        block = batch["block"][0].as_py()
        fields = (
            seeds,
            batch["document"].to_numpy()[rows],
            (starts - offsets[rows]).astype(np.int32),
        )
        dup_idx, links = _links(*fields)
        first_idx = np.delete(np.arange(len(seeds)), dup_idx)
        bucket_ids = ((seeds[first_idx] >> 32) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        unique_buckets, bounds = run_length_encode(bucket_ids[order])
        packed = _pack(
            _build_records(_OCCURRENCE_DTYPE, fields, first_idx[order]), bounds
        ) + _pack(links, [0, len(links)])
        keys = {
            "block": [block] * len(packed),
            "bucket": [*unique_buckets.tolist(), ~block],
        }
        yield pa.record_batch(keys | {"packed": packed})


def _link_across_slices(bucket: pa.Table) -> pa.Table:
    """Link each slice's seeds that occur earlier in another slice; pass local links through."""
    if bucket["bucket"][0].as_py() < 0:
        return bucket.drop_columns("bucket")
    records, offsets = _unpack(bucket, _OCCURRENCE_DTYPE)
    dup_idx, links = _links(
        np.ascontiguousarray(records["seed"]), records["document"], records["ours"]
    )
    order = np.argsort(dup_idx)
    rows, bounds = run_length_encode(offsets_to_row_indices(offsets)[dup_idx[order]])
    packed = pa.array(_pack(links[order], bounds), pa.binary())
    return pa.table({"block": bucket["block"].take(rows), "packed": packed})


def _resolve_links(block: pa.Table) -> pa.Table:
    """Build a block's anchors, following one more hop when a link's target is itself linked."""
    links, _ = _unpack(block, _LINK_DTYPE)
    doc_ids, bounds = run_length_encode(np.sort(links["document"]))
    keys = doc_ids.searchsorted(links["document"]) << 32 | links["ours"]
    order = np.argsort(keys)
    pos, source_ids, source_pos = (
        links[name][order] for name in ("ours", "source", "theirs")
    )
    rows = pc.index_in(pa.array(source_ids), pa.array(doc_ids)).fill_null(-1).to_numpy()
    keys = keys[order]
    target_keys = rows.astype(np.int64) << 32 | source_pos
    next_idx = keys.searchsorted(target_keys, "right") - 1
    resolved = np.where(
        keys[next_idx] == target_keys, next_idx, np.arange(len(target_keys))
    )
    lists = (
        pa.ListArray.from_arrays(bounds, col)
        for col in (pos, source_ids[resolved], source_pos[resolved])
    )
    return pa.table([doc_ids, *lists], ["document", "ours", "source", "theirs"])


def build_first_occurrence_anchors(
    texts_df: DataFrame, width: int, buckets: int
) -> DataFrame:
    """Materialise anchors from each `document`'s repeated `width`-grams to their first occurrences.

    `ours` lists the word positions where the repeats start, in ascending order. `source` and
    `theirs` give the document and position of each first occurrence.

    `texts_df` must give each `text` a unique `document` ID, with lower IDs for earlier texts. Rows
    with the same `block` (numbered from 0) should be stored together; one task sorts their anchors.
    """
    shard_dfs = []
    schema = "block bigint, bucket bigint, packed binary"
    for shard in range(_NUM_SHARDS):
        by_bucket = texts_df.mapInArrow(
            partial(_bucket_first_occurrences, width, buckets, shard), schema
        ).groupBy("bucket")
        links_df = by_bucket.applyInArrow(
            _link_across_slices, "block bigint, packed binary"
        )
        shard_dfs.append(materialise(links_df, "seed-links"))
    by_block = reduce(lambda acc, df: acc.union(df), shard_dfs).groupBy("block")
    anchors_df = materialise(
        by_block.applyInArrow(_resolve_links, _ANCHOR_SCHEMA), "anchors"
    )
    release(*shard_dfs)
    return anchors_df
