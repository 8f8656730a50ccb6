"""Near-duplicate detection with 64-bit SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. Fingerprints
are indexed by (position, byte), shared bytes are counted for each pair, and only pairs that reach
that minimum are verified.

A single index has only 2,048 posting lists, so a large corpus would need an all-pairs comparison.
The index is therefore sharded: a matching pair also shares 4 - d of its four two-byte blocks, so
each combination of that many blocks and their values is a shard that indexes the remaining bytes.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lower,
    lpad,
    struct,
    when,
)

from reelgauge.functions.arrays import numeric_array_literal
from reelgauge.llm.batches import (
    slice_batches,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from reelgauge.llm.tables import select_documents, text_hash
from reelgauge.llm.text import text_or_empty
from reelgauge.operators.components import connected_components
from reelgauge.operators.joins import join_skewed
from reelgauge.session import Batches
from reelgauge.sources.scratch import materialise

_HASH_SEED = 42
_BYTE_MASKS = [0xFF << 8 * position for position in range(8)]
_BLOCK_MASKS = [0xFFFF << 16 * position for position in range(4)]


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    sizes = np.minimum(np.diff(offsets), shingle_words)
    counts = np.diff(offsets) - sizes + (sizes > 0)
    sizes = np.repeat(sizes, counts)
    tokens = words.take(concat_ranges(concat_ranges(offsets[:-1], counts), sizes))
    shingles = pa.LargeListArray.from_arrays(
        counts_to_offsets(sizes), tokens.cast(pa.large_binary())
    )
    joined = pc.binary_join(shingles, pa.scalar(b" ", pa.large_binary()))
    hashes = map(
        xxhash.xxh64_intdigest,
        joined.to_numpy(zero_copy_only=False),
        repeat(_HASH_SEED),
    )
    return np.fromiter(hashes, "<u8", len(joined)), counts_to_offsets(counts)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits that are set in more than half of each row's hashes."""
    n_rows = len(offsets) - 1
    bin_offset = offsets_to_row_indices(offsets) * 256
    bit_lookup = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bit_counts = [
        np.bincount(bin_offset + values, minlength=n_rows * 256).reshape(n_rows, 256)
        @ bit_lookup
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]).view(
        "<i8"
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        simhashes = _majority_bits(*_shingle_hashes(batch["text"], shingle_words))
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(simhashes)
        )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the `doc_id`, `text_hash` and signed 64-bit `fingerprint` of each row.

    Text is ASCII-lowercased and split on ASCII whitespace. Each bit is a majority vote over the
    XXH64 hashes of all shingles, including repeats, with ties set to 0. A text shorter than a
    shingle counts as one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    texts = docs.select(
        col("doc_id").cast("bigint"), text_hash(), text_or_empty().alias("text")
    )
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def _explode_masks(masks: list[int]) -> Column:
    return explode(
        numeric_array_literal(
            np.array(masks, np.uint64).view(np.int64).tolist(), "bigint"
        )
    )


def _shared_postings(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return postings from lists with two or more entries. `mask` selects the shard and byte."""
    shards = map(
        sum, combinations(_BLOCK_MASKS, len(_BLOCK_MASKS) - max(max_distance, 1))
    )
    masks = [
        shard | byte for shard in shards for byte in _BYTE_MASKS if not shard & byte
    ]
    postings = distinct_df.select("fingerprint", _explode_masks(masks).alias("mask"))
    postings = postings.withColumn("bytes", col("fingerprint").bitwiseAND(col("mask")))
    with_size = postings.withColumn(
        "size", count("*").over(Window.partitionBy("bytes", "mask"))
    )
    return with_size.filter("size > 1")


def _pairwise_links(postings: DataFrame, max_distance: int) -> DataFrame:
    left, right = (postings.withColumnRenamed("fingerprint", name) for name in "ab")
    pairs = left.join(right, ["bytes", "mask"]).filter("a < b")
    byte_counts = pairs.groupBy("a", "b").agg(
        (bit_count(bit_or("mask")) / 8).alias("shared")
    )
    candidates = byte_counts.filter(col("shared") >= len(_BYTE_MASKS) - max_distance)
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    return candidates.filter(distance <= max_distance).select("a", "b")


def _midpoint_links(skewed_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges in linear time that give the same components as all pairs within `max_distance`.

    Any such pair has a midpoint in Hamming space. Each fingerprint probes all values within
    ceil(max_distance / 2) bits and, for each value, links to the smallest fingerprint within
    floor(max_distance / 2) bits of it.
    """
    radius = (max_distance + 1) // 2
    hub_radius = max_distance // 2
    bits = [1 << position for position in range(64)]
    flips = [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]
    probes = skewed_df.select(
        col("fingerprint").alias("b"), _explode_masks(flips).alias("flip")
    )
    midpoint_window = Window.partitionBy(col("b").bitwiseXOR(col("flip")))
    hub = F.min(when(bit_count("flip") <= hub_radius, col("b"))).over(midpoint_window)
    return probes.select(hub.alias("a"), "b").filter("a != b")


def fingerprint_links(
    distinct_df: DataFrame, max_distance: int = 2, max_list: int = 32
) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect all fingerprints within `max_distance`.

    A large near-duplicate group skews a few posting lists. Lists with more than `max_list` entries
    skip the self-join and use midpoint linking, which is also exact. No match is lost: a pair either
    shares no oversized list, so its shared-byte count is complete, or is linked through a midpoint.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    postings = materialise(_shared_postings(distinct_df, max_distance), "byte-postings")
    is_skewed = col("size") > max_list
    skewed_df = postings.filter(is_skewed).select("fingerprint").distinct()
    pairwise_edges = _pairwise_links(postings.filter(~is_skewed), max_distance)
    return pairwise_edges.union(_midpoint_links(skewed_df, max_distance))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, hexadecimal `fingerprint` and `component_id` of each row of `docs`.

    Fingerprints are linked if they differ in at most `max_distance` bits. `component_id` is the
    smallest `doc_id` in the connected component, and that row is marked `kept`. Fingerprints are
    deduplicated before the search, so exact duplicates add no search cost.

    Null, empty and blank texts have fingerprint 0 and are linked normally. Texts are never
    truncated. Null ids sort last, `text_hash` breaks ties between equal ids, and duplicate rows get
    identical results. Empty input produces empty output, and other columns are ignored.
    """
    fingerprints_df = materialise(fingerprints(docs, shingle_words), "fingerprints")
    sort_key = struct(isnull("doc_id").alias("unnumbered"), "doc_id", "text_hash")
    row_count = count("*").alias("count")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        row_count, F.min(sort_key).alias("own")
    )
    distinct_df = materialise(distinct_df, "distinct-fingerprints")

    components = connected_components(fingerprint_links(distinct_df, max_distance))
    members = components.withColumnRenamed("node", "fingerprint")
    groups = members.join(distinct_df, "fingerprint").groupBy("component")
    groups = materialise(
        groups.agg(row_count, F.min("own").alias("first")), "fingerprint-groups"
    )
    group_sizes = groups.select("component", "count")
    linked_df = join_skewed(
        members, groups.drop("count"), "component", sizes=group_sizes
    )

    canonical_df = distinct_df.join(linked_df, "fingerprint", "left")
    canonical_df = canonical_df.select(
        "fingerprint", coalesce("first", "own").alias("first")
    )
    return join_skewed(
        fingerprints_df, canonical_df, "fingerprint", sizes=distinct_df
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `near_duplicate_groups`."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_documents(docs, groups.filter("kept"))
