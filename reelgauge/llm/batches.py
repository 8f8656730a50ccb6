"""Vectorised word operations on the Arrow batches that a task receives.

The items of all rows, such as their words, are stored in one flat array. The items of row `i` are
the slice `offsets[i]:offsets[i + 1]`.
"""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelgauge.session import Batches

# Processing a text takes about 20 times its size in memory, so tasks work on small slices.
_SLICE_BYTES = 2 * 2**20
# 2^64 divided by the golden ratio; any large odd number would do.
_HASH_BASE = 0x9E3779B97F4A7C15
# Windows up to this width are faster to sum term by term than with prefix sums.
_NARROW_WINDOW = 8
_SPACES = np.uint64(int.from_bytes(b" " * 8))


def slice_batches(
    batches: Batches, column: str = "text", size: int = _SLICE_BYTES
) -> Batches:
    """Split batches into slices of at most `size` bytes of a non-null column, plus one row."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row item counts to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal values, and the run offsets."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return values[is_run_start], np.append(np.flatnonzero(is_run_start), len(values))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace and return the words and row offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        counts_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string, computed once per distinct value."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, distinct, repeat(seed))
    return np.fromiter(hashes, np.uint64, len(distinct))[encoded.indices.to_numpy()]


def _hash_chunks(
    chunks: np.ndarray, sizes: np.ndarray, salts: np.ndarray | int
) -> np.ndarray:
    """Apply SplitMix64 to the first `sizes` bytes of 8-byte `chunks`; these must not be spaces."""
    values = chunks ^ _SPACES
    values <<= (8 - np.minimum(sizes, 8).astype(np.uint8)) * 8
    values += salts
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def _word_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes of non-null texts (plus 8 of padding), word spans and row offsets."""
    text_bytes, byte_offsets = from_binary(
        pc.binary_join_element_wise(texts.cast("string"), "", " "), "u1"
    )
    padded = np.full(len(text_bytes) + 9, ord(" "), np.uint8)
    padded[1:-8] = text_bytes
    is_space = (padded == ord(" ")) | (padded - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return (
        padded[1:],
        boundaries.reshape(-1, 2),
        boundaries.searchsorted(byte_offsets) // 2,
    )


def slice_by_words(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Slice the text of each of `rows` to the word range [start, end), clamped to its length."""
    text_bytes, boundaries, offsets = _word_boundaries(texts)
    last_word_indices = np.minimum(offsets[rows] + ends, offsets[rows + 1]) - 1
    spans = zip(
        boundaries[offsets[rows] + starts, 0].tolist(),
        boundaries[last_word_indices, 1].tolist(),
    )
    text_bytes = text_bytes.tobytes()
    return pa.array([text_bytes[start:end] for start, end in spans], pa.binary()).view(
        pa.string()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in non-null texts, and the row offsets.

    Words are delimited as in `split_words`, but read in place, eight bytes at a time, to avoid
    allocating a string per word.
    """
    text_bytes, boundaries, offsets = _word_boundaries(texts)
    starts = boundaries[:, 0]
    sizes = boundaries[:, 1] - boundaries[:, 0]
    chunks = np.ndarray(len(text_bytes) - 7, "<u8", text_bytes, strides=1)
    hashes = _hash_chunks(chunks[starts], sizes, _HASH_BASE)

    long_words = np.flatnonzero(sizes > 8)
    tail_chunk_counts = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    salts = hashes[word_indices] + chunk_offsets.view(np.uint64) * _HASH_BASE
    tail_hashes = _hash_chunks(
        chunks[starts[word_indices] + chunk_offsets],
        sizes[word_indices] - chunk_offsets,
        salts,
    )
    np.add.at(hashes, word_indices, tail_hashes)
    return hashes, offsets


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every `width` hashes, at bounded cost for any width."""
    num_windows = max(len(hashes) - width + 1, 0)
    if width <= _NARROW_WINDOW:
        sums = np.zeros(num_windows, np.uint64)
        for offset in reversed(range(width)):
            sums *= _HASH_BASE
            sums += hashes[offset : offset + num_windows]
        return sums
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(num_windows, pow(_HASH_BASE, -1, 2**64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (sums[width:] - sums[:num_windows]) * inverses


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's numbers as binary, which Spark transfers much faster than an array."""
    item_size = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * item_size),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-null binary or string column into a flat numeric array and row offsets."""
    item_size = np.dtype(dtype).itemsize
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // item_size
