"""Batch text encoding using a tokenizer file from the `tokenizers` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from reelgauge.llm.batches import from_binary, counts_to_offsets, to_binary

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 200
# Possible leading bytes of a UTF-8 whitespace or control character.
_MAY_START_BLANK = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer definition. `directory` defaults to the `TOKENIZER_DIR` env variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename).read_text(encoding="utf-8")


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that precede a visible character, plus a slot for the end offset."""
    is_word_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_word_start[space_indices] = ~_MAY_START_BLANK[data[space_indices + 1]]
    return is_word_start


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map directly to input bytes and never cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


class Encoder:
    """Produces the same token ids as tokenizing each full text, without adding special tokens.

    For byte-level tokenizers, each distinct word is encoded once and cached, which is much faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._forget()

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.binary())

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in strings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), counts_to_offsets(
            list(map(len, ids))
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in chunks, then split the ids by word using token byte lengths."""
        data, offsets = from_binary(words, np.uint8)
        is_chunk_start = ~_word_starts(data)[offsets]
        is_chunk_start[:-1] |= np.diff(offsets) < 2
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._ask(to_binary(data, offsets[is_chunk_start]))
        return to_binary(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and per-text offsets."""
        if not _supports_wordwise_encoding(self._tokenizer):
            return self._ask(texts)
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        data, offsets = from_binary(texts, np.uint8)
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary(data, boundaries)]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._ids_of_words(self._words[num_cached:])]
        )
        ids, word_offsets = from_binary(
            self._word_ids.take(encoded.indices[num_cached:]), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]
