"""Tests for sequence packing: tokenizer parity, brute-force bin selection and round trips."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelgauge.llm import queries, tokens
from reelgauge.llm.packing import (
    Packer,
    PackingSettings,
    Piece,
    list_pieces,
    pack_sequences,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_prose
from tests.support import collect_sorted_rows

# Synthetic fragments that exercise edge cases in tokenizer word boundaries.
FRAGMENTS = [
    *"  \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000a1.é€漢😀\0",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer(queries.TOKENIZER_FILE)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    monkeypatch.setattr(tokens, "_WORDS_PER_CALL", 3)
    definition = tokens.read_tokenizer(name)
    encoder = tokens.Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_packer_minimises_sum_of_squares():
    rng = Random(1)
    packer = Packer(PackingSettings(window=20))
    for _ in range(500):
        size, counts_before = rng.randint(6, 20), Counter(
            dict(enumerate(packer.levels))
        )

        def compute_sum_of_squares(level: int) -> int:
            counts_after = counts_before - Counter([level]) + Counter([level + size])
            return sum(
                count**2
                for fill_level, count in counts_after.items()
                if fill_level < 20
            )

        candidates = [
            level for level in range(21 - size) if level == 0 or counts_before[level]
        ]
        assert packer.best_level(size) == min(
            reversed(candidates), key=compute_sum_of_squares
        )
        list(packer.add(Piece(0, size, 0, np.zeros(size))))
        assert (packer.levels**2).sum() == min(map(compute_sum_of_squares, candidates))


def test_token_ids_round_trip_through_stored_sequences(spark, definition, tmp_path):
    rng = Random(2)
    texts = EDGE_CASE_TEXTS + [
        make_prose(doc_id, rng.choice([1, 3, 8, 13, 90])) for doc_id in range(200)
    ]
    packing_settings = PackingSettings(window=64, pad_id=7, max_open=10, min_gap=4)
    sequences_df = pack_sequences(
        corpus(spark, texts).coalesce(2), definition, packing_settings, str(tmp_path)
    )
    pieces_by_doc, expected = defaultdict(dict), []
    for sequence in spark.read.parquet(f"{tmp_path}/sequences").collect():
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4"), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == n_tokens and length > 0
            n_tokens += length
            pieces_by_doc[doc_id][start] = piece_tokens = ids[offset:n_tokens]
            checksum = zlib.crc32(piece_tokens)
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    checksum,
                    doc_tokens,
                    sequence.sequence_id,
                    offset,
                )
            )
        assert n_tokens == sequence.n_tokens and set(ids[n_tokens:]) <= {7}
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 64)

    tokenizer = Tokenizer.from_str(definition)
    for doc_id, text in enumerate(texts):
        restored = np.concatenate(
            [ids for _, ids in sorted(pieces_by_doc[doc_id].items())]
        )
        assert restored.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert collect_sorted_rows(list_pieces(sequences_df)) == sorted(expected)


def test_shared_corpus_padding_is_under_one_percent(spark, shared_dir):
    token_counts = (
        queries.packed_pieces(spark, shared_dir)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert token_counts.max() == 2048 and token_counts.mean() > 0.99 * 2048
