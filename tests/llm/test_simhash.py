"""Tests for SimHash against bitwise reference fingerprints and an all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from reelgauge.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from reelgauge.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    reference_tokenise,
    make_prose,
    words,
)
from tests.support import find_connected_components, collect_sorted_rows


def fingerprint(text: str | None) -> int:
    tokens = reference_tokenise(text)
    shingles = [
        b" ".join(tokens[pos : pos + 3])
        for pos in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force(spark, like_a_cluster):
    base = words(1, 400)
    variants = [
        " ".join([*base[:pos], "edit", *base[pos + 1 :]]) for pos in range(0, 400, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  b\nC d ",
        "x x x x x y",
        *variants,
        make_prose(2, 400),
    ]
    fingerprints = list(map(fingerprint, texts))
    ids = range(len(texts))
    groups = find_connected_components(
        (a, b)
        for a in ids
        for b in ids
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    )
    assert any(len({fingerprints[member] for member in group}) > 3 for group in groups)

    rows_by_id = collect_by_id(
        near_duplicate_groups(corpus(spark, texts)).drop("text_hash")
    )
    assert {doc_id: tuple(row)[1:] for doc_id, row in rows_by_id.items()} == {
        member: (f"{fingerprints[member]:016x}", group[0], member == group[0])
        for group in groups
        for member in group
    }


@pytest.mark.parametrize(
    "max_distance, max_list", [(0, 4), (1, 4), (2, 1000), (2, 4), (3, 6)]
)
def test_components_match_brute_force_for_small_and_oversized_buckets(
    spark, max_distance, max_list
):
    rng, fingerprints = Random(3), set()
    flippable_bits = {
        0: range(64),
        -1: range(50, 64),
        rng.getrandbits(63): range(0, 64, 7),
    }
    for centre, bits in flippable_bits.items():
        for _ in range(60):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(bits, rng.randrange(7))
            )
            fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    similar_pairs = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        fingerprint_links(fingerprints_df, max_distance, max_list)
    )
    assert {tuple(sorted(edge)) for edge in edges} <= similar_pairs
    assert find_connected_components(edges) == find_connected_components(similar_pairs)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_prose(4, 30)
    other_text = make_prose(5, 30)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, text + " "),
        (None, other_text),
        (None, other_text),
    ]
    deduplicated_df = drop_near_duplicates(corpus(spark, rows))
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, other_text),
        (3, text),
    ]
