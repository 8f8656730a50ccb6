"""Tests for substring deduplication, using reference implementations and injected duplicates."""

import math
import re
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa

from reelgauge.llm import chaining, shared_seeds
from reelgauge.llm.chaining import (
    PassageRules,
    align_chain,
    collinear_chains,
    edit_distance,
)
from reelgauge.llm.first_uses import build_first_occurrence_anchors, word_hashes
from reelgauge.llm.passages import find_passages, remove_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    reference_tokenise,
    words,
)
from tests.support import collect_sorted_rows


def levenshtein(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def collect_passages(
    spark, texts: list[list[str]], rules: PassageRules = PassageRules()
) -> list[tuple]:
    docs_df = corpus(spark, list(map(" ".join, texts)))
    return collect_sorted_rows(find_passages(docs_df, rules).drop("text_hash"))


def changed(text: list[str], positions) -> list[str]:
    """Return a copy of the text with synthetic edits at the given word positions."""
    return [
        f"{word}-changed" if pos in positions else word for pos, word in enumerate(text)
    ]


def test_first_chain_has_optimal_score():
    rng = Random(1)
    for size in range(1, 60):
        anchors = sorted({(rng.randrange(80), rng.randrange(80)) for _ in range(size)})
        best_scores = {}
        for x, y in anchors:
            predecessor_scores = [
                score - (x + y - a - b)
                for (a, b), score in best_scores.items()
                if a < x and b < y
            ]
            best_scores[x, y] = 20 + max([0, *predecessor_scores])
        chains = collinear_chains(anchors, gap_words=10)
        assert 20 * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
            best_scores.values()
        )
        assert sorted(sum(chains, [])) == anchors
        assert all(
            a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
        )


def test_edit_distance_is_exact_up_to_its_limit():
    rng = Random(2)
    for _ in range(2000):
        left, right = (rng.choices("abc", k=rng.randrange(10)) for _ in range(2))
        expected = levenshtein(left, right)
        assert edit_distance(left, right, at_most=5) == (
            expected if expected <= 5 else math.inf
        )


def test_finds_exact_and_edited_passages_with_correct_offsets(spark, like_a_cluster):
    shared = words(1, 120)
    edited = [
        *shared[:30],
        "changed",
        *shared[31:60],
        *shared[62:90],
        "added",
        *shared[90:],
    ]
    texts = [
        words(2, 200) + shared + words(3, 5),
        words(4, 7) + [word.replace("a", "A") for word in shared] + words(5, 9),
        edited,
        words(6, 3) + shared[10:60],
        words(7, 3) + shared[10:59] + words(8, 30),
        shared[60:] + words(9, 40) + shared[:60],
        words(10, 60) * 2,
    ]
    assert collect_passages(spark, texts) == [
        (1, 7, 127, 0, 200, 320, 1.0),
        (2, 0, 119, 0, 200, 320, 1 - 4 / 120),
        (3, 3, 53, 0, 210, 260, 1.0),
        (5, 0, 60, 0, 260, 320, 1.0),
        (5, 100, 160, 0, 200, 260, 1.0),
    ]


def test_finds_evenly_edited_passages_that_meet_identity_threshold(spark):
    texts, expected = [], []
    for length, step in product((50, 60, 100, 300), range(4, 24)):
        original = words(len(texts), length)
        edited = changed(original, range(3, length - 3, step))
        if (identity := 1 - levenshtein(edited, original) / length) >= 0.8:
            expected.append(
                (len(texts) + 1, 0, length, len(texts), 0, length, identity)
            )
        texts += [original, edited]
    assert sorted(collect_passages(spark, texts)) == expected and len(expected) == 76


def test_finds_passage_when_all_seeds_occur_in_earlier_fragments(spark):
    shared = words(1, 80)
    fragments = [shared[start : start + 40] for start in range(0, 41, 10)]
    texts = [
        *fragments,
        words(2, 5) + shared,
        shared,
        ["echo"] * 70,
        ["an", *["echo"] * 60],
    ]
    assert collect_passages(spark, texts) == [
        (6, 0, 80, 5, 5, 85, 1.0),
        (8, 1, 61, 7, 0, 50, 1.0),
    ]


def test_finds_edited_passage_despite_many_earlier_fragments(spark, like_a_cluster):
    shared = words(1, 80)
    fragments = [shared[start : start + 40] for start in range(0, 41, 10)] * 4
    near_duplicates = [changed(shared, [40]), changed(shared, range(4, 75, 5))]
    assert collect_passages(
        spark, [*fragments, words(2, 5) + shared, *near_duplicates]
    ) == [
        (21, 0, 80, 20, 5, 85, 1 - 1 / 80),
        (22, 0, 80, 20, 5, 85, 1 - 15 / 80),
    ]


def test_uncovered_seeds_do_not_align_with_earlier_occurrences(spark):
    rng, texts, rules = Random(4), [], PassageRules()
    lines = [words(i, rng.randrange(8, 45)) for i in range(6)]
    for doc_id in range(70):
        text = sum(rng.sample([*lines, words(100 + doc_id, rng.randrange(12))], 4), [])
        for _ in range(rng.randrange(len(text) // 6)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(2)] = words(
                rng.randrange(10**6), rng.randrange(2)
            )
        texts.append(text)
    covered = {
        (row[0], pos)
        for row in collect_passages(spark, texts)
        for pos in range(*row[1:3])
    }
    seeds = [
        {tuple(text[pos : pos + 4]): pos for pos in range(len(text) - 3)}
        for text in texts
    ]
    for source_id, doc_id in combinations(range(len(texts)), 2):
        for seed in seeds[doc_id].keys() & seeds[source_id].keys():
            doc_pos, source_pos = seeds[doc_id][seed], seeds[source_id][seed]
            if any((doc_id, doc_pos + offset) not in covered for offset in range(4)):
                assert not list(
                    align_chain(
                        texts[doc_id], texts[source_id], [(doc_pos, source_pos)], rules
                    )
                )


def test_reports_exact_duplicate_spanning_passage_boundary(spark):
    texts, expected = [], []
    for overhang in range(3, 21):
        first_id = len(texts)
        head = words(overhang, 60)
        tail = words(100 + overhang, 30)
        texts += [head, head + tail, head[8 + overhang :] + tail[:overhang]]
        expected.append((first_id + 1, 0, 60, first_id, 0, 60, 1.0))
        expected.append(
            (first_id + 2, 0, 52, first_id + 1, 8 + overhang, 60 + overhang, 1.0)
        )
    assert sorted(collect_passages(spark, texts)) == expected


def test_passages_are_valid_and_no_long_cross_document_duplicates_remain(spark):
    rng, texts = Random(3), [words(0, 60)]
    for doc_id in range(1, 120):
        parts = [
            rng.choice(texts)[rng.randrange(40) :][: rng.randrange(30)]
            for _ in range(4)
        ]
        texts.append(
            sum(parts, words(doc_id, rng.randrange(20))) + ["la"] * rng.randrange(16)
        )
    rules = PassageRules(min_words=12, gap_words=10)
    masked_texts = [list(text) for text in texts]
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        identity,
    ) in collect_passages(spark, texts, rules):
        span, source_span = (
            texts[doc_id][start:end],
            texts[source_id][source_start:source_end],
        )
        assert source_id < doc_id and len(span) >= 12 and identity >= 0.8
        if identity < 1:
            assert levenshtein(span, source_span) <= round(
                (1 - identity) * max(len(span), len(source_span))
            )
        else:
            ngrams = [" ".join(span[pos : pos + 12]) for pos in range(len(span) - 11)]
            assert all(ngram in " ".join(source_span) for ngram in ngrams)
        masked_texts[doc_id][start:end] = [None] * len(span)
    ngrams = [
        {tuple(text[pos : pos + 12]) for pos in range(len(text) - 11)}
        for text in masked_texts
    ]
    remaining = [
        ngram for doc_ngrams in ngrams for ngram in doc_ngrams if None not in ngram
    ]
    assert (
        len(remaining) == len(set(remaining))
        and sum(text.count(None) for text in masked_texts) > 1000
    )


def test_remove_passages_preserves_first_occurrence_and_surrounding_text(spark):
    shared = " ".join(words(1, 50))
    texts = [
        f"\t{shared}",
        f"  Before\r\n{shared}\n\nbetween  {shared} After\n",
        shared,
        None,
    ]
    docs_df = corpus(spark, texts)
    rows_by_id = collect_by_id(
        remove_passages(docs_df, find_passages(docs_df)).drop("passages")
    )
    assert [tuple(rows_by_id[doc_id])[1:] for doc_id in range(4)] == [
        (0, [], texts[0]),
        (100, [0], "  Before\r\nbetween  After\n"),
        (50, [0], ""),
        (0, [], ""),
    ]


def test_repeated_seeds_anchor_to_first_occurrence_across_blocks(spark):
    rng = Random(5)
    first_occurrences = {}
    expected = []
    texts = [rng.choices("abcde", k=rng.randrange(60)) for _ in range(40)]
    for doc_id, text in enumerate(texts):
        for pos in range(len(text) - 3):
            first = first_occurrences.setdefault(
                tuple(text[pos : pos + 4]), (doc_id, pos)
            )
            expected += [(doc_id, pos, *first)] * (first != (doc_id, pos))
    docs_df = corpus(spark, list(map(" ".join, texts))).withColumnRenamed(
        "doc_id", "document"
    )
    docs_df = docs_df.selectExpr("*", "document DIV 15 AS block")
    actual = build_first_occurrence_anchors(
        docs_df.repartition(5), width=4, buckets=7
    ).collect()
    assert (
        sorted((row[0], *anchor) for row in actual for anchor in zip(*row[1:]))
        == expected
    )


def test_seeds_are_shuffled_in_batches(spark, events_of):
    texts = [words(doc_id, 2000) for doc_id in range(20)]
    passages, events = events_of(
        lambda: collect_passages(spark, [*texts, texts[3][100:160]])
    )
    assert passages == [(20, 0, 60, 3, 100, 160, 1.0)]
    assert sum(map(int, re.findall(r'"Shuffle Records Written":(\d+)', events))) < 4000


def find_excerpt_matches(
    texts: list[list[str]], positions: list[int], source_positions: list[int]
) -> list[tuple]:
    """Find duplicate passages among excerpts that share the same anchors to one source."""
    base_row = {
        "salt": 0,
        "start": 0,
        "ours": positions,
        "theirs": source_positions,
        "is_open": [True] * len(positions),
    }
    rows = [
        base_row | {"document": doc_id, "excerpt": " ".join(text)}
        for doc_id, text in enumerate(texts)
    ]
    matches = shared_seeds.find_excerpt_passages(
        pa.Table.from_pylist(rows), PassageRules()
    )
    return [(row["document"], *row["passage"]) for row in matches]


def test_documents_sharing_frequent_line_are_not_compared_pairwise(monkeypatch):
    rng = Random(6)
    compared = []
    original_held_by = shared_seeds._NgramIndex.held_by

    def held_by_spy(self, excerpts, *args):
        compared.extend(excerpts)
        return original_held_by(self, excerpts, *args)

    monkeypatch.setattr(shared_seeds._NgramIndex, "held_by", held_by_spy)
    line, vocabulary = words(1, 13), words(2, 40)
    texts = [line + rng.choices(vocabulary, k=60) for _ in range(1000)]
    matches = find_excerpt_matches(
        [*texts, changed(texts[500], [30])], list(range(10)), list(range(10))
    )
    assert matches == [(1000, 0, 73, 500, 0, 73, 1 - 1 / 73)] and len(compared) < len(
        texts
    )


def test_texts_with_repeated_word_are_not_aligned_pairwise(monkeypatch):
    align_calls = []

    def align_chain_spy(*args):
        align_calls.append(args)
        return align_chain(*args)

    monkeypatch.setattr(shared_seeds, "align_chain", align_chain_spy)
    # Synthetic spam.
    texts = [["la"] * 20 + words(doc_id, 25) + ["la"] * 20 for doc_id in range(30)]
    matches = find_excerpt_matches([*texts, texts[17]], list(range(17)), [0] * 17)
    assert matches == [(30, 0, 65, 17, 0, 65, 1.0)] and len(align_calls) < len(texts)


def test_repeated_word_alignment_skips_sources_with_insufficient_overlap(monkeypatch):
    align_calls = []

    def align_chain_spy(*args):
        align_calls.append(args)
        return align_chain(*args)

    monkeypatch.setattr(shared_seeds, "align_chain", align_chain_spy)
    # Synthetic spam.
    texts = [["la"] * 38 + words(doc_id, 20) for doc_id in range(30)] + [
        ["la"] * 90
    ] * 2
    matches = find_excerpt_matches(texts, list(range(35)), [0] * 35)
    assert matches == [(31, 0, 90, 30, 0, 90, 1.0)] and len(align_calls) < len(texts)


def test_search_over_many_duplicates_stops_early_after_first_match(monkeypatch):
    compared = []
    original_held_by = shared_seeds._NgramIndex.held_by

    def held_by_spy(self, excerpts, *args):
        compared.extend(excerpts)
        return original_held_by(self, excerpts, *args)

    monkeypatch.setattr(shared_seeds._NgramIndex, "held_by", held_by_spy)
    # Synthetic spam.
    matches = find_excerpt_matches(
        [["tra", "la"] * 30] * 300, list(range(56)), [0, 1] * 28
    )
    assert matches == [(doc_id, 0, 60, 0, 0, 60, 1.0) for doc_id in range(1, 300)]
    assert max(compared) < 50


def test_dense_chaining_matches_collinear_chains():
    rng = Random(7)
    for size, gap_words in product(range(1, 300, 7), (1, 3, 60)):
        anchors = list({(rng.randrange(25), rng.randrange(40)) for _ in range(size)})
        chains = chaining.dense_collinear_chains(*np.array(anchors).T, gap_words)
        assert list(chains) == collinear_chains(anchors, gap_words)


def test_word_hashes_are_consistent_and_do_not_collide():
    # Synthetic garbled texts.
    rng = Random(8)
    fragments = ["a", "A", "\0", "é", "12345678", "abcdefgh", " ", "\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)
    ] + EDGE_CASE_TEXTS[1:]
    hashes, offsets = word_hashes(pa.array(["left out", *texts])[1:])
    tokens = [word for text in texts for word in reference_tokenise(text)]
    assert np.diff(offsets).tolist() == [
        len(reference_tokenise(text)) for text in texts
    ]
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


def test_duplicate_document_anchors_are_not_shuffled_individually(
    spark, like_a_cluster, events_of
):
    texts = [words(1, 20_000)] * 2 + [words(2, 30)] * 2
    passages, events = events_of(lambda: collect_passages(spark, texts))
    assert passages == [(1, 0, 20_000, 0, 0, 20_000, 1.0)]
    assert sum(map(int, re.findall(r'"Shuffle Records Written":(\d+)', events))) < 5000
