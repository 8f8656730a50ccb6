"""Tests for license scanning against hand-computed results and brute-force template matching."""

from fractions import Fraction
from random import Random

import pytest

from reelgauge.llm.licenses import scan_licenses
from tests.llm.support import collect_by_id, corpus


def test_phrase_matching_ignores_case_punctuation_and_line_breaks(spark):
    texts = [
        "CC-BY 4.0; see the GENERAL public.\nlicense, cc by",
        "all rights, not reserved; ccby; by cc",
        "éall rights reserved _all_rights_reserved_",
        None,
        "",
    ]
    actual = collect_by_id(scan_licenses(corpus(spark, texts)).drop("matches"))
    assert [tuple(actual[doc_id])[1:] for doc_id in range(5)] == [
        (11, 3, 0, 9, "cc-by,gpl", "cc-by,gpl", 1.0),
        (7, 0, None, None, "", "", 0.0),
        (6, 1, 3, 3, "reserved", "reserved", 1.0),
        (0, 0, None, None, "", "", 0.0),
        (0, 0, None, None, "", "", 0.0),
    ]


def test_templates_add_labels_for_wrapped_and_reworded_notices(spark):
    texts = [
        "Intro.\nPermission is granted, free of cost, to any person\nobtaining a copy of this "
        "software and associated\ndocumentation files. All rights reserved.",
        "Released under the Apache License.",
        "He went under the bridge.\nMIT wants a license fee.",
    ]
    actual = collect_by_id(scan_licenses(corpus(spark, texts)))
    assert [actual[doc_id]["labels"] for doc_id in range(3)] == [
        "mit,reserved",
        "apache",
        "",
    ]
    assert [tuple(match) for match in actual[0]["matches"]] == [(1, "mit", 17 / 19)]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, like_a_cluster, threshold):
    rng = Random(1)
    vocabulary = [f"w{i}" for i in range(25)]

    def sample_words(max_words: int) -> list[str]:
        return rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, max_words))

    templates = {" ".join(sample_words(12)): f"t{i}" for i in range(15)}
    doc_blocks = [[sample_words(25) for _ in range(3)] for _ in range(60)]
    docs = corpus(spark, ["\n\n".join(map(" ".join, blocks)) for blocks in doc_blocks])
    actual = collect_by_id(scan_licenses(docs, {}, templates, threshold))
    for doc_id, blocks in enumerate(doc_blocks):
        scores = [
            (
                block_index,
                label,
                Fraction(len(template_words & set(block)), len(template_words)),
            )
            for block_index, block in enumerate(blocks)
            for template, label in templates.items()
            for template_words in [set(template.split())]
        ]
        expected = [
            (*key, float(score)) for *key, score in scores if float(score) >= threshold
        ]
        assert list(map(tuple, actual[doc_id]["matches"])) == sorted(expected)
        assert actual[doc_id]["score"] == max(
            (score for *_, score in expected), default=0
        )
    assert any(row["matches"] for row in actual.values())
