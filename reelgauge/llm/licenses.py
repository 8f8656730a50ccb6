"""Detect licenses by phrase matching and an exact containment join against notice templates.

A text block matches a template if it contains at least a given fraction of the template's distinct
words. The join follows Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (WWW 2008). Words are sorted by the number of blocks that contain them, rarest first, so
prefix, length and positional filters leave few candidate pairs to verify, with no false negatives.
"""

import math
import re
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelgauge.llm.text import lower_ascii, text_or_empty
from reelgauge.sources.scratch import materialise
from reelgauge.sources.tables import create_local_df

# License phrases mapped to their labels. A phrase matches wherever its words occur consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Names and standard notices of common licenses, mapped to their labels. At the default threshold, a
# template of up to four words must match in full.
TEMPLATES = {
    "GNU General Public License": "gpl",
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
    "under the Apache License": "apache",
    "Unless required by applicable law or agreed to in writing, software distributed under the "
    'License is distributed on an "AS IS" BASIS': "apache",
    "under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Mozilla Public License": "mpl",
    "Creative Commons Attribution": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 Public Domain Dedication": "public-domain",
    "This is free and unencumbered software released into the public domain": "public-domain",
    "No part of this publication may be reproduced without prior written permission": "reserved",
}

# Bounds the broadcast size; only the templates are broadcast.
MAX_TEMPLATE_WORDS = 100_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A line break after a sentence or before a blank line, so a line-wrapped notice stays in one block.
_BLOCK_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


def _tokenise(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _phrase_positions(words: Column, phrase: list[str]) -> Column:
    """Return the zero-based start positions of `phrase` in `words`."""

    def matches_at(start: Column) -> Column:
        return reduce(
            and_, (get(words, start + i) == word for i, word in enumerate(phrase))
        )

    positions = F.filter(sequence(lit(0), size(words) - 1), matches_at)
    return when(array_contains(words, max(phrase, key=len)), positions).otherwise(
        array()
    )


def _extract_text_features(
    docs: DataFrame, phrases: Mapping[str, str], vocab: list[str]
) -> DataFrame:
    """Extract each text's word count, phrase positions and distinct template words per block."""
    blocks = split(lower_ascii(text_or_empty()), _BLOCK_END)
    blocks = transform(blocks, lambda block: regexp_extract_all(block, lit(_WORD), 0))
    words_df = docs.select("doc_id", blocks.alias("blocks")).withColumn(
        "words", flatten("blocks")
    )
    matches = [
        struct(lit(label), _phrase_positions(col("words"), _tokenise(phrase)))
        for phrase, label in phrases.items()
    ]

    def extract_template_words(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(vocab)))

    return words_df.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        array(*matches)
        .cast("array<struct<label: string, places: array<bigint>>>")
        .alias("found"),
        transform("blocks", extract_template_words).alias("blocks"),
    )


def _sort_by_frequency(blocks_df: DataFrame, vocab: list[str]) -> list[str]:
    counts = dict(
        blocks_df.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocab, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession,
    templates: Mapping[str, str],
    sorted_vocab: list[str],
    threshold: float,
) -> tuple[DataFrame, list[str]]:
    """Return an inverted index from prefix words to templates, and the distinct prefix words.

    A matching block must contain at least one word of the template's prefix.
    """
    rank = {word: position for position, word in enumerate(sorted_vocab)}
    entries = []
    for template, label in templates.items():
        words = sorted(set(_tokenise(template)), key=rank.get)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(words))
        for position, word in enumerate(words[: len(words) - min_overlap + 1]):
            entries.append((word, position, min_overlap, words, label))
    schema = "word string, template_place int, needed int, template array<string>, label string"
    return create_local_df(spark, entries, schema), sorted(
        {word for word, *_ in entries}
    )


def _match_templates(
    blocks_df: DataFrame,
    templates: Mapping[str, str],
    sorted_vocab: list[str],
    threshold: float,
) -> DataFrame:
    """Return the `label` and `containment` of every matching template per `row` and `block`."""
    index_df, prefix_words = _build_prefix_index(
        blocks_df.sparkSession, templates, sorted_vocab, threshold
    )
    filtered_df = blocks_df.filter(
        exists("words", lambda word: word.isin(prefix_words))
    )
    ordered_df = filtered_df.withColumn(
        "words", array_intersect(lit(sorted_vocab), "words")
    )
    probes_df = ordered_df.select("*", posexplode("words").alias("place", "word"))

    length_filter = size("words") >= col("needed")
    # At a pair's first common word, the shorter remaining suffix is an upper bound on the overlap.
    max_overlap = least(
        size("words") - col("place"), size("template") - col("template_place")
    )
    is_first_match = ~arrays_overlap(
        "words", F.slice("template", 1, col("template_place"))
    )
    candidates_df = probes_df.join(broadcast(index_df), "word").filter(
        length_filter & (max_overlap >= col("needed")) & is_first_match
    )
    overlap = size(array_intersect("words", "template"))
    containment = (overlap / size("template")).alias("containment")
    return candidates_df.filter(overlap >= col("needed")).select(
        "row", "block", "label", containment
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per row of `docs`, with the licenses mentioned in its text.

    `n_base` counts occurrences of `phrases`, `first_word` and `last_word` are the start positions
    of the first and last occurrence, and `base_labels` lists their labels. `matches` lists every
    block (zero-based) whose containment of a template is at least `threshold`. `labels` combines
    phrase and template labels. `score` is 1 if a phrase matches, otherwise the highest containment
    in `matches`, or 0 if there are none.

    Words are runs of digits, letters and non-ASCII characters. A null or empty text has no words,
    empty labels and null positions. Texts are never truncated. Rows with a null or duplicate
    `doc_id` are scanned normally. Empty input gives empty output, and extra columns are ignored.
    """
    words = [word for template in templates for word in _tokenise(template)]
    if not 0 < len(words) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates must hold 1 to {MAX_TEMPLATE_WORDS} words")
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vocab = sorted(set(words))

    features_df = materialise(
        _extract_text_features(docs, phrases, vocab), "license-blocks"
    )
    blocks_df = features_df.select("row", posexplode("blocks").alias("block", "words"))
    matches_df = _match_templates(
        blocks_df, templates, _sort_by_frequency(blocks_df, vocab), threshold
    )
    match_list = sort_array(collect_list(struct("block", "label", "containment")))
    scanned_df = features_df.join(
        matches_df.groupBy("row").agg(match_list.alias("matches")), "row", "left"
    )
    scanned_df = scanned_df.withColumn("matches", coalesce("matches", array()))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    positions = flatten("found.places")
    base_labels = F.filter("found", lambda phrase: size(phrase["places"]) > 0)["label"]
    has_phrase = (size(positions) > 0).cast("double")
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(positions).cast("bigint").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(concat(base_labels, "matches.label")).alias("labels"),
        greatest(has_phrase, array_max("matches.containment")).alias("score"),
        "matches",
    )
