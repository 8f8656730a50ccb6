"""Line-level quality filtering: remove failing lines and reject documents that lose too much text.

Each row is processed independently, so no shuffle is required.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelgauge.llm.text import (
    WHITE_SPACE,
    count_matching_chars,
    lower_ascii,
    split_on_whitespace,
    total,
    text_or_empty,
)

# Navigation link labels, matched against the whole line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "next",
    "previous",
    "read more",
    "back to top",
    "log in",
)
# Phrases found in site-wide boilerplate notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_SYMBOL_RUN = r"[#*$%&!?=~^_]{2,}"
_MENU_SEPARATOR = r"[|>›•·]"
_SENTENCE_END = rf"""[.!?:…。！？]["'”’»)\]{WHITE_SPACE}]*+\z"""
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. Lengths are in code points."""

    # Punctuation: shorter lines must end in terminal punctuation. Longer ones are treated as prose.
    fragment_chars: int = 80
    # Punctuation: maximum fraction of a line made up of symbol runs such as "!!" and "###".
    max_symbol_share: float = 0.1
    # Navigation: a line with 2+ separators is a menu if its items average at most this length.
    menu_item_chars: int = 30
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    # Boilerplate: a line up to this length is a notice if it contains one of the lowercase phrases.
    notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeated_percent: int = 20


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the category of the first rule that the line fails, or null if it passes them all."""
    line_length = length(line)
    separator_count = count_matching_chars(line, _MENU_SEPARATOR)
    is_menu = separator_count >= greatest(
        lit(2), line_length / rules.menu_item_chars - 1
    )
    is_link = btrim(lower_ascii(line), lit(" \t\r.…«»")).isin(*rules.navigation_lines)
    phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
    has_boilerplate = exists(phrases, lambda phrase: lower(line).contains(phrase))
    is_short = line_length <= rules.notice_chars
    is_fragment = (line_length < rules.fragment_chars) & ~line.rlike(_SENTENCE_END)
    is_noisy = (
        count_matching_chars(line, _SYMBOL_RUN) > line_length * rules.max_symbol_share
    )
    return (
        when(is_menu | is_short & is_link, "navigation")
        .when(is_short & has_boilerplate, "boilerplate")
        .when(is_fragment | is_noisy, "punctuation")
    )


def _with_repeated_word_count(rows: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of `words` covered by n-grams that occur more than once."""
    words, ngrams, sorted_ngrams, starts = map(
        col, ("words", "windows", "ordered", "starts")
    )
    first_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))

    def build_ngram(_: Column, start: Column) -> Column:
        # Inside a lambda, `slice` would copy the whole array for every n-gram.
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )

    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            *(get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1))
        )

    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(lit(_WINDOW_WORDS), start - get(starts, index - 1))

    # Sorting makes duplicate n-grams adjacent in O(n log n). Most texts have none and skip it.
    positions = sequence(lit(0), size(ngrams) - 1)
    indexed_ngrams = arrays_zip(ngrams.alias("window"), positions.alias("start"))
    has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
    repeated_count = coalesce(total(transform(starts, count_newly_covered)), lit(0))
    return (
        rows.withColumn("windows", transform(first_words, build_ngram))
        .withColumn("ordered", when(has_duplicates, sort_array(indexed_ngrams)))
        .withColumn(
            "starts", sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
        )
        .withColumn("n_repeat_words", repeated_count)
    )


def clean_by_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per row of `docs`, with quality metrics, `clean_text` and a `kept` flag.

    Text is split on line feeds. Blank lines are dropped and do not count as lost text. Duplicates
    of an earlier line (`n_dup_lines`) and lines that fail a rule (`n_navigation_lines`,
    `n_boilerplate_lines`, `n_punctuation_lines`) are also removed. `lost_share` is the fraction of
    code points removed with them.

    `base_failed` is true if the original text has too few words, or too many words in repeated
    5-grams (`n_repeat_words`). A document is `kept` unless it fails those checks or loses more text
    than the rules allow; a value exactly at a threshold passes.

    Null or empty text has no words and is rejected. Texts are never truncated. Rows with a null or
    duplicate `doc_id` are evaluated like any other, empty input produces empty output, and other
    columns are ignored.
    """
    text = col("text")
    lines = col("lines")
    classified_lines = col("judged")

    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("broken")
        )

    def count_failed_lines(category: str) -> Column:
        count = size(
            F.filter(classified_lines, lambda entry: entry["broken"] == category)
        )
        return count.cast("bigint").alias(f"n_{category}_lines")

    def count_chars(strings: Column | str) -> Column:
        return length(concat_ws("", strings)).cast("bigint")

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    rows = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumns({"words": split_on_whitespace(text), "lines": non_blank_lines})
        .withColumn("judged", transform(array_distinct(lines), classify_line))
        .withColumn(
            "passed",
            F.filter(classified_lines, lambda entry: entry["broken"].isNull())["line"],
        )
        .withColumn("line_chars", count_chars(lines))
        .transform(_with_repeated_word_count)
    )
    lost_share = (col("line_chars") - count_chars("passed")) / greatest(
        "line_chars", lit(1)
    )
    n_words = size("words").cast("bigint")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    results = struct(
        n_words.alias("n_words"),
        count_chars("words").alias("word_chars"),
        count_matching_chars(text, _SYMBOL).cast("bigint").alias("n_symbols"),
        (size(lines) - size(classified_lines)).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("lost_share") <= rules.max_lost_share)).alias("kept"),
        *map(count_failed_lines, ("navigation", "boilerplate", "punctuation")),
        "lost_share",
        concat_ws("\n", "passed").alias("clean_text"),
    )
    # The generator blocks pushdown of a caller's filter, which would re-split the text per word.
    return rows.withColumn("lost_share", lost_share).select(
        "doc_id", inline(array(results))
    )
