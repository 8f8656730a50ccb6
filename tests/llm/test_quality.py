"""Tests for line-level cleaning against hand-computed results, brute force and quality labels."""

from collections import Counter
from random import Random

from reelgauge.llm import queries
from reelgauge.llm.quality import clean_by_lines
from reelgauge.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus, make_prose


def measures(text: str | None) -> tuple:
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_brute_force(spark):
    rng, fragments = Random(1), ["a ", "a ", "b ", "A ", "é#\t", "\n", "\r\n", "😀| "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=size)) for size in range(150)
    ]
    rows_by_id = collect_by_id(clean_by_lines(corpus(spark, texts)))
    assert [tuple(rows_by_id[doc_id])[1:7] for doc_id in range(len(texts))] == list(
        map(measures, texts)
    )


def test_removes_each_category_of_low_quality_line(spark):
    first = make_prose(1, 40)
    last = '"Is this the end?" '
    lines = [
        "Home | News | Contact",
        first,
        "",
        "Read more…",
        "This site uses cookies.",
        "BUY!! NOW!! $$$",
        "a stray heading",
        last,
        last,
    ]
    (row,) = clean_by_lines(corpus(spark, ["\n".join(lines)])).collect()
    assert row["clean_text"] == f"{first}\n{last}"
    categories = "navigation", "boilerplate", "punctuation", "dup"
    assert [row[f"n_{category}_lines"] for category in categories] == [
        2,
        1,
        2,
        1,
    ] and row["kept"]


def test_quality_thresholds_at_boundary_values(spark):
    valid_text, ngram = make_prose(2, 10), "v w x y z"
    cases = {
        f"{valid_text}\n{'#' * len(valid_text)}": True,
        f"{valid_text}\n{'#' * len(valid_text)}#": False,
        valid_text: True,
        make_prose(2, 9): False,
        f"{ngram} {ngram} {make_prose(3, 40)}": True,
        f"{ngram} {ngram} {make_prose(3, 39)}": False,
    }
    rows_by_id = collect_by_id(clean_by_lines(corpus(spark, list(cases))))
    assert [rows_by_id[doc_id]["kept"] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_filter_decisions_match_quality_labels(spark, shared_dir):
    labels_df = read_corpus_table(spark, shared_dir, "labels")
    labelled_pdf = (
        queries.line_quality(spark, shared_dir).join(labels_df, "doc_id").toPandas()
    )
    retention_rate = (
        labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.1


def test_filter_on_kept_column_does_not_retokenise_text(spark, shared_dir, capsys):
    queries.line_quality(spark, shared_dir).where("kept").select("clean_text").explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan
