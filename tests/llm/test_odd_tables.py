"""Operator and stage edge cases: nulls, duplicates, long texts, name collisions, empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from reelgauge.llm import queries
from reelgauge.llm.digest_index import DigestIndex
from reelgauge.llm.language_model import ModelSettings, score_documents
from reelgauge.llm.licenses import scan_licenses
from reelgauge.llm.passages import find_passages, remove_passages
from reelgauge.llm.quality import clean_by_lines
from reelgauge.llm.simhash import near_duplicate_groups
from reelgauge.llm.tables import SCHEMAS, is_held_out
from reelgauge.llm.text_cnn import NetworkSettings
from reelgauge.llm.toxicity import fit_toxicity, score_toxicity
from reelgauge.registry import get_module_queries
from reelgauge.sources.scratch import materialise, new_scratch_path
from reelgauge.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_prose
from tests.support import get_shared_data_dir

ROWS = [
    *[(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    (10, make_prose(1, 30_000), None, None, None),
    *[(11, make_prose(2, 60), "en", "web", 0)] * 3,
    (11, make_prose(3, 60), "de", "books", 0),
    (None, make_prose(4, 60), "en", "web", 0),
    *[(None, None, None, None, None)] * 2,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row key count lane lanes document words blocks lines digest fingerprint text_hash kept
    score rate copy copies draw shuffle_key held_out symbols seed passages batch a.b""".split()


def toxicity_of(docs):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    return score_toxicity(
        docs, fit_toxicity(docs, labels, settings=NetworkSettings(steps=2))
    )


PER_DOCUMENT_OPERATORS = {
    "licenses": scan_licenses,
    "quality": clean_by_lines,
    "toxicity": toxicity_of,
    "simhash": near_duplicate_groups,
    "scores": lambda docs: score_documents(
        docs, is_held_out(10), ModelSettings(iterations=1)
    ),
    "digests": lambda docs: DigestIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "index")
    ).add(docs, "only"),
    "passages": lambda docs: remove_passages(docs, find_passages(docs)),
}
QUERIES = get_module_queries(queries).values()


@pytest.fixture(scope="module")
def odd_docs(spark):
    extra_cols = {
        name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES
    }
    return materialise(
        corpus(spark, ROWS).coalesce(2).withColumns(extra_cols), "odd-documents"
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        create_local_df(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", PER_DOCUMENT_OPERATORS)
def test_operators_return_one_result_per_edge_case_row(odd_docs, name):
    actual = PER_DOCUMENT_OPERATORS[name](odd_docs).collect()
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, *_ in ROWS
    )
    assert not any(
        isinstance(value, dict) or value != value for row in actual for value in row
    )


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        (corpus_pipeline.drop_toxic, [doc_id for doc_id, *_ in ROWS]),
        (corpus_pipeline.drop_exact_copies, [2, 3, 4, 5, 10, 11, 11, None]),
        (corpus_pipeline.drop_near_copies, [0, 3, 4, 5, 10, 11, 11, None]),
        (corpus_pipeline.mix, None),
    ],
)
def test_stages_preserve_schema_and_row_values(spark, odd_docs, stage, kept_ids):
    result = stage(spark, odd_docs, get_shared_data_dir("sf0.001"))
    assert result.dtypes == odd_docs.dtypes
    output_rows = result.collect()
    input_rows = odd_docs.collect()
    assert output_rows and all(row in input_rows for row in output_rows)
    assert kept_ids is None or Counter(row["doc_id"] for row in output_rows) == Counter(
        kept_ids
    )


def test_pack_includes_every_edge_case_row(spark, odd_docs):
    doc_starts = corpus_pipeline.pack(
        spark, odd_docs, get_shared_data_dir("sf0.001")
    ).filter("start = 0")
    assert Counter(row["doc_id"] for row in doc_starts.collect()) == Counter(
        row[0] for row in ROWS
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
