"""Tests for data skew handling, shuffle volume and JVM-only execution."""

import re
from random import Random

import pytest

import corpus_pipeline
from reelgauge.llm import queries
from reelgauge.session import get_task_count
from reelgauge.sources.scratch import materialise
from tests.llm.support import corpus
from tests.support import get_shared_data_dir

ROWS = 150_000


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed synthetic documents: a third share one text and a third share one source."""
    data_dir = tmp_path_factory.mktemp("hot")
    text_expr = f"md5(least(id, {2 * ROWS // 3})::string)"
    source_expr = "if(id % 3 = 0, 0, id)::string"
    docs_df = spark.range(ROWS).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query, measure, expected",
    [
        (queries.exact_duplicates, "count_if(kept)", 2 * ROWS // 3 + 1),
        (queries.source_mix, "count(*)", pytest.approx(ROWS, rel=0.01)),
    ],
)
def test_largest_task_processes_under_a_quarter_of_skewed_input(
    spark, hot_dir, like_a_cluster, configure, largest_task, query, measure, expected
):
    configure({"spark.sql.shuffle.partitions": "48"})
    actual = []
    max_task_rows = largest_task(
        lambda: actual.extend(query(spark, hot_dir).selectExpr(measure).first())
    )
    assert actual == [expected] and 0 < max_task_rows < ROWS / 4


@pytest.mark.parametrize("repeated_id", ["0", "null"])
def test_source_mix_balances_duplicate_rows_across_tasks(
    spark, tmp_path, like_a_cluster, largest_task, repeated_id
):
    id_expr = f"if(id % 3 = 0, {repeated_id}, id)"
    text_expr = "if(id % 3 = 0, 0, id)::string"
    docs_df = spark.range(30_000).selectExpr(
        f"{id_expr} doc_id", f"{text_expr} text", "'web' source"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    mixed_df = queries.source_mix(spark, str(tmp_path))
    texts = []
    max_task_rows = largest_task(
        lambda: texts.extend(mixed_df.toArrow()["text"].to_pylist())
    )
    assert texts.count("0") == pytest.approx(10_000, rel=0.04)
    assert 0 < max_task_rows < 1.1 * 30_000 / get_task_count(spark)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.mix]
)
def test_texts_are_shuffled_once(spark, like_a_cluster, events_of, stage):
    # Synthetic, incompressible 100 kB texts.
    texts = [Random(seed).randbytes(50_000).hex() for seed in range(20)]
    docs_df = materialise(corpus(spark, texts), "documents")
    rows, events = events_of(lambda: stage(spark, docs_df, "batch").collect())
    shuffle_bytes = sum(map(int, re.findall(r'"Shuffle Bytes Written":(\d+)', events)))
    assert shuffle_bytes == pytest.approx(100_000 * len(rows), rel=0.1)


def test_shuffle_records_scale_linearly_with_duplicate_count(
    spark, tmp_path, events_of
):
    def count_shuffle_records(query, n_docs: int) -> int:
        prefix_expr = (
            "concat_ws(' ', transform(sequence(1, 300), n -> hex(xxhash64(n))))"
        )
        docs_df = spark.range(n_docs).selectExpr(
            "id AS doc_id", f"concat({prefix_expr}, ' ', id) AS text"
        )
        docs_df.write.parquet(f"{tmp_path}/{n_docs}/documents.parquet", "ignore")
        _, events = events_of(lambda: query(spark, f"{tmp_path}/{n_docs}").toArrow())
        return sum(map(int, re.findall(r'"Shuffle Records Written":(\d+)', events)))

    for query in (queries.simhash_groups, queries.repeated_passages):
        assert count_shuffle_records(query, 2000) < 1.2 * 10 * count_shuffle_records(
            query, 200
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.line_quality,
        queries.url_verdicts,
        queries.exact_duplicates,
        queries.source_mix,
    ],
)
def test_plan_has_no_python_operators_or_cross_joins(spark, events_of, query):
    rows, events = events_of(
        lambda: query(spark, get_shared_data_dir("sf0.001")).collect()
    )
    expensive_nodes = re.findall(
        r'"nodeName":"\w*(Cartesian|NestedLoop|Python|Arrow|Pandas)', events
    )
    assert rows and expensive_nodes == []
