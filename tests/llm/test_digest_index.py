"""Tests for the digest index: deduplication, incremental batches, replays and the join plan."""

import hashlib

import duckdb
from pyspark.sql.functions import col, sha2, unhex

from reelgauge.llm import queries
from reelgauge.llm.digest_index import DigestIndex
from tests.llm.support import corpus
from tests.support import assert_same_rows, collect_sorted_rows, get_reference_sql


def add_and_collect(index: DigestIndex, docs, batch: str) -> list[tuple]:
    return collect_sorted_rows(
        index.add(docs, batch).select("doc_id", "keep_id", "group_size", "kept")
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, tmp_path):
    rows = [
        (1, "ab"),
        (2, "a\tb"),
        (3, "a b"),
        (None, "ab\n"),
        (4, "Ab"),
        (5, "a\u00a0b"),
    ]
    rows += [(6, None), (7, ""), (8, "\x0b"), (9, "twice"), (9, "twice")]
    index = DigestIndex(spark, str(tmp_path))
    assert add_and_collect(index, corpus(spark, rows), "first") == [
        *[(doc_id, 2, 4, doc_id == 2) for doc_id in (None, 1, 2, 3)],
        (4, 4, 1, True),
        (5, 5, 1, True),
        *[(doc_id, 8, 3, doc_id == 8) for doc_id in (6, 7, 8)],
        (9, 9, 2, False),
        (9, 9, 2, True),
    ]
    (row,) = index.add(corpus(spark, [" é\r\n😀"]), "second").collect()
    assert row["text_sha256"] == hashlib.sha256("é😀".encode()).hexdigest()


def test_index_survives_catalog_drop_and_replay_is_idempotent(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        corpus(spark, [(10, "old")]), "monday"
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    next_batch = corpus(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        reopened = DigestIndex(spark, str(tmp_path), buckets=5)
        expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        assert add_and_collect(reopened, next_batch, "tuesday") == expected
        assert collect_sorted_rows(reopened.entries().drop("digest")) == [
            (2, "tuesday"),
            (10, "monday"),
        ]
    assert reopened.new_documents(next_batch, "wednesday").isEmpty()


def test_replay_with_added_rows_sets_keep_id_to_retained_row(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    index.add(corpus(spark, [(1, "ab")]), "crawl")
    extended_batch = corpus(spark, [(1, "ab"), (2, "a b")])
    assert add_and_collect(index, extended_batch, "crawl") == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]
    assert collect_sorted_rows(index.entries().drop("digest")) == [(1, "crawl")]


def test_bucketed_anti_join_does_not_shuffle_index(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(corpus(spark, list(map(str, range(50)))), "first")
    digest = unhex(sha2(col("id").cast("string"), 256))
    unseen = index.unseen(spark.range(40, 60).withColumn("digest", digest))
    assert collect_sorted_rows(unseen.select("id")) == [(i,) for i in range(50, 60)]
    unseen.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert len(list(tmp_path.glob("part-*"))) == 4


def test_exact_duplicates_matches_reference_sql(spark, shared_dir):
    documents = duckdb.read_parquet(f"{shared_dir}/documents.parquet")
    expected = documents.query(
        "documents", get_reference_sql(queries.exact_duplicates)
    ).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, shared_dir).toArrow(), expected)
