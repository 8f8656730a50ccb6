"""Live tables give the batch answer whatever the batches, their order and the restarts."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from reelgauge.sources.tables import stream_table
from reelgauge.sources.text import stream_lines
from reelgauge.sources.versioned import VersionedTable
from reelgauge.streaming import queries
from reelgauge.streaming.corpus import WordCounts
from reelgauge.streaming.monitoring import CpuPanel
from reelgauge.streaming.traffic import VisitCounter
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_duckdb_sql,
    get_reference_sql,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    queries.visit_counter_stream: "api_requests",
    queries.request_outcome_ticks_stream: "api_requests",
    queries.genre_stats_stream: "movies_raw",
    queries.decade_trend_upload_stream: "object_uploads",
    queries.cpu_utilisation_stream: "node_cpu_samples",
    queries.memory_latest_upsert_stream: "pod_memory_samples",
    queries.epoch_progress_stream: "train_steps",
}


class FileStreamSource:
    """A data folder in which one table arrives file by file."""

    def __init__(self, folder: Path, table: str, **fixed_tables: list):
        self.data_dir = write_tables(folder / "data", **fixed_tables, **{table: None})
        self.output_dir = str(folder / "output")
        self._table = table
        self._files = Path(self.data_dir, f"{table}.parquet")

    def deliver(self, rows: list) -> None:
        name = f"{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(build_arrow_table(self._table, rows), self._files / name)

    def check(self, spark, query) -> None:
        result = query(spark, self.data_dir, self.output_dir).toArrow()
        assert_same_rows(
            result, run_duckdb_sql(get_reference_sql(query), self.data_dir)
        )


@pytest.mark.parametrize(
    "query", STREAM_SOURCE_TABLES, ids=lambda query: query.__name__
)
def test_late_rows_repeats_and_crashes_change_nothing(
    spark, tmp_path, monkeypatch, query
):
    tables = make_edge_case_tables()
    rows = tables[STREAM_SOURCE_TABLES[query]]
    feed = FileStreamSource(
        tmp_path, STREAM_SOURCE_TABLES[query], train_runs=tables["train_runs"]
    )
    commit = VersionedTable.commit

    def stop_before_commit(table, parts):
        raise RuntimeError("stopped")

    def stop_after_commit(table, parts):
        commit(table, parts)
        raise RuntimeError("stopped")

    feed.deliver(rows[0::3])
    feed.check(spark, query)
    for arrivals, stop in [
        (rows[1::3], stop_before_commit),
        (rows[2::3], stop_after_commit),
    ]:
        feed.deliver(arrivals)
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "commit", stop)
            with pytest.raises(StreamingQueryException, match="stopped"):
                query(spark, feed.data_dir, feed.output_dir)
        feed.check(spark, query)


def test_single_late_samples_correct_exactly_their_windows(spark, tmp_path):
    rng = Random(1)
    steady = [
        ("n", "0", "idle", at(t), t / 2 + rng.random()) for t in range(9600, 12_000, 40)
    ]
    feed = FileStreamSource(tmp_path, "node_cpu_samples")
    feed.deliver(steady)
    for late in (10_799.5, 10_800.5, 10_499):
        feed.deliver([("n", "0", "idle", at(late), 1.0)])
    one_file_at_a_time = stream_table(
        spark, feed.data_dir, "node_cpu_samples", batch_bytes=1
    )
    panel = CpuPanel(spark, feed.output_dir)
    running = panel.follow(one_file_at_a_time)
    running.awaitTermination()
    assert running.lastProgress["batchId"] == 3
    expected = run_duckdb_sql(
        get_reference_sql(queries.cpu_utilisation_stream), feed.data_dir
    )
    assert_same_rows(panel.read().toArrow(), expected)


def test_a_visit_counts_once_however_late_and_often_it_comes(spark, tmp_path):
    feed = FileStreamSource(tmp_path, "api_requests")
    for seconds in ([9_000_000, 9_000_000], [1, 9_000_000], [2, 1], [1]):
        visit = {"url_path": "/api/visits", "status": 200}
        feed.deliver(
            [visit | {"request_id": second, "ts": at(second)} for second in seconds]
        )
    one_file_at_a_time = stream_table(
        spark, feed.data_dir, "api_requests", batch_bytes=1
    )
    counted = VisitCounter(spark, feed.output_dir).catch_up(one_file_at_a_time)
    assert collect_sorted_rows(counted) == [("unknown", 3, 3)]


def test_a_replaced_upload_leaves_no_trace(spark, tmp_path):
    feed = FileStreamSource(tmp_path, "object_uploads")

    def report_after(upload_id: int, second: int, body: str) -> list:
        feed.deliver([(upload_id, "movies.csv", at(second), None, body)])
        return collect_sorted_rows(
            queries.decade_trend_upload_stream(spark, feed.data_dir, feed.output_dir)
        )

    assert report_after(1, 10, "header\n1,t,t,1994,9.5") == [(1990, 1, 9.5)]
    assert report_after(2, 5, "header\n1,t,t,1950,2.0") == [(1990, 1, 9.5)]
    assert report_after(3, 10, "") == []


def test_word_counts_follow_a_folder_while_running(spark, tmp_path):
    (tmp_path / "text").mkdir()
    counts = WordCounts(spark, str(tmp_path / "counts"))
    expected = Counter()
    running = counts.follow(
        stream_lines(spark, str(tmp_path / "text")), every="100 milliseconds"
    )
    try:
        for name, text in enumerate(["one two\n\nOne one", " ", "two　three"]):
            (tmp_path / "draft").write_text(text)
            (tmp_path / "draft").rename(tmp_path / "text" / str(name))
            running.processAllAvailable()
            expected.update(text.split())
            assert dict(counts.read().collect()) == expected
    finally:
        running.stop()


def test_a_file_counts_however_long_ago_it_was_written(spark, tmp_path):
    (tmp_path / "text").mkdir()
    counts = WordCounts(spark, str(tmp_path / "counts"))
    for name, written_at in [("fresh", None), ("from-the-archive", (1e9, 1e9))]:
        (tmp_path / "text" / name).write_text("word")
        os.utime(tmp_path / "text" / name, written_at)
        found = counts.catch_up(stream_lines(spark, str(tmp_path / "text")))
    assert collect_sorted_rows(found) == [("word", 2)]


def test_a_stream_leaves_the_session_settings_alone(spark, empty_dir):
    before = spark.conf.getAll
    queries.genre_stats_stream(spark, empty_dir)
    assert spark.conf.getAll == before


def test_a_missing_table_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.visit_counter_stream(spark, str(tmp_path))
