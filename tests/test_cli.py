"""End-to-end tests for the CLI commands."""

import subprocess
import sys
from pathlib import Path

import pytest

from reelgauge.cli import build_parser
from reelgauge.plans.movies import benchmark
from reelgauge.plans.timings.queries import perf_speedup_report
from reelgauge.registry import get_all_queries
from tests.support import at, collect_sorted_rows, write_tables

# Synthetic CSV input with a multiline field and records with missing trailing fields.
MOVIES_CSV = 'id,title,original,year,score\r\n1,"A,\r\n""B""",,1994.0,9.5,7,x/y\r\n2,,,1990,7\r\n3\r\n'


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = build_parser().parse_args(list(map(str, argv)))
        return args.run(spark, args)

    return run_command


@pytest.fixture
def store(run, tmp_path) -> Path:
    (tmp_path / "local" / "text").mkdir(parents=True)
    (tmp_path / "local" / "movies.csv").write_bytes(MOVIES_CSV.encode())
    (tmp_path / "local" / "text" / "sample.txt").write_text("reel to reel\n" * 50)
    listing_df = run("publish", tmp_path / "local", tmp_path / "store")
    assert collect_sorted_rows(listing_df) == [
        ("movies.csv", len(MOVIES_CSV)),
        ("text/sample.txt", 650),
    ]
    return tmp_path / "store"


def test_movie_commands(run, store, tmp_path, job_log):
    movies_path = store / "movies.csv"
    assert collect_sorted_rows(run("time-decades", movies_path)) == [(1990, 2, 8.25)]
    assert (
        "PERF_RESULT engine=spark executor_instances=0 elapsed_seconds=" in job_log.text
    )
    assert collect_sorted_rows(
        run("movie-sql", movies_path, "SELECT count(*) FROM movies_genre")
    ) == [(3,)]
    overview = collect_sorted_rows(run("analyse-movies", movies_path, tmp_path / "out"))
    assert ("movie_drop_accounting", 1, "kept", 2, 8.25) in overview


def test_speedup_compares_timings_persisted_across_applications(
    spark, run, store, tmp_path, job_log, monkeypatch
):
    def measure_scaling(executor_counts: list[int], seconds: float) -> list[tuple]:
        counts = iter(executor_counts)
        monkeypatch.setattr(benchmark, "executor_count", lambda spark: next(counts))
        monkeypatch.setattr(benchmark, "perf_counter", iter([0, seconds]).__next__)
        return collect_sorted_rows(
            run("measure-scaling", store / "movies.csv", tmp_path)
        )

    assert measure_scaling([2, 2], 4.0) == [(2, 2, 4.0, None)]
    with pytest.raises(RuntimeError, match="came or went"):
        measure_scaling([1, 2], 5.0)
    assert measure_scaling([1, 1], 6.0) == [(1, 2, 6.0, 1.0), (2, None, 4.0, 1.5)]
    assert "executor_instances=? elapsed_seconds=5.000" in job_log.text
    log_rows = [(n, 1, "suite", at(n), line) for n, line in enumerate(job_log.messages)]
    report_df = perf_speedup_report(
        spark, write_tables(tmp_path / "logs", perf_log_lines=log_rows)
    )
    assert report_df.first()["speedup"] == 1.5


def test_word_commands(run, store, tmp_path):
    assert collect_sorted_rows(run("count-words", store / "text", "--top", 1)) == [
        (1, "reel", 100)
    ]
    counts_df = run("follow-words", store / "text", tmp_path / "out")
    assert collect_sorted_rows(counts_df) == [("reel", 100), ("to", 50)]


def test_reloaded_model_gives_same_predictions(run, odd_dir, tmp_path):
    evaluation_df = run(
        "train-digits", odd_dir, tmp_path, "--epochs", 1, "--learning-rate", 0.5
    )
    scored_df = run("score-digits", odd_dir, tmp_path).select(evaluation_df.columns)
    assert (
        set()
        < set(collect_sorted_rows(evaluation_df))
        < set(collect_sorted_rows(scored_df))
    )


def test_compare_workers_benchmarks_same_workload(run, shared_dir, job_log):
    options = "--optimiser adadelta --epochs 2 --workers 3".split()
    baseline, scaled = (
        run("compare-workers", shared_dir, *options).orderBy("world_size").collect()
    )
    assert (baseline["world_size"], scaled["world_size"], baseline["speedup"]) == (
        1,
        3,
        1.0,
    )
    assert scaled["speedup"] == pytest.approx(
        baseline["train_time_s"] / scaled["train_time_s"]
    )
    assert baseline["test_acc"] == scaled["test_acc"] > 10
    assert job_log.text.count("##RESULT##") == 2


def test_query_command_writes_outputs(spark, run, odd_dir, tmp_path):
    result_df = run("query", "movie_clean_table", odd_dir, "--output-dir", tmp_path)
    for subdir in ("cleaned_movies", "results/movie_clean_table"):
        assert (
            spark.read.parquet(f"{tmp_path}/{subdir}").count() == result_df.count() > 0
        )


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    for text in (
        capsys.readouterr().out,
        (Path(__file__).parents[1] / "README.md").read_text(),
    ):
        assert [name for name in get_all_queries() if name not in text] == []


def test_package_runs_as_main_module(store):
    command = [sys.executable, "-m", "reelgauge", "count-words", str(store / "text")]
    repo_root = Path(__file__).parents[1]
    process = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=300
    )
    assert process.returncode == 0, process.stderr
    assert "|reel|100|" in process.stdout
