"""Run a job. Locations are paths or URLs; store credentials come from the AWS_* variables."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelgauge.plans.corpus.counts import report_top_words
from reelgauge.plans.digits import jobs, models, trainers
from reelgauge.plans.movies import benchmark
from reelgauge.plans.movies.analysis import analyse_movies
from reelgauge.plans.movies.cleaning import register_views
from reelgauge.plans.publishing.datasets import publish_files
from reelgauge.registry import get_all_queries, run_query
from reelgauge.session import build_session
from reelgauge.sources.tables import read_table
from reelgauge.sources.text import stream_lines
from reelgauge.streaming.corpus import WordCounts

_TRAINERS = {"l-bfgs": trainers.quasi_newton, "adadelta": trainers.adadelta}


def _analyse_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile and clean movie CSV files, and write the standard reports."""
    return analyse_movies(spark, args.csv_path, args.output_dir)


def _movie_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the views all_movies, movies and movies_genre of movie CSV files."""
    register_views(benchmark.load_movie_files(spark, args.csv_path))
    return spark.sql(args.statement)


def _time_decades(spark: SparkSession, args: Namespace) -> DataFrame:
    """Time loading movie CSV files together with the decade report."""
    return benchmark.time_csv_report(spark, args.csv_path)


def _measure_scaling(spark: SparkSession, args: Namespace) -> DataFrame:
    """Time that job on this application's executors, and compare it with the stored timings."""
    return benchmark.measure_scaling(
        spark, args.csv_path, f"{args.output_dir}/perf_results"
    )


def _count_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the most frequent words of text files."""
    return report_top_words(spark, args.text_path, args.top)


def _follow_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep word counts current as text files arrive in a folder."""
    counts = WordCounts(spark, f"{args.output_dir}/word_counts")
    counts.follow(stream_lines(spark, args.text_path), args.every).awaitTermination()
    return counts.read()


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put data files into a store folder, and list what it holds."""
    return publish_files(spark, args.source_dir, args.target)


@contextmanager
def _training_context(
    spark: SparkSession, args: Namespace
) -> Iterator[tuple[jobs.Dataset, trainers.Settings, jobs.Trainer]]:
    settings = trainers.Settings(args.workers, args.epochs, args.learning_rate)
    with jobs.prepared(read_table(spark, args.data_dir, "digit_images")) as data:
        if not data.train_rows:
            raise SystemExit("there are no usable training images")
        yield data, settings, _TRAINERS[args.optimiser]


def _train_digits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a digit classifier across workers, test it and store it."""
    with _training_context(spark, args) as task:
        run = jobs.train(*task)
        models.save_model(spark, run.model, f"{args.output_dir}/digit_model")
        return jobs.evaluate(run)[0]


def _compare_workers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a digit classifier on one worker and on several, and report the speed-up."""
    with _training_context(spark, args) as task:
        return jobs.compare_workers(*task, worker_counts=(1, args.workers))


def _score_digits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score all images with the classifier that train-digits stored in the output folder."""
    images = read_table(spark, args.data_dir, "digit_images")
    folder = args.output_dir
    return models.write_predictions(
        images, f"{folder}/digit_model", f"{folder}/digit_predictions"
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the named queries on the tables of a data folder."""
    return run_query(
        spark, get_all_queries()[args.name], args.data_dir, args.output_dir
    )


def _add_training_options(
    parser: argparse.ArgumentParser, defaults: trainers.Settings
) -> None:
    parser.add_argument("--optimiser", choices=_TRAINERS, default="l-bfgs")
    parser.add_argument("--workers", type=int, default=defaults.workers)
    parser.add_argument("--epochs", type=int, default=defaults.epochs)
    parser.add_argument("--learning-rate", type=float, default=defaults.learning_rate)


def build_parser() -> argparse.ArgumentParser:
    """The parser, whose result holds the chosen command as `run(spark, args)`."""
    parser = argparse.ArgumentParser(prog="reelgauge", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for positional in positionals:
            added.add_argument(positional)
        return added

    command(_analyse_movies, "csv_path", "output_dir")
    command(_movie_sql, "csv_path", "statement")
    command(_time_decades, "csv_path")
    command(_measure_scaling, "csv_path", "output_dir")
    command(_count_words, "text_path").add_argument("--top", type=int, default=10)
    following = command(_follow_words, "text_path", "output_dir")
    following.add_argument(
        "--every", help="such as '30 seconds'; without it, stop when caught up"
    )
    command(_publish, "source_dir", "target")

    _add_training_options(
        command(_train_digits, "data_dir", "output_dir"), trainers.Settings()
    )
    _add_training_options(
        command(_compare_workers, "data_dir"), trainers.Settings(workers=2)
    )
    command(_score_digits, "data_dir", "output_dir")

    names = command(_query).add_subparsers(dest="name", required=True, metavar="name")
    for name, query in get_all_queries().items():
        named = names.add_parser(name, help=query.__doc__, description=query.__doc__)
        named.add_argument("data_dir")
        named.add_argument(
            "--output-dir", help="where to keep the result and what the job writes"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelgauge").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(f"reelgauge {args.command}", settings) as spark:
        args.run(spark, args).show(args.show, truncate=40)
