"""Tests for movie jobs: hand-computed results, written output and models with no reference SQL."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelgauge.plans.movies import cleaning, duckdb_sql, queries
from reelgauge.plans.movies.analysis import analyse_movies
from reelgauge.plans.movies.catalogue import Catalogue
from reelgauge.plans.movies.rating_model import compute_held_out_rmse, impute_ratings
from reelgauge.sources.csv import write_csv
from reelgauge.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
    run_duckdb_sql,
    write_tables,
)


def write_raw_movies(folder: Path, *movies: tuple) -> str:
    columns = ("movie_id", "year", "rating_score", "rating_count", "genres")
    return write_tables(
        folder, movies_raw=[dict(zip(columns, movie)) for movie in movies]
    )


@pytest.fixture
def five_movies(spark, tmp_path):
    return write_raw_movies(
        tmp_path / "data",
        ("1", "1994.0", "9.0", "100000", "drama/crime"),
        ("2", "1999", "6.0", "10", None),
        ("3", "1995", "0.0", "0", "drama"),
        ("4", "1919", "2.0", "100000", "drama"),
        ("5", "2001", "8.0", "100000", " drama /"),
    )


def test_imputed_rating_includes_dropped_movies(spark, five_movies):
    assert collect_sorted_rows(queries.movie_drop_accounting(spark, five_movies)) == [
        (5, 4, 1, 3, 6.25)
    ]
    filled_df = queries.movie_clean_table(spark, five_movies).select(
        "movie_id", "rating_filled"
    )
    assert collect_sorted_rows(filled_df) == [
        ("1", 9.0),
        ("2", 6.0),
        ("3", 6.25),
        ("5", 8.0),
    ]


def test_classics_decade_average_includes_low_vote_movies(spark, five_movies):
    classics_df = queries.classics_above_decade_avg(spark, five_movies)
    assert collect_sorted_rows(classics_df) == [(1, "1", None, 1994, 9.0, 7.5)]


def test_views_support_ad_hoc_sql(spark, five_movies):
    queries.movie_genre_rows(spark, five_movies)
    assert [spark.table(name).count() for name in ("all_movies", "movies")] == [4, 3]
    genres_df = spark.sql(
        "SELECT genre, avg(rating_filled) FROM movies_genre GROUP BY genre"
    )
    assert collect_sorted_rows(genres_df) == [
        ("crime", 9.0),
        ("drama", 8.5),
        ("unknown", 6.0),
    ]


def test_rerun_overwrites_accepted_and_rejected_rows(spark, five_movies, tmp_path):
    def run_and_count_outcomes(data_dir: str) -> list:
        queries.movie_reject_quarantine(spark, data_dir, str(tmp_path))
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/screened_movies").groupBy("outcome").count()
        )

    assert run_and_count_outcomes(five_movies) == [("accepted", 4), ("rejected", 1)]
    assert run_and_count_outcomes(
        write_raw_movies(tmp_path / "repaired", ("1", "1994"))
    ) == [("accepted", 1)]


def test_analysis_reports_match_individual_queries(
    spark, shared_dir, five_movies, tmp_path, job_log
):
    for data_dir in (five_movies, shared_dir):
        write_csv(read_table(spark, data_dir, "movies_raw"), f"{tmp_path}/csv", 1000)
        overview_df = analyse_movies(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    roundtrip_rows = run_duckdb_sql(
        duckdb_sql.MOVIE_CSV_ROUNDTRIP, shared_dir
    ).to_pylist()
    roundtrip_dir = write_tables(tmp_path / "delivered", movies_raw=roundtrip_rows)
    section_counts = dict(overview_df.groupBy("section").count().collect())
    assert len(section_counts) == 8
    for name, row_count in section_counts.items():
        report = spark.read.parquet(f"{tmp_path}/out/reports/{name}").toArrow()
        assert report.num_rows == row_count
        assert_same_rows(
            report, run_duckdb_sql(getattr(duckdb_sql, name.upper()), roundtrip_dir)
        )
    assert "rating_score: double" in job_log.text
    assert "PERF_RESULT executor_instances=0 elapsed_seconds=" in job_log.text


def test_catalogue_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    catalogue = Catalogue(spark, str(tmp_path))
    raw_df, uploads_df = (
        read_table(spark, odd_dir, name) for name in ("movies_raw", "object_uploads")
    )
    catalogue.merge_deliveries(uploads_df.where("upload_id >= 20"))
    catalogue.load_initial(raw_df)
    catalogue.merge_deliveries(uploads_df.where("upload_id < 40"))
    catalogue.load_initial(raw_df)
    merged = catalogue.movies.read().drop("put_at").toArrow()
    assert_same_rows(merged, run_duckdb_sql(duckdb_sql.MOVIE_CATALOG_MERGE, odd_dir))
    quarantine_count_df = (
        catalogue.quarantine.read().where("upload_id IS NULL").agg(F.sum("copies"))
    )
    assert (
        quarantine_count_df.first()[0]
        == raw_df.where("movie_id IS NULL OR movie_id = ' '").count()
    )


def test_collaboration_groups_match_brute_force(spark, data_dir, like_a_cluster):
    credits = (
        pd.read_parquet(f"{data_dir}/movies_raw.parquet").directors.dropna().unique()
    )
    director_sets = [
        {name.strip(" ") for name in text.split("/")} - {"", "unknown"}
        for text in credits
    ]
    expected = [
        (name, group[0], len(group))
        for group in find_connected_components(director_sets)
        for name in group
    ]
    assert collect_sorted_rows(
        queries.director_collaboration_groups(spark, data_dir)
    ) == sorted(expected)


def test_rating_model_beats_mean_baseline_without_target_leakage(
    spark, shared_dir, tmp_path
):
    typed_df = cleaning.cast_movies(read_table(spark, shared_dir, "movies_raw"))
    original_df = impute_ratings(typed_df, f"{tmp_path}/honest")
    rmse = compute_held_out_rmse(original_df)
    assert rmse["model"] < 0.85 * rmse["mean"]

    is_selected = (
        col("movie_id") == cleaning.filter_rated_movies(typed_df).first()["movie_id"]
    )
    inflated_score = when(is_selected, 1000.0).otherwise(col("rating_score"))
    perturbed_df = impute_ratings(
        typed_df.withColumn("rating_score", inflated_score), f"{tmp_path}/tampered"
    )
    before, after = (
        df.where(is_selected).first()["predicted"] for df in (original_df, perturbed_df)
    )
    assert after == pytest.approx(before)


def test_rating_predictions_cover_all_cleaned_movies_within_observed_range(
    spark, odd_dir
):
    actual = queries.rating_impute_model(spark, odd_dir).toArrow()
    columns = ["movie_id", "year", "rating_score"]
    expected = run_duckdb_sql(duckdb_sql.MOVIE_CLEAN_TABLE, odd_dir)
    assert_same_rows(actual.select(columns), expected.select(columns))
    pdf = actual.to_pandas()
    assert pdf.predicted.between(0.5, 9.7).all()
    has_score = pdf.rating_score.fillna(0) != 0
    assert pdf.rating_filled.equals(pdf.rating_score.where(has_score, pdf.predicted))


@pytest.mark.parametrize("score, expected", [("0", 0.0), ("7.5", 7.5)])
def test_rating_predictions_with_at_most_one_rated_movie(
    spark, tmp_path, score, expected
):
    unrated = [(str(movie_id), "2000") for movie_id in range(9)]
    data_dir = write_raw_movies(tmp_path, (None, "1990", score), *unrated)
    predictions = queries.rating_impute_model(spark, data_dir).collect()
    assert [row["predicted"] for row in predictions] == [expected] * 10
