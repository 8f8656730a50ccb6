"""Test movie reports on synthetic data against hand-computed values."""

from string import ascii_lowercase

import pytest

from reelgauge.plans.movies import queries
from tests.support import approx_rows, collect_sorted_rows, write_tables

MOVIE_COLUMNS = (
    "movie_id",
    "year",
    "rating_score",
    "rating_count",
    "genres",
    "countries",
    "directors",
)


@pytest.fixture(scope="module")
def movies_dir(spark, tmp_path_factory):
    movies = [
        ("9", "1990", "8.0", "50000", "a/b", "x", "d"),
        ("10", "1999.9", "8.0", "50000", " a /", None, "d"),
        ("3", "1995", "9.0", "49999", "b/b", "x/y", "d/e"),
        ("4", "2025", "3.5", "10000", None, "/", "d"),
        ("5", "2020", "9.5", "9999", "", "x", None),
        ("6", "1920", "0.0", "n/a", " ", "\t", "d"),
        ("7", "2026", "4.0", "100000", "a", "x", "d"),
    ]
    rows = [dict(zip(MOVIE_COLUMNS, movie)) for movie in movies]
    rows[0]["summary"], rows[2]["summary"] = "Go\u00a0go go", "Go"
    return write_tables(tmp_path_factory.mktemp("movies"), movies_raw=rows)


EXPECTED_REPORTS = {
    queries.genre_stats_top15: [
        (1, "b", 3, 8.67),
        (2, "a", 2, 8.0),
        (3, "unknown", 1, 3.5),
    ],
    queries.top_rated_movies: [
        (1, "10", None, 1999, 8.0, 50000),
        (2, "9", None, 1990, 8.0, 50000),
    ],
    queries.best_movie_per_genre: [
        (1, "b", "3", None, 9.0, 49999),
        (2, "a", "10", None, 8.0, 50000),
        (3, "unknown", "4", None, 3.5, 10000),
    ],
    queries.imputation_effect_by_decade: [
        (1920, 1, 1, None, 7.0),
        (1990, 3, 0, 25 / 3, 25 / 3),
        (2020, 2, 0, 6.5, 6.5),
    ],
    queries.genre_decade_trend: [
        ("a", 1990, 2, 8.0, 25 / 3, 2 / 3),
        ("b", 1990, 3, 26 / 3, 25 / 3, 1.0),
        ("unknown", 2020, 1, 3.5, 6.5, 0.5),
    ],
    queries.country_genre_stats: [
        ("unknown", "a", 1, 8.0),
        ("x", "a", 1, 8.0),
        ("x", "b", 3, 26 / 3),
        ("y", "b", 2, 9.0),
    ],
    queries.rating_vote_histogram: [
        (0, 9.0, 1, 1.0),
        (10000, 3.0, 1, 0.5),
        (10000, 9.0, 1, 0.5),
        (50000, 8.0, 2, 1.0),
    ],
    queries.summary_top_words_by_genre: [
        ("a", 1, "go", 2),
        ("a", 2, "Go", 1),
        ("b", 1, "Go", 3),
        ("b", 2, "go", 2),
    ],
    queries.top_movies_per_director: [
        ("d", 1, "3", None, 9.0, 49999, 4, 7.125),
        ("d", 2, "10", None, 8.0, 50000, 4, 7.125),
        ("d", 3, "9", None, 8.0, 50000, 4, 7.125),
        ("e", 1, "3", None, 9.0, 49999, 1, 9.0),
        ("unknown", 1, "5", None, 9.5, 9999, 1, 9.5),
    ],
    queries.above_director_avg: [
        ("10", None, 1999, "d", 8.0, 6.5),
        ("9", None, 1990, "d", 8.0, 6.5),
    ],
    queries.movie_missing_ratio: [
        ("collect_count", 7, 1.0),
        ("countries", 1, 0.1429),
        ("directors", 1, 0.1429),
        ("genres", 3, 0.4286),
        ("movie_id", 0, 0.0),
        ("original_title", 7, 1.0),
        ("rating_count", 1, 0.1429),
        ("rating_score", 1, 0.1429),
        ("summary", 5, 0.7143),
        ("title", 7, 1.0),
        ("year", 0, 0.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_REPORTS, ids=lambda query: query.__name__)
def test_movie_reports(spark, movies_dir, query):
    assert collect_sorted_rows(query(spark, movies_dir)) == approx_rows(
        *EXPECTED_REPORTS[query]
    )


def test_numeric_summary_includes_zero_scores_and_uses_sample_stddev(spark, tmp_path):
    movies = [
        ("1", "1990", "0", "4"),
        ("2", "1992", "6"),
        ("3", "1994"),
        ("4", "1800", "9"),
    ]
    data_dir = write_tables(
        tmp_path, movies_raw=[dict(zip(MOVIE_COLUMNS, movie)) for movie in movies]
    )
    assert collect_sorted_rows(
        queries.movie_numeric_summary(spark, data_dir)
    ) == approx_rows(
        ("collect_count", 0, None, None, None, None),
        ("rating_count", 1, 4.0, None, 4.0, 4.0),
        ("rating_filled", 3, 7.0, 0.75**0.5, 6.0, 7.5),
        ("rating_score", 2, 3.0, 18**0.5, 0.0, 6.0),
        ("year", 3, 1992.0, 2.0, 1990.0, 1994.0),
    )


def test_top_n_reports_break_ties_by_name(spark, tmp_path):
    movies = [
        dict(zip(MOVIE_COLUMNS, (name, "2000", "5", "50000", name)))
        for name in ascii_lowercase
    ]
    data_dir = write_tables(tmp_path, movies_raw=movies[::-1])
    top_n_queries = (
        queries.top_rated_movies,
        queries.genre_stats_top15,
        queries.best_movie_per_genre,
    )
    actual = [
        "".join(row[1] for row in collect_sorted_rows(query(spark, data_dir)))
        for query in top_n_queries
    ]
    assert actual == [ascii_lowercase[:10], ascii_lowercase[:15], ascii_lowercase[:15]]


def test_above_director_avg_excludes_extreme_scores_equal_to_mean(spark, tmp_path):
    scores_by_director = {
        "tiny": ("0.0003", "0.0001", "0.0002"),
        "huge": ("1.3e200", "1.1e200", "1.2e200"),
    }
    movies = [
        {"year": "2000", "directors": director, "rating_score": score}
        for director in scores_by_director
        for score in scores_by_director[director]
    ]
    result_df = queries.above_director_avg(
        spark, write_tables(tmp_path, movies_raw=movies)
    )
    expected = [(0.0003, 0.0002), (1.3e200, 1.2e200)]
    assert (
        collect_sorted_rows(result_df.select("rating_score", "director_avg"))
        == expected
    )
