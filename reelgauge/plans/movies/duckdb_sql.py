"""DuckDB reference SQL for testing the movie jobs. Constants are named after their queries."""

from reelgauge.plans.corpus.duckdb_sql import unnest_words_sql
from reelgauge.sources.tables import MOVIE_COLUMNS

CURRENT_OBJECTS = """(
    SELECT * FROM object_uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY put_at DESC, upload_id DESC) = 1
)"""

_COLUMNS = ", ".join(MOVIE_COLUMNS)
_NUMBERS = ("year", "rating_score", "rating_count", "collect_count")


def _cast_double(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def _cast_integer(text: str, data_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *')
        THEN try_cast({text} AS {data_type})
        ELSE try_cast(trunc({_cast_double(text)}) AS {data_type}) END"""


def _is_blank(text: str) -> str:
    return f"coalesce(trim({text}, ' '), '') = ''"


def _split_and_unnest(source: str, packed: str, output_col: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, trim(unnest(string_split(coalesce({packed}, 'unknown'), '/')), ' ') AS {output_col}
            FROM {source}
        ) WHERE {output_col} <> ''
    )"""


def _parse_csv_records(uploads_relation: str) -> str:
    """Build a subquery that parses CSV bodies into records. Assumes valid quoting."""
    select_list = ", ".join(
        f"nullif(fields[{index}], '') AS {name}"
        for index, name in enumerate(MOVIE_COLUMNS, 1)
    )
    return rf"""(
        SELECT upload_id, object_key, put_at, {select_list}, len(fields) <> 11 AS malformed
        FROM (
            SELECT *, list_transform(
                regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            ) AS fields
            FROM (
                SELECT upload_id, object_key, put_at,
                    unnest(regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
                FROM {uploads_relation} WHERE object_key LIKE '%.csv'
            )
        )
    )"""


# Use integer arithmetic for exact means: `nanos` is the score scaled by 1e9.
_ROUNDED_MEAN = "((2 * sum(nanos) + count(nanos) * 10000000) // (2 * count(nanos) * 10000000))::DOUBLE / 100"
_FAILED_CASTS = " + ".join(
    f"(NOT {_is_blank(f'raw.{name}')} AND {name} IS NULL)::INT" for name in _NUMBERS
)


def _build_ctes(source: str) -> str:
    return f"""
WITH parsed AS (
    SELECT raw, * REPLACE (
        {_cast_integer("year", "INT")} AS year,
        {_cast_double("rating_score")} AS rating_score,
        {_cast_integer("rating_count", "BIGINT")} AS rating_count,
        {_cast_integer("collect_count", "BIGINT")} AS collect_count
    ) FROM {source} AS raw
),
typed AS (SELECT *, year - year % 10 AS decade, (rating_score * 1e9)::HUGEINT AS nanos FROM parsed),
mean_score AS (SELECT coalesce({_ROUNDED_MEAN}, 0) AS fill FROM typed WHERE rating_score > 0),
kept AS (
    SELECT *, coalesce(nullif(rating_score, 0), (SELECT fill FROM mean_score)) AS rating_filled
    FROM typed WHERE year BETWEEN 1920 AND 2025
),
rated AS (SELECT * FROM kept WHERE rating_score > 0),
by_genre AS {_split_and_unnest("rated", "genres", "genre")}
"""


def build_decade_report_sql(uploads_relation: str) -> str:
    """Build the decade report query over the CSV bodies in `uploads_relation`."""
    return _build_ctes(_parse_csv_records(uploads_relation)) + _DECADES


_MOVIES = _build_ctes("movies_raw")
_CURRENT_DELIVERIES = _build_ctes(_parse_csv_records(CURRENT_OBJECTS))
_BEST_FIRST = "rating_score DESC, rating_count DESC NULLS LAST, movie_id, title, year"
_DECADES = f"SELECT decade, count(*) AS cnt, {_ROUNDED_MEAN} AS avg_rating FROM rated GROUP BY 1"
_GENRES = f"SELECT genre, count(*) AS cnt, {_ROUNDED_MEAN} AS avg_rating FROM by_genre GROUP BY 1"

MOVIE_CSV_INGEST = (
    f"{_CURRENT_DELIVERIES} SELECT object_key, {_COLUMNS}, malformed FROM typed"
)

MOVIE_CSV_ROUNDTRIP = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in MOVIE_COLUMNS)} FROM main.movies_raw
"""

MOVIE_DELIVERY_QUALITY = f"""{_build_ctes(_parse_csv_records("object_uploads"))}
SELECT u.upload_id, u.object_key, count(t.upload_id) AS records,
    count(*) FILTER (t.malformed) AS malformed,
    count(*) FILTER (year BETWEEN 1920 AND 2025) AS kept,
    count(*) FILTER (year BETWEEN 1920 AND 2025 AND rating_score > 0) AS rated
FROM object_uploads u LEFT JOIN typed t ON u.upload_id = t.upload_id
WHERE u.object_key LIKE '%.csv'
GROUP BY 1, 2
"""

MOVIE_CATALOG_MERGE = f"""
SELECT {_COLUMNS}, upload_id
FROM (
    SELECT * REPLACE (trim(movie_id, ' ') AS movie_id)
    FROM (SELECT * FROM movies_raw UNION ALL BY NAME SELECT * FROM {_parse_csv_records("object_uploads")})
)
WHERE movie_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY movie_id
    ORDER BY put_at DESC NULLS LAST, upload_id DESC,
        {", ".join(f"{name} DESC NULLS LAST" for name in MOVIE_COLUMNS)}
) = 1
"""

MOVIE_TYPED_CAST = f"""{_MOVIES}
SELECT movie_id, {", ".join(_NUMBERS)}, {_FAILED_CASTS} AS failed_casts FROM typed
"""

MOVIE_CLEAN_TABLE = f"""{_MOVIES}
SELECT movie_id, title, original_title, year, rating_score, rating_count,
    coalesce(genres, 'unknown') AS genres, coalesce(countries, 'unknown') AS countries,
    coalesce(directors, 'unknown') AS directors, collect_count, coalesce(summary, '') AS summary,
    rating_filled
FROM kept
"""

MOVIE_DROP_ACCOUNTING = f"""{_MOVIES}
SELECT (SELECT count(*) FROM typed) AS raw_rows, (SELECT count(*) FROM kept) AS kept_rows,
    (SELECT count(*) FROM typed WHERE year IS NULL OR year < 1920 OR year > 2025) AS dropped_rows,
    (SELECT count(*) FROM rated) AS rated_rows, (SELECT fill FROM mean_score) AS mean_rating
"""

MOVIE_REJECT_QUARANTINE = f"""{_MOVIES}
SELECT movie_id, title, raw.year AS year_text,
    CASE WHEN {_is_blank("raw.year")} THEN 'missing' WHEN year IS NULL THEN 'malformed'
        WHEN year < 1920 THEN 'too_early' ELSE 'too_late' END AS reason
FROM typed WHERE year IS NULL OR year NOT BETWEEN 1920 AND 2025
"""

MOVIE_GENRE_ROWS = f"""{_MOVIES}
SELECT movie_id, title, year, rating_score, rating_count, genre FROM by_genre
"""

_IS_MISSING = (
    {name: _is_blank(name) for name in MOVIE_COLUMNS}
    | {name: f"{name} IS NULL" for name in _NUMBERS}
    | {"rating_score": "coalesce(rating_score, 0) = 0"}
)
_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', count(*) FILTER ({predicate}), count(*) FROM typed"
    for name, predicate in _IS_MISSING.items()
)
MOVIE_MISSING_RATIO = f"""{_MOVIES}
SELECT column_name, missing_rows,
    ((20000 * missing_rows + n) // nullif(2 * n, 0))::DOUBLE / 10000 AS missing_ratio
FROM ({_MISSING_COUNTS}) AS counts(column_name, missing_rows, n)
"""

MOVIE_NUMERIC_SUMMARY = _MOVIES + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS cnt, avg({name}) AS mean,
        stddev_samp({name}) AS stddev, min({name})::DOUBLE AS min_value,
        max({name})::DOUBLE AS max_value
    FROM kept""" for name in (*_NUMBERS, "rating_filled")
)

IMPUTATION_EFFECT_BY_DECADE = f"""{_MOVIES}
SELECT decade, count(*) AS kept_rows,
    count(*) FILTER (coalesce(rating_score, 0) = 0) AS filled_rows,
    avg(rating_score) FILTER (rating_score > 0) AS avg_rated, avg(rating_filled) AS avg_filled
FROM kept GROUP BY 1
"""

GENRE_STATS = _MOVIES + _GENRES

GENRE_STATS_TOP15 = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, genre)::INT AS position, *
FROM ({GENRE_STATS}) QUALIFY position <= 15
"""

TOP_RATED_MOVIES = f"""{_MOVIES}
SELECT row_number() OVER (ORDER BY {_BEST_FIRST})::INT AS position,
    movie_id, title, year, rating_score, rating_count
FROM rated WHERE rating_count >= 50000 QUALIFY position <= 10
"""

DECADE_TREND = _MOVIES + _DECADES

DECADE_BENCHMARK_JOB = build_decade_report_sql(CURRENT_OBJECTS)

BEST_MOVIE_PER_GENRE = f"""{_MOVIES}
SELECT row_number() OVER (ORDER BY rating_score DESC, genre)::INT AS position,
    genre, movie_id, title, rating_score, rating_count
FROM (
    SELECT * FROM by_genre WHERE rating_count >= 10000
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY {_BEST_FIRST}) = 1
) QUALIFY position <= 15
"""

CLASSICS_ABOVE_DECADE_AVG = f"""{_MOVIES}
SELECT row_number() OVER (ORDER BY rating_score DESC, movie_id, title, year)::INT AS position,
    movie_id, title, year, rating_score, decade_avg
FROM rated JOIN (
    SELECT decade, count(*) AS n, sum(nanos) AS total, {_ROUNDED_MEAN} AS decade_avg
    FROM rated GROUP BY 1
) USING (decade)
WHERE rating_count >= 100000 AND nanos * n > total QUALIFY position <= 10
"""

GENRE_DECADE_TREND = f"""{_MOVIES}
SELECT genre, decade, count(*) AS cnt, avg(rating_score) AS avg_rating,
    any_value(mean) AS decade_avg, count(*) / any_value(n) AS share
FROM by_genre
JOIN (SELECT decade, count(*) AS n, avg(rating_score) AS mean FROM rated GROUP BY 1) USING (decade)
GROUP BY 1, 2
"""

COUNTRY_GENRE_STATS = f"""{_MOVIES}
SELECT country, genre, count(*) AS cnt, avg(rating_score) AS avg_rating
FROM {_split_and_unnest("by_genre", "countries", "country")} GROUP BY 1, 2
"""

RATING_VOTE_HISTOGRAM = f"""{_MOVIES}
SELECT *, cnt / sum(cnt) OVER (PARTITION BY votes_from) AS share
FROM (
    SELECT CASE WHEN rating_count >= 100000 THEN 100000 WHEN rating_count >= 50000 THEN 50000
            WHEN rating_count >= 10000 THEN 10000 ELSE 0 END::BIGINT AS votes_from,
        floor(rating_score) AS score_from, count(*) AS cnt
    FROM rated GROUP BY 1, 2
)
"""

SUMMARY_TOP_WORDS_BY_GENRE = f"""{_MOVIES}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, word)::INT AS position,
    word, count(*) AS cnt
FROM (SELECT genre, {unnest_words_sql("summary")} AS word FROM by_genre)
GROUP BY genre, word QUALIFY position <= 10
"""

TOP_MOVIES_PER_DIRECTOR = f"""{_MOVIES}
SELECT director, row_number() OVER (career ORDER BY {_BEST_FIRST})::INT AS position,
    movie_id, title, rating_score, rating_count,
    count(*) OVER career AS movies, avg(rating_score) OVER career AS director_avg
FROM {_split_and_unnest("rated", "directors", "director")}
WINDOW career AS (PARTITION BY director) QUALIFY position <= 3
"""

ABOVE_DIRECTOR_AVG = f"""{_MOVIES}
SELECT movie_id, title, year, credit AS directors, rating_score,
    avg(rating_score) OVER same AS director_avg
FROM (SELECT *, coalesce(directors, 'unknown') AS credit FROM rated)
WINDOW same AS (PARTITION BY credit) QUALIFY nanos * count(*) OVER same > sum(nanos) OVER same
"""
