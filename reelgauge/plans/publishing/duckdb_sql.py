"""DuckDB reference SQL for testing the publishing jobs. Constants are named after their queries."""

from reelgauge.plans.corpus.duckdb_sql import unnest_words_sql
from reelgauge.plans.movies.duckdb_sql import CURRENT_OBJECTS, build_decade_report_sql

_PUBLISHED = f"""(
    SELECT * FROM {CURRENT_OBJECTS}
    WHERE NOT list_has_any(string_split(object_key, '/'), ['', '.', '..'])
)"""

DATASET_PUBLISH = f"SELECT object_key, strlen(body) AS size_bytes FROM {_PUBLISHED}"

STORE_PUBLISH_ANALYSE_JOB = f"""
SELECT 'object' AS section, object_key AS label, strlen(body) AS n, NULL AS value, content_type
FROM {_PUBLISHED}
UNION ALL SELECT 'decade', decade::TEXT, cnt, avg_rating, NULL FROM ({build_decade_report_sql(_PUBLISHED)})
UNION ALL (
    SELECT 'word', word, count(*), NULL, NULL
    FROM (SELECT {unnest_words_sql("body")} AS word FROM {_PUBLISHED} WHERE object_key LIKE '%.txt')
    GROUP BY word ORDER BY count(*) DESC, word LIMIT 10
)
"""

REPEATED_CORPUS_PUBLISH = f"""
SELECT word, 50 * count(*) AS cnt
FROM (SELECT {unnest_words_sql("body")} AS word FROM {CURRENT_OBJECTS} WHERE object_key LIKE '%.txt')
GROUP BY word
"""
