"""DuckDB reference SQL for testing the word counts. Constants are named after their queries."""


def unnest_words_sql(text_col: str) -> str:
    """Return a SQL expression that unnests the words in a text column."""
    return rf"unnest(regexp_extract_all({text_col}, '[^\pZ\t\n\v\f\r\x1c-\x1f\x85]+'))"


WORD_FREQUENCIES = f"""
SELECT word, count(*) AS cnt, row_number() OVER (ORDER BY count(*) DESC, word) AS position
FROM (SELECT {unnest_words_sql("line")} AS word FROM corpus_lines)
GROUP BY word
"""
