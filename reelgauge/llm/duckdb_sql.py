"""DuckDB SQL versions of corpus queries, for testing. Constants are named after their queries."""

EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY letters DESC, doc_id) AS keep_id,
    count(*) OVER copies AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS letters,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""
