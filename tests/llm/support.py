"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, Row

from reelgauge.llm.tables import SCHEMAS
from reelgauge.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two\twords\n",
    "İSTANBUL Éclair K no\u00a0break \u3000 zero\u200bwidth \x1c \x00 😀 end.",
]


def words(seed: int, count: int) -> list[str]:
    """Generate random words. Lists from different seeds are very unlikely to overlap."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=7)) for _ in range(count)
    ]


def make_prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count)) + "."


def corpus(spark, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (with IDs from 0) or tuples of leading columns."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(spark, records, SCHEMAS["documents"])


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_tokenise(text: str | None) -> list[bytes]:
    """Lowercase A to Z and split on ASCII whitespace, as a naive reference tokeniser."""
    return (text or "").encode().lower().split()
