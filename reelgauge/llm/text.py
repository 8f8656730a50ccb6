"""Column expressions for document text. Whitespace and case handling are ASCII-only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# For use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so the result does not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace into an array of non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def count_matching_chars(text: Column, pattern: str) -> Column:
    """Count the code points covered by matches of `pattern`."""
    return length(text) - length(regexp_replace(text, pattern, ""))


def total(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
