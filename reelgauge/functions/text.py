"""Text functions: word tokenisation, delimited lists and blank checks."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, trim

# Word separators: Unicode whitespace and the information separators U+001C to U+001F.
_SEPARATORS = r"\p{IsWhite_Space}\x1c-\x1f"


def words(text: Column) -> Column:
    """Split text into words, preserving order, case, punctuation and Unicode form."""
    return regexp_extract_all(text, lit(f"[^{_SEPARATORS}]++"), 0)


def pieces(packed: Column, separator: str = "/") -> Column:
    """Split a delimited string on a single-character separator.

    Items are trimmed of spaces and empty items are dropped. Duplicates are kept.
    """
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    return regexp_extract_all(
        packed, lit(f"[^{escaped_sep} ](?:[^{escaped_sep}]*[^{escaped_sep} ])?"), 0
    )


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces. Tabs and line breaks are not blank."""
    return text.isNull() | (trim(text) == "")
