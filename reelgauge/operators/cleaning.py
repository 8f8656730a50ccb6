"""Column cleaning: parse numbers, split delimited lists and fill missing values."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from reelgauge.functions.numbers import parse_double, parse_integer
from reelgauge.functions.text import pieces

UNKNOWN = "unknown"


@cache
def parse_number(name: str, data_type: str) -> Column:
    """Parse a string column as 'double' or an integer type. Invalid values become null."""
    text = col(name)
    return (
        parse_double(text) if data_type == "double" else parse_integer(text, data_type)
    )


def parse_numbers(
    df: DataFrame, types: Mapping[str, str], pinned: bool = False
) -> DataFrame:
    """Parse the string columns named in `types` as numbers, preserving column order.

    The optimiser inlines an expression into every filter that references it, so a filtered column
    is parsed three or four times. With `pinned`, a single-row generator blocks predicate pushdown,
    so the columns are parsed exactly once. The trade-off is that unused columns are parsed too.
    """
    parsed = {name: parse_number(name, data_type) for name, data_type in types.items()}
    if not pinned:
        return df.withColumns(parsed)
    passthrough_cols = [name for name in df.columns if name not in types]
    parsed_struct = struct(*[value.alias(name) for name, value in parsed.items()])
    return df.select(*passthrough_cols, inline(array(parsed_struct))).select(
        *df.columns
    )


def split_delimited(input_col: str) -> Column:
    """Split a '/'-delimited column into an array. Null becomes ['unknown']."""
    return pieces(coalesce(input_col, lit(UNKNOWN)))


def explode_delimited(
    df: DataFrame, input_col: str, output_col: str, distinct: bool = False
) -> DataFrame:
    """Explode a delimited column, deduplicating items if `distinct`. Blank values yield no rows."""
    items = split_delimited(input_col)
    return df.withColumn(
        output_col, explode(array_distinct(items) if distinct else items)
    )


def is_missing(value: Column, sentinel: object = 0) -> Column:
    """Return whether `value` is null or equals the missing-value sentinel."""
    return value.isNull() | (value == sentinel)


def fill_missing(value: Column, fill_value: Column, sentinel: object = 0) -> Column:
    """Replace null and sentinel values with `fill_value`."""
    return when(is_missing(value, sentinel), fill_value).otherwise(value)
