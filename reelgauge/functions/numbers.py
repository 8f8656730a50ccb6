"""Numeric parsing of dirty text, and arithmetic on a fixed-width grid."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sequence, substring_index, when

# Spark's casts also accept 'NaN', 'Infinity', '1d', hexadecimal floats and tab padding, so these
# patterns define the valid formats explicitly.
_DIGITS = r"[0-9]++(?:\.[0-9]*+)?"
_WITHOUT_EXPONENT = rf"^ *[+-]?{_DIGITS} *\z"
_DECIMAL = rf"^ *[+-]?(?:{_DIGITS}|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def _parse_bounded_number(text: Column, magnitude_limit: float) -> Column:
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < magnitude_limit), number)


def parse_double(text: Column) -> Column:
    """Parse decimal text, optionally space-padded, as a finite double; return null otherwise."""
    return _parse_bounded_number(text, math.inf)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse decimal text, truncating toward zero; return null if malformed or out of range.

    Text without an exponent is never cast to a double, so it stays exact above 2^53.
    """
    integer_part = substring_index(text, ".", 1).try_cast(data_type)
    scientific_value = _parse_bounded_number(text, 2.0**63).try_cast(data_type)
    return when(text.rlike(_WITHOUT_EXPONENT), integer_part).otherwise(scientific_value)


def truncate_to(value: Column, width: int) -> Column:
    """Truncate toward zero to a multiple of `width`: 1994 to 1990 and -5 to 0 for width 10."""
    return value - value % width


def floor_to(value: Column, width: int | Column) -> Column:
    """Round `value` down to a multiple of `width`."""
    return value - pmod(value, width)


def ceil_to(value: Column, width: int | Column) -> Column:
    """Round `value` up to a multiple of `width`."""
    return value + pmod(-value, width)


def multiples_between(start: Column, end: Column, width: int) -> Column:
    """Return an array of the multiples of `width` in [start, end), or null if there are none."""
    first = ceil_to(start, width)
    return when(first < end, sequence(first, end - 1, lit(width)))


def overlapping_grid_cells(first: Column, last: Column, width: int) -> Column:
    """Return the start of each grid cell of `width` overlapping the closed range [first, last]."""
    return sequence(floor_to(first, width), last, lit(width))
