"""Arithmetic on `timestamp_ntz` that is independent of the session time zone.

`date_trunc`, `timestampdiff` and `unix_micros` first convert to time-zone-aware timestamps, which
shifts times around a daylight-saving transition. Interval arithmetic does not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, pmod

# Durations in microseconds, the unit of all integer times in this library.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return call_function("div", end - start, expr(_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / SECOND


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), ts)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def floor_time(ts: Column, width: int) -> Column:
    """Round `ts` down to the start of its time bucket of `width` microseconds."""
    return ts - expr(_MICROSECOND) * pmod(to_micros(ts), width)
