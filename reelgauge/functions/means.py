"""Rounded means that do not depend on row order.

The last digit of a floating-point sum varies with partitioning, which can change a mean that lies
on a rounding boundary. These aggregates sum decimals instead. A group falls back to floating point
only if it has a value so large that a double has no decimal places left to round. To compare values
with their mean, see `operators.means`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, try_divide, try_sum, when

_DECIMAL_TYPE = "decimal(34,18)"
_DECIMAL_LIMIT = 1e15


def exact_sum(value: Column) -> Column:
    """Aggregate function: sum a double column as decimals, returning null if out of range."""
    in_range = F.max(F.abs(value)) <= _DECIMAL_LIMIT
    return when(in_range, try_sum(value.try_cast(_DECIMAL_TYPE)))


def merge_exact_sums(partial_sum: Column) -> Column:
    """Aggregate function: merge partial sums from `exact_sum`, returning null if any is null."""
    return when(bool_and(partial_sum.isNotNull()), try_sum(partial_sum))


def mean_from_sums(
    count: Column, decimal_sum: Column, float_sum: Column, places: int | None = None
) -> Column:
    """Compute the mean from the decimal sum, falling back to the floating-point sum.

    The result is rounded half up if `places` is set.
    """
    means = [try_divide(total, count) for total in (decimal_sum, float_sum)]
    if places is not None:
        means = [F.round(mean, places) for mean in means]
    return coalesce(*[mean.cast("double") for mean in means])


def rounded_mean(value: Column, places: int) -> Column:
    """Aggregate function: return the exact mean, rounded half up."""
    return mean_from_sums(F.count(value), exact_sum(value), F.sum(value), places)
