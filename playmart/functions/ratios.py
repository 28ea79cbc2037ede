"""Ratio, percentage and average helpers. Division by zero or null returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, try_divide, when

from playmart.functions import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an integer by a count and round to two decimals, with ties away from zero.

    Uses integer division to avoid floating-point error: 29/200 is exactly 0.145, but the nearest
    double is slightly smaller.
    """
    numerator = as_column(numerator).cast("decimal(24, 0)")
    count = nullif(as_column(count), lit(0))
    hundredths = call_function("div", F.abs(numerator) * 200 + count, count * 2)
    return when(numerator < 0, -hundredths).otherwise(hundredths) / 100.0


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(as_column(part) * 100, total)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over a group's rows that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))
