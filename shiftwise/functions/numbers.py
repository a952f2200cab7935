"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_2dp_exact(x: Column) -> Column:
    """Round a double to 2 decimals from its exact binary value, ties to even.

    ``format_number`` formats the double's exact value, so 40.005 (stored a
    little above) gives 40.01 while 400.125 (stored exactly) gives 400.12.
    ``round`` and ``bround`` work on the shortest decimal text instead and
    disagree with that on many values.
    """
    return F.call_function("format_number", x, F.lit("0.00")).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point division that gives NULL for a NULL or zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
