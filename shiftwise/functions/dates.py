"""Calendar columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday(ts: Column) -> Column:
    """Day of the week, 1 for Sunday to 7 for Saturday; NULL stays NULL."""
    return F.dayofweek(ts)


def month_block_day(ts: Column) -> Column:
    """The day's place in its seven-day block of the month, 1 to 7.

    Days 1, 8, 15, 22 and 29 give 1. This is the ``F`` field of a date
    pattern, which reports labelled a weekday although it is not one.
    """
    return ((F.dayofmonth(ts) - 1) % 7 + 1).cast("int")


def calendar_day(ts: Column) -> Column:
    """The calendar day of a zone-free timestamp, as a date."""
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday on or before the day of ``ts``."""
    return F.trunc(F.to_date(ts), "week")
