"""Typing of landed text rows. Bad values become NULL; no row is dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.parsing import parse_date, parse_flag, parse_wall_clock, parse_whole_number


def type_callouts(text_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed callout text as typed callouts.

    The index column and landing columns are dropped unless named in ``keep``.
    """
    return text_rows.select(
        parse_wall_clock(F.col("Date")).alias("Date"),
        "Shift", "Unit",
        parse_whole_number(F.col("Number_Needed"), "int").alias("Number_Needed"),
        "Reason", "Facility",
        parse_flag(F.col("Filled")).alias("Filled"),
        *keep,
    )


def type_staff(text_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed roster text as typed staff rows; hours are 64-bit whole numbers."""
    return text_rows.select(
        "FName", "LName", "Credentials",
        parse_date(F.col("DateAvailable")).alias("DateAvailable"),
        "Shift", "Unit", "Phone", "SSN",
        parse_whole_number(F.col("HrsThisYear"), "bigint").alias("HrsThisYear"),
        parse_whole_number(F.col("AvgWeeklyHrs"), "bigint").alias("AvgWeeklyHrs"),
        *keep,
    )
