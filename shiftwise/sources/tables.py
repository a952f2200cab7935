"""Reading the stored staffing tables.

A table root holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns and rows a query uses are read: projections and filters
placed on these DataFrames reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet dataset under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def callouts(spark: SparkSession, root: str) -> DataFrame:
    """Typed bronze callouts."""
    return read_table(spark, root, "callouts")


def staff_roster(spark: SparkSession, root: str) -> DataFrame:
    """Typed bronze roster rows, one per landed roster line."""
    return read_table(spark, root, "staff_roster")


def facilities(spark: SparkSession, root: str) -> DataFrame:
    """Facility lookup: Short, Long, Description."""
    return read_table(spark, root, "facilities")


def med_units(spark: SparkSession, root: str) -> DataFrame:
    """Unit lookup: Short, Description (a code may repeat)."""
    return read_table(spark, root, "med_units")


def nurse_positions(spark: SparkSession, root: str) -> DataFrame:
    """Credential lookup: Short, Long, Description."""
    return read_table(spark, root, "nurse_positions")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Archived raw lines of landed CSV files."""
    return read_table(spark, root, "landing_lines")
