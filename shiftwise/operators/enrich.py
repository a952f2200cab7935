"""Enrichment of callouts with the facility and unit lookups.

Both joins are inner equi-joins on exact text: a NULL or unknown code drops
the callout, and a code that a lookup holds k times gives k rows. Spark broadcasts
lookups while their size allows it, so the large callout side is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.schemas import ENRICHED_COLUMNS


def enrich_callouts(callouts: DataFrame, facilities: DataFrame, units: DataFrame) -> DataFrame:
    """Nine columns: the callout's, plus Facility_Name and unit_description."""
    fac = facilities.select(F.col("Short").alias("_fac_code"), F.col("Long").alias("Facility_Name"))
    unit = units.select(F.col("Short").alias("_unit_code"), F.col("Description").alias("unit_description"))
    joined = (
        callouts
        .join(fac, F.col("Facility") == F.col("_fac_code"), "inner")
        .join(unit, F.col("Unit") == F.col("_unit_code"), "inner")
    )
    return joined.select(*ENRICHED_COLUMNS)


def enrich_callouts_wide(callouts: DataFrame, facilities: DataFrame, units: DataFrame) -> DataFrame:
    """Every callout column, then the lookups' columns prefixed ``f`` and ``m``."""
    fac = facilities.select(
        F.col("Short").alias("fShort"), F.col("Long").alias("fLong"),
        F.col("Description").alias("fDescription"),
    )
    unit = units.select(F.col("Short").alias("mShort"), F.col("Description").alias("mDescription"))
    joined = (
        callouts
        .join(fac, F.col("Facility") == F.col("fShort"), "inner")
        .join(unit, F.col("Unit") == F.col("mShort"), "inner")
    )
    return joined.select(*callouts.columns, "fShort", "fLong", "fDescription", "mShort", "mDescription")


def with_code_matches(callouts: DataFrame, facilities: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``facility_known`` and ``unit_known``: does the code match a lookup row?

    The lookups are reduced to their distinct codes first, so a repeated code
    never multiplies callout rows here.
    """
    fac_codes = facilities.select(F.col("Short").alias("_fac_code")).distinct()
    unit_codes = units.select(F.col("Short").alias("_unit_code")).distinct()
    flagged = (
        callouts
        .join(fac_codes, F.col("Facility") == F.col("_fac_code"), "left")
        .join(unit_codes, F.col("Unit") == F.col("_unit_code"), "left")
    )
    return flagged.select(
        *callouts.columns,
        F.col("_fac_code").isNotNull().alias("facility_known"),
        F.col("_unit_code").isNotNull().alias("unit_known"),
    )


def enrich_callouts_as_landed(callouts: DataFrame, facility_rows: DataFrame, unit_rows: DataFrame) -> DataFrame:
    """Nine-column enrichment joining only lookup rows landed no later than the callout.

    All three inputs carry ``landed_at``. A code unknown when the callout's
    file landed drops the callout, and a code landed twice before it doubles it.
    """
    fac = facility_rows.select(
        F.col("Short").alias("_fac_code"), F.col("Long").alias("Facility_Name"),
        F.col("landed_at").alias("_fac_landed"))
    unit = unit_rows.select(
        F.col("Short").alias("_unit_code"), F.col("Description").alias("unit_description"),
        F.col("landed_at").alias("_unit_landed"))
    joined = (
        callouts
        .join(fac, (F.col("Facility") == F.col("_fac_code"))
              & (F.col("_fac_landed") <= F.col("landed_at")), "inner")
        .join(unit, (F.col("Unit") == F.col("_unit_code"))
              & (F.col("_unit_landed") <= F.col("landed_at")), "inner")
    )
    return joined.select(*ENRICHED_COLUMNS)
