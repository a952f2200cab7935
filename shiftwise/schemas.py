"""Column lists and schemas of the bronze, silver and gold tables."""

from pyspark.sql import types as T

# Business columns of a callout, in landed order.
CALLOUT_COLUMNS = ["Date", "Shift", "Unit", "Number_Needed", "Reason", "Facility", "Filled"]

# Business columns of a roster row, in landed order.
STAFF_COLUMNS = [
    "FName", "LName", "Credentials", "DateAvailable", "Shift", "Unit",
    "Phone", "SSN", "HrsThisYear", "AvgWeeklyHrs",
]

# Columns of the nine-column enrichment.
ENRICHED_COLUMNS = [
    "Date", "Shift", "Unit", "Number_Needed", "Reason", "Facility",
    "Facility_Name", "Filled", "unit_description",
]

# Columns of the unfilled summary, after DOW.
SUMMARY_COLUMNS = ["Date", "Shift", "Unit", "Number_Needed", "Reason", "Facility"]

# Landed files start with an unnamed index column.
INDEX_COLUMN = "_c0"

CALLOUT_TEXT_SCHEMA = T.StructType(
    [T.StructField(INDEX_COLUMN, T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CALLOUT_COLUMNS]
)

STAFF_TEXT_SCHEMA = T.StructType(
    [T.StructField(INDEX_COLUMN, T.StringType())]
    + [T.StructField(c, T.StringType()) for c in STAFF_COLUMNS]
)

LOOKUP_NAMES = ("facilities", "med_units", "nurse_positions")
