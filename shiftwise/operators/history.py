"""The roster as it stood at any time: periods of equal details per person.

Roster drops are kept as versions, one per person and landing time, in a table
of changes; periods follow from the versions on reading. So drops may be added
in any order or again, and a late one corrects the periods around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.functions.numbers import ratio
from shiftwise.operators.coverage import SLOT_KEYS, slots_as_of
from shiftwise.operators.roster import TRACKED_COLUMNS
from shiftwise.streaming.changes import ChangeTable

VERSION = "_version"


def roster_versions(spark: SparkSession, path: str) -> ChangeTable:
    """The table of all roster versions at ``path``."""
    return ChangeTable(spark, path, ("SSN", "landed_at"), VERSION)


def add_drops(versions: ChangeTable, staff: DataFrame, batch_id: int) -> None:
    """Add the rows of one or more roster drops. Of a person's rows of one time, the greatest file and details count."""
    newest = F.max(F.struct("roster_file", *TRACKED_COLUMNS)).alias(VERSION)
    versions.append(staff.groupBy("SSN", "landed_at").agg(newest).select("*", F.struct(f"{VERSION}.*").alias("details")), batch_id)


def periods(versions: DataFrame) -> DataFrame:
    """Each person's periods: SSN, the details, valid_from and valid_to (not included; null for the current one)."""
    by_person = Window.partitionBy("SSN").orderBy("landed_at")
    details = F.struct(*[F.col(f"details.{c}") for c in TRACKED_COLUMNS])
    begins = versions.select("SSN", "landed_at", details.alias("details")).withColumn("before", F.lag("details").over(by_person)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("details")))
    return begins.select("SSN", "details.*", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_person).alias("valid_to"))


def coverage_as_of_day(slots: DataFrame, history: DataFrame) -> DataFrame:
    """Per slot: unfilled need, people on the roster at the end of that day, and how many of them were available.

    People enter and leave the counts of their shift and unit on certain days,
    so slots and people are never paired.
    """
    entered, left = F.to_date("valid_from"), F.to_date("valid_to")
    people = history.where(F.col("Shift").isNotNull() & F.col("Unit").isNotNull())

    def moves(first: Column, name: str) -> DataFrame:
        stay = people.select("Shift", "Unit", first.alias("first"), left.alias("left")).where("first is not null and (left is null or first < left)")
        steps = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n")), F.struct(F.col("left").alias("day"), F.lit(-1).alias("n")))
        return stay.select("Shift", "Unit", F.explode(steps).alias("s")).where("s.day is not null").select("Shift", "Unit", "s.day", F.col("s.n").alias(name))

    available = F.when(F.col("DateAvailable").isNotNull(), F.greatest(entered, F.col("DateAvailable")))
    changes = moves(entered, "on_roster").unionByName(moves(available, "available_staff"), allowMissingColumns=True).groupBy(*SLOT_KEYS).agg(
        F.sum("on_roster").alias("_on"), F.sum("available_staff").alias("_available"))
    counted = slots_as_of(slots, changes, lambda w: F.struct(F.sum("_on").over(w).alias("on"), F.sum("_available").over(w).alias("available")), "_n")
    counts = [F.coalesce(F.col(f"_n.{c}"), F.lit(0)).cast("bigint").alias(name) for c, name in (("on", "on_roster"), ("available", "available_staff"))]
    return counted.select(*SLOT_KEYS, "unfilled_needed", *counts).withColumn("gap", F.col("unfilled_needed") - F.col("available_staff"))


def acceptance_by_workload(offers: DataFrame, history: DataFrame, yearly: int = 400, weekly: int = 40) -> DataFrame:
    """How often people accept who worked much, little or neither when they were asked.

    Offers of one request to one person count once, as made first. Hours are
    those of the roster at that time; without them the workload is unknown.
    """
    asked = offers.groupBy("request_id", "SSN").agg(
        F.min("offered_at").alias("at"), F.coalesce(F.bool_or(F.col("answer") == "accepted"), F.lit(False)).alias("yes"))
    hours = history.select("SSN", "HrsThisYear", "AvgWeeklyHrs", "valid_from", "valid_to")
    held = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    rows = asked.alias("a").join(hours.alias("h"), (F.col("a.SSN") == F.col("h.SSN")) & held, "left")
    year, week = F.col("HrsThisYear"), F.col("AvgWeeklyHrs")
    workload = (F.when(year.isNull() | week.isNull(), "unknown").when((year > yearly) & (week > weekly), "heavy")
                .when((year < yearly) & (week < weekly), "light").otherwise("mixed"))
    return rows.groupBy(workload.alias("workload")).agg(F.count(F.lit(1)).alias("offered"), F.count_if("yes").alias("accepted")).withColumn(
        "acceptance_rate", ratio(F.col("accepted"), F.col("offered")))
