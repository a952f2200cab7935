"""Open-shift coverage: matching unfilled slots with the current roster.

A slot is (day, Shift, Unit) of unfilled callouts. A person can cover it when
their Shift and Unit equal the slot's and their DateAvailable is on or before
the day. Slots and people are never paired one by one: people are first
aggregated per (Shift, Unit, DateAvailable), which is bounded by the calendar,
and a running window over those groups answers every slot of the same
(Shift, Unit) as an as-of lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftwise.functions.dates import calendar_day
from shiftwise.functions.numbers import ratio

SLOT_KEYS = ["day", "Shift", "Unit"]


def open_slots(unfilled_rows: DataFrame, *places: str) -> DataFrame:
    """Distinct (day, Shift, Unit) of unfilled callouts with their summed need.

    ``places`` are further columns that tell slots apart, such as Facility.
    """
    return (
        unfilled_rows
        .where(F.col("Date").isNotNull() & F.col("Shift").isNotNull() & F.col("Unit").isNotNull())
        .groupBy(calendar_day(F.col("Date")).alias("day"), "Shift", "Unit", *places)
        .agg(F.coalesce(F.sum("Number_Needed"), F.lit(0)).cast("bigint").alias("unfilled_needed"))
    )


def _eligible(roster: DataFrame) -> DataFrame:
    return roster.where(
        F.col("Shift").isNotNull() & F.col("Unit").isNotNull() & F.col("DateAvailable").isNotNull()
    )


def slots_as_of(slots: DataFrame, arrivals: DataFrame, value: Callable[[WindowSpec], Column],
                name: str, *places: str) -> DataFrame:
    """For each slot, ``value(window)`` over arrivals of its (Shift, Unit) up to its day.

    ``arrivals`` has Shift, Unit, day and the columns ``value`` reads; slot
    rows sort after arrivals of the same day, so that day counts.
    """
    events = (
        arrivals.withColumn("_slot", F.lit(False))
        .unionByName(slots.withColumn("_slot", F.lit(True)), allowMissingColumns=True)
    )
    running = Window.partitionBy("Shift", "Unit", *places).orderBy("day", "_slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return events.withColumn(name, value(running)).where(F.col("_slot")).drop("_slot")


def slot_coverage(slots: DataFrame, roster: DataFrame, *places: str) -> DataFrame:
    """Per slot: unfilled need, current staff available by then, and the gap.

    With ``places``, columns of both tables, people count where these are equal too.
    """
    arrivals = (
        _eligible(roster)
        .groupBy("Shift", "Unit", *places, F.col("DateAvailable").alias("day"))
        .agg(F.count(F.lit(1)).alias("_arrived"))
    )
    covered = slots_as_of(slots, arrivals, lambda w: F.sum("_arrived").over(w), "available_staff", *places)
    return covered.select(
        *SLOT_KEYS, *places, "unfilled_needed",
        F.coalesce(F.col("available_staff"), F.lit(0)).cast("bigint").alias("available_staff"),
    ).withColumn("gap", F.col("unfilled_needed") - F.col("available_staff"))


def _candidate(roster: DataFrame) -> Column:
    # Field order is the ranking: least yearly hours, then least weekly hours
    # with NULL last, then SSN.
    return F.struct(
        F.col("HrsThisYear").alias("hrs"),
        F.col("AvgWeeklyHrs").isNull().alias("weekly_missing"),
        F.col("AvgWeeklyHrs").alias("weekly"),
        F.col("SSN"), F.col("FName"), F.col("LName"),
    )


def callback_candidates(slots: DataFrame, roster: DataFrame, top: int = 5) -> DataFrame:
    """Per slot, the ``top`` least-worked current staff who could be called back.

    The best ``top`` people per (Shift, Unit, DateAvailable) are kept first
    (Spark limits each window group inside every task before the shuffle).
    Then, per (Shift, Unit), arrival days and slot days form one list sorted
    by day (arrivals before slots of the same day), at most two entries per
    calendar day, and a single fold (``aggregate``) walks it: an arrival
    merges its short list into the running best ``top``, a slot records the
    running list. The work is linear in the number of days.
    """
    people = _eligible(roster).where(F.col("HrsThisYear").isNotNull())
    order = Window.partitionBy("Shift", "Unit", "DateAvailable").orderBy(
        "HrsThisYear", F.col("AvgWeeklyHrs").asc_nulls_last(), "SSN")
    best = (
        people.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= top)
        .groupBy("Shift", "Unit", F.col("DateAvailable").alias("day"))
        .agg(F.sort_array(F.collect_list(_candidate(people))).alias("_best"))
    )
    lists = best.schema["_best"].dataType
    events = best.select("Shift", "Unit", "day", F.lit(0).alias("_slot"), "_best").unionByName(
        slots.select("Shift", "Unit", "day", F.lit(1).alias("_slot"), F.array().cast(lists).alias("_best")))
    by_group = events.groupBy("Shift", "Unit").agg(
        F.sort_array(F.collect_list(F.struct("day", "_slot", "_best"))).alias("_events"))
    start = F.struct(F.array().cast(lists).alias("running"),
                     F.array().cast(f"array<struct<day: date, running: {lists.simpleString()}>>").alias("out"))

    def step(acc, event):
        running = F.when(event["_slot"] == 0, F.slice(F.sort_array(F.concat(acc["running"], event["_best"])), 1, top)) \
            .otherwise(acc["running"])
        out = F.when(event["_slot"] == 1, F.concat(acc["out"], F.array(F.struct(
            event["day"].alias("day"), running.alias("running"))))).otherwise(acc["out"])
        return F.struct(running.alias("running"), out.alias("out"))

    per_slot = by_group.select("Shift", "Unit", F.explode(F.aggregate("_events", start, step)["out"]).alias("_s"))
    merged = per_slot.select(F.col("_s.day").alias("day"), "Shift", "Unit", F.col("_s.running").alias("_top"))
    mean_hours = roster.select(F.avg("HrsThisYear")).scalar()
    return merged.select(*SLOT_KEYS, F.posexplode("_top").alias("_pos", "_c")).select(
        *SLOT_KEYS,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.SSN").alias("SSN"), F.col("_c.FName").alias("FName"), F.col("_c.LName").alias("LName"),
        ratio(F.col("_c.hrs"), mean_hours).alias("HrsThisYearWeight"),
    )


def with_positions(people: DataFrame, *places: str, upto: int | None = None) -> DataFrame:
    """Number people of each (Shift, Unit) from 1, longest-available first, then least yearly and weekly hours, then SSN.

    Positions beyond ``upto`` are left out. People who can never come are too.
    """
    def needed(rows: DataFrame, column: str, most: int | None) -> DataFrame:
        return rows if most is None else rows.where(F.col(column) <= F.lit(most))

    people, keys = _eligible(people), ["Shift", "Unit", *places]
    per_day = people.groupBy(*keys, "DateAvailable").agg(F.count(F.lit(1)).alias("_arrived"))
    before = Window.partitionBy(*keys).orderBy("DateAvailable").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_offset", F.coalesce(F.sum("_arrived").over(before), F.lit(0)))
    within = Window.partitionBy(*keys, "DateAvailable").orderBy(
        F.col("HrsThisYear").asc_nulls_last(), F.col("AvgWeeklyHrs").asc_nulls_last(), "SSN")
    ranked = needed(people.withColumn("_n", F.row_number().over(within)), "_n", upto).join(
        needed(offsets, "_offset", None if upto is None else upto - 1), [*keys, "DateAvailable"])
    return needed(ranked.withColumn("position", F.col("_offset") + F.col("_n")), "position", upto)


#: Ranges of positions are cut into blocks of so many.
BLOCK = 32


def at_positions(wanted: DataFrame, ranked: DataFrame, keys: Sequence[str], first: Column, last: Column) -> DataFrame:
    """Join each row of ``wanted`` with the rows of ``ranked`` that have equal ``keys`` and a position from ``first`` to ``last``.

    Both sides meet by block of positions, so a row of ``wanted`` is repeated
    once for a block and not once for a position.
    """
    def block(position: Column) -> Column:
        return F.floor((position - 1) / BLOCK)

    blocks = wanted.withColumns({"_first": first, "_last": last}).where("_first <= _last").withColumn(
        "_block", F.explode(F.sequence(block(F.col("_first")), block(F.col("_last")))))
    # Spark takes the repeated rows for as few as they were before, and could broadcast far too many.
    return blocks.hint("merge").join(ranked.withColumn("_block", block(F.col("position"))), [*keys, "_block"]).where(
        F.col("position").between(F.col("_first"), F.col("_last"))).drop("_block", "_first", "_last")


def assign_open_shifts(slots: DataFrame, roster: DataFrame, *places: str) -> DataFrame:
    """Assign current staff to open slots, covering as much need as possible.

    A person matches only slots of their own Shift and Unit (and ``places``,
    columns of both tables), so they match at most one slot a day and can never
    be double-booked. Each slot takes min(need, available) people,
    longest-available first (then least yearly hours, least weekly hours, SSN).
    In that order the people available on a day are a prefix of their list, so
    slot d takes positions 1..k(d), and the assignment is a join on
    positions. These are needed only up to the largest k of any slot, which
    bounds the per-group window limit exactly.
    """
    coverage = slot_coverage(slots, roster, *places).withColumn(
        "assigned", F.least(F.col("unfilled_needed"), F.col("available_staff")))
    largest = coverage.agg(F.max("assigned")).first()[0] or 0
    people = with_positions(roster, *places, upto=largest)
    return at_positions(coverage, people, ["Shift", "Unit", *places], F.lit(1).cast("bigint"), F.col("assigned")).select(
        *SLOT_KEYS, *places, "unfilled_needed", "available_staff", F.col("position").cast("int").alias("position"),
        "SSN", "FName", "LName", "DateAvailable", "HrsThisYear",
    )
