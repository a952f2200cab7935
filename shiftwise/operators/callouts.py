"""Callout reports: open shifts, staffing demand and data quality.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot facility or unit is combined inside each task before the shuffle and no
single reducer sees its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.domains import NEED_MAX, NEED_MIN, PERCENTILE_ACCURACY, REASONS, SHIFTS
from shiftwise.functions.dates import calendar_day, month_block_day, week_start, weekday
from shiftwise.functions.numbers import ratio
from shiftwise.operators.enrich import with_code_matches
from shiftwise.schemas import SUMMARY_COLUMNS


def unfilled(enriched: DataFrame) -> DataFrame:
    """Callouts whose Filled is false; a NULL Filled is not false."""
    return enriched.where(F.col("Filled") == F.lit(False))


def unfilled_summary(unfilled_rows: DataFrame) -> DataFrame:
    """One row per unfilled callout with DOW, its weekday (1 Sunday .. 7 Saturday)."""
    return unfilled_rows.select(weekday(F.col("Date")).alias("DOW"), *SUMMARY_COLUMNS)


def unfilled_summary_aligned(unfilled_rows: DataFrame) -> DataFrame:
    """One row per unfilled callout with DOW as the day's place in its 7-day block of the month."""
    return unfilled_rows.select(month_block_day(F.col("Date")).alias("DOW"), *SUMMARY_COLUMNS)


def _total_needed(name: str) -> Column:
    return F.sum("Number_Needed").cast("bigint").alias(name)


def absences_by_instant(enriched: DataFrame) -> DataFrame:
    """Staff needed per callout time, shift, unit and facility, filled or not."""
    return enriched.groupBy("Date", "Shift", "Unit", "Facility").agg(_total_needed("Total_Needed"))


def absences_by_day(enriched: DataFrame) -> DataFrame:
    """Staff needed per calendar day, shift, unit and facility, filled or not."""
    return (
        enriched.groupBy(calendar_day(F.col("Date")).alias("Date"), "Shift", "Unit", "Facility")
        .agg(_total_needed("Total_Needed"))
    )


def demand_by_slot(summary: DataFrame) -> DataFrame:
    """Open-shift demand per (DOW, Shift, Unit, Facility), biggest first."""
    keys = ["DOW", "Shift", "Unit", "Facility"]
    return (
        summary.groupBy(*keys).agg(_total_needed("Number_Needed"))
        .orderBy(F.desc_nulls_last("Number_Needed"), *[F.asc_nulls_first(k) for k in keys])
    )


def demand_by_reason(enriched: DataFrame) -> DataFrame:
    """Staff needed per callout reason, smallest first."""
    return (
        enriched.groupBy("Reason").agg(_total_needed("Number_Needed"))
        .orderBy(F.asc_nulls_first("Number_Needed"), F.asc_nulls_first("Reason"))
    )


def unmatched_codes(callouts: DataFrame, facilities: DataFrame, units: DataFrame) -> DataFrame:
    """Codes that make callouts vanish from enrichment, with the demand they carry."""
    flagged = with_code_matches(callouts, facilities, units)
    dropped = flagged.where(~(F.col("facility_known") & F.col("unit_known")))
    return dropped.groupBy("Facility", "Unit", "facility_known", "unit_known").agg(
        F.count(F.lit(1)).alias("callout_rows"),
        _total_needed("needed"),
    )


# Validity rules on a callout row, in reporting order: (name, broken when).
def _callout_rules() -> list[tuple[str, Column]]:
    need = F.col("Number_Needed")
    return [
        ("date_missing", F.col("Date").isNull()),
        ("need_invalid", need.isNull() | (need < NEED_MIN) | (need > NEED_MAX)),
        ("filled_missing", F.col("Filled").isNull()),
        ("shift_invalid", F.col("Shift").isNull() | ~F.col("Shift").isin(*SHIFTS)),
        ("reason_invalid", F.col("Reason").isNull() | ~F.col("Reason").isin(*REASONS)),
        ("facility_unknown", ~F.col("facility_known")),
        ("unit_unknown", ~F.col("unit_known")),
    ]


def check_callouts(callouts: DataFrame, facilities: DataFrame, units: DataFrame) -> DataFrame:
    """Every callout row with ``failed_rules``: the names of the rules it breaks."""
    flagged = with_code_matches(callouts, facilities, units)
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in _callout_rules()])
    return flagged.select(
        *callouts.columns,
        F.filter(names, lambda n: n.isNotNull()).alias("failed_rules"),
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Rows of :func:`check_callouts` that broke at least one rule."""
    return checked.where(F.size("failed_rules") > 0)


def clean(checked: DataFrame) -> DataFrame:
    """Rows of :func:`check_callouts` that broke no rule, without the rules column."""
    return checked.where(F.size("failed_rules") == 0).drop("failed_rules")


def unfilled_rate(enriched: DataFrame) -> DataFrame:
    """Callouts, known outcomes and unfilled shifts per facility and unit."""
    is_unfilled = F.col("Filled") == F.lit(False)
    return (
        enriched.groupBy("Facility", "Unit")
        .agg(
            F.count(F.lit(1)).alias("callouts"),
            F.count("Filled").alias("known_filled"),
            F.count_if(is_unfilled).alias("unfilled"),
            F.coalesce(F.sum(F.when(is_unfilled, F.col("Number_Needed"))), F.lit(0)).cast("bigint")
            .alias("unfilled_needed"),
        )
        .select(
            "Facility", "Unit", "callouts", "known_filled", "unfilled",
            ratio(F.col("unfilled"), F.col("known_filled")).alias("unfilled_share"),
            "unfilled_needed",
        )
    )


def weekly_demand(enriched: DataFrame) -> DataFrame:
    """Callouts, staff needed and staff still needed per week (from Monday) and facility."""
    is_unfilled = F.col("Filled") == F.lit(False)
    return (
        enriched.where(F.col("Date").isNotNull())
        .groupBy(week_start(F.col("Date")).alias("week_start"), "Facility")
        .agg(
            F.count(F.lit(1)).alias("callouts"),
            F.coalesce(F.sum("Number_Needed"), F.lit(0)).cast("bigint").alias("needed"),
            F.coalesce(F.sum(F.when(is_unfilled, F.col("Number_Needed"))), F.lit(0)).cast("bigint")
            .alias("unfilled_needed"),
        )
    )


def daily_need_quantiles(enriched: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per unit: number of days with callouts, and approximate p50 and p90 of daily need.

    Daily totals are a first aggregate; the percentiles are mergeable sketches
    (``percentile_approx``) whose rank error is at most ``1 / accuracy``.
    """
    daily = (
        enriched.where(F.col("Date").isNotNull() & F.col("Unit").isNotNull())
        .groupBy("Unit", calendar_day(F.col("Date")).alias("day"))
        .agg(F.coalesce(F.sum("Number_Needed"), F.lit(0)).cast("bigint").alias("total"))
    )
    return daily.groupBy("Unit").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("total", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("total", 0.9, accuracy).cast("bigint").alias("p90"),
    )


def landing_delay(callouts: DataFrame) -> DataFrame:
    """How late callouts landed, per week of their date and facility.

    Delay is whole days from the callout's date to its landing. Late files and
    backfills land days or weeks after the shifts they describe; this shows
    where daily reports for recent weeks are still incomplete.
    """
    delay = F.datediff(F.col("landed_at"), F.col("Date"))
    return (
        callouts.where(F.col("Date").isNotNull())
        .groupBy(week_start(F.col("Date")).alias("week_start"), "Facility")
        .agg(
            F.count(F.lit(1)).alias("callouts"),
            F.count_if(delay <= 0).alias("same_day"),
            F.count_if((delay >= 1) & (delay <= 7)).alias("within_week"),
            F.count_if((delay >= 8) & (delay <= 31)).alias("within_month"),
            F.count_if(delay > 31).alias("later"),
            F.max(delay).cast("int").alias("max_days_late"),
        )
    )


#: Callout rows that a task compares with each other, about.
COMPARED_ROWS = 1_000_000


def repeated_deliveries(callouts: DataFrame) -> DataFrame:
    """Callout rows delivered more than once verbatim, every column equal, with their copy count.

    Few rows are copies, so a task's memory grows with the rows that it
    compares; more rows are dealt to more tasks.
    """
    width = int(callouts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(width, callouts.count() // COMPARED_ROWS + 1)
    return (
        callouts.repartition(tasks, *callouts.columns).groupBy(*callouts.columns).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


#: Traits of a callout that may go with its staying unfilled.
TRAITS = ("DOW", "Facility", "Number_Needed", "Reason", "Shift", "Unit")


def unfilled_relationships(enriched: DataFrame) -> DataFrame:
    """How often callouts with a trait, or with two traits, stay unfilled, compared with all callouts.

    Callouts of unknown outcome are left out, and a missing value is no trait.
    Equal callouts are counted first, so rows are multiplied by pairs of traits
    only after that.
    """
    known = enriched.where(F.col("Filled").isNotNull()).withColumn("DOW", F.dayofweek("Date"))
    kinds = known.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("Filled")).alias("open"))
    text = {t: F.col(t).cast("string") for t in TRAITS}
    none = F.lit(None).cast("string")

    def trait(a: str, b: str | None = None):
        both = text[a].isNotNull() if b is None else text[a].isNotNull() & text[b].isNotNull()
        return F.when(both, F.struct(F.lit(a).alias("factor_1"), text[a].alias("value_1"),
                                     (none if b is None else F.lit(b)).alias("factor_2"), (none if b is None else text[b]).alias("value_2")))

    traits = [trait(a) for a in TRAITS] + [trait(a, b) for i, a in enumerate(TRAITS) for b in TRAITS[i + 1:]]
    rows = kinds.select("n", "open", F.explode(F.array(*traits)).alias("t")).where("t is not null")
    share = ratio(F.col("unfilled"), F.col("callouts"))
    overall = kinds.select(F.try_divide(F.sum("open"), F.sum("n"))).scalar()
    return rows.groupBy("t.factor_1", "t.value_1", "t.factor_2", "t.value_2").agg(
        F.sum("n").alias("callouts"), F.sum("open").alias("unfilled")).withColumn("unfilled_share", share).withColumn(
            "lift", F.try_divide(F.col("unfilled_share"), overall))
