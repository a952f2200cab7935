"""Staff workload: hour baselines, weights, heavy and light workers, availability.

A weight divides a row's hours by a roster-wide divisor. Divisors are scalar
subqueries (``DataFrame.scalar``): Spark computes each one as a single
partial-then-final aggregate and inlines the value, so nothing is collected
to the driver and no join is needed to attach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.domains import (
    AVG_WEEKLY_MIN,
    AVG_WEEKLY_SPAN,
    DEFAULT_YEARLY_HOURS,
    HRS_THIS_YEAR_MIN,
    HRS_THIS_YEAR_SPAN,
    MINIMUM_HOURS,
    MINIMUM_HOURS_RULE,
    PERCENTILE_ACCURACY,
    WEEKLY_HOURS_BENCHMARK,
)
from shiftwise.functions.numbers import ratio, round_2dp_exact

YEARLY_WEIGHT = "HrsThisYearWeight"
WEEKLY_WEIGHT = "AvgWeeklyWeight"


def hours_baseline(staff: DataFrame) -> DataFrame:
    """Exactly one row: mean yearly hours and mean weekly hours, NULLs ignored."""
    return staff.agg(
        F.avg("HrsThisYear").cast("double").alias("avg_hrs_this_year"),
        F.avg("AvgWeeklyHrs").cast("double").alias("avg_weekly_hrs"),
    )


def weigh(staff: DataFrame, yearly_divisor: Column, weekly_divisor: Column) -> DataFrame:
    """Add the two weights; NULL hours or a NULL or zero divisor give NULL."""
    return staff.withColumns({
        YEARLY_WEIGHT: ratio(F.col("HrsThisYear"), yearly_divisor),
        WEEKLY_WEIGHT: ratio(F.col("AvgWeeklyHrs"), weekly_divisor),
    })


def weights_by_mean(staff: DataFrame, baseline_rows: DataFrame | None = None) -> DataFrame:
    """Weights over the roster-wide means of ``baseline_rows`` (default: ``staff``)."""
    base = staff if baseline_rows is None else baseline_rows
    return weigh(
        staff,
        base.select(F.avg("HrsThisYear")).scalar(),
        base.select(F.avg("AvgWeeklyHrs")).scalar(),
    )


def weights_by_rounded_mean(staff: DataFrame) -> DataFrame:
    """Weights over means first rounded to 2 decimals (exact value, ties to even)."""
    return weigh(
        staff,
        staff.select(round_2dp_exact(F.avg("HrsThisYear"))).scalar(),
        staff.select(round_2dp_exact(F.avg("AvgWeeklyHrs"))).scalar(),
    )


def weights_by_fixed(staff: DataFrame, yearly_hours: str = DEFAULT_YEARLY_HOURS,
                     weekly_hours: float = WEEKLY_HOURS_BENCHMARK) -> DataFrame:
    """Weights over fixed benchmarks; ``index`` echoes the yearly setting's text.

    A setting that is not a number gives NULL weights rather than an error.
    """
    echoed = staff.withColumn("index", F.lit(str(yearly_hours)))
    return weigh(echoed, F.lit(str(yearly_hours)).try_cast("double"), F.lit(float(weekly_hours)))


def weights_by_median(staff: DataFrame) -> DataFrame:
    """Weights over the exact medians (mean of the two middle values for an even count).

    Spark's exact percentile keeps a value -> count map per partial aggregate,
    so its memory follows the number of distinct hour values, not rows.
    """
    return weigh(
        staff,
        staff.select(F.median("HrsThisYear")).scalar(),
        staff.select(F.median("AvgWeeklyHrs")).scalar(),
    )


def weights_by_approx_median(staff: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Weights over approximate medians, with the divisors as columns.

    ``percentile_approx`` returns a value of the column whose rank is within
    ``1 / accuracy`` of the median's, from one mergeable sketch per column.
    """
    hrs = staff.select(F.percentile_approx("HrsThisYear", 0.5, accuracy).cast("double")).scalar()
    weekly = staff.select(F.percentile_approx("AvgWeeklyHrs", 0.5, accuracy).cast("double")).scalar()
    with_divisors = staff.withColumns({"hrs_divisor": hrs, "weekly_divisor": weekly})
    weighted = weigh(with_divisors, F.col("hrs_divisor"), F.col("weekly_divisor"))
    return weighted.select(*staff.columns, YEARLY_WEIGHT, WEEKLY_WEIGHT, "hrs_divisor", "weekly_divisor")


def minimum_hours_met(hours: Column | None = None, minimum: int = MINIMUM_HOURS) -> Column:
    """The Minimum_Hours_Met rule; NULL hours fail it."""
    h = F.col("HrsThisYear") if hours is None else hours
    return F.coalesce(h >= F.lit(minimum), F.lit(False))


def meets_minimum_hours(staff: DataFrame, minimum: int = MINIMUM_HOURS) -> DataFrame:
    """Roster rows passing Minimum_Hours_Met, all columns unchanged."""
    return staff.where(minimum_hours_met(minimum=minimum))


def rule_metrics(staff: DataFrame, minimum: int = MINIMUM_HOURS) -> DataFrame:
    """Passed and failed row counts of each named roster rule, in one pass."""
    return staff.agg(
        F.count_if(minimum_hours_met(minimum=minimum)).alias("passed"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        F.lit(MINIMUM_HOURS_RULE).alias("rule_name"),
        "passed",
        (F.col("_rows") - F.col("passed")).alias("failed"),
    )


def heavy_workers(weighted: DataFrame) -> DataFrame:
    """Both weights strictly above 1."""
    return weighted.where((F.col(YEARLY_WEIGHT) > 1) & (F.col(WEEKLY_WEIGHT) > 1))


def light_workers(weighted: DataFrame) -> DataFrame:
    """Both weights strictly below 1."""
    return weighted.where((F.col(YEARLY_WEIGHT) < 1) & (F.col(WEEKLY_WEIGHT) < 1))


def heavy_workers_yearly(weighted: DataFrame) -> DataFrame:
    """Yearly weight strictly above 1, whatever the weekly weight."""
    return weighted.where(F.col(YEARLY_WEIGHT) > 1)


def light_workers_yearly(weighted: DataFrame) -> DataFrame:
    """Yearly weight strictly below 1, whatever the weekly weight."""
    return weighted.where(F.col(YEARLY_WEIGHT) < 1)


def availability(staff: DataFrame) -> DataFrame:
    """Rows per (Credentials, Shift, Unit), text compared exactly, NULL its own group."""
    return staff.groupBy("Credentials", "Shift", "Unit").agg(F.count(F.lit(1)).alias("count"))


def hours_outliers(staff: DataFrame) -> DataFrame:
    """Roster rows whose hours are missing or outside the usual ranges, with the issues found.

    Usual ranges are 250 to 560 hours this year and 30 to 50 weekly hours; a
    value typed with an extra zero, for example, lands far outside them and
    would distort every weight that divides by a mean.
    """
    hrs, weekly = F.col("HrsThisYear"), F.col("AvgWeeklyHrs")
    issues = F.array(
        F.when(hrs.isNull(), F.lit("hrs_this_year_missing")),
        F.when((hrs < HRS_THIS_YEAR_MIN) | (hrs >= HRS_THIS_YEAR_MIN + HRS_THIS_YEAR_SPAN),
               F.lit("hrs_this_year_out_of_range")),
        F.when(weekly.isNull(), F.lit("avg_weekly_missing")),
        F.when((weekly < AVG_WEEKLY_MIN) | (weekly >= AVG_WEEKLY_MIN + AVG_WEEKLY_SPAN),
               F.lit("avg_weekly_out_of_range")),
    )
    flagged = staff.withColumn("issues", F.filter(issues, lambda n: n.isNotNull()))
    return flagged.where(F.size("issues") > 0)
