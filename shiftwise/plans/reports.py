"""Report jobs over a table root: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the staffing tables (see
:mod:`shiftwise.sources.tables`). The jobs only declare plans; Spark runs them
when the result is written or collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import callouts as co
from shiftwise.operators import coverage as cv
from shiftwise.operators import generate as gen
from shiftwise.operators import requests as rq
from shiftwise.operators import roster as ro
from shiftwise.operators import staff as st
from shiftwise.operators.assignment import assign_across_facilities
from shiftwise.operators.enrich import enrich_callouts, enrich_callouts_wide
from shiftwise.operators.files import relanded_files
from shiftwise.session import work_dir
from shiftwise.sources import tables as tb
from shiftwise.streaming.requests import staffing_of_requests


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_callouts(tb.callouts(spark, root), tb.facilities(spark, root), tb.med_units(spark, root))


def _unfilled(spark: SparkSession, root: str) -> DataFrame:
    return co.unfilled(_enriched(spark, root))


# Callouts -------------------------------------------------------------------

def callouts_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Callouts with facility name and unit description; unknown codes drop out."""
    return _enriched(spark, root)


def callouts_enriched_wide(spark: SparkSession, root: str) -> DataFrame:
    """Callouts with every lookup column, prefixed f (facility) and m (unit)."""
    return enrich_callouts_wide(tb.callouts(spark, root), tb.facilities(spark, root), tb.med_units(spark, root))


def unfilled_callouts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched callouts that were not filled: the open shifts."""
    return _unfilled(spark, root)


def unfilled_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each open shift with its weekday."""
    return co.unfilled_summary(_unfilled(spark, root))


def unfilled_summary_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Each open shift with its place in the month's seven-day block."""
    return co.unfilled_summary_aligned(_unfilled(spark, root))


def staff_absences_instant(spark: SparkSession, root: str) -> DataFrame:
    """Staff needed per callout time, shift, unit and facility."""
    return co.absences_by_instant(_enriched(spark, root))


def staff_absences_daily(spark: SparkSession, root: str) -> DataFrame:
    """Staff needed per day, shift, unit and facility: the flagship staffing question."""
    return co.absences_by_day(_enriched(spark, root))


def demand_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Open-shift demand per month-block day, shift, unit and facility, biggest first."""
    return co.demand_by_slot(co.unfilled_summary_aligned(_unfilled(spark, root)))


def unfilled_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Traits of callouts, alone and in pairs, that go with staying unfilled."""
    return co.unfilled_relationships(_enriched(spark, root))


def demand_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Staff needed per callout reason, smallest first."""
    return co.demand_by_reason(_enriched(spark, root))


def unmatched_callout_codes(spark: SparkSession, root: str) -> DataFrame:
    """Facility and unit codes that make callouts vanish from enrichment."""
    return co.unmatched_codes(tb.callouts(spark, root), tb.facilities(spark, root), tb.med_units(spark, root))


def callouts_checked(spark: SparkSession, root: str) -> DataFrame:
    """Every callout with the validity rules it breaks."""
    return co.check_callouts(tb.callouts(spark, root), tb.facilities(spark, root), tb.med_units(spark, root))


def unfilled_rate_by_facility_unit(spark: SparkSession, root: str) -> DataFrame:
    """Callouts, unfilled shifts and the unfilled share per facility and unit."""
    return co.unfilled_rate(_enriched(spark, root))


def weekly_demand_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Callouts, need and unfilled need per week and facility."""
    return co.weekly_demand(_enriched(spark, root))


def daily_need_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical (p50) and high (p90) daily need per unit."""
    return co.daily_need_quantiles(_enriched(spark, root))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many days after their date callouts landed, per week and facility."""
    return co.landing_delay(tb.callouts(spark, root))


def duplicate_callout_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Callout rows delivered more than once verbatim, with their copy counts."""
    return co.repeated_deliveries(tb.callouts(spark, root))


# Staff ----------------------------------------------------------------------

def staff_hours_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Roster-wide mean yearly and weekly hours."""
    return st.hours_baseline(tb.staff_roster(spark, root))


def staff_weights_mean(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows weighted by hours over the roster-wide means."""
    return st.weights_by_mean(tb.staff_roster(spark, root))


def staff_weights_rounded_mean(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows weighted by hours over means rounded to 2 decimals."""
    return st.weights_by_rounded_mean(tb.staff_roster(spark, root))


def staff_weights_fixed(spark: SparkSession, root: str, yearly_hours: str = "400") -> DataFrame:
    """Roster rows weighted by hours over fixed benchmarks."""
    return st.weights_by_fixed(tb.staff_roster(spark, root), yearly_hours)


def staff_weights_median(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows weighted by hours over the exact median hours."""
    return st.weights_by_median(tb.staff_roster(spark, root))


def staff_weights_approx_median(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows weighted by hours over approximate median hours."""
    return st.weights_by_approx_median(tb.staff_roster(spark, root))


def staff_minimum_hours(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows passing the Minimum_Hours_Met rule."""
    return st.meets_minimum_hours(tb.staff_roster(spark, root))


def heavy_workers(spark: SparkSession, root: str) -> DataFrame:
    """Staff above the mean on both yearly and weekly hours."""
    return st.heavy_workers(st.weights_by_mean(tb.staff_roster(spark, root)))


def light_workers(spark: SparkSession, root: str) -> DataFrame:
    """Staff below the mean on both yearly and weekly hours."""
    return st.light_workers(st.weights_by_mean(tb.staff_roster(spark, root)))


def heavy_workers_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Staff above the rounded mean on yearly hours."""
    return st.heavy_workers_yearly(st.weights_by_rounded_mean(tb.staff_roster(spark, root)))


def light_workers_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Staff below the rounded mean on yearly hours."""
    return st.light_workers_yearly(st.weights_by_rounded_mean(tb.staff_roster(spark, root)))


def staff_availability(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows per credential, shift and unit."""
    return st.availability(tb.staff_roster(spark, root))


def roster_hours_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with missing or out-of-range hours, and the issues found."""
    return st.hours_outliers(tb.staff_roster(spark, root))


def quality_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed roster rows per named quality rule."""
    return st.rule_metrics(tb.staff_roster(spark, root))


# Current roster and coverage --------------------------------------------------

def staff_roster_upsert(spark: SparkSession, root: str) -> DataFrame:
    """All roster drops merged into one current row per person."""
    return ro.upsert_roster(None, tb.staff_roster(spark, root))


def staff_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and updates each roster drop made, with changed column names."""
    return ro.change_feed(tb.staff_roster(spark, root))


def staff_availability_current(spark: SparkSession, root: str) -> DataFrame:
    """People on the current roster per credential, shift and unit."""
    return st.availability(ro.upsert_roster(None, tb.staff_roster(spark, root)))


def unfilled_slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Open-shift need per day, shift and unit against staff available by then."""
    current = ro.upsert_roster(None, tb.staff_roster(spark, root))
    return cv.slot_coverage(cv.open_slots(_unfilled(spark, root)), current)


def facility_slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Open-shift need per day, shift, unit and facility against available staff who work there."""
    works_at = tb.read_table(spark, root, "staff_facilities").where("Facility is not null").select("SSN", "Facility").distinct()
    current = ro.upsert_roster(None, tb.staff_roster(spark, root)).join(works_at, "SSN")
    return cv.slot_coverage(cv.open_slots(_unfilled(spark, root), "Facility"), current, "Facility")


def open_shift_fill_time(spark: SparkSession, root: str) -> DataFrame:
    """Requests per week, facility and unit, how many got filled, and how long that took."""
    return rq.fill_times(tb.read_table(spark, root, "callout_requests"), tb.read_table(spark, root, "callout_offers"))


def callout_acceptance_by_person(spark: SparkSession, root: str) -> DataFrame:
    """How often each person accepts, declines or leaves unanswered what they are offered."""
    current = ro.upsert_roster(None, tb.staff_roster(spark, root))
    return rq.acceptance(tb.read_table(spark, root, "callout_offers"), current)


def callback_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The five least-worked current staff who could cover each open slot."""
    current = ro.upsert_roster(None, tb.staff_roster(spark, root))
    return cv.callback_candidates(cv.open_slots(_unfilled(spark, root)), current)


def open_shift_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Current staff assigned to open slots without double-booking anyone on a day."""
    current = ro.upsert_roster(None, tb.staff_roster(spark, root))
    return cv.assign_open_shifts(cv.open_slots(_unfilled(spark, root)), current)


def facility_shift_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Current staff assigned to open shifts across all facilities where they work, as many as possible each day."""
    work_dir(spark)  # names the folder for checkpoints
    current = ro.upsert_roster(None, tb.staff_roster(spark, root))
    slots = cv.open_slots(_unfilled(spark, root), "Facility")
    return assign_across_facilities(slots, current, tb.read_table(spark, root, "staff_facilities"))


def next_people_to_ask(spark: SparkSession, root: str) -> DataFrame:
    """Whom to ask next for each callout request that is still open."""
    work_dir(spark)  # names the folder for checkpoints
    requests, offers = tb.read_table(spark, root, "callout_requests"), tb.read_table(spark, root, "callout_offers")
    still_open = staffing_of_requests(requests, offers).where("still_needed > 0")
    current = ro.upsert_roster(None, tb.staff_roster(spark, root))
    return rq.next_to_ask(still_open, requests, offers, current, tb.read_table(spark, root, "staff_facilities"))


# Landed files ------------------------------------------------------------------

def relanded_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that repeat an earlier file's content under a new name."""
    return relanded_files(tb.landing_lines(spark, root))


# Generators sized by the stored tables -------------------------------------------

def _as_of(spark: SparkSession, root: str, table: str) -> dt.datetime:
    return tb.read_table(spark, root, table).agg(F.max("landed_at")).first()[0]


def generate_live_callouts(spark: SparkSession, root: str) -> DataFrame:
    """As many live callouts as the callouts table holds, stamped at its last landing."""
    n = tb.callouts(spark, root).count()
    return gen.live_callouts(spark, tb.facilities(spark, root), tb.med_units(spark, root),
                             _as_of(spark, root, "callouts"), n=n)


def generate_callout_backfill(spark: SparkSession, root: str) -> DataFrame:
    """As many backfilled callouts as the callouts table holds, up to its last landing day."""
    n = tb.callouts(spark, root).count()
    return gen.callout_backfill(spark, tb.facilities(spark, root), tb.med_units(spark, root),
                                _as_of(spark, root, "callouts").date(), n=n)


def generate_staff(spark: SparkSession, root: str) -> DataFrame:
    """As many roster rows as the roster table holds, for its last landing month."""
    n = tb.staff_roster(spark, root).count()
    return gen.staff(spark, tb.nurse_positions(spark, root), tb.med_units(spark, root),
                     _as_of(spark, root, "staff_roster").date(), n=n)
