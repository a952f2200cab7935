"""Every report job equals its plain-SQL statement, on the small tables and the odd rows."""

from __future__ import annotations

import pytest

from shiftwise.plans import reference_sql as ref
from shiftwise.plans import reports

from .conftest import duck
from .helpers import same_rows

CASES = {
    "callouts_enriched": ref.ENRICHED_CALLOUTS,
    "callouts_enriched_wide": ref.ENRICHED_CALLOUTS_WIDE,
    "unfilled_callouts": ref.UNFILLED_CALLOUTS,
    "unfilled_summary": ref.UNFILLED_SUMMARY,
    "unfilled_summary_aligned": ref.UNFILLED_SUMMARY_ALIGNED,
    "staff_absences_instant": ref.ABSENCES_BY_INSTANT,
    "staff_absences_daily": ref.ABSENCES_BY_DAY,
    "demand_by_slot": ref.DEMAND_BY_SLOT,
    "demand_by_reason": ref.DEMAND_BY_REASON,
    "unmatched_callout_codes": ref.UNMATCHED_CALLOUT_CODES,
    "unfilled_rate_by_facility_unit": ref.UNFILLED_RATE_BY_FACILITY_UNIT,
    "weekly_demand_by_facility": ref.WEEKLY_DEMAND_BY_FACILITY,
    "staff_hours_baseline": ref.STAFF_HOURS_BASELINE,
    "staff_weights_mean": ref.STAFF_WEIGHTS_MEAN,
    "staff_weights_rounded_mean": ref.STAFF_WEIGHTS_ROUNDED_MEAN,
    "staff_weights_fixed": ref.STAFF_WEIGHTS_FIXED,
    "staff_weights_median": ref.STAFF_WEIGHTS_MEDIAN,
    "staff_minimum_hours": ref.STAFF_MINIMUM_HOURS,
    "heavy_workers": ref.HEAVY_WORKERS,
    "light_workers": ref.LIGHT_WORKERS,
    "heavy_workers_yearly": ref.HEAVY_WORKERS_YEARLY,
    "light_workers_yearly": ref.LIGHT_WORKERS_YEARLY,
    "staff_availability": ref.STAFF_AVAILABILITY,
    "quality_rule_metrics": ref.QUALITY_RULE_METRICS,
    "staff_roster_upsert": ref.CURRENT_ROSTER,
    "staff_change_feed": ref.STAFF_CHANGE_FEED,
    "staff_availability_current": ref.STAFF_AVAILABILITY_CURRENT,
    "unfilled_slot_coverage": ref.UNFILLED_SLOT_COVERAGE,
    "facility_slot_coverage": ref.FACILITY_SLOT_COVERAGE,
    "open_shift_fill_time": ref.OPEN_SHIFT_FILL_TIME,
    "callout_acceptance_by_person": ref.CALLOUT_ACCEPTANCE_BY_PERSON,
    "next_people_to_ask": ref.NEXT_PEOPLE_TO_ASK,
    "callback_candidates": ref.CALLBACK_CANDIDATES,
    "relanded_file_report": ref.RELANDED_FILE_REPORT,
    "generate_callout_backfill": ref.GENERATE_CALLOUT_BACKFILL,
    "generate_staff": ref.GENERATE_STAFF,
    "generate_live_callouts": ref.GENERATE_LIVE_CALLOUTS,
    "late_landing_report": ref.LATE_LANDING_REPORT,
    "duplicate_callout_deliveries": ref.DUPLICATE_CALLOUT_DELIVERIES,
    "roster_hours_outliers": ref.ROSTER_HOURS_OUTLIERS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_small(spark, small, name):
    ok, why = same_rows(getattr(reports, name)(spark, small), duck(small).sql(CASES[name]).df())
    assert ok, why


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_odd_rows(spark, odd, name):
    ok, why = same_rows(getattr(reports, name)(spark, odd), duck(odd).sql(CASES[name]).df())
    assert ok, why
